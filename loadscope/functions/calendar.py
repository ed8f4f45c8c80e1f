"""Calendar, band and code expressions. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabetical label codes used as numeric model features.
SEASON_CODES = {"Fall": 0, "Spring": 1, "Summer": 2, "Winter": 3}
ACORN_CODES = {"Adversity": 0, "Affluent": 1, "Comfortable": 2}

# ACORN groups in wealth order, and the placeholder groups to exclude.
ACORN_GROUPS = ["Adversity", "Comfortable", "Affluent"]
ACORN_PLACEHOLDERS = ["ACORN-U", "ACORN-"]

# Tier labels of consumption levels 0, 1, 2.
TIER_NAMES = {0: "Low", 1: "Normal", 2: "High"}

# Right-closed temperature bands of the daily high, degrees C:
# (-20, 5] Very Cold ... (25, 40] Hot.
TEMPERATURE_BANDS = [
    ("Very Cold", -20.0, 5.0),
    ("Cold", 5.0, 10.0),
    ("Cool", 10.0, 15.0),
    ("Mild", 15.0, 20.0),
    ("Warm", 20.0, 25.0),
    ("Hot", 25.0, 40.0),
]

MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(month) -> Column:
    """Season name of a month number; null month gives null."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
    )


def season_of_day(day) -> Column:
    return season(F.month(_col(day)))


def day_of_week(day) -> Column:
    """Monday 0 to Sunday 6 (``dayofweek`` numbers Sunday 1, so use ``weekday``)."""
    return F.weekday(_col(day))


def month_name(day) -> Column:
    """Full English month name."""
    return F.date_format(_col(day), "MMMM")


def day_name(day) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(day), "EEEE")


def code_of(value, codes: dict) -> Column:
    """Integer code of a label from a literal mapping; unknown labels give null."""
    v = _col(value)
    expr = None
    for label, code in codes.items():
        expr = F.when(v == label, F.lit(code)) if expr is None else expr.when(v == label, F.lit(code))
    return expr.cast("int")


def season_code(value) -> Column:
    return code_of(value, SEASON_CODES)


def acorn_code(value) -> Column:
    return code_of(value, ACORN_CODES)


def tier_name(level) -> Column:
    """Low, Normal or High for consumption level 0, 1 or 2."""
    return _label_of(level, TIER_NAMES)


def _label_of(value, labels: dict) -> Column:
    v = _col(value)
    expr = None
    for code, label in labels.items():
        expr = F.when(v == code, F.lit(label)) if expr is None else expr.when(v == code, F.lit(label))
    return expr


def temperature_band(temp) -> Column:
    """Right-closed band name; null outside (-20, 40] or for null input."""
    t = _col(temp)
    expr = None
    for name, low, high in TEMPERATURE_BANDS:
        cond = (t > low) & (t <= high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def group_rank(group) -> Column:
    """Wealth order of an ACORN group, 1 to 3; null for other values."""
    position = F.array_position(F.array(*[F.lit(g) for g in ACORN_GROUPS]), _col(group))
    return F.nullif(position.cast("int"), F.lit(0))
