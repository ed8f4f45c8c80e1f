"""Weather, holiday, calendar and household enrichment of day-grain tables.

Weather and holidays are keyed by calendar day, so each holds at most one
row (weather: a few) per day of the covered span however large the fleet
is. That bound is what makes the explicit broadcasts below safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions import calendar as cal
from loadscope.operators.load import Y
from loadscope.schemas import WEATHER_MEASURES


def available_features(df: DataFrame, wanted: list[str]) -> list[str]:
    """Those of the ``wanted`` columns that ``df`` has, in their order."""
    return [c for c in wanted if c in df.columns]


def weather_day(weather: DataFrame) -> DataFrame:
    """Raw weather rows keyed by the date of the day's maximum temperature.

    A maximum stamped late the previous evening puts two rows on one date;
    they are kept (the modelling tables fan out on them).
    """
    return weather.select(
        F.to_date("temperatureMaxTime").alias("day"),
        "temperatureMaxTime",
        *available_features(weather, WEATHER_MEASURES),
    )


def weather_daily_mean(weather: DataFrame) -> DataFrame:
    """One weather row per date: the mean of each measure's non-null values."""
    return (
        weather.groupBy(F.to_date("temperatureMaxTime").alias("day"))
        .agg(
            *[F.avg(c).alias(c) for c in available_features(weather, WEATHER_MEASURES)],
            F.count(F.lit(1)).alias("weather_rows"),
        )
    )


def holidays(bank_holidays: DataFrame) -> DataFrame:
    """Holidays as (day, holiday_name), repeats removed, dates parsed strictly.

    A date text that is not a real ``yyyy-MM-dd`` date fails the job.
    """
    parsed = F.try_to_date(F.col("holiday_date"), "yyyy-MM-dd")
    checked = F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("bad holiday date: "), F.coalesce(F.col("holiday_date"), F.lit("null")))),
    ).otherwise(parsed)
    return (
        bank_holidays.select(checked.cast("date").alias("day"), F.col("holiday_type").alias("holiday_name"))
        .distinct()
    )


def with_calendar(df: DataFrame, day: str = "day") -> DataFrame:
    return df.withColumns(
        {
            "month": F.month(day),
            "day_of_week": cal.day_of_week(day),
            "season": cal.season_of_day(day),
        }
    )


def holiday_days(bank_holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates, flagged; at most one row per calendar day."""
    return holidays(bank_holidays).select("day").distinct().withColumn("_is_holiday", F.lit(True))


def with_holiday_flag(df: DataFrame, bank_holidays: DataFrame, name: str = "is_holiday") -> DataFrame:
    """Add a boolean holiday flag by left-joining the (bounded) holiday dates."""
    flagged = df.join(F.broadcast(holiday_days(bank_holidays)), "day", "left")
    return flagged.withColumn(name, F.coalesce(F.col("_is_holiday"), F.lit(False))).drop("_is_holiday")


def daily_features(load_before_latest: DataFrame, weather: DataFrame, bank_holidays: DataFrame) -> DataFrame:
    """Daily load with calendar parts, raw weather (fanned out) and holidays."""
    with_cal = with_calendar(load_before_latest)
    with_weather = with_cal.join(F.broadcast(weather_day(weather)), "day", "left")
    hol = holidays(bank_holidays)
    joined = with_weather.join(F.broadcast(hol), "day", "left").withColumn(
        "is_holiday", F.col("holiday_name").isNotNull()
    )
    return joined.select(
        "day",
        "temperatureMaxTime",
        "total_kwh_per_day",
        "num_active_households",
        F.col("month").cast("int").alias("month"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        "season",
        Y,
        *available_features(weather, WEATHER_MEASURES),
        "holiday_name",
        "is_holiday",
    )
