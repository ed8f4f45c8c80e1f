"""Clean meter readings: date validation, quarantine and latest-wins reduction.

A delivered record is valid when its ``day`` text, trimmed of outer spaces
and of an optional trailing `` 00:00:00``, is a real ``yyyy-MM-dd`` date.
Invalid records go to a quarantine table with a reason; valid ones become
clean readings with NaN energies turned into null.

The same (meter, day) can arrive many times. The current reading is the one
received last; ties on arrival time go to the larger ``energy_sum`` (null
lowest), then the larger ``energy_max``. That choice is an associative,
commutative maximum, so it can be applied batch by batch, in any order, and
re-applied, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.schemas import ENERGY_DOUBLES, READING_COLUMNS

#: A cast to DATE alone would also take other forms, and line breaks at the end.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalized_day_text(day) -> Column:
    """Day text with outer spaces and one trailing `` 00:00:00`` removed."""
    col = F.col(day) if isinstance(day, str) else day
    text, midnight = F.trim(col), " 00:00:00"
    return F.when(text.endswith(midnight), F.left(text, F.length(text) - len(midnight))).otherwise(text)


def parse_day(day) -> Column:
    """The delivered day as a DATE, or null when it is not a real yyyy-MM-dd date."""
    text = normalized_day_text(day)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def invalid_reason(day) -> Column:
    """Why a record's day is rejected, or null when it is valid."""
    col = F.col(day) if isinstance(day, str) else day
    return (
        F.when(col.isNull(), F.lit("null day"))
        .when(parse_day(col).isNull(), F.lit("unparsable day"))
    )


def nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def clean_readings(raw: DataFrame) -> DataFrame:
    """Valid records as clean readings; repeats are kept."""
    parsed = raw.withColumn("_day", parse_day("day"))
    return parsed.where(F.col("_day").isNotNull()).select(
        "LCLid",
        F.col("_day").alias("day"),
        *[nan_to_null(c) if c in ENERGY_DOUBLES else F.col(c) for c in READING_COLUMNS[2:]],
    )


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Invalid records with their raw values and a reason."""
    return raw.withColumn("reason", invalid_reason("day")).where(F.col("reason").isNotNull())


def arrival_order() -> Column:
    """Sort key deciding which of several records of a (meter, day) wins."""
    return F.struct(
        F.col("received_at"),
        F.col("energy_sum"),
        F.col("energy_max"),
        # Remaining columns only make the winner deterministic on full ties.
        F.col("energy_mean"),
        F.col("energy_median"),
        F.col("energy_min"),
        F.col("energy_std"),
        F.col("energy_count"),
    )


def by_meter_day(readings: DataFrame) -> DataFrame:
    """Readings with the records of each (LCLid, day) in one partition.

    Few records share a day, so combining them where they are read saves little
    and sorts whole input splits. A gateway's many records spread over its days.
    """
    return readings.repartition("LCLid", "day")


def current_energy(readings: DataFrame) -> DataFrame:
    """(LCLid, day, energy_sum) of the winning record, for jobs that need only energy.

    Ordering by (received_at, energy_sum, energy_max) picks the same
    energy_sum as the full rule, while the scan reads five columns and the
    aggregate carries a small struct, which holds the energy itself.
    """
    order = F.struct(F.col("received_at"), F.col("energy_sum"), F.col("energy_max"))
    winner = by_meter_day(readings).groupBy("LCLid", "day").agg(F.max(order).alias("_w"))
    return winner.select("LCLid", "day", F.col("_w.energy_sum").alias("energy_sum"))


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per (LCLid, day): the record that wins under ``arrival_order``.

    The sort key holds every column, so the winner is the key itself.
    """
    winner = by_meter_day(readings).groupBy("LCLid", "day").agg(F.max(arrival_order()).alias("_w"))
    return winner.select("LCLid", "day", *[F.col(f"_w.{c}").alias(c) for c in READING_COLUMNS[2:]])
