"""Daily fleet load normalized by active meters.

The normalized load of a day is total kWh over the number of meters that
reported that day. Dividing by active meters removes the bias of a fleet
that grows while meters enrol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Y = "avg_kwh_per_household_per_day"

# Energies are totalled as integer micro-kWh. Readings carry at most 0.001
# kWh of precision, so the integer sum is exact: totals do not depend on
# the order in which partitions are combined, and equal loads stay equal
# (which matters for the tie-aware tier ranks).
MICRO_KWH = 1_000_000


def kwh_total(col: str = "energy_sum"):
    """Exact total of an energy column, null when all values are null."""
    return F.sum(F.round(F.col(col) * MICRO_KWH).cast("long")).cast("double") / MICRO_KWH


def normalized_load(readings: DataFrame, keys: list[str], approx_rsd: float | None = None) -> DataFrame:
    """Total kWh, active meters and their ratio per ``keys``.

    ``readings`` must hold one row per (LCLid, day), as ``current_readings``
    returns, so counting rows counts distinct meters without a distinct
    aggregate. A reading with null energy still counts its meter as active;
    a day whose energies are all null totals 0.

    ``approx_rsd`` switches to an HyperLogLog distinct count for inputs that
    still carry repeats (the approximate daily load).
    """
    if approx_rsd is None:
        active = F.count("LCLid")
    else:
        active = F.approx_count_distinct("LCLid", rsd=approx_rsd)
    return (
        readings.groupBy(*keys)
        .agg(
            F.coalesce(kwh_total("energy_sum"), F.lit(0.0)).alias("total_kwh_per_day"),
            active.cast("bigint").alias("num_active_households"),
        )
        .withColumn(Y, F.try_divide(F.col("total_kwh_per_day"), F.col("num_active_households")))
    )


def daily_load(readings: DataFrame) -> DataFrame:
    return normalized_load(readings, ["day"]).select(
        "day", "total_kwh_per_day", "num_active_households", Y
    )


def with_households(readings: DataFrame, households: DataFrame, how: str = "left") -> DataFrame:
    """Attach household attributes by meter.

    The household table grows with the fleet, so no broadcast is forced:
    AQE broadcasts it when its measured size is small and otherwise keeps a
    shuffle join on LCLid. The readings side has one row per meter-day, so
    no meter is hot.
    """
    dims = households.select("LCLid", "stdorToU", "Acorn", "Acorn_grouped", "file")
    return readings.join(dims, "LCLid", how)


def daily_load_by(readings: DataFrame, households: DataFrame, segment: str, values: list[str] | None) -> DataFrame:
    """Daily load per segment value (``Acorn_grouped`` or ``stdorToU``).

    Readings are inner-joined to households; only non-null segment values
    (restricted to ``values`` when given) are kept. The filter is applied to
    the household side before the join so that it prunes the join input.
    """
    dims = households.select("LCLid", segment).where(F.col(segment).isNotNull())
    if values is not None:
        dims = dims.where(F.col(segment).isin(values))
    joined = readings.select("LCLid", "day", "energy_sum").join(dims, "LCLid", "inner")
    return normalized_load(joined, ["day", segment]).select(
        "day", segment, "total_kwh_per_day", "num_active_households", Y
    )


def daily_load_by_before_latest(readings: DataFrame, households: DataFrame, segment: str, values: list[str] | None) -> DataFrame:
    """``daily_load_by`` without the latest day on which any meter reported, from one pass over the readings.

    Meters without a segment stay, as a segment of their own, until that day is known.
    """
    dims = households.select("LCLid", segment)
    if values is not None:
        dims = dims.where(F.col(segment).isin(values))
    joined = readings.select("LCLid", "day", "energy_sum").join(dims, "LCLid", "left")
    # One row per day and segment, whatever the fleet's size.
    latest = F.max("day").over(Window.partitionBy(F.lit(0)))
    return (
        normalized_load(joined, ["day", segment]).withColumn("_latest_day", latest)
        .where(F.col(segment).isNotNull() & (F.col("day") < F.col("_latest_day")))
        .select("day", segment, "total_kwh_per_day", "num_active_households", Y)
    )


def drop_latest_day(load: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Rows before the latest day of ``reference`` (default: of ``load``).

    The latest day is usually partial. Its value is one scalar from a
    day-grain table, joined back as a one-row broadcast.
    """
    ref = load if reference is None else reference
    latest = ref.agg(F.max("day").alias("_latest_day"))
    return (
        load.join(F.broadcast(latest), how="inner", on=F.col("day") < F.col("_latest_day"))
        .drop("_latest_day")
    )
