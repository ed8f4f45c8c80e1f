"""Row-frame window operators over series keyed by ``keys`` and ordered by day.

Every operator takes ``keys``: an empty list treats the table as one series
(only sensible for day-grain tables, whose size is bounded by the
calendar); ``["LCLid"]`` runs the same logic for every meter at once, each
meter's rows in their own window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _part(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def trailing_mean(df: DataFrame, keys: list[str], order: str, value: str, width: int, name: str) -> DataFrame:
    """Mean of the ``width`` rows ending at each row; null unless all are present and non-null."""
    frame = _part(keys).orderBy(order).rowsBetween(1 - width, 0)
    return df.withColumn(name, F.when(F.count(value).over(frame) == width, F.avg(value).over(frame)))


def average_rank(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``_r2`` (twice the tie-averaged rank) and ``_n`` (non-null count) per group.

    Ties share the mean of their ranks. Null values get null ``_r2``. Using
    twice the rank keeps the tier cut-offs exact integer comparisons. All counts
    share one ordering, so a series is sorted once.
    """
    ordered = _part(keys).orderBy(F.col(value).asc_nulls_last())
    up_to = lambda end: F.count(value).over(ordered.rangeBetween(Window.unboundedPreceding, end))
    return df.withColumns(
        {
            # Ties hold the ranks from ``rank`` to the number of values up to them.
            "_r2": F.when(F.col(value).isNotNull(), F.rank().over(ordered) + up_to(Window.currentRow)),
            "_n": up_to(Window.unboundedFollowing),
        }
    )


def percentile_and_level(df: DataFrame) -> DataFrame:
    """Percentile = average rank / n, and level 0 / 1 / 2 for thirds (right-closed)."""
    r2, n = F.col("_r2"), F.col("_n")
    level = F.when(3 * r2 <= 2 * n, 0).when(3 * r2 <= 4 * n, 1).when(r2.isNotNull(), 2)
    return df.withColumns(
        {"percentile": r2 / (2 * n), "consumption_level": level.cast("int")}
    ).drop("_r2", "_n")


def minmax_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per-series min and max of the non-null values, as ``_min`` and ``_max``."""
    whole = _part(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({"_min": F.min(value).over(whole), "_max": F.max(value).over(whole)})


def minmax_scaled(value: Column) -> Column:
    """(x - min) / (max - min), 0 for a constant series; needs ``_min``/``_max``."""
    span = F.col("_max") - F.col("_min")
    return F.when(value.isNull(), None).when(span == 0, F.lit(0.0)).otherwise((value - F.col("_min")) / span)


def minmax_restored(scaled: Column) -> Column:
    return scaled * (F.col("_max") - F.col("_min")) + F.col("_min")


def sliding_windows(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    width: int,
    ahead: int,
    omit_last: bool,
    train_fraction: float,
    skip_gaps: bool = False,
) -> DataFrame:
    """Samples of ``width`` consecutive rows and the value ``ahead`` rows after the last.

    Sample i uses rows i .. i+width-1 and targets row i+width-1+ahead. With
    ``omit_last`` the final possible sample is left out (the forecasting
    convention of the three-day job). The first floor(train_fraction x
    samples) samples of each series are 'train', the rest 'test'. ``value``
    may be an array of features. With ``skip_gaps`` only samples whose rows lie
    on consecutive days count; ``order`` must be a date with one row a day.

    Adds ``sample_index``, ``window`` (array), ``window_end_day``,
    ``target``, ``target_day`` and ``split``; one output row per sample.
    """
    ordered = _part(keys).orderBy(order)
    frame = ordered.rowsBetween(0, width - 1)
    shift = width - 1 + ahead
    indexed = df.withColumns(
        {
            "sample_index": (F.row_number().over(ordered) - 1).cast("int"),
            "_rows": F.count(F.lit(1)).over(_part(keys)),
            "window": F.collect_list(value).over(frame),
            "window_end_day": F.lead(order, width - 1).over(ordered),
            "target": F.lead(value, shift).over(ordered),
            "target_day": F.lead(order, shift).over(ordered),
        }
    )
    samples = F.col("_rows") - shift - (1 if omit_last else 0)
    kept = indexed.where(F.col("sample_index") < samples)
    if skip_gaps:
        unbroken = (F.datediff("window_end_day", order) == width - 1) & (F.datediff("target_day", order) == shift)
        kept = kept.where(unbroken).withColumns(
            {"sample_index": (F.row_number().over(ordered) - 1).cast("int"), "_rows": F.count(F.lit(1)).over(_part(keys))}
        )
        samples = F.col("_rows")
    n_train = F.floor(samples.cast("double") * F.lit(float(train_fraction)))
    return kept.withColumn(
        "split", F.when(F.col("sample_index") < n_train, "train").otherwise("test")
    ).drop("_rows")
