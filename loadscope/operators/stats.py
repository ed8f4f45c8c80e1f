"""Distributed descriptive statistics: quantiles, box plots, correlation, errors.

Exact quantiles never gather a group's raw values into one buffer. Values
are first counted per (group, value) with a map-side combine, then each
group's value histogram is walked in order. The work of a group is bounded
by its number of distinct values (meter energies are reported at 0.001 kWh,
so that number is bounded by range over resolution, not by row count).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def _q_name(q: float) -> str:
    return "q_" + repr(q).replace(".", "_")


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often each non-null value occurs in its group, as ``_c``."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Linear-interpolated quantiles at position (n - 1) x q, plus n, per group.

    Returns ``keys``, ``n`` and one column per probability named ``q_<q>``.
    Null values are ignored; groups with no values are absent.
    """
    hist = value_counts(df, keys, value)
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ordered = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = hist.withColumns(
        {"_cum": F.sum("_c").over(ordered), "_n": F.sum("_c").over(part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))}
    ).withColumn("_first", F.col("_cum") - F.col("_c"))
    return _interpolated(walked, keys, value, probs)


def exact_quantiles_of_counts(counts: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """As ``exact_quantiles``, from the ``value_counts`` of few groups of any size.

    No task reads a whole group; ``counts`` is read twice.
    """
    in_range = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = ranges_with_quantiles(counts, keys, value, probs).withColumn(
        "_first", F.col("_start") + F.sum("_c").over(in_range) - F.col("_c")
    )
    return _interpolated(walked, keys, value, probs)


def ranges_with_quantiles(counts: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """The part of ``counts`` whose narrow ranges of values hold a quantile.

    There are 1024 ranges for each doubling of the value. ``_start`` counts the
    values of the group below the range, ``_n`` all of them.
    """
    v = F.col(value)
    # Doubles are at least 2 ** -1074; zero has no logarithm.
    magnitude = F.coalesce(F.floor((F.log2(F.abs(v)) + 1100) * 1024), F.lit(0))
    ranged = counts.withColumn("_range", F.signum(v) * magnitude)
    group = Window.partitionBy(*keys).orderBy("_range")
    up_to = lambda end: F.sum("_in").over(group.rowsBetween(Window.unboundedPreceding, end))
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in")).select(
        *keys, "_range", (up_to(Window.currentRow) - F.col("_in")).alias("_start"), up_to(Window.currentRow).alias("_end"),
        up_to(Window.unboundedFollowing).alias("_n"),
    )
    holds = lambda index: (F.col("_start") <= index) & (index < F.col("_end"))
    wanted = reduce(or_, [holds(index) for q in probs for index in _positions(q)[1:]])
    return ranged.join(F.broadcast(ranges.where(wanted)), [*keys, "_range"])


def _positions(q: float) -> tuple[Column, Column, Column]:
    """Position of quantile ``q`` among ``_n`` sorted values, and the whole indexes around it."""
    pos = (F.col("_n") - 1) * F.lit(q)
    return pos, F.floor(pos), F.least(F.floor(pos) + 1, F.col("_n") - 1)


def _interpolated(walked: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Quantiles from values that know the index of their first occurrence, ``_first``."""
    aggs = [F.first("_n").alias("n")]
    for q in probs:
        pos, lo_idx, hi_idx = _positions(q)
        aggs += [
            F.max(F.when(F.col("_first") <= lo_idx, F.col(value))).alias(f"_lo{_q_name(q)}"),
            F.max(F.when(F.col("_first") <= hi_idx, F.col(value))).alias(f"_hi{_q_name(q)}"),
            F.first(pos - lo_idx).alias(f"_fr{_q_name(q)}"),
        ]
    grouped = walked.groupBy(*keys).agg(*aggs)
    out = [*(F.col(k) for k in keys), F.col("n").cast("bigint").alias("n")]
    for q in probs:
        lo, hi, fr = (F.col(f"_lo{_q_name(q)}"), F.col(f"_hi{_q_name(q)}"), F.col(f"_fr{_q_name(q)}"))
        out.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(_q_name(q)))
    return grouped.select(*out)


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch; rank error at most n / accuracy."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_qs"),
    )
    return agg.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        *[F.col("_qs")[i].alias(_q_name(q)) for i, q in enumerate(probs)],
    )


def box_stats(df: DataFrame, keys: list[str], value: str, approx: bool = False) -> DataFrame:
    """Quartiles, Tukey whiskers (1.5 IQR) and outlier counts per group of a day-grain table."""
    quart = (approx_quantiles if approx else exact_quantiles)(df, keys, value, QUARTILES)
    return _with_whiskers(quart, df.where(F.col(value).isNotNull()).withColumn("_c", F.lit(1)), keys, value)


def box_stats_of_counts(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """As ``box_stats``, from the ``value_counts`` of few groups of any size; reads them three times."""
    return _with_whiskers(exact_quantiles_of_counts(counts, keys, value, QUARTILES), counts, keys, value)


def _with_whiskers(quart: DataFrame, counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box statistics from quartiles and the values that occur ``_c`` times.

    The whiskers are the most extreme values inside the fences, found by a
    grouped pass over the values with the fences, one row per group, joined on.
    """
    quart = quart.select(
        *keys,
        "n",
        F.col(_q_name(0.25)).alias("q1"),
        F.col(_q_name(0.5)).alias("median"),
        F.col(_q_name(0.75)).alias("q3"),
    ).withColumns(
        {
            "_lo_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    fences = quart.select(*keys, "_lo_fence", "_hi_fence")
    vals = counts.select(*keys, value, "_c")
    # Null group keys never match here; callers drop them beforehand.
    tagged = vals.join(F.broadcast(fences), keys, "inner") if keys else vals.crossJoin(F.broadcast(fences))
    v = F.col(value)
    whisk = tagged.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")), F.col("_c")).otherwise(0)).alias("outliers"),
    )
    joined = quart.join(whisk, keys, "inner") if keys else quart.crossJoin(whisk)
    return joined.select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are non-null; null if n < 2 or constant."""
    return F.try_divide(
        F.regr_sxy(F.col(y), F.col(x)),
        F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))),
    )


def regression_metric_columns(actual: str, predicted: str) -> list[Column]:
    """n, mse, rmse, mae, r2 aggregates over rows with both values present.

    r2 = 1 - SSE / SST; for constant actuals it is 1 when SSE is 0, else 0.
    """
    a, p = F.col(actual), F.col(predicted)
    both = a.isNotNull() & p.isNotNull()
    err = F.when(both, a - p)
    a_used = F.when(both, a)
    sse = F.sum(err * err)
    n = F.count(err)
    sst = F.var_pop(a_used) * n
    r2 = F.when(sst > 0, F.lit(1.0) - sse / sst).when(sse == 0, F.lit(1.0)).when(n > 0, F.lit(0.0))
    return [
        n.cast("bigint").alias("n"),
        F.avg(err * err).alias("mse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        r2.alias("r2"),
    ]
