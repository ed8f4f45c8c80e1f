"""Replaying three-day forecasts from every past month end.

For every cutoff a linear forecaster is fitted on the days up to it and no
others. Fits share their work: the sums behind the normal equations are taken
once for each month and then run over the months, so all cutoffs of all series
are fitted in one pass over the loads.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.functions.calendar import ACORN_GROUPS
from loadscope.operators.load import Y
from loadscope.plans import base

HORIZONS = 3
#: Rows that a forecast looks back on, and rows that a cutoff must have.
LOOK_BACK = 14
MIN_ROWS = 51
#: The fit leans towards repeating the last load as much as this many samples would.
PRIOR_SAMPLES = 10.0
FEATURES = 5
PAIRS = list(combinations_with_replacement(range(FEATURES), 2))


def fleet_and_group_series(spark: SparkSession, folder: str) -> DataFrame:
    """(series, day, load) of the whole fleet and of each ACORN group, without the latest day."""
    fleet = base.load_trimmed(spark, folder).select(F.lit("all").alias("series"), "day", F.col(Y).alias("load"))
    groups = base.load_by_group_trimmed(spark, folder)
    groups = groups.where(F.col("Acorn_grouped").isin(ACORN_GROUPS))
    return fleet.unionByName(groups.select(F.col("Acorn_grouped").alias("series"), "day", F.col(Y).alias("load")))


def _outlook(series: DataFrame) -> DataFrame:
    """Each row with what a forecast from it would see, and what then came, for each horizon.

    All features are changes from the row's own load: to the load one and two
    weeks before the target, to the previous load, and to two trailing means.
    """
    rows = Window.partitionBy("series").orderBy("day")
    back = lambda n: F.lag("load", n).over(rows)
    mean = lambda n: F.avg("load").over(rows.rowsBetween(1 - n, 0))

    def horizon(h: int) -> Column:
        seen = [back(7 - h), back(14 - h), back(1), mean(7), mean(LOOK_BACK)]
        return F.struct(
            F.lit(h).alias("horizon"), F.lead("day", h).over(rows).alias("target_day"),
            F.lead("load", h).over(rows).alias("actual"), F.array(*[s - F.col("load") for s in seen]).alias("x"),
        )

    return series.select(
        "series", "day", "load", F.row_number().over(rows).alias("n"),
        F.array(*[horizon(h) for h in range(1, HORIZONS + 1)]).alias("ahead"),
    )


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forecast of each row from its sums; a row per series, cutoff and horizon."""
    for rows in batches:
        sums = np.stack(rows["sums"].to_numpy()) if len(rows) else np.zeros((0, len(PAIRS) + FEATURES + 1))
        square = np.zeros((len(rows), FEATURES, FEATURES))
        for k, (i, j) in enumerate(PAIRS):
            square[:, i, j] = square[:, j, i] = sums[:, k]
        size = np.trace(square, axis1=1, axis2=2) / FEATURES / np.maximum(sums[:, -1], 1)
        square += (PRIOR_SAMPLES * size + 1e-9)[:, None, None] * np.eye(FEATURES)
        weights = np.linalg.solve(square, sums[:, len(PAIRS) : -1, None])[:, :, 0]
        seen = np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, FEATURES))
        out = rows.drop(columns=["sums", "x"])
        out["predicted_kwh"] = rows["persistence_kwh"] + (weights * seen).sum(axis=1)
        yield out


def backtest(series: DataFrame) -> DataFrame:
    """Forecast the three rows after every month end of each series (series, day, load).

    A month end counts for a series with at least ``MIN_ROWS`` rows up to it,
    whether or not it has a row on that day; horizons count rows, not days.
    Next to each forecast stands the last load before the cutoff.
    """
    rows = _outlook(series)
    month = lambda day: F.last_day(day).alias("cutoff_day")
    x, change = F.col("x"), F.col("actual") - F.col("load")
    terms = [x[i] * x[j] for i, j in PAIRS] + [x[i] * change for i in range(FEATURES)] + [F.lit(1.0)]
    names = [f"s{k}" for k in range(len(terms))]
    samples = rows.where(F.col("n") >= LOOK_BACK).select("series", "load", F.inline("ahead")).where("actual IS NOT NULL")
    monthly = samples.groupBy("series", "horizon", month("target_day")).agg(*[F.sum(t).alias(n) for t, n in zip(terms, names)])
    latest = rows.groupBy("series", month("day")).agg(F.max_by(F.struct("n", "load", "ahead"), "day").alias("latest"))
    so_far = Window.partitionBy("series", "horizon").orderBy("cutoff_day")
    known = (
        _month_ends(series).join(monthly, ["series", "horizon", "cutoff_day"], "left")
        .join(latest, ["series", "cutoff_day"], "left")
        .select(
            "series", "horizon", "cutoff_day", F.last("latest", ignorenulls=True).over(so_far).alias("latest"),
            F.array(*[F.coalesce(F.sum(n).over(so_far), F.lit(0.0)) for n in names]).alias("sums"),
        )
        .withColumn("ahead", F.get("latest.ahead", F.col("horizon") - 1))
        .where((F.col("latest.n") >= MIN_ROWS) & F.col("ahead.target_day").isNotNull())
    )
    return known.select(
        "series", "cutoff_day", "horizon", F.col("ahead.target_day").alias("day"), F.col("ahead.actual").alias("actual_kwh"),
        F.col("latest.load").alias("persistence_kwh"), F.col("ahead.x").alias("x"), "sums",
    ).mapInPandas(
        _solve,
        "series string, cutoff_day date, horizon int, day date, actual_kwh double, persistence_kwh double, predicted_kwh double",
    )


def _month_ends(series: DataFrame) -> DataFrame:
    """Every month end from a series' first month to its last, for each horizon."""
    span = series.groupBy("series").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    months = F.sequence(F.trunc("first", "MM"), F.trunc("last", "MM"), F.expr("interval 1 month"))
    return span.select("series", F.explode(months).alias("month")).select(
        "series", F.last_day("month").alias("cutoff_day"), F.explode(F.sequence(F.lit(1), F.lit(HORIZONS))).alias("horizon")
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Three-day forecasts of the fleet and each ACORN group as they would have been made."""
    return backtest(fleet_and_group_series(spark, folder))
