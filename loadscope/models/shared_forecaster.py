"""One next-day forecaster for all households, also for those enrolled after its training."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.functions.calendar import ACORN_GROUPS
from loadscope.operators.households import rank_from_greatest
from loadscope.operators.stats import regression_metric_columns
from loadscope.session import path_exists, ship_package

WEATHER = ["temperatureHigh", "temperatureLow", "humidity", "windSpeed"]
HISTORY_DAYS = 24
#: Holiday, months, weekdays, ACORN groups and tariffs.
N_FLAGS = 1 + 12 + 7 + len(ACORN_GROUPS) + 2
#: Weights of the squared coefficients to choose from; the last leaves only the recent mean.
PENALTIES = (0.01, 0.3, 10.0, 1e6)


def unbroken_histories(readings: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Measured readings whose meter was measured on each of the ``days`` days before.

    ``history`` holds those values, oldest first. No history spans a missing day.
    """
    before = Window.partitionBy("LCLid").orderBy("day").rowsBetween(-days, -1)
    return (
        readings.where("energy_sum IS NOT NULL")
        .withColumns({"history": F.collect_list("energy_sum").over(before), "since": F.min("day").over(before)})
        .where((F.size("history") == days) & (F.col("since") == F.date_sub("day", days)))
        .drop("since")
    )


def with_known_facts(samples: DataFrame, weather: DataFrame, holidays: DataFrame, households: DataFrame) -> DataFrame:
    """Add the day's weather and calendar and the household's attributes; what is missing drops no row."""
    found = [c for c in WEATHER if c in weather.columns]
    # Weather and holidays have at most one row per calendar day.
    joined = (
        samples.join(F.broadcast(weather.select("day", *found)), "day", "left")
        .join(F.broadcast(holidays.select("day", F.lit(1.0).alias("is_holiday"))), "day", "left")
        .join(households.select("LCLid", "Acorn_grouped", "stdorToU"), "LCLid", "left")
    )
    flags = [
        F.coalesce("is_holiday", F.lit(0.0)),
        *[(F.month("day") == m).cast("double") for m in range(1, 13)],
        *[(F.weekday("day") == d).cast("double") for d in range(7)],
        *[F.col("Acorn_grouped").eqNullSafe(g).cast("double") for g in ACORN_GROUPS],
        *[F.col("stdorToU").eqNullSafe(t).cast("double") for t in ("Std", "ToU")],
    ]
    return joined.select("LCLid", "day", "energy_sum", "history", F.array(*flags).alias("flags"), *found)


def held_out_households(samples: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The ``fraction`` (rounded up) of the households in ``samples`` with the greatest seeded hash."""
    draw = F.xxhash64(F.lit(seed), "LCLid")
    drawn = samples.select("LCLid").distinct().select("LCLid", draw.alias("draw"), F.lit(0).alias("all"))
    ranked = rank_from_greatest(drawn, "all", "draw", "place", band=2.0**50)
    return ranked.where(F.col("place") <= F.ceil(F.lit(drawn.count()) * F.lit(fraction) - F.lit(1e-9))).select("LCLid")


def _products(weather: list[str]):
    """Sums of products of all features and the change, of judged and other households, for each task.

    A row holds each history and reading as shares of the history's mean, so
    large and small households share one model, and counts with the square of
    that mean, so errors count in kWh. Missing weather is 0 with a flag beside
    it, which leaves the value to fill in open. The last sums are of the bare rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            lists = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            history = lists("history")
            recent = history.mean(axis=1)
            known = np.array([column(c).astype(float) for c in weather]).reshape(len(weather), -1).T
            missing = np.isnan(known)
            rows = np.column_stack([history, lists("flags"), np.where(missing, 0, known), missing, np.ones(len(recent)), column("energy_sum")])
            judged = column("judged").astype(bool)
            for part in (False, True):
                used = (recent != 0) & (judged == part)
                mean, x = recent[used, None], rows[used]
                x[:, : history.shape[1]] /= mean
                x[:, -1:] = x[:, -1:] / mean - 1
                totals[part] = totals.get(part, 0) + np.vstack([(x * mean * mean).T @ x, x.sum(axis=0)])
        for part, sums in totals.items():
            yield pa.RecordBatch.from_pydict({
                "judged": [part] * len(sums), "place": pa.array(range(len(sums)), pa.int32()), "sums": sums.tolist(),
            })

    return add


def _ridge(sums: np.ndarray, n_weather: int, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, means and deviations of the features, from the sums of ``_products``.

    Features are centred, and the penalty is on coefficients of scaled ones.
    """
    products, bare = sums[:-1], sums[-1]
    centre = _centred(bare, n_weather)
    total = products[-2, -2]
    h, mean = centre.T @ products @ centre / total, products[-2] @ centre / total
    variance = np.maximum(np.diag(h) - mean * mean, 0)
    varies = variance[:-1] > 1e-12
    coefficients = np.zeros(len(varies))
    spread = max(np.sqrt(variance[-1]), 1e-9)
    coefficients[varies] = np.linalg.solve(
        h[:-1, :-1][np.ix_(varies, varies)] + np.diag(penalty / spread * variance[:-1][varies]), h[:-1, -1][varies]
    )
    return coefficients, -centre[-2, :-1], np.sqrt(variance[:-1])


def _centred(bare: np.ndarray, n_weather: int) -> np.ndarray:
    """Turns rows of ``_products`` into features less their means, missing weather filled with its mean, and the change."""
    size = len(bare) - 2 - n_weather
    turn = np.zeros((len(bare), size + 1))
    turn[:size, :size], turn[-1, -1] = np.eye(size), 1
    means = bare[:size] / bare[-2]
    for k in range(n_weather):
        place, flag = size - n_weather + k, size + k
        means[place] = bare[place] / max(bare[-2] - bare[flag], 1)
        turn[flag, place] = means[place]
    turn[-2, :size] = -means
    return turn


def fit_best(train: DataFrame, penalties: tuple[float, ...] = PENALTIES) -> dict | None:
    """Ridge regression of the change from a household's recent mean; None without any row.

    The penalty draws forecasts towards the recent mean where few households
    were seen. Chosen is the one that forecasts best for training households
    left out of a first fit. All fits come from sums of products that one pass
    over the rows gathers. The model holds the scaling statistics and what
    fills in for missing weather; without any weather a column has no effect.
    """
    ship_package(train.sparkSession)
    weather = [c for c in WEATHER if c in train.columns]
    judges = held_out_households(train, seed=7).withColumn("judged", F.lit(True)).checkpoint()
    parts = (
        train.join(judges, "LCLid", "left")
        .select("energy_sum", "history", "flags", F.coalesce("judged", F.lit(False)).alias("judged"), *weather)
        .mapInArrow(_products(weather), "judged boolean, place int, sums array<double>")
    )
    size = HISTORY_DAYS + N_FLAGS + 2 * len(weather) + 2
    added = parts.groupBy("judged", "place").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)]).alias("sums"))
    rows = sorted(added.collect(), key=lambda r: r["place"])
    sums = {part: np.array([r["sums"] for r in rows if r["judged"] == part]) for part in (False, True)}
    sums = {part: s for part, s in sums.items() if len(s) and s[-1, -2]}
    if not sums:
        return None
    errors = {}
    for penalty in penalties if False in sums else ():
        found = np.append(-_ridge(sums[False], len(weather), penalty)[0], 1)
        miss = _centred(sums[False][-1], len(weather)) @ found
        errors[penalty] = miss @ sums[True][:-1] @ miss if True in sums else 0.0
    best = min(errors, key=errors.get, default=penalties[-1])
    coefficients, means, deviations = _ridge(sum(sums.values()), len(weather), best)
    return {
        "weather": weather, "penalty": best, "coefficients": coefficients.tolist(), "means": means.tolist(),
        "deviations": deviations.tolist(),
    }


def predict(model: dict | None, samples: DataFrame) -> DataFrame:
    """Add ``predicted`` in kWh; without a model it is the mean of the history."""
    recent = F.aggregate("history", F.lit(0.0), lambda total, kwh: total + kwh) / F.size("history")
    relative = samples.withColumn("recent", recent)
    if model is None:
        return relative.withColumn("predicted", F.col("recent"))
    weights, means, weather = model["coefficients"], model["means"], model["weather"]
    first = len(weights) - len(weather)
    known = [F.coalesce(F.nanvl(c, F.lit(None)), F.lit(means[first + k])) for k, c in enumerate(weather)]
    dot = lambda values, by: F.aggregate(
        F.zip_with(values, F.array(*map(F.lit, by)), lambda v, w: v * w), F.lit(0.0), lambda total, part: total + part
    )
    facts = dot(F.concat("flags", F.array(*known)) if known else F.col("flags"), weights[HISTORY_DAYS:])
    change = F.lit(1 - float(np.dot(weights, means))) + facts
    predicted = F.col("recent") * change + dot(F.col("history"), weights[:HISTORY_DAYS])
    return relative.withColumn("predicted", F.when(F.col("recent") == 0, F.lit(0.0)).otherwise(predicted))


class ForecasterLog:
    """Saved forecasters with their test scores in kWh; each training adds one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, model: dict, tested: DataFrame) -> None:
        """Save ``model``, then log it with the errors of ``predicted`` against ``actual``."""
        path = f"{self.path}/models/{uuid.uuid4().hex}"
        self.spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.text(path)
        tested.agg(*regression_metric_columns("actual", "predicted")).select(
            F.lit(path).alias("path"), F.current_timestamp().alias("trained_at"), "mse", "rmse", "mae", "r2"
        ).write.mode("append").parquet(f"{self.path}/scores")

    def scores(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/scores")

    def latest(self) -> dict | None:
        if not path_exists(self.spark, f"{self.path}/scores"):
            return None
        return json.loads(self.spark.read.text(self.scores().orderBy(F.desc("trained_at")).first()["path"]).first()[0])
