"""Squared-loss gradient-boosted trees fitted on a grid of binned features.

With squared loss a tree needs only the number of rows and the sum of their
labels in each cell of the grid. One Spark aggregate gives both, whatever the
size of the table; the trees are then grown on that bounded summary.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf, prod

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class BoostedGrid:
    """The bin borders of each feature and the prediction of each cell."""

    features: list[str]
    splits: list[list[float]]
    scores: list[float]


def _borders(train: DataFrame, feature: str, bins: int) -> list[float]:
    """Borders halfway between the feature's values, or its quantiles if there are many."""
    steps = [i / bins for i in range(bins + 1)]
    found = train.agg(F.percentile_approx(feature, steps, 100 * bins)).first()[0] or [0.0]
    values = sorted(set(map(float, found)))
    return [-inf, *([(a + b) / 2 for a, b in zip(values, values[1:])] or values), inf]


def _with_cell(df: DataFrame, features: list[str], splits: list[list[float]]) -> DataFrame:
    bins = [f"_bin_{i}" for i in range(len(features))]
    binned = Bucketizer(inputCols=features, outputCols=bins, splitsArray=splits).transform(df)
    cell = F.lit(0)
    for column, borders in zip(bins, splits):
        cell = cell * (len(borders) - 1) + F.col(column).cast("int")
    return binned.withColumn("_cell", cell).drop(*bins)


def _grow(rows, rest, score, box: tuple, depth: int, rate: float, penalty: float) -> None:
    """Grow one tree inside ``box`` and add its leaves, times ``rate``, to ``score``."""
    n, r = rows[box], rest[box]
    best, cut = r.sum() ** 2 / (n.sum() + penalty) + 1e-12, None
    for axis in range(n.ndim) if depth else ():
        others = tuple(a for a in range(n.ndim) if a != axis)
        left_n, left_r = np.cumsum(n.sum(axis=others))[:-1], np.cumsum(r.sum(axis=others))[:-1]
        right_n, right_r = n.sum() - left_n, r.sum() - left_r
        usable = (left_n > 0) & (right_n > 0)
        if usable.any():
            gain = np.full(len(left_n), -inf)
            gain[usable] = (
                left_r[usable] ** 2 / (left_n[usable] + penalty) + right_r[usable] ** 2 / (right_n[usable] + penalty)
            )
            if gain.max() > best:
                best, cut = gain.max(), (axis, box[axis].start + int(gain.argmax()) + 1)
    if cut is None:
        score[box] += rate * r.sum() / (n.sum() + penalty)
        return
    axis, at = cut
    for side in (slice(box[axis].start, at), slice(at, box[axis].stop)):
        _grow(rows, rest, score, (*box[:axis], side, *box[axis + 1 :]), depth - 1, rate, penalty)


def fit_boosted_grid(
    train: DataFrame, features: list[str], label: str, rounds: int = 100, rate: float = 0.1,
    depth: int = 3, penalty: float = 0.0, bins: int = 128,
) -> BoostedGrid:
    """Boost ``rounds`` trees from the training mean; ``penalty`` is the L2 leaf penalty.

    Every tree, the first included, enters at ``rate``. The grid has at most
    ``bins`` cells along each feature, so this suits a handful of features.
    """
    splits = [_borders(train, f, bins) for f in features]
    shape = tuple(len(s) - 1 for s in splits)
    cells = _with_cell(train, features, splits).groupBy("_cell").agg(F.count(label).alias("n"), F.sum(label).alias("y"))
    rows, total = np.zeros(prod(shape)), np.zeros(prod(shape))
    for cell, n, y in cells.where("n > 0").collect():
        rows[cell], total[cell] = n, y
    if not rows.any():
        raise ValueError("no training rows")
    rows, total = rows.reshape(shape), total.reshape(shape)
    score = np.full(shape, total.sum() / rows.sum())
    for _ in range(rounds):
        _grow(rows, total - rows * score, score, tuple(slice(0, k) for k in shape), depth, rate, penalty)
    return BoostedGrid(features, splits, score.ravel().tolist())


def predict(model: BoostedGrid, df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``predicted`` for every row of ``df``."""
    scores = df.sparkSession.createDataFrame(list(enumerate(model.scores)), "_cell int, predicted double")
    return _with_cell(df, model.features, model.splits).join(scores, "_cell", "left").select(*keys, "predicted")


def save(model: BoostedGrid, path: str, spark: SparkSession) -> None:
    row = [(model.features, model.splits, model.scores)]
    schema = "features array<string>, splits array<array<double>>, scores array<double>"
    spark.createDataFrame(row, schema).write.parquet(path)


def load(path: str, spark: SparkSession) -> BoostedGrid:
    return BoostedGrid(*spark.read.parquet(path).select("features", "splits", "scores").first())
