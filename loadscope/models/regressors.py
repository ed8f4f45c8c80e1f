"""Regressors with one interface: fit on training rows, predict, save and restore.

A fitter is a function of (training rows, feature columns, label column) that
returns a fitted regressor. ``spark_estimator`` makes one of any
``pyspark.ml`` regression estimator.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.models import boosting, linear, network
from loadscope.models.knn import knn_predict

SEED = 42


class Regressor(Protocol):
    """A fitted model."""

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """``keys`` and ``predicted`` for every row."""

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the model to a new folder."""


Fitter = Callable[[DataFrame, list[str], str], Regressor]


@dataclass
class LinearModel:
    """An intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        value = F.lit(self.intercept)
        for name, weight in self.weights.items():
            value = value + F.lit(weight) * F.col(name)
        return rows.select(*keys, value.alias("predicted"))

    def save(self, path: str, spark: SparkSession) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").write.parquet(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> LinearModel:
        return cls(**json.loads(spark.read.parquet(path).first()[0]))


@dataclass
class SparkModel:
    """A fitted ``pyspark.ml`` pipeline."""

    pipeline: PipelineModel

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        return self.pipeline.transform(rows).select(*keys, F.col("prediction").alias("predicted"))

    def save(self, path: str, spark: SparkSession) -> None:
        self.pipeline.write().save(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> SparkModel:
        return cls(PipelineModel.read().session(spark).load(path))


@dataclass
class BoostedModel:
    """Boosted trees on a grid of binned features."""

    grid: boosting.BoostedGrid

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        return boosting.predict(self.grid, rows, keys)

    def save(self, path: str, spark: SparkSession) -> None:
        boosting.save(self.grid, path, spark)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> BoostedModel:
        return cls(boosting.load(path, spark))


@dataclass
class NetworkModel:
    """A feed-forward network on the given features."""

    features: list[str]
    weights: dict

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        return network.predict(self.weights, rows, self.features, keys)

    def save(self, path: str, spark: SparkSession) -> None:
        network.save({**self.weights, "feature_columns": self.features}, path, spark)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> NetworkModel:
        stored = network.load(path, spark)
        return cls(stored.pop("feature_columns"), stored)


@dataclass
class Neighbours:
    """The mean label of the nearest training rows, which are the model."""

    rows: DataFrame
    features: list[str]
    label: str

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        ties = [c for c in self.rows.columns if c not in (*self.features, self.label)]
        return knn_predict(self.rows, rows, self.features, keys, self.label, ties=ties)

    def save(self, path: str, spark: SparkSession) -> None:
        self.rows.withColumns({"_features": F.array(*map(F.lit, self.features)), "_target": F.lit(self.label)}).write.parquet(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> Neighbours:
        rows = spark.read.parquet(path)
        names = rows.select("_features", "_target").first()
        return cls(rows.drop("_features", "_target"), names[0], names[1])


KINDS = {kind.__name__: kind for kind in (LinearModel, SparkModel, BoostedModel, NetworkModel, Neighbours)}


def spark_estimator(estimator: Estimator) -> Fitter:
    """Fit any ``pyspark.ml`` regression estimator; its label and feature columns are set here."""

    def fit(train: DataFrame, features: list[str], label: str) -> SparkModel:
        own = estimator.copy({estimator.getParam("labelCol"): label, estimator.getParam("featuresCol"): "_features"})
        return SparkModel(Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features"), own]).fit(train))

    return fit


def least_squares(train: DataFrame, features: list[str], label: str) -> LinearModel:
    intercept, weights = linear.least_squares(linear.moments(train, features, label))
    return LinearModel(float(intercept), dict(zip(features, map(float, weights))))


def penalized(solve: Callable) -> Fitter:
    """Ridge or lasso with penalty 1 on the training rows' standardized features."""

    def fit(train: DataFrame, features: list[str], label: str) -> LinearModel:
        m = linear.moments(train, features, label)
        intercept, weights = solve(m, 1.0)
        mean, std = linear.standardization(m)
        return LinearModel(
            float(intercept - sum(weights * mean / std)), dict(zip(features, map(float, weights / std)))
        )

    return fit


def boosted(penalty: float) -> Fitter:
    return lambda train, features, label: BoostedModel(boosting.fit_boosted_grid(train, features, label, penalty=penalty))


def feed_forward(train: DataFrame, features: list[str], label: str) -> NetworkModel:
    return NetworkModel(features, network.fit_mlp_regressor(train, features, label, seed=SEED))


def random_forest(trees: int = 100, depth: int = 20) -> Fitter:
    return lambda train, features, label: spark_estimator(
        RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=SEED)
    )(train, features, label)


#: The regressors that comparisons fit, by the name they are reported under.
REGRESSORS: dict[str, Fitter] = {
    "LinearRegression": least_squares,
    "Ridge": penalized(linear.ridge),
    "Lasso": penalized(linear.lasso),
    "RandomForest": random_forest(),
    "GradientBoosting": boosted(0.0),
    "XGBoost (substitute: GradientBoosting)": boosted(1.0),
    "KNN": Neighbours,
    "NeuralNetwork": feed_forward,
}


def save_models(models: dict[str, Regressor], scaling: DataFrame, path: str) -> None:
    """Write models with the one-row feature statistics they were fitted with; the index comes last."""
    spark = scaling.sparkSession
    scaling.coalesce(1).write.parquet(f"{path}/scaling")
    index = []
    for place, (name, model) in enumerate(models.items()):
        model.save(f"{path}/{place}", spark)
        index.append((place, name, type(model).__name__))
    spark.createDataFrame(index, "place int, name string, kind string").coalesce(1).write.parquet(f"{path}/index")


def load_models(spark: SparkSession, path: str) -> tuple[dict[str, Regressor], DataFrame]:
    """The models and feature statistics that ``save_models`` wrote."""
    index = spark.read.parquet(f"{path}/index").orderBy("place").collect()
    models = {r["name"]: KINDS[r["kind"]].load(f"{path}/{r['place']}", spark) for r in index}
    return models, spark.read.parquet(f"{path}/scaling")
