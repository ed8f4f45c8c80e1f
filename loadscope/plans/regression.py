"""Regression jobs on the daily feature table and the pooled fleet model.

Daily models predict normalized load from the holiday flag, the day's high
temperature and the season code. Closed-form fits (least squares, ridge,
lasso) solve small systems built from one distributed aggregate, and boosted
trees grow on such an aggregate; the forest uses Spark MLlib; neighbours use grid candidate joins; networks and the kernel
model train inside Spark tasks (see ``loadscope.models.network``).
"""

from __future__ import annotations

import logging

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions import calendar as cal
from loadscope.models import linear, network, regressors
from loadscope.models.knn import knn_predict
from loadscope.models.split import seeded_split, standardized, train_stats
from loadscope.operators import enrich
from loadscope.operators.load import Y, normalized_load
from loadscope.operators.stats import regression_metric_columns
from loadscope.plans import base
from loadscope.plans.profiles import enriched_readings
from loadscope.session import path_exists, run_dir, store_dir
from loadscope.sources.results import ResultsTable

FEATURES = ["is_holiday", "temperatureHigh", "season_code"]
Z = [f"z_{c}" for c in FEATURES]
KEYS = ["day", "temperatureMaxTime"]
SEGMENT_FEATURES = ["is_holiday", "temperatureHigh", "season_code", "acorn_code", "tou"]
SEED = 42
SCHEMA_VERSION = "1.0"
#: Scores of models that also know group and tariff, kept apart from the others.
SEGMENT_SCHEMA_VERSION = "segment-1.0"

PREDICTION_COLUMNS = ["day", "temperatureMaxTime", "split", "actual", "predicted"]


def regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feature rows with the three features and the target present."""
    feats = base.features(spark, folder)
    rows = feats.where(
        F.col("is_holiday").isNotNull() & F.col("temperatureHigh").isNotNull()
        & F.col("season").isNotNull() & F.col(Y).isNotNull()
    )
    return rows.select(
        *KEYS,
        F.col("is_holiday").cast("int").alias("is_holiday"),
        "temperatureHigh",
        cal.season_code("season").alias("season_code"),
        F.col(Y).alias("actual"),
    )


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Regression rows with the seeded split and training-standardized ``z_`` features.

    The result is checkpointed to the shared folder: every model of a
    comparison reads the same split without recomputing the inputs.
    """
    rows = seeded_split(regression_rows(spark, folder), KEYS, 0.2, SEED)
    scaled = standardized(rows, train_stats(rows, FEATURES), FEATURES)
    base_dir = run_dir(spark, "regression_split")
    scaled.write.mode("overwrite").parquet(base_dir)
    return spark.read.parquet(base_dir)


def _coefficients(spark: SparkSession, names: list[str], intercept: float, weights, n: int) -> DataFrame:
    rows = [("intercept", float(intercept), n)] + [(t, float(w), n) for t, w in zip(names, weights)]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint")


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    m = linear.moments(regression_rows(spark, folder), FEATURES, "actual")
    b, w = linear.least_squares(m)
    return _coefficients(spark, FEATURES, b, w, m.n)


def ridge_regression(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    m = linear.moments(regression_rows(spark, folder), FEATURES, "actual")
    b, w = linear.ridge(m, alpha)
    return _coefficients(spark, FEATURES, b, w, m.n)


def lasso_regression(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    m = linear.moments(regression_rows(spark, folder), FEATURES, "actual")
    b, w = linear.lasso(m, alpha)
    return _coefficients(spark, FEATURES, b, w, m.n)


def _with_predictions(rows: DataFrame, preds: DataFrame) -> DataFrame:
    """Attach test predictions; training rows keep a null prediction."""
    joined = rows.join(preds, KEYS, "left")
    return joined.select(
        *KEYS, "split", "actual",
        F.when(F.col("split") == "test", F.col("predicted")).alias("predicted"),
    )


def _fitted(rows: DataFrame, fitter: regressors.Fitter) -> DataFrame:
    """Rows with the test predictions of a regressor fitted on the training rows."""
    model = fitter(rows.where(F.col("split") == "train"), Z, "actual")
    return _with_predictions(rows, model.predict(rows.where(F.col("split") == "test"), KEYS))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(split_rows(spark, folder), regressors.random_forest())


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(split_rows(spark, folder), regressors.boosted(0.0))


def regularized_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees whose leaves shrink by an L2 penalty of 1."""
    return _fitted(split_rows(spark, folder), regressors.boosted(1.0))


def knn_regression(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    rows = split_rows(spark, folder)
    preds = knn_predict(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
                        Z, KEYS, "actual", k=k, exact=True)
    return _with_predictions(rows, preds)


def knn_regression_approx(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    rows = split_rows(spark, folder)
    preds = knn_predict(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
                        Z, KEYS, "actual", k=k, exact=False)
    return _with_predictions(rows, preds)


def support_vector_regression(spark: SparkSession, folder: str) -> DataFrame:
    rows = split_rows(spark, folder)
    model = network.fit_kernel_svr(rows.where(F.col("split") == "train"), Z, "actual", seed=SEED)
    return _with_predictions(rows, network.predict(model, rows.where(F.col("split") == "test"), Z, KEYS))


def mlp_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(split_rows(spark, folder), regressors.feed_forward)


SCORE_SCHEMA = (
    "model_type string, data_schema_version string, status string, train_rows long, test_rows long, "
    "mse double, rmse double, mae double, r2 double"
)


def compare_models(
    rows: DataFrame, features: list[str], version: str,
    more: dict[str, regressors.Fitter | Estimator] | None = None,
) -> tuple[DataFrame, dict[str, regressors.Regressor]]:
    """Fit every regressor on the training rows and score it on the test rows.

    ``rows`` have split, actual and ``features``. ``more`` adds regressors of
    the caller's own, ``pyspark.ml`` estimators or fitters, or replaces one by
    its name. One that fails is reported with status 'failed' and null scores
    and does not stop the others. Returns the scores and the fitted models.
    """
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    sizes = (train.count(), test.count())
    out, models = [], {}
    for name, fitter in {**regressors.REGRESSORS, **(more or {})}.items():
        try:
            fit = regressors.spark_estimator(fitter) if isinstance(fitter, Estimator) else fitter
            model = fit(train, features, "actual")
            keyed = test.withColumn("_row", F.monotonically_increasing_id())
            r = model.predict(keyed, ["_row", "actual"]).agg(*regression_metric_columns("actual", "predicted")).first()
            out.append((name, version, "ok", *sizes, r["mse"], r["rmse"], r["mae"], r["r2"]))
            models[name] = model
        except Exception:  # a model failure is reported, not raised
            logging.getLogger(__name__).exception("%s could not be fitted or scored", name)
            out.append((name, version, "failed", *sizes, None, None, None, None))
    return rows.sparkSession.createDataFrame(out, SCORE_SCHEMA), models


def log_scores(spark: SparkSession, folder: str, scores: DataFrame) -> None:
    """Fold the scores of fitted models into the results table of the folder."""
    runs = scores.where(F.col("status") == "ok").select(
        F.monotonically_increasing_id().alias("run_id"), "model_type", "data_schema_version",
        "mse", "rmse", "mae", "r2", F.current_timestamp().alias("logged_at"),
    )
    ResultsTable(spark, store_dir(spark, "model_scores", folder)).upsert(runs)


def regression_comparison(
    spark: SparkSession, folder: str, more: dict[str, regressors.Fitter | Estimator] | None = None
) -> DataFrame:
    """Eight regressors, and ``more``, on one split, scored on test rows and logged to a results table."""
    scores, _ = compare_models(split_rows(spark, folder), Z, SCHEMA_VERSION, more)
    log_scores(spark, folder, scores)
    return scores.drop("train_rows", "test_rows")


def segment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load per household of each day, ACORN group and tariff, with weather, season and holiday features.

    The weather table is joined as delivered, so a date that it has twice
    counts twice.
    """
    src = base.inputs(spark, folder)
    households = src.households().select("LCLid", "Acorn_grouped", "stdorToU").where(
        F.col("Acorn_grouped").isin(cal.ACORN_GROUPS) & F.col("stdorToU").isin("Std", "ToU")
    )
    loads = normalized_load(base.current_energy_only(spark, folder).join(households, "LCLid"), ["day", "Acorn_grouped", "stdorToU"])
    weather = enrich.weather_day(src.weather_days()).select("day", "temperatureMaxTime", "temperatureHigh")
    joined = base.before_latest_load_day(loads, spark, folder).join(F.broadcast(weather), "day").where("temperatureHigh IS NOT NULL")
    return enrich.with_holiday_flag(joined, src.bank_holidays()).select(
        "day", "temperatureMaxTime", "Acorn_grouped", "stdorToU",
        cal.acorn_code("Acorn_grouped").alias("acorn_code"), (F.col("stdorToU") == "ToU").cast("int").alias("tou"),
        F.col("is_holiday").cast("int").alias("is_holiday"), "temperatureHigh",
        cal.season_code(cal.season_of_day("day")).alias("season_code"), F.col(Y).alias("actual"),
    )


def segment_model_comparison(
    spark: SparkSession, folder: str, more: dict[str, regressors.Fitter | Estimator] | None = None
) -> DataFrame:
    """Compare regressors that know the ACORN group and tariff beside holiday, temperature and season."""
    rows = seeded_split(segment_days(spark, folder), [*KEYS, "Acorn_grouped", "stdorToU"], 0.2, SEED)
    path = run_dir(spark, "segment_split")
    standardized(rows, train_stats(rows, SEGMENT_FEATURES), SEGMENT_FEATURES).write.parquet(path)
    scores, _ = compare_models(spark.read.parquet(path), [f"z_{c}" for c in SEGMENT_FEATURES], SEGMENT_SCHEMA_VERSION, more)
    log_scores(spark, folder, scores)
    return scores


def segment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched meter-days of the three groups with a tariff, weather and holiday features."""
    src = base.inputs(spark, folder)
    enriched = enriched_readings(spark, folder)
    weather = enrich.weather_daily_mean(src.weather_days()).select("day", "temperatureHigh")
    joined = enriched.join(F.broadcast(weather), "day", "left")
    flagged = enrich.with_holiday_flag(joined, src.bank_holidays())
    return flagged.select(
        "LCLid", "day", "energy_sum", "Acorn_grouped", "stdorToU",
        F.col("is_holiday").cast("int").alias("is_holiday"),
        "temperatureHigh",
        cal.season_code("season").alias("season_code"),
        cal.acorn_code("Acorn_grouped").alias("acorn_code"),
        F.when(F.col("stdorToU") == "ToU", 1).when(F.col("stdorToU") == "Std", 0).alias("tou"),
    )


def fit_segment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled least squares over the whole fleet: one aggregate pass, a 6 x 6 solve."""
    rows = segment_rows(spark, folder).where(
        F.col("Acorn_grouped").isin(cal.ACORN_GROUPS) & F.col("stdorToU").isNotNull() & F.col("temperatureHigh").isNotNull()
    )
    m = linear.moments(rows, SEGMENT_FEATURES, "energy_sum")
    b, w = linear.least_squares(m)
    return _coefficients(spark, SEGMENT_FEATURES, b, w, m.n)


def _segment_model_path(spark: SparkSession, folder: str) -> str:
    return f"{store_dir(spark, 'segment_model', folder)}/coefficients"


def segment_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the pooled model and store its coefficients for ``batch_predict``."""
    coefficients = fit_segment_model(spark, folder)
    save_segment_model(coefficients, _segment_model_path(spark, folder))
    return coefficients


def save_segment_model(coefficients: DataFrame, path: str) -> None:
    coefficients.coalesce(1).write.mode("overwrite").parquet(path)


def score_segments(rows: DataFrame, model_path: str) -> DataFrame:
    """Score readings with stored coefficients (read, never refitted).

    The model is one row per term; it is pivoted to one row and broadcast.
    """
    spark = rows.sparkSession
    coef = spark.read.parquet(model_path)
    wide = coef.groupBy().pivot("term", ["intercept", *SEGMENT_FEATURES]).agg(F.first("coefficient"))
    wide = wide.select(*[F.col(t).alias(f"_c_{t}") for t in ["intercept", *SEGMENT_FEATURES]])
    scored = rows.crossJoin(F.broadcast(wide))
    pred = F.col("_c_intercept") + sum(F.col(f"_c_{t}") * F.col(t) for t in SEGMENT_FEATURES)
    return scored.select("LCLid", "day", "energy_sum", pred.alias("predicted"))


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every enriched reading with the model that ``segment_regression`` stored.

    Only when none was ever stored is that job run first.
    """
    path = _segment_model_path(spark, folder)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        segment_regression(spark, folder)
    return score_segments(segment_rows(spark, folder), path)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save every compared model with its scaling statistics, restore them, and score the same rows.

    The restoring session reads models and statistics from the files alone.
    """
    rows = split_rows(spark, folder)
    scaling = train_stats(rows, FEATURES)
    _, models = compare_models(rows, Z, SCHEMA_VERSION)
    root = run_dir(spark, "model_roundtrip")
    regressors.save_models(models, scaling, f"{root}/models")
    rows.select(*KEYS, *FEATURES).write.parquet(f"{root}/rows")

    def scored(session: SparkSession, models: dict, scaling: DataFrame, column: str) -> DataFrame:
        seen = standardized(session.read.parquet(f"{root}/rows"), scaling, FEATURES)
        for name, model in models.items():
            model.predict(seen, KEYS).select(
                F.lit(name).alias("model_type"), *KEYS, F.col("predicted").alias(column)
            ).write.mode("append").parquet(f"{root}/{column}")
        return spark.read.parquet(f"{root}/{column}")

    fresh = spark.newSession()
    original = scored(spark, models, scaling, "predicted_original")
    restored = scored(fresh, *regressors.load_models(fresh, f"{root}/models"), "predicted_restored")
    return original.join(restored, ["model_type", *KEYS])
