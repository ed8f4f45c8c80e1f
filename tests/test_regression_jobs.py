"""Regression jobs on the small tables, and segments whose labels differ by case."""

import datetime
import json
import math
import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from loadscope.operators.stats import regression_metric_columns
from loadscope.models import regressors
from loadscope.plans import meters, regression


def _r2(predictions):
    return predictions.where("split = 'test'").agg(*regression_metric_columns("actual", "predicted")).first()["r2"]


def test_boosting_keeps_up_with_least_squares(spark, data_dir):
    rows = regression.split_rows(spark, f"{data_dir}/sf0.01")
    fitted = lambda fitter: regression._fitted(rows, fitter)
    linear = _r2(fitted(regressors.least_squares))
    plain, penalized = fitted(regressors.boosted(0.0)), fitted(regressors.boosted(1.0))
    assert min(_r2(plain), _r2(penalized)) >= linear - 0.1
    assert _r2(plain) != _r2(penalized)


def test_restored_models_predict_the_same(spark, data_dir):
    out = regression.model_roundtrip(spark, f"{data_dir}/sf0.001")
    a, b = F.col("predicted_original"), F.col("predicted_restored")
    found = out.groupBy("model_type").agg(
        F.count(F.when(a.isNull() | b.isNull() | (F.abs(a - b) > 1e-12 * F.abs(a)), 1)).alias("wrong")
    ).collect()
    assert {r.model_type for r in found} == set(regressors.REGRESSORS)
    assert all(r.wrong == 0 for r in found)


def test_batch_scores_come_from_the_stored_model(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    regression.segment_regression(spark, folder)

    def refit(*_):
        raise AssertionError("the stored model was not used")

    monkeypatch.setattr(regression, "fit_segment_model", refit)
    assert regression.batch_predict(spark, folder).where("predicted IS NOT NULL").count() > 0


def test_segment_labels_may_differ_by_case(spark):
    days = [datetime.date(2020, 1, d) for d in (1, 2)]
    daily = spark.createDataFrame(
        [(days[0], "Std", 2_000_000, 2), (days[0], "std", 3_000_000, 1), (days[1], "Std", 4_000_000, 1), (days[1], None, 1, 1)],
        "day date, stdorToU string, micro_kwh long, meters long",
    )
    got = {(r[1], r[2]): r[3] for r in meters.segment_load_long(daily, "tariff", "stdorToU").collect()}
    assert got == {("Std", days[0]): 1.0, ("std", days[0]): 3.0, ("Std", days[1]): 4.0, ("std", days[1]): None}


SECOND_SESSION = """
import json, sys
from loadscope.models.regressors import load_models
from loadscope.session import build_session
spark = build_session("local[2]", checkpoint_dir=sys.argv[1] + "/checkpoints")
models, scaling = load_models(spark, sys.argv[1] + "/models")
rows = spark.read.parquet(sys.argv[1] + "/rows")
found = {name: sorted(map(list, model.predict(rows, ["id"]).collect())) for name, model in models.items()}
print("RESULT" + json.dumps([found, list(scaling.first())]))
"""


def test_pivot_has_every_group(spark, tmp_path):
    """All three columns exist though no meter belongs to Comfortable; labels of other case are ignored."""
    stats = "1.0 energy_median, 1.0 energy_mean, 1.0 energy_max, 48 energy_count, 1.0 energy_std, 1.0 energy_min"
    spark.sql(f"""SELECT LCLid, day, energy_sum, {stats}, timestamp'2020-01-03' received_at FROM VALUES
        ('a', '2020-01-01', 4.0D), ('b', '2020-01-01', 6.0D), ('c', '2020-01-01', 9.0D), ('d', '2020-01-01', 7.0D),
        ('c', '2020-01-02', 8.0D), ('d', '2020-01-03', 7.0D) t(LCLid, day, energy_sum)""").write.parquet(f"{tmp_path}/meter_days.parquet")
    spark.sql("""SELECT *, 'Std' stdorToU, 'x' Acorn, 'f' file FROM VALUES ('a', 'Adversity'), ('b', 'Adversity'), ('c', 'Affluent'),
        ('d', 'affluent') t(LCLid, Acorn_grouped)""").write.parquet(f"{tmp_path}/households.parquet")
    got = meters.segment_load_pivot(spark, str(tmp_path))
    assert got.columns == ["day", "Adversity", "Comfortable", "Affluent"]
    assert sorted((r[0].day, *r[1:]) for r in got.collect()) == [(1, 5.0, None, 9.0), (2, None, None, 8.0)]
