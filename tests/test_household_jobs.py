"""Household jobs next to reference SQL, brute force and held-out error."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.models import shared_forecaster as forecaster
from loadscope.operators import households as ops
from loadscope.operators.load import daily_load_by_before_latest
from loadscope.plans import household_jobs as jobs
from loadscope.session import store_dir
from oracle import assert_same, run_sql

CASES = [
    (jobs.complete_readings, jobs.COMPLETE_READINGS_SQL),
    (jobs.load_history, jobs.LOAD_HISTORY_SQL),
    (jobs.tariff_effect, jobs.TARIFF_EFFECT_SQL),
    (jobs.retrofit_targets, jobs.RETROFIT_TARGETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_same(job(spark, path).toPandas(), run_sql(path, sql), rtol=1e-8)


def _day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_missing_day_gets_the_usual_share_of_the_fleet(spark):
    rows = [("a", _day(0), 5.0), ("a", _day(1), None), ("a", _day(2), 5.0)]
    rows += [("b", _day(n), kwh) for n, kwh in enumerate([15.0, 8.0, 15.0])]
    rows += [("c", _day(40), 1.0), ("c", _day(42), 0.0), ("d", _day(9), None)]
    got = ops.fill_missing_days(spark.createDataFrame(rows, "LCLid string, day date, energy_sum double")).collect()
    filled = {(r["LCLid"], r["day"]): (r["energy_kwh"], r["status"]) for r in got if r["status"] != "measured"}
    assert filled == {("a", _day(1)): (4.0, "estimated"), ("c", _day(41)): (None, "unknown")}


def test_history_of_a_corrected_day(spark):
    at = lambda day: dt.datetime(2020, 5, day, 12)
    rows = [("a", 10.0, at(2)), ("b", 4.0, at(3)), ("a", 12.0, at(5)), ("a", 12.0, at(5)), ("b", None, at(7))]
    records = spark.createDataFrame(
        [(m, dt.date(2020, 5, 1), e, e, t) for m, e, t in rows],
        "LCLid string, day date, energy_sum double, energy_max double, received_at timestamp",
    )
    got = ops.load_as_known(records).orderBy("known_on").select("total_kwh_per_day", "num_active_households").collect()
    assert [tuple(r) for r in got] == [(10.0, 1), (14.0, 2), (16.0, 2), (12.0, 2)]


def test_rank_over_bands_with_ties_and_nulls(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["x", "y", None]), rng.choice([None, -1.5, 0.0, 0.25, 7.0, rng.uniform(-9, 9)])) for i in range(200)]
    got = ops.rank_from_greatest(spark.createDataFrame(rows, "id int, g string, v double"), "g", "v", "place").collect()
    want = {i: None if v is None else 1 + sum(h == g and w is not None and w > v for _, h, w in rows) for i, g, v in rows}
    assert {r["id"]: r["place"] for r in got} == want


def test_clusters_are_near_the_best_partition(spark):
    rng = np.random.default_rng(3)
    shapes = rng.uniform(0.5, 1.5, (9, 12))
    rows = [(f"m{i}", [float(x) for x in shape]) for i, shape in enumerate(shapes)] + [("none", None)]
    got = ops.cluster_profiles(spark.createDataFrame(rows, "LCLid string, profile array<double>")).toPandas()
    cost = lambda labels: sum(
        ((shapes[labels == c] - shapes[labels == c].mean(0)) ** 2).sum() for c in range(3) if (labels == c).any()
    )
    best = min(cost(np.array(labels)) for labels in itertools.product(range(3), repeat=9))
    assert (got["distance"].dropna() ** 2).sum() <= 1.1 * best
    assert got.set_index("LCLid").loc["none", ["cluster", "distance"]].isna().all()


def test_few_distinct_profiles_lie_on_their_centres(spark):
    rows = [(f"m{i}", [1.0 + (i % 2) * 0.5] * 12) for i in range(30)]
    profiles = spark.createDataFrame(rows, "LCLid string, profile array<double>")
    assert ops.cluster_profiles(profiles).agg(F.max("distance")).first()[0] < 1e-9
    assert ops.cluster_profiles(profiles.where("false")).count() == 0


def test_histories_span_no_missing_day(spark):
    rows = [("a", _day(n), float(n)) for n in range(60) if n != 30]
    got = forecaster.unbroken_histories(spark.createDataFrame(rows, "LCLid string, day date, energy_sum double")).collect()
    assert {r["day"] for r in got} == {_day(n) for n in [*range(24, 30), *range(55, 60)]}
    assert all(r["history"] == [r["energy_sum"] - k for k in range(24, 0, -1)] for r in got)


def test_forecast_for_unseen_households(spark):
    """Invented households whose use follows the weekday and the temperature."""
    rng = random.Random(4)
    weather = [(_day(n), 10 + 8 * rng.random()) for n in range(120)]
    rows = [
        (f"m{m}", day, (2 + m) * (1 + 0.4 * (day.weekday() > 4) - 0.05 * (t - 14) + rng.gauss(0, 0.05)))
        for m in range(20) for day, t in weather
    ]
    samples = forecaster.with_known_facts(
        forecaster.unbroken_histories(spark.createDataFrame(rows, "LCLid string, day date, energy_sum double")),
        # The other weather columns are absent.
        spark.createDataFrame([w for w in weather if w[0].day != 9], "day date, temperatureHigh double"),
        spark.createDataFrame([(_day(0),)], "day date"),
        spark.createDataFrame([("m1", "Affluent", "Std")], "LCLid string, Acorn_grouped string, stdorToU string"),
    ).checkpoint()
    unseen = forecaster.held_out_households(samples).checkpoint()
    assert unseen.count() == 4
    model = forecaster.fit_best(samples.join(unseen, "LCLid", "left_anti"))
    tested = samples.join(unseen, "LCLid")
    error = lambda m: forecaster.predict(m, tested).agg(F.sqrt(F.avg(F.pow(F.col("energy_sum") - F.col("predicted"), 2)))).first()[0]
    assert error(model) < 0.6 * error(None)


def test_forecaster_reads_the_rows_in_one_pass(spark):
    """Choosing the penalty costs no further fits: rows are made up, and counted as tasks read them."""
    rng, read = random.Random(5), spark.sparkContext.accumulator(0)
    rows = [(f"m{m}", _day(n), 2 + rng.random()) for m in range(10) for n in range(40)]
    samples = forecaster.with_known_facts(
        forecaster.unbroken_histories(spark.createDataFrame(rows, "LCLid string, day date, energy_sum double")),
        spark.createDataFrame([], "day date, temperatureHigh double"), spark.createDataFrame([], "day date"),
        spark.createDataFrame([], "LCLid string, Acorn_grouped string, stdorToU string"),
    ).checkpoint()

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    watched = samples.mapInArrow(counted, samples.schema)
    households = forecaster.held_out_households
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecaster, "held_out_households", lambda _, seed: households(samples, seed=seed))
        assert forecaster.fit_best(watched)["weather"] == ["temperatureHigh"]
    assert read.value == samples.count()


def test_forecaster_is_saved_with_its_scores(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    rows = jobs.unseen_meter_forecast(spark, path)
    assert rows.count() and not rows.where("predicted_kwh IS NULL").count()
    log = forecaster.ForecasterLog(spark, store_dir(spark, "unseen_meter_forecast", path))
    assert log.latest() is not None and log.scores().where("rmse > 0 AND mae > 0").count()


def test_segment_load_ends_before_the_latest_day_of_any_meter(spark):
    """That day counts even if only a meter without a household row reported on it."""
    readings = spark.createDataFrame([("a", _day(n), 1.0 + n) for n in range(3)] + [("x", _day(3), 9.0)], "LCLid string, day date, energy_sum double")
    homes = spark.createDataFrame([("a", "Std"), ("b", None)], "LCLid string, stdorToU string")
    rows = daily_load_by_before_latest(readings, homes, "stdorToU", None).collect()
    assert sorted((r["day"], r["total_kwh_per_day"]) for r in rows) == [(_day(n), 1.0 + n) for n in range(3)]
    latest = daily_load_by_before_latest(readings.where("LCLid = 'a'"), homes, "stdorToU", None)
    assert latest.count() == 2
