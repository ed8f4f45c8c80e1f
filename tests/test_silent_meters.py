"""Silences are the same for any batch sizes and after a stop."""

import datetime as dt

import pytest

from loadscope.plans import results_jobs
from loadscope.schemas import METER_DAYS
from loadscope.session import run_dir
from loadscope.streaming.silent_meters import SilentMeterWatch
from oracle import assert_same, run_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    for _ in range(2):  # the second run finds the stream finished
        assert_same(results_jobs.silent_meters(spark, path).toPandas(), run_sql(path, results_jobs.SILENT_METERS_SQL))


def _alerts(watch):
    return {(r["LCLid"], r["silent_since"].day, r["resumed_at"] and r["resumed_at"].day) for r in watch.alerts().collect()}


def test_alert_opens_then_closes_and_a_batch_may_run_again(spark):
    def records(*rows):
        blank = {f.name: None for f in METER_DAYS.fields}
        return spark.createDataFrame(
            [tuple((blank | {"LCLid": m, "received_at": dt.datetime(2020, 5, day, hour)}).values()) for m, day, hour in rows],
            METER_DAYS,
        )

    watch = SilentMeterWatch(spark, run_dir(spark, "silent_meters_test"))
    assert _alerts(watch) == set()
    watch.process_batch(records(("a", 1, 12), ("a", 3, 12), ("b", 3, 12), ("b", 10, 12)), 0)
    assert _alerts(watch) == set()  # exactly seven days are no silence
    watch.process_batch(records(("b", 12, 0)), 1)
    assert _alerts(watch) == {("a", 3, None)}
    for _ in range(2):
        watch.process_batch(records(("a", 20, 12), ("b", 22, 12)), 2)
        assert _alerts(watch) == {("a", 3, 20), ("b", 12, 22)}


def test_a_backlog_of_files_is_one_batch(spark):
    blank = {f.name: None for f in METER_DAYS.fields}
    rows = [tuple((blank | {"LCLid": "a", "received_at": dt.datetime(2020, 5, d)}).values()) for d in (1, 2, 3)]
    path = run_dir(spark, "backlog_test")
    spark.createDataFrame(rows, METER_DAYS).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(path)
    watch = SilentMeterWatch(spark, run_dir(spark, "silent_meters_test"))
    watch.start(path).awaitTermination()
    assert spark.read.parquet(watch.spans_path).select("batch").distinct().count() == 1
