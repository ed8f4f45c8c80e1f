"""The readings store after stops, reruns and late arrivals."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loadscope.schemas import READING_COLUMNS, READINGS
from loadscope.session import run_dir
from loadscope.sources.readings import current_readings
from loadscope.sources.store import ReadingsStore
from loadscope.streaming.daily_load_stream import DailyLoadStream


def _readings(spark, rows):
    """Readings from (meter, day of January 2018, kWh, hours until arrival)."""
    start = datetime(2018, 1, 1)
    base = spark.createDataFrame(
        [(m, (start + timedelta(days=d)).date(), float(e), start + timedelta(days=d, hours=h)) for m, d, e, h in rows],
        "LCLid string, day date, energy_sum double, received_at timestamp",
    )
    for field in READINGS.fields:
        if field.name not in base.columns:
            base = base.withColumn(field.name, F.lit(1).cast(field.dataType))
    return base.select(*READING_COLUMNS)


def _content(df):
    return sorted((r["LCLid"], r["day"], r["energy_sum"]) for r in df.collect())


def test_stop_between_staging_and_log_is_repaired(spark, monkeypatch):
    rows = _readings(spark, [("A", d, d, 30) for d in range(4)] + [("A", 1, 9, 50), ("B", 2, 5, 26)])
    path = run_dir(spark, "store_test")
    store = ReadingsStore(spark, path)
    store.merge(rows.where("LCLid = 'A'"), "first")

    def stopped(self, name):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ReadingsStore, "_swap_in", stopped)
        with pytest.raises(RuntimeError):
            store.merge(rows.where("LCLid = 'B'"), "second")
    again = ReadingsStore(spark, path)
    again.recover()
    assert _content(again.table()) == _content(current_readings(rows))


def test_rows_with_an_old_arrival_time_are_not_lost(spark):
    first = _readings(spark, [("A", 0, 1, 30), ("A", 1, 2, 30)])
    more = first.union(_readings(spark, [("B", 0, 7, 30), ("C", 1, 8, 30)]))
    store = ReadingsStore(spark, run_dir(spark, "store_test"))
    store.apply_in_batches(first, [])
    store.apply_in_batches(more, [])
    batches = store.applied().count()
    store.apply_in_batches(more, [])
    assert store.applied().count() == batches == 2
    assert _content(store.table()) == _content(more)


def test_stream_gives_the_same_after_a_restart(spark, data_dir):
    from loadscope.plans import results_jobs
    from oracle import assert_same, run_sql

    path = f"{data_dir}/sf0.001"
    expected = run_sql(path, results_jobs.DAILY_LOAD_STREAM_SQL)
    for _ in range(2):
        assert_same(results_jobs.daily_load_stream(spark, path).toPandas(), expected)


def test_staged_days_are_swapped_in_without_another_shuffle(spark, monkeypatch):
    rows = _readings(spark, [(m, d, d, 30) for m in "ABC" for d in range(3)])
    store = ReadingsStore(spark, run_dir(spark, "store_test"))
    with monkeypatch.context() as patch:
        patch.setattr(ReadingsStore, "_swap_in", lambda self, name: None)
        store.merge(rows, "only")

    def shuffled(*_):
        raise AssertionError("the staged batch is shuffled again")

    with monkeypatch.context() as patch:
        patch.setattr(type(rows), "repartition", shuffled)
        store.recover()
    assert _content(store.table()) == _content(rows)


def test_stream_merges_a_backlog_of_files_once(spark):
    rows = _readings(spark, [("A", d, d + 1, 30) for d in range(3)]).withColumn("day", F.col("day").cast("string"))
    path = run_dir(spark, "backlog_test")
    rows.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(path)
    job = DailyLoadStream(spark, run_dir(spark, "stream_test"))
    job.start(path).awaitTermination()
    assert job.store.applied().count() == 1
    assert sorted(r["total_kwh_per_day"] for r in job.result().collect()) == [1, 2, 3]
