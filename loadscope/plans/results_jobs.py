"""Results-table and streaming jobs: model-score upsert, streaming daily load and silent meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.plans import base
from loadscope.session import store_dir
from loadscope.sources.results import ResultsTable
from loadscope.streaming.daily_load_stream import DailyLoadStream
from loadscope.streaming.silent_meters import SilentMeterWatch

METRICS_UPSERT_SQL = """
SELECT model_type, data_schema_version, round_even(mse, 4) AS mse, round_even(rmse, 4) AS rmse,
       round_even(mae, 4) AS mae, round_even(r2, 4) AS r2
FROM (SELECT *, row_number() OVER (PARTITION BY model_type, data_schema_version ORDER BY logged_at DESC, run_id DESC) AS rn
      FROM model_runs WHERE mse IS NOT NULL AND rmse IS NOT NULL AND mae IS NOT NULL AND r2 IS NOT NULL) t
WHERE rn = 1"""

DAILY_LOAD_STREAM_SQL = base.with_sql(
    base.VALID_READINGS_SQL,
    """, on_time AS (SELECT * FROM valid_readings
                 WHERE epoch_us(received_at) < (epoch(day)::BIGINT + 8 * 86400) * 1000000),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LCLid, day
                 ORDER BY received_at DESC, energy_sum DESC NULLS LAST, energy_max DESC NULLS LAST) AS rn FROM on_time) s
           WHERE rn = 1)
SELECT day, coalesce((sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) AS total_kwh_per_day,
       count(*)::BIGINT AS num_active_households,
       coalesce((sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) / count(*) AS avg_kwh_per_household_per_day
FROM latest GROUP BY day""",
)

SILENT_METERS_SQL = """
SELECT LCLid, received_at AS silent_since, resumed_at
FROM (SELECT LCLid, received_at, lead(received_at) OVER (PARTITION BY LCLid ORDER BY received_at) AS resumed_at,
             max(received_at) OVER () AS latest FROM meter_days WHERE received_at IS NOT NULL) t
WHERE coalesce(resumed_at, latest) - received_at > INTERVAL 168 HOUR"""


def metrics_upsert(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Fold the model runs into a new results table in arrival batches."""
    runs = base.inputs(spark, folder).model_runs()
    table = ResultsTable(spark, store_dir(spark, "metrics_upsert", folder))
    cuts = runs.agg(
        F.percentile_approx(F.unix_micros("logged_at"), [i / batches for i in range(1, batches)], 1000).alias("c")
    ).first()["c"] or []
    bounds = [None, *sorted(set(cuts)), None]
    result = table.scores()
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        t = F.unix_micros("logged_at")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        result = table.upsert(runs.where(cond))
    return result


def daily_load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming daily load over the readings file to completion."""
    job = DailyLoadStream(spark, store_dir(spark, "daily_load_stream", folder))
    # A glob lets the file source watch the one table file among its siblings.
    query = job.start(f"{folder.rstrip('/')}/meter_days.parque[t]")
    query.awaitTermination()
    return job.result()


def silent_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings file to its end and return every silence of more than seven days."""
    watch = SilentMeterWatch(spark, store_dir(spark, "silent_meters", folder))
    watch.start(f"{folder.rstrip('/')}/meter_days.parque[t]").awaitTermination()
    return watch.alerts()
