"""Ingest and dimension jobs: clean readings, current readings, households,
holidays and daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.operators import enrich
from loadscope.plans import base
from loadscope.schemas import READING_COLUMNS, READINGS
from loadscope.session import run_dir, store_dir
from loadscope.sources.readings import clean_readings, quarantined_records
from loadscope.sources.store import ReadingsStore, arrival_boundaries, write_by_day

READINGS_INGEST_SQL = base.with_sql(base.VALID_READINGS_SQL, "SELECT * FROM valid_readings")
READINGS_UPSERT_SQL = base.with_sql(base.CURRENT_READINGS_SQL, "SELECT * FROM current_readings")
HOUSEHOLDS_LOAD_SQL = "SELECT LCLid, stdorToU, Acorn, Acorn_grouped, file FROM households"
HOLIDAYS_LOAD_SQL = base.with_sql(base.HOLIDAYS_SQL, "SELECT day, holiday_name FROM holidays")
WEATHER_DAILY_MEAN_SQL = base.with_sql(base.WEATHER_MEAN_SQL, "SELECT * FROM weather_mean")


def ingest_readings(raw: DataFrame, out_dir: str) -> dict:
    """Write clean readings (partitioned by day) and quarantined records.

    Fails when clean plus quarantined rows do not add up to the input rows.
    Returns the paths and counts.
    """
    spark = raw.sparkSession
    clean_path, quarantine_path = f"{out_dir}/readings", f"{out_dir}/quarantine"
    write_by_day(clean_readings(raw), clean_path)
    quarantined_records(raw).write.mode("overwrite").parquet(quarantine_path)
    # Counts come from the written files and the input, in one pass each.
    n_in = raw.count()
    n_clean = spark.read.parquet(clean_path).count()
    n_bad = spark.read.parquet(quarantine_path).count()
    if n_clean + n_bad != n_in:
        raise RuntimeError(f"ingest lost rows: {n_clean} clean + {n_bad} quarantined != {n_in} input")
    return {"readings": clean_path, "quarantine": quarantine_path, "input": n_in, "clean": n_clean, "quarantined": n_bad}


def readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings written to the shared folder and read back."""
    result = ingest_readings(base.inputs(spark, folder).meter_days(), run_dir(spark, "readings_ingest"))
    return spark.read.schema(READINGS).parquet(result["readings"]).select(*READING_COLUMNS)


def readings_upsert(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Current readings built by merging arrivals batch by batch into a store."""
    clean = base.clean(spark, folder)
    store = ReadingsStore(spark, store_dir(spark, "readings_upsert", folder))
    store.apply_in_batches(clean, arrival_boundaries(clean, batches))
    return store.table()


def load_households(households: DataFrame) -> DataFrame:
    """The household table, failing on a null or repeated LCLid."""
    check = households.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("LCLid").alias("ids"),
        F.count("LCLid").alias("non_null"),
    ).first()
    if check["non_null"] != check["rows"] or check["ids"] != check["rows"]:
        raise ValueError(
            f"households key LCLid must be non-null and unique: {check['rows']} rows, "
            f"{check['non_null']} non-null, {check['ids']} distinct"
        )
    return households.select("LCLid", "stdorToU", "Acorn", "Acorn_grouped", "file")


def households_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_households(base.inputs(spark, folder).households())


def holidays_load(spark: SparkSession, folder: str) -> DataFrame:
    return base.holiday_table(spark, folder)


def weather_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.weather_daily_mean(base.inputs(spark, folder).weather_days())
