"""Streaming daily load over records as they arrive.

Records stream in; each micro-batch is cleaned like the batch ingest, late
records (received at or after 00:00 UTC of their day plus 8 days) are
dropped and counted, and the on-time records are merged into a
current-readings store with the latest-wins rule. The daily totals of the
days a batch touched are then recomputed from the store and written into
a day-partitioned sink, replacing only those days.

Restart safety: the stream checkpoint records which batches completed.
A batch replayed after a stop is merged again, which the latest-wins rule
makes harmless, and its late-record count is rewritten under the same
batch id, so nothing is double counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.operators.load import daily_load
from loadscope.plans.quality import late_flag
from loadscope.schemas import METER_DAYS
from loadscope.sources.readings import clean_readings
from loadscope.sources.store import ReadingsStore


class DailyLoadStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.store = ReadingsStore(spark, f"{self.state_dir}/store")
        self.sink_path = f"{self.state_dir}/daily_load"
        self.dropped_path = f"{self.state_dir}/dropped"
        self.checkpoint = f"{self.state_dir}/checkpoint"

    def process_batch(self, raw: DataFrame, batch_id: int) -> None:
        clean = clean_readings(raw).withColumn("_late", late_flag())
        dropped = clean.where(F.col("_late")).agg(F.count(F.lit(1)).alias("dropped"))
        dropped.select(F.lit(batch_id).cast("long").alias("batch"), "dropped").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.dropped_path}/batch={batch_id}")
        days = self.store.merge(clean.where(~F.col("_late")).drop("_late"), f"s{batch_id:09d}")
        if not days:
            return
        (
            daily_load(self.store.table().where(F.col("day").isin(days)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.sink_path)
        )

    def start(self, source_path: str, base_path: str | None = None, files_per_trigger: int | None = None, available_now: bool = True):
        """Start the stream over parquet files at ``source_path``.

        ``source_path`` is a folder that receives files, or a file or glob
        inside ``base_path``. All files that wait are one batch, unless
        ``files_per_trigger`` limits it: a batch rewrites the days it touches,
        and a backlog read file by file would rewrite the same days each time.
        """
        reader = self.spark.readStream.schema(METER_DAYS)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if base_path:
            reader = reader.option("basePath", base_path)
        stream = reader.parquet(source_path)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        """The sink table: one row per day with an on-time reading."""
        return self.spark.read.schema(
            "total_kwh_per_day double, num_active_households bigint, avg_kwh_per_household_per_day double, day date"
        ).parquet(self.sink_path).select("day", "total_kwh_per_day", "num_active_households", "avg_kwh_per_household_per_day")

    def dropped(self) -> DataFrame:
        """Late records dropped, per batch."""
        return self.spark.read.parquet(self.dropped_path)
