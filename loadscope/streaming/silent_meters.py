"""Streaming watch for meters that have stopped delivering.

Each micro-batch reduces its records to spans: stretches of time in which a
meter never paused for longer than allowed. Spans are appended to a table,
from which the silences follow at any moment: an alert stands open while its
meter stays silent and closes when the meter delivers again. Spans of
different batches merge in any order, so batch sizes do not matter, and a
batch that runs again after a stop replaces its own spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.schemas import METER_DAYS
from loadscope.session import path_exists

SPAN_SCHEMA = "LCLid string, began timestamp, ended timestamp"


def _pause(earlier: str, later: str):
    """Microseconds between two moments."""
    return F.unix_micros(later) - F.unix_micros(earlier)


class SilentMeterWatch:
    def __init__(self, spark: SparkSession, state_dir: str, days: int = 7):
        self.spark = spark
        self.allowed = days * 24 * 3600 * 1_000_000
        self.spans_path = f"{state_dir.rstrip('/')}/spans"
        self.checkpoint = f"{state_dir.rstrip('/')}/checkpoint"

    def _merged(self, spans: DataFrame) -> DataFrame:
        """Spans with ``before``, the end of the meter's earlier ones, and whether a silence lies between."""
        earlier = Window.partitionBy("LCLid").orderBy("began", "ended").rowsBetween(Window.unboundedPreceding, -1)
        return spans.withColumn("before", F.max("ended").over(earlier)).withColumn(
            "is_new", F.coalesce(_pause("before", "began") > self.allowed, F.lit(False))
        )

    def process_batch(self, raw: DataFrame, batch_id: int) -> None:
        # First and last record of each hour: a meter that re-sends all day is
        # reduced where its records are read.
        hours = (
            raw.where("LCLid IS NOT NULL AND received_at IS NOT NULL")
            .groupBy("LCLid", F.floor(F.unix_seconds("received_at") / 3600).alias("hour"))
            .agg(F.min("received_at").alias("began"), F.max("received_at").alias("ended"))
        )
        so_far = Window.partitionBy("LCLid").orderBy("began").rowsBetween(Window.unboundedPreceding, 0)
        spans = (
            self._merged(hours).withColumn("span", F.count_if("is_new").over(so_far))
            .groupBy("LCLid", "span").agg(F.min("began").alias("began"), F.max("ended").alias("ended"))
        )
        spans.drop("span").write.mode("overwrite").parquet(f"{self.spans_path}/batch={batch_id}")

    def start(self, source_path: str, files_per_trigger: int | None = None, available_now: bool = True):
        """Start the stream over parquet files at ``source_path``.

        All files that wait are one batch, unless ``files_per_trigger`` limits
        it: a backlog of many small files would else spend its time on starting batches.
        """
        reader = self.spark.readStream.schema(METER_DAYS)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        writer = reader.parquet(source_path).select("LCLid", "received_at").writeStream.foreachBatch(self.process_batch)
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def alerts(self) -> DataFrame:
        """One row per silence so far; ``resumed_at`` is null while it lasts.

        Time is that of the latest record of any meter, not the clock.
        """
        if path_exists(self.spark, self.spans_path):
            spans = self.spark.read.schema(SPAN_SCHEMA).parquet(self.spans_path).select("LCLid", "began", "ended")
        else:
            spans = self.spark.createDataFrame([], SPAN_SCHEMA)
        closed = self._merged(spans).where("is_new").select(
            "LCLid", F.col("before").alias("silent_since"), F.col("began").alias("resumed_at")
        )
        now = spans.agg(F.max("ended").alias("now"))
        last = spans.groupBy("LCLid").agg(F.max("ended").alias("silent_since")).crossJoin(F.broadcast(now))
        lasting = last.where(_pause("silent_since", "now") > self.allowed).select(
            "LCLid", "silent_since", F.lit(None).cast("timestamp").alias("resumed_at")
        )
        return closed.unionByName(lasting)
