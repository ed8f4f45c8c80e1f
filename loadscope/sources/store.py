"""Current-readings table maintained by merging arriving batches.

Layout under the store folder:
    current/          clean readings, one row per (LCLid, day), partitioned by day
    staging/<batch>/  merged partitions of one batch before they are swapped in
    applied/          one small JSON row per applied batch: its id and the
                      latest ``received_at`` it covered

A batch only rewrites the day partitions it touches (dynamic partition
overwrite), so a merge costs the size of the batch and of its days, not of
the whole table. Because the latest-wins choice is a maximum, re-applying
a batch is harmless. A stop while partitions are swapped leaves the complete
staged batch, which the next merge swaps in again before it reads the table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.schemas import READING_COLUMNS, READINGS
from loadscope.session import path_exists
from loadscope.sources.readings import current_readings

APPLIED = "batch string, through_micros bigint"
#: Files that one day of a written batch is split into.
FILES_PER_DAY = 4


def write_by_day(readings: DataFrame, path: str) -> None:
    """Write readings partitioned by day, a few files to a day.

    Without the repartitioning every task would open a file for every day.
    """
    part = F.pmod(F.xxhash64("LCLid"), F.lit(FILES_PER_DAY))
    readings.repartition("day", part).write.mode("overwrite").partitionBy("day").parquet(path)


class ReadingsStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table_path = f"{self.path}/current"
        self.log_path = f"{self.path}/applied"
        self.staging_path = f"{self.path}/staging"

    def table(self) -> DataFrame:
        """The current readings (empty before the first batch)."""
        if not path_exists(self.spark, self.table_path):
            return self.spark.createDataFrame([], READINGS).select(*READING_COLUMNS)
        return self.spark.read.schema(READINGS).parquet(self.table_path).select(*READING_COLUMNS)

    def applied(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], APPLIED)
        return self.spark.read.schema(APPLIED).json(self.log_path)

    def last_position(self) -> int | None:
        """Latest arrival time (epoch microseconds) merged so far."""
        return self.applied().agg(F.max("through_micros").alias("m")).first()["m"]

    def merge(self, batch: DataFrame, batch_id: str) -> list[date]:
        """Merge one batch of clean readings into the current table; returns its days.

        The batch is known by ``batch_id`` and its rows: merging the same rows
        again under the same id is skipped, any others are merged.
        """
        self.recover()
        stats = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*READING_COLUMNS).cast("decimal(38,0)")).alias("content"),
            # The days are bounded by the calendar, so the list is small even for a very large batch.
            F.collect_set("day").alias("days"),
        ).first()
        days = stats["days"]
        if not days:
            return days
        name = f"{batch_id}-{stats['rows']}-{abs(int(stats['content']))}"
        if not self.applied().where(F.col("batch") == name).isEmpty():
            return days
        existing = self.table().where(F.col("day").isin(days))
        merged = current_readings(existing.unionByName(batch.select(*READING_COLUMNS)))
        write_by_day(merged, f"{self.staging_path}/{name}")
        self._swap_in(name)
        return days

    def recover(self) -> None:
        """Finish batches that were staged completely but not logged as applied."""
        if not path_exists(self.spark, self.staging_path):
            return
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.staging_path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        staged = [s.getPath().getName() for s in fs.listStatus(folder)]
        done = {r["batch"] for r in self.applied().collect()}
        for name in sorted(staged):
            if name not in done and path_exists(self.spark, f"{self.staging_path}/{name}/_SUCCESS"):
                self._swap_in(name)

    def _swap_in(self, name: str) -> None:
        staged = self.spark.read.schema(READINGS).parquet(f"{self.staging_path}/{name}").select(*READING_COLUMNS)
        # A staged file holds one day, so a task writes the days that it reads and no others.
        (
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day").parquet(self.table_path)
        )
        (
            staged.agg(F.lit(name).alias("batch"), F.max(F.unix_micros("received_at")).alias("through_micros"))
            .coalesce(1).write.mode("append").json(self.log_path)
        )

    def apply_in_batches(self, readings: DataFrame, boundaries: list[int]) -> None:
        """Apply readings in arrival order, cut at ``boundaries`` (epoch micros).

        Batches whose rows are all applied are skipped, so a stopped run
        resumes where it left off; one that gained rows is merged again.
        """
        micros = F.unix_micros("received_at")
        for lo, hi in zip([None, *boundaries], [*boundaries, None]):
            rows = readings if hi is None else readings.where(micros <= F.lit(hi))
            if lo is not None:
                rows = rows.where(micros > F.lit(lo))
            elif hi is not None:
                rows = rows.unionByName(readings.where(micros.isNull()))
            self.merge(rows, f"to-{'end' if hi is None else hi}")


def arrival_boundaries(readings: DataFrame, batches: int) -> list[int]:
    """Arrival times (epoch micros) that cut readings into about equal batches."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    row = readings.agg(F.percentile_approx(F.unix_micros("received_at"), probs, 1000).alias("b")).first()
    return sorted({int(b) for b in (row["b"] or [])})
