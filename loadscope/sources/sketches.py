"""Quantile sketches of readings per day, stored and merged on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.session import path_exists

#: Size of a sketch; ranks are off by about 0.2% of the rows.
SIZE = 1600


class DailySketches:
    """Sketches of several columns per day and group.

    A day is added by reading that day's readings alone. Added again, after
    corrections, its latest sketches count.
    """

    def __init__(self, spark: SparkSession, path: str, groups: list[str], values: list[str]):
        self.spark, self.path, self.groups, self.values = spark, path, groups, values

    def add(self, readings: DataFrame) -> None:
        """Sketch the days in ``readings``; the sketches of other days are neither read nor written."""
        sketches = [F.kll_sketch_agg_double(F.col(v).cast("double"), SIZE).alias(v) for v in self.values]
        readings.groupBy("day", *self.groups).agg(F.count("*").alias("n"), *sketches).withColumn(
            "added_at", F.current_timestamp()
        ).write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        """One row per day and group, with n and a sketch of each value column."""
        if not path_exists(self.spark, f"{self.path}/_SUCCESS"):
            raise FileNotFoundError(f"no sketches in {self.path}")
        stored = self.spark.read.parquet(self.path)
        latest = stored.groupBy("day").agg(F.max("added_at").alias("added_at"))
        return stored.join(latest, ["day", "added_at"]).drop("added_at")

    def quantiles(self, keys: dict[str, str], probs: list[float]) -> DataFrame:
        """Quantiles of every value column for each group of each grouping in ``keys`` (name: column).

        Returns variable, grouping, group, n and quantiles, an array in the
        order of ``probs``. Rows without a group are left out.
        """
        groupings = F.array(*[F.struct(F.lit(k).alias("grouping"), F.col(c).alias("group")) for k, c in keys.items()])
        merged = (
            self.table().withColumn("g", F.explode(groupings)).where(F.col("g.group").isNotNull())
            .groupBy("g.grouping", "g.group")
            .agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(v, SIZE).alias(v) for v in self.values])
        )
        ranks = F.array(*map(F.lit, probs))
        each = [
            F.struct(F.lit(v).alias("variable"), F.kll_sketch_get_quantile_double(v, ranks).alias("quantiles"))
            for v in self.values
        ]
        return merged.select("grouping", "group", "n", F.explode(F.array(*each)).alias("v")).select(
            "v.variable", "grouping", "group", "n", "v.quantiles"
        )
