"""Readers for the input tables, each with a declared schema.

Tables live in one folder as ``<name>.parquet`` (the default) or
``<name>.csv`` with a header row. Columns are always selected and cast
by name, so extra or reordered source columns do not shift values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope.schemas import SCHEMAS, WEATHER_MEASURES


def read_table(
    spark: SparkSession, folder: str, name: str, fmt: str = "parquet", optional: tuple[str, ...] = ()
) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema.

    ``optional`` columns that the table lacks are left out; any other missing
    column fails the job.
    """
    schema: T.StructType = SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Read every field as text, then cast by name; bad text becomes null.
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raise ValueError(f"unsupported table format: {fmt}")
    return df.select(
        *[_cast(df, field) for field in schema.fields if field.name in df.columns or field.name not in optional]
    )


def _cast(df: DataFrame, field: T.StructField):
    if field.name not in df.columns:
        raise ValueError(f"input lacks column {field.name!r}")
    col = F.col(f"`{field.name}`")
    if df.schema[field.name].dataType == field.dataType:
        return col.alias(field.name)
    return col.try_cast(field.dataType).alias(field.name)


class Inputs:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)

    def meter_days(self) -> DataFrame:
        return self.table("meter_days")

    def households(self) -> DataFrame:
        return self.table("households")

    def weather_days(self) -> DataFrame:
        """Daily weather with the measures that the station delivers."""
        return read_table(self.spark, self.folder, "weather_days", self.fmt, tuple(WEATHER_MEASURES))

    def bank_holidays(self) -> DataFrame:
        return self.table("bank_holidays")

    def model_runs(self) -> DataFrame:
        return self.table("model_runs")
