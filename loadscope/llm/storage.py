"""Written tables that cut lineage, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.session import run_dir

#: The characters that separate words, for use inside a regex class.
SPACE = r" \t-\r"

#: Rows of at most three numbers each; as a hash table they take about 100 MB.
BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later stages start from the files, so the loss of an executor repeats
    none of the work before them.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm/{name}")
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the written table ``df`` has few rows.

    A larger table keeps the shuffle join that Spark plans without a hint.
    """
    return F.broadcast(df) if df.count() <= limit else df


def text_of(column: str = "text"):
    """The text with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for each row.

    An array that a lambda reads by place would otherwise be built anew for
    every element, as Spark copies the expression of a column into its uses.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
