"""Exact copies: one document stays of each group of equal texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.storage import SPACE, text_of

#: White space that is not already one plain space.
_LOOSE_SPACE = rf"[\t-\r][{SPACE}]*| [{SPACE}]+"


def exact_copies(docs: DataFrame) -> DataFrame:
    """Tell for every row of ``docs`` (doc_id, text) which row stands for it.

    Texts are equal when they agree byte for byte after every run of white
    space became one space. Rows are grouped by a 128-bit hash of that text
    together with the text itself, so texts that only share the hash fall
    apart; Spark combines copies before the shuffle, so a group that holds a
    third of the table reaches the reducers as one row per task. The row with
    the smallest doc_id stays.

    Null text counts as empty. Rows without doc_id lose against any other and
    have keep_id null if the group has no id at all. Rows that repeat the
    smallest id are one document delivered twice: each is marked kept.
    Other columns of ``docs`` are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    keyed = docs.select(
        "doc_id", F.regexp_replace(text_of(), _LOOSE_SPACE, " ").alias("body")
    ).withColumn("hash128", F.md5("body"))
    groups = (
        keyed.groupBy("hash128", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash128", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = keyed.select("doc_id", "hash128", F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["hash128", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
