"""The corpus pipeline: from collected documents to the order of training.

Each stage is a function of (spark, docs, folder). Its result is written and
read again before the next stage, which works on all that was kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.llm.benchmark_overlap import without_benchmark
from loadscope.llm.curriculum_mix import in_training_order, mix_sources
from loadscope.llm.jobs import learning_labels
from loadscope.llm.repeated_lines import without_repeated_lines
from loadscope.llm.set_join import without_similar
from loadscope.llm.storage import materialize
from loadscope.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return without_toxic(docs, fit_toxicity(docs, learning_labels(spark, folder)))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has are cut out."""
    return without_repeated_lines(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document stays of each group of near duplicates."""
    return without_similar(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with benchmark passages go."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def order_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are mixed to their targets; one row for each time a text is read."""
    return in_training_order(mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_similar),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", order_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
