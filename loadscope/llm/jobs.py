"""The text operators applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.benchmark_overlap import benchmark_overlap
from loadscope.llm.centroid_clusters import cluster_centroids
from loadscope.llm.curriculum_mix import mix_sources
from loadscope.llm.exact_copies import exact_copies
from loadscope.llm.main_text import extract_main_text
from loadscope.llm.personal_data import BASE, personal_data
from loadscope.llm.repeated_lines import without_repeated_lines
from loadscope.llm.set_join import similar_documents
from loadscope.llm.source_audit import source_divergence
from loadscope.llm.toxicity import fit_toxicity, toxicity_scores
from loadscope.llm.url_templates import judge_urls
from loadscope.llm.warc import page_of, read_warc, write_warc

#: Which pages the URL filter always takes or leaves.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many items of each kind, and where all spans lie."""
    found = personal_data(_table(spark, folder, "documents"))
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(of(BASE)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's target and the words the mix takes."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(
        F.get("positions", F.lit(0)), "doc_id"
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays and the size of the group of copies."""
    return exact_copies(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that an earlier document has."""
    return without_repeated_lines(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items they are of."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its n-gram set and the group links lead to."""
    return similar_documents(_table(spark, folder, "documents"))


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and list its records."""
    records = read_warc(write_warc(_table(spark, folder, "pages")))
    return records.select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of the labels; the others are held out to judge the model."""
    return _table(spark, folder, "labels").where(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label was held out."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, learning_labels(spark, folder))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how long that is."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its cluster, and how far it lies from the centroid."""
    return cluster_centroids(_table(spark, folder, "embeddings"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from its language and other sources."""
    return source_divergence(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether its URL is allowed, and the rule that says so."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)
