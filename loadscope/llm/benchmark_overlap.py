"""Benchmark passages inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.storage import broadcast_if_small, materialize, text_of

#: What stands between words: ASCII characters that are no letters or digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Lower-case words; only A to Z change case."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), lambda w: w != "")


def _blocks(length: int) -> Column:
    """Hashes of the blocks of ``length`` words that follow one another in ``words``."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("words") / length).cast("int") - 1),
        lambda k: F.xxhash64(F.slice("words", k * length + 1, F.lit(length))),
    )
    return F.when(F.size("words") >= length, blocks).otherwise(F.array().cast("array<bigint>"))


_RUNS = "array<struct<at:int,run:array<string>>>"


def _runs(length: int) -> Column:
    """Every run of ``length`` words in ``words`` with the place of its first word."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda at: F.struct(at.alias("at"), F.slice("words", at, F.lit(length)).alias("run")),
    )
    return F.when(F.size("words") >= length, runs).otherwise(F.array().cast(_RUNS))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the words of ``docs`` that lie inside passages of ``benchmark``.

    ``window`` consecutive words of an item are one window; an item with fewer
    words is one window by itself. A document word is hit when it lies inside
    an occurrence of any window.

    A run of n words, wherever it begins, covers a whole block of (n + 1) / 2
    words that begins at a multiple of that length. So the first scan hashes
    only such blocks and looks them up among all runs of that length in the
    items. The few documents with a match are then read word by word: every
    window is looked up by its hash and the words themselves are compared.

    The tables of item hashes are broadcast when they are small, else joined
    by a shuffle. Null texts have no words. Rows that repeat an id are told
    apart by their text; equal rows get equal results. Other columns of
    ``docs`` are kept; columns of the added names are replaced.

    Returns ``docs`` with n_words, n_hit and items (ids of the items found).
    """
    added = ("n_words", "n_hit", "items")
    kept = [c for c in docs.columns if c not in added]
    items = benchmark.select("item_id", _words(text_of()).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = materialize(
        items.withColumn("length", length)
        .withColumn("at", F.explode(starts))
        .select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("run"))
        .withColumn("hash", F.xxhash64("run")),
        "benchmark_windows",
    )
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    blocks = sorted({(n + 1) // 2 for n in lengths})
    block_table = materialize(
        windows.withColumn("block", F.floor((F.col("length") + 1) / 2).cast("int"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("block") + 1)))
        .select(F.xxhash64(F.slice("run", F.col("at"), F.col("block"))).alias("hash"))
        .distinct(),
        "benchmark_blocks",
    )
    keyed = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("doc"),
        "doc_id",
        text_of().alias("body"),
        F.xxhash64(text_of()).alias("text_key"),
    )
    scanned = keyed.select("doc_id", "text_key", _words(F.col("body")).alias("words"))
    hashes = [_blocks(b) for b in blocks] or [F.array().cast("array<bigint>")]
    suspects = materialize(
        scanned.select("doc_id", "text_key", F.explode(F.concat(*hashes)).alias("hash"))
        .join(broadcast_if_small(block_table), "hash", "left_semi")
        .select("doc_id", "text_key").distinct(),
        "benchmark_suspects",
    )
    chosen = broadcast_if_small(suspects)
    read = (
        keyed.join(
            chosen,
            keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed["text_key"] == chosen["text_key"]),
            "left_semi",
        )
        .dropDuplicates(["doc_id", "text_key"])
        .select("doc_id", "text_key", _words(F.col("body")).alias("words"))
    )
    runs = [_runs(n) for n in lengths] or [F.array().cast(_RUNS)]
    found = (
        read.select("doc_id", "text_key", F.explode(F.concat(*runs)).alias("r"))
        .select("doc_id", "text_key", "r.at", F.col("r.run").alias("run"), F.xxhash64("r.run").alias("hash"))
        .join(broadcast_if_small(windows.withColumnRenamed("run", "item_run")), "hash")
        .where(F.col("run") == F.col("item_run"))
        .select("doc_id", "text_key", "at", "length", "item_id")
    )
    positions = F.transform(
        F.collect_set(F.struct("at", "length")),
        lambda r: F.sequence(r["at"], r["at"] + r["length"] - 1),
    )
    hits = materialize(
        found.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
            F.size(F.array_distinct(F.flatten(positions))).alias("n_hit"),
            F.collect_set("item_id").alias("items"),
        ),
        "benchmark_hits",
    )
    return keyed.join(
        broadcast_if_small(hits, 200_000),
        F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")),
        "left",
    ).select(
        *[F.col("doc")[c].alias(c) for c in kept],
        F.size(_words(F.col("body"))).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    return benchmark_overlap(docs, benchmark, window).where("n_hit = 0").select(*docs.columns)
