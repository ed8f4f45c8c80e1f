"""Source divergence audit: how the words of each source differ from those of others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import broadcast_if_small, materialize, text_of
from loadscope.llm.word_arrays import LOWER, text_bytes, words
from loadscope.session import ship_package

#: Bytes of text whose word pointers are sorted together.
SHARD = 8 << 20
#: Shares are whole numbers of this fraction, so that all sums are exact.
UNIT = 1_000_000_000
MIN_DOCS = 3
TOP_TERMS = 200

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[np.r_[65:91, 97:123, 128:256]] = False

_COUNT_SCHEMA = "lang string, source string, term string, n long, docs long"


def _eight(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The next eight bytes of each pointer as one number that sorts like them.

    Words hold no zero byte, so the zeros after a short word sort it first.
    """
    at_any_byte = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    left = np.clip(end - begin, 0, 8).astype(np.uint64)
    got = at_any_byte[np.where(left > 0, begin, 0)].astype(np.uint64)
    drop = np.uint64(8) * (np.uint64(8) - np.maximum(left, np.uint64(1)))
    return np.where(left > 0, got >> drop << drop, np.uint64(0))


def equal_runs(
    data: np.ndarray, begin: np.ndarray, end: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort word pointers by group and word; also tell where each run of equals begins.

    A quicksort over eight bytes at a time: every pass sorts the runs that
    still hold different words by their next eight bytes. Equal words keep
    the order they had. ``data`` ends in eight bytes that belong to no word.
    """
    first = _eight(data, begin, end)
    order = np.lexsort((first, group))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(first[order]) != 0) | (np.diff(group[order]) != 0)
    open_at, depth = np.arange(len(order)), 8
    while len(open_at):
        run = np.cumsum(new)[open_at]
        sizes = np.bincount(run)
        longer = np.bincount(run, weights=end[order[open_at]] - begin[order[open_at]] > depth)
        keep = (sizes[run] > 1) & (longer[run] > 0)
        open_at, run = open_at[keep], run[keep]
        if not len(open_at):
            break
        pointers = order[open_at]
        key = _eight(data, begin[pointers] + depth, end[pointers])
        inner = np.lexsort((key, run))
        order[open_at], key = pointers[inner], key[inner]
        new[open_at[1:]] |= (np.diff(key) != 0) & (np.diff(run) == 0)
        depth += 8
    return order, np.flatnonzero(new)


def _strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes between each begin and end as a string column."""
    size = end - begin
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - begin, size)
    return pa.Array.from_buffers(
        pa.large_string(), len(begin), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[at])]
    ).cast(pa.string())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
        group_of_row = np.asarray(lang.indices, dtype=np.int64) * len(source.dictionary) + np.asarray(source.indices)
        whole, rows = text_bytes(batch.column("text"))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(rows, rows[low] + SHARD, side="right")) - 1)
            data = np.zeros(rows[high] - rows[low] + 8, dtype=np.uint8)
            np.take(LOWER, whole[rows[low] : rows[high]], out=data[:-8])
            begin, end, first = words(data[:-8], rows[low : high + 1] - rows[low], _BETWEEN)
            row = np.repeat(np.arange(low, high), np.diff(first))
            low = high
            if not len(begin):
                continue
            order, runs = equal_runs(data, begin, end, group_of_row[row])
            sorted_rows = row[order]
            change = np.ones(len(order), dtype=np.int64)
            change[1:] = np.diff(sorted_rows) != 0
            change[runs] = 1
            leader = order[runs]
            group = group_of_row[row[leader]]
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(group // len(source.dictionary))),
                    source.dictionary.take(pa.array(group % len(source.dictionary))),
                    _strings(data, begin[leader], end[leader]),
                    pa.array(np.diff(np.append(runs, len(order)))),
                    pa.array(np.add.reduceat(change, runs)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term for each (lang, source) of ``docs``.

    Terms are runs of letters, where every character beyond ASCII counts as
    one, with A to Z in lower case. Null text, lang and source are empty. A
    document lies in one batch and one group, so the documents of a term add up.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*(text_of(c).alias(c) for c in ("lang", "source", "text")))
    return rows.mapInArrow(_count_terms, _COUNT_SCHEMA).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in units of ``UNIT``; exact for any count."""
    up = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", up, (total + terms).cast("decimal(20,0)")) + 1


def _sum_divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum (p - q)^2 / q over terms, for each two sources of a language.

    Only the sums leave the task: a square for each language it has seen.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        codes = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(codes.dictionary.to_pylist()):
            part = batch.column("p").filter(pc.equal(codes.indices, code))
            n = len(part[0])
            shares = np.asarray(part.flatten(), dtype=np.int64).reshape(-1, n)
            total = sums.setdefault(lang, np.zeros((n, n), dtype=np.int64))
            for a in range(n):
                gap = shares[:, a : a + 1] - shares
                total[a] += (gap * gap // shares).sum(axis=0)
    for lang, total in sums.items():
        n = len(total)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * n * n, pa.string()), pa.array(np.repeat(np.arange(n, dtype=np.int32), n)),
                pa.array(np.tile(np.arange(n, dtype=np.int32), n)), pa.array(total.ravel()),
            ],
            ["lang", "a", "b", "value"],
        )


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word shares of the sources of each language.

    The terms of a language are those in at least ``min_docs`` of its
    documents. A term's share in a source is (count + 1) / (words + terms),
    as a whole number of billionths, so results do not depend on the order of
    sums. Two kinds of rows come out:

    * ``pair``: how far the source lies from each other source of its
      language, the sum of (p - q)^2 / q over all terms.
    * ``term``: the ``top`` terms that the source uses more than its language
      does, by the same measure.

    Null columns count as empty text, and a source without terms is still
    compared. Repeated rows count as often as they occur. An empty table gives
    no rows; other columns are ignored. Ranks order by value, then by item.

    Word counts are combined in each task before the shuffle, so common words
    and large sources cause no large groups. The work on pairs grows with
    terms x sources^2; each task sends on only one sum for each two sources.

    Returns lang, source, part, item, value and rank.
    """
    counts = term_counts(docs)
    terms = materialize(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs)
        .select("lang", "term", "n", F.map_from_entries("counts").alias("counts")),
        "audit_terms",
    )
    totals = terms.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(
        F.sum("n").alias("words")
    )
    groups = docs.select(*(text_of(c).alias(c) for c in ("lang", "source"))).distinct()
    langs = (
        groups.join(totals, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("words", F.lit(0)).alias("words")))).alias("sources"))
        .join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("words")), "lang", "left")
    )
    langs = materialize(langs, "audit_langs")
    shares = terms.join(broadcast_if_small(langs), "lang").select(
        "lang", "term", "sources", "counts",
        F.transform(
            "sources",
            lambda s: _share(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["words"], F.col("terms")),
        ).alias("p"),
        _share(F.col("n"), F.col("words"), F.col("terms")).alias("q"),
    )

    sums = shares.select("lang", "p").mapInArrow(_sum_divergences, "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    each = langs.select("lang", "sources", F.posexplode("sources").alias("a", "one"))
    pairs = (
        each.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other"))
        .where("a != b")
        .join(sums, ["lang", "a", "b"], "left")
        .select(
            "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
            F.coalesce("value", F.lit(0)).alias("value"),
        )
    )
    marked = (
        shares.select("lang", "term", "q", "counts", F.explode(F.arrays_zip(F.col("sources.source").alias("source"), "p")).alias("s"))
        .where((F.col("s.p") > F.col("q")) & F.map_contains_key("counts", F.col("s.source")))
        .select(
            "lang", F.col("s.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
            F.call_function("div", (F.col("s.p") - F.col("q")) * (F.col("s.p") - F.col("q")), F.col("q")).alias("value"),
        )
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    place = F.row_number().over(ranked)
    return pairs.withColumn("rank", place).unionByName(marked.withColumn("rank", place).where(F.col("rank") <= top))
