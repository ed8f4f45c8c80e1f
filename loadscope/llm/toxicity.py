"""Toxicity scores from a learned lexicon, with tolerance for misspellings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.lexicon_automaton import SLIP, STEM, TERM, Automaton, compile_lexicon
from loadscope.llm.storage import materialize
from loadscope.llm.word_arrays import shingles, text_bytes, word_hashes, words
from loadscope.session import ship_package

#: Labelled documents that the model is fitted on, at most (about).
FIT_ROWS = 20_000
#: Least evidence for a term, in natural log units: a word without any meaning
#: passes about once in 160,000 words.
EVIDENCE = 12.0
#: Characters on each side of a term in which signs of quotation count.
WINDOW = 60

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_REPORTS = re.compile(rb"\b(said|says|wrote|writes|quot\w+|called|reported|the (word|term)|alleged\w*)\b")
_QUOTES = re.compile(rb"[\"`]|\xe2\x80[\x98-\x9f]|\xc2[\xab\xbb]")


@dataclass(frozen=True)
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_design(counts) @ self.weights, -30, 30)))


def _design(counts: np.ndarray) -> np.ndarray:
    """Counts as features: whether there is any, and how many on a log scale.

    Terms, stems and slips also count together, so that misspelled terms weigh
    as much as others until labels say that they should not.
    """
    counts = np.hstack([counts[:, :3].sum(axis=1, keepdims=True), counts])
    return np.hstack([np.ones((len(counts), 1)), counts > 0, np.log1p(counts)])


def _with_sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of three words in a row, which most near copies share.

    Copies would otherwise make every rare word of one toxic text look toxic.
    """
    for batch in batches:
        data, rows = text_bytes(batch.column("text"))
        begin, end, first = words(data, rows)
        hashes = word_hashes(data, begin, end)
        signs = [shingles(hashes[a:b], 3)[:1].view(np.int64) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([int(s[0]) if len(s) else None for s in signs], pa.int64())],
            ["text", "toxic", "sign"],
        )


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word and beginning occurs."""
    seen = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = set(_WORD.findall((text or "").encode().lower()))
            seen[toxic].update(found)
            seen[toxic].update({w[:k] + b"*" for w in found for k in (4, 5, 6, 7) if len(w) > k})
    terms = list(seen[0].keys() | seen[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.binary()), pa.array([seen[1][t] for t in terms], pa.int64()), pa.array([seen[0][t] for t in terms], pa.int64())],
        ["term", "toxic", "other"],
    )


def _hit_counts(automaton: Automaton, batch: pa.RecordBatch) -> np.ndarray:
    """Per row: abusive terms, stems and slips, and terms that are only quoted."""
    data, rows = text_bytes(batch.column("text"))
    begin, end, first = words(data, rows, _BETWEEN)
    kind = automaton.read(data, begin, end)
    counts = np.zeros((len(rows) - 1, 4))
    for i in np.flatnonzero(kind):
        row = int(np.searchsorted(first, i, side="right")) - 1
        low, high = max(rows[row], begin[i] - WINDOW), min(rows[row + 1], end[i] + WINDOW)
        before, after = data[low : begin[i]].tobytes().lower(), data[end[i] : high].tobytes().lower()
        quoted = bool(_QUOTES.search(before) and _QUOTES.search(after)) or bool(_REPORTS.search(before))
        counts[row, 3 if quoted else {TERM: 0, STEM: 1, SLIP: 2}[int(kind[i])]] += 1
    return counts


def _fit(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge penalty."""
    x = _design(counts)
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 0.1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -3, 3)
    return weights


def _lexicon(found: dict[bytes, int]) -> tuple[list[bytes], list[bytes]]:
    """Terms and stems without those that others cover.

    ``found`` has the toxic documents of each word and, marked by a star, of
    each beginning. A beginning that nearly always comes from one word gives
    way to that word; longer beginnings and words give way to a stem.
    """
    words_ = [t for t in found if not t.endswith(b"*")]
    stems: list[bytes] = []
    for stem in sorted((t[:-1] for t in found if t.endswith(b"*")), key=len):
        single = max((found[w] for w in words_ if w.startswith(stem)), default=0)
        if single < 0.9 * found[stem + b"*"] and not stem.startswith(tuple(stems)):
            stems.append(stem)
    return [w for w in words_ if not w.startswith(tuple(stems))], stems


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1). About ``fit_rows`` of them,
    chosen by a hash of the id, are used; that bounds what is broadcast and
    what the driver gathers (four counts for each document). Words and word
    beginnings that occur far more often in toxic documents make the lexicon, all
    of them: the fitting sample bounds their number.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    )
    share = min(1.0, fit_rows / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = materialize(
        labelled.select("text", "toxic")
        .mapInArrow(_with_sign, "text string, toxic int, sign long")
        .dropDuplicates(["sign", "toxic"]),
        "toxicity_sample",
    )
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    share_of_toxic = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("other") + 1)
    evidence = F.col("toxic") * F.log(share_of_toxic * ((bad + good + 1) / (bad + 1)))
    found = (
        sample.mapInArrow(_term_counts, "term binary, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((evidence >= EVIDENCE) & (share_of_toxic >= 0.6))
        .orderBy(F.desc(evidence), "term").collect()
    )
    terms, stems = _lexicon({bytes(r["term"]): r["toxic"] for r in found})
    automaton = compile_lexicon(terms, stems)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _hit_counts(automaton, batch)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, counts.T)], ["toxic", "a", "b", "c", "d"])

    rows = sample.mapInArrow(counted, "toxic int, a double, b double, c double, d double").toPandas().to_numpy(float)
    return ToxicityModel(automaton, _fit(rows[:, 1:], rows[:, 0]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the whole text of every row of ``docs`` (doc_id, text).

    Each word runs through the automaton of the lexicon. Terms near quotation
    marks or words of reporting count as quoted. The counts of a text give its
    score between 0 and 1; only the text is used.

    Null and empty texts get the score of a text without hits. Rows that
    repeat an id are scored each by itself. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                score = model.score(_hit_counts(model.automaton, batch))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more, all columns kept."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                texts = pa.RecordBatch.from_arrays([batch.column(place)], ["text"])
                yield batch.filter(pa.array(model.score(_hit_counts(model.automaton, texts)) < limit))

    return docs.mapInArrow(run, docs.schema)
