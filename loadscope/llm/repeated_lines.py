"""Passages that repeat within and across documents, found by windows of words and of lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import broadcast_if_small, let, materialize, text_of

#: Scripts written without blanks: there each character is a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\x{20000}-\x{3FFFF}"
#: Shorter repeated passages stay, unless they hold ``LINES`` whole lines.
MIN_CHARS = 150
LINES = 3
#: Words in a window, and consecutive windows of which at least one is looked
#: at. Every passage of ``SPAN + REACH - 1`` words holds such a window.
SPAN = 8
REACH = 8


def _words(text: Column) -> Column:
    """The words of ``text``, each with the white space after it, so that they join to it."""
    gap = r"(?<=\s)(?=\S)"
    return F.when(
        F.octet_length(text) > F.length(text), F.split(text, rf"{gap}|(?<=[{UNSPACED}])(?=\S)", -1)
    ).otherwise(F.split(text, gap, -1))


def _hashes(words: Column) -> Column:
    """A hash of each word without its white space."""
    def bare(word: Column) -> Column:
        # Trimming blanks alone is much faster, and enough for most words.
        other = reduce(Column.__or__, [F.contains(word, F.lit(c)) for c in "\n\t\r\f\v"])
        return F.when(other, F.rtrim(word, F.lit(" \n\t\r\f\v"))).otherwise(F.rtrim(word))

    return F.transform(words, lambda w: F.xxhash64(bare(w)))


def _word_windows(hashes: Column) -> Column:
    """Of every ``REACH`` consecutive windows the one whose first word has the least hash.

    The choice hangs on the words alone, so it falls on the same windows of a
    passage wherever that stands. The lower half of each number is its place.
    """
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (SPAN - 1), F.lit(0)))
    least = F.transform(starts, lambda h, at: h.bitwiseAND(F.lit(0x7FFFFFFF00000000)) + at)

    def with_next(numbers: Column, step: int) -> Column:
        return let(numbers, lambda all_: F.transform(all_, lambda n, at: F.least(n, F.get(all_, at + step))))

    reach = 1
    while reach < REACH:
        step = min(reach, REACH - reach)
        least, reach = with_next(least, step), reach + step
    places = F.transform(F.array_distinct(least), lambda n: n.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))
    return F.transform(places, lambda at: F.struct(
        at.alias("at"), F.lit(SPAN).alias("size"), F.lit(False).alias("lines"),
        F.xxhash64(F.slice(hashes, at + 1, F.lit(SPAN))).alias("hash"),
    ))


def _line_windows(words: Column, hashes: Column) -> Column:
    """Every ``LINES`` consecutive lines that are not blank."""
    begins = F.transform(words, lambda w, at: F.when(
        F.when(at == 0, F.rlike(w, F.lit(r"\S"))).otherwise(F.contains(F.get(words, at - 1), F.lit("\n"))), at
    ))
    borders = F.concat(F.filter(begins, lambda at: at.isNotNull()), F.array(F.size(words)))
    return let(borders, lambda all_: F.transform(
        F.slice(all_, F.lit(1), F.greatest(F.size(all_) - LINES, F.lit(0))),
        lambda at, k: F.struct(
            at.alias("at"), (F.get(all_, k + LINES) - at).alias("size"), F.lit(True).alias("lines"),
            F.xxhash64(F.slice(hashes, at + 1, F.get(all_, k + LINES) - at), F.lit(LINES)).alias("hash"),
        ),
    ))


def _windows(text: Column) -> Column:
    return let(_words(text), lambda words: let(
        _hashes(words), lambda hashes: F.concat(_word_windows(hashes), _line_windows(words, hashes))
    ))


def _around(hashes: Column, window: Column) -> Column:
    """The words next to a window, the nearest first: as many as can lie outside all windows."""
    near = F.sequence(F.lit(0), F.lit(REACH - 2))
    return F.struct(
        window["hash"].alias("hash"),
        F.transform(near, lambda k: F.get(hashes, window["at"] - 1 - k)).alias("before"),
        F.transform(near, lambda k: F.get(hashes, window["at"] + window["size"] + k)).alias("after"),
    )


def _equal(kept: Column, own: Callable[[Column], Column]) -> Column:
    """How many words of ``kept`` equal ``own`` of their place, up to the first that does not."""
    same = F.transform(kept, lambda word, k: F.coalesce(word == own(k), F.lit(False)))
    return F.coalesce(F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int") - 1, F.lit(0))


def _without(words: Column, hashes: Column, runs: Column, min_chars: int) -> Column:
    """The text of ``words`` without the ``runs``, grown over the equal words at their edges."""
    piece = lambda begin, end: F.array_join(F.slice(words, begin + 1, end - begin), "")
    grown = F.transform(runs, lambda r, i: F.struct(
        F.greatest(
            r["begin"] - _equal(r["before"], lambda k: F.get(hashes, r["begin"] - 1 - k.cast("int"))),
            F.get(runs, i - 1)["end"],
        ).alias("begin"),
        F.least(
            r["end"] + _equal(r["after"], lambda k: F.get(hashes, r["end"] + k.cast("int"))),
            F.get(runs, i + 1)["begin"],
        ).alias("end"),
        r["lines"].alias("lines"),
    ))
    begins = lambda all_: F.filter(all_, lambda r, i: (i == 0) | (F.get(all_, i - 1)["end"] < r["begin"]))
    ends = lambda all_: F.filter(
        all_, lambda r, i: (i == F.size(all_) - 1) | (F.get(all_, i + 1)["begin"] > r["end"])
    )
    cuts = let(grown, lambda all_: F.filter(
        F.zip_with(begins(all_), ends(all_), lambda a, b: F.struct(a["begin"].alias("begin"), b["end"].alias("end"))),
        lambda c: (F.length(piece(c["begin"], c["end"])) >= min_chars)
        | F.exists(all_, lambda r: r["lines"] & (r["begin"] >= c["begin"]) & (r["end"] <= c["end"])),
    ))
    # What stays lies between the end of one cut and the beginning of the next.
    bounds = F.concat(
        F.array(F.lit(0)),
        F.flatten(F.transform(cuts, lambda r: F.array(r["begin"], r["end"]))),
        F.array(F.size(words)),
    )
    return let(bounds, lambda at: F.array_join(
        F.transform(
            F.sequence(F.lit(0), (F.size(at) / 2).cast("int") - 1),
            lambda k: piece(F.get(at, k * 2), F.get(at, k * 2 + 1)),
        ),
        "",
    ))


def _runs(covered: DataFrame) -> DataFrame:
    """Covered windows of a text that touch or overlap, as one row with its outer windows."""
    in_text = Window.partitionBy("owner", "key").orderBy("begin", "end")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        covered.withColumn("is_new", (F.coalesce(before, F.lit(-1)) < F.col("begin")).cast("int"))
        .withColumn("run", F.sum("is_new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("owner", "key", "run")
        .agg(
            F.min(F.struct("begin", "shifted", "hash")).alias("head"),
            F.max(F.struct("end", "hash")).alias("tail"),
            F.max("lines").alias("lines"),
        )
        .select(
            "owner", "key", "head.begin", "tail.end", "lines",
            F.when(~F.col("head.shifted"), F.col("head.hash")).alias("head"), F.col("tail.hash").alias("tail"),
        )
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Cut passages out of ``docs`` that stand earlier in them or in another document.

    Windows of eight words and of three lines are hashed. Of all places with
    the same window, the first one in the document with the smallest doc_id
    keeps it; at the others its words are covered. Covered words that touch or
    overlap merge into one passage, which grows over the words at its edges
    that the kept place has too. A passage of at least ``min_chars``
    characters, or with three whole lines, is removed. Words are compared
    without the white space around them. A document that loses all its text is
    dropped; every other document stays, in all its columns.

    Every repeated passage of 15 words is found, wherever it begins and ends.
    Windows are combined before the shuffle, so a passage that a third of all
    documents share reaches the reducers as one row per task.

    Null and empty texts stay as they are. Rows with the same doc_id and the
    same text count as one document. Rows without an id come after all others.
    n_chars, if there is such a column, follows the new text.
    """
    key = (F.coalesce("doc_id", F.lit(2**63 - 1)).alias("owner"), F.xxhash64("text").alias("key"))
    wrapped = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *key)
    # Both passes over the windows read these hashes; the texts are split once.
    hashed = materialize(docs.select(*key, _windows(text_of()).alias("windows")), "window_hashes")
    windows = hashed.select("owner", "key", F.inline("windows"))
    repeated = materialize(
        windows.groupBy("hash")
        .agg(F.min("owner").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("hash", "first"),
        "repeated_windows",
    )
    places = materialize(windows.join(broadcast_if_small(repeated), "hash"), "repeated_places")
    kept = materialize(
        places.where("owner = first").groupBy("hash", "first")
        .agg(F.min(F.struct("key", "at", "size")).alias("kept")),
        "kept_windows",
    )
    same_text = (F.col("owner") == F.col("first")) & (F.col("key") == F.col("kept.key"))
    # A window that overlaps the kept one covers only the words after it.
    begin = F.when(same_text, F.greatest("at", F.col("kept.at") + F.col("size"))).otherwise(F.col("at"))
    covered = (
        places.join(broadcast_if_small(kept.select("hash", "kept")), "hash")
        .withColumns({"begin": begin, "end": F.col("at") + F.col("size")})
        .where("begin < end")
        .select("owner", "key", "begin", "end", "lines", "hash", (F.col("begin") > F.col("at")).alias("shifted"))
    )
    runs = materialize(_runs(covered), "covered_runs")
    edges = runs.select(F.explode(F.array("head", "tail")).alias("hash")).distinct()
    wanted = materialize(
        edges.join(kept, "hash")
        .groupBy(F.col("first").alias("its_owner"), F.col("kept.key").alias("its_key"))
        .agg(F.collect_list(F.struct("hash", "kept.at", "kept.size")).alias("wanted")),
        "kept_edges",
    )
    is_its = (F.col("owner") == F.col("its_owner")) & (F.col("key") == F.col("its_key"))
    around = materialize(
        docs.select("text", *key).join(wanted, is_its)
        .select(F.inline(let(
            _hashes(_words(text_of())),
            lambda hashes: F.transform("wanted", lambda window: _around(hashes, window)),
        )))
        .dropDuplicates(["hash"]),
        "kept_surroundings",
    )
    around = broadcast_if_small(around, 300_000)
    covered_runs = materialize(
        runs.join(around.select(F.col("hash").alias("head"), "before"), "head", "left")
        .join(around.select(F.col("hash").alias("tail"), "after"), "tail", "left")
        .groupBy(F.col("owner").alias("its_owner"), F.col("key").alias("its_key"))
        .agg(F.sort_array(F.collect_list(F.struct("begin", "end", "lines", "before", "after"))).alias("runs")),
        "runs_of_texts",
    )
    cut = (
        wrapped.join(covered_runs, is_its, "left")
        # As a generated row the text is made once, not again for every use.
        .select("doc", F.explode(F.array(F.when(
            F.col("runs").isNotNull(),
            F.nullif(
                let(_words(F.col("doc.text")), lambda words: let(
                    _hashes(words), lambda hashes: _without(words, hashes, F.col("runs"), min_chars)
                )),
                F.col("doc.text"),
            ),
        ))).alias("left"))
        .where("left IS NULL OR left != ''")
    )
    text = F.coalesce("left", "doc.text")
    new = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length("left").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.coalesce(length, "doc.n_chars")
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
