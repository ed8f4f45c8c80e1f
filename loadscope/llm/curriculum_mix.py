"""Mixing sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import SPACE, broadcast_if_small, materialize, text_of

#: Weight of a source over the course of training, as (time, weight) knots
#: joined by straight lines: steady, fading and growing. Sources take them in turn.
SCHEDULES = (
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 1.5), (0.6, 1.0), (1.0, 0.25)),
    ((0.0, 0.25), (0.4, 1.0), (1.0, 1.5)),
)
WEIGHTS = (3, 1, 2)
#: Ranges that each source is dealt into, so that no source is summed in one task.
CELLS = 1024


def _time_of(share: Column, knots: Sequence[tuple[float, float]]) -> Column:
    """The time by which a source has delivered ``share`` of its words.

    The integral of the schedule is quadratic between two knots, so its
    inverse is the root of a quadratic, written so that flat pieces work.
    """
    pieces = list(zip(knots, knots[1:]))
    areas = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pieces]
    total, before, out = sum(areas), 0.0, None
    for ((t0, w0), (t1, w1)), area in zip(pieces, areas):
        left = F.greatest(share * total - before, F.lit(0.0))
        root = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) / (t1 - t0) * left, F.lit(0.0)))
        time = F.least(t0 + F.when(left > 0, 2 * left / (w0 + root)).otherwise(0.0), F.lit(t1))
        before += area
        reached = share * total <= before
        out = F.when(reached, time) if out is None else out.when(reached, time)
    return out.otherwise(F.lit(float(knots[-1][0])))


def source_targets(
    sources: DataFrame, weights: Sequence[int], demand: float, max_repeats: int
) -> DataFrame:
    """Share ``demand`` times all words among ``sources`` (source, source_size).

    Sources in the order of their names (null last) take ``weights`` in turn.
    No target exceeds ``max_repeats`` times the source's size; what a full
    source leaves is shared by weight among the others. Sorted by how soon
    they fill up, the sources before some point are full and the others get
    the same words per unit of weight, so running sums find that level.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")
    )
    fill = Window.orderBy("full_at", "rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        sources.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (
                F.sum("source_size").over(everything) * float(demand)
                - F.coalesce(F.sum("most").over(before), F.lit(0.0))
            )
            / F.sum("weight").over(onward),
        )
        .withColumn("first_open", F.when(
            F.col("full_at") > F.col("level"), F.struct("full_at", "rank", "level")
        ))
        .withColumn("open_level", F.min("first_open").over(everything)["level"])
    )
    target = F.least("most", F.coalesce(F.col("open_level") * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", "rank", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    demand: float = 1.5,
    max_repeats: int = 2,
    schedules: Sequence[Sequence[tuple[float, float]]] = SCHEDULES,
) -> DataFrame:
    """Plan how often and when training reads each row of ``docs``.

    Adds size (words), source_size, target (words wanted of the source), taken
    (words the mix takes of the row, repeats counted) and positions, the times
    between 0 and 1 at which training reads the row, one for each pass.

    A source is read in a fixed random order, again from its start when it is
    used up, until its target is met; the row at that end gives only the words
    still wanted. Its schedule says how the demand for the source is spread
    over training; the place of a row in the source's demand, put through the
    inverse of the schedule's integral, is its position.

    Running sums are made within 1,024 ranges of each source and then over
    the ranges, so a source with a third of all rows is spread as widely as
    the table. Null text has no words; rows without words are taken 0 times.
    Null is a source of its own. Rows that repeat an id count each by itself.
    Columns of the added names are replaced; any others are kept.
    """
    added = ("size", "source_size", "target", "taken", "positions")
    kept = [c for c in docs.columns if c not in added]
    sized = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("doc"),
        "doc_id",
        "source",
        F.regexp_count(text_of(), F.lit(rf"[^{SPACE}]+")).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell"),
    )
    cells = materialize(
        sized.groupBy("source", "cell").agg(F.sum("size").alias("cell_size")), "mix_cells"
    )
    targets = source_targets(
        cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")),
        weights, demand, max_repeats,
    ).withColumnRenamed("source", "its_source")
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        cells.withColumn("offset", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("its_source")))
        .select("its_source", F.col("cell").alias("its_cell"), "offset", "source_size", "target", "rank"),
        "mix_offsets",
    )
    order = Window.partitionBy("source", "cell").orderBy(
        F.xxhash64("doc_id", F.lit("order")), "doc_id", "size"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sized.withColumn("end", F.sum("size").over(order))
        .join(
            broadcast_if_small(offsets, 200_000),
            F.col("source").eqNullSafe(F.col("its_source")) & (F.col("cell") == F.col("its_cell")),
        )
        .withColumn("begin", F.col("offset") + F.col("end") - F.col("size"))
    )
    passes = []
    for k in range(max_repeats):
        start = F.col("begin") + F.col("source_size") * k
        words = F.greatest(
            F.least(F.round("target").cast("long") - start, F.col("size")), F.lit(0).cast("long")
        )
        share = (start + words / 2) / F.col("target")
        time = F.lit(None).cast("double")
        for i, knots in enumerate(schedules):
            time = F.when(F.col("rank") % len(schedules) == i, _time_of(share, knots)).otherwise(time)
        passes.append(F.struct(words.alias("words"), time.alias("time")))
    read = F.filter("passes", lambda p: p["words"] > 0)
    return placed.withColumn("passes", F.array(*passes)).select(
        *[F.col("doc")[c].alias(c) for c in kept],
        "size",
        "source_size",
        "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"]).alias("taken"),
        F.transform(read, lambda p: p["time"]).alias("positions"),
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time that training reads a document, by position.

    The sort deals rows by ranges of the position, so each task writes one
    stretch of training. Rows that are never read are left out.
    """
    kept = [c for c in mixed.columns if c not in ("positions", "position")]
    return mixed.select(*kept, F.explode("positions").alias("position")).orderBy("position", "doc_id")
