"""Conversations for training, taken from trees of replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import let, materialize

BEGIN, END = "<|im_start|>", "<|im_end|>"


def _escape(text: Column) -> Column:
    """Break control strings inside a text: <| becomes <\\|, <\\| becomes <\\\\|."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text as it was before it was formatted."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All paths from a root to a leaf of the trees in ``messages``.

    ``messages`` has tree_id, message_id and parent_id. Self-joins double the
    reach of a table of ancestors, so a tree of depth d takes about log2 d
    rounds; every round is written out. Only ids move, never texts.

    A message whose parent is not in the tree is a root. A path that runs into
    a cycle of replies has each message once.

    Returns tree_id, leaf_id, message_id and distance (replies to the leaf).
    """
    nodes = materialize(messages.select("tree_id", "message_id", "parent_id").distinct(), "replies")
    ids = nodes.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m")).distinct()
    same = F.col("tree_id").eqNullSafe(F.col("t"))
    jump = nodes.join(ids, same & (F.col("parent_id") == F.col("m"))).select(
        "tree_id", "message_id", F.col("parent_id").alias("ancestor")
    )
    answered = jump.select(F.col("tree_id").alias("t"), F.col("ancestor").alias("m")).distinct()
    paths = nodes.join(answered, same & (F.col("message_id") == F.col("m")), "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("distance")
    ).distinct()
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    jump, paths, reach = materialize(jump, "reply_jumps"), materialize(paths, "reply_paths"), 1
    while reach < largest:
        step = jump.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "ancestor")
        further = materialize(
            paths.join(step, same & (F.col("message_id") == F.col("m"))).select(
                "tree_id", "leaf_id", F.col("ancestor").alias("message_id"), (F.col("distance") + reach).alias("distance")
            ),
            "reply_paths",
        )
        if further.isEmpty():
            break
        paths = paths.union(further)
        jump = materialize(
            jump.withColumnRenamed("ancestor", "via")
            .join(step, same & (F.col("via") == F.col("m")))
            .select("tree_id", "message_id", "ancestor"),
            "reply_jumps",
        )
        reach *= 2
    return paths.groupBy("tree_id", "leaf_id", "message_id").agg(F.min("distance").alias("distance"))


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` paths of each reply tree as conversations.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. A
    branch scores the mean of its messages (null counts as 0); equal branches
    go by the smaller leaf id. Only the best ones are kept while ranking, so a
    tree with very many leaves is never sorted as a whole.

    Each turn is written as a control string, the role, a line break, the text
    and a closing control string. Control strings inside texts are escaped and
    come back with ``unescape``. Null role and text count as empty. Rows that
    repeat a message id all stand at its place, ordered by role and text.

    Returns tree_id, rank, formatted, and loss_spans: begin and end, in code
    points of the formatted text, of what assistants said.
    """
    paths = materialize(reply_paths(messages), "reply_paths")
    by = ["tree_id", "message_id"]
    scores = messages.groupBy(*by).agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    same = lambda a, b: a["tree_id"].eqNullSafe(b["tree_id"]) & (a["message_id"] == b["message_id"])
    best = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf_id")
    chosen = materialize(
        paths.join(scores, same(paths, scores))
        .groupBy(paths["tree_id"], "leaf_id").agg(F.avg("score").alias("branch_score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= branches)
        .select(F.col("tree_id").alias("t"), F.col("leaf_id").alias("leaf"), "rank"),
        "reply_branches",
    )
    kept = paths.join(chosen, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("leaf_id") == F.col("leaf")))
    turn = F.struct(
        (-F.col("distance")).alias("place"),
        F.regexp_replace(F.regexp_replace(_escape(F.coalesce("role", F.lit(""))), r"\\", r"\\\\"), "\n", r"\\n").alias("role"),
        _escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turns = (
        kept.join(messages, same(kept, messages))
        .groupBy(kept["tree_id"], "rank")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    head = lambda t: F.concat(F.lit(BEGIN), t["role"], F.lit("\n"))
    written = F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END + "\n")))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans")),
        lambda acc, t: let(acc["at"] + F.length(head(t)), lambda begin: F.struct(
            (begin + F.length(t["text"]) + len(END) + 1).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(acc["spans"], F.array(F.struct(begin.alias("begin"), (begin + F.length(t["text"])).alias("end")))),
            ).otherwise(acc["spans"]).alias("spans"),
        )),
    )["spans"]
    return turns.select("tree_id", "rank", F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were given."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(F.substr(p, F.lit(len(BEGIN) + 1)), "\n", 1)
    plain = lambda r: F.regexp_replace(F.regexp_replace(r, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(plain(role(p))).alias("role"),
            unescape(F.substr(p, F.length(role(p)) + len(BEGIN) + 2)).alias("text"),
        ),
    )


def as_messages(turns: DataFrame) -> DataFrame:
    """Turns of linear conversations (conv_id, turn, role, text) as reply trees.

    Each turn answers the one before it; equal turn numbers go by role and
    text. The window sorts a conversation on disk if it must.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (
        turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
        .select(
            F.col("conv_id").alias("tree_id"), "message_id",
            F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
            "role", "text", F.lit(0.0).alias("score"),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe what the result says when read.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (the assistant's texts),
    and formatted_chars.
    """
    messages = materialize(as_messages(turns), "messages")
    made = format_conversations(messages).withColumn("turns", read_turns(F.col("formatted")))
    lost = F.array_join(
        F.transform(
            "loss_spans",
            lambda s: unescape(F.substr("formatted", s["begin"] + 1, s["end"] - s["begin"])),
        ),
        "",
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.withColumn("lost", lost).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("lost").cast("long").alias("loss_chars"),
        F.sha2("lost", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
