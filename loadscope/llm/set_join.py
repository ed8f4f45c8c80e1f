"""Jaccard join of n-gram sets with a prefix tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.components import connected_components
from loadscope.llm.storage import broadcast_if_small, materialize
from loadscope.llm.word_arrays import shingles, text_bytes, word_hashes, words
from loadscope.session import ship_package

#: Postings that one task holds at a time, and n-grams of one block of sets.
BUCKET = 1_000_000
BLOCK = 4_000_000


def _prefix(n: int, percent: int, margin: int) -> int:
    """How many of the first n-grams of a set of n take part in the search."""
    return n - -(-percent * n // 100) + margin


def _margin(n: int) -> int:
    """N-grams that two similar sets share at least within their prefixes."""
    return max(1, n // 10)


def _row_sets(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    data, rows = text_bytes(batch.column("text"))
    begin, end, first = words(data, rows)
    hashes = word_hashes(data, begin, end)
    for a, b in zip(first[:-1], first[1:]):
        yield shingles(hashes[a:b], length)


def _set_key(grams: np.ndarray) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _describe(length: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sizes, keys, prefixes = [], [], []
                for grams in _row_sets(batch, length):
                    n = len(grams)
                    sizes.append(n)
                    keys.append(_set_key(grams) if n else None)
                    prefixes.append(grams[: _prefix(n, percent, _margin(n))].tobytes() if n else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(prefixes, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "prefix"],
                )

    return run


def _deal(buckets: int):
    """Postings of all sets in a task, grouped by ranges of the n-gram hash."""

    def flush(grams: list, keys: list) -> pa.RecordBatch:
        gram = np.concatenate([np.frombuffer(g, np.uint64) for g in grams])
        key = np.repeat(np.array(keys, np.int64), [len(g) // 8 for g in grams])
        bucket = ((gram >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        gram, key, bucket = gram[order], key[order], bucket[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(bucket[cuts[:-1]]),
                pa.array([gram[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([key[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            ],
            ["bucket", "grams", "keys"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, keys, held, seen = [], [], 0, set()
        for batch in batches:
            for key, prefix in zip(batch.column("set_key").to_pylist(), batch.column("prefix").to_pylist()):
                if key in seen:  # copies within the task post once
                    continue
                seen.add(key)
                grams.append(prefix)
                keys.append(key)
                held += len(prefix) // 8
                if held >= BUCKET:
                    yield flush(grams, keys)
                    grams, keys, held, seen = [], [], 0, set()
        if grams:
            yield flush(grams, keys)

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of n-grams that several sets have, with the number of sets."""

    def emit(grams: list, keys: list) -> pa.RecordBatch:
        gram = np.concatenate([np.frombuffer(g, np.uint64) for g in grams])
        key = np.concatenate([np.frombuffer(k, np.int64) for k in keys])
        order = np.lexsort((key, gram))
        gram, key = gram[order], key[order]
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (key[1:] != key[:-1])
        gram, key = gram[new], key[new]
        _, place, count = np.unique(gram, return_inverse=True, return_counts=True)
        count = count[place]
        keep = count > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(key[keep]), pa.array(count[keep].astype(np.int64)), pa.array(gram[keep].view(np.int64))],
            ["set_key", "sets", "gram"],
        )

    now, grams, keys = None, [], []
    for batch in batches:
        for bucket, g, k in zip(*(batch.column(c).to_pylist() for c in ("bucket", "grams", "keys"))):
            if bucket != now and grams:
                yield emit(grams, keys)
                grams, keys = [], []
            now = bucket
            grams.append(g)
            keys.append(k)
    if grams:
        yield emit(grams, keys)


class _Node:
    """A stretch of n-grams that the sets from ``low`` to ``high`` have in common."""

    __slots__ = ("start", "stop", "low", "high", "shortest", "longest", "children", "linked")

    def __init__(self, start, stop, low, high, lengths):
        self.start, self.stop, self.low, self.high = start, stop, low, high
        self.shortest, self.longest = lengths[low:high].min(), lengths[low:high].max()
        self.children = []
        self.linked = high - low == 1  # whether links hold all sets still to come together


def _tree(sets: list[np.ndarray], common: np.ndarray, lengths: np.ndarray) -> list[_Node]:
    """Prefix tree over sorted sets; ``common[i]`` n-grams begin both set i and i + 1."""
    roots: list[_Node] = []
    todo = [(0, len(sets), 0, roots)]
    while todo:
        low, high, depth, into = todo.pop()
        while low < high:
            stop = low + 1
            while stop < high and common[stop - 1] > depth:
                stop += 1
            until = int(common[low : stop - 1].min()) if stop - low > 1 else int(lengths[low])
            node = _Node(depth, until, low, stop, lengths)
            into.append(node)
            if stop - low > 1:
                inner = low
                while inner < stop and lengths[inner] == until:  # sets that end here
                    leaf = _Node(until, until, inner, inner + 1, lengths)
                    node.children.append(leaf)
                    inner += 1
                todo.append((inner, stop, until, node.children))
            low = stop
    return roots


def _drop_passed(nodes: list[_Node], i: int) -> None:
    """Forget the first nodes, whose sets all come before set i + 1."""
    passed = 0
    while passed < len(nodes) and nodes[passed].high <= i + 1:
        passed += 1
    del nodes[:passed]


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of ``sets`` the first one that links lead to.

    N-grams get one order for all sets, frequent ones first, and the sets go
    into a prefix tree in that order. Each set walks the tree; the overlap
    with a stretch counts for all sets below it. A subtree is left when even
    a match of everything that remains on both sides would be too little, or
    when it holds only sets before this one, or when links hold all its sets and
    this one together: a group of near copies is walked through once.
    """
    n = len(sets)
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    if n < 2:
        return parent
    grams, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, -count))] = np.arange(len(grams))
    parts = np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])
    ranked = [np.sort(p) for p in parts]
    order = sorted(range(n), key=lambda i: ranked[i].astype(">u4").tobytes())
    ranked = [ranked[i] for i in order]
    lengths = np.array([len(r) for r in ranked])
    common = np.zeros(n, np.int64)
    for i in range(n - 1):
        m = min(lengths[i], lengths[i + 1])
        differ = np.flatnonzero(ranked[i][:m] != ranked[i + 1][:m])
        common[i] = differ[0] if len(differ) else m
    roots = _tree(ranked, common, lengths)
    has = np.zeros(len(grams), bool)
    for i in range(n - 1):
        size = int(lengths[i])
        has[ranked[i]] = True
        _drop_passed(roots, i)
        todo = [(node, 0) for node in roots]
        walked = []
        while todo:
            node, overlap = todo.pop()
            if node.shortest * percent > size * 100 or node.longest * 100 < size * percent:
                continue
            if node.linked and root(order[node.high - 1]) == root(order[i]):
                continue
            stretch = ranked[node.low][node.start : node.stop]
            if len(stretch):
                overlap += int(np.count_nonzero(has[stretch]))
                left = size - int(np.searchsorted(ranked[i], stretch[-1], side="right"))
            else:
                left = size
            most = overlap + min(left, int(node.longest) - node.stop)
            if (100 + percent) * most < percent * (size + max(int(node.shortest), node.stop)):
                continue
            if node.children:
                _drop_passed(node.children, i)
                todo.extend((child, overlap) for child in node.children)
                walked.append(node)
            else:
                a, b = root(order[i]), root(order[node.low])
                parent[max(a, b)] = min(a, b)
        for node in reversed(walked):  # children before parents; the last set is never dropped
            to = root(order[node.high - 1])
            node.linked = all(child.linked and root(order[child.high - 1]) == to for child in node.children)
        has[ranked[i]] = False
    return np.array([root(i) for i in range(n)])


def _link_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys = np.array(table.column("set_key").to_pylist(), np.int64)
        keys, first = np.unique(keys, return_index=True)
        grams = table.column("grams").to_pylist()
        sets = [np.frombuffer(grams[i], np.uint64) for i in first]
        to = similar_sets(sets, percent)
        return pa.table({"a": pa.array(keys), "b": pa.array(keys[to])})

    return run


def _chosen_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("set_key").to_pylist()
            keep, grams = [], []
            for i, found in enumerate(_row_sets(batch, length)):
                if len(found) and _set_key(found) == wanted[i]:
                    keep.append(i)
                    grams.append(found.tobytes())
            rest = batch.select(["set_key", "areas"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(grams, pa.binary())], ["set_key", "areas", "grams"])

    return run


def similar_documents(docs: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """Link ``docs`` (doc_id, text) whose n-gram sets are similar.

    A set holds every run of ``length`` words once, with A to Z in lower case;
    shorter texts have one run of all words. Two documents link when their
    Jaccard similarity is at least ``percent`` hundredths.

    1. Each document is reduced to a key of its whole set and the n-grams of
       its prefix in hash order. Equal sets are one from here on.
    2. Two similar sets share a known number of n-grams in these prefixes, so
       they share one among the rarest n-grams of each. Postings are counted
       by n-gram, and each set keeps only its rarest shared ones. Most
       documents share none and are done.
    3. Every such n-gram leads to one of its sets, its hub. The sets that lead
       to one hub form an area; no pairs are written. Similar sets share an
       area. A set may lie in several, yet areas do not grow by chains.
    4. Each area is joined exactly in a prefix tree. An area with more than
       ``BLOCK`` n-grams is cut into blocks, and every two blocks are joined.
    5. The links found give the final components.

    Texts without words are linked with nothing. Null text counts as empty.
    Rows that repeat an id are told apart by their text. Rows without an id
    take part, and their group's smallest id may be null. Other columns are
    ignored.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = materialize(
        rows.mapInArrow(_describe(length, percent), "doc_id long, n_shingles long, set_key long, prefix binary"),
        "set_prefixes",
    )
    postings = sets.agg(F.sum(F.length("prefix") / 8)).first()[0] or 0
    buckets = max(64, int(postings // BUCKET) * 2)
    dealt = sets.where("set_key IS NOT NULL").select("set_key", "prefix").mapInArrow(
        _deal(buckets), "bucket long, grams binary, keys binary"
    )
    shared = (
        dealt.repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_shared, "set_key long, sets long, gram long")
    )
    classes = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("stands"), F.first("n_shingles").alias("n")
    )
    least = F.floor((F.col("n") * percent + 99) / 100).cast("long")
    margin = F.greatest(F.lit(1), F.floor(F.col("n") / 10)).cast("long")
    # The partner may be smaller by the factor percent / 100, and so its margin.
    surely = F.greatest(F.lit(1), F.floor(F.floor((F.col("n") * percent + 99) / 100) / 10)).cast("long")
    prefix = F.least(F.col("n"), F.col("n") - least + margin)
    rare = prefix - surely + 1 - (prefix - F.size("posts"))
    signs = materialize(
        shared.groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("posts"))
        .join(classes, "set_key")
        .where(rare > 0)
        .select("set_key", F.explode(F.slice("posts", F.lit(1), rare.cast("int"))).alias("post"))
        .select("set_key", F.col("post.gram").alias("gram")),
        "rare_shared",
    )
    hubs = signs.groupBy("gram").agg(F.min("set_key").alias("b"))
    areas = materialize(signs.join(hubs, "gram").select("set_key", F.col("b").alias("area")).distinct(), "areas")
    members = areas.join(classes, "set_key")
    sized = members.groupBy("area").agg(
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("sets")
    )
    wanted = materialize(
        members.join(sized.where("sets > 1"), "area")
        .groupBy("set_key", F.col("stands").alias("wanted_id"))
        .agg(F.collect_list(F.struct("area", "blocks")).alias("areas")),
        "wanted_sets",
    )
    chosen = rows.join(
        broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    ).select("set_key", "areas", "text")
    full = (
        chosen.mapInArrow(_chosen_sets(length), "set_key long, areas array<struct<area: long, blocks: int>>, grams binary")
        .select("set_key", "grams", F.inline("areas"))
    )
    mine = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")),
    )
    found = (
        full.withColumn("pair", F.explode(pairs))
        .groupBy("area", "pair")
        .applyInArrow(_link_block(percent), "a long, b long")
    )
    groups = connected_components(found.where("a != b"))
    named = materialize(
        groups.withColumnRenamed("node", "set_key").join(classes, "set_key")
        .select("set_key", "component", "stands"),
        "linked_sets",
    )
    names = named.groupBy("component").agg(F.min("stands").alias("linked_id"))
    known = classes.select("set_key", "stands").join(
        named.select("set_key", "component").join(names, "component").select("set_key", "linked_id"),
        "set_key", "left",
    ).select("set_key", F.coalesce("linked_id", "stands").alias("linked_id"))
    return (
        sets.select("doc_id", "n_shingles", "set_key")
        .join(known, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("linked_id", "doc_id").alias("component_id"))
    )


def without_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group that links hold together.

    A document is a doc_id with its text, so a text is not lost because its id
    also stands at another one, and copies without an id go too. The document
    with the smallest doc_id stays, in every row that repeats it; one without
    an id stays only in a group without any. Documents without words are linked
    with nothing and stay.
    """
    own = F.xxhash64("doc_id", "text").alias("own")
    groups = similar_documents(docs.select(own.alias("doc_id"), "text"), length, percent)
    linked = groups.where("doc_id != component_id").select(F.col("doc_id").alias("own"), "component_id").distinct()
    linked = materialize(linked, "similar_documents")
    whole = linked.union(linked.select("component_id", "component_id").distinct())
    members = materialize(docs.select("doc_id", own).join(broadcast_if_small(whole), "own"), "similar_members")
    stays = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "own"))["own"].alias("own"))
    gone = materialize(members.select("own").distinct().join(stays, "own", "left_anti"), "similar_gone")
    return docs.join(broadcast_if_small(gone), own == gone["own"], "left_anti")
