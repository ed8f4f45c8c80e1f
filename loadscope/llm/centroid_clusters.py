"""Exact centroid clustering of embeddings, with Ptolemaic lower bounds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.storage import materialize
from loadscope.session import ship_package

#: Components become whole multiples of 1 / SCALE, so that sums are exact.
SCALE = 1024
#: The largest whole component whose squared distances still fit a long.
_LARGEST = 1 << 27
_BATCH = 8192


def _vectors(column: pa.Array) -> np.ndarray:
    """A column of arrays of equal length as rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    gap = x - y
    return np.einsum("ij,ij->i", gap, gap)


def _to_pivots(pivots: np.ndarray):
    """Add the distances of each vector to the pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column("v")).astype(np.int64)
            near = np.stack([np.sqrt(_squared(x, p).astype(float)) for p in pivots], axis=1)
            column = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(pivots), near.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "near"])

    return run


def nearest(
    x: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each row of ``x``, its squared distance, and how many were worked out.

    For a pair of pivots p, q Ptolemy's inequality gives
    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q). The centroid with
    the least bound is measured first; another one only where its bound,
    lowered by more than any rounding error, does not exceed that distance.
    Of equally near centroids the smaller number wins.
    """
    to_pivot = np.sqrt(((centroids[:, None] - pivots[None]) ** 2).sum(axis=2).astype(float))
    bound = np.zeros((len(x), len(centroids)))
    for p in range(0, len(pivots) - 1, 2):
        q = p + 1
        apart = np.sqrt(float(((pivots[p] - pivots[q]) ** 2).sum()))
        if apart == 0:
            continue
        one, two = np.outer(near[:, p], to_pivot[:, q]), np.outer(near[:, q], to_pivot[:, p])
        np.maximum(bound, (np.abs(one - two) - 1e-12 * (one + two)) / apart, out=bound)
    best = bound.argmin(axis=1)
    distance = _squared(x, centroids[best])
    work = len(x)
    first = best.copy()
    for c in range(len(centroids)):
        rest = np.flatnonzero((first != c) & (bound[:, c] ** 2 * (1 - 1e-12) <= distance))
        work += len(rest)
        d = _squared(x[rest], centroids[c])
        better = (d < distance[rest]) | ((d == distance[rest]) & (c < best[rest]))
        best[rest[better]], distance[rest[better]] = c, d[better]
    return best, distance, work


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """Members and component sums of each cluster, one row per cluster and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            whole, cached = _vectors(batch.column("v")), _vectors(batch.column("near"))
            for low in range(0, len(whole), _BATCH):
                x = whole[low : low + _BATCH].astype(np.int64)
                best, _, _ = nearest(x, cached[low : low + _BATCH], centroids, pivots)
                count += np.bincount(best, minlength=len(centroids))
                for c in range(len(centroids)):
                    total[c] += x[best == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(count), dtype=np.int32)), pa.array(count), pa.array(list(total))],
            ["cluster", "n", "total"],
        )

    return run


def _assigned(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column("v")).astype(np.int64)
            best, distance, _ = nearest(x, _vectors(batch.column("near")), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    return run


def whole_vectors(embeddings: DataFrame, size: int) -> DataFrame:
    """(vec_id, v): embeddings with ``size`` finite components, as whole numbers.

    Vectors of another length, with a null or a non-finite component are left
    out, and so are those with a component of 131,072 or more on either side
    of zero, whose distances no long can hold.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LARGEST // SCALE))
    return embeddings.where((F.size("embedding") == size) & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("v"),
    )


def cluster_centroids(
    embeddings: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: str = "3"
) -> DataFrame:
    """Split ``embeddings`` (vec_id, embedding) into ``k`` clusters around centroids.

    The start is the ``k`` vectors with the smallest hash of ``seed`` and id;
    they are also the pivots, and every vector keeps its distances to them in
    a written table. Each of the ``rounds`` assigns every vector to the
    nearest centroid (ties: the smaller number) and moves each centroid to the
    floor of its members' mean; a centroid without members stays. All sums are
    of whole numbers, so any partitioning gives the same clusters.

    Only ``k`` sums per task are shuffled and only ``k`` rows reach the
    driver, however large a cluster is. See ``whole_vectors`` for the vectors
    left out. Repeated rows count as often as they occur; with fewer than
    ``k`` vectors each starts a centroid, and an empty table gives no rows.
    Other columns are ignored.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = whole_vectors(embeddings, size)
    start = rows.orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), "v"
    ).limit(k).collect()
    out = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not start:
        return spark.createDataFrame([], out)
    centroids = np.array([r["v"] for r in start], dtype=np.int64)
    pivots = centroids.copy()
    cached = materialize(
        rows.mapInArrow(_to_pivots(pivots), "vec_id long, v array<int>, near array<double>"), "pivot_distances"
    )
    for _ in range(rounds):
        parts = cached.mapInArrow(_sums(centroids, pivots), "cluster int, n long, total array<long>")
        sums = parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(size)]).alias("total")
        )
        moved = centroids.copy()
        for r in sums.where("n > 0").collect():
            moved[r["cluster"]] = [t // r["n"] for t in r["total"]]
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = materialize(
        cached.mapInArrow(_assigned(centroids, pivots), "vec_id long, cluster int, distance long"), "clusters"
    )
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    clusters = spark.createDataFrame(
        [
            (c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, v)).encode()).hexdigest())
            for c, v in enumerate(centroids.tolist())
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
