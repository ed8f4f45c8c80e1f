"""K-nearest-neighbour regression by grid candidate joins.

Instead of pairing every test row with every training row, both sides are
assigned to grid cells of width ``r`` in feature space and joined on cell
ids, the test side expanded to its 3^d neighbouring cells. Any training row
outside those cells is farther than ``r``, so when a test row's k-th
candidate lies within ``r`` its neighbours are exact. Rows that fail the
test are retried with a doubled radius until every row is settled, at the latest
when the cells cover all rows; the approximate variant accepts the first pass's
best candidates instead.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.session import shared_dir


def _cells(df: DataFrame, features: list[str], r: float, prefix: str) -> DataFrame:
    return df.withColumns({f"{prefix}{i}": F.floor(F.col(c) / F.lit(r)).cast("long") for i, c in enumerate(features)})


def _candidates(train: DataFrame, test: DataFrame, features: list[str], keys: list[str], ties: list[str], label: str, r: float) -> DataFrame:
    d = len(features)
    tr = _cells(train.select(*[F.col(c).alias(f"t_{c}") for c in features], *[F.col(k).alias(f"tie_{k}") for k in ties],
                             F.col(label).alias("_y")), [f"t_{c}" for c in features], r, "cell")
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in itertools.product((-1, 0, 1), repeat=d)])
    te = _cells(test.select(*features, *keys), features, r, "own").withColumn("_off", F.explode(offsets))
    te = te.withColumns({f"cell{i}": F.col(f"own{i}") + F.col("_off")[i] for i in range(d)})
    joined = te.join(tr, [f"cell{i}" for i in range(d)], "inner")
    dist2 = sum((F.col(c) - F.col(f"t_{c}")) ** 2 for c in features)
    return joined.select(*keys, dist2.alias("_d2"), *[F.col(f"tie_{k}") for k in ties], "_y")


def knn_predict(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    keys: list[str],
    label: str,
    k: int = 5,
    radius: float = 0.5,
    exact: bool = True,
    ties: list[str] | None = None,
) -> DataFrame:
    """Mean label of the k nearest training rows for every test row.

    Distance ties are broken by the training rows' ``ties`` ascending, which
    are the ``keys`` if not given. With fewer than ``k`` training rows all of them count; with none no row is
    returned. Returns ``keys`` and ``predicted``.
    """
    shared_dir(test.sparkSession)
    ties = keys if ties is None else ties
    pending = test.select(*features, *keys)
    results = None
    r = radius
    both = train.select(*features).unionByName(test.select(*features))
    spans = both.agg(*[(F.max(c) - F.min(c)).alias(c) for c in features]).first()
    widest = max((s for s in spans if s is not None), default=0.0)
    while True:
        whole = r >= widest
        cand = _candidates(train, pending, features, keys, ties, label, r)
        order = Window.partitionBy(*keys).orderBy("_d2", *[F.col(f"tie_{c}") for c in ties])
        top = cand.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
        summary = top.groupBy(*keys).agg(
            F.avg("_y").alias("predicted"), F.count(F.lit(1)).alias("_found"), F.max("_d2").alias("_dk2")
        )
        enough = (F.col("_found") >= k) & ((F.col("_dk2") <= r * r) | F.lit(not exact))
        settled = summary.where(enough | F.lit(whole))
        # Settled rows are checkpointed to the shared folder so later rounds
        # do not recompute earlier ones.
        settled = settled.select(*keys, "predicted").checkpoint(eager=True)
        results = settled if results is None else results.unionByName(settled)
        pending = pending.join(settled.select(*keys), keys, "left_anti").checkpoint(eager=True)
        if whole or pending.isEmpty():
            break
        r *= 2
    return results
