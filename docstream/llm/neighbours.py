"""Nearest neighbours through stable projections and a kd-tree.

Gaussian projections to 8 dimensions keep distances in a known way: the squared projected
distance over the squared true one follows a chi-square law. Projected vectors are dealt to
the leaves of a kd-tree. A query first searches its own leaf, nearest projections first,
and stops when the law says that a closer vector further out is unlikely. It then visits
just those leaves whose box lies within that radius.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.storage import stored
from docstream.session import ship_package

DIMENSIONS, CONFIDENCE = 8, 0.98
LEAF_ROWS, SAMPLE_ROWS = 4096, 20_000


def chi_square(x: float) -> float:
    """Distribution function for DIMENSIONS (an even number of) degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


def radius_factor(confidence: float = CONFIDENCE) -> float:
    """The squared projected over squared true distance that is reached with this probability."""
    low, high = 0.0, 200.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < confidence else (low, middle)
    return high


def leaf_boxes(points: np.ndarray, leaves: int) -> np.ndarray:
    """Boxes (low and high corner) of a kd-tree that halves the widest side of its fullest box."""
    boxes = [(len(points), np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf), points)]
    done = []
    while boxes and len(boxes) + len(done) < leaves:
        boxes.sort(key=lambda b: b[0])
        size, low, high, own = boxes.pop()
        side = int(np.argmax(np.ptp(own, axis=0))) if size else 0
        cut = np.median(own[:, side]) if size else 0.0
        left = own[:, side] < cut
        if not left.any():
            done.append((size, low, high, own))
            continue
        below, above = high.copy(), low.copy()
        below[side] = above[side] = cut
        boxes += [(int(left.sum()), low, below, own[left]), (int((~left).sum()), above, high, own[~left])]
    return np.array([[low, high] for _, low, high, _ in boxes + done])


def search(queries: np.ndarray, own_ids: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
           projection: np.ndarray, k: int, factor: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and squared distances of its nearest vectors in one leaf.

    Vectors are verified in the order of their projected distance until no closer one is likely.
    """
    flat, found = vectors @ projection, []
    for query, own, bound in zip(queries, own_ids, bounds):
        near = ((flat - query @ projection) ** 2).sum(axis=1)
        order, at = np.argsort(near, kind="stable"), 0
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        while at < len(order) and near[order[at]] <= factor * bound:
            part = order[at:at + 128]
            part, at = part[ids[part] != own], at + 128
            best = np.concatenate([best, ((vectors[part] - query) ** 2).sum(axis=1)])
            best_ids = np.concatenate([best_ids, ids[part]])
            keep = np.lexsort((best_ids, best))[:k]
            best, best_ids = best[keep], best_ids[keep]
            if len(best) == k:
                bound = min(bound, best[-1])
        found.append((best_ids, best))
    return found


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row whose ``vec_id`` is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``; returns ``query_id, rank, vec_id, score`` with the exact
    Euclidean distance, ties to the smaller id. Rows take no part if the id or vector is null,
    if the vector holds null or non-finite components or only zeros, or if its length is not
    the most frequent one. Of equal vectors only the ``k + 1`` smallest ids can be
    neighbours, so only they are indexed. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")) \
        .filter("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < "
                "double('infinity')) and exists(embedding, x -> x <> 0)").dropDuplicates(["vec_id"])
    rows = stored(rows, "vectors")
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("embedding") == size["size"])
    projection = np.random.default_rng(5).normal(size=(size["size"], DIMENSIONS))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow().to_pandas()["embedding"]
    boxes = leaf_boxes(np.stack(sample.to_list()) @ projection, math.ceil(size["count"] / LEAF_ROWS))
    factor = radius_factor()

    @F.pandas_udf("int")
    def leaf(column: pd.Series) -> pd.Series:
        points = np.stack(column.to_list()) @ projection if len(column) else np.zeros((0, DIMENSIONS))
        inside = np.zeros(len(points), np.int32)
        for i, (low, high) in enumerate(boxes):
            inside[((points >= low) & (points < high)).all(axis=1)] = i
        return pd.Series(inside)

    @F.pandas_udf("array<int>")
    def further(column: pd.Series, own: pd.Series, bound: pd.Series) -> pd.Series:
        """Other leaves whose box is near enough to hold a closer vector."""
        found = []
        for query, home, limit in zip(column, own, bound):
            point = query @ projection
            gap = np.maximum(0, np.maximum(boxes[:, 0] - point, point - boxes[:, 1]))
            near = np.flatnonzero((gap ** 2).sum(axis=1) <= factor * limit)
            found.append(near[near != home].astype(np.int32))
        return pd.Series(found)

    def search_leaf(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "vec_id": pd.Series([], dtype="int64"),
                                 "distance": pd.Series([], dtype="float64")})
        found = search(np.stack(queries["embedding"].to_list()), queries["vec_id"].to_numpy(), queries["bound"].to_numpy(),
                       data["vec_id"].to_numpy(), np.stack(data["embedding"].to_list()), projection, k, factor)
        return pd.DataFrame({"query_id": np.repeat(queries["vec_id"].to_numpy(), [len(ids) for ids, _ in found]),
                             "vec_id": np.concatenate([ids for ids, _ in found]),
                             "distance": np.concatenate([d for _, d in found])})

    copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = stored(rows.withColumn("copy", copies).filter(F.col("copy") <= k + 1)
                       .select("vec_id", "embedding", leaf("embedding").alias("leaf")), "vector-leaves")
    queries = stored(rows.filter(F.col("vec_id") % every == 0)
                         .select("vec_id", "embedding", leaf("embedding").alias("leaf"),
                                 F.lit(float("inf")).alias("bound")), "query-leaves")
    form = "query_id long, vec_id long, distance double"

    def visit(asked: DataFrame) -> DataFrame:
        # Queries of a leaf are dealt over blocks, so that a leaf many ask for is searched by many tasks.
        blocks = asked.groupBy("leaf").agg(F.ceil(F.count("*") / 2000).cast("int").alias("blocks"))
        spread = index.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        spread = spread.select([F.col(c).alias(c) for c in ("vec_id", "embedding", "leaf", "block")])
        asked = asked.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")) \
            .select([F.col(c).alias(c) for c in ("vec_id", "embedding", "bound", "leaf", "block")])
        return asked.groupBy("leaf", "block").cogroup(spread.groupBy("leaf", "block")).applyInPandas(search_leaf, form)

    near = stored(visit(queries), "home-neighbours")
    bounds = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("limit"))
    asked = (queries.join(bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
                    .withColumn("bound", F.coalesce("limit", F.lit(float("inf"))))
                    .withColumn("leaf", F.explode(further("embedding", "leaf", "bound"))).drop("limit"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return (near.unionByName(visit(asked)).withColumn("rank", place).filter(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", F.sqrt("distance").alias("score")))
