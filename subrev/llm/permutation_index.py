"""Approximate nearest neighbours with a permutation index.

A bounded sample of vectors serves as pivots. Each vector is represented by the
order of its nearest pivots and posted, with the pivot's rank, in the inverted
file of each of them. A query adds up rank differences (Spearman's footrule) over
the files of its own pivots; the best-ranked share of the rows is compared on the
original vectors.

Rows and queries are dealt into blocks of bounded size, so memory does not grow
with either. The share that is compared decides recall: structureless vectors in
many dimensions need a large one, clustered vectors a small one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIVOTS = 256  # size of the pivot sample
NEAREST = 32  # pivots that represent a vector
OPENED = 0.5  # share of each block that is compared exactly
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Rows with an id and a finite, non-zero vector, as ``vec_id`` and ``v``."""
    v = F.col(embedding)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(vec_id).cast("long").alias("vec_id"), v.cast("array<double>").alias("v"))


def pivot_orders(x: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The nearest pivots of every row, nearest first."""
    far = (pivots ** 2).sum(1) - 2 * x @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :nearest].astype(np.int16)


class InvertedFiles:
    """For each pivot, the rows that name it and the rank they give it."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.rows, self.nearest = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.row, self.rank = np.divmod(by_pivot.astype(np.int32), self.nearest)
        self.bounds = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Rank differences to a query's order; a pivot that a row lacks counts as the rank after the last."""
        total = np.full(self.rows, sum(self.nearest - r for r in range(len(order))), np.int32)
        for rank, pivot in enumerate(order):
            held = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.row[held]] += np.abs(self.rank[held] - rank) - (self.nearest - rank)
        return total


def _dealt(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                       embedding: str = "embedding", pivots: int = PIVOTS, nearest: int = NEAREST,
                       opened: float = OPENED) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; equal distances go to
    the smaller id, and a row is no neighbour of its own id. Vectors that are
    NULL, zero or not finite take no part on either side. Repeated rows count
    once. Fewer than ``k`` candidates give fewer rows; an empty table gives none.
    All vectors must have the same length.
    """
    rows = usable_vectors(vectors, vec_id, embedding).dropDuplicates(["vec_id"])
    asked = usable_vectors(queries, vec_id, embedding).dropDuplicates(["vec_id"])
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()])
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def with_order(batches):
        for batch in batches:
            if len(batch):
                orders = pivot_orders(np.stack(batch["v"]), sample, min(nearest, len(sample)))
                yield batch.assign(pivot_order=list(orders))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            block = block.sort_values("vec_id")
            ids, x = block["vec_id"].to_numpy(), np.stack(block["v"])
            files = InvertedFiles(np.stack(block["pivot_order"]), len(sample))
            count = min(len(ids), max(int(np.ceil(opened * len(ids))), 4 * k))
            for query, v, order in zip(asked["vec_id"], asked["v"], asked["pivot_order"], strict=True):
                opened_rows = np.argsort(files.footrule(order), kind="stable")[:count]
                opened_rows = opened_rows[ids[opened_rows] != query]
                distance = np.sqrt(((x[opened_rows] - v) ** 2).sum(1))
                best = np.lexsort((ids[opened_rows], distance))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[opened_rows[best]],
                                           "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    schema = "vec_id bigint, v array<double>, pivot_order array<smallint>"
    left = rows.mapInPandas(with_order, schema).select("*", _dealt(row_blocks).alias("r"), _every(query_blocks).alias("q"))
    right = asked.mapInPandas(with_order, schema).select("*", _dealt(query_blocks).alias("q"),
                                                         _every(row_blocks).alias("r"))
    found = left.groupBy("r", "q").cogroup(right.groupBy("r", "q")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k)  # k rows from each block
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score"))
