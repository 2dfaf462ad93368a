"""Nearest neighbours by inner product, as a join of blocks.

Candidates and queries are dealt into blocks; each pair of blocks is one task.
There, vectors are quantised to int8 and multiplied tile by tile.  The residual
of each vector bounds how far a quantised product can be off, so only pairs
that may still belong to the nearest are computed again in double precision.
Heaps keep the nearest per query; the heaps of all blocks are merged at the end.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickframe.llm.storage import saved, share_package

CANDIDATE_BLOCK, QUERY_BLOCK, TILE = 8192, 4096, 2048


class Quantised:
    """Vectors as int8 with a scale each, their norms, and the norms of what rounding lost."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.norm = np.sqrt((rounded**2).sum(axis=1))
        self.lost = np.sqrt(((vectors - rounded) ** 2).sum(axis=1))


def _product_bounds(q: Quantised, x: Quantised, tile: slice) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value the inner products of ``q`` with a tile of ``x`` can have."""
    # Products of int8 codes are whole numbers that float32 holds exactly for 1,000 dimensions at a time.
    about = np.zeros((len(q.codes), len(x.codes[tile])))
    for k in range(0, q.codes.shape[1], 1000):
        about += q.codes[:, k:k + 1000].astype(np.float32) @ x.codes[tile, k:k + 1000].astype(np.float32).T
    about *= q.scale[:, None] * x.scale[tile]
    off = (np.outer(q.norm, x.lost[tile]) + np.outer(q.lost, x.norm[tile] + x.lost[tile])) * 1.000001
    off += 1e-12 * np.outer(q.norm, x.norm[tile])
    return about - off, about + off


def search_block(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` for each query but itself: (query id, id, score)."""
    q, x = Quantised(queries), Quantised(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf)
    for start in range(0, len(ids), TILE):
        tile = slice(start, start + TILE)
        low, high = _product_bounds(q, x, tile)
        own = query_ids[:, None] == ids[tile]
        low[own] = high[own] = -np.inf
        if low.shape[1] > k:
            floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((high >= floor[:, None]) & ~own)
        # One dimension after the other, so that equal vectors get equal scores to the last bit.
        scores = np.zeros(len(rows))
        for d in range(queries.shape[1]):
            scores += queries[rows, d] * vectors[start + columns, d]
        # Of many equal vectors, which all pass the bound, only the first k can stay.
        order = np.lexsort((ids[start + columns], -scores, rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows[order]) < k]
        rows, columns, scores = rows[order], columns[order], scores[order]
        for row, score, near in zip(rows.tolist(), scores.tolist(), (-ids[start + columns]).tolist(), strict=True):
            heap = heaps[row]
            if len(heap) < k:
                heapq.heappush(heap, (score, near))
            elif (score, near) > heap[0]:
                heapq.heapreplace(heap, (score, near))
        floor = np.maximum(floor, [h[0][0] if len(h) == k else -np.inf for h in heaps])
    return [(int(i), -near, score) for i, heap in zip(query_ids, heaps, strict=True) for score, near in heap]


def _search(k: int):
    def work(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy(zero_copy_only=False)
        ids = cell["vec_id"].to_numpy()
        vectors = np.array(cell["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
        found = []
        if asks.any() and not asks.all():
            found = search_block(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
        query, near, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return work


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` to each of ``queries``.

    Both tables hold ``vec_id`` and ``embedding``.  Nearness is the largest
    inner product in double precision, ties going to the smaller ``vec_id``;
    a query never finds its own ``vec_id``.  With fewer candidates all are
    returned.  Rows without a ``vec_id`` and vectors that are null, empty or all
    zero, or that hold a null or non-finite component, take no part; only
    vectors of equal length meet.  Of rows that share a ``vec_id`` the one with
    the largest vector counts, compared component by component.
    """
    share_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return saved(df.select("vec_id", vector.alias("vector"))
                     .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
                     .groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")

    vectors, queries = usable(vectors), usable(queries)
    blocks, query_blocks = (F.lit(1 + n // size).cast("long") for n, size in
                            ((vectors.count(), CANDIDATE_BLOCK), (queries.count(), QUERY_BLOCK)))
    own = F.xxhash64("vec_id")

    def every(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    placed = vectors.select("*", F.lit(False).alias("asks"), F.pmod(own, blocks).alias("i"), every(query_blocks).alias("j"))
    placed = placed.unionByName(
        queries.select("*", F.lit(True).alias("asks"), F.pmod(own, query_blocks).alias("j"), every(blocks).alias("i")))
    found = (placed.groupBy(F.size("vector").alias("length"), "i", "j")
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
