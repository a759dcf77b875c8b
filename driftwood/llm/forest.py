"""Approximate nearest neighbours in a forest of hash prefixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 64, 24


class HashForest:
    """Trees over one block of vectors, each a sorted array of hash strings with a random plane behind every bit."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 7) -> None:
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * bits)).astype(np.float32)
        self.trees, self.bits = trees, bits
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as whole numbers whose first bit weighs most."""
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        parts = [(part.astype(np.float32) @ self.planes > 0).reshape(len(part), self.trees, self.bits) @ weights
                 for part in np.array_split(vectors, len(vectors) // 2048 + 1)]
        return np.concatenate(parts).T

    def candidates(self, queries: np.ndarray, share: float, least: int):
        """For each query the vectors that agree longest with it, at least ``share`` of the block and ``least``.

        A query descends every tree to the entries with its longest prefix, then climbs all trees together. At each
        level an entry in reach gains a point, so its points are the bits it shares with the query over all trees.
        Vectors with as many points as the last one needed are all returned.
        """
        n = self.order.shape[1]
        want = min(n, max(least, int(share * n)))
        shift = np.arange(self.bits)[:, None]
        prefixes = self.strings(queries)[:, None] >> shift << shift
        low = np.array([np.searchsorted(s, p.ravel()).reshape(p.shape) for s, p in zip(self.sorted, prefixes)])
        high = np.array([np.searchsorted(s, (p + (1 << shift)).ravel()).reshape(p.shape) for s, p in zip(self.sorted, prefixes)])
        for q in range(len(queries)):
            points = np.zeros(n, np.int32)
            for tree in range(self.trees):
                climb = np.zeros(n + 1, np.int32)
                np.add.at(climb, low[tree, :, q], 1)
                np.add.at(climb, high[tree, :, q], -1)
                reach = slice(low[tree, -1, q], high[tree, -1, q])
                points[self.order[tree, reach]] += np.cumsum(climb)[reach]
            yield np.flatnonzero(points >= np.partition(points, n - want)[n - want])


def nearest(table: pa.Table, k: int, share: float) -> pa.Table:
    """The k nearest candidates of every query of one block, by exact cosine; ties go to the smaller id."""
    ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False)
    vectors = np.array(table.column("vector").combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    known, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
    rows: list[np.ndarray] = []
    if len(known) and len(queries):
        forest = HashForest(vectors[known] / lengths[known, None])
        for query, found in zip(queries, forest.candidates(vectors[queries] / lengths[queries, None], share, 50 * k)):
            near = known[found]
            near = near[ids[near] != ids[query]]
            cosine = (vectors[near] * vectors[query]).sum(axis=1) / (lengths[near] * lengths[query])
            best = np.lexsort((ids[near], -cosine))[:k]
            rows += zip([ids[query]] * len(best), ids[near[best]], cosine[best])
    query_id, found_id, score = zip(*rows) if rows else ((), (), ())
    return pa.table({"query_id": pa.array(query_id, pa.int64()), "id": pa.array(found_id, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = 0.15, block: int = 32_768,
               id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine, out of the best ``share`` of every block of the index.

    Vectors are dealt to blocks of about ``block`` rows, and every query visits each block's forest, so recall does not
    fall as the table grows; a task holds one block and at most about ``block`` / 8 queries. Vectors that are NULL or
    zero or hold a NULL or non-finite number take no part, and only vectors of equal length meet. A query's own id is
    no neighbour.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, fewer than ``k`` rows only where fewer vectors exist.
    """
    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return rows.filter(F.col("id").isNotNull() & good & F.exists("vector", lambda x: x != 0))

    known, asked = usable(vectors).dropDuplicates(["id"]), usable(queries).dropDuplicates(["id"])
    blocks, slices = (max(1, -(-table.count() // size)) for table, size in ((known, block), (asked, block // 8)))

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    rows = known.select("*", F.lit(False).alias("asks"), dealt(blocks).alias("block"), everywhere(slices).alias("slice")).union(
        asked.select("*", F.lit(True).alias("asks"), everywhere(blocks).alias("block"), dealt(slices).alias("slice")))
    found = rows.withColumn("size", F.size("vector")).groupBy("size", "block", "slice").applyInArrow(
        lambda table: nearest(table, k, share), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id), "score")
