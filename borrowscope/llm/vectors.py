"""Approximate nearest neighbours with a forest of hash-prefix trees.

Each tree gives every vector a long string of bits, the sides of random planes
it lies on, and keeps the strings sorted. A query starts at its longest common
prefixes and goes up all trees at once, one bit at a time, until the vectors
that share a prefix with it are enough. Their distances are then exact.

The indexed vectors are dealt into blocks of bounded size; every block has a
forest of its own and answers each block of queries, and the best of all blocks
are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 40
BITS = 24
#: Vectors met on the way up, over all trees, before it ends, as a share of the block.
REACH = 1.0
BLOCK_ROWS = 4096


class PrefixForest:
    """Sorted bit strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 11):
        self.vectors, self.bits = vectors, bits
        self.center = vectors.mean(0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], bits))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, 1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One number for each tree and vector; its leading bits are the upper levels."""
        sides = np.einsum("nd,tdb->tnb", vectors - self.center, self.planes, optimize=True) > 0
        return sides @ (1 << np.arange(self.bits - 1, -1, -1))

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the rows that share the longest prefixes with it in any tree; at least ``enough`` if there are."""
        asked = self.strings(queries)
        low, high = np.zeros((2, *asked.shape), np.int64)
        open_queries = np.arange(len(queries))
        for shared in range(self.bits, -1, -1):
            rest = (1 << (self.bits - shared)) - 1
            for tree, strings in enumerate(self.sorted):
                own = asked[tree, open_queries]
                low[tree, open_queries] = np.searchsorted(strings, own & ~rest)
                high[tree, open_queries] = np.searchsorted(strings, own | rest, "right")
            met = (high - low)[:, open_queries].sum(0)
            open_queries = open_queries[met < enough]
            if not len(open_queries):
                break
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for tree in range(len(self.order)):
                found[self.order[tree, low[tree, q]:high[tree, q]]] = True
            yield np.flatnonzero(found)


def _search(neighbours: int, reach: float, trees: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id")
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
            # Equal vectors are one entry; only its smallest ids can be among the nearest.
            vectors, entry = np.unique(vectors, axis=0, return_inverse=True)
            entry = entry.ravel()
            by_entry = np.argsort(entry, kind="stable")
            begin = np.searchsorted(entry[by_entry], np.arange(len(vectors) + 1))
            forest = PrefixForest(vectors, trees)
            asked = np.stack(queries["vector"])
            for own, vector, found in zip(queries["vec_id"], asked, forest.candidates(asked, int(reach * len(vectors)) + neighbours)):
                distance = np.sqrt(((vectors[found] - vector)**2).sum(1))
                if len(found) > neighbours + 1:
                    near = distance <= np.partition(distance, neighbours)[neighbours]
                    found, distance = found[near], distance[near]
                found_ids = [by_entry[begin[f]:min(begin[f + 1], begin[f] + neighbours + 1)] for f in found]
                result = pd.DataFrame({"vec_id": ids[np.concatenate(found_ids)], "score": np.repeat(distance, [len(x) for x in found_ids])})
                result = result[result["vec_id"] != own].sort_values(["score", "vec_id"]).head(neighbours)
                out.append(result.assign(query_id=own))
        return pd.concat(out)[["query_id", "vec_id", "score"]]
    return run


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, neighbours: int = 10, reach: float = REACH,
                    trees: int = TREES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The nearest other vectors found for each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries. Ties go
    to the smaller vec_id. Vectors that are NULL or zero, hold a NULL or
    non-finite number, lack a vec_id or differ in length from most take no part.
    Of rows with the same vec_id, the smallest vector counts. Larger ``reach``
    finds more of the true neighbours and computes more distances.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common["n"] if common else 0))
    queries = rows.where(is_query)

    blocks = (common["count"] if common else 0) // block_rows + 1
    query_blocks = queries.count() // block_rows + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.withColumn("block", deal(blocks)).withColumn("query_block", every(query_blocks)).groupBy("block", "query_block")
    asked = queries.withColumn("query_block", deal(query_blocks)).withColumn("block", every(blocks)).groupBy("block", "query_block")
    found = index.cogroup(asked).applyInPandas(_search(neighbours, reach, trees), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
