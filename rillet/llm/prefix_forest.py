"""Approximate nearest neighbours by inner product, with a hash-prefix forest.

A tree gives every vector a hash string: one bit per random hyperplane, the side
it lies on.  Sorted strings act as a prefix tree: vectors that share a longer
prefix with a query are likelier to be near.  A search starts in all trees at the
longest prefix found there and ascends in step, one bit at a time, until the
vectors under the query's prefixes are enough candidates; these are compared
exactly, in double precision.

The mean is taken off the indexed vectors before they are hashed.  That changes
each inner product with a query by the same amount, so not their order, and
vectors that all lean one way still part at the hyperplanes.  How many candidates
are enough depends on the vectors: a sample of the queries is also compared with
every vector, and the search is widened until the sample finds nearly all of its
nearest ones.

The index is cut into blocks of rows, each with sorted arrays of its own, and
queries into chunks; every pair of a chunk and a block is one bounded task.  Equal
vectors are indexed and searched once, however many rows hold them.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite components take no part, nor do vectors of another length than most;
a row repeated with the same id and vector counts once; ties go to the smaller
id; a query with fewer candidates than asked for gets them all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import written

TREES, BITS = 64, 32
#: Places looked at whatever the size of a block; trees hold the same near vectors many times.
LEAST_PLACES = 4000
#: Queries compared with a whole block to see how wide a search must be, and the share of their nearest vectors to find.
SAMPLE, RECALL = 128, 0.98


def usable(vector: Column) -> Column:
    """Whether a vector can be compared at all."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of one block of vectors, per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 5):
        self.vectors, self.trees, self.bits = vectors, trees, bits
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
        strings = self.strings(vectors - vectors.mean(axis=0))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, first plane in the highest bit: trees by vectors."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return (sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, least: int):
        """Per query, the vectors under the longest common prefix length that gives ``least`` places in all trees."""
        strings = self.strings(queries)
        first = np.zeros((self.trees, len(queries)), np.int64)
        last = np.full_like(first, len(self.vectors))
        searching = np.ones(len(queries), bool)
        for length in range(self.bits, 0, -1):
            free = self.bits - length
            low = (strings[:, searching] >> free) << free
            here = [np.searchsorted(row, want) for row, want in zip(self.sorted, low)]
            past = [np.searchsorted(row, want) for row, want in zip(self.sorted, low + (1 << free))]
            first[:, searching], last[:, searching] = here, past
            searching &= (last - first).sum(axis=0) < least
            if not searching.any():
                break
        first[:, searching], last[:, searching] = 0, len(self.vectors)
        for q in range(len(queries)):
            seen = np.zeros(len(self.vectors), bool)
            for tree, (a, b) in enumerate(zip(first[:, q], last[:, q])):
                seen[self.order[tree, a:b]] = True
            yield np.flatnonzero(seen)


def enough_places(forest: Forest, sample: np.ndarray, k: int, least: int) -> int:
    """``least``, doubled until the sampled queries find ``RECALL`` of their ``k`` nearest vectors."""
    k = min(k, len(forest.vectors))
    scores = sample @ forest.vectors.T
    edges = np.partition(scores, -k, axis=1)[:, -k]
    while least < forest.trees * len(forest.vectors):
        found = [min(k, np.count_nonzero(scores[q, at] >= edges[q])) for q, at in enumerate(forest.candidates(sample, least))]
        if sum(found) >= RECALL * k * len(sample):
            break
        least *= 2
    return least


def _search(k: int, share: float):
    def nearest(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(index):
            vectors = np.array(index["vector"].tolist(), np.float64)
            wanted = np.array(queries["vector"].tolist(), np.float64)
            forest = Forest(vectors)
            sample = wanted[np.argsort(queries["query"].to_numpy())[:SAMPLE]]
            least = enough_places(forest, sample, k, LEAST_PLACES + int(share * len(vectors)))
            for q, at in enumerate(forest.candidates(wanted, least)):
                scores = vectors[at] @ wanted[q]
                if len(at) > k:
                    edge = np.partition(scores, -k)[-k]
                    at, scores = at[scores >= edge], scores[scores >= edge]
                # Rounding differs between a product of one vector and of many: score each pair by itself.
                found += [(queries["query"].iloc[q], index["ids"].iloc[i], float(np.dot(vectors[i], wanted[q]))) for i in at]
        return pd.DataFrame(found, columns=["query", "ids", "score"])
    return nearest


def search(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
           share: float = 0.35, block: int = 8192, chunk: int = 4096) -> DataFrame:
    """The ``k`` rows of ``index`` nearest to each row of ``queries``, itself excepted.

    ``share`` of a block is the least number of places a search looks at; it looks at
    more where a sample of the queries shows the need.  Columns: query_id, rank (from 1), vec_id, score.
    """
    def valid(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()

    rows = valid(index)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    of_size = F.size("vector") == (sizes["size"] if sizes else 0)
    # Of equal vectors, no answer needs more than the k + 1 smallest ids.
    smallest = Window.partitionBy("vector").orderBy("id")
    groups = written(rows.where(of_size).withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    digest = F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256)
    asked = written(valid(queries).where(of_size).select("id", "vector", digest.alias("query")))
    distinct = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    blocks, chunks = (max(1, -(-df.count() // most)) for df, most in ((groups, block), (distinct, chunk)))

    def spread(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts))

    left = distinct.withColumn("chunk", spread("query", chunks)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = groups.withColumn("block", spread("vector", blocks)).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    near = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInPandas(
        _search(k + 1, share), "query string, ids array<long>, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    answers = (near.select("query", "score", F.explode("ids").alias("id")).withColumn("n", F.row_number().over(best))
               .where(F.col("n") <= k + 1).groupBy("query")
               .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("found")))
    own = asked.join(answers, "query").select(F.col("id").alias("query_id"), F.posexplode(
        F.slice(F.filter("found", lambda hit: hit["id"] != F.col("id")), 1, k)).alias("place", "hit"))
    return own.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"),
                      (-F.col("hit.far")).alias("score"))
