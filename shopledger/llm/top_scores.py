"""Exact top-k inner products that read sorted lists in order, without random access.

Vectors are kept in groups of similar ones.  The range of each component in a group gives
an upper bound of the scores in it, so each query has a list of groups that begins with the
most promising one.  A query reads its list in that order and stops once the next bound is
below its k-th best score: what it has not read cannot qualify.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table
from shopledger.llm.worker_memory import return_memory

#: Vectors and queries that meet in one task, and vectors in a group.
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 8_192
GROUP_VECTORS = 1_024

SCHEMA = "query_id long, vec_id long, score long"


def similar_groups(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers in groups, found by halving along the component that varies most."""
    waiting, groups = [np.arange(len(vectors))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= GROUP_VECTORS or not vectors.shape[1]:
            groups.append(rows)
            continue
        widest = vectors[rows].std(axis=0).argmax()
        rows = rows[np.argsort(vectors[rows, widest], kind="stable")]
        waiting += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return groups


class Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), np.int64)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some queries (rows) with some vectors (columns)."""
        k = self.scores.shape[1]
        floor = self.scores[queries].min(axis=1)
        if scores.shape[1] > k and np.isinf(floor).any():
            floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        row = np.concatenate([row, np.repeat(np.arange(len(queries)), k)])
        found = np.concatenate([ids[column], self.ids[queries].ravel()])
        score = np.concatenate([scores[row[: len(column)], column], self.scores[queries].ravel()])
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        self.scores[queries[row[kept]], place[kept]] = score[kept]
        self.ids[queries[row[kept]], place[kept]] = found[kept]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[Best, int]:
    """The best vectors for each query other than its own, and how many scores that took."""
    groups = similar_groups(vectors)
    highest = np.array([vectors[rows].max(axis=0) for rows in groups])
    lowest = np.array([vectors[rows].min(axis=0) for rows in groups])
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    lists = np.argsort(-bounds, axis=1, kind="stable")
    best, reading, resolved = Best(len(queries), k), np.arange(len(queries)), 0
    for step in range(len(groups)):
        upcoming = lists[reading, step]
        can_qualify = bounds[reading, upcoming] >= best.scores[reading].min(axis=1)
        reading, upcoming = reading[can_qualify], upcoming[can_qualify]
        for group in np.unique(upcoming):
            own, rows = reading[upcoming == group], groups[group]
            scores = queries[own] @ vectors[rows].T
            scores[query_ids[own][:, None] == ids[rows]] = -np.inf
            best.add(own, ids[rows], scores)
            resolved += scores.size
    return best, resolved


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, len(values) // rows.num_rows)


def _search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    query_ids, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if vectors.num_rows and queries.num_rows:
        asked, wanted = _matrix(queries)
        best, _ = search(*_matrix(vectors), asked, wanted, k)
        found = best.scores > -np.inf
        query_ids, ids, scores = np.repeat(asked, k)[found.ravel()], best.ids[found], best.scores[found]
        return_memory()
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores.astype(np.int64)})


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables have ``vec_id`` and ``vector`` (integers, with products below 2**53).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Only vectors of the
    same length are compared; NULL ids, NULL vectors and NULL components take no part.  A
    query id that occurs more than once is asked once, with its smallest vector; repeated
    candidates count as often as they occur.
    """
    whole = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    candidates = vectors.where(whole).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    asked = queries.where(whole).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("vector").cast("array<long>")).alias("vector")
    )
    blocks = candidates.count() // BLOCK_VECTORS + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Rows and not ids are spread, so that an id repeated many times fills no block.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    left = candidates.withColumn("block", block).withColumn("query_block", numbers(query_blocks))
    right = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    right = right.withColumn("block", numbers(blocks))
    keys = ["block", "query_block", F.size("vector").alias("size")]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(partial(_search_block, k=k), SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_scores(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"))
