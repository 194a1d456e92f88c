"""Exact top-k search by inner product with Fagin's threshold algorithm.

A block of vectors is kept as one sorted list per dimension.  The lists are read
from both ends at once, as a query's component may be of either sign.  Every
vector that comes up is scored in full.  What has not come up lies between the
last values read, which bounds its score; as soon as the bound is below a query's
k-th best score, that query is done with the block.  All queries of a block walk
together, so each step is a matrix product.

Components are whole numbers (a scaled and floored vector), so scores are exact
while they stay below 2**53.

Defined cases: see ``vectors.usable_vectors`` for rows that take no part; a query
finds vectors of its own length, and never itself; with fewer than k other vectors all are returned; ties go to
the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import vectors
from claimlens.sources.tables import read_table

SCALE, K, EVERY = 64, 20, 20
#: Entries read from each end of each list before the first look at the bounds.
FIRST_STEP = 8


def threshold_search(values: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query, as query position, vector position and score."""
    rows = len(values)
    lists = np.argsort(values, axis=0, kind="stable")
    ordered = np.take_along_axis(values, lists, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    kth = np.full(len(queries), -np.inf)
    open_queries = np.arange(len(queries))
    seen = np.zeros(rows, bool)
    hits, depth, step = [], 0, FIRST_STEP
    while len(open_queries) and depth < rows:
        end = min(depth + step, rows)
        fresh = np.zeros(rows, bool)
        fresh[lists[depth:end]] = fresh[lists[rows - end:rows - depth]] = True
        new = np.flatnonzero(fresh & ~seen)
        seen |= fresh
        depth, step = end, step * 2
        if len(new):
            scores = queries[open_queries] @ values[new].T
            scores[query_ids[open_queries, None] == ids[new]] = -np.inf
            if len(new) >= k:
                kth[open_queries] = np.maximum(kth[open_queries], np.partition(scores, len(new) - k, axis=1)[:, -k])
            query, at = np.nonzero((scores >= kth[open_queries, None]) & (scores > -np.inf))
            hits.append((open_queries[query], new[at], scores[query, at]))
        if seen.all():
            break
        bound = up[open_queries] @ ordered[rows - depth - 1] + down[open_queries] @ ordered[depth]
        open_queries = open_queries[bound >= kth[open_queries]]
    query, at, score = (np.concatenate(x) for x in zip(*hits))
    best = vectors.first_k(query, -score, ids[at], k)
    return query[best], at[best], score[best]


def top_by_product(table: DataFrame, k: int = K, every: int = EVERY, scale: int = SCALE) -> DataFrame:
    """The k best of all other vectors for each one whose id is divisible by ``every``."""
    whole = vectors.usable_vectors(table).select(
        F.size("v").alias("part"), "id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("id").to_numpy() for t in (candidates, asked))
        query, at, score = threshold_search(vectors.matrix(candidates), ids, vectors.matrix(asked), query_ids, k)
        return vectors.found(query_ids[query], ids[at], score)

    hits = vectors.search_in_blocks(whole, whole.where(F.col("id") % every == 0), search)
    return vectors.ranked(hits, k, F.col("score").desc())


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, rank, vec_id, score over the embeddings."""
    return top_by_product(read_table(spark, folder, "embeddings")).withColumn("score", F.col("score").cast("long"))
