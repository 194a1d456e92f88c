"""Vectors in blocks: each block of queries meets each block of candidates in a task of its own."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task, so its memory is bounded.
VECTORS, QUERIES = 8192, 1024
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(table: DataFrame) -> DataFrame:
    """(id, v) of the rows whose vector is neither null nor holds a null or non-finite number.

    Rows without an id can't be named in a result and are left out; of rows that
    share an id one counts.  Vectors without components are left out as well.
    Lengths may differ; only vectors of the same length can be compared, so
    callers keep each length in parts of its own.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long").alias("id"), v.alias("v")).where("id is not null and v is not null").where(finite)
    return rows.where(F.size("v") > 0).groupBy("id").agg(F.min("v").alias("v"))


def matrix(rows: pa.Table, column: str = "v") -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    flat = rows.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows.num_rows, -1)


def search_in_blocks(vectors: DataFrame, queries: DataFrame,
                     search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Apply ``search(candidates, queries)`` to all blocks that share a ``part``.

    Both tables have the columns part, id and v.  ``search`` returns query_id,
    vec_id and score.  Parts of any size are cut into blocks by a hash of the id.
    """
    counts = vectors.groupBy("part").agg(F.ceil(F.count("*") / VECTORS).alias("v_blocks")).join(
        queries.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).alias("q_blocks")), "part")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        # The broadcast has a row for each part, whose number is a parameter of the caller.  The aliases
        # tell the two sides apart, as queries are themselves rows of the table.
        return rows.join(F.broadcast(counts), "part").select(
            F.col("part").alias("part"), F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
            F.col("id").alias("id"), F.col("v").alias("v"))

    block = ["part", "v_block", "q_block"]

    def searched(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        if candidates.num_rows and asked.num_rows:
            return search(candidates, asked)
        return found([], [], [])

    return (dealt(vectors, "v", "q").groupBy(*block).cogroup(dealt(queries, "q", "v").groupBy(*block))
            .applyInArrow(searched, FOUND))


def found(query_ids, vec_ids, scores) -> pa.Table:
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                     "score": pa.array(scores, pa.float64())})


def first_k(query: np.ndarray, order: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` entries of each query that come first by ``order``, then by id."""
    by = np.lexsort((ids, order, query))
    sorted_query = query[by]
    starts = np.searchsorted(sorted_query, sorted_query)
    return by[np.arange(len(by)) - starts < k]


def ranked(results: DataFrame, k: int, best: Column) -> DataFrame:
    """The ``k`` best of each query over all blocks: query_id, rank, vec_id, score."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
