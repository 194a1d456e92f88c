"""Approximate nearest neighbours over learned partitions.

On a bounded sample of the vectors, a graph links each one to its nearest
neighbours.  The graph is cut into parts of equal size that keep most neighbours
together.  A small classifier then learns, from a vector alone, how its neighbours
spread over the parts.  Every vector of the table is indexed under its most
probable part.  A query goes to its most probable parts until these are expected
to hold the share ``REACH`` of its neighbours and do hold as many vectors as are
asked for, and meets all their vectors in exact distances.  So a query in a dense
spot visits one or two parts, and one without close neighbours many.  The number of
parts follows the number of vectors, up to ``MOST_PARTS``.

Defined cases: see ``vectors.usable_vectors`` for rows that take no part, and
zero vectors don't either; a query finds vectors of its own length, and never itself; ties go to the smaller id;
tables too small to cut have one part, and their results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from claimlens.llm import vectors
from claimlens.session import materialize
from claimlens.sources.tables import read_table

K, EVERY = 10, 100
#: Vectors that the partition is learned from, at most.
SAMPLE = 8192
NEIGHBOURS, SLACK = 10, 0.05
#: Neighbours that the router learns from.  Those in a sample are farther than those in the table, so the nearest are enough.
CLOSE = 3
#: Parts that vectors of one length are cut into, and vectors that a part holds until there are that many parts.
LEAST_PARTS, MOST_PARTS, PART_SIZE = 32, 128, 1024
#: Share of a query's neighbours that the visited parts should hold.
REACH = 0.97
STEPS, RATE = 400, 0.02


def neighbour_graph(values: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k nearest other vectors of each one, nearest first."""
    values = values - values.mean(0)
    squares = (values ** 2).sum(1)
    near = np.empty((len(values), k), np.int64)
    for at in range(0, len(values), 512):
        part = values[at:at + 512]
        far = squares - 2 * part @ values.T
        far[np.arange(len(part)), at + np.arange(len(part))] = np.inf
        first = np.argpartition(far, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(far, first, 1), axis=1)
        near[at:at + 512] = np.take_along_axis(first, order, 1)
    return near


def balanced_parts(values: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few links between them.

    The start is repeated halving along the widest direction.  Then vectors move
    to the part that holds most of their neighbours, those who gain most first,
    as long as there is room.
    """
    part = np.zeros(len(values), np.int64)
    for level in range(parts.bit_length() - 1):
        for own in range(1 << level):
            inside = np.flatnonzero(part == own)
            centred = values[inside] - values[inside].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[inside[np.argsort(along, kind="stable")[len(inside) // 2:]]] += 1 << level
    room = int(np.ceil(len(values) / parts * (1 + SLACK)))
    held = np.bincount(part, minlength=parts)
    for _ in range(10):
        votes = spread(part, near, parts)
        gain = votes.max(1) - votes[np.arange(len(part)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            to = votes[i].argmax()
            if held[to] < room:
                held[part[i]] -= 1
                held[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


def spread(part: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """How many neighbours of each vector every part holds."""
    votes = np.zeros((len(near), parts))
    np.add.at(votes, (np.arange(len(near))[:, None], part[near]), 1)
    return votes


@dataclass(frozen=True)
class Router:
    """A softmax classifier from vectors to parts.

    Vectors are measured from the ``middle`` of those it learned from, in units of their ``spread``.
    """

    weights: np.ndarray  # a row for each component, and one for the constant
    middle: np.ndarray
    spread: float

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        sums = (values - self.middle) / self.spread @ self.weights[:-1] + self.weights[-1]
        powers = np.exp(sums - sums.max(1, keepdims=True))
        return powers / powers.sum(1, keepdims=True)

    @classmethod
    def learn(cls, values: np.ndarray, shares: np.ndarray) -> Router:
        """Fit the expected shares of neighbours in each part by gradient steps (Adam)."""
        middle = np.median(values, axis=0)
        # Typical vectors get the length one.
        spread = float(np.sqrt(np.median(((values - middle) ** 2).sum(1)))) or 1.0
        inputs = np.hstack([(values - middle) / spread, np.ones((len(values), 1))])
        router = cls(np.zeros((inputs.shape[1], shares.shape[1])), middle, spread)
        mean = square = np.zeros_like(router.weights)
        for step in range(1, STEPS + 1):
            slope = inputs.T @ (router.probabilities(values) - shares) / len(values)
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            change = mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
            router = cls(router.weights - 10 * RATE * change, middle, spread)
        return router


def parts_for(count: int) -> int:
    """The number of parts, a power of two."""
    return min(MOST_PARTS, max(LEAST_PARTS, 1 << max(0, count // PART_SIZE).bit_length()))


def learn_router(rows: DataFrame, parts: int = LEAST_PARTS) -> Router:
    """Fit on ``SAMPLE`` vectors at most, the first by a hash of their id."""
    values = vectors.matrix(rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toArrow())
    near = neighbour_graph(values, NEIGHBOURS)
    return Router.learn(values, spread(balanced_parts(values, near, parts), near[:, :CLOSE], parts) / CLOSE)


def learn_routers(rows: DataFrame) -> dict[int, Router]:
    """A router for each length that has enough vectors to be cut into parts."""
    lengths = rows.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("held"))
    return {r["length"]: learn_router(rows.where(F.size("v") == r["length"]), parts_for(r["held"]))
            for r in lengths.where(F.col("held") >= 4 * LEAST_PARTS * NEIGHBOURS).collect()}


def _routed(rows: DataFrame, routers: dict[int, Router], reach: float,
            held: dict[int, int] | None = None, least: int = 0) -> DataFrame:
    """A row for each part that a vector belongs to; ``reach`` 0 gives the most probable one.

    Each length has parts of its own, and a single one if it has no router.  With
    the number of vectors ``held`` by each part, more parts follow until they
    hold ``least`` vectors.
    """
    @F.pandas_udf(ArrayType(LongType()))
    def parts_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch], np.int64)
            found = np.empty(len(batch), object)
            for length in np.unique(lengths).tolist():
                at, first = np.flatnonzero(lengths == length), length * MOST_PARTS
                if length not in routers:
                    for i in at:
                        found[i] = [first]
                    continue
                chances = routers[length].probabilities(np.stack(batch.iloc[at].to_list()))
                order = np.argsort(-chances, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(chances, order, 1), axis=1) - np.take_along_axis(chances, order, 1)
                sizes = np.array([(held or {}).get(first + part, 0) for part in range(chances.shape[1])])
                short = (np.cumsum(sizes[order], axis=1) < least).sum(1)
                visits = np.maximum((before < reach).sum(1), np.minimum(short + 1, len(sizes)))
                for i, o, n in zip(at, order, visits):
                    found[i] = first + o[:n]
            yield pd.Series(found, dtype=object)

    return rows.select(F.explode(parts_of("v")).alias("part"), "id", "v")


def nearest(table: DataFrame, k: int = K, every: int = EVERY, reach: float = REACH) -> DataFrame:
    """The k nearest vectors found for each one whose id is divisible by ``every``."""
    # The routers, the index and the queries all read these rows.
    rows = materialize(vectors.usable_vectors(table).where(F.exists("v", lambda x: x != 0)))
    routers = learn_routers(rows)

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("id").to_numpy() for t in (candidates, asked))
        values, queries = vectors.matrix(candidates), vectors.matrix(asked)
        # Far from zero the products would be larger than the distances, so both are measured from the middle.
        middle = np.median(values, axis=0)
        near, far = values - middle, queries - middle
        lengths, asked_lengths = (near ** 2).sum(1), (far ** 2).sum(1)[:, None]
        squares = lengths - 2 * far @ near.T + asked_lengths
        squares[query_ids[:, None] == ids] = np.inf
        # Sums of products are rounded, so whatever may be among the first k is measured again.
        rounding = 1e-15 * near.shape[1] * (lengths + asked_lengths)
        last = np.partition(squares + rounding, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        query, at = np.nonzero((squares - rounding <= last[:, None]) & (squares < np.inf))
        apart = np.sqrt(((values[at] - queries[query]) ** 2).sum(1))
        best = vectors.first_k(query, apart, ids[at], k)
        return vectors.found(query_ids[query[best]], ids[at[best]], apart[best])

    indexed = _routed(rows, routers, 0.0)
    held = {r["part"]: r["held"] for r in indexed.groupBy("part").agg(F.count("*").alias("held")).collect()} if routers else {}
    # A query is itself one of the vectors held.
    asked = _routed(rows.where(F.col("id") % every == 0), routers, reach, held, k + 1)
    hits = vectors.search_in_blocks(indexed, asked, search)
    return vectors.ranked(hits, k, F.col("score").asc())


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, rank, vec_id, score (Euclidean distance) over the embeddings."""
    return nearest(read_table(spark, folder, "embeddings"))
