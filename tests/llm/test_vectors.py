"""Exact top-k search and nearest neighbours against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from claimlens.llm import neighbours, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, count=400, length=8, seed=1):
    rng = random.Random(seed)
    rows = [(i, [rng.choice((-1, 1)) * rng.randrange(64) / 64 for _ in range(length)], 0) for i in range(count)]
    rows += [(count + i, rows[40][1], 0) for i in range(30)]  # copies, so that many scores tie
    rows += [(2000, None, 0), (2020, [0.5] * (length - 1) + [None], 0), (2040, [0.5] * (length - 1) + [float("nan")], 0),
             (2060, [0.5] * (length - 1) + [float("inf")], 0), (3000, [0.0] * length, 0), (None, rows[0][1], 0), rows[20], rows[20]]
    return spark.createDataFrame(rows, SCHEMA), {r[0]: r[1] for r in rows if r[0] is not None and r[0] < 2000 or r[0] == 3000}


@pytest.mark.parametrize("block", [8192, 70])
def test_products(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "VECTORS", block)
    monkeypatch.setattr(vectors, "QUERIES", max(10, block // 10))
    frame, known = table(spark)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in known.items()}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in topk.top_by_product(frame).collect()) == sorted(want)


def test_each_length_is_searched_on_its_own(spark):
    frame, _ = table(spark)
    # Made up for the test: one vector with a component too many, and a few short ones.
    others = spark.createDataFrame([(5000, [0.5] * 9, 0), (6000, [1.0, 0.5], 0), (6001, [0.5, 0.5], 0), (7000, [], 0)], SCHEMA)
    for search, score in ((topk.top_by_product, 64 * 32 + 32 * 32), (neighbours.nearest, 0.5)):
        want = {tuple(r) for r in search(frame).collect()}
        got = {tuple(r) for r in search(frame.union(others)).collect()}
        assert want and got - want == {(6000, 1, 6001, score)} and want <= got


def test_threshold_stops_early():
    values = np.outer(np.arange(5000.0), np.ones(3))
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            reads.append(at)
            return super().__getitem__(at)

    query, at, score = topk.threshold_search(values.view(Counted), np.arange(5000), np.ones((1, 3)), np.array([-1]), 5)
    assert at.tolist() == [4999, 4998, 4997, 4996, 4995]
    assert sum(len(r) for r in reads if isinstance(r, np.ndarray)) < 100


def brute_neighbours(known, k=10, every=100):
    ids = np.array(sorted(i for i, v in known.items() if any(v)))
    values = np.array([known[i] for i in ids], float)
    found = {}
    for q in ids[ids % every == 0]:
        apart = np.sqrt(((values - np.array(known[q], float)) ** 2).sum(1))
        order = np.lexsort((ids, apart))
        found[int(q)] = [(int(ids[i]), float(apart[i])) for i in order if ids[i] != q][:k]
    return found


def test_neighbours_of_a_small_table_are_exact(spark):
    frame, known = table(spark)
    got = {}
    for r in neighbours.nearest(frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute_neighbours(known)


def test_recall_of_learned_partitions(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    values = np.vstack([centres[rng.integers(0, 40, 3000)] + 0.2 * rng.normal(size=(3000, 16)), rng.normal(size=(1000, 16))])
    known = dict(enumerate(values.astype(np.float32).tolist()))
    frame = spark.createDataFrame([(i, v, 0) for i, v in known.items()], SCHEMA)
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame).collect()}
    want = {(q, i) for q, found in brute_neighbours(known).items() for i, _ in found}
    assert len(got & want) / len(want) >= 0.9


@pytest.mark.parametrize("count", [300, 3000])
def test_neighbours_far_from_zero_are_the_same(spark, count):
    values = np.random.default_rng(5).integers(-512, 512, (count, 8)) / 512
    near, far = ({(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.nearest(spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate((values + shift).tolist())], "vec_id long, embedding array<double>, label int")).collect()}
        for shift in (0, 1 << 20))
    if count == 300:
        assert near == far and len(far) == 30
    want = {(q, i) for q, found in brute_neighbours(dict(enumerate(values.tolist()))).items() for i, _ in found}
    assert len(want & {(q, i) for (q, _), (i, _) in far.items()}) >= 0.9 * len(want)


def test_outlying_queries_find_enough(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(2000, 8))
    values[::100] *= 10.0 ** np.arange(2, 22)[:, None] / 100  # made up for the test: norms that saturate the router
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<double>, label int")
    for reach in (neighbours.REACH, 0.0):
        counts = {r["query_id"]: r["count"] for r in neighbours.nearest(frame, k=150, reach=reach).groupBy("query_id").count().collect()}
        assert counts == {i: 150 for i in range(0, 2000, 100)}


def test_parts_are_balanced():
    values = np.random.default_rng(3).normal(size=(2000, 4))
    values[:900] = values[:900] * 0.01 + 3
    part = neighbours.balanced_parts(values, neighbours.neighbour_graph(values, 10), 16)
    assert np.bincount(part, minlength=16).max() <= math.ceil(2000 / 16 * 1.05)


def test_empty_tables(spark):
    empty = spark.createDataFrame([(100, None, 0)], SCHEMA)
    assert topk.top_by_product(empty).count() == neighbours.nearest(empty).count() == 0
