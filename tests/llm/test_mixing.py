"""Targets, taken words and moments of the mix."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimlens.llm import mixing


def shared(sizes: list[int], weights: list[float], share=1.5, most=2) -> list[float]:
    """Raise the level of all open sources together until nothing is left over."""
    ends, closed = [most * s for s in sizes], set()
    while True:
        left = share * sum(sizes) - sum(ends[i] for i in closed)
        level = left / sum(w for i, w in enumerate(weights) if i not in closed)
        over = {i for i, w in enumerate(weights) if i not in closed and level * w > ends[i]}
        if not over:
            return [ends[i] if i in closed else level * w for i, w in enumerate(weights)]
        closed |= over


@pytest.mark.parametrize("sizes", [[100, 900, 50, 50, 400], [1, 1, 1, 1000], [500, 10, 10, 10, 10, 10]])
def test_targets_match_step_by_step_sharing(spark, sizes):
    rows = [(f"s{i}", n) for i, n in enumerate(sizes)]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).orderBy("number").collect()
    want = shared(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    assert [r.target for r in got] == pytest.approx(want)


def test_moment_inverts_the_integral(spark):
    for start, end in ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5), (0.0, 1.0)):
        times = [0.0, 0.1, 0.5, 0.9, 1.0]
        rows = [(t, (start * t + (end - start) * t * t / 2) / ((start + end) / 2)) for t in times]
        got = spark.createDataFrame(rows, "t double, q double").select(
            mixing.moment(F.col("q"), F.lit(start), F.lit(end))).collect()
        assert [r[0] for r in got] == pytest.approx(times, abs=1e-9)


def test_mix_of_odd_documents(spark):
    rng = random.Random(5)
    rows = [(i, "word " * rng.randint(0, 40), ("a", "b", "b", "b", None, "\U0001f600")[i % 6], i) for i in range(900)]
    rows += [(None, None, "a", 1), (1, "x y", "b", 7), (1, "x y", "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    sized = docs.select(F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(sized, 903).collect()
    assert len(plan) == 903
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert all(r.taken <= 2 * r.size and all(0 <= m <= 1 for m in r.moments) for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.source: r.words for r in mixed.groupBy("source").agg(
        F.sum(mixing.word_count(F.col("text"))).alias("words")).collect()}
    assert all(abs(words[r.source] - r.target) <= 40 for r in plan)
    assert mixed.groupBy(F.struct(*docs.columns)).count().agg(F.max("count")).first()[0] <= 4  # the repeated row, twice
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_every_taken_document_has_a_place_in_the_training_order(spark, tmp_path):
    rows = [(i, "word " * (i % 9), "ab"[i % 5 == 0]) for i in range(300)] + [(7, "x y", "b")] * 2
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    plan = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(plan) == len(rows) and all(len(r.places) == len(r.moments) for r in plan)
    order = sorted((place, moment) for r in plan for place, moment in zip(r.places, r.moments))
    assert [place for place, _ in order] == list(range(1, len(order) + 1))
    assert [moment for _, moment in order] == sorted(moment for _, moment in order)
