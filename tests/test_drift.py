"""Drift statistics against worked values (made-up rows built here)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from claimlens.operators.distribution import matched_stats
from claimlens.operators.drift import DriftJob, retrain_gate

D1, D2, D3 = dt.date(2025, 7, 1), dt.date(2025, 7, 2), dt.date(2025, 7, 3)


def _job(spark, base_vals, cur_vals, numeric=True):
    typ = "double" if numeric else "string"
    base = spark.createDataFrame([(v,) for v in base_vals], f"x {typ}")
    cur = spark.createDataFrame([(d, v) for d, v in cur_vals], f"batch_date date, x {typ}")
    cols = (["x"], []) if numeric else ([], ["x"])
    return DriftJob(cur, base, numeric_cols=cols[0], categorical_cols=cols[1], num_buckets=4)


def test_jensen_shannon_examples(spark):
    job = _job(spark, ["a"] * 5 + ["b"] * 5, [(D1, "a")] * 8 + [(D1, "b")] * 2, numeric=False)
    assert job.jensen_shannon().first()["js_distance"] == pytest.approx(0.225104, abs=1e-6)
    job = _job(spark, ["a", "b"], [(D1, "c"), (D1, "d")], numeric=False)
    assert job.jensen_shannon().first()["js_distance"] == pytest.approx(0.832555, abs=1e-6)


def test_wasserstein_and_ks_example(spark):
    job = _job(spark, [0.0, 1.0, 2.0, 3.0], [(D1, v) for v in [1.0, 2.0, 3.0, 4.0]])
    w = job.wasserstein().first()
    assert w["distance"] == pytest.approx(1.0)
    assert w["normalised"] == pytest.approx(0.894427, abs=1e-6)
    ks = job.ks().first()
    assert ks["statistic"] == pytest.approx(0.25)
    t = math.sqrt(4 * 4 / 8) * 0.25
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * t * t) for k in range(1, 200))
    assert ks["p_value"] == pytest.approx(min(1.0, series), abs=1e-9)


def test_chi_square_example(spark):
    base = ["a"] * 50 + ["b"] * 30 + ["c"] * 20
    cur = [(D1, "a")] * 40 + [(D1, "b")] * 40 + [(D1, "c")] * 20
    row = _job(spark, base, cur, numeric=False).chi_square().first()
    assert row["statistic"] == pytest.approx(5.333333, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.069483, abs=1e-6)


def test_chi_square_unseen_value_is_infinite(spark):
    row = _job(spark, ["a", "b", "c"], [(D1, "a"), (D1, "z"), (D1, "b")], numeric=False) \
        .chi_square().first()
    assert row["statistic"] == float("inf") and row["p_value"] == 0.0


def test_z_test_example(spark):
    base = [0.0] * 50 + [1.0] * 50
    cur = [(D1, 0.0)] * 80 + [(D1, 1.0)] * 20
    row = _job(spark, base, cur).z_test().first()
    assert row["z"] == pytest.approx(-4.447496, abs=1e-6)
    assert row["p_value"] == pytest.approx(8.6877e-06, rel=1e-4)


def test_method_choice_small_baseline(spark):
    job = _job(spark, [float(i % 7) for i in range(50)], [(D1, float(i % 7)) for i in range(30)])
    assert job.methods().first()["method"] == "ks"
    job = _job(spark, [float(i % 2) for i in range(50)], [(D1, 1.0)] * 5)
    assert job.methods().first()["method"] == "z"


def test_gate_examples(spark):
    cur = spark.createDataFrame(
        [(D1, "p", 0.0, 44), (D1, "p", 1.0, 56), (D2, "p", 0.0, 43), (D2, "p", 1.0, 57)],
        "batch_date date, column_name string, value double, cur long")
    ref = spark.createDataFrame([("p", 0.0, 100)], "column_name string, value double, ref long")
    js = {r["batch_date"]: r["js_distance"]
          for r in matched_stats(cur, ref, ["batch_date", "column_name"], ["column_name"]).collect()}
    assert js[D1] == pytest.approx(0.499988, abs=1e-6) and js[D2] == pytest.approx(0.505921, abs=1e-6)
    days = spark.createDataFrame([(D1, 0.1), (D2, 0.5), (D3, 0.2)], "batch_date date, js_distance double")
    got = sorted((r["batch_date"], r["retrain"]) for r in retrain_gate(days).collect())
    assert got == [(D1, False), (D2, True)]


def test_missing_share_counts_nan_and_null(spark):
    cur = spark.createDataFrame([(D1, 1.0), (D1, float("nan")), (D1, None), (D1, 2.0)],
                                "batch_date date, x double")
    job = DriftJob(cur, cur.limit(0), numeric_cols=["x"], categorical_cols=[])
    row = job.missing_shares().first()
    assert (row["rows"], row["missing"], row["share"]) == (4, 2, 0.5)


def _brute_distances(base, cur):
    """KS statistic and Wasserstein distance of two samples, by direct evaluation."""
    xs = sorted(set(base) | set(cur))

    def cdf(sample, x):
        return sum(1 for v in sample if v <= x) / len(sample)

    ks = max(abs(cdf(base, x) - cdf(cur, x)) for x in xs)
    w = sum(abs(cdf(base, x) - cdf(cur, x)) * (xs[i + 1] - x) for i, x in enumerate(xs[:-1]))
    return ks, w


def test_distances_match_brute_force(spark):
    import random

    rng = random.Random(17)
    base = [float(rng.randint(0, 40)) for _ in range(300)]
    batches = {
        D1: [float(rng.randint(-10, 30)) for _ in range(500)],   # hot day, below the range
        D2: [float(rng.randint(20, 60)) for _ in range(40)],     # beyond the range
        D3: [5.0] * 7,                                           # one value only
    }
    job = _job(spark, base, [(d, v) for d, vals in batches.items() for v in vals])
    ks = {r["batch_date"]: r["statistic"] for r in job.ks().collect()}
    w = {r["batch_date"]: r["distance"] for r in job.wasserstein().collect()}
    for day, vals in batches.items():
        want_ks, want_w = _brute_distances(base, vals)
        assert ks[day] == pytest.approx(want_ks, abs=1e-12)
        assert w[day] == pytest.approx(want_w, rel=1e-9, abs=1e-9)


def test_batch_without_values_counts_baseline_values(spark):
    cur = spark.createDataFrame([(D1, 1.0), (D1, 2.0), (D2, None)], "batch_date date, x double")
    base = spark.createDataFrame([(1.0,), (3.0,), (4.0,)], "x double")
    job = DriftJob(cur, base, numeric_cols=["x"], categorical_cols=[])
    rows = {r["batch_date"]: r for r in job.methods().collect()}
    assert rows[D1]["distinct_values"] == 4 and rows[D2]["distinct_values"] == 3
    scores = {r["batch_date"]: r for r in job.column_scores().collect()}
    assert scores[D2]["score"] is None and scores[D2]["drifted"] is False
