"""Bucketed running sums equal a plain cumulative sum, with one hot group."""

from __future__ import annotations

import random

from claimlens.operators.cumulative import running_sums


def test_running_sums_match_brute_force(spark):
    rng = random.Random(11)
    rows, seen = [], set()
    for g, size in [("hot", 2000), ("a", 30), (None, 12)]:
        while len([1 for r in rows if r[0] == g]) < size:
            v = rng.randint(0, 5000) / 10.0
            if (g, v) in seen:
                continue
            seen.add((g, v))
            rows.append((g, v, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "g string, v double, w long").repartition(9)
    out = running_sums(df, ["g"], ["v"], ["w"], num_buckets=16, next_col="nxt").collect()
    for g in ("hot", "a", None):
        mine = sorted((r["v"], r["cum_w"], r["nxt"]) for r in out if r["g"] == g)
        ordered = sorted((v, w) for gg, v, w in rows if gg == g)
        total, expect = 0, []
        for i, (v, w) in enumerate(ordered):
            total += w
            expect.append((v, total, ordered[i + 1][0] if i + 1 < len(ordered) else None))
        assert mine == expect
