"""Sketch-based summaries against brute force on the small tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import sketches
from claimlens.operators.drift import DriftJob
from claimlens.sources import tables as T


def test_quantiles_are_data_values_within_rank_error(spark, small_dir):
    scored = T.read_scored_policies(spark, small_dir)
    got = sketches.feature_quantiles(scored, columns=["gross_weight", "vehicle_age"]).collect()
    pdf = scored.select("batch_date", "gross_weight", "vehicle_age").toPandas()
    for row in got:
        vals = sorted(v for v in pdf[pdf.batch_date == row["batch_date"]][row["column_name"]]
                      if v is not None and not math.isnan(v))
        n = len(vals)
        if n == 0:
            assert row["value"] is None
            continue
        assert row["value"] in vals
        lo = vals.index(row["value"]) + 1
        hi = n - vals[::-1].index(row["value"])
        target = row["quantile"] * n
        assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= target <= hi


def test_distinct_policies_within_five_percent(spark, odd_dir):
    scored = T.read_scored_policies(spark, odd_dir)
    exact = {r[0]: (r[1], r[2]) for r in scored.groupBy("batch_date").agg(
        F.count(F.lit(1)), F.count_distinct(C.ID_COL)).collect()}
    for row in sketches.distinct_policies(scored).collect():
        rows, distinct = exact[row["batch_date"]]
        assert row["rows"] == rows
        assert abs(row["approx_policies"] - distinct) <= 0.05 * distinct


def test_sketched_wasserstein_is_close_to_exact(spark, small_dir):
    scored = T.read_scored_policies(spark, small_dir)
    baseline = T.read_baseline_rows(spark, small_dir).where(
        F.col("run_id") == "418ff9ef671a98ccb779477350c8cccd")
    cols = ["gross_weight", "customer_age"]
    approx = {(r[0], r[1]): r[2] for r in sketches.sketched_wasserstein(
        scored, baseline, columns=cols).select("batch_date", "column_name", "normalised").collect()}
    exact = {(r[0], r[1]): r[2] for r in DriftJob(scored, baseline, numeric_cols=cols,
                                                  categorical_cols=[]).wasserstein()
             .select("batch_date", "column_name", "normalised").collect()}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.05 + 0.1 * value
