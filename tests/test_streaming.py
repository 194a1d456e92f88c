"""Streams fed in waves (with restarts) end equal to the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import model as M
from claimlens.operators import prepare
from claimlens.operators.cumulative import ordered_ranges
from claimlens.operators.drift import DriftJob
from claimlens.operators.sketches import prediction_summary
from claimlens.sources import tables as T
from claimlens.streaming import counts, drift, scoring


def _waves(df, order_col, landing, slices=6, waves=3, newest_first=False):
    sliced = ordered_ranges(df, [order_col], slices, "_s")
    per = slices // waves
    for w in range(waves):
        wave = range(w * per, (w + 1) * per)
        for s in (slices - 1 - s for s in wave) if newest_first else wave:
            sliced.where(F.col("_s") == s).drop("_s").write.parquet(
                os.path.join(landing, f"arrival_{s:02d}"))
        yield w


def _same(a, b):
    x = sorted(map(tuple, a.collect()), key=repr)
    y = sorted(map(tuple, b.collect()), key=repr)
    return x == y


def test_prediction_counts_stream(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="counts-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    scored = T.read_scored_policies(spark, odd_dir)
    for _ in _waves(scored, "scored_at", landing):
        q = counts.start_prediction_counts(spark, landing, out, ckpt, schema=scored.schema,
                                           max_files_per_trigger=1)
        q.awaitTermination()
    assert _same(counts.read_counts(spark, out), prediction_summary(scored))


def test_drift_stream(spark, small_dir):
    root = tempfile.mkdtemp(prefix="drift-")
    landing, state, ckpt = (os.path.join(root, p) for p in ("in", "state", "ckpt"))
    scored = T.read_scored_policies(spark, small_dir)
    baseline = T.read_baseline_rows(spark, small_dir).where(
        F.col("run_id") == "418ff9ef671a98ccb779477350c8cccd")
    for _ in _waves(scored, "scored_at", landing, slices=4, waves=2):
        q = drift.start_drift_monitor(spark, landing, baseline, state, ckpt, schema=scored.schema,
                                      max_files_per_trigger=2)
        q.awaitTermination()
    batch = DriftJob(scored, baseline).daily_report()
    assert _same(drift.read_report(spark, state), batch)


def test_scoring_stream_exactly_once(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="score-")
    landing, out, quarantine, ckpt = (os.path.join(root, p) for p in ("in", "out", "q", "ckpt"))
    records = T.read_policy_records(spark, odd_dir)
    prepared = prepare.prepare_features(records)
    model = M.fit(prepared.where(F.col(C.LABEL_COL).isNotNull()),
                  M.GbtParams(n_estimators=3, max_depth=2))
    # Several files per slice, the newest slices first: no row may count as late.
    for _ in _waves(records.repartition(3), "received_at", landing, newest_first=True):
        scoring.run_scoring_until_caught_up(spark, landing, model, "run-x", out, quarantine, ckpt,
                                            max_files_per_trigger=2)
    streamed = scoring.read_scored(spark, out).select(C.ID_COL, C.RUN_ID_COL, C.PROBABILITY_COL,
                                              C.PREDICTION_COL)
    batch = M.predict(model, prepared, [C.ID_COL]).select(
        C.ID_COL, F.lit("run-x").alias(C.RUN_ID_COL), C.PROBABILITY_COL, C.PREDICTION_COL)
    assert streamed.count() == streamed.select(C.ID_COL).distinct().count()
    assert _same(streamed, batch)
    bad = spark.read.parquet(quarantine).select(C.ID_COL).distinct().count()
    assert bad == prepare.quarantine_invalid_records(records).count()
