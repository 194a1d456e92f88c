"""Flag validation, quarantine, prepared layout and sampling properties."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import prepare
from claimlens.sources import tables as T


def _records(spark, flag_values):
    """Made-up raw records: one row per entry, every flag 'Yes' except ``is_esc``."""
    rows = []
    for i, v in enumerate(flag_values):
        rec = {c: None for c in C.policy_records_schema().fieldNames()}
        rec.update({"policy_id": f"P{i}", "record_date": __import__("datetime").date(2025, 1, 1),
                    "received_at": __import__("datetime").datetime(2025, 1, 2)})
        for f in C.FLAG_COLS:
            rec[f] = "Yes"
        rec["is_esc"] = v
        rows.append(tuple(rec[c] for c in C.policy_records_schema().fieldNames()))
    return spark.createDataFrame(rows, C.policy_records_schema())


def test_flag_codes_and_quarantine(spark):
    recs = _records(spark, ["Yes", "No", "yes", None, " Yes"])
    prepared = {r["policy_id"]: r["is_esc"] for r in prepare.prepare_features(recs).collect()}
    assert prepared == {"P0": 1, "P1": 0}
    report = {(r["column_name"], r["raw_value"]): r["rows"]
              for r in prepare.flag_validation_report(recs).collect()}
    assert report == {("is_esc", "yes"): 1, ("is_esc", None): 1, ("is_esc", " Yes"): 1}
    quarantined = {r["policy_id"]: (r["invalid_columns"], r["raw_values"])
                   for r in prepare.quarantine_invalid_records(recs).collect()}
    assert quarantined["P3"] == (["is_esc"], [None])


def test_prepared_layout_and_roles(spark, small_dir):
    recs = T.read_policy_records(spark, small_dir)
    cols = prepare.prepare_features(recs).columns
    assert cols == [C.ID_COL] + C.FEATURE_COLS + [C.LABEL_COL]
    roles = {r["column_name"]: r for r in prepare.column_roles(spark, recs.schema).collect()}
    placed = sorted((r["position"], n) for n, r in roles.items() if r["position"] is not None)
    assert [n for _, n in placed] == C.FEATURE_COLS + [C.LABEL_COL]
    assert roles["is_speed_alert"]["role"] == "flag" and roles["record_date"]["role"] == "other"


def test_quick_features_sample_and_layout(spark, small_dir):
    from claimlens.plans import reports

    full = reports.prepare_full_features(spark, small_dir)
    quick = reports.prepare_quick_features(spark, small_dir, n=300)
    assert quick.columns == [C.ID_COL] + C.QUICK_FEATURE_COLS + [C.LABEL_COL]
    assert quick.count() == 300 == quick.select(C.ID_COL).distinct().count()
    joined = quick.join(full.select(C.ID_COL, *C.QUICK_FEATURE_COLS, C.LABEL_COL)
                        .toDF(C.ID_COL, *[f"f_{c}" for c in C.QUICK_FEATURE_COLS + [C.LABEL_COL]]),
                        C.ID_COL)
    for c in C.QUICK_FEATURE_COLS + [C.LABEL_COL]:
        assert joined.where(~F.col(c).eqNullSafe(F.col(f"f_{c}"))).count() == 0
    everyone = reports.prepare_quick_features(spark, small_dir, n=10_000).count()
    assert everyone == full.count()
