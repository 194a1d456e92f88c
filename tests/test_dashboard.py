"""Worked examples for the dashboard series and the reports that feed them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimlens.operators import dashboard, prepare
from claimlens.operators.drift import DriftJob, drift_by_group
from claimlens.plans import reports

T1, T2, T3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
D1, D2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)


@pytest.fixture(scope="module")
def metrics(spark):
    rows = [(T1, 0.1, 2, 0.25), (T1, 0.3, 3, 0.25), (T1, float("nan"), None, None),
            (T2, None, 5, None), (T3, 0.5, 4, float("nan"))]
    return spark.createDataFrame(rows, "timestamp timestamp_ntz, prediction_drift double, "
                                       "num_drifted_columns int, share_missing_values double")


def test_series(metrics):
    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(dashboard.drift_timeseries(metrics)) == [(T1, pytest.approx(0.2)), (T2, None), (T3, 0.5)]
    assert rows(dashboard.drifted_columns_series(metrics)) == [(T1, 2.5), (T2, 5.0), (T3, 4.0)]
    assert rows(dashboard.missing_share_series(metrics)) == [(T1, 0.5), (T2, None), (T3, None)]
    assert rows(dashboard.latest_missing_share(metrics)) == [(T1, 0.5)]
    assert sorted(rows(dashboard.drifted_columns_histogram(metrics, 2))) == [(2.0, 1), (4.0, 2)]
    assert rows(dashboard.drift_timeseries(metrics, limit=1)) == [(T1, pytest.approx(0.2))]


def test_drifted_columns_and_daily_report(spark):
    base = spark.createDataFrame([(i % 2, "a", 0) for i in range(100)], "flag int, kind string, said int")
    same = [(D1, i % 2, "a", i % 50 == 0 or None) for i in range(100)]
    moved = [(D2, 1, "b", 1) for _ in range(100)]
    scored = spark.createDataFrame([(d, f, k, None if s is None else int(s) * (d == D2)) for d, f, k, s in same + moved],
                                   "batch_date date, flag int, kind string, said int")
    job = DriftJob(scored, base, numeric_cols=["flag", "said"], categorical_cols=["kind"], num_buckets=4)
    assert sorted(tuple(r) for r in job.drifted_columns().collect()) == [(D1, 3, 0, 0.0), (D2, 3, 3, 1.0)]
    report = {r.timestamp.date(): r for r in job.daily_report("said").collect()}
    assert [(report[d].num_drifted_columns, report[d].share_missing_values) for d in (D1, D2)] == [(0, 0.98), (3, 0.0)]


def test_prediction_drift_reads_one_column(spark):
    base = spark.createDataFrame([(0,), (1,), (1,)], "said int")
    scored = spark.createDataFrame([(D1, 0), (D1, 1), (D1, 1)], "batch_date date, said int")
    # The other monitored columns are not even in the tables.
    row = DriftJob(scored, base).prediction_drift("said").first()
    assert row.js_distance == 0.0 and not row.drifted


def test_drift_by_region(spark):
    base = spark.createDataFrame([("R1", 0), ("R1", 1), (None, 0)], "region string, said int")
    scored = spark.createDataFrame([(D1, "R1", 1), (D1, "R1", 0), (D1, None, 0), (D1, "R2", 1)],
                                   "batch_date date, region string, said int")
    got = {r.region: (r.batch_rows, r.baseline_rows, r.js_distance)
           for r in drift_by_group(scored, base, "region", value_col="said").collect()}
    assert got == {"R1": (2, 2, 0.0), None: (1, 1, 0.0), "R2": (1, 0, None)}


def test_category_codes(spark):
    rows = spark.createDataFrame([("b", "x"), ("B", None), ("é", "x"), ("b", "x")], "kind string, fuel string")
    got = sorted(tuple(r) for r in prepare.categorical_codes(rows, ["kind", "fuel"]).collect())
    assert got == [("fuel", "x", 0), ("kind", "B", 0), ("kind", "b", 1), ("kind", "é", 2)]


def test_column_roles_follow_the_stored_schema(spark, small_dir, tmp_path):
    records = spark.read.parquet(os.path.join(small_dir, "policy_records.parquet"))
    records.drop("is_esc").withColumn("is_new", F.lit("Yes")).limit(1).write.parquet(str(tmp_path / "policy_records.parquet"))
    roles = {r.column_name: (r.role, r.position) for r in reports.column_roles(spark, str(tmp_path)).collect()}
    assert roles["is_new"] == ("flag", 29) and "is_esc" not in roles and roles["claim_status"] == ("label", 40)
