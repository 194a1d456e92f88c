"""Write-side behaviour of the jobs: reruns replace only their own slice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from claimlens.plans import ingest
from claimlens.sources import tables as T


def test_ingest_rerun_replaces_only_its_dates(spark, small_dir):
    root = tempfile.mkdtemp(prefix="ingest-")
    counts = ingest.ingest_policy_records(spark, small_dir, root)
    totals = counts.agg(F.sum("rows"), F.sum("policies"), F.sum("accepted"),
                        F.sum("quarantined")).first()
    records = T.read_policy_records(spark, small_dir)
    assert totals[0] == records.count()
    assert totals[1] == records.select("policy_id").distinct().count()
    assert totals[2] + totals[3] == totals[1]
    prepared = spark.read.parquet(os.path.join(root, "prepared"))
    assert prepared.count() == totals[2]
    before = {r[0]: r[1] for r in prepared.groupBy("record_date").count().collect()}
    day = sorted(before)[len(before) // 2]
    ingest.ingest_policy_records(spark, small_dir, root, dates=[day])
    after = {r[0]: r[1] for r in
             spark.read.parquet(os.path.join(root, "prepared")).groupBy("record_date").count().collect()}
    assert after == before


METRICS = "timestamp timestamp_ntz, prediction_drift double, num_drifted_columns int, share_missing_values double"


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}
