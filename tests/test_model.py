"""The claim model learns, survives a save and reload, and scores odd rows."""

from __future__ import annotations

import tempfile
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import prepare
from claimlens.operators import model as M
from claimlens.sources import tables as T


def test_save_reload_scores_unseen_and_null_rows(spark, odd_dir):
    prepared = prepare.prepare_features(T.read_policy_records(spark, odd_dir))
    model = M.fit(prepared.where(F.col(C.LABEL_COL).isNotNull()),
                  M.GbtParams(n_estimators=5, max_depth=3))
    path = tempfile.mkdtemp(prefix="model-")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    # Made-up rows: a category never seen in training and missing numbers.
    odd = prepared.limit(2).withColumn("model", F.lit("never seen é")) \
                  .withColumn("vehicle_age", F.lit(None).cast("double")) \
                  .withColumn("segment", F.lit(None).cast("string"))
    rows = prepared.unionByName(odd.withColumn(C.ID_COL, F.concat(F.col(C.ID_COL), F.lit("x"))))
    a = {r[0]: r[1] for r in M.predict(model, rows, [C.ID_COL]).select(C.ID_COL, C.PROBABILITY_COL).collect()}
    b = {r[0]: r[1] for r in M.predict(reloaded, rows, [C.ID_COL]).select(C.ID_COL, C.PROBABILITY_COL).collect()}
    assert a == b and all(0.0 <= v <= 1.0 for v in a.values())


def test_fit_stores_no_table_at_every_level_of_a_tree():
    assert not M.build_pipeline(M.GbtParams()).getStages()[-1].getCacheNodeIds()


def test_fit_computes_its_rows_once(spark, small_dir):
    rows = prepare.prepare_features(T.read_policy_records(spark, small_dir)).where(F.col(C.LABEL_COL).isNotNull()).localCheckpoint()
    computed = spark.sparkContext.accumulator(0)

    def counted(value):
        computed.add(1)
        return value

    segment = F.udf(counted, "string").asNondeterministic()(F.col("segment"))
    M.fit(rows.withColumn("segment", segment), M.GbtParams(n_estimators=1, max_depth=1))
    assert computed.value == rows.count()
