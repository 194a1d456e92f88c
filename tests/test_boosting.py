"""Trees depend on the rows alone, go on from earlier ones and score alike in MLlib's model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import boosting, prepare
from claimlens.operators import model as M
from claimlens.sources import tables as T

PARAMS = M.GbtParams(n_estimators=4, learning_rate=0.3, max_depth=2)


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    policies = prepare.prepare_features(T.read_policy_records(spark, small_dir)).where(F.col(C.LABEL_COL).isNotNull())
    featurizer, bins = M.fit_featurizer(policies)
    vectors = featurizer.transform(M.with_label(policies)).select(C.ID_COL, M.FEATURES, M.LABEL).persist()
    cuts = boosting.find_cuts(vectors, M.FEATURES, bins)
    return vectors, cuts, M.coded(vectors, cuts).persist()


def same(some, others):
    return len(some) == len(others) and all(np.array_equal(a, b) for s, o in zip(some, others, strict=True)
                                            for a, b in zip(s, o, strict=True))


def test_growth_goes_on_from_earlier_trees(fitted):
    _, cuts, rows = fitted
    whole = boosting.grow(rows, cuts, PARAMS, 4, 1, 1)
    first = boosting.grow(rows, cuts, PARAMS, 2, 1, 1)
    assert same(first, whole[:2]) and same(boosting.grow(rows, cuts, PARAMS, 4, 1, 1, first), whole)


def test_tasks_together_grow_the_trees_of_one(fitted):
    _, cuts, rows = fitted
    assert same(boosting.grow(rows, cuts, PARAMS, 2, 1, 3), boosting.grow(rows, cuts, PARAMS, 2, 1, 1))


def test_rare_flags_keep_both_codes(spark):
    vectors = spark.range(200).select(
        F.when(F.col("id") == 7, 1.0).otherwise(0.0).alias("rare"), F.lit(1.0).alias("always"), F.col("id").alias("many"))
    found = boosting.find_cuts(VectorAssembler(inputCols=vectors.columns, outputCol="v").transform(vectors), "v", 4)
    assert found.features == (0, 2) and found.sizes == (2, 4) and list(found.points[0]) == [0.0]


def test_model_scores_as_the_trees_do(spark, fitted):
    vectors, cuts, rows = fitted
    trees = boosting.grow(rows, cuts, PARAMS, 4, 1, 1)
    model = boosting.as_model(spark, trees, cuts, M.build_pipeline(PARAMS).getStages()[-1])
    chances = sorted(r[0] for r in model.transform(vectors).select(vector_to_array("probability")[1]).collect())
    odds = np.sort([r["_score"] for r in boosting.scores(rows, cuts, trees, 3).collect()])
    assert np.allclose(chances, 1 / (1 + np.exp(-odds))) and len(set(chances)) > 4
    assert any(cuts.points[f] is None for tree in trees for f in tree.feature if f >= 0)
