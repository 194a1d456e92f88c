"""Rule ensemble: tree paths, learning, and odd texts."""

from __future__ import annotations

import pytest

from claimlens.llm import quality
from claimlens.llm.trees import Condition, leaves

GOOD = "The river turns north here, and the old mill still stands near it. People walk there."
BAD = "WIN!!! $$$ CASH NOW!!! ### CLICK*** %%% "  # made up for the test


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"{GOOD} {'Word ' * (i % 7)}", 1) for i in range(60)] + [(BAD * (1 + i % 5), 0) for i in range(30)]
    return quality.fit_rules(spark.createDataFrame(rows, "text string, quality int"))


def test_leaves_of_an_ensemble():
    text = """GBTClassificationModel: numTrees=2
  Tree 0 (weight 1.0):
    If (feature 1 <= 0.5)
     Predict: -1.0
    Else (feature 1 > 0.5)
     If (feature 0 <= 2.0E-4)
      Predict: 0.25
     Else (feature 0 > 2.0E-4)
      Predict: 1.0
  Tree 1 (weight 0.1):
    Predict: 3.0
"""
    low, high = Condition(1, False, 0.5), Condition(1, True, 0.5)
    assert [(x.conditions, round(x.value, 6)) for x in leaves(text)] == [
        ((low,), -1.0), ((high, Condition(0, False, 2e-4)), 0.25), ((high, Condition(0, True, 2e-4)), 1.0), ((), 0.3)]


def test_scores_and_odd_rows(spark, model):
    docs = spark.createDataFrame(
        [(1, GOOD, "a"), (2, BAD * 3, "b"), (3, None, "c"), (4, "", "d"), (None, GOOD * 400, "e"), (1, GOOD, "a")],
        "doc_id long, text string, score string")
    got = quality.score_texts(docs, model, ["doc_id"]).collect()
    assert [r.predicted for r in got][:2] == [1, 0] and len(got) == 6
    assert all(0 <= r.score <= 1 for r in got)
    assert got[2].score == got[3].score and got[0] == got[5]


def test_filter_keeps_columns_and_learns_only_from_its_ids(spark):
    rows = [(i, GOOD if i % 3 else BAD, f"s{i}", 0.5) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int")
    flags = {r[0]: r[1] for r in docs.select("doc_id", quality.held_out(docs.doc_id)).collect()}
    # Wrong labels on held-out ids change nothing, since they are never read.
    wrong = spark.createDataFrame([(i, int(i % 3 > 0) ^ int(flags[i])) for i in range(120)], labels.schema)
    kept = quality.keep_good(docs, wrong)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(120) if i % 3}


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, GOOD)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(docs, labels).count() == 1
    assert quality.keep_good(docs.limit(0), labels).count() == 0
