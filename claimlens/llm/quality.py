"""Quality scores of texts from a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts.  Every path
from a root to a node is a rule, a conjunction of bounds on the statistics.  A
logistic regression with a lasso penalty weighs the rules and drops most of
them.  What is left is compiled into one Spark column expression, so scoring
the corpus is a scan without shuffle or Python.

Defined cases: a null text counts as empty; an empty text has zero for every
statistic and gets the score that the rules give to that.  Without labelled
texts of both kinds nothing can be learned, and every text gets the smoothed
share of good labels, which is 1 if there are no labels at all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.trees import Condition, leaves
from claimlens.session import materialize
from claimlens.sources.tables import read_table

#: Labelled texts that a fit reads at most, the first by a hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3
#: Of the table of their statistics.
PARTITIONS = 4
#: Weight of the lasso penalty.
PENALTY = 0.001
#: A text with this score or more is good.
THRESHOLD = 0.7

_LETTERS_KEPT = {
    "upper": r"[^\p{Lu}]+",
    "digits": r"[^0-9]+",
    "marks": r"[\p{L}\p{N}\s.,;:'\"()-]+",
    "bars": r"[^|]+",
    "stops": r"[^.?!]+",
    "spaces": r"[^\s]+",
    "lines": r"[^\n]+",
}
#: A word that comes four times in a row; the look-behind starts the search at words only.
_REPEATED_WORD = r"(?<!\S)(\S+)(?=(?:\s+\1){3}(?!\S))"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of whole texts: length, shares of kinds of characters, repeats."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    per_char = F.greatest(length, F.lit(1))
    left = {name: F.length(F.regexp_replace(text, rest, "")) for name, rest in _LETTERS_KEPT.items()}
    return {
        "length": F.log1p(length.cast("double")),
        "repeats": F.regexp_count(text, F.lit(_REPEATED_WORD)) / per_char,
        **{name: count / per_char for name, count in left.items()},
    }


STATISTICS = ("length", "repeats", *_LETTERS_KEPT)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each is a conjunction of bounds on ``STATISTICS``."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self, statistics: dict[str, Column]) -> Column:
        """Probability of a good text, from 0 to 1."""
        margin = F.lit(self.intercept)
        for conditions, weight in self.rules:
            margin = margin + F.when(_holds(conditions, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _holds(conditions: tuple[Condition, ...], statistics: dict[str, Column]) -> Column:
    held = F.lit(True)
    for c in conditions:
        value = statistics[STATISTICS[c.feature]]
        held = held & (value > c.threshold if c.above else value <= c.threshold)
    return held


def _rules_of(debug_string: str) -> list[tuple[Condition, ...]]:
    """Distinct conjunctions on the way to the leaves, the inner nodes' included."""
    paths = {leaf.conditions[:n] for leaf in leaves(debug_string) for n in range(1, len(leaf.conditions) + 1)}
    return sorted(paths)


def fit_rules(examples: DataFrame, seed: int = 7) -> RuleModel:
    """Fit on ``examples`` with the columns ``text`` and ``quality`` (0 or 1).

    The examples are expected to be a bounded sample; the fit reads them several
    times and keeps their statistics in the checkpoint folder.
    """
    labelled = examples.where(F.col("quality").isin(0, 1))
    statistics = text_statistics(F.col("text"))
    # The fit makes many short passes over a small table, so a few partitions are enough.
    table = materialize(labelled.select(
        F.col("quality").cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()]
    ).repartition(PARTITIONS))
    ones, rows = table.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if ones in (0, rows):
        share = min((ones + 1) / (rows + 1), 1 - 1e-9)
        return RuleModel(math.log(share / (1 - share)))

    # Both classes count alike while the trees grow, so that rare bad texts get rules too.
    balanced = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table).withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(rows / ones)).otherwise(F.lit(rows / (rows - ones))))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, maxBins=128, seed=seed, weightCol="weight",
        featureSubsetStrategy="0.5").fit(balanced)
    rules = _rules_of(forest.toDebugString)
    if not rules:
        return RuleModel(math.log(ones / (rows - ones)))

    columns = {name: F.col(name) for name in STATISTICS}
    met = table.select("label", F.array(*[_holds(r, columns).cast("double") for r in rules]).alias("met"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=30, standardization=False).fit(
        met.select("label", array_to_vector("met").alias("features")))
    kept = tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6)
    return RuleModel(float(lasso.intercept), kept)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, from which no label is ever learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit on the labelled documents that are not held out, ``TRAINING_ROWS`` at most."""
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS))
    # At most TRAINING_ROWS pairs of numbers, so the broadcast is bounded.
    return fit_rules(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_texts(docs: DataFrame, model: RuleModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document with ``score`` and ``predicted``."""
    kept = F.struct(*[docs[c] for c in keep]).alias("kept")
    measured = docs.select(kept, F.struct(*[c.alias(n) for n, c in text_statistics(docs["text"]).items()]).alias("s"))
    scored = measured.select("kept", model.score({n: F.col("s")[n] for n in STATISTICS}).alias("score"))
    return scored.select("kept.*", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, folder, "documents")
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return score_texts(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns as they are."""
    statistics = text_statistics(docs["text"])
    model = fit_on_labels(docs, labels)
    measured = docs.select(F.struct("*").alias("row"),
                           F.struct(*[c.alias(n) for n, c in statistics.items()]).alias("s"))
    return measured.where(model.score({n: F.col("s")[n] for n in STATISTICS}) >= THRESHOLD).select("row.*")
