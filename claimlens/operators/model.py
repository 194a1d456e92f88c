"""Boosted-tree claim classifier on MLlib.

The fitted model is one ``PipelineModel`` holding every step that scoring
needs, so a saved model scores raw prepared rows on its own:

1. ``SQLTransformer``: numeric features as doubles (NaN as missing) plus a
   0/1 missing indicator per numeric feature;
2. ``Imputer``: median fill of numeric nulls (trees need a value);
3. ``StringIndexer``: dictionary codes of the categorical features in
   ascending byte order; nulls and values unseen in training share one extra
   code, so new categories score without error;
4. ``VectorAssembler``: one feature vector; the indexed columns carry
   nominal metadata, so trees split them as categories;
5. ``GBTClassificationModel``: logistic-loss gradient-boosted trees, grown by
   :mod:`claimlens.operators.boosting`.

Tuning parameters use the names of the run log (``n_estimators``,
``learning_rate``, ``subsample``, ``max_depth``, ``colsample_bytree``,
``min_child_weight``).  The saved model states them as MLlib's ``maxIter``,
``stepSize``, ``subsamplingRate``, ``maxDepth``, ``featureSubsetStrategy`` and
``minInstancesPerNode``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import (Imputer, SQLTransformer, StringIndexer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import boosting

LABEL = "_label"
FEATURES = "_features"
THRESHOLD = 0.5
MIN_BINS = 32
# Up to so many rows, one task grows the trees; with more, all cores do it together.  They wait
# about a second for each other at every level, which costs more than it saves on fewer rows.
ROWS_OF_ONE_TASK = 2_000_000


@dataclass(frozen=True)
class GbtParams:
    """One point of the tuning space, named as in the run log."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    subsample: float = 0.8
    max_depth: int = 4
    colsample_bytree: float = 0.8
    min_child_weight: int = 1

    def as_text(self) -> dict[str, str]:
        """Parameters as stored in the run log (text values)."""
        return {k: (f"{v:.6f}" if isinstance(v, float) else str(v))
                for k, v in asdict(self).items()}


def feature_columns(quick: bool = False) -> tuple[list[str], list[str], list[str]]:
    """(numeric, flags, categorical) features used by the model."""
    return (list(C.NUMERIC_COLS), [] if quick else list(C.FLAG_COLS), list(C.CATEGORICAL_COLS))


def _prep_statement(numeric: list[str], flags: list[str]) -> str:
    cols = ["*"]
    for c in numeric:
        cols.append(f"CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) THEN NULL "
                    f"ELSE CAST(`{c}` AS DOUBLE) END AS `{c}__num`")
        cols.append(f"CAST(`{c}` IS NULL OR isnan(CAST(`{c}` AS DOUBLE)) AS DOUBLE) "
                    f"AS `{c}__missing`")
    for c in flags:
        cols.append(f"CAST(`{c}` AS DOUBLE) AS `{c}__num`")
    return f"SELECT {', '.join(cols)} FROM __THIS__"


def category_bins(featurizer: PipelineModel) -> int:
    """``maxBins`` large enough for the biggest category set plus the unseen code.

    Read from the fitted dictionaries, which the indexer has already built.
    """
    largest = 0
    for stage in featurizer.stages:
        if isinstance(stage, StringIndexerModel):
            largest = max([largest] + [len(labels) for labels in stage.labelsArray])
    return max(MIN_BINS, largest + 2)


def fit_featurizer(train: DataFrame, quick: bool = False) -> tuple[PipelineModel, int]:
    """Fit the feature steps on labelled rows; returns them and the tree bins."""
    stages = build_pipeline(GbtParams(), quick).getStages()[:-1]
    featurizer = Pipeline(stages=stages).fit(with_label(train))
    return featurizer, category_bins(featurizer)


def build_pipeline(params: GbtParams, quick: bool = False, max_bins: int = MIN_BINS,
                   seed: int = 42) -> Pipeline:
    """The unfitted claim model for ``params``."""
    numeric, flags, categorical = feature_columns(quick)
    prep = SQLTransformer(statement=_prep_statement(numeric, flags))
    imputer = Imputer(strategy="median", inputCols=[f"{c}__num" for c in numeric],
                      outputCols=[f"{c}__imp" for c in numeric])
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    assembled = ([f"{c}__imp" for c in numeric] + [f"{c}__missing" for c in numeric]
                 + [f"{c}__num" for c in flags] + [f"{c}__idx" for c in categorical])
    assembler = VectorAssembler(inputCols=assembled, outputCol=FEATURES, handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol=FEATURES, labelCol=LABEL, lossType="logistic",
        maxIter=int(params.n_estimators), stepSize=float(params.learning_rate),
        subsamplingRate=float(params.subsample), maxDepth=int(params.max_depth),
        featureSubsetStrategy=str(float(params.colsample_bytree)),
        minInstancesPerNode=int(params.min_child_weight), maxBins=int(max_bins),
        seed=seed, cacheNodeIds=False, checkpointInterval=25)
    return Pipeline(stages=[prep, imputer, indexer, assembler, gbt])


def with_label(df: DataFrame, label: str = C.LABEL_COL) -> DataFrame:
    return df.withColumn(LABEL, F.col(label).cast("double"))


def tasks_for(rows: DataFrame) -> int:
    """Tasks that grow trees on ``rows`` together; they need a core each at the same time."""
    return 1 if rows.count() <= ROWS_OF_ONE_TASK else rows.sparkSession.sparkContext.defaultParallelism


def coded(vectors: DataFrame, cuts: boosting.Cuts, keep: tuple[str, ...] = ()) -> DataFrame:
    return boosting.coded(vectors, FEATURES, LABEL, C.ID_COL, cuts, keep)


def fit(train: DataFrame, params: GbtParams, quick: bool = False,
        seed: int = 42) -> PipelineModel:
    """Fit the claim model on labelled prepared rows.

    The rows are kept for the fit, which passes over them several times before
    the first tree: for medians, dictionaries, split points and the coded rows.
    """
    train = train.select(C.ID_COL, *sum(feature_columns(quick), []), C.LABEL_COL).persist()
    featurizer, bins = fit_featurizer(train, quick)
    vectors = featurizer.transform(with_label(train)).select(C.ID_COL, FEATURES, LABEL).persist()
    cuts = boosting.find_cuts(vectors, FEATURES, bins)
    trees = boosting.grow(coded(vectors, cuts), cuts, params, params.n_estimators, seed, tasks_for(vectors))
    vectors.unpersist()
    train.unpersist()
    return with_trees(featurizer, trees, cuts, params, seed)


def with_trees(featurizer: PipelineModel, trees: list[boosting.Tree], cuts: boosting.Cuts, params: GbtParams,
               seed: int = 42) -> PipelineModel:
    """Feature steps and trees as one model that scores prepared rows."""
    described = build_pipeline(params, max_bins=category_bins(featurizer), seed=seed).getStages()[-1]
    trees = boosting.as_model(SparkSession.active(), trees, cuts, described.setMaxIter(len(trees)))
    return PipelineModel(stages=[*featurizer.stages, trees])


def predict(model: PipelineModel, df: DataFrame, keep: list[str],
            threshold: float = THRESHOLD) -> DataFrame:
    """``keep`` columns plus class-1 probability and predicted class."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *keep, prob.alias(C.PROBABILITY_COL),
        (prob > F.lit(threshold)).cast("int").alias(C.PREDICTION_COL))


def gbt_stage(model: PipelineModel):
    return model.stages[-1]
