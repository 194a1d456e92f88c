"""Monthly training job of the claim classifier, and its building blocks.

Steps: quarantine records with invalid flags; prepare labelled policies
(one row each); optionally keep a seeded sample (quick mode, without flag
features); split 80/20 by a seeded digest; draw five candidates and score
them by mean average precision over five stratified folds; fit the best with
early stopping; evaluate train and test; write the test split as the run's
baseline; save the model under the run; append the run to the run log; and
read its stage from the promotion replay over the updated log.

Only parameters, per-split metrics (two rows) and the run's stage reach the
driver; all row-level work stays in Spark.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import columns as C
from claimlens.operators import boosting, evaluation, prepare, registry, sampling, tuning
from claimlens.operators import model as M
from claimlens.plans.scoring import save_model
from claimlens.session import scratch_path
from claimlens.sources import tables as TB

EXPERIMENT = "claim_risk"
QUICK_SAMPLE = 10000


@dataclass(frozen=True)
class TrainingOutputs:
    """Where training runs write: run log, baselines, models, finished trials, quarantine.

    Scoring and monitoring take the same folders, so a run that training has
    promoted serves from then on.  Several runs share one root: the run log and
    the baselines are appended to, and each model has a folder of its own.
    """

    root: str

    @property
    def model_runs(self) -> str:
        return os.path.join(self.root, "model_runs")

    @property
    def baseline_rows(self) -> str:
        return os.path.join(self.root, "baseline_rows")

    @property
    def models(self) -> str:
        return os.path.join(self.root, "models")

    @property
    def trials(self) -> str:
        return os.path.join(self.root, "trials")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")


def runs_schema() -> T.StructType:
    return T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ])


def labelled_policies(records: DataFrame) -> DataFrame:
    """Valid records with a known outcome, one row per policy."""
    return prepare.prepare_features(records).where(F.col(C.LABEL_COL).isNotNull())


def split_policies(policies: DataFrame, quick: bool, seed: int,
                   sample_n: int = QUICK_SAMPLE) -> DataFrame:
    """Optional quick-mode sample, then the seeded 80/20 split."""
    population = sampling.sample_exact(policies, sample_n, seed) if quick else policies
    return sampling.train_test_split(population, 0.2, seed)


def split_metrics(model, split: DataFrame) -> dict[str, float]:
    """ROC area, average precision and accuracy per split (two rows read)."""
    preds = M.predict(model, split, [C.ID_COL, C.LABEL_COL, "split"])
    report = evaluation.evaluation_report(preds, ["split"], prefix="").collect()
    metrics: dict[str, float] = {}
    for row in report:
        for name in ("roc", "aucpr", "accuracy"):
            value = row[name]
            metrics[f"{row['split']}_{name}"] = float("nan") if value is None else float(value)
    return metrics


def append_runs(runs: DataFrame, outputs: TrainingOutputs) -> None:
    """Add runs to the run log; what is there stays as it is."""
    runs.select(*runs_schema().names).write.mode("append").parquet(outputs.model_runs)


def train_claim_model(spark: SparkSession, folder: str, out_root: str | None = None,
                      quick: bool = False, **search) -> DataFrame:
    """Run the training job; returns one row describing the new run.

    ``folder`` holds ``policy_records`` and ``model_runs``.  Everything the job
    writes goes below ``out_root`` (default: a fresh folder under the shared
    checkpoint root).  A new run log there starts with the runs of
    ``model_runs``; later runs are appended.  ``search`` goes to
    :func:`train_on`.
    """
    outputs = TrainingOutputs(scratch_path(spark, "training") if out_root is None else out_root)
    if TB.read_stored(spark, outputs.model_runs) is None:
        append_runs(TB.read_model_runs(spark, folder), outputs)
    return train_on(TB.read_policy_records(spark, folder), outputs, quick, **search)


def train_on(records: DataFrame, outputs: TrainingOutputs, quick: bool = False, seed: int = 42,
             candidates: int = 5, folds: int = 5, parallelism: int | None = None,
             model_name: str | None = None, drawn: list[M.GbtParams] | None = None) -> DataFrame:
    """Train on raw records and append the run to the log of ``outputs``.

    ``drawn`` gives the parameters to compare, instead of ``candidates`` random ones.

    Also written: the run's baseline rows (a folder per run), the saved model
    and the quarantined records.  A run that was stopped during the search may be
    started again: it takes the trials that were finished and fits the rest.
    """
    spark = records.sparkSession
    model_name = model_name or (C.QUICK_MODEL if quick else C.CLASSIFIER_MODEL)

    (prepare.quarantine_invalid_records(records)
     .write.mode("overwrite").parquet(outputs.quarantine))

    split = split_policies(labelled_policies(records), quick, seed).persist()
    train = split.where(F.col("split") == "train")
    featurizer, bins = tuning.fit_featurizer(train, quick)
    train_vectors = tuning.vectors(featurizer, train, [C.ID_COL]).persist()

    fold_table = sampling.stratified_kfold(train.select(C.ID_COL, C.LABEL_COL), folds, seed)
    drawn = tuning.draw_candidates(candidates, seed) if drawn is None else drawn
    fold_scores = tuning.cv_fold_scores(train_vectors, fold_table, drawn, bins,
                                        tuning.Trials.of(outputs.trials, train), folds, seed, parallelism)
    ranked = tuning.rank_candidates(fold_scores, drawn)
    best = drawn[ranked.where(F.col("rank") == 1).first()["candidate"] - 1]

    cuts = boosting.find_cuts(train_vectors, M.FEATURES, bins)
    rows = M.coded(tuning.eval_slice(train_vectors), cuts, ("_is_eval",)).persist()
    stopped = tuning.fit_early_stopped(rows, best, cuts, seed)
    rows.unpersist()
    model = M.with_trees(featurizer, stopped.trees, cuts, best, seed)
    metrics = split_metrics(model, split)

    run_id = uuid.uuid4().hex
    model_path = save_model(model, outputs.models, run_id)

    test = split.where(F.col("split") == "test")
    baseline = (M.predict(model, test, [C.ID_COL] + C.FEATURE_COLS + [C.LABEL_COL])
                .select(C.ID_COL, F.lit(run_id).alias("run_id"), *C.FEATURE_COLS,
                        C.LABEL_COL, C.PREDICTION_COL, C.PROBABILITY_COL))
    (baseline.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(outputs.baseline_rows))

    tags = {"model": "gbt", "quick": str(quick).lower(),
            "rounds_built": str(stopped.rounds_built), "best_round": str(stopped.best_round)}
    new_run = spark.createDataFrame(
        [(run_id, EXPERIMENT, model_name, dt.datetime.now(dt.timezone.utc), "FINISHED",
          model_path, tags, best.as_text(), metrics)],
        runs_schema())
    append_runs(new_run, outputs)
    log = spark.read.parquet(outputs.model_runs)

    stage = (registry.champion_challenger(log).where(F.col("run_id") == run_id)
             .select("stage").first()["stage"])
    counts = split.groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in counts}
    row = {"run_id": run_id, "model_name": model_name,
           "n_train": int(sizes.get("train", 0)), "n_test": int(sizes.get("test", 0)),
           **{k: metrics.get(k) for k in ("train_roc", "test_roc", "train_aucpr",
                                           "test_aucpr", "train_accuracy", "test_accuracy")},
           "stage": stage}
    split.unpersist()
    train_vectors.unpersist()
    schema = ("run_id string, model_name string, n_train bigint, n_test bigint, "
              "train_roc double, test_roc double, train_aucpr double, test_aucpr double, "
              "train_accuracy double, test_accuracy double, stage string")
    return spark.createDataFrame([row], schema)


def train_claim_model_quick(spark: SparkSession, folder: str,
                            out_root: str | None = None, seed: int = 42) -> DataFrame:
    """Quick mode: no flag features, a seeded sample of 10,000 policies."""
    return train_claim_model(spark, folder, out_root, quick=True, seed=seed)
