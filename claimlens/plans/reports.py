"""Reporting jobs over the tables in one folder.

Each job takes a session and the folder holding the tables (and optional
parameters) and returns a DataFrame.  Most are lazy; those that write, and the
drift jobs, whose statistics are kept in checkpoints, run at once.  Jobs that need a baseline use the saved holdout of a run: by default
the production run of the main claim model, resolved from the run log.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import dashboard, evaluation, outcomes, prepare, registry, sampling, sketches
from claimlens.operators.drift import DriftJob, drift_by_group, missing_shares, retrain_gate
from claimlens.session import materialize, scratch_path
from claimlens.sources import tables as T


# ----- monitoring history (dashboard) ----------------------------------------

def drift_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Mean prediction drift per timestamp, earliest 50."""
    return dashboard.drift_timeseries(T.read_drift_metrics(spark, folder))


def drifted_columns_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean drifted-column count per timestamp, earliest 50."""
    return dashboard.drifted_columns_series(T.read_drift_metrics(spark, folder))


def missing_share_series(spark: SparkSession, folder: str) -> DataFrame:
    """Summed missing-prediction share per timestamp, earliest 50."""
    return dashboard.missing_share_series(T.read_drift_metrics(spark, folder))


def drifted_columns_histogram(spark: SparkSession, folder: str, width: float = 1.0) -> DataFrame:
    """Histogram of the per-timestamp mean drifted-column count."""
    return dashboard.drifted_columns_histogram(T.read_drift_metrics(spark, folder), width)


def latest_missing_share(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-null summed missing share."""
    return dashboard.latest_missing_share(T.read_drift_metrics(spark, folder))


# ----- run log and registry ------------------------------------------------

def run_metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    return registry.run_metrics_long(T.read_model_runs(spark, folder))


def run_params_wide(spark: SparkSession, folder: str) -> DataFrame:
    return registry.run_params_wide(T.read_model_runs(spark, folder))


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return registry.model_versions(T.read_model_runs(spark, folder))


def champion_challenger(spark: SparkSession, folder: str) -> DataFrame:
    return registry.champion_challenger(T.read_model_runs(spark, folder))


def production_model(spark: SparkSession, folder: str) -> DataFrame:
    return registry.production_model(T.read_model_runs(spark, folder))


# ----- raw records and preparation ----------------------------------------

def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role and prepared position of every column that the stored records have."""
    return prepare.column_roles(spark, T.read_table(spark, folder, "policy_records").schema)


def flag_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.flag_validation_report(T.read_policy_records(spark, folder))


def quarantine_invalid_records(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    """Write the quarantine table (one row per invalid policy) and return it.

    ``out`` defaults to a fresh folder under the shared checkpoint root.
    """
    out = scratch_path(spark, "quarantine") if out is None else out
    prepare.quarantine_invalid_records(T.read_policy_records(spark, folder)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def prepare_full_features(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.prepare_features(T.read_policy_records(spark, folder))


def prepare_quick_features(spark: SparkSession, folder: str, n: int = 10000,
                           seed: int = 42) -> DataFrame:
    """Prepared policies without flags, a seeded sample of ``n``."""
    prepared = prepare.prepare_features(T.read_policy_records(spark, folder), quick=True)
    return sampling.sample_exact(prepared, n, seed)


def categorical_encode(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.categorical_codes(T.read_policy_records(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.feature_profile(T.read_policy_records(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per record date: rows, policies, accepted, quarantined, repeats."""
    return prepare.ingest_counts(T.read_policy_records(spark, folder))


# ----- sampling and splitting ---------------------------------------------

def _labelled_policies(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare.prepare_features(T.read_policy_records(spark, folder))
    return prepared.where(F.col(C.LABEL_COL).isNotNull()).select(C.ID_COL, C.LABEL_COL)


def sample_exact(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    prepared = prepare.prepare_features(T.read_policy_records(spark, folder))
    return sampling.sample_exact(prepared.select(C.ID_COL), n, seed)


def train_test_split(spark: SparkSession, folder: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    return sampling.train_test_split(_labelled_policies(spark, folder), test_share, seed).select(
        C.ID_COL, C.LABEL_COL, "split")


def stratified_kfold(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    return sampling.stratified_kfold(_labelled_policies(spark, folder), k, seed).select(
        C.ID_COL, C.LABEL_COL, "fold")


# ----- holdout evaluation ------------------------------------------------------

def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc(T.read_baseline_rows(spark, folder), ["run_id"])


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.average_precision(T.read_baseline_rows(spark, folder), ["run_id"])


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.accuracy(T.read_baseline_rows(spark, folder), ["run_id"])


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluation_report(T.read_baseline_rows(spark, folder), ["run_id"])


def metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_by_group(T.read_baseline_rows(spark, folder), ["run_id", "segment"])


def binned_roc_auc(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """ROC area per run from ``bins`` equal-width probability bins."""
    return evaluation.binned_roc_auc(T.read_baseline_rows(spark, folder), ["run_id"], bins)


# ----- drift -------------------------------------------------------------------

def production_run(spark: SparkSession, folder: str, model_name: str = C.CLASSIFIER_MODEL) -> str:
    return registry.production_run_id(T.read_model_runs(spark, folder), model_name)


def baseline_of(spark: SparkSession, folder: str, run_id: str | None = None,
                model_name: str = C.CLASSIFIER_MODEL) -> DataFrame:
    """Baseline rows of ``run_id``, or of the production run of ``model_name``."""
    run_id = run_id or production_run(spark, folder, model_name)
    return T.read_baseline_rows(spark, folder).where(F.col("run_id") == F.lit(run_id))


def drift_job(spark: SparkSession, folder: str, run_id: str | None = None) -> DriftJob:
    return DriftJob(T.read_scored_policies(spark, folder), baseline_of(spark, folder, run_id))


def drift_method(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).methods().select(
        "batch_date", "column_name", "baseline_rows", "distinct_values", "method")


def drift_jensen_shannon(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).jensen_shannon()


def drift_wasserstein(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).wasserstein()


def drift_ks(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).ks()


def drift_chi_square(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).chi_square()


def drift_z_test(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).z_test()


def column_drift_scores(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).column_scores().select(
        "batch_date", "column_name", "method", "score", "drifted")


def prediction_drift(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).prediction_drift()


def drifted_columns_count(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).drifted_columns()


def missing_value_share(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share per batch and monitored column (needs no baseline)."""
    return missing_shares(T.read_scored_policies(spark, folder))


def daily_drift_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).daily_report()


def retrain_gate_report(spark: SparkSession, folder: str, run_id: str | None = None,
                        threshold: float = 0.5, out_root: str | None = None) -> DataFrame:
    """Batches up to the first whose prediction JS distance reaches ``threshold``.

    When a batch is flagged, a retraining request row is appended to
    ``<out_root>/retrain_requests`` (default root: a fresh folder under the
    shared checkpoint root).  The returned rows are read back from
    ``<out_root>/gate``.
    """
    out_root = scratch_path(spark, "retrain-gate") if out_root is None else out_root
    gated = retrain_gate(drift_job(spark, folder, run_id).prediction_js(), threshold=threshold)
    rows = gated.select(F.col("batch_date").cast("timestamp_ntz").alias("timestamp"),
                        "js_distance", "retrain")
    path = os.path.join(out_root, "gate")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    request_retraining(spark, rows, out_root, run_id or production_run(spark, folder))
    return rows


def request_retraining(spark: SparkSession, gated: DataFrame, out_root: str,
                       baseline_run_id: str, model_name: str = C.CLASSIFIER_MODEL) -> bool:
    """Append a retraining request when a gated batch is flagged; True if one was made.

    A request for the same day and baseline run is made once.
    """
    flagged = gated.where(F.col("retrain")).select("timestamp").limit(1).collect()
    if not flagged:
        return False
    made = T.read_stored(spark, os.path.join(out_root, "retrain_requests"))
    if made is not None and not made.where(
            (F.col("batch_timestamp") == F.lit(flagged[0]["timestamp"]))
            & (F.col("baseline_run_id") == baseline_run_id)).isEmpty():
        return False
    request = spark.createDataFrame(
        [(flagged[0]["timestamp"], baseline_run_id, model_name, dt.datetime.now(dt.timezone.utc))],
        "batch_timestamp timestamp_ntz, baseline_run_id string, model_name string, "
        "requested_at timestamp")
    request.write.mode("append").parquet(os.path.join(out_root, "retrain_requests"))
    return True


def drift_by_region(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_by_group(T.read_scored_policies(spark, folder),
                          baseline_of(spark, folder, run_id), "region_code")


def unseen_categories(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return drift_job(spark, folder, run_id).unseen_categories()


# ----- outcomes of served predictions ---------------------------------------------

def served_claim_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.served_claim_outcomes(T.read_scored_policies(spark, folder),
                                          T.read_policy_records(spark, folder))


def flagged_policies(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.flagged_policies(T.read_scored_policies(spark, folder))


def claim_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.claim_calibration(T.read_baseline_rows(spark, folder))


def rejection_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.rejection_cutoffs(T.read_baseline_rows(spark, folder))


def drift_history_compaction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compact the drift history, store it at ``out`` and return what is stored.

    ``out`` defaults to a fresh folder under the shared checkpoint root; it may
    be the history itself, as that is read to the end before it is replaced.
    """
    out = scratch_path(spark, "drift-history") if out is None else out
    compact = outcomes.compact_drift_history(T.read_table(spark, folder, "drift_history"))
    materialize(compact).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ----- scored batch summaries ----------------------------------------------------

def daily_prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.prediction_summary(T.read_scored_policies(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.feature_quantiles(T.read_scored_policies(spark, folder))


def approx_distinct_policies(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_policies(T.read_scored_policies(spark, folder))


def approx_drift_wasserstein(spark: SparkSession, folder: str,
                             run_id: str | None = None) -> DataFrame:
    return sketches.sketched_wasserstein(T.read_scored_policies(spark, folder),
                                         baseline_of(spark, folder, run_id))
