"""Readers for the claim-risk tables stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import columns as C


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy Parquet scan of ``<folder>/<name>.parquet``.

    Projection and filters applied later reach the scan (column pruning and
    predicate pushdown), so callers select only what they use.
    """
    return spark.read.parquet(table_path(folder, name))


def read_policy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policy records with the declared schema (no inference)."""
    return spark.read.schema(C.policy_records_schema()).parquet(
        table_path(folder, "policy_records"))


def read_scored_policies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_policies")


def read_baseline_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "baseline_rows")


def read_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def read_drift_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drift_metrics")


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """What a job has written to ``path``, or None if nothing is there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_saved_baselines(spark: SparkSession, path: str) -> DataFrame:
    """Baseline rows that training runs saved, one folder per run.

    The declared schema keeps run ids text, also those that look like numbers.
    """
    return spark.read.schema(C.baseline_rows_schema()).parquet(path)


def nan_to_null(col: str):
    """A double column with NaN turned into NULL (missing either way)."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(col)
