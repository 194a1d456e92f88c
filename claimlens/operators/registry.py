"""Model registry decisions as queries over the append-only run log.

The run log (``model_runs``) has one row per training run with its tags,
parameters (text) and metrics.  Versions, promotion and the production model
are derived from it, never stored, so a rerun of a query always agrees with the
log.  The log is tiny (one row per training run) and does not grow with the
data, so its windows are partitioned by model name only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens import columns as C

PROMOTION_METRIC = "test_aucpr"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (runs logged twice are identical copies)."""
    return runs.dropDuplicates(["run_id"])


def registered_runs(runs: DataFrame) -> DataFrame:
    """Runs that finished and stored a model."""
    return distinct_runs(runs).where(
        (F.col("status") == "FINISHED") & F.col("model_path").isNotNull())


def _metric(name: str):
    v = F.col("metrics").getItem(name)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def run_metrics_long(runs: DataFrame) -> DataFrame:
    """One row per run and logged metric; NaN values become null."""
    exploded = distinct_runs(runs).select(
        "run_id", "model_name", F.explode("metrics").alias("metric", "value"))
    return exploded.select(
        "run_id", "model_name", "metric",
        F.when(F.isnan("value"), F.lit(None).cast("double"))
         .otherwise(F.col("value")).alias("value"))


def run_params_wide(runs: DataFrame) -> DataFrame:
    """Typed tuning parameters of every run (text in the log, typed here).

    A parameter missing from the map, a null map or text that is not a number
    gives null.
    """

    def num(key: str, typ: str):
        return F.expr(f"try_cast(params['{key}'] AS {typ})").alias(key)

    return distinct_runs(runs).select(
        "run_id", "model_name", "status",
        num("n_estimators", "int"),
        num("learning_rate", "double"),
        num("subsample", "double"),
        num("max_depth", "int"),
        num("colsample_bytree", "double"),
        num("min_child_weight", "int"),
    )


def model_versions(runs: DataFrame) -> DataFrame:
    """Version numbers 1..k per model name in registration order."""
    w = Window.partitionBy("model_name").orderBy("created_at", "run_id")
    return registered_runs(runs).select(
        "run_id", "model_name", "created_at",
        F.row_number().over(w).cast("int").alias("version"))


def champion_challenger(runs: DataFrame, metric: str = PROMOTION_METRIC) -> DataFrame:
    """Replay promotion over the versions of each model name.

    Version 1 is promoted.  A later version is promoted only when its metric is
    not null and strictly greater than every earlier non-null value (a tie keeps
    the incumbent).  The last promoted version is ``Production``; every other
    version is ``Archived``.
    """
    versions = model_versions(runs).join(
        registered_runs(runs).select("run_id", _metric(metric).alias(metric)),
        "run_id")
    order = Window.partitionBy("model_name").orderBy("version")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max(metric).over(earlier)
    promoted = (F.col("version") == 1) | (
        F.col(metric).isNotNull() & (best_before.isNull() | (F.col(metric) > best_before)))
    flagged = versions.withColumn("promoted", promoted)
    last_promoted = F.max(F.when(F.col("promoted"), F.col("version"))).over(
        Window.partitionBy("model_name"))
    return flagged.select(
        "run_id", "model_name", "version", metric, "promoted",
        F.when(F.col("version") == last_promoted, F.lit("Production"))
         .otherwise(F.lit("Archived")).alias("stage"))


def production_model(runs: DataFrame) -> DataFrame:
    """The production run, version and model location of each model name."""
    stages = champion_challenger(runs).where(F.col("stage") == "Production")
    return stages.join(registered_runs(runs).select("run_id", "model_path"), "run_id").select(
        "model_name", "run_id", "version", "model_path")


def production_run_id(runs: DataFrame, model_name: str = C.CLASSIFIER_MODEL) -> str:
    """Run id of the production version of ``model_name`` (one small lookup).

    Raises a clear error when the model name has no production version, so a
    scoring or monitoring job fails before it writes anything.
    """
    rows = (production_model(runs).where(F.col("model_name") == model_name)
            .select("run_id").limit(2).collect())
    if not rows:
        raise LookupError(f"model '{model_name}' has no production version")
    return rows[0]["run_id"]


# Reference SQL (DuckDB, tables as views) for the registry queries.
_RUNS_SQL = "SELECT DISTINCT ON (run_id) * FROM model_runs"
_REGISTERED_SQL = f"""
SELECT * FROM ({_RUNS_SQL}) WHERE status = 'FINISHED' AND model_path IS NOT NULL
"""

RUN_METRICS_LONG_SQL = f"""
WITH r AS ({_RUNS_SQL}),
e AS (SELECT run_id, model_name, unnest(map_keys(metrics)) AS metric,
             unnest(map_values(metrics)) AS v FROM r)
SELECT run_id, model_name, metric, CASE WHEN isnan(v) THEN NULL ELSE v END AS value FROM e
"""

RUN_PARAMS_WIDE_SQL = f"""
SELECT run_id, model_name, status,
       TRY_CAST(params['n_estimators'] AS INTEGER) AS n_estimators,
       TRY_CAST(params['learning_rate'] AS DOUBLE) AS learning_rate,
       TRY_CAST(params['subsample'] AS DOUBLE) AS subsample,
       TRY_CAST(params['max_depth'] AS INTEGER) AS max_depth,
       TRY_CAST(params['colsample_bytree'] AS DOUBLE) AS colsample_bytree,
       TRY_CAST(params['min_child_weight'] AS INTEGER) AS min_child_weight
FROM ({_RUNS_SQL})
"""

MODEL_VERSIONS_SQL = f"""
SELECT run_id, model_name, created_at,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS INTEGER)
           AS version
FROM ({_REGISTERED_SQL})
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH v AS (
  SELECT run_id, model_name,
         CAST(row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS INTEGER)
             AS version,
         CASE WHEN isnan(metrics['test_aucpr']) THEN NULL ELSE metrics['test_aucpr'] END
             AS test_aucpr
  FROM ({_REGISTERED_SQL})),
b AS (
  SELECT *, max(test_aucpr) OVER (PARTITION BY model_name ORDER BY version
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM v),
p AS (
  SELECT run_id, model_name, version, test_aucpr,
         (version = 1 OR (test_aucpr IS NOT NULL
                          AND (best_before IS NULL OR test_aucpr > best_before))) AS promoted
  FROM b)
SELECT run_id, model_name, version, test_aucpr, promoted,
       CASE WHEN version = max(CASE WHEN promoted THEN version END)
                           OVER (PARTITION BY model_name)
            THEN 'Production' ELSE 'Archived' END AS stage
FROM p
"""

PRODUCTION_MODEL_SQL = f"""
WITH c AS ({CHAMPION_CHALLENGER_SQL})
SELECT c.model_name, c.run_id, c.version, r.model_path
FROM c JOIN ({_REGISTERED_SQL}) r USING (run_id)
WHERE c.stage = 'Production'
"""


def production_run_sql(model_name: str = C.CLASSIFIER_MODEL) -> str:
    """SQL yielding the production run id of ``model_name`` (one row or none)."""
    return (f"SELECT run_id FROM ({PRODUCTION_MODEL_SQL}) "
            f"WHERE model_name = '{model_name}'")
