"""Per-batch summaries of scored policies, exact and sketched.

The sketched ones (quantiles, distinct counts, quantile-based earth-mover
drift) keep a fixed-size summary per (batch, column) that Spark merges
across tasks, so their cost after the scan does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators.drift import BATCH_COL, MIN_SPREAD

QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
# percentile_approx keeps rank errors below rows / accuracy.
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01
WASSERSTEIN_LEVELS = 200


def prediction_summary(scored: DataFrame, batch_col: str = BATCH_COL,
                       run_col: str = C.RUN_ID_COL,
                       prediction_col: str = C.PREDICTION_COL) -> DataFrame:
    """Per batch and serving run: rows, predicted claims, missing and claim share."""
    pred = F.col(prediction_col)
    agg = scored.groupBy(batch_col, run_col).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(pred == 1).cast("long").alias("positives"),
        F.count_if(pred.isNull()).cast("long").alias("missing"))
    scored_rows = F.col("rows") - F.col("missing")
    return agg.withColumn(
        "positive_share",
        F.when(scored_rows > 0, F.col("positives") / scored_rows).cast("double"))


def _numeric_long(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    parts = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.select(*keys, F.expr(f"stack({len(cols)}, {parts}) AS (column_name, value)"))
    return long.withColumn(
        "value", F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")))


def feature_quantiles(scored: DataFrame, batch_col: str = BATCH_COL,
                      columns: list[str] | None = None,
                      quantiles: list[float] | None = None,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of numeric columns per batch (null when empty).

    Each value returned occurs in the data; its rank is within
    ``rows / accuracy`` of the exact rank.
    """
    columns = C.NUMERIC_COLS if columns is None else columns
    quantiles = QUANTILES if quantiles is None else quantiles
    sketch = (_numeric_long(scored, [batch_col], columns)
              .groupBy(batch_col, "column_name")
              .agg(F.percentile_approx("value", quantiles, accuracy).alias("_q")))
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    pairs = F.transform(levels, lambda q, i: F.struct(
        q.alias("quantile"), F.element_at(F.col("_q"), i + 1).alias("value")))
    return (sketch.select(batch_col, "column_name", F.explode(pairs).alias("_p"))
            .select(batch_col, "column_name", "_p.quantile", "_p.value"))


def distinct_policies(scored: DataFrame, batch_col: str = BATCH_COL,
                      key: str = C.ID_COL, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct policies per batch."""
    return scored.groupBy(batch_col).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_policies"))


def sketched_wasserstein(scored: DataFrame, baseline: DataFrame,
                         batch_col: str = BATCH_COL, columns: list[str] | None = None,
                         levels: int = WASSERSTEIN_LEVELS,
                         accuracy: int = 10 * QUANTILE_ACCURACY) -> DataFrame:
    """Earth-mover drift per batch and numeric column from quantile sketches.

    ``W1 = integral over u in (0, 1) of |Qb(u) - Qc(u)|`` is approximated by
    the mean gap of the two quantile functions at ``levels`` mid-points,
    each read from a mergeable ``percentile_approx`` sketch.  Normalised by
    the baseline's population standard deviation (at least 0.001), as the
    exact test is.
    """
    columns = C.MONITORED_NUMERIC_COLS if columns is None else columns
    probs = [(i + 0.5) / levels for i in range(levels)]
    cur = (_numeric_long(scored, [batch_col], columns)
           .groupBy(batch_col, "column_name")
           .agg(F.percentile_approx("value", probs, accuracy).alias("_qc")))
    ref = (_numeric_long(baseline, [], columns)
           .groupBy("column_name")
           .agg(F.percentile_approx("value", probs, accuracy).alias("_qb"),
                F.stddev_pop("value").alias("_std")))
    joined = cur.join(ref, "column_name", "left")
    gaps = F.zip_with("_qb", "_qc", lambda b, c: F.abs(b - c))
    distance = F.aggregate(gaps, F.lit(0.0), lambda acc, g: acc + g) / F.lit(float(levels))
    return joined.select(
        batch_col, "column_name",
        distance.alias("distance"),
        (distance / F.greatest(F.col("_std"), F.lit(MIN_SPREAD))).alias("normalised"))


# Reference SQL (DuckDB, tables as views) for the exact per-day summary.
DAILY_PREDICTION_SUMMARY_SQL = """
SELECT batch_date, model_run_id, count(*) AS rows,
       count(*) FILTER (WHERE predicted_claim_status = 1) AS positives,
       count(*) FILTER (WHERE predicted_claim_status IS NULL) AS missing,
       CASE WHEN count(*) > count(*) FILTER (WHERE predicted_claim_status IS NULL)
            THEN count(*) FILTER (WHERE predicted_claim_status = 1)
                 / (count(*) - count(*) FILTER (WHERE predicted_claim_status IS NULL)) END
           AS positive_share
FROM scored_policies GROUP BY batch_date, model_run_id
"""
