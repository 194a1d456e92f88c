"""Dashboard queries over the monitoring history (``drift_metrics``).

The history is appended to by every monitoring run, so a timestamp can hold
several rows (reruns) and exact repeats.  Each series groups by timestamp and
counts repeated rows as they are; NaN measures count as missing.  The
``limit`` of the series is the dashboard's own window of the earliest
timestamps, planned by Spark as a top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.tables import nan_to_null

SERIES_LIMIT = 50


def _clean(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "timestamp",
        nan_to_null("prediction_drift"),
        F.col("num_drifted_columns"),
        nan_to_null("share_missing_values"),
    )


def _between(df: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("timestamp") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("timestamp") <= F.lit(end))
    return df


def drift_timeseries(metrics: DataFrame, limit: int = SERIES_LIMIT,
                     start=None, end=None) -> DataFrame:
    """Mean prediction drift per timestamp, the earliest ``limit`` timestamps."""
    return (_between(_clean(metrics), start, end)
            .groupBy("timestamp")
            .agg(F.avg("prediction_drift").alias("avg_prediction_drift"))
            .orderBy("timestamp")
            .limit(limit))


def drifted_columns_per_timestamp(metrics: DataFrame) -> DataFrame:
    """Mean number of drifted columns of every timestamp (no limit)."""
    return (_clean(metrics)
            .groupBy("timestamp")
            .agg(F.avg("num_drifted_columns").alias("avg_drifted_columns")))


def drifted_columns_series(metrics: DataFrame, limit: int = SERIES_LIMIT,
                           start=None, end=None) -> DataFrame:
    """Mean number of drifted columns per timestamp, earliest ``limit``."""
    return (drifted_columns_per_timestamp(_between(metrics, start, end))
            .orderBy("timestamp")
            .limit(limit))


def missing_share_per_timestamp(metrics: DataFrame) -> DataFrame:
    """Summed share of missing predictions of every timestamp (no limit)."""
    return (_clean(metrics)
            .groupBy("timestamp")
            .agg(F.sum("share_missing_values").alias("sum_share_missing")))


def missing_share_series(metrics: DataFrame, limit: int = SERIES_LIMIT,
                         start=None, end=None) -> DataFrame:
    """Summed missing share per timestamp, earliest ``limit`` timestamps."""
    return (missing_share_per_timestamp(_between(metrics, start, end))
            .orderBy("timestamp")
            .limit(limit))


def drifted_columns_histogram(metrics: DataFrame, width: float = 1.0) -> DataFrame:
    """Histogram of the per-timestamp mean drifted-column count.

    Buckets are ``[k * width, (k + 1) * width)``; only non-empty buckets are
    returned.  The per-timestamp values come from one grouped aggregate, then
    a second (tiny) aggregate counts them per bucket.
    """
    if not width > 0:
        raise ValueError("width must be positive")
    w = F.lit(float(width))
    values = drifted_columns_per_timestamp(metrics).where(
        F.col("avg_drifted_columns").isNotNull())
    return (values
            .select((F.floor(F.col("avg_drifted_columns") / w) * w)
                    .cast("double").alias("bucket_start"))
            .groupBy("bucket_start")
            .agg(F.count(F.lit(1)).alias("timestamps")))


def latest_missing_share(metrics: DataFrame) -> DataFrame:
    """The most recent timestamp with a non-null summed missing share.

    Returns no row when every timestamp's value is null.
    """
    return (missing_share_per_timestamp(metrics)
            .where(F.col("sum_share_missing").isNotNull())
            .orderBy(F.col("timestamp").desc())
            .limit(1))


# Reference SQL (DuckDB, tables as views) for the dashboard queries.
_CLEAN_METRICS_SQL = """
SELECT "timestamp",
       CASE WHEN isnan(prediction_drift) THEN NULL ELSE prediction_drift END AS prediction_drift,
       num_drifted_columns,
       CASE WHEN isnan(share_missing_values) THEN NULL ELSE share_missing_values END
           AS share_missing_values
FROM drift_metrics
"""

DRIFT_TIMESERIES_SQL = f"""
WITH m AS ({_CLEAN_METRICS_SQL})
SELECT "timestamp", avg(prediction_drift) AS avg_prediction_drift
FROM m GROUP BY "timestamp" ORDER BY "timestamp" LIMIT 50
"""

DRIFTED_COLUMNS_SERIES_SQL = f"""
WITH m AS ({_CLEAN_METRICS_SQL})
SELECT "timestamp", avg(num_drifted_columns) AS avg_drifted_columns
FROM m GROUP BY "timestamp" ORDER BY "timestamp" LIMIT 50
"""

MISSING_SHARE_SERIES_SQL = f"""
WITH m AS ({_CLEAN_METRICS_SQL})
SELECT "timestamp", sum(share_missing_values) AS sum_share_missing
FROM m GROUP BY "timestamp" ORDER BY "timestamp" LIMIT 50
"""

DRIFTED_COLUMNS_HISTOGRAM_SQL = f"""
WITH m AS ({_CLEAN_METRICS_SQL}),
v AS (SELECT "timestamp", avg(num_drifted_columns) AS a FROM m GROUP BY "timestamp")
SELECT CAST(floor(a / 1.0) * 1.0 AS DOUBLE) AS bucket_start, count(*) AS timestamps
FROM v WHERE a IS NOT NULL GROUP BY 1
"""

LATEST_MISSING_SHARE_SQL = f"""
WITH m AS ({_CLEAN_METRICS_SQL}),
v AS (SELECT "timestamp", sum(share_missing_values) AS s FROM m GROUP BY "timestamp")
SELECT "timestamp", s AS sum_share_missing FROM v
WHERE s IS NOT NULL ORDER BY "timestamp" DESC LIMIT 1
"""
