"""The drift history in a relational database, read and written over JDBC.

The dashboards query the history in a database; these helpers move the same
rows between Spark and such a table.  Timestamps are stored without a time
zone (``timestamp_ntz``).  The JDBC driver of the database must be on the
Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METRICS_TABLE = "drift_metrics"
METRICS_COLUMNS = "timestamp TIMESTAMP, prediction_drift DOUBLE PRECISION, " \
                  "num_drifted_columns INTEGER, share_missing_values DOUBLE PRECISION"


def read_metrics(spark: SparkSession, url: str, table: str = METRICS_TABLE,
                 properties: dict | None = None) -> DataFrame:
    """Every stored metrics row, once per stored copy, values unchanged."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                     F.col("prediction_drift").cast("double"),
                     F.col("num_drifted_columns").cast("int"),
                     F.col("share_missing_values").cast("double"))


def write_metrics(df: DataFrame, url: str, table: str = METRICS_TABLE,
                  properties: dict | None = None, mode: str = "append") -> None:
    """Append rows (``mode='overwrite'`` drops and recreates the table)."""
    writer = (df.select("timestamp", "prediction_drift", "num_drifted_columns",
                        "share_missing_values")
              .write.format("jdbc").option("url", url).option("dbtable", table)
              .option("createTableColumnTypes", METRICS_COLUMNS).mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
