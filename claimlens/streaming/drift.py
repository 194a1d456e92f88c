"""Streaming drift monitoring: the daily drift report kept current as rows arrive.

The state is a table of value counts by day and epoch.  Each micro-batch adds the
counts of its own rows under its (day, epoch id) partitions (dynamic partition
overwrite, so a replayed epoch replaces its counts instead of adding them again).
For the days that it touched, late ones included, the counts of all epochs are
added up and compared with those of the baseline, which are taken once when the
monitor starts.  No row is read twice.  The report rows of these days replace the old
ones (again a dynamic partition overwrite, by day).  Counts add up in any order, so the
final report equals the batch report over the whole table whatever the arrival
order, micro-batch sizes or restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens import columns as C
from claimlens.operators.drift import BATCH_COL, CountedDriftJob, value_counts
from claimlens.session import materialize


class DriftReportUpdater:
    """``foreachBatch`` handler that adds value counts and reports the touched days anew."""

    def __init__(self, baseline: DataFrame, state_root: str, batch_col: str = BATCH_COL):
        self.baseline_rows = baseline.count()
        self.baseline = materialize(value_counts(baseline, []))
        self.batch_col = batch_col
        self.counts = os.path.join(state_root, "counts")
        self.report = os.path.join(state_root, "report")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        counts = value_counts(batch, [self.batch_col])
        (counts.withColumn("_epoch", F.lit(int(epoch_id)).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.batch_col, "_epoch").parquet(self.counts))
        every = batch.sparkSession.read.schema(counts.schema.add("_epoch", "long")).parquet(self.counts)
        # The days of this epoch are folder names, so finding them reads no rows of the batch.
        touched = [r[0] for r in every.where(F.col("_epoch") == int(epoch_id)).select(self.batch_col).distinct().collect()]
        if not touched:
            return
        job = CountedDriftJob(every.where(F.col(self.batch_col).isin(touched)).drop("_epoch"),
                              self.baseline, self.baseline_rows, self.batch_col)
        report = job.daily_report().withColumn(self.batch_col, F.col("timestamp").cast("date"))
        (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.batch_col).parquet(self.report))
        job.release()


def start_drift_monitor(spark: SparkSession, source: str, baseline: DataFrame,
                        state_root: str, checkpoint: str, schema=None,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the monitor over a folder of arriving scored-row files."""
    reader = (spark.readStream.schema(schema or C.scored_policies_schema())
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream
              .foreachBatch(DriftReportUpdater(baseline, state_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_report(spark: SparkSession, state_root: str) -> DataFrame:
    """The current daily report (one row per day seen so far)."""
    schema = ("timestamp timestamp_ntz, prediction_drift double, num_drifted_columns int, "
              f"share_missing_values double, {BATCH_COL} date")
    return spark.read.schema(schema).parquet(os.path.join(state_root, "report")).select(
        "timestamp", "prediction_drift", "num_drifted_columns", "share_missing_values")
