"""Streaming per-day prediction counts per serving run.

A stateful streaming aggregate keeps, per (batch date, serving run), the
rows, predicted claims and missing predictions; state is one small row per
key (days x runs), so late rows for any past day simply update it.  In
update mode each micro-batch emits only the changed keys, and the sink
replaces exactly those keys (dynamic overwrite of the (day, run) partitions),
so a replayed micro-batch rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens import columns as C
from claimlens.operators.drift import BATCH_COL


def prediction_counts(scored: DataFrame, batch_col: str = BATCH_COL) -> DataFrame:
    pred = F.col(C.PREDICTION_COL)
    return scored.groupBy(batch_col, C.RUN_ID_COL).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(pred == 1).cast("long").alias("positives"),
        F.count_if(pred.isNull()).cast("long").alias("missing"))


class CountUpserter:
    """``foreachBatch`` handler writing changed keys over their old values."""

    def __init__(self, out: str, batch_col: str = BATCH_COL):
        self.out = out
        self.batch_col = batch_col

    def __call__(self, changed: DataFrame, epoch_id: int) -> None:
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.batch_col, C.RUN_ID_COL).parquet(self.out))


def start_prediction_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                            schema=None, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = (spark.readStream.schema(schema or C.scored_policies_schema())
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    counts = prediction_counts(reader.parquet(source))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(CountUpserter(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts with the predicted claim share."""
    schema = (f"rows bigint, positives bigint, missing bigint, {BATCH_COL} date, "
              f"{C.RUN_ID_COL} string")
    df = spark.read.schema(schema).parquet(out)
    scored_rows = F.col("rows") - F.col("missing")
    return df.select(
        F.col(BATCH_COL).cast("date").alias(BATCH_COL), C.RUN_ID_COL, "rows", "positives",
        "missing",
        F.when(scored_rows > 0, F.col("positives") / scored_rows).cast("double")
        .alias("positive_share"))
