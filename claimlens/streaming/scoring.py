"""Streaming scoring of policy records as they arrive.

Records are read from a folder of arriving Parquet files with the declared
schema.  Valid records are scored with a fitted model inside the stream;
records with an invalid flag go to a quarantine.  Both go to file sinks, which
commit each micro-batch once through their metadata logs, while the checkpoints
record the source offsets.  So a stop and restart at any point resumes without
gaps or repeats.

No row is ever too late, whatever the order in which files land.  A policy may
arrive again in a later file; its copies are identical and so are their scores,
and :func:`read_scored` returns one row for each policy.  The stream itself keeps
no state that would grow with the policies seen.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens import columns as C
from claimlens.operators import model as M
from claimlens.operators import prepare


def read_record_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(C.policy_records_schema())
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def scored_stream(records: DataFrame, model: PipelineModel, run_id: str) -> DataFrame:
    """Valid records scored by ``model``."""
    valid = records.where(prepare.all_flags_valid())
    prepared = valid.select(*prepare.prepared_columns(extra=["record_date"]))
    return (M.predict(model, prepared, [C.ID_COL, "record_date"])
            .withColumn(C.RUN_ID_COL, F.lit(run_id))
            .select(C.ID_COL, C.RUN_ID_COL, C.PROBABILITY_COL, C.PREDICTION_COL, "record_date"))


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """What the stream has scored so far, one row per policy."""
    return spark.read.parquet(out).dropDuplicates([C.ID_COL])


def quarantine_stream(records: DataFrame) -> DataFrame:
    """Records with an invalid flag, with their bad columns and raw values."""
    return (prepare.invalid_flag_arrays(records.select(C.ID_COL, "record_date", "received_at",
                                                       *C.FLAG_COLS))
            .select(C.ID_COL, "record_date", "received_at", "invalid_columns", "raw_values"))


def start_scoring(spark: SparkSession, source: str, model: PipelineModel, run_id: str,
                  out: str, quarantine_out: str, checkpoint: str,
                  available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the scoring and quarantine streams; returns both queries.

    ``checkpoint`` is a folder in shared storage; each query keeps its own
    offsets and sink log below it.
    """
    records = read_record_stream(spark, source, max_files_per_trigger)

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", os.path.join(checkpoint, name)))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(path)

    return [sink(scored_stream(records, model, run_id), out, "scored"),
            sink(quarantine_stream(records), quarantine_out, "quarantine")]


def run_scoring_until_caught_up(spark: SparkSession, source: str, model: PipelineModel,
                                run_id: str, out: str, quarantine_out: str,
                                checkpoint: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Process everything that has arrived, then stop (``availableNow``)."""
    for query in start_scoring(spark, source, model, run_id, out, quarantine_out, checkpoint,
                               True, max_files_per_trigger):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
