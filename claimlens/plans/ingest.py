"""Load raw policy records into the prepared table and the quarantine table.

Records are read with the declared schema.  Valid policies (all flags exactly
``Yes``/``No``) are written once each with flags as 0/1, partitioned by
record date; invalid ones go to the quarantine table with their bad columns
and raw values.  Both writes use dynamic partition overwrite, so a rerun
for some dates replaces only those dates; a covered date that has no rows any
more is overwritten with none.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators import prepare
from claimlens.session import materialize, scratch_path
from claimlens.sources import tables as T
from claimlens.sources.csv import column_types, read_policy_csv, read_text_csv, with_types


#: What Spark calls the folder of a null date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _write_by_date(df: DataFrame, path: str, dates: list[dt.date] | None) -> None:
    """Dynamic-overwrite write partitioned by record date.

    The ``rebalance`` hint groups rows of a date into few tasks (few files per
    date folder) while adaptive execution still splits a date that holds a
    large share of the rows.
    """
    (df.hint("rebalance", "record_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("record_date").parquet(path))
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).parquet(path).select("record_date").distinct()
    covered = stored.where(F.col("record_date").isin(dates)) if dates else stored
    # A date without new rows has no partition to overwrite, so its old rows are replaced here.
    fresh = df.select(F.col("record_date").alias("_fresh")).distinct()
    for row in covered.join(fresh, F.col("record_date").eqNullSafe(F.col("_fresh")), "left_anti").collect():
        folder = NO_DATE if row.record_date is None else row.record_date
        (spark.createDataFrame([], df.drop("record_date").schema)
         .write.mode("overwrite").parquet(os.path.join(path, f"record_date={folder}")))


def ingest_policy_records(spark: SparkSession, folder: str, out_root: str | None = None,
                          dates: list[dt.date] | None = None) -> DataFrame:
    """Ingest the records (of ``dates`` only, when given); returns per-date counts.

    Writes ``prepared`` and ``quarantine`` below ``out_root`` (default: a
    fresh folder under the shared checkpoint root).
    """
    out_root = scratch_path(spark, "ingest") if out_root is None else out_root
    records = T.read_policy_records(spark, folder)
    if dates:
        records = records.where(F.col("record_date").isin(list(dates)))

    prepared = prepare.prepare_features(records, extra=["record_date"])
    _write_by_date(prepared, os.path.join(out_root, "prepared"), dates)

    quarantined = (prepare.invalid_flag_arrays(records.select(C.ID_COL, "record_date",
                                                              *C.FLAG_COLS))
                   .select(C.ID_COL, "invalid_columns", "raw_values", "record_date")
                   .dropDuplicates([C.ID_COL]))
    _write_by_date(quarantined, os.path.join(out_root, "quarantine"), dates)

    return prepare.ingest_counts(records)


def prepare_csv_export(spark: SparkSession, export: str, quarantine: str | None = None) -> DataFrame:
    """Prepare the policies of a folder of CSV files for training and scoring.

    Records whose number or date fields hold other text are written to
    ``quarantine`` (default: a fresh folder under the shared checkpoint root)
    and left out, as are those with invalid flags.
    """
    quarantine = scratch_path(spark, "quarantine") if quarantine is None else quarantine
    records = read_policy_csv(spark, export)
    records.where(F.size("unreadable") > 0).write.mode("overwrite").parquet(quarantine)
    return prepare.prepare_features(records.where(F.size("unreadable") == 0).drop("unreadable"))


def load_untyped_export(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the CSV files in ``path`` as a typed table to ``out`` and return a row per column.

    Types come from the values alone, so columns that nobody has declared are taken along.
    ``out`` defaults to a fresh folder under the shared checkpoint root.
    """
    text = read_text_csv(spark, path)
    types = materialize(column_types(text))
    with_types(text, types).write.mode("overwrite").parquet(scratch_path(spark, "export-table") if out is None else out)
    return types
