"""Headered CSV exports of policy records and scored batches.

Exports arrive as a folder of CSV files with a header.  Text may hold commas,
quotes and line breaks, so a file is read by one task; a large export comes as
many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import columns as C

# Fields that stand for a missing value, exactly as written here.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


#: Numbers as exports write them; white space around them does not count.
_WHOLE = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"
_SPACE = " \t\n\r\f\x0b"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a folder of CSV files as text; an empty field is null."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("encoding", "UTF-8").csv(path))


def _filled(column: str) -> Column:
    return F.when(~F.col(column).isin(MISSING_TOKENS), F.col(column))


def column_types(text: DataFrame) -> DataFrame:
    """The type of each column of ``text``, found from all its values in one pass.

    Whole numbers within 64 bits make a ``bigint``, other numbers and infinities a
    ``double``, and a single other value a ``string``.  A column with nothing but missing
    values is a ``double``.  Returns column_name, position, data_type, filled and missing.
    """
    named = text.toDF(*[f"_{i}" for i in range(len(text.columns))])
    found = []
    for i, name in enumerate(text.columns):
        value = _filled(f"_{i}")
        whole = value.rlike(_WHOLE) & F.btrim(value, F.lit(_SPACE)).try_cast("bigint").isNotNull()
        found.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.count(value).alias("filled"), F.count_if(value.isNull()).alias("missing"),
            F.count_if(whole).alias("whole"), F.count_if(value.rlike(_NUMBER)).alias("numbers")))
    kind = (F.when((F.col("filled") > 0) & (F.col("whole") == F.col("filled")), F.lit("bigint"))
            .when(F.col("numbers") == F.col("filled"), F.lit("double")).otherwise(F.lit("string")))
    return named.agg(F.array(*found).alias("_found")).select(F.inline("_found")).select(
        "column_name", "position", kind.alias("data_type"), "filled", "missing")


def with_types(text: DataFrame, types: DataFrame) -> DataFrame:
    """The fields of ``text`` in the types that :func:`column_types` has found; missing ones are null."""
    kinds = {r.position: r.data_type for r in types.collect()}  # a row per column
    named = text.toDF(*[f"_{i}" for i in range(len(text.columns))])

    def typed(i: int) -> Column:
        value = _filled(f"_{i}")
        return value if kinds[i + 1] == "string" else F.btrim(value, F.lit(_SPACE)).cast(kinds[i + 1])

    return named.select(*[typed(i).alias(name) for i, name in enumerate(text.columns)])


def read_policy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Policy records from CSV files, with the declared types.

    Text comes back unchanged.  The extra column ``unreadable`` names the number
    and date columns whose text is no value of their type; these are null.
    """
    text = read_text_csv(spark, path)
    values, unreadable = [], []
    for field in C.policy_records_schema():
        given = _filled(field.name)
        value = given.try_cast(field.dataType)
        values.append(value.alias(field.name))
        if field.dataType.typeName() != "string":
            unreadable.append(F.when(given.isNotNull() & value.isNull(), F.lit(field.name)))
    return text.select(*values, F.array_compact(F.array(*unreadable)).alias("unreadable"))


def write_scored_csv(df: DataFrame, path: str) -> None:
    """Scored rows as CSV with a header; replaces the folder."""
    df.write.mode("overwrite").option("header", True).csv(path)
