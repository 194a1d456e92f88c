"""Feature preparation of raw policy records.

Raw records carry the 17 flags as text.  A record can be prepared only when
every flag is exactly ``Yes`` or ``No`` (case and white space matter, null is
invalid); other records are quarantined with the offending columns.  Prepared
rows hold one row per policy with flags as smallint 0/1 and columns in the
fixed order numeric, flags, categorical, label.

All of it is column expressions plus one window per ``policy_id`` that keeps the
first row (a policy delivered twice is an identical copy), so the plan is a pruned
Parquet scan, a projection, and a shuffle with one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import columns as C


def flag_is_valid(col: str):
    """True when the raw flag is exactly ``Yes`` or ``No`` (null is invalid)."""
    return F.coalesce(F.col(col).isin(C.FLAG_YES, C.FLAG_NO), F.lit(False))


def all_flags_valid(flags: list[str] | None = None):
    flags = C.FLAG_COLS if flags is None else flags
    cond = F.lit(True)
    for c in flags:
        cond = cond & flag_is_valid(c)
    return cond


def flag_code(col: str):
    """``Yes`` -> 1 and ``No`` -> 0 as smallint; anything else is null."""
    return (F.when(F.col(col) == C.FLAG_YES, F.lit(1))
            .when(F.col(col) == C.FLAG_NO, F.lit(0))
            .cast(T.ShortType()).alias(col))


def strict_flag_code(col: str):
    """As :func:`flag_code` but fails the job on any other value."""
    c = F.col(col)
    return (F.when(c == C.FLAG_YES, F.lit(1))
            .when(c == C.FLAG_NO, F.lit(0))
            .otherwise(F.raise_error(F.concat(
                F.lit(f"invalid flag in {col}: "), F.coalesce(c, F.lit("NULL")))))
            .cast(T.ShortType()).alias(col))


def column_roles(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Role and prepared position of every raw column, from the schema alone.

    ``id`` for the policy id, ``label`` for the claim status, ``other`` for the
    record and arrival times, ``flag`` for ``is_*`` names, ``categorical`` for
    other text and ``numeric`` for other numbers.  Positions follow the
    prepared layout: numeric, flags, categorical, label.
    """
    roles = []
    for field in schema.fields:
        name = field.name
        if name == C.ID_COL:
            role = "id"
        elif name == C.LABEL_COL:
            role = "label"
        elif name.startswith("is_"):
            role = "flag"
        elif isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            role = "other"
        elif isinstance(field.dataType, T.StringType):
            role = "categorical"
        elif isinstance(field.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "other"
        roles.append((name, role))
    order = {"numeric": 0, "flag": 1, "categorical": 2, "label": 3}
    placed = sorted(
        ((order[r], i, n) for i, (n, r) in enumerate(roles) if r in order))
    position = {n: p + 1 for p, (_, _, n) in enumerate(placed)}
    rows = [(n, r, position.get(n), r in ("numeric", "flag", "categorical"))
            for n, r in roles]
    out_schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("monitored", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, out_schema)


def _flag_pairs():
    """``stack`` arguments unpivoting the flags into (column_name, raw_value)."""
    parts = ", ".join(f"'{c}', `{c}`" for c in C.FLAG_COLS)
    return F.expr(f"stack({len(C.FLAG_COLS)}, {parts}) AS (column_name, raw_value)")


def flag_validation_report(records: DataFrame) -> DataFrame:
    """Row counts of every flag value other than exactly ``Yes``/``No``.

    Rows whose flags are all valid are dropped before the unpivot, so only the
    invalid few are expanded and shuffled.
    """
    bad_rows = records.select(*C.FLAG_COLS).where(~all_flags_valid())
    return (bad_rows.select(_flag_pairs())
            .where(~F.coalesce(F.col("raw_value").isin(C.FLAG_YES, C.FLAG_NO), F.lit(False)))
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("rows")))


def invalid_flag_arrays(records: DataFrame) -> DataFrame:
    """Invalid records with their bad flag columns (sorted) and raw values."""
    names = sorted(C.FLAG_COLS)
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value"))
                      for n in names])
    bad = F.filter(pairs, lambda p: ~F.coalesce(
        p["value"].isin(C.FLAG_YES, C.FLAG_NO), F.lit(False)))
    return (records.where(~all_flags_valid())
            .withColumn("_bad", bad)
            .withColumn("invalid_columns", F.transform("_bad", lambda p: p["name"]))
            .withColumn("raw_values", F.transform("_bad", lambda p: p["value"]))
            .drop("_bad"))


def quarantine_invalid_records(records: DataFrame) -> DataFrame:
    """One row per policy whose record has an invalid flag."""
    return (invalid_flag_arrays(records.select(C.ID_COL, *C.FLAG_COLS))
            .select(C.ID_COL, "invalid_columns", "raw_values")
            .dropDuplicates([C.ID_COL]))


def prepared_columns(keep_id: bool = True, quick: bool = False,
                     extra: list[str] | None = None) -> list:
    cols = [F.col(C.ID_COL)] if keep_id else []
    cols += [F.col(c) for c in C.NUMERIC_COLS]
    if not quick:
        cols += [flag_code(c) for c in C.FLAG_COLS]
    cols += [F.col(c) for c in C.CATEGORICAL_COLS]
    cols.append(F.col(C.LABEL_COL))
    cols += [F.col(c) for c in (extra or [])]
    return cols


def prepare_features(records: DataFrame, quick: bool = False,
                     extra: list[str] | None = None) -> DataFrame:
    """Valid records, one row per policy, flags as 0/1, in the fixed order.

    ``quick`` drops the flag features after validation.  ``extra`` keeps
    additional raw columns (for example ``record_date``) after the label.
    """
    valid = records.where(all_flags_valid())
    # An aggregate would sort these wide rows twice, before and after they are shuffled.
    copies = Window.partitionBy(C.ID_COL).orderBy(C.ID_COL)
    return (valid.select(*prepared_columns(quick=quick, extra=extra))
            .withColumn("_earlier", F.lag(F.lit(1)).over(copies))
            .where(F.col("_earlier").isNull()).drop("_earlier"))


def categorical_codes(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Dictionary codes of each categorical column, 0..k-1 in byte order.

    Distinct (column, value) pairs come from one partially aggregated
    shuffle.  Codes are ranks of the value among the column's distinct
    values; Spark compares strings by their UTF-8 bytes.  The dictionary is
    small per column (bounded by the categories, not the rows), so ranking it
    per column is cheap.
    """
    columns = C.CATEGORICAL_COLS if columns is None else columns
    parts = ", ".join(f"'{c}', `{c}`" for c in columns)
    pairs = records.select(
        F.expr(f"stack({len(columns)}, {parts}) AS (column_name, value)"))
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return distinct.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def feature_profile(records: DataFrame, numeric_like: list[str] | None = None,
                    distinct_error: float | None = None) -> DataFrame:
    """Filled, missing and distinct counts of every column, range and mean of numbers.

    Counts, ranges and means come from one plain aggregate (partial, one row
    per task shuffled).  Exact distinct counts come from a narrow unpivot to
    (column, number, text) rows collapsed by a partially aggregated
    ``groupBy``: numbers stay numbers (so -0.0 and 0.0 or two NaN are one
    value, as in a distinct count), other values are compared as text.  Pass
    ``distinct_error`` to use HyperLogLog++ estimates in the plain aggregate
    instead, with no unpivot at all.
    """
    numeric_like = (C.NUMERIC_COLS + [C.LABEL_COL]) if numeric_like is None else numeric_like
    columns = records.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        col = F.col(c)
        aggs.append(F.count(col).alias(f"{c}__nn"))
        if distinct_error is not None:
            aggs.append(F.approx_count_distinct(col, distinct_error).alias(f"{c}__d"))
        if c in numeric_like:
            aggs.append(F.min(col).cast("double").alias(f"{c}__min"))
            aggs.append(F.max(col).cast("double").alias(f"{c}__max"))
            aggs.append(F.avg(col).cast("double").alias(f"{c}__avg"))
    wide = records.agg(*aggs)
    none = F.lit(None).cast("double")
    structs = []
    for c in columns:
        has = c in numeric_like
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nn").cast("long").alias("non_null"),
            (F.col("__rows") - F.col(f"{c}__nn")).cast("long").alias("null_count"),
            (F.col(f"{c}__d").cast("long") if distinct_error is not None
             else F.lit(None).cast("long")).alias("distinct_count"),
            (F.col(f"{c}__min") if has else none).alias("min_value"),
            (F.col(f"{c}__max") if has else none).alias("max_value"),
            (F.col(f"{c}__avg") if has else none).alias("mean_value"),
        ))
    profile = wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    if distinct_error is not None:
        return profile
    numeric_types = (T.NumericType,)
    kinds = {f.name: isinstance(f.dataType, numeric_types) for f in records.schema.fields}
    parts = ", ".join(
        f"'{c}', CAST(`{c}` AS DOUBLE), CAST(NULL AS STRING)" if kinds[c]
        else f"'{c}', CAST(NULL AS DOUBLE), CAST(`{c}` AS STRING)" for c in columns)
    long = records.select(F.expr(
        f"stack({len(columns)}, {parts}) AS (column_name, num_value, text_value)"))
    distinct = (long.where(F.col("num_value").isNotNull() | F.col("text_value").isNotNull())
                .distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("_d")))
    return (profile.join(distinct, "column_name", "left")
            .select("column_name", "non_null", "null_count",
                    F.coalesce("_d", F.lit(0)).cast("long").alias("distinct_count"),
                    "min_value", "max_value", "mean_value"))


def ingest_counts(records: DataFrame) -> DataFrame:
    """Per record date: rows, policies, accepted, quarantined and repeats.

    Rows with the same policy id are identical copies, so one policy has one
    record date and one validity; a distinct (date, policy, validity) set is
    enough.  Two aggregates, both with map-side combining.
    """
    per_policy = (records
                  .select("record_date", C.ID_COL, all_flags_valid().alias("_valid"))
                  .groupBy("record_date", C.ID_COL, "_valid")
                  .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_policy.groupBy("record_date")
            .agg(F.sum("_copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("policies"),
                 F.count_if(F.col("_valid")).cast("long").alias("accepted"),
                 F.count_if(~F.col("_valid")).cast("long").alias("quarantined"))
            .withColumn("repeated", F.col("rows") - F.col("policies"))
            .select("record_date", "rows", "policies", "accepted", "quarantined", "repeated"))


# Reference SQL (DuckDB, tables as views) for the preparation queries.
VALID_FLAGS_SQL = " AND ".join(
    f"coalesce({c} IN ('{C.FLAG_YES}', '{C.FLAG_NO}'), false)" for c in C.FLAG_COLS)

_FLAG_CODES_SQL = ", ".join(
    f"CAST(CASE WHEN {c} = '{C.FLAG_YES}' THEN 1 WHEN {c} = '{C.FLAG_NO}' THEN 0 END AS SMALLINT)"
    f" AS {c}" for c in C.FLAG_COLS)

PREPARE_FULL_FEATURES_SQL = f"""
SELECT DISTINCT ON (policy_id) policy_id, {", ".join(C.NUMERIC_COLS)}, {_FLAG_CODES_SQL},
       {", ".join(C.CATEGORICAL_COLS)}, claim_status
FROM policy_records WHERE {VALID_FLAGS_SQL}
"""

FLAG_VALIDATION_REPORT_SQL = f"""
WITH u AS (
  UNPIVOT (SELECT {", ".join(C.FLAG_COLS)} FROM policy_records)
  ON {", ".join(C.FLAG_COLS)} INTO NAME column_name VALUE raw_value)
, n AS (
  SELECT column_name, raw_value FROM u
  UNION ALL
  SELECT column_name, NULL FROM (
    UNPIVOT (SELECT {", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}" for c in C.FLAG_COLS)}
             FROM policy_records)
    ON {", ".join(C.FLAG_COLS)} INTO NAME column_name VALUE is_null)
  WHERE is_null = 1)
SELECT column_name, raw_value, count(*) AS rows FROM n
WHERE raw_value IS NULL OR raw_value NOT IN ('{C.FLAG_YES}', '{C.FLAG_NO}')
GROUP BY column_name, raw_value
"""

QUARANTINE_INVALID_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (policy_id) * FROM policy_records WHERE NOT ({VALID_FLAGS_SQL})),
u AS (
  SELECT policy_id, column_name,
         CASE {" ".join(f"WHEN column_name = '{c}' THEN {c}" for c in C.FLAG_COLS)} END
             AS raw_value
  FROM d, (SELECT unnest([{", ".join(f"'{c}'" for c in C.FLAG_COLS)}]) AS column_name))
SELECT policy_id, list(column_name ORDER BY column_name) AS invalid_columns,
       list(raw_value ORDER BY column_name) AS raw_values
FROM u WHERE raw_value IS NULL OR raw_value NOT IN ('{C.FLAG_YES}', '{C.FLAG_NO}')
GROUP BY policy_id
"""

CATEGORICAL_ENCODE_SQL = f"""
WITH u AS (
  UNPIVOT (SELECT {", ".join(C.CATEGORICAL_COLS)} FROM policy_records)
  ON {", ".join(C.CATEGORICAL_COLS)} INTO NAME column_name VALUE value),
d AS (SELECT DISTINCT column_name, value FROM u WHERE value IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM d
"""

_PROFILED_NUMBERS = C.NUMERIC_COLS + [C.LABEL_COL]
_PROFILE_COLUMNS = ([C.ID_COL, "record_date", "received_at"] + C.NUMERIC_COLS + C.FLAG_COLS
                    + C.CATEGORICAL_COLS + [C.LABEL_COL])

FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count, "
    + (f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
       f"CAST(avg({c}) AS DOUBLE) AS mean_value"
       if c in _PROFILED_NUMBERS else
       "CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, "
       "CAST(NULL AS DOUBLE) AS mean_value")
    + " FROM policy_records"
    for c in _PROFILE_COLUMNS)

INGEST_COUNTS_SQL = f"""
WITH p AS (
  SELECT record_date, policy_id, bool_and({VALID_FLAGS_SQL}) AS valid, count(*) AS copies
  FROM policy_records GROUP BY record_date, policy_id)
SELECT record_date, sum(copies) AS rows, count(*) AS policies,
       count(*) FILTER (WHERE valid) AS accepted, count(*) FILTER (WHERE NOT valid) AS quarantined,
       sum(copies) - count(*) AS repeated
FROM p GROUP BY record_date
"""
