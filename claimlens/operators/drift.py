"""Data drift of scored batches against a training baseline.

Every monitored column of every batch is compared with the same column of a
baseline (the holdout saved by a training run).  Which test applies depends
on the baseline size, the column type and the number of distinct values:

=================  ==========================================  ============
baseline rows      column                                      test
=================  ==========================================  ============
more than 1,000    numeric with more than 5 distinct values    Wasserstein
more than 1,000    any other                                   Jensen-Shannon
at most 1,000      numeric with more than 5 distinct values    Kolmogorov-Smirnov
at most 1,000      at most 2 distinct values                   z-test
at most 1,000      any other                                   chi-square
=================  ==========================================  ============

Flags and the predicted class count as numeric; text is compared exactly.
Nulls and NaN are dropped on both sides before any statistic.

Plan shape.  Each side is unpivoted into long ``(column_name, value)`` rows
and collapsed to value counts with a partially aggregated shuffle (the
counts are persisted for the job).  The test of each column is chosen first,
from numbers of values, and only its own statistic is then computed: no
distance for flags, no chi-square for continuous columns.  The statistics
come from :mod:`claimlens.operators.distribution`, which never copies the
baseline per batch: discrete tests left-join batch counts to baseline counts,
and the Kolmogorov-Smirnov and Wasserstein distances use as-of lookups of the
baseline's distribution function over one merge of baseline rows and batch
points per column, with running sums over ranges of equal size so that a hot
(batch, column) never lands in one task.  The resulting per (batch, column)
tables are small at any data size; they are checkpointed once and every
report reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens import columns as C
from claimlens.operators.distribution import distance_stats, matched_stats
from claimlens.operators.registry import production_run_sql
from claimlens.session import materialize

BATCH_COL = "batch_date"
LARGE_BASELINE_ROWS = 1000
FEW_DISTINCT = 5
BINARY_DISTINCT = 2
DISTANCE_THRESHOLD = 0.1
P_VALUE_THRESHOLD = 0.05
MIN_SPREAD = 0.001
RETRAIN_THRESHOLD = 0.5

METHOD_WASSERSTEIN = "wasserstein"
METHOD_JS = "jensenshannon"
METHOD_KS = "ks"
METHOD_CHI2 = "chisquare"
METHOD_Z = "z"


def _stack(cols: list[str], typ: str) -> F.Column:
    parts = ", ".join(f"'{c}', CAST(`{c}` AS {typ})" for c in cols)
    return F.expr(f"stack({len(cols)}, {parts}) AS (column_name, value)")


def _long(df: DataFrame, keys: list[str], cols: list[str], numeric: bool) -> DataFrame:
    """Unpivot ``cols`` into (keys..., column_name, value); NaN becomes null."""
    long = df.select(*keys, _stack(cols, "DOUBLE" if numeric else "STRING"))
    if numeric:
        long = long.withColumn(
            "value", F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")))
    return long


def _monitored_list(numeric_cols: list[str], categorical_cols: list[str]) -> F.Column:
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("is_numeric"))
               for c in numeric_cols]
    entries += [F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("is_numeric"))
                for c in categorical_cols]
    return F.explode(F.array(*entries)).alias("_m")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _method() -> F.Column:
    """The test for a row with is_numeric, distinct_values and baseline_rows."""
    numeric, distinct = F.col("is_numeric"), F.col("distinct_values")
    return (F.when(F.col("baseline_rows") > LARGE_BASELINE_ROWS,
                   F.when(numeric & (distinct > FEW_DISTINCT), F.lit(METHOD_WASSERSTEIN))
                   .otherwise(F.lit(METHOD_JS)))
            .when(numeric & (distinct > FEW_DISTINCT), F.lit(METHOD_KS))
            .when(distinct <= BINARY_DISTINCT, F.lit(METHOD_Z))
            .otherwise(F.lit(METHOD_CHI2)))


class DriftJob:
    """Drift plans for one baseline and a table of scored batches.

    The statistics per batch and column are computed when a method first needs
    them and kept in a checkpoint, which all other results of the job read.
    Unless the columns are given, all that both tables have are compared
    (:func:`claimlens.columns.monitored_columns`).
    """

    def __init__(self, scored: DataFrame, baseline: DataFrame, batch_col: str = BATCH_COL,
                 numeric_cols: list[str] | None = None,
                 categorical_cols: list[str] | None = None, num_buckets: int | None = None):
        self.scored = scored
        self.baseline = baseline
        self.batch_col = batch_col
        found = C.monitored_columns(scored.drop(batch_col).schema, baseline.schema)
        self.numeric_cols = found.numeric if numeric_cols is None else numeric_cols
        self.categorical_cols = found.categorical if categorical_cols is None else categorical_cols
        self.absent_cols = found.absent
        self.num_buckets = num_buckets
        self._plans: dict = {}

    def _memo(self, name: str, build):
        """Build a plan once per job, so every consumer shares one plan.

        Sharing the same plan object lets Spark reuse its shuffle output
        (exchange reuse) instead of computing it once per consumer.
        """
        if name not in self._plans:
            self._plans[name] = build()
        return self._plans[name]

    # ----- inputs -------------------------------------------------------
    def absent_columns(self) -> DataFrame:
        """Columns that can't be compared, and the side (batch or baseline) that lacks them."""
        return self.scored.sparkSession.createDataFrame(
            sorted(self.absent_cols.items()), "column_name string, absent_from string")

    def batch_columns(self) -> DataFrame:
        """Every (batch, monitored column) pair with the column's type."""
        return self._memo("batch_columns", self._batch_columns)

    def _batch_columns(self) -> DataFrame:
        return (self._batches().select(self.batch_col, _monitored_list(self.numeric_cols,
                                                               self.categorical_cols))
                .select(self.batch_col, "_m.column_name", "_m.is_numeric"))

    def _batches(self) -> DataFrame:
        return self.scored.select(self.batch_col).distinct()

    def _baseline_rows(self) -> int:
        return self.baseline.count()

    def baseline_columns(self) -> DataFrame:
        """Per monitored column with any baseline value: distinct values and their spread."""
        return self._memo("baseline_columns", self._baseline_columns)

    def _baseline_columns(self) -> DataFrame:
        parts = []
        if self.numeric_cols:
            ref = self.counts(True)[1]
            means = ref.groupBy("column_name").agg(
                F.sum("ref").alias("_n"), (F.sum(F.col("ref") * F.col("value")) / F.sum("ref")).alias("_mean"))
            off = F.col("value") - F.col("_mean")
            parts.append(ref.join(means, "column_name").groupBy("column_name").agg(
                F.count(F.lit(1)).alias("baseline_distinct"),
                F.sqrt(F.sum(F.col("ref") / F.col("_n") * off * off)).alias("baseline_std")))
        if self.categorical_cols:
            parts.append(self.counts(False)[1].groupBy("column_name").agg(
                F.count(F.lit(1)).alias("baseline_distinct"),
                F.lit(None).cast("double").alias("baseline_std")))
        return _union(parts)

    def counts(self, numeric: bool) -> tuple[DataFrame, DataFrame]:
        """(batch counts, baseline counts) of the numeric or categorical columns.

        Batch counts are (batch, column, value, cur) and baseline counts
        (column, value, ref), both for non-null values.  Several statistics
        read them, so they are persisted once per job; they are far smaller
        than the scored rows (one row per distinct value of a column and day).
        """
        return self._memo(f"counts_{numeric}", lambda: self._build_counts(numeric))

    def _build_counts(self, numeric: bool) -> tuple[DataFrame, DataFrame]:
        cols = self.numeric_cols if numeric else self.categorical_cols
        b = self.batch_col
        cur = (_long(self.scored, [b], cols, numeric).where(F.col("value").isNotNull())
               .groupBy(b, "column_name", "value").agg(F.count(F.lit(1)).alias("cur")))
        ref = (_long(self.baseline, [], cols, numeric).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("ref")))
        return cur.persist(), ref.persist()

    def _drop_counts(self) -> None:
        """Free the count tables; a later reader would compute them again."""
        for name in [n for n in self._plans if n.startswith("counts_")]:
            for df in self._plans[name]:
                df.unpersist()

    def release(self) -> None:
        """Forget all results of this job."""
        self._drop_counts()
        self._plans.clear()

    # ----- statistics ---------------------------------------------------
    def pairs(self) -> DataFrame:
        """Every (batch, column) with what the choice of its test needs.

        ``many`` tells that a numeric column has more than a few values on one side
        alone, which decides for a distance before the sides are compared.
        """
        return self._memo("pairs", lambda: materialize(self._pairs()))

    def _pairs(self) -> DataFrame:
        keys = [self.batch_col, "column_name"]
        served = _union([self.counts(kind)[0].groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_distinct"))
                         for kind, cols in self._kinds() if cols])
        most = F.greatest("batch_distinct", "baseline_distinct")
        return (self.batch_columns().join(served, keys, "left").join(self.baseline_columns(), "column_name", "left")
                .withColumn("baseline_rows", F.lit(self._baseline_rows()).cast("long"))
                .withColumn("many", F.coalesce(F.col("is_numeric") & (most > FEW_DISTINCT), F.lit(False))))

    def _kinds(self) -> list[tuple[bool, list[str]]]:
        return [(True, self.numeric_cols), (False, self.categorical_cols)]

    def discrete(self) -> DataFrame:
        """Discrete statistics of every (batch, column) that may have few values.

        One row per batch and column at any data size, so the table is
        checkpointed and every report of the job reads it instead of
        re-deriving it.
        """
        return self._memo("discrete", lambda: materialize(self._discrete()))

    def _discrete(self) -> DataFrame:
        keys = [self.batch_col, "column_name"]
        few = self.pairs().where(~F.col("many")).select(*keys)
        parts = []
        for kind, cols in self._kinds():
            if cols:
                cur, ref = self.counts(kind)
                parts.append(matched_stats(
                    cur.join(few, keys, "left_semi"),
                    ref.join(few.select("column_name").distinct(), "column_name", "left_semi"), keys, ["column_name"]))
        return _union(parts)

    def continuous(self, only: DataFrame | None = None) -> DataFrame:
        """Distances of the numeric columns, or of the (batch, column) pairs in ``only``."""
        keys = [self.batch_col, "column_name"]
        if not self.numeric_cols:
            schema = (f"`{self.batch_col}` date, column_name string, ks_statistic double, "
                      "ks_p_value double, wasserstein double")
            return self.scored.sparkSession.createDataFrame([], schema)
        cur, ref = self.counts(True)
        if only is not None:
            cur = cur.join(only, keys, "left_semi")
            ref = ref.join(only.select("column_name").distinct(), "column_name", "left_semi")
        return materialize(distance_stats(cur, ref, keys, ["column_name"], self.num_buckets))

    def methods(self) -> DataFrame:
        """Per batch and column: baseline rows, distinct values of both sides and the test."""
        keys = [self.batch_col, "column_name"]
        fresh = _union([self.counts(kind)[0].join(self.counts(kind)[1], ["column_name", "value"], "left_anti")
                        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_fresh"))
                        for kind, cols in self._kinds() if cols])
        distinct = (F.coalesce("baseline_distinct", F.lit(0)) + F.coalesce("_fresh", F.lit(0))).cast("long")
        return self.pairs().join(fresh, keys, "left").withColumn("distinct_values", distinct).withColumn(
            "method", _method())

    def tests(self) -> DataFrame:
        """Every (batch, column) with its test and discrete statistics.

        ``distinct_values`` stops counting beyond the few that make a difference.
        """
        keys = [self.batch_col, "column_name"]
        distinct = (F.when(F.col("many"), F.lit(FEW_DISTINCT + 1))
                    .otherwise(F.coalesce("distinct_values", "baseline_distinct", F.lit(0))).cast("long"))
        return self.pairs().join(self.discrete(), keys, "left").withColumn("distinct_values", distinct).withColumn(
            "method", _method())

    def column_scores(self) -> DataFrame:
        """Per batch and column: the test that applies, its score and the drift flag."""
        return self._memo("column_scores", self._kept_column_scores)

    def _kept_column_scores(self) -> DataFrame:
        scores = materialize(self._column_scores())
        self._drop_counts()
        return scores

    def _column_scores(self) -> DataFrame:
        keys = [self.batch_col, "column_name"]
        tests = self.tests()
        distances = self.continuous(tests.where(F.col("method").isin(METHOD_WASSERSTEIN, METHOD_KS)).select(*keys))
        method = F.col("method")
        score = (F.when(method == METHOD_WASSERSTEIN,
                        F.col("wasserstein") / F.greatest(F.col("baseline_std"), F.lit(MIN_SPREAD)))
                 .when(method == METHOD_JS, F.col("js_distance"))
                 .when(method == METHOD_KS, F.col("ks_p_value"))
                 .when(method == METHOD_CHI2, F.col("chi2_p_value"))
                 .otherwise(F.col("z_p_value")))
        drifted = (F.when(method.isin(METHOD_WASSERSTEIN, METHOD_JS),
                          F.col("score") >= DISTANCE_THRESHOLD)
                   .when(method == METHOD_KS, F.col("score") <= P_VALUE_THRESHOLD)
                   .otherwise(F.col("score") < P_VALUE_THRESHOLD))
        return (tests.join(distances, keys, "left").withColumn("score", score)
                .select(*keys, "is_numeric", "method", "score",
                        F.coalesce(drifted, F.lit(False)).alias("drifted")))

    # ----- per-test results ---------------------------------------------
    def jensen_shannon(self) -> DataFrame:
        few = ~F.col("is_numeric") | (F.col("distinct_values") <= FEW_DISTINCT)
        return self.tests().where(few).select(self.batch_col, "column_name", "js_distance")

    def chi_square(self) -> DataFrame:
        few = ~F.col("is_numeric") | (F.col("distinct_values") <= FEW_DISTINCT)
        return self.tests().where(few).select(
            self.batch_col, "column_name", F.col("chi2_statistic").alias("statistic"), F.col("chi2_p_value").alias("p_value"))

    def z_test(self) -> DataFrame:
        return self.tests().where(F.col("distinct_values") <= BINARY_DISTINCT).select(
            self.batch_col, "column_name", "z", F.col("z_p_value").alias("p_value"))

    def _numeric_pairs(self) -> DataFrame:
        return self.batch_columns().where(F.col("is_numeric")).select(self.batch_col, "column_name")

    def wasserstein(self) -> DataFrame:
        b = self.batch_col
        std = self.baseline_columns().select("column_name", "baseline_std")
        out = (self._numeric_pairs()
               .join(self.continuous().select(b, "column_name", "wasserstein"),
                     [b, "column_name"], "left")
               .join(std, "column_name", "left"))
        return out.select(
            b, "column_name", F.col("wasserstein").alias("distance"),
            (F.col("wasserstein") / F.greatest(F.col("baseline_std"), F.lit(MIN_SPREAD)))
            .alias("normalised"))

    def ks(self) -> DataFrame:
        b = self.batch_col
        return (self._numeric_pairs()
                .join(self.continuous().select(b, "column_name",
                                               F.col("ks_statistic").alias("statistic"),
                                               F.col("ks_p_value").alias("p_value")),
                      [b, "column_name"], "left"))

    # ----- batch summaries ----------------------------------------------
    def _only(self, column: str) -> DriftJob:
        """The job for one numeric column, which reads no other."""
        return self._memo(f"only_{column}", lambda: DriftJob(
            self.scored, self.baseline, self.batch_col, [column], [], self.num_buckets))

    def prediction_drift(self, prediction_col: str = C.PREDICTION_COL) -> DataFrame:
        """Per batch: the prediction column's test, score, flag and JS distance."""
        job = self._only(prediction_col)
        return job.column_scores().join(self.prediction_js(prediction_col), self.batch_col, "left").select(
            self.batch_col, "method", "score", "drifted", "js_distance")

    def prediction_js(self, prediction_col: str = C.PREDICTION_COL) -> DataFrame:
        """Per batch: Jensen-Shannon distance of the prediction column, whatever its test is."""
        job, b = self._only(prediction_col), self.batch_col
        js = self._memo(f"js_{prediction_col}", lambda: materialize(matched_stats(
            *job.counts(True), [b, "column_name"], ["column_name"]).select(b, "js_distance")))
        return job.batch_columns().select(b).join(js, b, "left")

    def drifted_columns(self) -> DataFrame:
        """Per batch: monitored columns, drifted ones and their share."""
        total = len(self.numeric_cols) + len(self.categorical_cols)
        return (self.column_scores().groupBy(self.batch_col)
                .agg(F.count_if("drifted").cast("int").alias("drifted_columns"))
                .select(self.batch_col, F.lit(total).cast("int").alias("columns"),
                        "drifted_columns",
                        (F.col("drifted_columns") / F.lit(float(total))).alias("drifted_share")))

    def missing_shares(self) -> DataFrame:
        """Per batch and monitored column: rows, missing (null or NaN) and share."""
        return missing_shares(self.scored, self.batch_col, self.numeric_cols,
                              self.categorical_cols)

    def _missing_share(self, column: str) -> DataFrame:
        return missing_shares(self.scored, self.batch_col, [column], [])

    def daily_report(self, prediction_col: str = C.PREDICTION_COL) -> DataFrame:
        """One monitoring row per batch, as stored in the drift history."""
        b = self.batch_col
        pred = self.column_scores().where(F.col("column_name") == prediction_col).select(
            b, F.col("score").alias("prediction_drift"))
        drifted = self.drifted_columns().select(b, F.col("drifted_columns").alias("num_drifted_columns"))
        missing = self._missing_share(prediction_col).select(b, F.col("share").alias("share_missing_values"))
        return (pred.join(drifted, b, "left").join(missing, b, "left")
                .select(F.col(b).cast("timestamp_ntz").alias("timestamp"),
                        "prediction_drift", "num_drifted_columns", "share_missing_values"))

    def unseen_categories(self) -> DataFrame:
        """Categorical values present in a batch but absent from the baseline."""
        b = self.batch_col
        cols = self.categorical_cols
        if not cols:
            return self.scored.sparkSession.createDataFrame(
                [], f"`{b}` date, column_name string, value string, rows bigint")
        cur = (_long(self.scored, [b], cols, False).where(F.col("value").isNotNull())
               .groupBy(b, "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
        ref = (_long(self.baseline, [], cols, False).where(F.col("value").isNotNull())
               .select("column_name", "value").distinct())
        return cur.join(ref, ["column_name", "value"], "left_anti").select(
            b, "column_name", "value", "rows")


def value_counts(table: DataFrame, keys: list[str], numeric_cols: list[str] | None = None,
                 categorical_cols: list[str] | None = None) -> DataFrame:
    """How often each value of each monitored column occurs, per ``keys``.

    Returns keys, column_name, ``number`` or ``text`` (both null for missing
    values) and ``rows``.  Counts of parts of a table add up to those of the whole.
    """
    numeric = C.MONITORED_NUMERIC_COLS if numeric_cols is None else numeric_cols
    categorical = C.MONITORED_CATEGORICAL_COLS if categorical_cols is None else categorical_cols
    parts = []
    if numeric:
        parts.append(_long(table, keys, numeric, True).select(
            *keys, "column_name", F.col("value").alias("number"), F.lit(None).cast("string").alias("text")))
    if categorical:
        parts.append(_long(table, keys, categorical, False).select(
            *keys, "column_name", F.lit(None).cast("double").alias("number"), F.col("value").alias("text")))
    return _union(parts).groupBy(*keys, "column_name", "number", "text").agg(F.count(F.lit(1)).alias("rows"))


class CountedDriftJob(DriftJob):
    """A drift job over :func:`value_counts` of the batches and of the baseline instead of their rows.

    The counts of a batch may be spread over several rows, which are added up.
    """

    def __init__(self, scored: DataFrame, baseline: DataFrame, baseline_rows: int, batch_col: str = BATCH_COL,
                 numeric_cols: list[str] | None = None, categorical_cols: list[str] | None = None):
        super().__init__(scored, baseline, batch_col,
                         C.MONITORED_NUMERIC_COLS if numeric_cols is None else numeric_cols,
                         C.MONITORED_CATEGORICAL_COLS if categorical_cols is None else categorical_cols)
        self.baseline_rows = baseline_rows

    def _baseline_rows(self) -> int:
        return self.baseline_rows

    def _build_counts(self, numeric: bool) -> tuple[DataFrame, DataFrame]:
        cols = self.numeric_cols if numeric else self.categorical_cols
        value = F.col("number" if numeric else "text").alias("value")

        def added(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
            own = counts.where(F.col("column_name").isin(cols)).select(*keys, "column_name", value, "rows")
            return own.where(F.col("value").isNotNull()).groupBy(*keys, "column_name", "value").agg(
                F.sum("rows").alias(name)).persist()

        return added(self.scored, [self.batch_col], "cur"), added(self.baseline, [], "ref")

    def _missing_share(self, column: str) -> DataFrame:
        missing = F.col("number").isNull() & F.col("text").isNull()
        return self.scored.where(F.col("column_name") == column).groupBy(self.batch_col).agg(
            (F.sum(F.when(missing, F.col("rows")).otherwise(0)) / F.sum("rows")).alias("share"))


def retrain_gate(js_per_batch: DataFrame, batch_col: str = BATCH_COL,
                 threshold: float = RETRAIN_THRESHOLD, score_col: str = "js_distance") -> DataFrame:
    """Batches in date order up to the first whose distance reaches ``threshold``.

    Works on the per-batch table (one row per day), so the ordered window
    over it is bounded by the number of batches, not by the data.
    """
    flagged = F.col(score_col) >= F.lit(threshold)
    first = F.min(F.when(flagged, F.col(batch_col))).over(Window.partitionBy())
    marked = js_per_batch.withColumn("_first", first)
    kept = marked.where(F.col("_first").isNull() | (F.col(batch_col) <= F.col("_first")))
    return kept.withColumn(
        "retrain", F.coalesce(F.col(batch_col) == F.col("_first"), F.lit(False))).drop("_first")


def drift_by_group(scored: DataFrame, baseline: DataFrame, group_col: str,
                   batch_col: str = BATCH_COL, value_col: str = C.PREDICTION_COL) -> DataFrame:
    """Jensen-Shannon distance of one column per batch and group (e.g. region).

    Batch rows are grouped by (batch, group); baseline rows are matched on
    the group alone (null is its own group).
    """
    groups = scored.groupBy(batch_col, group_col).agg(F.count(F.lit(1)).alias("batch_rows"))
    ref_rows = baseline.groupBy(group_col).agg(F.count(F.lit(1)).alias("baseline_rows"))
    cur = (scored.where(F.col(value_col).isNotNull())
           .groupBy(batch_col, group_col, F.col(value_col).cast("double").alias("value"))
           .agg(F.count(F.lit(1)).alias("cur")))
    ref = (baseline.where(F.col(value_col).isNotNull())
           .groupBy(group_col, F.col(value_col).cast("double").alias("value"))
           .agg(F.count(F.lit(1)).alias("ref")))
    js = matched_stats(cur, ref, [batch_col, group_col], [group_col]) \
        .select(batch_col, group_col, "js_distance")
    g, r = groups.alias("g"), ref_rows.alias("r")
    with_rows = g.join(r, F.col(f"g.{group_col}").eqNullSafe(F.col(f"r.{group_col}")), "left") \
                 .select(F.col(f"g.{batch_col}").alias(batch_col),
                         F.col(f"g.{group_col}").alias(group_col), "batch_rows", "baseline_rows")
    w, j = with_rows.alias("w"), js.alias("j")
    out = w.join(j, (F.col(f"w.{batch_col}") == F.col(f"j.{batch_col}"))
                 & F.col(f"w.{group_col}").eqNullSafe(F.col(f"j.{group_col}")), "left")
    return out.select(F.col(f"w.{batch_col}").alias(batch_col),
                      F.col(f"w.{group_col}").alias(group_col),
                      F.col("batch_rows").cast("long").alias("batch_rows"),
                      F.coalesce("baseline_rows", F.lit(0)).cast("long").alias("baseline_rows"),
                      "js_distance")


def missing_shares(scored: DataFrame, batch_col: str = BATCH_COL,
                   numeric_cols: list[str] | None = None,
                   categorical_cols: list[str] | None = None) -> DataFrame:
    """Per batch and monitored column: rows, missing (null or NaN) and share.

    One aggregate over the scored rows with a conditional count per column,
    then an unpivot of the (batches x columns) result.  An empty string is a
    value, not a missing one.
    """
    numeric_cols = C.MONITORED_NUMERIC_COLS if numeric_cols is None else numeric_cols
    categorical_cols = C.MONITORED_CATEGORICAL_COLS if categorical_cols is None else categorical_cols
    cols = numeric_cols + categorical_cols
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        miss = F.col(c).isNull()
        if c in numeric_cols:
            miss = miss | F.isnan(F.col(c).cast("double"))
        aggs.append(F.count_if(miss).alias(f"_m_{c}"))
    wide = scored.groupBy(batch_col).agg(*aggs)
    parts = ", ".join(f"'{c}', `_m_{c}`" for c in cols)
    long = wide.select(batch_col, "_rows",
                       F.expr(f"stack({len(cols)}, {parts}) AS (column_name, missing)"))
    return long.select(batch_col, "column_name", F.col("_rows").cast("long").alias("rows"),
                       F.col("missing").cast("long").alias("missing"),
                       (F.col("missing") / F.col("_rows")).alias("share"))


# Reference SQL (DuckDB, tables as views) for the drift queries whose
# statistics SQL can state (the chi-square and normal tails need special
# functions DuckDB lacks).  The baseline is the production run's holdout.
def _drift_ctes() -> str:
    num_cast = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in C.MONITORED_NUMERIC_COLS)
    cat_cast = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in C.MONITORED_CATEGORICAL_COLS)
    num_on = ", ".join(C.MONITORED_NUMERIC_COLS)
    cat_on = ", ".join(C.MONITORED_CATEGORICAL_COLS)
    cols = ", ".join([f"('{c}', true)" for c in C.MONITORED_NUMERIC_COLS]
                     + [f"('{c}', false)" for c in C.MONITORED_CATEGORICAL_COLS])

    def merged(kind: str, cast: str, on: str, nan: str) -> str:
        return f"""
cur_{kind} AS (
  SELECT batch_date, column_name, value, count(*) AS cur FROM (
    UNPIVOT (SELECT batch_date, {cast} FROM scored_policies)
    ON {on} INTO NAME column_name VALUE value) WHERE {nan} GROUP BY ALL),
ref_{kind} AS (
  SELECT column_name, value, count(*) AS ref FROM (
    UNPIVOT (SELECT {cast} FROM base) ON {on} INTO NAME column_name VALUE value)
  WHERE {nan} GROUP BY ALL),
merged_{kind} AS (
  SELECT coalesce(c.batch_date, r.batch_date) AS batch_date,
         coalesce(c.column_name, r.column_name) AS column_name,
         coalesce(c.value, r.value) AS value,
         coalesce(r.ref, 0) AS ref, coalesce(c.cur, 0) AS cur
  FROM cur_{kind} c FULL JOIN (
    SELECT p.batch_date, x.column_name, x.value, x.ref
    FROM ref_{kind} x JOIN pairs p USING (column_name)) r
  ON c.batch_date = r.batch_date AND c.column_name = r.column_name AND c.value = r.value),
disc_{kind} AS (
  SELECT batch_date, column_name, any_value(n_ref) AS n_ref, any_value(n_cur) AS n_cur,
         count(*) AS distinct_values,
         CASE WHEN any_value(n_ref) > 0 AND any_value(n_cur) > 0 THEN sqrt(greatest(sum(
           CASE WHEN ref > 0 THEN (ref / n_ref) * ln((ref / n_ref) / ((ref / n_ref + cur / n_cur) / 2)) ELSE 0 END
           + CASE WHEN cur > 0 THEN (cur / n_cur) * ln((cur / n_cur) / ((ref / n_ref + cur / n_cur) / 2)) ELSE 0 END
         ), 0) / 2) END AS js_distance
  FROM (SELECT *, sum(ref) OVER g AS n_ref, sum(cur) OVER g AS n_cur FROM merged_{kind}
        WINDOW g AS (PARTITION BY batch_date, column_name))
  GROUP BY batch_date, column_name)"""

    return f"""
WITH base AS (SELECT * FROM baseline_rows
              WHERE run_id = ({production_run_sql()})),
batches AS (SELECT DISTINCT batch_date FROM scored_policies),
cols AS (SELECT * FROM (VALUES {cols}) t(column_name, is_numeric)),
pairs AS (SELECT batch_date, column_name, is_numeric FROM batches, cols),
base_info AS (SELECT count(*) AS baseline_rows FROM base),
base_std AS (
  SELECT column_name, stddev_pop(value) AS baseline_std FROM (
    UNPIVOT (SELECT {num_cast} FROM base) ON {num_on} INTO NAME column_name VALUE value)
  WHERE NOT isnan(value) GROUP BY column_name),
{merged("num", num_cast, num_on, "NOT isnan(value)")},
{merged("cat", cat_cast, cat_on, "true")},
disc AS (SELECT * FROM disc_num UNION ALL SELECT * FROM disc_cat),
methods AS (
  SELECT p.batch_date, p.column_name, p.is_numeric, b.baseline_rows,
         coalesce(d.distinct_values, 0) AS distinct_values,
         CASE WHEN b.baseline_rows > {LARGE_BASELINE_ROWS} THEN
                CASE WHEN p.is_numeric AND coalesce(d.distinct_values, 0) > {FEW_DISTINCT}
                     THEN '{METHOD_WASSERSTEIN}' ELSE '{METHOD_JS}' END
              WHEN p.is_numeric AND coalesce(d.distinct_values, 0) > {FEW_DISTINCT} THEN '{METHOD_KS}'
              WHEN coalesce(d.distinct_values, 0) <= {BINARY_DISTINCT} THEN '{METHOD_Z}'
              ELSE '{METHOD_CHI2}' END AS method
  FROM pairs p CROSS JOIN base_info b
  LEFT JOIN disc d ON p.batch_date = d.batch_date AND p.column_name = d.column_name),
cont AS (
  SELECT batch_date, column_name, any_value(n_ref) AS n_ref, any_value(n_cur) AS n_cur,
         max(abs(cum_ref / n_ref - cum_cur / n_cur)) AS ks_statistic,
         sum(abs(cum_ref / n_ref - cum_cur / n_cur) * coalesce(next_value - value, 0))
             AS wasserstein
  FROM (SELECT *, sum(ref) OVER w AS cum_ref, sum(cur) OVER w AS cum_cur,
               lead(value) OVER (PARTITION BY batch_date, column_name ORDER BY value) AS next_value,
               sum(ref) OVER g AS n_ref, sum(cur) OVER g AS n_cur
        FROM merged_num
        WINDOW w AS (PARTITION BY batch_date, column_name ORDER BY value
                     ROWS UNBOUNDED PRECEDING),
               g AS (PARTITION BY batch_date, column_name))
  WHERE n_ref > 0 AND n_cur > 0
  GROUP BY batch_date, column_name)
"""


_KS_P_SQL = """CASE WHEN t IS NULL THEN NULL WHEN t <= 0.005 THEN 1.0 ELSE least(greatest(
  2 * list_sum([(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END) * exp(-2.0 * k * k * t * t)
                for k in range(1, 3001)]), 0.0), 1.0) END"""

DRIFT_METHOD_SQL = _drift_ctes() + """
SELECT batch_date, column_name, CAST(baseline_rows AS BIGINT) AS baseline_rows,
       CAST(distinct_values AS BIGINT) AS distinct_values, method FROM methods
"""

DRIFT_JENSEN_SHANNON_SQL = _drift_ctes() + f"""
SELECT m.batch_date, m.column_name, d.js_distance
FROM methods m LEFT JOIN disc d USING (batch_date, column_name)
WHERE NOT m.is_numeric OR m.distinct_values <= {FEW_DISTINCT}
"""

DRIFT_WASSERSTEIN_SQL = _drift_ctes() + f"""
SELECT p.batch_date, p.column_name, c.wasserstein AS distance,
       c.wasserstein / greatest(s.baseline_std, {MIN_SPREAD}) AS normalised
FROM pairs p LEFT JOIN cont c USING (batch_date, column_name)
LEFT JOIN base_std s USING (column_name)
WHERE p.is_numeric
"""

DRIFT_KS_SQL = _drift_ctes() + f"""
SELECT batch_date, column_name, statistic, {_KS_P_SQL} AS p_value FROM (
  SELECT p.batch_date, p.column_name, c.ks_statistic AS statistic,
         sqrt(CAST(c.n_ref AS DOUBLE) * c.n_cur / (c.n_ref + c.n_cur)) * c.ks_statistic AS t
  FROM pairs p LEFT JOIN cont c USING (batch_date, column_name)
  WHERE p.is_numeric)
"""

UNSEEN_CATEGORIES_SQL = _drift_ctes() + """
SELECT c.batch_date, c.column_name, c.value, c.cur AS rows
FROM cur_cat c ANTI JOIN ref_cat r USING (column_name, value)
"""

RETRAIN_GATE_SQL = _drift_ctes() + f"""
, js AS (
  SELECT b.batch_date, d.js_distance FROM batches b
  LEFT JOIN disc_num d ON b.batch_date = d.batch_date
   AND d.column_name = '{C.PREDICTION_COL}'),
first_flag AS (SELECT min(batch_date) FILTER (WHERE js_distance >= {RETRAIN_THRESHOLD}) AS f FROM js)
SELECT CAST(batch_date AS TIMESTAMP) AS "timestamp", js_distance,
       coalesce(batch_date = f, false) AS retrain
FROM js, first_flag WHERE f IS NULL OR batch_date <= f
"""

_MISSING_PARTS_SQL = " UNION ALL ".join(
    f"SELECT batch_date, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan(CAST({c} AS DOUBLE))" if c in C.MONITORED_NUMERIC_COLS else "")
    + ") AS missing FROM scored_policies GROUP BY batch_date"
    for c in C.MONITORED_COLS)

MISSING_VALUE_SHARE_SQL = f"""
SELECT batch_date, column_name, CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing,
       missing / rows AS share
FROM ({_MISSING_PARTS_SQL})
"""


def _drift_by_region_sql() -> str:
    return f"""
WITH base AS (SELECT * FROM baseline_rows WHERE run_id = ({production_run_sql()})),
groups AS (SELECT batch_date, region_code, count(*) AS batch_rows FROM scored_policies GROUP BY ALL),
ref_rows AS (SELECT region_code, count(*) AS baseline_rows FROM base GROUP BY ALL),
cur AS (SELECT batch_date, region_code, CAST(predicted_claim_status AS DOUBLE) AS value,
               count(*) AS cur FROM scored_policies
        WHERE predicted_claim_status IS NOT NULL GROUP BY ALL),
ref AS (SELECT g.batch_date, g.region_code, x.value, x.ref FROM (
          SELECT region_code, CAST(predicted_claim_status AS DOUBLE) AS value, count(*) AS ref
          FROM base WHERE predicted_claim_status IS NOT NULL GROUP BY ALL) x
        JOIN groups g ON g.region_code IS NOT DISTINCT FROM x.region_code),
merged AS (
  SELECT coalesce(c.batch_date, r.batch_date) AS batch_date,
         CASE WHEN c.batch_date IS NOT NULL THEN c.region_code ELSE r.region_code END AS region_code,
         coalesce(c.value, r.value) AS value, coalesce(r.ref, 0) AS ref, coalesce(c.cur, 0) AS cur
  FROM cur c FULL JOIN ref r ON c.batch_date = r.batch_date
   AND c.region_code IS NOT DISTINCT FROM r.region_code AND c.value = r.value),
js AS (
  SELECT batch_date, region_code,
         CASE WHEN any_value(n_ref) > 0 AND any_value(n_cur) > 0 THEN sqrt(greatest(sum(
           CASE WHEN ref > 0 THEN (ref / n_ref) * ln((ref / n_ref) / ((ref / n_ref + cur / n_cur) / 2)) ELSE 0 END
           + CASE WHEN cur > 0 THEN (cur / n_cur) * ln((cur / n_cur) / ((ref / n_ref + cur / n_cur) / 2)) ELSE 0 END
         ), 0) / 2) END AS js_distance
  FROM (SELECT *, sum(ref) OVER g AS n_ref, sum(cur) OVER g AS n_cur FROM merged
        WINDOW g AS (PARTITION BY batch_date, region_code))
  GROUP BY batch_date, region_code)
SELECT g.batch_date, g.region_code, CAST(g.batch_rows AS BIGINT) AS batch_rows,
       CAST(coalesce(r.baseline_rows, 0) AS BIGINT) AS baseline_rows, j.js_distance
FROM groups g
LEFT JOIN ref_rows r ON g.region_code IS NOT DISTINCT FROM r.region_code
LEFT JOIN js j ON g.batch_date = j.batch_date AND g.region_code IS NOT DISTINCT FROM j.region_code
"""


DRIFT_BY_REGION_SQL = _drift_by_region_sql()
