"""Running sums and ranks within groups, without one task per group.

A plain ``Window.partitionBy(group).orderBy(x)`` sends every row of a group
to one task: with one hot group (a run, a label, a column of a batch) that
task holds a third of the data.  Here the rows are cut into ordered ranges
first; running sums are computed inside (group, range) window partitions and
shifted by the totals of the group's earlier ranges:

1. all rows are range-partitioned by group and order, into as many ranges as
   their number asks for, so a range holds about the same number of rows at
   any data size (or a given bucket column is used, when the order is a
   uniform hash);
2. per (group, range) totals: a row for each range, and one more for each
   border between groups;
3. exclusive prefix sums of those totals over the ranges of a group;
4. the offsets joined back (Spark's adaptive execution broadcasts them when
   their measured size is under the broadcast threshold) and added to the
   running sums inside the ranges.

The ranges are checkpointed with their rows, so every stage that reads them
agrees on the borders even when a stage is recomputed.  Rows are unique in
group and order, so no tie is split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import materialize

# Rows per ordered range (a range is one window task).
ROWS_PER_RANGE = 1_000_000
# Rows per hash bucket that ranking aims for (a bucket is one window task).
ROWS_PER_HASH_BUCKET = 500_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` treating null keys as equal (null is its own group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"__r_{k}" for k in keys])


def ordered_ranges(df: DataFrame, order_cols: list[str], num_ranges: int | None = None,
                   range_col: str = "_bucket") -> DataFrame:
    """Add the number of the range in which each row lies in ascending ``order_cols``.

    Ranges hold about ``ROWS_PER_RANGE`` rows each, unless ``num_ranges`` is given.
    """
    if num_ranges is None:
        df = materialize(df)
        num_ranges = -(-df.count() // ROWS_PER_RANGE)
    if num_ranges <= 1:
        return df.withColumn(range_col, F.lit(0))
    return materialize(df.repartitionByRange(num_ranges, *order_cols)
                       .withColumn(range_col, F.spark_partition_id()))


def running_sums(df: DataFrame, keys: list[str], order_cols: list[str],
                 sum_cols: list[str], bucket_col: str | None = None,
                 num_buckets: int | None = None, next_col: str | None = None,
                 prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ascending ``order_cols`` per group.

    Rows must be unique in (keys, order_cols).  Adds ``<prefix><c>`` for each
    summed column and, with ``next_col``, the next larger value of the first
    order column within the group (null on the group's last row).
    ``bucket_col`` names an existing monotone bucket column; otherwise
    :func:`ordered_ranges` cuts the rows, into ``num_buckets`` ranges if given.
    """
    order0 = order_cols[0]
    if bucket_col is None:
        df = ordered_ranges(df, keys + order_cols, num_buckets)
        bucket_col = "_bucket"
        drop_bucket = True
    else:
        drop_bucket = False

    totals = (df.groupBy(*keys, bucket_col)
              .agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols],
                   F.min(order0).alias("__first")))
    over_buckets = Window.partitionBy(*keys).orderBy(bucket_col)
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, bucket_col,
        *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
          for c in sum_cols],
        F.lead("__first").over(over_buckets).alias("__next_first"))

    joined = _null_safe_join(df, offsets, keys + [bucket_col])

    in_bucket = Window.partitionBy(*keys, bucket_col).orderBy(*order_cols)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"__o_{c}") + F.sum(c).over(upto))
    if next_col is not None:
        out = out.withColumn(
            next_col, F.coalesce(F.lead(order0).over(in_bucket), F.col("__next_first")))
    out = out.drop(*[f"__o_{c}" for c in sum_cols], "__next_first")
    if drop_bucket:
        out = out.drop(bucket_col)
    return out


def hash_buckets_for(rows: int) -> int:
    """Hash buckets for ``rows`` rows: about 500,000 rows each, 1,024 at least."""
    return int(min(1 << 22, max(1024, -(-rows // ROWS_PER_HASH_BUCKET))))


def hash_ranks(df: DataFrame, keys: list[str], uniform_col: str, order_cols: list[str],
               num_buckets: int = 1024, rank_col: str = "rank") -> DataFrame:
    """1-based rank of each row within its group in ``order_cols`` order.

    ``uniform_col`` is a value in [0, 1) that orders rows like ``order_cols``
    (a seeded hash), so equal-width buckets are balanced without sampling;
    size ``num_buckets`` with :func:`hash_buckets_for` from the row count.
    """
    bucketed = df.withColumn(
        "__hb", F.least(F.floor(F.col(uniform_col) * num_buckets),
                        F.lit(num_buckets - 1)).cast("int"))
    ranked = running_sums(bucketed.withColumn("__one", F.lit(1)), keys, order_cols,
                          ["__one"], bucket_col="__hb")
    return ranked.withColumnRenamed("cum___one", rank_col).drop("__one", "__hb")
