"""Mixing sources to target weights along a curriculum that changes over time.

Each source has a weight at the start and at the end of training, with a
straight line between them.  Its integral over the whole training is the
source's share; the integral up to a moment is what has been asked of the source
by then.  A source's documents stand in a seeded random order, are read again
from the first when all are used, and each gets the moment at which the
cumulative demand reaches it: the inverse of the integral.  Sorting all
documents by that moment gives the training order.

Targets: the sources share ``share`` times the words of the corpus by weight.  A
target ends at ``most`` times the source's own words; what is left over goes to
the other sources by weight, until no target is above its end.

Running sums are taken in (source, hash bucket) groups and shifted by the totals
of earlier buckets, so a source with most of the rows is spread over many tasks.
Only the table of sources, one row each, is ordered in one task.

Defined cases: a null text has no words; null is a source of its own, after all
others; documents without words are taken as often as their neighbours in the
order; repeated rows are all taken; in an empty table nothing is taken.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.hashing import seeded_digest, uniform_from_digest
from claimlens.operators.cumulative import hash_buckets_for, running_sums
from claimlens.session import materialize
from claimlens.sources.tables import read_table

_WORD = r"[^\x20\x09-\x0D]+"


class Schedule(NamedTuple):
    """Weight of a source at the start and at the end of training."""

    start: float
    end: float


#: Given to the sources in turn, by name; on average they weigh 5, 2 and 1.
SCHEDULES = (Schedule(7.0, 3.0), Schedule(2.0, 2.0), Schedule(0.5, 1.5))
SHARE, MOST = 1.5, 2
SEED = 11


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, schedules=SCHEDULES, share: float = SHARE, most: int = MOST) -> DataFrame:
    """A row per source of ``sized`` (source, size): number, words, schedule and target."""
    everything = Window.partitionBy()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sources.withColumn("number", F.row_number().over(by_name)).withColumn(
        "schedule", F.element_at(
            F.array(*[F.struct(F.lit(float(s.start)).alias("start"), F.lit(float(s.end)).alias("end")) for s in schedules]),
            (F.col("number") - 1) % len(schedules) + 1))
    weighed = numbered.select(
        "*", ((F.col("schedule.start") + F.col("schedule.end")) / 2).alias("weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("end"),
        (F.sum("source_size").over(everything) * share).alias("all"))
    # Sources reach their ends in the order of end / weight.  If all before one have
    # reached theirs, the others get this much for each unit of weight:
    by_need = Window.orderBy(F.col("end") / F.col("weight"), "number")
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    later = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = weighed.withColumn(
        "level", (F.col("all") - F.coalesce(F.sum("end").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    full = F.col("end") / F.col("weight") <= F.col("level")
    level = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(
        by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "number", "source_size", "schedule",
                         F.when(full, F.col("end")).otherwise(F.col("weight") * level).alias("target"))


def moment(demand: Column, start: Column, end: Column) -> Column:
    """When a source has given the share ``demand`` (0 to 1) of its words, from 0 to 1.

    Solves ``start * t + (end - start) * t**2 / 2 = demand * (start + end) / 2``.
    """
    root = start + F.sqrt(start * start + (end * end - start * start) * demand)
    return F.coalesce(F.try_divide(demand * (start + end), root), F.lit(0.0))


def plan_mix(sized: DataFrame, rows: int, most: int = MOST, **targets) -> DataFrame:
    """Add ``source_size``, ``target``, ``moments`` and ``taken`` to rows with key, source and size.

    ``moments`` has one entry for each time that the document is taken.  ``rows``
    is the number of rows, by which the hash buckets are sized.
    """
    sources = source_targets(sized, most=most, **targets)
    placed = (sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source")
              .withColumn("_order", seeded_digest(F.coalesce(F.col("key").cast("string"), F.lit("")), SEED)))
    buckets = hash_buckets_for(rows)
    bucketed = placed.withColumn("_bucket", F.floor(uniform_from_digest(F.col("_order")) * buckets))
    summed = running_sums(bucketed, ["number"], ["_order", "size"], ["size"], bucket_col="_bucket")
    # The middle of the document decides, so a source ends within half a document of its target.
    middles = F.transform(F.sequence(F.lit(0), F.lit(most - 1)),
                          lambda again: F.col("cum_size") - F.col("size") / 2 + again * F.col("source_size"))
    moments = F.transform(F.filter(middles, lambda m: m < F.col("target")), lambda m: moment(
        m / F.col("target"), F.col("schedule.start"), F.col("schedule.end")))
    return (summed.withColumn("moments", moments)
            .withColumn("taken", F.size("moments") * F.col("size"))
            .drop("number", "schedule", "_order", "_bucket", "cum_size"))


def in_training_order(plan: DataFrame) -> DataFrame:
    """Add ``places`` to a plan: where the document stands in the training order, from 1, each time it is taken.

    Documents of the same moment stand in the order of their keys.
    """
    rows = materialize(plan.withColumn("_row", F.monotonically_increasing_id()))
    taken = rows.select("_row", "key", F.explode("moments").alias("moment"), F.lit(1).alias("place"))
    numbered = running_sums(taken, [], ["moment", "key", "_row"], ["place"])
    places = numbered.groupBy("_row").agg(F.sort_array(F.collect_list("cum_place")).alias("places"))
    return (rows.join(places, "_row", "left").drop("_row")
            .withColumn("places", F.coalesce("places", F.array().cast("array<long>"))))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document, and when: doc_id, size, source_size, target, taken, moments, places."""
    docs = read_table(spark, folder, "documents")
    sized = materialize(docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size")))
    return in_training_order(plan_mix(sized, sized.count())).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "moments", "places")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, columns as they are.

    The plan is made without the texts, which are shuffled twice: to meet their
    moments, and into order.  Repeated rows share their moments.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", "text").alias("key"))
    sized = materialize(keyed.groupBy("key").agg(
        F.first("row.source").alias("source"), F.sum(word_count(F.col("row.text"))).alias("size")))
    moments = plan_mix(sized, sized.count()).select("key", F.explode("moments").alias("moment"))
    # The smaller side is hashed, so the texts are sorted only once.
    return keyed.join(moments.hint("shuffle_hash"), "key").orderBy("moment", "key").select("row.*")
