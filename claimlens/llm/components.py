"""Connected components of links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import materialize


def _towards_least(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a number to the least number near it."""
    both = links.union(links.select("low", "high")).toDF("at", "near")
    least = both.groupBy("at").agg(F.least(F.min("near"), F.col("at")).alias("least"))
    return both.join(least, "at").where("near > at").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link a number and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least"))


def components(links: DataFrame) -> DataFrame:
    """(high, low) with the least member ``low`` for every other member ``high``.

    ``links`` has two columns of integers, in any direction; pairs with a null or
    of equal numbers are left out.  Both steps only regroup links, so their
    number never grows beyond that of the input, and they end after a number of
    repeats that grows with the logarithm of a component's size.  Each repeat is
    written to the checkpoint folder.
    """
    one, other = (F.col(c) for c in links.columns)
    now = materialize(links.where(one != other).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct())
    mark = None
    while True:
        then, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == then:
            return now
        now = materialize(_among_smaller(_towards_least(now).distinct()).distinct())
