"""Near-duplicate documents by SimHash, found with a self-join of a binary trie.

A text's fingerprint has 64 bits; a bit is set if it is set in over half of the
hashes of the text's word shingles, repeats included.  Two fingerprints are
linked if they differ in few bits.

The distinct fingerprints form a binary trie, a level for each bit.  Starting
from the pair (root, root), pairs of nodes are followed down together: the bits
in which their prefixes differ are added up, and a pair is dropped as soon as
there are more than allowed.  The upper part of the walk is done on tables of
node pairs, a few levels at a time, until both nodes hold few fingerprints,
however these are spread.  Each remaining pair of subtries is walked to its end
in one task, which returns links that connect the same fingerprints as all links
would.  So neither the largest task nor the number of links grows with the
square of a group of copies.

Defined cases: a null or blank text has the fingerprint zero and is linked like
any other; a text with fewer words than a shingle has one shingle of all its
words; repeated rows share a group; a group without any id has the id null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimlens.llm.components import components
from claimlens.session import materialize
from claimlens.sources.tables import read_table

SHINGLE_WORDS, MOST_BITS, SEED = 3, 3, 42
#: Fingerprints that a subtrie may hold to be walked in one task: this many at least, then a share of all, up to a limit.
#: Where fingerprints are spread evenly, four levels then part up to eight million of them, with 15 copies of each.
SUBTRIE, SHARE, LARGEST_SUBTRIE = 16_384, 1 / 8, 1 << 19
#: Levels of the trie between two tables of node pairs.
STEP = 4
#: Shingles whose bits are counted at once, and node pairs followed at once.
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit integer."""
    # Splitting bytes cuts at the six ASCII white-space characters only, and lower() changes A-Z only.
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at:at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(t) for t in batch], dtype="int64")


def _merge(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Join the groups of linked positions; a label is the first position of the group."""
    while True:
        a, b = labels[one], labels[other]
        apart = a != b
        if not apart.any():
            return labels
        one, other = one[apart], other[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels != (up := labels[labels])).any():
            labels = up


def _halves(values: np.ndarray, low: np.ndarray, high: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Where the ones begin at the given level, in ranges that agree above it."""
    bit = np.uint64(1) << (63 - level).astype(np.uint64)
    first_one = (values[low] & ~(bit - np.uint64(1))) | bit
    return np.clip(np.searchsorted(values, first_one), low, high)


def linked_groups(values: np.ndarray, split: int, most: int = MOST_BITS) -> np.ndarray:
    """Labels of sorted distinct fingerprints, equal for those that links connect.

    ``values[:split]`` and ``values[split:]`` are two subtries; with ``split`` 0
    there is one, joined with itself.
    """
    n = len(values)
    labels = np.arange(n)
    # Ranges of both nodes of a pair, and the level down to which each range agrees.
    stack = [np.array([[0, split or n, split, n, 0]])]
    while stack:
        pairs = stack.pop()
        if len(pairs) > _CHUNK:
            stack += [pairs[_CHUNK:], pairs[:_CHUNK]]
            continue
        a, a_end, b, b_end, level = pairs.T
        few = ((a_end - a) * (b_end - b) <= 16) | (level == 64)
        if few.any():
            x, x_end, y, y_end, _ = pairs[few].T
            width = y_end - y
            count = (x_end - x) * width
            pair = np.repeat(np.arange(len(x)), count)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            one, other = x[pair] + nth // width[pair], y[pair] + nth % width[pair]
            near = np.bitwise_count(values[one] ^ values[other]) <= most
            labels = _merge(labels, one[near], other[near])
        a, a_end, b, b_end, level = pairs[~few].T
        if not len(a):
            continue
        a_ones, b_ones = _halves(values, a, a_end, level), _halves(values, b, b_end, level)
        below = np.concatenate([
            np.stack([a, a_ones, b, b_ones, level + 1], 1), np.stack([a_ones, a_end, b_ones, b_end, level + 1], 1),
            np.stack([a, a_ones, b_ones, b_end, level + 1], 1),
            np.stack([a_ones, a_end, b, b_ones, level + 1], 1)[a != b]])  # of a node with itself, one order is enough
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        level = below[:, 4].astype(np.uint64)
        differ = (values[below[:, 0]] ^ values[below[:, 2]]) >> (np.uint64(64) - level)
        stack.append(below[np.bitwise_count(differ) <= most])
    return labels


def _walk(pair: pd.DataFrame) -> pd.DataFrame:
    """Links within one pair of subtries, from each fingerprint to one of its group."""
    values = np.sort(pair["print"].to_numpy().view(np.uint64))
    apart = pair["one"].iloc[0] != pair["other"].iloc[0]
    # Of two different nodes, one holds the smaller values; they part at the first bit that differs.
    split = int(np.searchsorted(values, _first_of_upper(values))) if apart else 0
    labels = linked_groups(values, split)
    moved = labels != np.arange(len(values))
    return pd.DataFrame({"one": values[moved].view(np.int64), "other": values[labels[moved]].view(np.int64)})


def _first_of_upper(values: np.ndarray) -> np.uint64:
    top = int(values[0] ^ values[-1]).bit_length() - 1
    return np.uint64(int(values[-1]) >> top << top)


def _prefix(column: str, level: int) -> Column:
    """The bits of a fingerprint above a level, as a number."""
    return F.shiftrightunsigned(F.col(column), 64 - level) if level else F.lit(0).cast("long")


def _node_pairs(prints: DataFrame, most: int) -> list[tuple[int, DataFrame]]:
    """Pairs of subtries to walk, as (level, table of one and other) for each level at which some end."""
    found, level = [], 0
    rows = prints.count()
    room = 2 * min(LARGEST_SUBTRIE, max(SUBTRIE, int(SHARE * rows)))
    # Read back from the checkpoint, the root's zeros are no constants that would turn the joins below into products.
    pairs = materialize(prints.sparkSession.createDataFrame([(0, 0, 2 * rows)], "one long, other long, size long"))
    while True:
        ready = F.col("size") <= room if level < 64 else F.lit(True)
        if not (small := pairs.where(ready)).isEmpty():
            found.append((level, small.select("one", "other")))
        left = pairs.where(~ready)
        if level == 64 or left.isEmpty():
            return found
        level += STEP
        nodes = prints.groupBy(_prefix("print", level).alias("node")).agg(F.count("*").alias("held")).withColumn(
            "parent", F.shiftrightunsigned("node", STEP))
        one = nodes.select(F.col("parent").alias("one"), F.col("node").alias("_one"), F.col("held").alias("_held"))
        other = nodes.select(F.col("parent").alias("other"), F.col("node").alias("_other"), "held")
        pairs = materialize(
            left.join(one, "one").join(other, "other")
            .where((F.col("one") != F.col("other")) | (F.col("_one") <= F.col("_other")))
            .where(F.bit_count(F.col("_one").bitwiseXOR(F.col("_other"))) <= most)
            .select(F.col("_one").alias("one"), F.col("_other").alias("other"),
                    (F.col("_held") + F.col("held")).alias("size")))


def fingerprint_groups(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (high, low) from distinct fingerprints (column ``print``) to the least of their group."""
    links = prints.sparkSession.createDataFrame([], "one long, other long")
    for level, pairs in _node_pairs(prints, most):
        if level:
            at = prints.withColumn("node", _prefix("print", level))
            sides = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("node"))
            held = at.join(sides, "node")
        else:  # the root holds them all, and is paired with itself
            held = prints.withColumns({"one": F.lit(0), "other": F.lit(0)})
        links = links.union(held.groupBy("one", "other").applyInPandas(_walk, "one long, other long"))
    return components(links)


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with their ``print``, the ``root`` of each print, and the ``first`` document of each root.

    The first has the least id and, of several texts with that id, the least hash of its text.
    """
    printed = materialize(docs.select("doc_id", F.xxhash64("text").alias("content"), _fingerprints("text").alias("print")))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "content")))
    prints = materialize(printed.groupBy("print").agg(first.alias("first")))
    groups = fingerprint_groups(prints.select("print"))
    rooted = prints.join(groups.withColumnRenamed("high", "print"), "print", "left").withColumn(
        "root", F.coalesce("low", "print"))
    return printed, rooted, rooted.groupBy("root").agg(F.min("first").alias("first"))


def group_documents(docs: DataFrame) -> DataFrame:
    """doc_id, print (the fingerprint) and component_id (the least id in the group) of every document."""
    printed, rooted, least = _groups(docs)
    least = least.select("root", F.col("first.doc_id").alias("component_id"))
    named = materialize(rooted.join(least, "root").select("print", "component_id"))
    return printed.join(named, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (hex), component_id."""
    return group_documents(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the least id; columns as they are.

    Documents that share an id are told apart by their texts.  Documents without
    an id have no place in a group and all stay.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    stay = materialize(_groups(known)[2].select(F.col("first.doc_id").alias("_id"), F.col("first.content").alias("_content")))
    rows = known.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_content"), F.struct("*").alias("row"))
    first = Window.partitionBy("_id", "_content").orderBy(F.xxhash64("row"))
    kept = (rows.join(stay, ["_id", "_content"], "left_semi")
            .withColumn("_nth", F.row_number().over(first)).where("_nth = 1").select("row.*"))
    return kept.union(docs.where(F.col("doc_id").isNull()))
