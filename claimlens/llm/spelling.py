"""Grouping spelling variants: words one edit apart, each led to its more frequent form.

Letters are hashed to a few symbols, so that many words share one reduced word.
Two words one edit apart have reduced words that are equal or one edit apart as
well.  All strings one edit away from a reduced word are generated and joined with
the reduced words that exist; what meets there is verified on the words themselves.

The generated strings never stand in a row: each is a 64-bit polynomial hash, made
from the hashes of the reduced word's beginning and end, so a long word costs no more
for each string than a short one.  Being near is mutual, so of a reduced word and a
string only one order is kept, which halves what is shuffled.

A word's form is the most frequent word near it, if that is ``LEAD`` times as
frequent or more.  Counts double at least from a word to its form, so the way to the
root is short and ends.

Defined cases: a null text has no words; words are case-folded for A-Z only; repeated
rows count each time; a table without words gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import materialize
from claimlens.sources.tables import read_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, RAREST = 5, 3
LEAD = 2
#: Symbols that letters are hashed to.  Fewer make smaller neighbourhoods, but more candidates to verify.
SYMBOLS = 6
#: One in so many (document, word) pairs loses a letter when misspellings are simulated.
MISSPELT = 97
#: Generated strings that are held at once.
HELD = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def word_counts(texts: Column, docs: DataFrame, spelt=None) -> DataFrame:
    """(word, n) of all letter runs in ``texts``; ``spelt(word)`` may change a run before it is counted."""
    words = docs.select("*", F.explode(F.regexp_extract_all(texts, F.lit(LETTERS), F.lit(0))).alias("_run"))
    word = F.translate("_run", UPPER, LOWER)
    return words.select((spelt(word) if spelt else word).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def drop_letters(doc_id: Column, word: Column) -> Column:
    """Delete one letter of the words that a checksum of document and word picks."""
    drawn = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (drawn % F.length(word)).cast("int")
    # A lateral alias would be computed again for each use, so the rare case alone looks at the position.
    return F.when(drawn % MISSPELT == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _symbols(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words in a row, from 1, and the length of each word."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = (points * np.uint64(2654435761)) >> np.uint64(9)
    return mixed % np.uint64(SYMBOLS) + np.uint64(1), np.array([len(w) for w in words], np.int64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length: their positions, and their symbols as a matrix."""
    symbols, lengths = _symbols(words)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, HELD // int(length * 2 * (SYMBOLS + 1) + 1))
        for first in range(0, len(rows), step):
            own = rows[first:first + step]
            yield own, symbols[starts[own][:, None] + np.arange(length)]


def codes(words: list[str]) -> np.ndarray:
    """The hash of each word's reduced word."""
    found = np.zeros(len(words), np.uint64)
    for rows, symbols in _by_length(words):
        found[rows] = (symbols * _powers(symbols.shape[1] + 1)[:-1]).sum(1, dtype=np.uint64)
    return found.view(np.int64)


def neighbourhoods(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each reduced word and of every string within one edit, itself included.

    Each pair comes once, and only with the smaller hash first.
    """
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for _, symbols in _by_length(words):
        length, powers = symbols.shape[1], _powers(symbols.shape[1] + 1)
        before = np.concatenate([np.zeros((len(symbols), 1), np.uint64),
                                 np.cumsum(symbols * powers[:-1], axis=1, dtype=np.uint64)], axis=1)
        whole = before[:, -1:]
        deleted = before[:, :-1] + (whole - before[:, 1:]) * _INVERSE
        replaced = whole[..., None] + (every - symbols[..., None]) * powers[:-1, None]
        inserted = (before + (whole - before) * _BASE)[..., None] + every * powers[:, None]
        strings = np.concatenate([deleted, replaced.reshape(-1, length * SYMBOLS),
                                  inserted.reshape(-1, (length + 1) * SYMBOLS)], axis=1).view(np.int64)
        strings.sort(axis=1)
        own = whole.view(np.int64)
        fresh = strings >= own
        fresh[:, 1:] &= strings[:, 1:] != strings[:, :-1]
        yield np.broadcast_to(own, strings.shape)[fresh], strings[fresh]


def _coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([*batch.columns, pa.array(codes(batch.column(0).to_pylist()))], names=["word", "n", "code"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for own, other in neighbourhoods(batch.column(0).to_pylist()):
            yield pa.record_batch([pa.array(own), pa.array(other)], names=["code", "other"])


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of words of ``counted`` (word, n, code) that one edit tells apart, in both orders.

    Returns word, near and near_n.
    """
    # Words of the same code have the same reduced word, but for rare clashes of the hash.  A clash
    # between reduced words of different length or first symbols must not hide one of them.
    reduced = counted.groupBy("code", F.length("word")).agg(F.min("word").alias("word"))
    met = reduced.select("word").mapInArrow(_neighbours, "code long, other long").join(
        counted.select(F.col("code").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n")), "other")
    pairs = met.join(counted.select("code", F.col("word").alias("a"), F.col("n").alias("a_n")), "code").where(
        ((F.col("code") != F.col("other")) | (F.col("a") < F.col("b")))
        & (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def follow_to_root(forms: DataFrame) -> DataFrame:
    """Add ``root`` to rows with word and form: the last word on the way from form to form."""
    steps = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the steps taken, and counts double at each step, so six rounds always do.
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(counts: DataFrame, lead: int = LEAD) -> DataFrame:
    """word, n, n_near, form, form_n and root of each word of ``counts`` (word, n)."""
    counted = materialize(counts.select("word", "n").mapInArrow(_coded, "word string, n long, code long"))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= lead * F.col("n")
    forms = materialize(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")))
    return follow_to_root(forms)


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in all documents, with simulated misspellings."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = word_counts(F.col("text"), docs, lambda word: drop_letters(F.col("doc_id"), word))
    return group_variants(counts.where((F.length("word") >= SHORTEST) & (F.col("n") >= RAREST))).select(
        "word", "form", "root", "n", "n_near", "form_n")
