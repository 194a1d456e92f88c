"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from claimlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        best = near[word][0] if near[word] and -near[word][0][0] >= 2 * n else None
        forms[word] = (best[1], -best[0]) if best else (None, None)

    def root(word: str) -> str:
        return root(forms[word][0]) if forms[word][0] else word

    return {w: (*forms[w], root(w), counts[w], len(near[w])) for w in counts}


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    # Made-up words over few letters, so that most have neighbours; lengths, repeats of a letter and accents vary.
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): 2 ** rng.randint(0, 12) for _ in range(500)}
    counts |= {"x" * 3000: 5, "x" * 3001: 11, "x" * 1500 + "y" + "x" * 1500: 40, "\U0001f600ab": 3, "ab": 9}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.form_n, r.root, r.n, r.n_near) for r in spelling.group_variants(frame).collect()}
    assert got == grouped(counts)
    assert spelling.group_variants(frame.limit(0)).count() == 0


def test_words_are_counted_with_dropped_letters(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["Étage", "Straße", "corner", "CORNER", "x", "it's", "naïve3rd"]) for _ in range(60)) for _ in range(80)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "corner"), (500, None), (501, ""), (502, "12 _")]
    want = Counter()
    for doc_id, text in rows:
        run = ""
        for c in (text or "") + " ":
            if "A" <= c <= "Z" or "a" <= c <= "z" or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
                at = h % len(run)
                want[run[:at] + run[at + 1:] if h % 97 == 0 else run] += 1
                run = ""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = spelling.word_counts(F.col("text"), docs, lambda word: spelling.drop_letters(F.col("doc_id"), word))
    assert {r.word: r.n for r in got.collect()} == dict(want)
    assert len(want) > 8
