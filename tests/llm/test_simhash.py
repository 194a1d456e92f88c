"""Fingerprints, the trie join and the groups, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from claimlens.llm import simhash
from claimlens.llm.components import components


def plain_fingerprint(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], most: int) -> dict[int, int]:
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= most and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", ["", "  \n", "One", "one TWO", "A b c d a b c", "Ä ä x É y   z", "w " * 5000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("split", [False, True])
def test_trie_walk_finds_the_groups_of_all_links(split):
    rng = random.Random(3)
    bases = [rng.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) for b in bases for _ in range(8)}
    values = sorted(v % 2**64 for v in values | {0, 1, 3, 2**64 - 1})
    at = int(np.searchsorted(values, 2**63)) if split else 0
    labels = simhash.linked_groups(np.array(values, np.uint64), at)
    if split:  # only links between the halves count
        for i, a in enumerate(values[:at]):
            for j, b in enumerate(values[at:], at):
                assert (a ^ b).bit_count() > 3 or labels[i] == labels[j]
    else:
        assert [values[i] for i in labels] == [plain_groups(values, 3)[v] for v in values]


def test_groups_do_not_depend_on_where_the_trie_is_cut(spark, monkeypatch):
    rng = random.Random(4)
    # A third of all values lies close together, so that some nodes stay large for many levels.
    near = {sum(1 << rng.randrange(12) for _ in range(3)) for _ in range(150)}
    far = {rng.getrandbits(63) for _ in range(100)}
    values = sorted(near | far | {v ^ 1 << 62 for v in far} | {v ^ 5 for v in list(far)[:40]})
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    want = plain_groups(values, 3)
    for subtrie in (10_000, 40):
        monkeypatch.setattr(simhash, "SUBTRIE", subtrie)
        got = {r.high: r.low for r in simhash.fingerprint_groups(prints).collect()}
        assert {v: got.get(v, v) for v in values} == want


@pytest.mark.parametrize("count", [1500, 6000])
def test_copies_in_the_join_do_not_grow(spark, monkeypatch, count):
    monkeypatch.setattr(simhash, "SUBTRIE", 50)
    rng = random.Random(5)
    values = [rng.getrandbits(64) - 2**63 for _ in range(count)]
    copies = 0
    for level, pairs in simhash._node_pairs(spark.createDataFrame([(v,) for v in values], "print long"), 3):
        held = Counter(v % 2**64 >> 64 - level for v in values)
        copies += sum(held[node] for row in pairs.collect() for node in {row.one, row.other})
    assert count < copies < 20 * count


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (None, 3), (2000, 1999)]
    got = {r.high: r.low for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{1000 + i: 1000 for i in range(1, 50)}, 2000: 1999}


def test_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text + " end", "b"), (9, "something else entirely", "c"), (4, None, "d"), (2, " ", "e"),
            (None, text, "f"), (9, "something else entirely", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.group_documents(docs).collect())
    assert got == [(0, 3), (2, 2), (3, 3), (4, 2), (5, 3), (9, 9), (9, 9)]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 9]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_kept_by_their_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(1, text), (2, text), (2, "something else entirely"), (2, "and a third text here"), (2, "and a third text here")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(1, text), (2, "and a third text here"), (2, "something else entirely")]
