"""Pieces against the sentencepiece library and an exhaustive search."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimlens.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
VOCABULARY = pieces.Vocabulary.load(FILE)
LIBRARY = SentencePieceProcessor(model_file=FILE)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("abehnot  ,\n."), st.text("the and in of éü\U0001f600")))
def test_ids_are_those_of_the_library(text):
    assert VOCABULARY.encode(text) == LIBRARY.encode(text)


@settings(max_examples=100, deadline=None)
@given(st.text("abcx", min_size=1, max_size=9))
def test_unigram_scores_give_the_best_sum(word):
    score = {"a": -3.0, "b": -3.5, "ab": -4.0, "abc": -7.25, "bca": -5.0, "ca": -4.5, "cab": -6.0, "aa": -5.5}
    names = ["<unk>", *[f"<0x{i:02X}>" for i in range(256)], *score]
    own = pieces.Vocabulary(names, [0.0] * 257 + [*score.values()], frozenset(range(257)), 1, merges=False)

    def total(parts):
        return sum(score.get(p, own.unknown if len(p) == 1 else float("-inf")) for p in parts)

    cuts = [(0, *c, len(word)) for n in range(len(word)) for c in combinations(range(1, len(word)), n)]
    found = [names[i] if i > 256 else chr(i - 1) for i in own.search(word)]
    assert total(found) == pytest.approx(max(total([word[a:b] for a, b in zip(c, c[1:])]) for c in cuts))


def test_documents_and_back(spark, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK", 1000)
    texts = ["Plain text,  two spaces.", "", None, " \n\t", "café \U0001f600 中", "long " * 4000, "x" * 9000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "ids") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = pieces.encode_texts(docs, VOCABULARY, ["doc_id"])
    rows = sorted(encoded.collect())
    assert [r.ids for r in rows] == [None if t is None else LIBRARY.encode(t) for t in texts]
    assert [r.restored for r in rows] == [None if t is None else True for t in texts]
    back = pieces.decode_ids(encoded, VOCABULARY, ["doc_id"])
    assert [r.text for r in sorted(back.collect())] == texts
    assert pieces.encode_texts(docs.limit(0), VOCABULARY, ["doc_id"]).count() == 0
