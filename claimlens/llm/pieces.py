"""Encoding texts as the pieces of a SentencePiece vocabulary, and back.

An Aho-Corasick automaton over all pieces reads a word once.  At each position
its output links name every piece that ends there, and each of them relaxes the
best score at that position (the Viterbi search).  Vocabularies of both kinds are
served: with unigram scores the best sum wins; with merge ranks a step is open
only between pieces that the merges would leave apart, which holds for exactly
one path, and the ids are those of the sentencepiece library.

No piece goes beyond a word, so words are independent: each
distinct word is searched once and remembered by the Python worker for later tasks.
The vocabulary is read by Spark's driver and travels with the function; its size
does not depend on the data.

Defined cases: a null text gives null ids; an empty text gives no ids.
Characters without a piece become their UTF-8 bytes.  Decoding gives back the
text exactly, but for the mark that pieces use for a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from claimlens.sources.tables import read_table

SPACE = "\u2581"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters of text that are held as separate words at once.
CHUNK = 4_000_000
#: Words, and pairs of pieces, whose results a worker remembers.
REMEMBERED = 300_000
#: Texts are cut in front of spaces and, unless a piece goes across, where Latin letters meet other characters.
_LETTERS = "A-Za-z\u00c0-\u024f"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_SHORT_WORDS = re.compile(f"{SPACE}*[{_LETTERS}]+|{SPACE}*[^{SPACE}{_LETTERS}]+|{SPACE}+")


@dataclass
class Vocabulary:
    """Pieces by id; ``merges`` tells that scores are merge ranks, not log probabilities."""

    pieces: list[str]
    scores: list[float]
    special: frozenset[int]  # ids that never match text: control pieces, bytes and the unknown piece
    first_byte: int
    merges: bool
    _apart: dict[tuple[int, int], bool] = field(default_factory=dict, repr=False, compare=False)
    _words: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def load(cls, path: str, merges: bool = True) -> Vocabulary:
        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        special = frozenset(i for i in ids if model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
        pieces = [model.id_to_piece(i) for i in ids]
        first_byte = pieces.index("<0x00>")
        if any(SPACE in p.lstrip(SPACE) for i, p in enumerate(pieces) if i not in special):
            raise ValueError("a piece spans several words")
        return cls(pieces, [model.get_score(i) for i in ids], special, first_byte, merges)

    def of_this_worker(self) -> Vocabulary:
        """The same vocabulary with what earlier tasks of this process have found out."""
        for known in _LOADED:
            if known == self:
                return known
        _LOADED[:] = [self]
        return self

    def __getstate__(self):
        return {"pieces": self.pieces, "scores": self.scores, "special": self.special,
                "first_byte": self.first_byte, "merges": self.merges, "_apart": {}, "_words": {}}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if i not in self.special:
                found.add_word(piece, (len(piece), i, self.scores[i]))
        found.make_automaton()
        return found

    @cached_property
    def words(self) -> re.Pattern:
        """Matches the stretches of text that no piece goes beyond."""
        whole = all(len(_SHORT_WORDS.findall(p)) == 1 for i, p in enumerate(self.pieces) if i not in self.special)
        return _SHORT_WORDS if whole else _WORDS

    @cached_property
    def unknown(self) -> float:
        """Score of a character that is no piece."""
        return min(s for i, s in enumerate(self.scores) if i not in self.special) - 10

    @cached_property
    def spelled(self) -> pa.Array:
        """What each id stands for, in bytes."""
        spelled = [b"" if i in self.special else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        spelled[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return pa.array(spelled, pa.large_binary())

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if i not in self.special}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces ends with these two pieces."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self._apart[left, right] = self._merged(a + b) == [a, b]
        return known

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            ranked = [(-self.scores[i], at) for at in range(len(parts) - 1)
                      if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def search(self, word: str) -> tuple[int, ...]:
        """The best path through the pieces of a word."""
        # For each position: the best score so far, the last piece (-1: a character as bytes) and its start.
        best: list[tuple[float, int, int] | None] = [(0.0, -1, 0)] + [None] * len(word)
        merges, apart = self.merges, self._apart
        at, alone = 0, True  # the position being relaxed, and whether the character before it is a piece
        for end, (length, piece, score) in self.automaton.iter(word):
            if at <= end:
                if at < end or not alone:
                    self._spell(best, at, end, alone)
                at, alone = end + 1, False
            if length == 1:
                alone = True
            start = at - length
            before = best[start]
            if before is None:
                continue
            if merges:
                left = before[1]
                # Only one path stays open, so the first piece that fits is the one.
                if best[at] is not None or left >= 0 and not (
                        apart[left, piece] if (left, piece) in apart else self.stay_apart(left, piece)):
                    continue
                best[at] = (0.0, piece, start)
            elif best[at] is None or before[0] + score > best[at][0]:
                best[at] = (before[0] + score, piece, start)
        self._spell(best, at, len(word), alone)
        path, at = [], len(word)
        while at:
            _, piece, start = best[at]
            path += [piece] if piece >= 0 else [self.first_byte + b for b in reversed(word[start:at].encode())]
            at = start
        return tuple(path[::-1])

    def _spell(self, best: list, at: int, end: int, alone: bool) -> None:
        """Offer the bytes of characters that are no pieces, from the one before ``at`` to the one before ``end``."""
        for i in range(at + alone, end + 1):
            score = best[i - 1][0] + self.unknown
            if best[i] is None or not self.merges and score > best[i][0]:
                best[i] = (score, -1, i - 1)

    def word_ids(self, word: str) -> tuple[int, ...]:
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        found = self._words[word] = self.search(word)
        return found

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known, ids = self._words, []
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            ids += known[word] if word in known else self.word_ids(word)
        return ids

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Texts of whole arrays of ids; special pieces but bytes read as nothing."""
        flat = self.spelled.take(pc.fill_null(ids.flatten(), 0))
        # The bytes of all pieces already stand in a row in the array's own memory.
        _, ends, octets = flat.buffers()
        ends = np.frombuffer(ends, np.int64, len(flat) + 1, flat.offset * 8) if len(flat) else np.zeros(1, np.int64)
        octets = memoryview(octets or b"")
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        cuts = ends[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])]
        return [str(octets[a:b], "utf-8", "replace")[1:] if known else None
                for a, b, known in zip(cuts, cuts[1:], ids.is_valid().to_pylist())]


#: The vocabulary that this process used last.
_LOADED: list[Vocabulary] = []


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``CHUNK`` characters, so that long texts don't meet in memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK)))
        yield start, min(end, len(texts))
        start = end


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``ids``, their number ``n_ids`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back; only a text
    that holds the vocabulary's own mark for a space does not come back.
    """
    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.of_this_worker()
        for batch in batches:
            texts = batch.column(len(keep))
            for start, end in _parts(texts):
                own = texts.slice(start, end - start).to_pylist()
                ids = pa.array([None if t is None else np.array(known.encode(t), np.int32) for t in own],
                               pa.list_(pa.int32()))
                back = known.decode(ids)
                yield pa.record_batch(
                    [*(c.slice(start, end - start) for c in batch.columns[:len(keep)]), ids, pc.list_value_length(ids),
                     pa.array([None if t is None else t == b for t, b in zip(own, back)], pa.bool_())],
                    names=[*keep, "ids", "n_ids", "restored"])

    kept = docs.select(*keep).schema
    schema = StructType([*kept, StructField("ids", ArrayType(IntegerType())), StructField("n_ids", IntegerType()),
                         StructField("restored", BooleanType())])
    return docs.select(*keep, "text").mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with the ``text`` that the column ``ids`` stands for."""
    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(vocabulary.decode(batch.column(len(keep))), pa.string())
            yield pa.record_batch([*batch.columns[:len(keep)], texts], names=[*keep, "text"])

    schema = StructType([*encoded.select(*keep).schema, StructField("text", StringType())])
    return encoded.select(*keep, F.col("ids").cast("array<int>")).mapInArrow(decoded, schema)


def default_vocabulary() -> Vocabulary:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, ids, n_ids, restored."""
    return encode_texts(read_table(spark, folder, "documents"), default_vocabulary(), ["doc_id"])
