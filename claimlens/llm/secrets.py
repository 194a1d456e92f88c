"""Secrets in texts, found through a trigram inverted index.

Each rule is a regular expression.  From it follow the trigrams that a matching
text must hold, as a Boolean query.  The index lists the documents of each of
these trigrams.  Intersecting the lists by the rule's query leaves candidates,
and only there the expression itself runs.  A rule without mandatory trigrams
runs on every text.

The index holds only trigrams that some rule asks for, so its size is bounded by
the number of documents times a constant.  Everything is a DataFrame expression.
Candidates are few as a rule and are then broadcast, so the texts stay where they
are read; if a count shows too many for that, both are shuffled.

Defined cases: a null text counts as empty and has no spans; documents that share
an id and a text share their entries in the index; positions count code points,
ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.trigrams import required_trigrams
from claimlens.session import materialize
from claimlens.sources.tables import read_table


class Rule(NamedTuple):
    """Matches count if the given group has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: What may stand between the lines of a key, also in quoted or escaped text.
_BREAK = r"(?:[\s\"'>,]|\\+[nrt])++"
#: The rest of a key after its first line: headers, lines of base64 of which the last may be short, a
#: checksum, and the END line with the same label.  Only what looks like key lines belongs to it, so text that
#: just mentions the first line stays.  Possessive repeats keep long keys from filling the stack.
_KEY_BODY = (
    rf"(?:(?:{_BREAK}[A-Za-z-]++: (?:(?!\\+[nrt])[^\r\n])*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{20,}}+={{0,2}})++"
    rf"(?:{_BREAK}[A-Za-z0-9+/]++={{0,2}})?(?:{_BREAK}=[A-Za-z0-9+/]{{4}})?)?"
    rf"(?:(?:{_BREAK})?-----END \1-{{0,5}})?")
MORE_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----" + _KEY_BODY),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]*:[^\s/:@]+@"),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[SECRET]"
_SPAN = "struct<start:int,number:int,end:int,kind:string>"
#: Matches of a text that are placed together.
BLOCK = 64
#: Candidates (about 100 bytes each) that are sent to all executors at most.
BROADCAST_ROWS = 200_000


def _key(docs: DataFrame) -> list[Column]:
    """Texts are told apart by id and content, so null and repeated ids do no harm."""
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)).alias("_id"), F.xxhash64(docs["text"]).alias("_text")]


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row for each trigram and document that holds it."""
    folded = docs.select(F.lower("text").alias("folded"), *_key(docs))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select(F.explode(held).alias("trigram"), "_id", "_text")


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each document with any, the kinds of indexed rules whose trigram query it satisfies."""
    queries = {r.kind: clauses for r in rules if (clauses := required_trigrams(r.pattern))}
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for way in clause for t in way})
    if not trigrams:
        return docs.select(*_key(docs), F.array().cast("array<string>").alias("_kinds")).limit(0)
    held = trigram_postings(docs, trigrams).groupBy("_id", "_text").agg(F.collect_set("trigram").alias("held"))

    def all_of(way):
        return reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(way)])

    def satisfied(clauses):
        return reduce(Column.__and__, [reduce(Column.__or__, map(all_of, clause)) for clause in clauses])

    kinds = F.array_compact(F.array(*[F.when(satisfied(c), F.lit(kind)) for kind, c in queries.items()]))
    return held.select("_id", "_text", kinds.alias("_kinds")).where(F.size("_kinds") > 0)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, for which ``value`` is computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK``."""
    return _once(items, lambda all_: F.when(F.size(all_) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(all_, i * BLOCK + 1, F.lit(BLOCK)))).otherwise(F.filter(F.array(all_), lambda a: F.lit(False))))


def _walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step(place, item)`` gives for each item next to the place, in the text, where the next one goes on.

    Appending to an array copies all that it holds.  So a first pass over the blocks only notes where
    each of them starts, and the results are then collected for each block on its own.
    """
    def note(done: Column, block: Column) -> Column:
        return F.struct(F.reduce(block, done["place"], lambda place, item: step(place, item)[0]).alias("place"),
                        F.array_append(done["starts"], done["place"]).alias("starts"))

    def add(done: Column, item: Column) -> Column:
        place, result = step(done["place"], item)
        return F.struct(place.alias("place"), F.array_append(done["results"], result).alias("results"))

    def collect(block: Column, start: Column) -> Column:
        none = F.array().cast(f"array<{kind}>").alias("results")
        return F.reduce(block, F.struct(start.alias("place"), none), add, lambda done: done["results"])

    first = F.struct(F.lit(0).alias("place"), F.array().cast("array<int>").alias("starts"))
    return _once(_blocks(items), lambda blocks: F.flatten(F.zip_with(
        blocks, F.reduce(blocks, first, note, lambda done: done["starts"]), collect)))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Leftmost non-overlapping matches as structs of start, number, end and kind."""
    pattern = F.lit(rule.pattern)
    hits = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda hit, value: F.struct(F.length(hit).alias("hit"), F.length(value).alias("value")))
    # Between the pieces that splitting leaves lie the matches, so their lengths give the positions.
    # The last piece has none.
    parts = F.zip_with(F.split(text, rule.pattern, -1), hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), hit["hit"].alias("hit"), hit["value"].alias("value")))

    def place(end: Column, part: Column) -> tuple[Column, Column]:
        start = end + part["gap"]
        return start + part["hit"], F.when(part["value"] >= rule.least, F.struct(
            start.alias("start"), F.lit(number).alias("number"), (start + part["hit"]).alias("end"), F.lit(rule.kind).alias("kind")))

    found = F.array_compact(_walk(parts, place, _SPAN))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A row per document: ``row`` (its columns) and ``spans``, sorted by start and rule."""
    scanned = {r.kind for r in rules if not required_trigrams(r.pattern)}
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(docs["text"], F.lit("")).alias("_whole"), *_key(docs))
    candidates = materialize(candidate_rules(docs, rules))
    # Few candidates go to where the texts are; many are hashed where both meet.
    way = "broadcast" if candidates.count() <= BROADCAST_ROWS else "shuffle_hash"
    joined = keyed.join(candidates.hint(way), ["_id", "_text"], "left")
    empty = F.array().cast(f"array<{_SPAN}>")
    spans = [
        _spans(F.col("_whole"), r, i) if r.kind in scanned
        else F.when(F.array_contains("_kinds", r.kind), _spans(F.col("_whole"), r, i)).otherwise(empty)
        for i, r in enumerate(rules)]
    return joined.select("row", F.array_sort(F.flatten(F.array(*spans))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(number: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["number"] == number)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document.

    ``base_sha256`` is a digest of the spans of the base rules, for comparing two
    runs; ``spans`` lists all as kind:start:end.
    """
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    base = F.filter("spans", lambda s: s["number"] < len(BASE_RULES))
    return found.select("row.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each secret replaced by ``MASK``; a column ``n_chars`` follows the text."""
    found = find_secrets(docs)
    text = F.col("row.text")

    def keep(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.struct(at.alias("start"), span["start"].alias("end"))
        return F.greatest(span["end"], at), F.when(span["start"] >= at, gap)

    # What stays lies between the secrets; the last stretch ends with the text.
    end = F.struct(F.length(text).alias("start"), F.lit(-1).alias("number"), F.length(text).alias("end"), F.lit("").alias("kind"))
    stays = F.array_compact(_walk(F.array_append("spans", end), keep, "struct<start:int,end:int>"))

    def joined(block: Column) -> Column:
        # Positions are counted from the start of the block's own text, not of the whole.
        first = block[0]["start"]
        own = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        return _once(own, lambda t: F.array_join(F.transform(
            block, lambda gap: F.substring(t, gap["start"] - first + 1, gap["end"] - gap["start"])), MASK))

    masked = F.array_join(F.transform(_blocks(stays), joined), MASK)
    hit = F.size("spans") > 0
    new = {"text": F.when(hit, masked).otherwise(text)}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(hit, F.length(masked).cast(kind)).otherwise(F.col("row.n_chars"))
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
