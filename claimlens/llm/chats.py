r"""Chat records of many layouts as canonical turns, and these as training text with a loss mask.

Corpora hold chats as JSON of different shapes: prompt and response, instruction with
input and output, lists of messages under several names.  The nested field paths of a
record, as far as any layout names them, are sorted and hashed.  This fingerprint selects
the declared ``Layout``, which says where roles and texts stand.  Fields that no
layout names, such as ids or sources, do not matter.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  Where a
text itself holds ``<|``, a backslash goes between the two characters, and one more where
backslashes stand there already.  So no text can open or end a turn, and taking one
backslash out gives the text back.  The loss mask says for each turn how many characters
from its start are skipped and how many are then trained on: the texts of the assistant.

Defined cases: a null text or role reads as empty; an empty list has no turns.  A record
that is null, no JSON, or fits no layout keeps its row, with null for layout, text and mask.
So does one with a single text of over 20 million characters, which Spark's JSON parser refuses.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break inside a role, as the first one ends the role.
BREAK = "<|break|>"
TRAINED = "assistant"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names a list whose elements have the fields ``role`` and ``text``,
    sorted by the field ``order`` if there is one; ``roles`` translates its names of roles.
    Or ``parts`` lists roles with the fields that make up their texts, joined by an empty line.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    order: str = ""
    roles: tuple[tuple[str, str], ...] = ()
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: frozenset[str] = frozenset()

    def paths(self) -> set[str]:
        if not self.turns:
            return {field for _, fields in self.parts for field in fields}
        steps = self.turns.split(".")
        above = {".".join(steps[:i + 1]) for i in range(len(steps))}
        return above | {f"{self.turns}[].{f}" for f in (self.role, self.text, self.order) if f}

    def shapes(self) -> list[list[str]]:
        """The paths of all records of this layout: any of the optional fields may be missing."""
        paths = self.paths()
        spare = sorted(self.optional & paths)
        return [sorted(paths - set(gone)) for n in range(len(spare) + 1) for gone in combinations(spare, n)]

    def read(self, record: Column) -> Column:
        """The turns of a record (a variant) as an array of role and text."""
        if self.turns:
            fields = [f"`{f}`:{kind}" for f, kind in ((self.order, "bigint"), (self.role, "string"), (self.text, "string")) if f]
            listed = F.try_variant_get(record, f"$.{self.turns}", f"array<struct<{','.join(fields)}>>")
            return F.transform(F.array_sort(listed) if self.order else listed, lambda t: F.struct(
                F.coalesce(self._role(t[self.role]), F.lit("")).alias("role"), F.coalesce(t[self.text], F.lit("")).alias("text")))
        turns = []
        for role, fields in self.parts:
            texts = F.array_compact(F.array(*[F.try_variant_get(record, f"$.{f}", "string") for f in fields]))
            turn = F.struct(F.lit(role).alias("role"), F.array_join(F.filter(texts, lambda t: t != ""), "\n\n").alias("text"))
            turns.append(F.when(F.size(texts) > 0, turn) if self.optional.issuperset(fields) else turn)
        return F.array_compact(F.array(*turns))

    def _role(self, name: Column) -> Column:
        if not self.roles:
            return name
        known = F.create_map(*[F.lit(word) for pair in self.roles for word in pair])
        return F.coalesce(F.try_element_at(known, name), name)


#: Speakers of exports that name them by kind.
_KINDS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))
LAYOUTS = (
    Layout("turns", turns="turns", role="role", text="text", order="turn"),
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value", roles=_KINDS),
    Layout("nested messages", turns="data.messages", role="author", text="text", roles=_KINDS),
    Layout("prompt", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
           optional=frozenset({"system"})),
    Layout("completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", parts=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=frozenset({"system", "input"})),
    Layout("question", parts=(("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",))),
           optional=frozenset({"system"})),
)


def field_paths(record: Column) -> Column:
    """All nested field paths of a variant, such as ``messages[].role``."""
    tokens = F.regexp_extract_all(F.schema_of_variant(record), F.lit(
        r"(?:`(?:[^`]|``)*`|[^\s<>:,`]+)(?=: )|OBJECT<|ARRAY<|>"), F.lit(0))
    names = "array<string>"
    start = F.struct(F.array(F.lit("")).cast(names).alias("above"), F.lit("").alias("last"), F.array().cast(names).alias("paths"))

    def read(state: Column, token: Column) -> Column:
        above, last, paths = state["above"], state["last"], state["paths"]
        opens, closes = token.isin("OBJECT<", "ARRAY<"), token == ">"
        # ``above`` holds what the open objects and lists stand under, ``last`` the path read last.
        path = F.concat(F.element_at(above, -1), token)
        below = F.concat(last, F.when(token == "ARRAY<", F.lit("[]")).when(last == "", F.lit("")).otherwise(F.lit(".")))
        return F.struct(
            F.when(opens, F.array_append(above, below)).when(closes, F.slice(above, 1, F.size(above) - 1)).otherwise(above).alias("above"),
            F.when(token == "ARRAY<", below).when(opens | closes, last).otherwise(path).alias("last"),
            F.when(opens | closes, paths).otherwise(F.array_append(paths, path)).alias("paths"))

    return F.reduce(tokens, start, read, lambda state: state["paths"])


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The other columns of ``records``, the name of its ``layout`` and ``turns`` (role, text) for each JSON record."""
    known = F.array(*map(F.lit, sorted(set().union(*[layout.paths() for layout in layouts]))))
    parsed = records.withColumn("_record", F.try_parse_json(record))
    marked = parsed.withColumn("_shape", _fingerprint(F.array_intersect(field_paths(F.col("_record")), known)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in reversed(layouts):
        fits = F.col("_shape").isin(*[_fingerprint(F.array(*map(F.lit, shape))) for shape in layout.shapes()])
        name, turns = F.when(fits, F.lit(layout.name)).otherwise(name), F.when(fits, layout.read(F.col("_record"))).otherwise(turns)
    return marked.withColumns({"layout": name, "turns": turns}).drop(record, "_record", "_shape")


def gather_turns(rows: DataFrame) -> DataFrame:
    """A record of the layout ``turns`` for each conversation of a table with one row per turn.

    ``rows`` has conv_id, turn, role and text.  Rows without an id make up one conversation; rows that
    share a number are sorted by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``formatted`` and its ``loss_mask`` (skip, keep for each turn)."""
    safe = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == TRAINED).alias("trained")))
    return chats.withColumn("_safe", safe).withColumns({
        "formatted": F.array_join(F.transform("_safe", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), ""),
        "loss_mask": F.transform("_safe", lambda t: F.struct(
            F.length(t["head"]).alias("skip"), F.when(t["trained"], F.length(t["text"])).otherwise(0).alias("keep"))),
    }).drop("turns", "_safe")


def _written(formatted: Column) -> Column:
    """The turns of a formatted text as they stand there, without the mark that opens each."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.slice(parts, 2, F.size(parts))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    def read(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(CLOSE))).alias("text"))

    return F.transform(_written(formatted), read)


def read_trained(formatted: Column, loss_mask: Column) -> Column:
    """What the loss mask leaves of a formatted text: one text for each turn that it keeps."""
    kept = F.zip_with(_written(formatted), loss_mask, lambda part, mask: F.when(
        mask["keep"] > 0, unescape(F.substring(part, mask["skip"] - len(OPEN) + 1, mask["keep"]))))
    return F.array_compact(kept)


def summarize_chats(records: DataFrame) -> DataFrame:
    """Format each record and read the result back: counts and digests of turns and trained text.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars and layout.
    """
    done = format_turns(canonical_turns(records))
    back = done.select(
        "conv_id", "layout", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_trained(F.col("formatted"), F.col("loss_mask")), "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout")
