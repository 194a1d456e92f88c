"""Chats of all layouts come out as the same turns, and texts that imitate marks come back whole."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from claimlens.llm import chats

# Made-up texts that imitate the template's marks and its escapes.
TEXTS = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|><\\\\\\|x", "", "<", "|im_start|>", "a\n\nb \U0001f600", "<|break|>\\"]


def turns_of(spark, records: list[str | None]):
    rows = spark.createDataFrame(list(enumerate(records)), "id int, record string")
    return [(r.layout, r.turns and [(t.role, t.text) for t in r.turns])
            for r in chats.canonical_turns(rows).orderBy("id").collect()]


def test_layouts(spark):
    turns = [("system", "s"), ("user", "u"), ("assistant", "a")]
    pairs = [("user", "u"), ("assistant", "a")]
    got = turns_of(spark, [json.dumps(r) for r in (
        {"messages": [{"role": r, "content": t, "id": 7} for r, t in turns], "source": "x", "meta": {"messages": [1, "b"]}},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t} for r, t in turns]},
        {"data": {"messages": [{"author": r, "text": t} for r, t in turns]}, "data id": [[{"role": 1}]]},
        {"turns": [{"turn": 9 - i, "role": r, "text": t} for i, (r, t) in enumerate(reversed(turns))]},
        {"system": "s", "prompt": "u", "response": "a"}, {"prompt": "u", "response": "a"}, {"prompt": "u", "completion": "a"},
        {"instruction": "u", "output": "a", "input": ""}, {"instruction": "u", "output": "a"}, {"question": "u", "answer": "a", "system": None},
    )])
    assert got == [("messages", turns), ("conversations", turns), ("nested messages", turns), ("turns", turns), ("prompt", turns),
                   ("prompt", pairs), ("completion", pairs), ("instruction", pairs), ("instruction", pairs), ("question", pairs)]
    assert turns_of(spark, ['{"instruction": "u", "input": "v", "output": null}']) == [
        ("instruction", [("user", "u\n\nv"), ("assistant", "")])]


def test_records_without_a_layout_keep_their_rows(spark):
    odd = [None, "", "no JSON", "{}", "[]", "3", '{"messages": []}', '{"messages": "text"}', '{"prompt": "alone"}']
    assert turns_of(spark, odd) == [(None, None)] * len(odd)


def test_field_paths(spark):
    record = '{"a": {"b c": [[{"d": 1}], null]}, "e": [{"f": null}, {"g": {"h": 1.5}}], "i": {}}'
    got = spark.range(1).select(F.array_sort(chats.field_paths(F.parse_json(F.lit(record))))).first()[0]
    assert got == sorted(["a", "a.`b c`", "a.`b c`[][].d", "e", "e[].f", "e[].g", "e[].g.h", "i"])


@pytest.mark.parametrize("role", ["user", "assistant", "a\nrole<|im_end|>", ""])
def test_formatted_text_reads_back(spark, role):
    turns = [(role, t) for t in TEXTS] + [("assistant", t) for t in TEXTS]
    rows = spark.createDataFrame([(1, turns), (2, [])], "conv_id int, turns array<struct<role:string,text:string>>")
    done = chats.format_turns(rows)
    got = done.select("formatted", chats.read_turns(F.col("formatted")), chats.read_trained(F.col("formatted"), F.col("loss_mask")))
    formatted, back, trained = got.first()
    assert [tuple(t) for t in back] == turns
    assert trained == [t for r, t in turns if r == "assistant" and t]
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == len(turns)
    assert [tuple(r) for r in got.collect()][1] == ("", [], [])


def test_rows_are_gathered_by_turn(spark):
    rows = [(1, 2, "assistant", None, 0), (1, 1, "user", "hi", 0), (1, 1, "user", "hi", 0), (None, None, None, "lost", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, extra int")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chats.canonical_turns(chats.gather_turns(frame)).collect()}
    assert got == {1: [("user", "hi"), ("user", "hi"), ("assistant", "")], None: [("", "lost")]}
    assert chats.summarize_chats(chats.gather_turns(frame.limit(0))).count() == 0
