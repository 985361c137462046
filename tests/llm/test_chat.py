"""Chat formatting: round trip, loss flags and turn order. All chat turns are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tillstar.llm.chat import INSTRUCTIONS, Template, Turn, format_chats, read_turns

_COLUMNS = "conv_id long, turn long, role string, text string, formatted int"


def test_any_text_is_read_back(spark):
    rng = random.Random(9)
    marks = [*INSTRUCTIONS.marks(), "\\", "\\\\", "[", "</", "s>", "\n", "é😀", "$1", "hello"]
    rows = [(c, t, rng.choice(["system", "user", "assistant", "tool", "[SAYS]", None]),
             None if rng.random() < 0.1 else "".join(rng.choice(marks) for _ in range(rng.randrange(8))), 1)
            for c in range(80) for t in range(rng.randrange(1, 9))]
    got = format_chats(spark.createDataFrame(rows, _COLUMNS)).withColumn("turns", read_turns(F.col("formatted"))).collect()
    assert len(got) == 80
    for r in got:
        want = [(role or "", text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == want
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for role, _ in want)


def test_role_order(spark):
    orders = {1: "sua", 2: "uaua", 3: "au", 4: "uu", 5: "us", 6: "ua?", 7: "u", 8: "sa"}
    names = {"s": "system", "u": "user", "a": "assistant", "?": None}
    rows = [(c, i, names[k], "x", 0) for c, order in orders.items() for i, k in enumerate(order)]
    got = {r.conv_id: r.in_order for r in format_chats(spark.createDataFrame(rows[::-1], _COLUMNS)).collect()}
    assert [c for c, fine in sorted(got.items()) if fine] == [1, 2]


def test_repeated_rows_null_turns_and_no_rows(spark):
    rows = [(None, None, "user", "b", 0), (None, 1, "user", "a", 0), (None, 1, "user", "a", 0)]
    frame = spark.createDataFrame(rows, _COLUMNS)
    assert format_chats(frame).first().formatted == "[INST]b[/INST][INST]a[/INST][INST]a[/INST]"
    assert format_chats(frame.limit(0)).collect() == []


def test_ambiguous_marks_are_refused():
    with pytest.raises(ValueError):
        Template({"user": Turn("<u>", "<u>x")}, Turn("[r]", "[/r]"), "[n]", {}, ())
