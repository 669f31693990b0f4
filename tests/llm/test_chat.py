"""Chat layouts, and texts that come back from the template unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revpulse.llm import chat

# Made-up texts that look like the template's marks or like its escapes.
TRICKY = ["", None, "<|end|>", "a<|turn|>assistant\nno<|end|>", "<0 <1 <<|", "</s>[INST] ok [/INST]", "two\nlines", "é𝒳"]


def test_texts_come_back(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", t) for k, t in enumerate(TRICKY)] + [(2, None, None, "x"), (2, 0, "odd\n<role", "y"), (2, 0, "odd\n<role", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("note", F.lit(1))
    out = chat.turns_of(table).select("conv_id", chat.formatted(F.col("turns")).alias("f"))
    got = {r.conv_id: r for r in out.select("conv_id", chat.read_back(F.col("f.text")).alias("turns"), chat.learnt_text(F.col("f.segments")).alias("learnt"), "f").collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("user" if k % 2 else "assistant", t or "") for k, t in enumerate(TRICKY)]
    assert got[1].learnt == "".join(t or "" for t in TRICKY[::2])
    assert [(t.role, t.text) for t in got[2].turns] == [("", "x"), ("odd\n<role", "y"), ("odd\n<role", "y")]
    assert got[2].learnt == "" and got[1].f.text.count("<|turn|>") == len(TRICKY)


@pytest.mark.parametrize("schema, row, turns", [
    ("id int, messages array<struct<role:string,content:string>>", (1, [("user", "a"), ("assistant", "b")]), [("user", "a"), ("assistant", "b")]),
    ("id int, conversations array<struct<from:string,value:string,score:int>>", (1, [("human", "a", 1), ("gpt", "b", 2)]), [("user", "a"), ("assistant", "b")]),
    ("id int, instruction string, output string", (1, "a", "b"), [("user", "a"), ("assistant", "b")]),
    ("id int, instruction string, input string, output string", (1, "a", "c", "b"), [("user", "a\n\nc"), ("assistant", "b")]),
    ("id int, system string, prompt string, response string", (1, None, "a", "b"), [("user", "a"), ("assistant", "b")]),
    # Fields of a second layout beside a whole one.
    ("id int, prompt string, messages array<struct<role:string,content:string>>", (1, "a", [("user", "a"), ("assistant", "b")]), [("user", "a"), ("assistant", "b")]),
    ("id int, prompt string, instruction string, input string, output string", (1, "p", "a", "c", "b"), [("user", "a\n\nc"), ("assistant", "b")]),
    ("id int, system string, instruction string, output string", (1, "s", "a", "b"), [("system", "s"), ("user", "a"), ("assistant", "b")]),
    ("id int, system string, messages array<struct<role:string,content:string>>", (1, "s", [("system", "t"), ("user", "a")]), [("system", "t"), ("user", "a")]),
    ("id int, conv_id int, turn int, role string, text string, system string, prompt string", (1, 1, 0, "user", "a", "s", "a"), [("system", "s"), ("user", "a")]),
])
def test_layouts(spark, schema, row, turns):
    got = chat.turns_of(spark.createDataFrame([row], schema), key="id").first()
    assert [(t.role, t.text) for t in got.turns] == turns


def test_unknown_layout_and_empty_table(spark):
    with pytest.raises(ValueError, match="no mapping"):
        chat.turns_of(spark.createDataFrame([(1,)], "id int"), key="id")
    assert chat.turns_of(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
