"""Chat examples: what they teach, and that everything said can be read back.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from fieldpulse.llm import chat, queries

MARKS = r"</turn> <turn user> <\/turn <\\turn \</turn> <turn" + "\n</turn>\n<"
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Rain?"), (1, 2, "assistant", "Yes."), (1, 3, "user", "Wind?"), (1, 4, "assistant", "No."),
    (2, 0, "user", MARKS), (2, 1, "assistant", MARKS), (2, 2, "user", ""),
    (3, 0, "user", "anyone?"),
    (4, 0, "assistant", None), (4, None, "odd role>\n", "x\n"), (4, 7, None, "日本 🎉"), (4, 7, "assistant", "日本 🎉"), (4, 7, "assistant", "日本 🎉"),
    (5, 0, "assistant", "word " * 50_000),
]


def conversations(spark, rows=TURNS):
    return spark.createDataFrame([(*r, "kept out", 3) for r in rows], "conv_id long, turn long, role string, text string, said string, example int")


def test_every_reply_is_an_example_with_all_before_it_as_context(spark):
    rows = chat.reply_examples(conversations(spark).where("conv_id in (1, 3)")).orderBy("conv_id", "example").collect()
    first = "<turn system>\nBe brief.</turn>\n<turn user>\nRain?</turn>\n<turn assistant>\nYes.</turn>\n"
    second = first + "<turn user>\nWind?</turn>\n<turn assistant>\nNo.</turn>\n"
    assert [r["text"] for r in rows] == [first, second, "<turn user>\nanyone?</turn>\n"]
    assert [r["text"][r["loss_start"] :][: r["loss_chars"]] for r in rows[:2]] == ["Yes.", "No."]
    assert (rows[2]["loss_start"], rows[2]["loss_chars"]) == (None, 0)


def test_examples_read_back_to_what_was_said(spark):
    said = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(conv, []).append((role or "", text or ""))
    read = {r["conv_id"]: r for r in chat.read_back(chat.reply_examples(conversations(spark))).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in read.items()} == said
    assert {c: r["learnt"] for c, r in read.items()} == {c: "".join(x for role, x in turns if role == "assistant") for c, turns in said.items()}


def test_escaping_is_reversible_and_leaves_other_text_alone(spark):
    texts = spark.createDataFrame([(MARKS,), ("a < b </b> \\ <\\\\x",), ("",)], "text string")
    escaped = texts.withColumn("escaped", chat.escape(F.col("text")))
    assert escaped.where(F.col("escaped").rlike("</?turn") | (chat.unescape(F.col("escaped")) != F.col("text"))).isEmpty()
    assert escaped.where("escaped = text").count() == 2


def test_digests_of_a_conversation_and_of_none(spark):
    turns = conversations(spark)
    row = queries.format_conversations(turns.where("conv_id = 1")).first()
    said = "system\nBe brief.\nuser\nRain?\nassistant\nYes.\nuser\nWind?\nassistant\nNo.\n"
    assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (5, 7, hashlib.sha256(b"Yes.No.").hexdigest())
    assert queries.format_conversations(turns.limit(0)).count() == 0
