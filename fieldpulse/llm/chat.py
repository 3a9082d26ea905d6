"""Chat transcripts as training text: one example per reply.

Every assistant turn becomes an example of its own. Its text holds all turns before the
reply as context and then the reply, and only the reply is trainable: the span from
``loss_start`` on, of ``loss_chars`` code points. Turns after the last reply, or of a
conversation without one, form a last example without a trainable part, so that the
examples hold everything that was said.

A turn is written as::

    <turn assistant>
    the text</turn>

Where a text itself has ``<turn`` or ``</turn``, a backslash is put behind the ``<``,
and one more where there are some already; readers take one away again. All other text
stays as it is. Roles are URL-encoded, which leaves plain words alone.

Everything is a column expression. Turns are brought together once, by conversation;
the examples are made and read without moving them again. As each example repeats its
context, the output grows with the square of a conversation's length, and a
conversation must fit into a row.

Defined cases: null texts and roles count as empty; turns stand by number, null first,
equal ones by role and text; repeated rows are turns of their own; rows without a
conversation id form one conversation; further columns of the table are left out; an
empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without anything that could be taken for the start or end of a turn."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows of (conv_id, turn, role, text): conv_id, example, is_last, text, loss_start, loss_chars."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform("said", lambda t: F.struct(t["role"].alias("role"), _header(t["role"]).alias("header"), escape(t["text"]).alias("body")))
    whole = F.transform("written", lambda t: F.concat(t["header"], t["body"], F.lit(END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("written")), lambda k: (k == F.size("written")) | (F.get("written", k - 1)["role"] == ASSISTANT))
    conversations = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(said)).alias("said"))
        .select("conv_id", written.alias("written"))
        .select("conv_id", "written", whole.alias("whole"))
        .select("conv_id", F.size("written").alias("n_turns"), "written", "whole", F.posexplode(ends).alias("example", "upto"))
    )
    reply, trains = F.get("written", F.col("upto") - 1), F.get("written", F.col("upto") - 1)["role"] == ASSISTANT
    context = F.array_join(F.slice("whole", F.lit(1), F.col("upto") - 1), "")
    parts = conversations.select(
        "conv_id", "example", (F.col("upto") == F.col("n_turns")).alias("is_last"), context.alias("context"), reply.alias("reply"), trains.alias("trains")
    )
    return parts.select(
        "conv_id",
        "example",
        "is_last",
        F.concat("context", "reply.header", "reply.body", F.lit(END)).alias("text"),
        F.when(F.col("trains"), F.length("context") + F.length("reply.header")).alias("loss_start"),
        F.when(F.col("trains"), F.length("reply.body")).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of (role, text)."""
    pieces = F.filter(F.split(text, END), lambda piece: piece != "")
    start = lambda piece: F.locate(">\n", piece)
    role = lambda piece: F.url_decode(F.substring(piece, F.lit(len("<turn ") + 1), start(piece) - len("<turn ") - 1))
    body = lambda piece: F.substring(piece, start(piece) + 2, F.length(piece))
    return F.transform(pieces, lambda piece: F.struct(role(piece).alias("role"), unescape(body(piece)).alias("text")))


def trainable_text(text: Column, start: Column, chars: Column) -> Column:
    """What a model learns from an example; empty where nothing is trainable."""
    return F.coalesce(unescape(F.substring(text, start + 1, chars)), F.lit(""))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation the ``turns``, the text that is ``learnt`` and the characters written, all read from its examples."""
    learnt = trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    read = examples.select("conv_id", "example", F.when(F.col("is_last"), F.col("text")).alias("longest"), learnt.alias("learnt"), F.length("text").alias("chars"))
    joined = read.groupBy("conv_id").agg(
        F.max("longest").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "learnt"))), lambda x: x["learnt"]), "").alias("learnt"),
        F.sum("chars").alias("formatted_chars"),
    )
    return joined.select("conv_id", read_turns(F.col("longest")).alias("turns"), "learnt", "formatted_chars")
