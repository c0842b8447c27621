"""Chat formatting: one training example per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only its reply carries loss.  Turns after the last reply, and
conversations without one, are kept in a final example without loss, so the
examples hold every turn of every conversation.

A turn is written as ``<|role|>``, a line break, the text, ``<|end|>`` and a line
break.  Control strings inside texts (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) get a guard character after their first sign; where guards already
stand there, one more is added, so removing one restores the text exactly.

Defined results for odd input: rows are ordered by turn, role and text, and
repeated rows are turns of their own; a null text or role counts as empty; extra
columns are ignored.  A conversation is assembled in one row, since each of its
examples holds it in one piece; examples are written out one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GUARD = "␛"
#: What makes a control string of a preceding < or [.
_REST = r"(?=\||/?s>|/?INST\])"
_TURN = r"(?s)^<\|(.*?)\|>\n(.*)$"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])({GUARD}*){_REST}", f"$1{GUARD}$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){GUARD}({GUARD}*){_REST}", "$1$2")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), rf"\|({GUARD}*)(?=>)", f"|{GUARD}$1")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, rf"\|{GUARD}({GUARD}*)(?=>)", "|$1"))


def examples(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) to examples.

    Columns: conv_id, example (from 1), text, loss_start and loss_chars (the
    characters of ``text`` that carry loss, from 0), last (whether the example
    ends the conversation).
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "conv_id", F.col("rows.role").alias("roles"), F.transform("rows", lambda r: F.concat(
            F.lit("<|"), _escape_role(r["role"]), F.lit("|>\n"), escape(r["text"]), F.lit("<|end|>\n"))).alias("turns"))
    size = F.size("roles")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (F.get("roles", i - 1) == "assistant") | (i == size))
    each = whole.select("conv_id", "roles", "turns", F.posexplode(ends).alias("example", "upto"))
    head, tail = F.length(F.lit("<|assistant|>\n")), F.length(F.lit("<|end|>\n"))
    reply = F.get("roles", F.col("upto") - 1) == "assistant"
    size_of_reply = F.length(F.get("turns", F.col("upto") - 1)) - head - tail
    text = F.array_join(F.slice("turns", F.lit(1), F.col("upto")), "")
    return each.select(
        "conv_id", (F.col("example") + 1).alias("example"), text.alias("text"),
        F.when(reply, size_of_reply).otherwise(0).alias("loss_chars"),
        (F.col("upto") == size).alias("last")).select(
        "conv_id", "example", "text", (F.length("text") - tail - F.col("loss_chars")).alias("loss_start"),
        "loss_chars", "last")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from its examples: what was formatted and what carries loss.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break per turn), loss_chars and loss_sha256 (of the unescaped text under
    the loss mask), formatted_chars (of all examples).
    """
    masked = formatted.select(
        "conv_id", "example", F.length("text").cast("long").alias("size"),
        unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))).alias("reply"),
        F.when(F.col("last"), F.col("text")).alias("whole"))
    whole = masked.groupBy("conv_id").agg(
        F.sum("size").alias("formatted_chars"), F.max("whole").alias("whole"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "reply")))["reply"], "").alias("loss"))
    turns = F.filter(F.split("whole", r"<\|end\|>\n"), lambda t: t != "")
    told = F.transform(turns, lambda t: F.concat(
        _unescape_role(F.regexp_extract(t, _TURN, 1)), F.lit("\n"), unescape(F.regexp_extract(t, _TURN, 2)), F.lit("\n")))
    return whole.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"), "formatted_chars")
