r"""Chat training examples: one for each assistant turn.

An example holds all turns before the reply as context and the reply itself;
only the reply is trained on.  Turns are written as

    <|start|>role<|text|>text<|end|>

A backslash after its first character breaks every control string that a role
or text holds itself, and backslashes are doubled, so texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# Backslashes, and first characters of control strings of this and other chat templates.
_CONTROL = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(column: Column) -> Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), _CONTROL, r"$0\\")


def unescape(column: Column) -> Column:
    # Every inserted backslash follows the character it was added for.
    return F.regexp_replace(column, r"([<\[\\])\\", "$1")


def training_examples(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) as training examples.

    Returns ``conv_id``, ``example`` (from 0), ``formatted``, ``loss_start``
    and ``loss_length`` (characters of ``formatted`` that are trained on,
    escaped) and ``last``.  Turns after the last reply go into a closing
    example with nothing to train on, so no turn is lost.  Null roles and texts
    are empty; turns with equal numbers are ordered by role, then text.  A
    conversation is one training text, so its turns meet in one row.
    """
    turns = conversations.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("reply"))).alias("turns"))
    ends = written.withColumn("ends", F.expr(
        "filter(sequence(1, size(turns)), i -> turns[i - 1].reply OR i = size(turns))"))
    examples = ends.select("conv_id", "turns", F.size("ends").alias("n"), F.posexplode("ends").alias("example", "end"))
    return examples.selectExpr(
        "conv_id", "example",
        f"array_join(transform(slice(turns, 1, end), t -> concat(t.head, t.body, '{END}')), '') AS formatted",
        "turns[end - 1].reply AS reply", "length(turns[end - 1].body) AS size", "example = n - 1 AS last",
    ).selectExpr("conv_id", "example", "formatted", f"length(formatted) - {len(END)} - size AS loss_start",
                 "if(reply, size, 0) AS loss_length", "last")


def read_back(examples: DataFrame) -> DataFrame:
    """Recover each conversation from its examples: (conv_id, turns, trained, formatted_chars).

    ``turns`` holds role and text of every turn, ``trained`` the text under the
    loss masks of all examples, in order.
    """
    parts = examples.select(
        "conv_id", "example", F.length("formatted").cast("long").alias("chars"),
        F.when(F.col("last"), F.col("formatted")).alias("whole"),
        unescape(F.expr("substring(formatted, loss_start + 1, loss_length)")).alias("trained"))
    joined = parts.groupBy("conv_id").agg(
        F.sum("chars").alias("formatted_chars"), F.max("whole").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", "trained"))).alias("trained"))
    pieces = F.slice(F.split("whole", r"<\|end\|>"), F.lit(1), F.size(F.split("whole", r"<\|end\|>")) - 1)
    return joined.select(
        "conv_id", F.transform(pieces, lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), TEXT, 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"))).alias("turns"),
        F.array_join(F.transform("trained", lambda s: s["trained"]), "").alias("trained"), "formatted_chars")
