"""Formatting conversations of typed content parts into training text.

A turn's content is a list of parts (type, text, ref, units). Text is written
out with every control string in it made inert; an image, audio or document
part becomes a placeholder, and its reference and expanded token count are
recorded in order. ``<|turn|>role<|text|>content<|end|>`` marks a turn. The
escape is a backslash: doubled where the text has one, and put after the first
character of a control string, so that removing it gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,ref:string,units:bigint>>"
#: Tokens that one unit of an attachment stands for: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
# What starts a control string here or in other common chat templates.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """A plain text as content of one text part."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), null.cast("string").alias("ref"),
                            null.cast("bigint").alias("units"))).cast(PARTS)


def _written(parts: Column) -> Column:
    """The parts in writing; neighbouring texts are escaped as one, since a control string may begin in one and end in the next."""
    begin = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def add(state: Column, part: Column) -> Column:
        mark = F.concat(state["done"], escaped(state["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        text = F.concat(state["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(part["type"].isin(*TOKENS_PER_UNIT), F.struct(mark.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(state["done"].alias("done"), text.alias("text")))

    return F.aggregate(parts, begin, add, lambda state: F.concat(state["done"], escaped(state["text"])))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns ``formatted``; ``loss_spans``, the (start, length) in characters,
    from 1, of the trained role's contents; and ``attachments``, each with its
    type, ref and token count in order. Turns are ordered by turn number, null
    first, ties by role and content; repeated rows stay. A null role or text is
    empty; parts of an unknown type count as text. Other columns are not read.
    """
    tokens = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    attached = F.transform(F.filter("parts", lambda p: p["type"].isin(*TOKENS_PER_UNIT)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * tokens[p["type"]]).alias("tokens")))
    head = F.concat(F.lit("<|turn|>"), escaped(F.col("role")), F.lit("<|text|>"))
    content = F.coalesce(_written(F.col("parts")), F.lit(""))
    rows = turns.select("conv_id", F.struct(
        "turn", "role", head.alias("head"), content.alias("content"),
        F.coalesce(attached, F.array()).alias("attached")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    no_spans = F.array().cast("array<struct<start:int,length:int>>")

    def with_span(state: Column, turn: Column) -> Column:
        start, length = state["at"] + F.length(turn["head"]), F.length(turn["content"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + F.lit(len("<|end|>"))).alias("at"),
                        F.when(turn["role"] == trained_role, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit("<|end|>"))), "")
        .alias("formatted"),
        F.aggregate("turns", F.struct(F.lit(1).alias("at"), no_spans.alias("spans")), with_span)["spans"]
        .alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"))


def parse_formatted(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, read back from its marks."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(t, "<|text|>", 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, "<|text|>", -1), "<|end|>", 1)).alias("text")))


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Per conversation of plain texts: digests of its turns and trained text as read back from the output."""
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), s["start"], s["length"]))), "")
    return (formatted.withColumn("turns", parse_formatted(F.col("formatted"))).withColumn("learnt", learnt)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
