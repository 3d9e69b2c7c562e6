r"""Chat conversations as training text, with typed content parts.

A message holds an ordered list of parts.  Text parts are written out; image,
audio and document parts leave a placeholder such as ``<|image|>``, and an
attachment records what it stands for and how many tokens it takes once
expanded.  Turns look like::

    <|im_start|>role
    text<|im_end|>

A control string inside a text cannot end or start a turn: ``<|`` is written as
``<\|``, and text that already has backslashes there gets one more, so reading
back restores it exactly.  Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TYPE = ("array<struct<type:string,text:string,uri:string,width:int,height:int,"
             "seconds:double,pages:int>>")
PATCH = 28                # pixels covered by one image token, on each side
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def text_parts(text: Column) -> Column:
    """Content holding one text part; a null text is an empty one."""
    return F.array(F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
        *[F.lit(None).alias(x) for x in ("uri", "width", "height", "seconds", "pages")]
    )).cast(PART_TYPE)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_written(role: Column) -> Column:
    """A role on one line: its backslashes and line breaks are spelled out."""
    return escaped(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")),
                             F.lit("\n"), F.lit("\\n")))


def _role_read(role: Column) -> Column:
    pieces = F.split(unescaped(role), r"\\\\")
    return F.array_join(F.transform(pieces, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))),
                        "\\")


def _expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes; one whose size is unknown takes one."""
    image = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    return F.greatest(F.lit(1), F.coalesce(
        F.when(part["type"] == "image", image)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"] * TOKENS_PER_PAGE), F.lit(1))).cast("long")


def _visited(part: Column) -> Column:
    """What a part leaves in the text.  An unknown type leaves ``<|file|>``."""
    kind = F.coalesce(part["type"], F.lit("text"))
    return (F.when(kind == "text", escaped(F.coalesce(part["text"], F.lit(""))))
            .when(kind.isin("image", "audio", "document"), F.concat(F.lit("<|"), kind, F.lit("|>")))
            .otherwise(F.lit("<|file|>")))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from messages (conv_id, turn, role, content).

    ``formatted`` is the text, ``loss_spans`` the code points of the assistant
    texts in it (start, length), and ``attachments`` the other parts in order.
    Turns with equal numbers follow each other by role and text.  Null content
    is an empty text, and null parts are skipped.
    """
    parts = F.filter(F.coalesce("content", F.array().cast(PART_TYPE)), lambda p: p.isNotNull())
    files = F.transform(F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("text")) != "text"),
                        lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"),
                                           _expanded_tokens(p).alias("n_tokens")))
    turns = messages.select(
        "conv_id", F.struct(
            "turn", _role_written(F.col("role")).alias("role"),
            F.array_join(F.transform(parts, _visited), "").alias("body"),
            files.alias("files")).alias("t"))
    joined = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    head = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"))
    spans = F.aggregate(
        "t", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>")
                      .alias("spans")),
        lambda seen, t: F.struct(
            (seen["at"] + F.char_length(head(t)) + F.char_length(t["body"]) + len(END)).alias("at"),
            F.when(t["role"] == "assistant", F.array_append(seen["spans"], F.struct(
                (seen["at"] + F.char_length(head(t))).alias("start"),
                F.char_length(t["body"]).alias("length"))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    return joined.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: F.concat(head(t), t["body"], F.lit(END))), "")
        .alias("formatted"),
        spans.alias("loss_spans"),
        F.flatten(F.transform("t", lambda t: t["files"])).alias("attachments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` (role, text) and ``loss_text``, recovered from the formatted text."""
    blocks = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda _, i: i > 0)
    turn = lambda block: F.struct(
        _role_read(F.substring_index(block, "\n", 1)).alias("role"),
        unescaped(F.substring(
            block, F.char_length(F.substring_index(block, "\n", 1)) + 2,
            F.char_length(block) - F.char_length(F.substring_index(block, "\n", 1)) - 1 - len(END)
        )).alias("text"))
    loss = F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select("*", F.transform(blocks, turn).alias("turns"),
                            F.array_join(loss, "").alias("loss_text"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Formats every conversation, reads it back and sums up what was read."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(formatted_conversations(messages)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"))
