"""Chat transcripts as one training text per conversation, with typed content parts.

A turn's content is a list of parts: text, image, audio or document. The parts
are visited in order and flattened: text is escaped, and an attachment becomes a
numbered placeholder whose reference and expanded token count are recorded.

The template wraps each turn as ``<|turn|>role<|says|>text<|end|>``. Escaping
puts a backslash before every backslash and every ``|`` of a text, so no control
string can arise from texts, and ``read_turns`` restores them. Placeholders read
``<|part:image|>``; the nth placeholder stands for the nth attachment.

Defined cases: a null role, text or reference is empty; a turn without parts is
kept with an empty text; unknown part types are placeholders of their own type
with no extra tokens. Turns are ordered by number, nulls first; turns that share
a number are ordered by role and content, and repeated rows are kept. Rows with
a null conversation id are one conversation. Extra columns are not read. Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

#: Tokens that one attachment takes in the model's input.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TURN_PATTERN = r"(?s)<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A plain text as the only content part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref")))


def format_conversations(turns: DataFrame, expanded: Mapping[str, int] = EXPANDED_TOKENS, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, turn, role, parts) -> one row per conversation: conv_id, formatted, loss_spans, attachments.

    ``parts`` is an array of (type, text, ref). ``loss_spans`` are the (start, length)
    in characters, from 1, of the texts of ``trained_role`` in ``formatted``.
    ``attachments`` are (number, type, ref, tokens) in the order of their placeholders.
    """
    tokens = F.create_map(*[F.lit(x) for pair in expanded.items() for x in pair])
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    whole = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).alias("said"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns")))

    def kind(part: Column) -> Column:
        return F.coalesce(part["type"], F.lit("unknown"))

    def visit(part: Column) -> Column:
        return F.when(kind(part) == "text", escape(part["text"])).otherwise(F.concat(F.lit("<|part:"), escape(kind(part)), F.lit("|>")))

    attached = F.filter(F.flatten(F.col("turns.parts")), lambda p: kind(p) != "text")
    said = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)).alias("head"),
        F.array_join(F.transform(t["parts"], visit), "").alias("body"), (t["role"] == trained_role).alias("trained")))
    spans = F.reduce(
        "said", F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda so_far, t: F.struct(
            (so_far["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.when(t["trained"], F.concat(so_far["spans"], F.array(F.struct(
                (so_far["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))).otherwise(so_far["spans"]).alias("spans")),
        lambda so_far: so_far["spans"])
    return (whole.withColumn("said", said).select(
        "conv_id", F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"), F.transform(attached, lambda p, i: F.struct(
            (i + 1).alias("number"), kind(p).alias("type"), p["ref"].alias("ref"),
            F.coalesce(F.try_element_at(tokens, kind(p)), F.lit(0)).alias("tokens"))).alias("attachments")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation, with its texts as they were."""
    found = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), F.lit(1)).alias("role"),
                         F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), F.lit(2)).alias("text"))
    return F.transform(found, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain (conv_id, turn, role, text) messages and sum up what can be read back from the result.

    Per conversation: n_turns, turns_sha256 over role, newline, text, newline of
    each turn; loss_chars and loss_sha256 of the unescaped text under the loss
    mask; formatted_chars.
    """
    done = format_conversations(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"], s["length"]))), "")
    return (done.select("conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
