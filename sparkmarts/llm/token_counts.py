"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections apart gives other tokens at their edges, so each document is
encoded once and its tokens are mapped back to character spans. Spans and
sections are then joined as sorted intervals. A token that crosses a boundary
goes, by ``rule``, to the section of its first character ("first"), to the one
that holds most of its characters, the earlier on a tie ("most"), or to each by
its share of characters ("share"). Counts over sections always add up to the
document's.

Defined cases: a null or empty text has no tokens and no sections. Very long
texts are encoded whole. A token that ends inside a character, as byte-level
tokens may, owns that character if it holds its first byte. Extra columns pass through.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sparkmarts.sources.tables import read_table

#: The split pattern that belongs to GPT-2 style byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
RULES = ("first", "most", "share")
COUNTS = "struct<tokens:bigint,sections:array<struct<start:int,length:int,tokens:double>>>"

@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple:
    """The tokenizer of a rank file and the byte length of each token, made once per process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section: sorted token spans joined with the sections between ``bounds``."""
    count = len(bounds) - 1
    first = np.clip(np.searchsorted(bounds, starts, "right") - 1, 0, count - 1)
    last = np.clip(np.searchsorted(bounds, np.maximum(ends, starts + 1), "left") - 1, first, count - 1)
    inside = first == last
    if rule == "first":
        return np.bincount(first, minlength=count).astype(float)
    total = np.bincount(first[inside], minlength=count).astype(float)
    for token in np.flatnonzero(~inside):
        held = np.arange(first[token], last[token] + 1)
        share = np.minimum(bounds[held + 1], ends[token]) - np.maximum(bounds[held], starts[token])
        if rule == "most":
            total[held[share.argmax()]] += 1
        else:
            total[held] += share / share.sum()
    return total


def counts_udf(ranks: Broadcast, rule: str):
    kind = pa.struct([("tokens", pa.int64()), ("sections", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("tokens", pa.float64())])))])

    @F.arrow_udf(COUNTS)
    def counts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        tokenizer, lengths = encoder(ranks.value)
        out = []
        for text, cut in zip(texts, cuts):
            text = text.as_py()
            if not text:
                out.append({"tokens": 0, "sections": []})
                continue
            tokens = np.asarray(tokenizer.encode_to_numpy(text, disallowed_special=()), np.int64)
            # Characters that start before each byte; a token's bytes are the text's own.
            begun = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)])
            ends = np.cumsum(lengths[tokens])
            bounds = np.unique(np.clip(np.array([0, *(cut.as_py() or []), len(text)]), 0, len(text)))
            total = attribute(begun[ends - lengths[tokens]], begun[ends], bounds, rule)
            out.append({"tokens": len(tokens), "sections": [
                {"start": a, "length": b - a, "tokens": t} for a, b, t in zip(bounds[:-1].tolist(), bounds[1:].tolist(), total.tolist())]})
        return pa.array(out, kind)

    return counts


def with_token_counts(docs: DataFrame, ranks_path: str, cuts, text_column: str = "text", rule: str = "most", column: str = "counts") -> DataFrame:
    """``docs`` with the tokens of each text and of its sections.

    ``cuts`` is an array column of the characters at which a new section starts,
    counted from 0. ``ranks_path`` is a rank file on the driver; its bytes go to the tasks.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.withColumn(column, counts_udf(ranks, rule)(F.col(text_column), cuts))


def joined_fields(docs: DataFrame, fields: Sequence[str], separator: str = "\n") -> DataFrame:
    """``docs`` with all ``fields`` in one ``text`` and the ``cuts`` where each next field starts; a separator belongs to the field before."""
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    lengths = [F.length(v) + len(separator) for v in values[:-1]]
    return docs.withColumns({"text": F.concat_ws(separator, *values), "cuts": F.array(*[sum(lengths[1:i + 1], lengths[0]) for i in range(len(lengths))]).cast("array<int>")})


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def line_cuts(texts: pa.Array) -> pa.Array:
    """Where each line after the first starts; a line end belongs to its line. A null text has no lines."""
    ends = [np.flatnonzero(np.frombuffer((text.as_py() or "").encode("utf-32-le"), "<u4") == ord("\n")) for text in texts]
    return pa.array([(e + 1).astype(np.int32) for e in ends], pa.list_(pa.int32()))


def line_token_counts(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines: doc_id, tokens, sections (start, length, tokens).

    ``ranks_path`` defaults to the multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, path, line_cuts(F.col("text"))).select("doc_id", "counts.*")
