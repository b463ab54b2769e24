"""Collocations: phrases of 2 to 4 words that occur far more often than their parts alone would.

Frequent phrases are mined by their length. A phrase is frequent only if its parts are,
so longer phrases are counted after shorter ones, and only those with frequent parts.
Each shard of the texts counts them by hash, and the counts of all shards are added up. What is
frequent reaches the workers as a bitmap of fixed size. Phrases that pass it by chance, or
share a hash, fall short when the frequent phrases are spelled out and counted exactly.

Texts are split into pieces at punctuation and line breaks, and pieces into words
at spaces and tabs; no phrase crosses a piece. Letters A-Z are lower-cased.

Defined cases: null and empty texts have no words, texts without a language belong
to ``und``, repeated rows count each time, an empty table gives no rows, and extra
columns aren't read. Very long texts are read whole, in memory that grows with one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkmarts.llm.code_ranges import by_range, codes_of, dealt, unpacked
from sparkmarts.llm.hash_bitmap import among, share_bitmap, slots
from sparkmarts.llm.text_arrays import mix, powers
from sparkmarts.llm.workspace import Workspace, short_lived_shuffles
from sparkmarts.sources.tables import read_table

SUPPORT, LONGEST, COVERED_PERCENT, TOP = 30, 4, 80, 2000
SCALE = 2_000_000
#: Text of a shard, of a chunk that is read at once, and of those whose phrases make up a range.
SHARD_BYTES, CHUNK_BYTES, RANGE_BYTES = 16 << 20, 1 << 20, 8 << 20
BITMAP_BITS = 26
UNKNOWN = "und"
STEP = np.uint64(0xD6E8FEB86659FD93)

# What each byte is: part of a word, a gap between words, or the end of a piece.
WORD, GAP, STOP = range(3)
KIND = np.full(256, WORD, np.uint8)
KIND[list(b" \t")] = GAP
KIND[list(b".,;:!?\n\x0b\x0c\r")] = STOP


class Words:
    """Hash, place, and number of words left in its piece (at most LONGEST) of every word of some texts."""

    def __init__(self, texts: list[bytes]):
        # The line breaks between texts end their last pieces.
        self.data = b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.data, np.uint8)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data = data.tobytes()
        solid = KIND[data] == WORD
        edges = np.flatnonzero(np.diff(solid, prepend=False))
        self.starts, self.stops = edges[::2], edges[1::2]
        up, down = powers(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
        self.hashes = mix((total[self.stops] - total[self.starts]) * down[self.starts])
        piece = np.cumsum(KIND[data] == STOP)[self.starts]
        self.left = np.ones(len(piece), np.uint8)
        for size in range(1, LONGEST):
            self.left[:-size][piece[size:] == piece[:-size]] = size + 1


def phrase_hashes(hashes: np.ndarray, left: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases of ``size`` words, and the position of their first words."""
    at = np.flatnonzero(left >= size)
    total, factor = hashes[at].copy(), int(STEP)
    for k in range(1, size):
        total += hashes[at + k] * np.uint64(factor)
        factor = factor * int(STEP) % (1 << 64)
    return mix(total + np.uint64(size)), at


def by_language(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, in lots of about ``limit`` bytes."""
    lot, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            data = text.encode()
            lot.setdefault(lang, []).append(data)
            size += len(data)
            if size >= limit:
                yield lot
                lot, size = {}, 0
    if lot:
        yield lot


def chunks(texts: list[bytes]) -> Iterator[Words]:
    """The words of some texts, read in chunks of whole texts. ``texts`` is emptied, so that what is read leaves the memory."""
    some, size = [], 0
    while texts:
        text = texts.pop()
        some.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield Words(some)
            some, size = [], 0
    if some:
        yield Words(some)


def salt(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def phrase_codes(phrases: np.ndarray, lang: str) -> np.ndarray:
    return codes_of(phrases ^ salt(lang))


def phrase_slots(phrases: np.ndarray, lang: str) -> np.ndarray:
    return slots(phrase_codes(phrases, lang), BITMAP_BITS)


def count_phrases(shorter: Broadcast | None, size: int, ranges: int):
    """Texts -> codes of phrases with their counts in a shard; with ``shorter``, only of those whose parts are frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in by_language(batches, SHARD_BYTES):
            codes = []
            for lang, texts in lot.items():
                for words in chunks(texts):
                    found, at = phrase_hashes(words.hashes, words.left, size)
                    if shorter:
                        part, start = phrase_hashes(words.hashes, words.left, size - 1)
                        known = np.zeros(len(words.hashes), bool)
                        known[start] = among(shorter, phrase_slots(part, lang))
                        found = found[known[at] & known[at + 1]]
                    codes.append(phrase_codes(found, lang))
            codes, counts = np.unique(np.concatenate(codes), return_counts=True)
            yield dealt(ranges, codes, counts=counts.astype(np.int32))
    return run


def frequent_slots(support: int):
    """Codes of a range with their counts -> slots of those that are frequent."""
    def answer(table: pa.Table) -> pa.RecordBatch:
        codes, counts = unpacked(table["codes"], np.uint64), unpacked(table["counts"], np.int32)
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        total = np.add.reduceat(counts, first, dtype=np.int64)
        return pa.RecordBatch.from_pydict({"slot": slots(codes[first[total >= support]], BITMAP_BITS)})
    return answer


def spell_phrases(frequent: list[Broadcast]):
    """Texts -> (lang, size, phrase, count) of the frequent phrases of each size; size 0 counts all words of the language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in by_language(batches, SHARD_BYTES):
            for lang, texts in lot.items():
                read = list(chunks(texts))
                offsets = np.cumsum([0, *(len(w.data) for w in read)])
                data, hashes, left = b"".join(w.data for w in read), np.concatenate([w.hashes for w in read]), np.concatenate([w.left for w in read])
                starts, stops = (np.concatenate([getattr(w, side) + at for w, at in zip(read, offsets)]) for side in ("starts", "stops"))
                sizes, phrases, counts = [0], [b""], [len(hashes)]
                for size in range(1, LONGEST + 1):
                    found, at = phrase_hashes(hashes, left, size)
                    good = np.flatnonzero(among(frequent[size - 1], phrase_slots(found, lang)))
                    _, first, times = np.unique(found[good], return_index=True, return_counts=True)
                    at = at[good[first]]
                    phrases += [b" ".join(data[a:b].split()) for a, b in zip(starts[at].tolist(), stops[at + size - 1].tolist())]
                    counts += times.tolist()
                    sizes += [size] * len(at)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(sizes)), "size": pa.array(sizes, pa.int32()),
                                                  "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "count": pa.array(counts, pa.int64())})
    return run


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """(lang, size, phrase, count) of all phrases of 1 to LONGEST words with at least ``support`` occurrences; size 0 is the language's words."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    frequent: list[Broadcast] = []
    with short_lived_shuffles(docs.sparkSession):
        for size in range(1, LONGEST + 1):
            read = count_phrases(frequent[-1] if frequent else None, size, ranges)
            frequent.append(share_bitmap(by_range(texts, ranges, read, frequent_slots(support), "slot long", "counts"), BITMAP_BITS))
    spelled = texts.mapInArrow(spell_phrases(frequent), "lang string, size int, phrase string, count long")
    return spelled.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= support) | (F.col("size") == 0))


def exact(count: Column | str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase; ``l`` and ``r`` count the two parts of its weakest cut, and
    the score is ``a`` per mean count of them, in millionths. Phrases that mostly occur as
    part of a longer frequent phrase are left out. ``n`` counts the language's words.
    """
    work = Workspace(docs.sparkSession, "phrases")
    counted = work.save(frequent_phrases(docs, support), "counted")
    parts = counted.where("size > 0")
    longer = parts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cut = longer.select("lang", "phrase", "words", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    score = F.expr(f"cast({SCALE} as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = longer.where("size > 2").select("lang", "words", "count", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner_size"), "size")
    inner = inner.select("lang", "words", "count", "inner_size", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1)).alias("start"))
    covered = inner.groupBy("lang", part(F.col("start"), F.col("inner_size")).alias("phrase")).agg(F.max("count").alias("within"))

    kept = weakest.join(covered, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * exact("within") < COVERED_PERCENT * exact("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = counted.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
