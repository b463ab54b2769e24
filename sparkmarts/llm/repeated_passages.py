"""Passages that repeat across documents, found on a compacted De Bruijn graph of words.

Every window of WINDOW words is an edge from its first to its last WINDOW - 1 words.
Windows that occur once are left out. In the rest, a node through which every text
passes the same way lies inside an unbranched path; all other nodes cut. So each text
can be read as a few paths, and texts that share a window share its whole path. Where
the paths with equal first edges meet, each learns of an earlier document that has it.
A lot of texts first settles the paths that repeat within it, and sends each path on
once, so that a passage in very many texts burdens no worker.

Two questions go to all texts: which windows occur again, and which nodes cut. Their
answers are bitmaps of fixed size. A bitmap may say yes by chance, which adds a window
or a cut in every text alike and changes no result.

Words are runs of characters other than ASCII white space. Nodes are compared by 64-bit
hashes, edges by two of them.

Defined cases: null, empty and short texts have no windows. Rows without an id keep all
their words and are no source for others. Rows that share an id count as one document, whose
windows don't repeat each other; equal rows give equal results. Extra columns aren't read.
Very long texts are read whole, in memory that grows with one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sparkmarts.llm.code_ranges import by_range, codes_of, dealt, unpacked
from sparkmarts.llm.hash_bitmap import codes_among, part_of_bitmap, share_bitmap
from sparkmarts.llm.text_arrays import STEP, chunks, mix, word_hashes
from sparkmarts.llm.workspace import Workspace, short_lived_shuffles
from sparkmarts.sources.tables import read_table

WINDOW = 13
#: Bits of a bitmap: at most these, fewer for a small volume of text.
BITMAP_BITS = 28
LOT_BYTES, RANGE_BYTES = 16 << 20, 16 << 20
#: What is known of a path: its first edge by code and first node, the text that it is in, and where.
PATH = {"codes": np.uint64, "nodes": np.uint64, "docs": np.int64, "versions": np.int32, "places": np.int32, "windows": np.int32}
SPAN = "doc long, version int, place int, windows int, source long, source_place int"
KEPT = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string")


class Edges:
    """The windows of a chunk of texts that may occur elsewhere."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, repeated: Broadcast | None = None, bits: int = BITMAP_BITS):
        words, self.bounds = word_hashes(data, offsets)
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(words))
        self.nodes = np.zeros(max(0, len(words) - WINDOW + 2), np.uint64)
        factor = 1
        for k in range(WINDOW - 1):
            self.nodes += words[k:k + len(self.nodes)] * np.uint64(factor)
            factor = factor * int(STEP) % (1 << 64)
        self.nodes = mix(self.nodes)
        self.at = np.flatnonzero(left >= WINDOW)
        self.hashes = mix(self.nodes[self.at] * STEP + self.nodes[self.at + 1])
        if repeated is not None:
            some = codes_among(repeated, codes_of(self.hashes), bits)
            self.at, self.hashes = self.at[some], self.hashes[some]

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Every node next to an edge, with a hash of the edges into and out of it, 0 where one is missing."""
        follows = np.diff(self.at, prepend=-2) == 1
        through = np.where(follows, mix(np.roll(self.hashes, 1) * STEP + self.hashes) >> np.uint64(16) | np.uint64(1), np.uint64(0))
        last = np.flatnonzero(~np.append(follows[1:], False))
        return (np.concatenate([self.nodes[self.at], self.nodes[self.at[last] + 1]]),
                np.concatenate([through, np.zeros(len(last), np.uint64)]))

    def paths(self, cuts: Broadcast, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The first edge of each path, and its number of edges."""
        first = np.flatnonzero((np.diff(self.at, prepend=-2) != 1) | codes_among(cuts, codes_of(self.nodes[self.at]), bits))
        return first, np.diff(first, append=len(self.at))


def read_windows(ranges: int):
    """Texts -> codes of their windows, twice for a window that occurs again in the same lot of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in in_lots(batches, lambda data, offsets, _: (codes_of(Edges(data, offsets).hashes),)):
            codes = np.sort(found[0])
            first = np.diff(codes, prepend=~codes[:1]) != 0
            second = ~first & np.append(False, first[:-1])
            yield dealt(ranges, codes[first | second])
    return run


def read_nodes(repeated: Broadcast, bits: int, ranges: int):
    """Texts -> codes of their nodes, marked by the way each is passed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, through in in_lots(batches, lambda data, offsets, _: Edges(data, offsets, repeated, bits).passages()):
            nodes = codes_of(nodes)
            order = np.lexsort((through, nodes))
            nodes, through = nodes[order], through[order]
            new = (np.diff(nodes, prepend=~nodes[:1]) != 0) | (np.diff(through, prepend=~through[:1]) != 0)
            yield dealt(ranges, nodes[new], marks=through[new])
    return run


def in_lots(batches: Iterator[pa.RecordBatch], read: Callable) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``read`` finds in each chunk of texts and its rows, joined for lots of about LOT_BYTES."""
    found, size = [], 0
    for batch in batches:
        for row, data, offsets in chunks(batch["text"]):
            found.append(read(data, offsets, batch.slice(row, len(offsets) - 1)))
            size += len(data)
            if size >= LOT_BYTES:
                yield tuple(map(np.concatenate, zip(*found)))
                found, size = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def repeated_codes(bits: int):
    """Codes of a range -> part of a bitmap with those that occur twice."""
    def answer(table: pa.Table) -> pa.RecordBatch:
        codes = np.sort(unpacked(table["codes"], np.uint64))
        return part_of_bitmap(codes[1:][codes[1:] == codes[:-1]], bits)
    return answer


def cutting_codes(bits: int):
    """Marked codes of a range -> part of a bitmap with those passed in several ways, or that end a text's repeated windows."""
    def answer(table: pa.Table) -> pa.RecordBatch:
        codes, marks = unpacked(table["codes"], np.uint64), unpacked(table["marks"], np.uint64)
        order = np.argsort(codes, kind="stable")
        codes, marks = codes[order], marks[order]
        differs = (codes[1:] == codes[:-1]) & (marks[1:] != marks[:-1])
        return part_of_bitmap(np.concatenate([codes[1:][differs], codes[marks == 0]]), bits)
    return answer


def with_sources(paths: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The paths sorted by first edge, and for each the index of the same path in the first document that has it."""
    order = np.lexsort([paths[name] for name in ("places", "docs", "nodes", "codes", "group") if name in paths])
    paths = {name: column[order] for name, column in paths.items()}
    new = np.zeros(len(order), bool)
    new[:1] = True
    for name in {"group", "codes", "nodes"} & set(paths):
        new[1:] |= paths[name][1:] != paths[name][:-1]
    first = np.flatnonzero(new)
    return paths, np.repeat(first, np.diff(first, append=len(new)))


def read_paths(repeated: Broadcast, cuts: Broadcast, bits: int, ranges: int):
    """Texts -> their paths. Those that also occur in an earlier document of the same lot stay together, and only the others go to their ranges."""
    def located(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        edges = Edges(data, offsets, repeated, bits)
        first, windows = edges.paths(cuts, bits)
        at = edges.at[first]
        row = np.searchsorted(edges.bounds, at, "right") - 1
        return (codes_of(edges.hashes[first]), edges.nodes[at], rows["doc"].to_numpy()[row], rows["version"].to_numpy()[row],
                (at - edges.bounds[row]).astype(np.int32), windows.astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in in_lots(batches, located):
            paths, source = with_sources(dict(zip(PATH, found)))
            later = paths["docs"] > paths["docs"][source]
            yield dealt(ranges, **{name: column[~later] for name, column in paths.items()})
            if later.any():
                settled = later.copy()
                settled[source[later]] = True
                together = dealt(1, **{name: column[settled] for name, column in paths.items()})
                # A group of its own beside the ranges, anywhere among the workers.
                yield together.set_column(0, "group", pa.array([ranges + int(paths["nodes"][0] % np.uint64(ranges))], pa.int64()))
    return run


def later_paths(table: pa.Table) -> pa.RecordBatch:
    """Paths that meet -> those that an earlier document has too."""
    paths = {name: unpacked(table[name], kind) for name, kind in PATH.items()}
    sizes = [len(row.as_buffer()) // 8 for row in table["codes"]]
    paths, source = with_sources(paths | {"group": np.repeat(table["group"].to_numpy(), sizes)})
    later = np.flatnonzero(paths["docs"] > paths["docs"][source])
    source = source[later]
    return pa.RecordBatch.from_pydict({
        "doc": paths["docs"][later], "version": paths["versions"][later], "place": paths["places"][later], "windows": paths["windows"][later],
        "source": paths["docs"][source], "source_place": paths["places"][source]})


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Paths of each document that also occur in a document with a smaller id.

    doc, version (hash of the text), place (of the first word) and windows, source and source_place:
    one of the documents with a smaller id. A path covers ``windows + WINDOW - 1`` words.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.hash(text_column).alias("version"), F.col(text_column).alias("text")).where("doc is not null")
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + volume // RANGE_BYTES
    bits = min(BITMAP_BITS, max(12, volume.bit_length()))

    # Each step's shuffle files go before the next step needs room.
    with short_lived_shuffles(docs.sparkSession):
        repeated = share_bitmap(by_range(texts.select("text"), ranges, read_windows(ranges), repeated_codes(bits), "word long, bits binary"), bits)
        cuts = share_bitmap(by_range(texts.select("text"), ranges, read_nodes(repeated, bits, ranges), cutting_codes(bits), "word long, bits binary", "marks"), bits)
        return work.save(by_range(texts, ranges, read_paths(repeated, cuts, bits, ranges), later_paths, SPAN, *list(PATH)[1:]), "spans")


@F.arrow_udf(KEPT)
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words of each text outside its spans of windows, and how many there were."""
    out = []
    for text, some in zip(texts, spans):
        words = (text.as_py() or "").encode().split()
        keep = np.ones(len(words), bool)
        for span in some.as_py() or ():
            keep[span["place"]:span["place"] + span["windows"] + WINDOW - 1] = False
        kept = words if keep.all() else [words[k] for k in np.flatnonzero(keep)]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed, and kept, its text without the windows that occur in a document with a smaller id."""
    spans = repeated_spans(docs, id_column, text_column).groupBy("doc", "version").agg(F.collect_list(F.struct("place", "windows")).alias("spans"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    joined = texts.join(spans, (F.col("id") == F.col("doc")) & (F.hash("text") == F.col("version")), "left")
    return joined.select(F.col("id").alias(id_column), without_spans("text", "spans").alias("done")).select(id_column, "done.*")


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of words, how many repeat earlier documents, and a digest of the others."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
