"""Similarity join of texts on word n-grams, by MinHash banding.

Every distinct text gets a signature: for each of ``TREES`` trees, ``DEPTH``
minimum hashes over its word shingles. Texts that share a tree's prefix meet in
one bucket. Long prefixes separate well but miss pairs, so all texts use the
longest prefix at which a pair right at the similarity threshold is expected to
be found with the target recall.

Buckets only propose families of texts. All texts of a family are then compared
exactly, so that one missed bucket costs no link inside a family. Copies of one
text take part once and count with their number. Large buckets and families
are cut into blocks, and blocks meet in pairs; the output of a block is a count
and one edge per text, never the list of its pairs.

Defined cases: null, empty and blank texts link with nothing and stand alone.
A text of fewer than ``width`` words is a single shingle. Repeated rows are
copies. Rows may carry any other columns; only id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkmarts.llm.components import connected_components, local_roots
from sparkmarts.llm.text_arrays import chunks, mix, shingle_hashes, whole_groups, word_hashes
from sparkmarts.llm.workspace import Workspace
from sparkmarts.sources.tables import read_table

WIDTH, THRESHOLD, RECALL = 5, 0.8, 0.999
TREES, DEPTH = 16, 8
BLOCK_ROWS, BLOCK_CHARS = 1024, 8_000_000


def prefix_depth(threshold: float, recall: float) -> int:
    """Longest prefix at which some tree joins a pair at ``threshold`` with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < recall:
        depth -= 1
    return depth


def signature_udf(width: int):
    """Text to its signature: 16 bits of each minimum hash, tree after tree; null without words."""
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    @F.arrow_udf("binary")
    def signature(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in chunks(texts):
            shingles, bounds = shingle_hashes(*word_hashes(data, offsets), width)
            filled = np.flatnonzero(np.diff(bounds))
            least = np.empty((len(filled), len(factors)), np.uint64)
            if len(filled):
                for k, factor in enumerate(factors):
                    least[:, k] = np.minimum.reduceat(shingles * factor, bounds[filled])
            short = mix(least).astype(np.uint16)
            rows = dict(zip(filled.tolist(), short))
            out += [rows[i].tobytes() if i in rows else None for i in range(len(offsets) - 1)]
        return pa.array(out, pa.binary())

    return signature


def propose_links(floor: float):
    """Blocks of texts that share a prefix -> edges that join those whose signatures agree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, group = table["text_key"].to_numpy(), table["group"].to_numpy()
            marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(keys), -1)
            left, right = [], []
            for k in range(1, len(keys)):
                near = np.flatnonzero(group[k:] == group[:-k])
                if not len(near):
                    break
                near = near[(marks[near] == marks[near + k]).mean(axis=1) >= floor]
                left.append(near)
                right.append(near + k)
            if left:
                root = local_roots(len(keys), np.concatenate(left), np.concatenate(right))
                moved = np.flatnonzero(keys != keys[root])
                yield pa.RecordBatch.from_pydict({"a": keys[moved], "b": keys[root[moved]]})
    return run


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two of the given sets."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    place, column, owner = np.cumsum(common) - 1, column[common[column]], owner[common[column]]
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width, step = int(common.sum()), max(1, 8_000_000 // len(sets))
    for low in range(0, width, step):
        part = slice(*np.searchsorted(column, [low, low + step]))
        present = np.zeros((len(sets), min(step, width - low)), np.float32)
        present[owner[part], column[part] - low] = 1
        total += present @ present.T
    return total


def verify_links(width: int, threshold: float):
    """Blocks of family texts -> per text the rows linked with it here, and an edge to its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            table = table.sort_by([("group", "ascending"), ("text_key", "ascending")])
            keys, group, copies, part, other = (table[c].to_numpy() for c in ("text_key", "group", "copies", "part", "other"))
            sets = []
            for _, data, offsets in chunks(table["text"].combine_chunks()):
                shingles, bounds = shingle_hashes(*word_hashes(data, offsets), width)
                sets += [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([len(x) for x in sets], np.float64)
            links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
            edges = np.flatnonzero(np.diff(group)) + 1
            for low, high in zip([0, *edges], [*edges, len(keys)]):
                common = shared_shingles(sets[low:high]).astype(np.float64)
                linked = common >= threshold * (sizes[low:high, None] + sizes[None, low:high] - common) - 1e-9
                # Links within a part count only where it meets itself; the other part of a pair may be empty.
                if part[low] != other[low]:
                    own = part[low:high]
                    linked &= own[:, None] != own[None, :]
                np.fill_diagonal(linked, False)
                links[low:high] = linked @ copies[low:high]
                root[low:high] = low + local_roots(high - low, *np.nonzero(np.triu(linked)))
            yield pa.RecordBatch.from_pydict({"text_key": keys, "links": links, "root": keys[root]})
    return run


def in_blocks(rows: DataFrame, group: str, parts: str) -> DataFrame:
    """Repeat rows so that every two of a group's ``parts`` blocks meet in one new ``group``; ``part`` is a row's own, ``other`` the one it meets."""
    return (rows.withColumn("part", F.pmod(F.xxhash64("text_key", F.lit(7)), F.col(parts)))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(parts) - 1)))
            .withColumn("group", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))))


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                  threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per distinct text: text_key, class_key, class_id, copies, n_links.

    ``text_key`` is ``text_key(text)``, ``class_key`` the least key reachable by
    links, ``class_id`` the least id in that class, and ``n_links`` the number
    of other rows whose Jaccard similarity is at least ``threshold``, copies
    of the same text included.
    """
    work = Workspace(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = work.save(
        docs.select("id", text_key("text").alias("text_key"), F.length("text").alias("chars"), signature_udf(width)("text").alias("signature"))
        .groupBy("text_key").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.min(F.xxhash64("id")).alias("first_row"),
                                 F.max("chars").alias("chars"), F.max("signature").alias("signature")), "texts")

    depth = prefix_depth(threshold, recall)
    slots = texts.where("signature is not null").select("text_key", F.posexplode(F.array(*[
        F.substring("signature", tree * DEPTH * 2 + 1, depth * 2) for tree in range(TREES)])).alias("tree", "prefix")).select(
        "text_key", F.xxhash64("tree", "prefix").alias("bucket"))
    # Near copies tend to meet in many trees: of buckets with the same texts, one is enough.
    buckets = (slots.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor("text_key").alias("texts")).where("size > 1")
               .groupBy("size", "texts").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("size") / BLOCK_ROWS).alias("parts")))
    met = in_blocks(slots.join(buckets, "bucket"), "bucket", "parts").join(texts.select("text_key", "signature"), "text_key")
    # Leave room for the sampling error of a signature: 4.5 standard deviations.
    floor = threshold - 4.5 * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5
    edges = (met.select("group", "text_key", "signature").repartition("group").sortWithinPartitions("group")
             .mapInArrow(propose_links(floor), "a long, b long"))
    families = connected_components(edges, work, "families")

    active = families.join(texts.drop("signature"), families.node == texts.text_key).select(
        "text_key", "first_row", "component", "copies", "chars")
    parts = active.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("chars") / BLOCK_CHARS), F.lit(1)).alias("parts"))
    active = active.join(parts, "component").drop("chars")
    # One row stands for the copies of a text, so a hot text doesn't travel.
    full = (docs.select("text", text_key("text").alias("text_key"), F.xxhash64("id").alias("first_row"))
            .join(active, ["text_key", "first_row"]).dropDuplicates(["text_key"]))
    checked = work.save(
        in_blocks(full, "component", "parts").select("group", "text_key", "text", "copies", "part", "other")
        .repartition("group").sortWithinPartitions("group")
        .mapInArrow(verify_links(width, threshold), "text_key long, links long, root long"), "checked")
    classes = connected_components(checked.select(F.col("text_key").alias("a"), F.col("root").alias("b")), work, "classes")

    joined = (texts.withColumn("worded", F.col("signature").isNotNull()).drop("signature").join(classes, texts.text_key == classes.node, "left")
              .join(checked.groupBy("text_key").agg(F.sum("links").alias("links")), "text_key", "left")
              .select("text_key", F.coalesce("component", "text_key").alias("class_key"), "copies", "first_id",
                      (F.coalesce("links", F.lit(0)) + F.when(F.col("worded"), F.col("copies") - 1).otherwise(0)).alias("n_links")))
    least = joined.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    return joined.join(least, "class_key").select("text_key", "class_key", "class_id", "copies", "n_links")


def text_key(text):
    """64-bit key of a text; null has one of its own."""
    return F.xxhash64(F.lit(1), text)


def has_words(text):
    return F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the least doc_id among its near copies (class_id) and the number of documents it links with."""
    docs = read_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", text_key("text").alias("text_key"), has_words("text").alias("worded")).join(similar_texts(docs), "text_key")
            .select("doc_id", F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"), "n_links"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class, one row with the least doc_id stays, and every row without words. Columns are kept."""
    keyed = docs.withColumn("__key", text_key("text")).withColumn("__alone", F.when(~has_words("text"), F.monotonically_increasing_id()))
    classes = similar_texts(docs).select(F.col("text_key").alias("__key"), "class_key", "class_id")
    kept = keyed.join(classes.select("__key", F.col("class_key").alias("__class"), F.col("class_id").alias("__id")), "__key")
    return kept.where(F.col("doc_id").eqNullSafe(F.col("__id")) | F.col("__alone").isNotNull()).dropDuplicates(["__class", "__alone"]).select(*[docs[c] for c in docs.columns])
