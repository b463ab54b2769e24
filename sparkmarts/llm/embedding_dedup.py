"""Near-duplicate embeddings: proximity graphs over shards, exact verification, connected groups.

Vectors are dealt to shards, each with a navigable small-world graph, and every
vector is searched in every shard. A beam that comes back full of links may have
missed some, so it is widened until it has room. Each shard also audits a
sample of searches against brute force and widens all its beams until the target
recall is met, on average over the sampled vectors; those without links have to be
found from a made-up neighbour. Every link is verified by its cosine in double precision.

Copies of one vector take part once and count with their number. Shards have a
bounded size; on more data there are more shards, not larger ones.

Defined cases: vectors that are null, empty, all zero, or hold nulls or values that
aren't finite link with nothing and are kept. Vectors of different lengths don't
link. Repeated rows are copies. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkmarts.llm.components import connected_components
from sparkmarts.llm.proximity_graph import BLOCK, ProximityGraph
from sparkmarts.llm.workspace import Workspace
from sparkmarts.sources.tables import read_table

THRESHOLD, RECALL = 0.9, 0.98
SHARDS, SHARD_ROWS = 6, 100_000
BEAM, AUDITED = 32, 256


class ShardSearch:
    """Links of query vectors with the vectors of one shard."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, threshold: float, recall: float):
        self.keys, self.threshold, self.recall = keys, threshold, recall
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.graph = ProximityGraph(self.vectors)
        self.beam = BEAM
        if self.beam < len(vectors):
            asked, wanted = self.audit_queries(np.random.default_rng(2))
            while self.beam < len(vectors) and self.audited_recall(asked, wanted) < recall:
                self.beam *= 2

    def audit_queries(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Sampled searches, and which vectors each has to find.

        A vector has to find its links. One without any is searched from a made-up
        neighbour at the threshold instead, which has to find the vector.
        """
        sample = rng.permutation(len(self.vectors))[:AUDITED]
        vectors = self.vectors[sample]
        wanted = vectors @ self.vectors.T >= self.threshold
        wanted[np.arange(len(sample)), sample] = False
        alone = np.flatnonzero(~wanted.any(axis=1))
        aside = rng.normal(size=(len(alone), vectors.shape[1]))
        aside -= np.einsum("ij,ij->i", aside, vectors[alone])[:, None] * vectors[alone]
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        near = min(1.0, self.threshold + 1e-3)
        wanted[alone, sample[alone]] = True
        asked = vectors.copy()
        asked[alone] = near * vectors[alone] + np.sqrt(1 - near ** 2) * aside
        return asked, wanted

    def audited_recall(self, asked: np.ndarray, wanted: np.ndarray) -> float:
        """Share of what it has to find that a search finds, each search counting the same however much that is."""
        hits = np.zeros(len(asked))
        for rows, places, _ in self.found(asked):
            hits[rows] = (wanted[rows[:, None], places] & (places >= 0)).sum(axis=1)
        return float((hits / wanted.sum(axis=1)).mean())

    def found(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query rows, positions, cosines), with wider beams for the queries whose beam is full of links."""
        queries, rows, width = queries.astype(np.float32), np.arange(len(queries)), self.beam
        while len(rows):
            places, near = self.graph.search(queries[rows], width)
            full = (near.min(axis=1) >= self.threshold - 1e-3) & (width < len(self.keys))
            yield rows[~full], places[~full], near[~full]
            rows, width = rows[full], width * 4

    def links(self, keys: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows, places, near in self.found(vectors):
            row, column = np.nonzero((near >= self.threshold - 1e-3) & (places >= 0))
            mine, other = rows[row], places[row, column]
            good = (np.einsum("ij,ij->i", vectors[mine], self.vectors[other]) >= self.threshold) & (keys[mine] != self.keys[other])
            left.append(keys[mine[good]])
            right.append(self.keys[other[good]])
        left, right = np.concatenate(left), np.concatenate(right)
        return pa.RecordBatch.from_pydict({"a": np.minimum(left, right), "b": np.maximum(left, right)})


def search_shards(threshold: float, recall: float):
    """Rows sorted by shard, its own vectors before the queries -> links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, search, keys, vectors = None, None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            group, query, key = (batch[c].to_numpy(zero_copy_only=False) for c in ("group", "query", "key"))
            matrices = batch["vector"]
            cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(query.astype(int)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(group)]):
                matrix = matrices.slice(low, high - low).flatten().to_numpy().reshape(high - low, -1)
                if group[low] != shard:
                    shard, search, keys, vectors = group[low], None, [], []
                if not query[low]:
                    keys.append(key[low:high])
                    vectors.append(matrix)
                    continue
                if search is None:
                    if not keys:
                        continue
                    search = ShardSearch(np.concatenate(keys), np.concatenate(vectors), threshold, recall)
                for start in range(0, high - low, BLOCK):
                    yield search.links(key[low + start:min(high, low + start + BLOCK)], matrix[start:start + BLOCK])
    return run


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per vector: id, n_links (other vectors with cosine >= threshold), component_id (least id reachable by links), kept."""
    work = Workspace(vectors.sparkSession, "embedding-dedup")
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(sound, vector).alias("vector")).withColumn(
        "key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = work.save(rows.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector")), "distinct")

    shards = max(SHARDS, -(-distinct.count() // SHARD_ROWS))
    length = F.size("vector")
    own = distinct.select("key", "vector", F.lit(False).alias("query"), F.pmod(F.xxhash64("key", F.lit(3)), F.lit(shards)).alias("shard"))
    asked = distinct.select("key", "vector", F.lit(True).alias("query"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"))
    met = own.union(asked).select("key", "vector", "query", F.xxhash64("shard", length).alias("group"))
    links = work.save(met.repartition(4 * shards, "group").sortWithinPartitions("group", "query", "key")
                      .mapInArrow(search_shards(threshold, recall), "a long, b long").distinct(), "links")

    groups = connected_components(links, work)
    counts = (links.union(links.select("b", "a")).join(distinct.select(F.col("key").alias("b"), "copies"), "b")
              .groupBy(F.col("a").alias("key")).agg(F.sum("copies").alias("others")))
    known = (distinct.drop("vector").join(groups, distinct.key == groups.node, "left").join(counts, "key", "left")
             .select("key", "first_id", F.coalesce("component", "key").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (rows.select("id", "key").join(known.join(first, "component").select("key", "n_links", "component_id"), "key", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
