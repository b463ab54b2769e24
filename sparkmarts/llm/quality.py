"""Text quality by similarity-weighted votes of labelled neighbours in a latent-semantic space.

A text is described by hashed words and by the shapes of its characters and
words. A bounded sample of labelled texts gives the term weights and a singular
value decomposition into a few latent dimensions. The sample's latent vectors go
to every task, each document's cosine with all of them is computed in blocks,
and its nearest neighbours vote with their similarity as weight.

Only ``SAMPLE_PER_LABEL`` texts of each label are ever gathered, whatever the
size of the corpus; every document is scored on its whole text.

Defined cases: null, empty and blank texts, and all texts if there are no
labelled ones, get the score ``NO_EVIDENCE``. Equal texts get equal scores. Rows
labelled more than once count as often. Extra columns pass through.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkmarts.llm.text_arrays import chunks, word_hashes
from sparkmarts.sources.tables import read_table

SAMPLE_PER_LABEL, LATENT, NEIGHBOURS, SHARPNESS = 2000, 48, 25, 4
ACCEPT, NO_EVIDENCE = 0.3, 0.5
WORD_TERMS, KINDS, BLOCK = 512, 12, 512
#: Terms: pairs and triples of character kinds, repeated words, hashed words.
TERMS = KINDS ** 3 + 4 + WORD_TERMS


def character_kinds() -> np.ndarray:
    """Kind of each byte: 0 lower case or non-ASCII, 1 upper case, 2 digit, 3 space, 4 line end, 5 sentence marks, 6-11 other marks."""
    kinds = np.zeros(256, np.int64)
    for code in range(128):
        char = chr(code)
        kinds[code] = (0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 4 if char == "\n" else
                       3 if char.isspace() else 5 if char in ".,;'" else 6 + code % 6)
    return kinds


KIND = character_kinds()


def term_counts(texts: pa.Array) -> np.ndarray:
    """Row by row the damped counts of all terms."""
    out = [np.zeros((0, TERMS), np.float32)]
    for _, data, offsets in chunks(texts):
        rows = len(offsets) - 1
        row = np.repeat(np.arange(rows), np.diff(offsets))
        # A non-ASCII letter is one lower-case character, or an upper-case one after 0xC3 up to 0x9E.
        kinds = KIND[data]
        kinds[1:][(data[:-1] == 0xC3) & (data[1:] <= 0x9E)] = 1
        keep = (data & 0xC0) != 0xC0
        kinds, row = kinds[keep], row[keep]
        shape = kinds[:-2] * KINDS * KINDS + kinds[1:-1] * KINDS + kinds[2:] if len(kinds) > 2 else np.zeros(0, np.int64)
        same = row[:-2] == row[2:]
        words, bounds = word_hashes(data, offsets)
        owner = np.repeat(np.arange(rows), np.diff(bounds))
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        places = np.concatenate([
            row[:-2][same] * TERMS + shape[same], owner[1:] * TERMS + KINDS ** 3 + again,
            owner * TERMS + KINDS ** 3 + 4 + (words % np.uint64(WORD_TERMS)).astype(np.int64)])
        counts = np.bincount(places, minlength=rows * TERMS).reshape(rows, TERMS)
        size = np.maximum(np.diff(bounds), 1)[:, None]
        # Shares, not counts, so that long and short texts of one kind are alike.
        out.append(np.sqrt(counts / size).astype(np.float32))
    return np.concatenate(out)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    """Labelled latent vectors and the projection that made them.

    The sample's term counts stay at half precision, and are widened for one step at a time, as
    one task holds them all.
    """

    def __init__(self, counts: np.ndarray, labels: np.ndarray, frequency: dict[int, int]):
        self.labels = labels.astype(np.float32)
        # The sample is even; a vote counts for all the labelled texts that it stands for.
        self.stands_for = np.array([frequency[label] / (labels == label).sum() for label in labels], np.float32)
        self.learn_terms(counts)
        covariance = self.centred(counts)
        covariance = covariance.T @ covariance
        values, vectors = np.linalg.eigh(covariance)
        self.axes = vectors[:, np.argsort(values)[::-1][:LATENT]].astype(np.float32)
        del covariance, vectors
        self.vectors = unit(self.centred(counts) @ self.axes)

    def learn_terms(self, counts: np.ndarray) -> None:
        counts = counts.astype(np.float32)
        self.mean = counts.mean(axis=0)
        self.weight = 1 / (counts.std(axis=0) + 0.02)

    def centred(self, counts: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.float32)
        counts -= self.mean
        counts *= self.weight
        return counts

    def scores(self, texts: pa.Array) -> np.ndarray:
        counts = term_counts(texts)
        out = np.full(len(counts), NO_EVIDENCE)
        for low in range(0, len(counts), BLOCK):
            block = counts[low:low + BLOCK]
            cosine = unit(((block - self.mean) * self.weight) @ self.axes) @ self.vectors.T
            count = min(NEIGHBOURS, len(self.labels))
            near = np.argpartition(cosine, -count, axis=1)[:, -count:]
            votes = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6) ** SHARPNESS * self.stands_for[near]
            score = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
            out[low:low + BLOCK] = np.where(block.any(axis=1), np.clip(score, 0, 1), NO_EVIDENCE)
        return out


def learn_vote(frequency: dict[int, int]):
    """All rows of the sample -> the model they give, as bytes; nothing without rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "label", "counts"))))
        if rows:
            counts, labels = np.stack([np.frombuffer(row[2], np.float16) for row in rows]), np.array([row[1] for row in rows])
            del rows
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(NeighbourVote(counts, labels, frequency))]})
    return run


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "quality", sample_per_label: int = SAMPLE_PER_LABEL) -> NeighbourVote | None:
    """Learn from (doc_id, text) and (doc_id, label); None without labelled texts.

    The sample is the rows with the least hashes of their id, the same in every run. One task
    learns from it, and the driver holds only the small model.
    """
    known = labels.select("doc_id", F.col(label_column).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label) for value in (0, 1)]

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in term_counts(texts).astype(np.float16)], pa.binary())

    frequency = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .where("text is not null").select("doc_id", "label", counted("text").alias("counts")))
    learned = sample.repartition(1).mapInArrow(learn_vote(frequency), "model binary").first()
    return pickle.loads(learned["model"]) if learned else None


def score_udf(model: Broadcast):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.scores(texts), pa.float64())
    return score


def quality_score(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> Column:
    """Score between 0 and 1 of each text in ``docs``; higher is better."""
    model = fit(docs, labels)
    if model is None:
        return F.lit(NO_EVIDENCE)
    return score_udf(docs.sparkSession.sparkContext.broadcast(model))(F.col(text_column))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fifth of the ids, which the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of acceptable quality. Columns are kept."""
    score = quality_score(docs, labels.where(~held_out()))
    return docs.withColumn("__score", score).where(F.col("__score") >= ACCEPT).drop("__score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and the decision on it: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality_score(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))
