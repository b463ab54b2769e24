"""From landed documents to sharded training text, in five written stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.llm.decontamination import without_passages
from sparkmarts.llm.ngram_join import one_per_class
from sparkmarts.llm.quality import accepted
from sparkmarts.llm.sharding import assign_shards
from sparkmarts.llm.source_mixing import mixed_documents
from sparkmarts.llm.workspace import Workspace
from sparkmarts.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality vote accepts."""
    return accepted(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents, each with the name of its shard."""
    return assign_shards(docs, spread=("source", "lang", "n_chars"))


STAGES = [("quality", keep_quality), ("near_copies", drop_near_copies), ("benchmark", drop_benchmark_leaks),
          ("mix", mix), ("shards", shard)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is a table that the next one reads."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir), name)
    return docs
