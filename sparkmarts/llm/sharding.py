"""Placement of rows on shards by a permutation-filled lookup table (Maglev hashing).

Each shard ranks the slots of a table of prime size by its own permutation, and
the shards take turns claiming their next free slot. Slots come out even to
within one, and a shard that joins or leaves moves few other slots. The table
has a fixed size, so every task gets a copy and places a row in constant time.

Defined cases: rows whose keys are all null are spread by the given further
columns, not put on one shard. Equal rows share a shard. An empty table stays
empty; extra columns pass through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkmarts.sources.tables import read_table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position of its shard in ``shards``; ``size`` must be prime and above their number."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be present and distinct")
    if size <= len(shards) or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % size
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def slot_of(keys: Sequence[str], spread: Sequence[str], size: int = TABLE_SIZE) -> Column:
    """Table slot of a row by its keys, or by ``spread`` where every key is null."""
    own = F.xxhash64(*keys)
    if spread:
        own = F.when(F.coalesce(*[F.col(k).cast("string") for k in keys]).isNull(), F.xxhash64(*spread)).otherwise(own)
    return F.pmod(own, F.lit(size)).cast("int")


def assign_shards(rows: DataFrame, keys: Sequence[str] = ("doc_id",), spread: Sequence[str] = (),
                  shards: Sequence[str] = SHARDS, column: str = "shard") -> DataFrame:
    """``rows`` with the name of each row's shard in ``column``; no row moves between partitions."""
    spark = rows.sparkSession
    names = spark.createDataFrame(list(enumerate(shards[i] for i in lookup_table(shards))), f"__slot int, `{column}` string")
    placed = rows.drop(column).withColumn("__slot", slot_of(keys, spread))
    return placed.join(F.broadcast(names), "__slot").drop("__slot")


def write_shards(rows: DataFrame, path: str, column: str = "shard", max_rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard under ``path``; large shards get several files."""
    rows.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(column).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    return assign_shards(docs, spread=("source", "lang", "n_chars")).select("doc_id", "shard")
