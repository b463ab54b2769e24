"""Table writers: whole-table overwrite, named tables, replay-safe batch appends."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` (static overwrite), optionally partitioned."""
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 100) -> Iterator[None]:
    """Tables written inside in folders by column value aren't sorted by it first.

    A task keeps a file open for each of up to ``open_files`` values, and sorts only the rows
    of further ones. Otherwise it sorts all its rows, in memory that grows with them.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, open_files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_tasks(spark: SparkSession, size: str = "32m") -> Iterator[None]:
    """Tables written inside are read and shuffled in pieces of at most ``size``.

    A task that groups rows by fine keys holds nearly as many groups as it reads rows. Smaller
    pieces bound that memory; a larger input gives more tasks, not larger ones.
    """
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, size)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def save_named_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Create or replace catalog table ``name``; stored at ``path`` when given."""
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def write_batch_idempotent(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch to ``path/batch_id=<n>``; a replay of the batch replaces it."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def batch_folder(spark: SparkSession, path: str, batch_id: int) -> str:
    """Folder of the running stream's micro-batch under ``path``; each stream, known by its checkpoint, has its own."""
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{path.rstrip('/')}/stream={stream}/batch_id={batch_id}"


def write_stream_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the running stream's micro-batch under ``path``; a replay replaces it, a new stream leaves it alone."""
    df.write.mode("overwrite").parquet(batch_folder(df.sparkSession, path, batch_id))


def write_batch_once(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch unless an earlier attempt has committed it, so that its files never change."""
    folder = batch_folder(df.sparkSession, path, batch_id)
    done = df.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).exists(done):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder, compression="zstd")
