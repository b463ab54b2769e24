"""Tables that an operator writes between its steps, in the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.session import checkpoint_root


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside remove their shuffle files as soon as they end.

    Otherwise the files stay until the driver happens to collect its garbage. What a query
    finds must be written or collected inside, as another run of it would shuffle anew.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Workspace:
    """A new folder for one run's intermediate tables.

    A written table cuts the lineage and outlives lost executors. ``drop``
    removes a table that this workspace wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self._written: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
