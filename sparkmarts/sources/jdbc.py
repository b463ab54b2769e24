"""Relational sources read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranged(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on numeric ``column``.

    ``lower``/``upper`` only set the stride; rows outside them still land in
    the first or last range.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
