"""Exact ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_smaller_counts(rows: DataFrame, column: str, path: str) -> DataFrame:
    """Add ``smaller_<column>``: how many rows have a smaller value; null is smaller than any value.

    Distinct values are counted, dealt to ranges and written to the new folder ``path``, which
    fixes the ranges. Each range is then summed up on its own and starts from the total of those before it.
    """
    spark = rows.sparkSession
    counted = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted.repartitionByRange(parts, "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    # One row per range.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.sum("rows").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = ranged.join(starts, "part").select("value", (F.col("start") + F.coalesce(F.sum("rows").over(within), F.lit(0))).alias(f"smaller_{column}"))
    return rows.join(smaller, F.col(column).eqNullSafe(F.col("value"))).drop("value")
