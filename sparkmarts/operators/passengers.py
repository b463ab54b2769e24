"""Passenger list cleaning: imputation, column removal and fixed category codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed codes; any other text (or null) encodes to null.
SEX_CODES = {"male": 0, "female": 1}
EMBARKED_CODES = {"S": 0, "C": 1, "Q": 2}
FREE_TEXT_COLUMNS = ["Name", "Ticket", "Cabin"]


def exact_median(df: DataFrame, column: str, buckets: int = 1000, held: int = 10_000) -> float | None:
    """Exact median (mean of the two middle values for an even count) of non-null values.

    Each pass counts the values of a range in ``buckets`` and goes on with the bucket that
    holds the middle, until that has one value or at most ``held`` rows, which are fetched.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    count, low, high = values.agg(F.count("*"), F.min("v"), F.max("v")).first()
    if not count:
        return None

    def of_rank(rank: int) -> float:
        """The value that ``rank`` others precede."""
        rows, size, least, most = values, count, low, high
        while least < most and size > held:
            # Halves first, as the width of a range may exceed the largest double.
            place = F.least(F.floor((F.col("v") / 2 - least / 2) / (most / 2 - least / 2) * buckets), F.lit(buckets - 1))
            found = rows.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most")).orderBy("place").collect()
            for bucket in found:
                if rank < bucket.n:
                    break
                rank -= bucket.n
            size, least, most = bucket.n, bucket.least, bucket.most
            rows = values.where(F.col("v").between(least, most))
        return least if least == most else sorted(r.v for r in rows.collect())[rank]

    return (of_rank((count - 1) // 2) + of_rank(count // 2)) / 2 if count % 2 == 0 else of_rank(count // 2)


def approx_median(df: DataFrame, column: str, accuracy: int = 100_000) -> float | None:
    """A non-null value within about 1/accuracy of the median rank (bounded memory)."""
    return df.agg(F.percentile_approx(F.col(column), 0.5, accuracy)).first()[0]


def most_frequent(df: DataFrame, column: str) -> object:
    """Most frequent non-null value; ties go to the smallest value."""
    return df.agg(F.mode(F.col(column), deterministic=True)).first()[0]


def fill_value(df: DataFrame, column: str, value: object, flag: str | None = None) -> DataFrame:
    """Replace nulls of ``column`` by the scalar ``value``; optionally mark filled rows."""
    if flag:
        df = df.withColumn(flag, F.col(column).isNull() & F.lit(value is not None))
    if value is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def encode(column: Column, codes: Mapping[str, int]) -> Column:
    """Fixed code of an exact text match, else null."""
    pairs = []
    for text, code in codes.items():
        pairs += [F.lit(text), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), column).cast("int")


def drop_columns(df: DataFrame, columns: Sequence[str] = FREE_TEXT_COLUMNS) -> DataFrame:
    """Drop columns, failing when any of them does not exist."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*columns)


def clean_passengers(df: DataFrame) -> DataFrame:
    """Fill Age with the exact median and Embarked with the mode, drop free text, encode codes."""
    filled = fill_value(df, "Age", exact_median(df, "Age"))
    filled = fill_value(filled, "Embarked", most_frequent(df, "Embarked"))
    slim = drop_columns(filled)
    return slim.withColumns({"Sex": encode(F.col("Sex"), SEX_CODES),
                             "Embarked": encode(F.col("Embarked"), EMBARKED_CODES)})
