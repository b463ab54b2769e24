"""Data-quality checks. Each returns rows of ``(check, violations, passed)``.

Checks over one table are computed in a single aggregate, so a gate of
several checks scans its input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.clock import clock_minutes

REPORT_SCHEMA = "check string, violations long, passed boolean"


class CheckFailed(RuntimeError):
    """Raised by a gate with the name of the first failing check."""

    def __init__(self, check: str, violations: int):
        super().__init__(f"check failed: {check} ({violations} violations)")
        self.check = check
        self.violations = violations


def _report(agg_row_df: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Turn one aggregate row with a column per check into report rows, in check order."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(name).alias("check"), F.col(f"_v{i}").cast("long").alias("violations"))
        for i, name in enumerate(checks)]))
    return (agg_row_df.select(stack.alias("_r"))
            .select("_r._order", "_r.check", "_r.violations")
            .withColumn("passed", F.col("violations") == 0)
            .orderBy("_order").drop("_order"))


def report_from_counts(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One aggregate over ``df`` with a violation count per ``(name, count_expr)``."""
    agg = df.agg(*[expr.alias(f"_v{i}") for i, (_, expr) in enumerate(checks)])
    return _report(agg, [name for name, _ in checks])


def not_empty_expr() -> Column:
    return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)


def not_null_exprs(columns: Sequence[str], prefix: str) -> list[tuple[str, Column]]:
    return [(f"{prefix}.{c}" if prefix else c, F.count_if(F.col(c).isNull())) for c in columns]


def not_null_report(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Rows with a null in each column."""
    return report_from_counts(df, not_null_exprs(columns, prefix))


def time_order_exprs(start: str, end: str) -> list[tuple[str, Column]]:
    """Among rows with both clock texts present: unparsable texts, and end before start."""
    both = F.col(start).isNotNull() & F.col(end).isNotNull()
    s, e = clock_minutes(F.col(start)), clock_minutes(F.col(end))
    return [("unparsable_time", F.count_if(both & (s.isNull() | e.isNull()))),
            ("check_out_before_check_in", F.count_if(both & (e < s)))]


def unique_key_violations(df: DataFrame, key: str) -> Column:
    """Rows with a null key plus repeats beyond the first of each value."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(key))


def unique_key_report(df: DataFrame, key: str, name: str) -> DataFrame:
    """Null keys plus repeated values (row count minus distinct non-null values).

    The distinct count is a shuffle on the key with partial aggregation.
    """
    return report_from_counts(df, [(name, F.count(F.lit(1)) - F.count_distinct(F.col(key)))])


def foreign_key_report(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    """Fact rows whose non-null key is absent from the dimension (anti join)."""
    orphans = fact.filter(F.col(key).isNotNull()).join(
        dim.select(F.col(dim_key).alias(key)).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return report_from_counts(orphans, [(name, F.count(F.lit(1)))])


def assert_checks(report: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` for the first failing row of a small report; return the report."""
    for row in report.collect():
        if not row["passed"]:
            raise CheckFailed(row["check"], row["violations"])
    return report
