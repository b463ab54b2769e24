"""Attendance: clock parsing, hours worked, lateness and absence KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.clock import clock_minutes
from sparkmarts.operators.quality import not_empty_expr, not_null_exprs, report_from_counts, time_order_exprs

LATE_AFTER_MINUTES = 9 * 60 + 30  # 09:30; arriving exactly then is on time
ABSENT_STATUS = "Absent"


def working_hours() -> F.Column:
    """(check_out - check_in) / 60 when both clocks are valid, negatives kept, else 0.0."""
    start, end = clock_minutes(F.col("check_in")), clock_minutes(F.col("check_out"))
    return F.coalesce((end - start) / F.lit(60.0), F.lit(0.0))


def with_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("working_hours", working_hours())


def with_flags(df: DataFrame) -> DataFrame:
    """``is_late``: valid check-in after 09:30; ``is_absent``: status exactly Absent. Never null."""
    late = F.coalesce(clock_minutes(F.col("check_in")) > LATE_AFTER_MINUTES, F.lit(False))
    absent = F.coalesce(F.col("status") == ABSENT_STATUS, F.lit(False))
    return df.withColumns({"is_late": late, "is_absent": absent})


def employee_kpis(log: DataFrame) -> DataFrame:
    """Per non-null employee: mean hours (days without times count 0), late and absent days."""
    rows = with_flags(with_hours(log.filter(F.col("employee_id").isNotNull())))
    return rows.groupBy("employee_id").agg(
        F.avg("working_hours").alias("working_hours"),
        F.count_if("is_late").alias("is_late"),
        F.count_if("is_absent").alias("is_absent"))


def drop_incomplete(log: DataFrame) -> DataFrame:
    """Rows with both clock texts present, whatever their text."""
    return log.dropna(subset=["check_in", "check_out"])


GATE_CHECKS = ["not_empty", "not_null.employee_id", "not_null.date", "time_order.unparsable_time",
               "time_order.check_out_before_check_in"]


def gate_report(log: DataFrame) -> DataFrame:
    """All gate checks in one aggregate (one scan), in gate order."""
    checks = [("not_empty", not_empty_expr())]
    checks += [(f"not_null.{c}", e) for c, e in not_null_exprs(["employee_id", "date"], "")]
    checks += [(f"time_order.{c}", e) for c, e in time_order_exprs("check_in", "check_out")]
    return report_from_counts(log, checks)


def clock_texts(log: DataFrame) -> DataFrame:
    """Distinct non-null clock texts of both columns with their minutes."""
    texts = log.select(F.explode(F.array("check_in", "check_out")).alias("clock_text"))
    return (texts.filter(F.col("clock_text").isNotNull()).distinct()
            .withColumn("minutes", clock_minutes(F.col("clock_text"))))


def quarantine_reason() -> F.Column:
    """The first gate check that a row fails, null if it passes all."""
    start, end = clock_minutes(F.col("check_in")), clock_minutes(F.col("check_out"))
    timed = F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
    return (F.when(F.col("employee_id").isNull(), "missing_employee_id").when(F.col("date").isNull(), "missing_date")
            .when(timed & (start.isNull() | end.isNull()), "bad_time").when(timed & (end < start), "time_order"))
