"""Attendance jobs over ``attendance_log``, plus the table-level not-empty check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators import attendance as at
from sparkmarts.operators import quality as q
from sparkmarts.session import new_work_dir
from sparkmarts.sinks.tables import save_named_table
from sparkmarts.sinks.files import write_csv, write_lossless_csv
from sparkmarts.sinks.versions import new_version, replace_table
from sparkmarts.sources.tables import read_csv, read_table

LOG = "attendance_log"
KPI_SCHEMA = "employee_id long, working_hours double, is_late long, is_absent long"
logger = logging.getLogger(__name__)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG)


def parse_clock_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clock text of the log with its minutes since midnight (null if invalid)."""
    return at.clock_texts(_log(spark, tables_dir))


def working_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.with_hours(_log(spark, tables_dir))


def attendance_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.with_flags(_log(spark, tables_dir))


def attendance_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-employee KPIs over the raw log, without a gate."""
    return at.employee_kpis(_log(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.drop_incomplete(_log(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_null_report(_log(spark, tables_dir), ["employee_id", "date"], LOG)


def check_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.report_from_counts(_log(spark, tables_dir), q.time_order_exprs("check_in", "check_out"))


INPUT_TABLES = ["payment_messages", "customer_profiles", "retail_products", "retail_stores", "retail_customers",
                "retail_transactions", "job_responses", "attendance_log", "passenger_manifest"]


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per input table: 1 violation when it has no rows (a one-row probe per table)."""
    reports = [read_table(spark, tables_dir, t).limit(1).agg(
        F.lit(t).alias("check"), F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long").alias("violations"))
        for t in INPUT_TABLES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("violations") == 0)


def run_attendance_kpi_etl(log: DataFrame, csv_path: str, table_name: str) -> DataFrame:
    """Gate (one scan), then KPIs written as CSV and as a replaced table; raises ``CheckFailed``."""
    q.assert_checks(at.gate_report(log))
    kpis = at.employee_kpis(log)
    write_csv(kpis, csv_path)
    save_named_table(kpis, table_name)
    return kpis


def attendance_kpi_etl(spark: SparkSession, tables_dir: str, table_name: str = "employee_kpi") -> DataFrame:
    """Validated KPI load; when the gate fails nothing is written and no rows are returned."""
    root = new_work_dir(spark, "attendance")
    try:
        run_attendance_kpi_etl(_log(spark, tables_dir), f"{root}/kpi_csv", table_name)
    except q.CheckFailed as failure:
        logger.warning("attendance load stopped: %s", failure)
        return spark.createDataFrame([], KPI_SCHEMA)
    return spark.table(table_name)


def attendance_quarantine_load(spark: SparkSession, tables_dir: str, root: str | None = None, table_name: str = "employee_kpi") -> DataFrame:
    """KPIs of all rows that pass the gate; the others go unchanged to ``root/quarantine``, with their reason.

    The log is checked and written once, in folders by reason, from which both tables are made.
    Without any passing row the KPI table stays as it was and no rows are returned.
    """
    root = root or new_work_dir(spark, "attendance-quarantine")
    checked = replace_table(_log(spark, tables_dir).withColumn("reason", at.quarantine_reason()), f"{root}/checked", ["reason"])
    replace_table(checked.where("reason is not null"), f"{root}/quarantine")
    passed = checked.where("reason is null").drop("reason")
    if passed.isEmpty():
        return spark.createDataFrame([], KPI_SCHEMA)
    run_attendance_kpi_etl(passed, new_version(f"{root}/kpi_csv"), table_name)
    return spark.table(table_name)


def attendance_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attendance log exported to CSV and read back into typed rows."""
    log, path = _log(spark, tables_dir), new_work_dir(spark, "attendance-csv")
    write_lossless_csv(log, path)
    return read_csv(spark, path, log.schema)
