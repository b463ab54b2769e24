"""Streaming fraud jobs run as bounded catch-up runs over the landed message table.

Each job reads ``payment_messages`` as a file stream, runs with an
``availableNow`` trigger (all data present at start, then stop) into fresh
output and checkpoint folders under the session's checkpoint root, and
returns the table it produced. The same ``start_*`` functions run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators.fraud import customer_daily_summary, reconcile_layers
from sparkmarts.session import new_work_dir
from sparkmarts.sinks.tables import small_tasks, unsorted_writes
from sparkmarts.sinks.versions import read_slices, replace_table
from sparkmarts.sources.messages import EVENT_FIELDS
from sparkmarts.sources.tables import read_if_exists, read_table, read_table_stream
from sparkmarts.streaming import payments as ps
from sparkmarts.streaming.first_landings import first_landings, start_first_landings
from sparkmarts.streaming.velocity import start_velocity_stream

CATCH_UP = {"availableNow": True}
SILVER_COLUMNS = (["message_id", *EVENT_FIELDS, "kafka_timestamp", "event_time_ts", "bronze_date",
                   "customer_risk_score", "kyc_verified", "account_age_days", "previous_fraud_count",
                   "avg_transaction_amount", "high_amount_flag", "high_customer_risk_flag", "fraud_rule_triggered",
                   "silver_ingest_time"])
BRONZE_COLUMNS = ["message_id", *EVENT_FIELDS, "json_str", "kafka_timestamp", "event_time_ts", "bronze_date",
                  "is_bad", "ingest_time"]


ALERT_SCHEMA = ("message_id long, alert_key string, alert_id string, transaction_id string, customer_id string, "
                "bronze_date date, amount double, customer_risk_score double, previous_fraud_count int, "
                "is_velocity_burst boolean, alert_reason string, severity string, alert_time timestamp")


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "payment_messages")


def _run(query, *folders: str) -> None:
    """Wait for a catch-up run. Its output folders exist afterwards, even if there was nothing to write."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    spark = SparkSession.active()
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def run_bronze(spark: SparkSession, tables_dir: str, root: str) -> str:
    path = f"{root}/bronze"
    with unsorted_writes(spark):
        _run(ps.start_bronze(_messages_stream(spark, tables_dir), path, f"{root}/_chk/bronze", CATCH_UP), path)
    return path


def run_silver(spark: SparkSession, tables_dir: str, root: str, bronze_path: str) -> str:
    path = f"{root}/silver"
    bronze = spark.readStream.schema(ps.bronze_schema(spark)).parquet(bronze_path)
    _run(ps.start_silver(bronze, lambda: read_table(spark, tables_dir, "customer_profiles"), path,
                         f"{root}/_chk/silver", CATCH_UP), path)
    return path


def fraud_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze table built by the ingest stream."""
    root = new_work_dir(spark, "bronze-stream")
    return spark.read.schema(ps.bronze_schema(spark)).parquet(run_bronze(spark, tables_dir, root)).select(*BRONZE_COLUMNS)


def fraud_silver_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver table built by the enrichment stream over the bronze stream's output."""
    root = new_work_dir(spark, "silver-stream")
    silver = run_silver(spark, tables_dir, root, run_bronze(spark, tables_dir, root))
    return spark.read.schema(ps.silver_schema(spark)).parquet(silver).select(*SILVER_COLUMNS)


def fraud_alert_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert audit table built by the routing stream (bronze -> silver -> alerts)."""
    root = new_work_dir(spark, "alert-stream")
    silver_path = run_silver(spark, tables_dir, root, run_bronze(spark, tables_dir, root))
    silver = spark.readStream.schema(ps.silver_schema(spark)).parquet(silver_path)
    _run(ps.start_alert_routing(silver, ps.publish_to_files(f"{root}/topic"), f"{root}/audit", f"{root}/outbox",
                                f"{root}/_chk/alerts", CATCH_UP))
    audit = read_if_exists(spark, f"{root}/audit")
    if audit is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return audit.select(*ps.ALERT_COLUMNS)


def fraud_layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run payments through all layers and compare the written tables per event date."""
    root = new_work_dir(spark, "reconciliation")
    bronze_path = run_bronze(spark, tables_dir, root)
    silver_path, schema = run_silver(spark, tables_dir, root, bronze_path), ps.silver_schema(spark)
    _run(ps.start_alert_routing(spark.readStream.schema(schema).parquet(silver_path), ps.publish_to_files(f"{root}/topic"), f"{root}/audit",
                                f"{root}/outbox", f"{root}/_chk/alerts", CATCH_UP), f"{root}/audit")
    silver = spark.read.schema(schema).parquet(silver_path)
    with small_tasks(spark):
        gold = replace_table(customer_daily_summary(silver), f"{root}/gold")
    return reconcile_layers(spark.read.schema(ps.bronze_schema(spark)).parquet(bronze_path), silver,
                            spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/audit"), gold)


def alert_digest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One digest per micro-batch of the alert stream that had alerts, from the outbox table."""
    root = new_work_dir(spark, "digest-stream")
    silver_path = run_silver(spark, tables_dir, root, run_bronze(spark, tables_dir, root))
    silver = spark.readStream.schema(ps.silver_schema(spark)).parquet(silver_path)
    _run(ps.start_alert_routing(silver, ps.publish_to_files(f"{root}/topic"), f"{root}/audit", f"{root}/outbox",
                                f"{root}/_chk/alerts", CATCH_UP))
    columns = "batch_id long, alert_count long, top_keys array<string>, digest string"
    outbox = read_if_exists(spark, f"{root}/outbox")
    return spark.createDataFrame([], columns) if outbox is None else outbox.select(
        F.col("batch_id").cast("long").alias("batch_id"), "alert_count", "top_keys", "digest")


def gold_late_date_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold maintained incrementally: each batch replaces only the dates it touched."""
    root = new_work_dir(spark, "gold-merge")
    _run(ps.start_gold_merge(_messages_stream(spark, tables_dir),
                             lambda: read_table(spark, tables_dir, "customer_profiles"),
                             f"{root}/silver", f"{root}/gold", f"{root}/_chk/gold", CATCH_UP))
    schema = customer_daily_summary(spark.createDataFrame([], ps.silver_schema(spark))).schema
    return read_slices(spark, f"{root}/gold", "business_date", schema)


def payment_silver_dedup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver with one row per transaction, its first landing. Gold of these rows counts each payment once.

    With ``root`` a later run goes on where the last one stopped.
    """
    root = root or new_work_dir(spark, "silver-dedup")
    silver_path, schema, out = run_silver(spark, tables_dir, root, run_bronze(spark, tables_dir, root)), ps.silver_schema(spark), f"{root}/silver_unique"
    _run(start_first_landings(spark.readStream.schema(schema).parquet(silver_path), lambda: spark.read.schema(schema).parquet(silver_path),
                              out, f"{root}/_chk/unique", CATCH_UP), out)
    return first_landings(spark.read.schema(schema.add("is_correction", "boolean")).parquet(out)).select(*SILVER_COLUMNS)


def payment_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First landing of each transaction id from the message stream."""
    return payment_silver_dedup(spark, tables_dir).select("transaction_id", "message_id", "customer_id", "event_time_ts", "amount", "kafka_timestamp")


def feed_counters_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly feed counters kept by the stream; the input's last hours are counted as far as it goes."""
    root = new_work_dir(spark, "feed-counters")
    out = f"{root}/counters"
    _run(ps.start_feed_counters(_messages_stream(spark, tables_dir), out, f"{root}/_chk", CATCH_UP), f"{out}/counts")
    return ps.read_feed_counters(spark, out).select("bucket_start", *ps.COUNTER_COLUMNS, *[f"cum_{c}" for c in ps.COUNTER_COLUMNS])


def payment_topic_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of the feed counters in each topic partition, from the table that their stream keeps."""
    root = new_work_dir(spark, "topic-lag")
    _run(ps.start_feed_counters(_messages_stream(spark, tables_dir), f"{root}/counters", f"{root}/_chk", CATCH_UP), f"{root}/counters/progress")
    return ps.read_topic_lag(spark, f"{root}/counters")


def velocity_check_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst flags computed as messages arrive, counting only earlier arrivals."""
    root = new_work_dir(spark, "velocity-stream")
    _run(start_velocity_stream(_messages_stream(spark, tables_dir), f"{root}/velocity", f"{root}/history",
                               f"{root}/_chk", CATCH_UP), f"{root}/velocity")
    schema = "message_id long, customer_id string, event_time_ts timestamp, velocity_count long, velocity_flag boolean"
    return spark.read.schema(schema).parquet(f"{root}/velocity").drop("batch_id")
