"""Batch fraud jobs over the landed ``payment_messages`` and ``customer_profiles`` tables.

Each job takes ``(spark, tables_dir)`` and returns its result DataFrame. Jobs
that also publish a table return what they wrote; the last argument names the
table's home, where each run replaces it. Without one, a run gets a folder of its
own under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators import fraud as fr
from sparkmarts.operators.history import history_features
from sparkmarts.operators.postings import first_per_key
from sparkmarts.operators.rings import customer_rings, joined_groups, shared_means
from sparkmarts.session import new_work_dir
from sparkmarts.sinks.tables import save_named_table, small_tasks
from sparkmarts.sinks.versions import current_table, replace_table
from sparkmarts.sources.messages import (
    EVENT_FIELDS, bad_message_reasons, member_types, offset_runs, parse_payment_messages, to_bronze, usable_events, with_event_time,
)
from sparkmarts.sources.tables import read_table
from sparkmarts.operators.quality import assert_checks, not_null_report

MESSAGES = "payment_messages"
PROFILES = "customer_profiles"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROFILES)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable payment events (re-deliveries included)."""
    return usable_events(messages(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.enrich_with_profiles(events(spark, tables_dir), profiles(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows: usable events with profile fields and rule flags."""
    return fr.add_rule_flags(enriched(spark, tables_dir))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.build_alerts(silver(spark, tables_dir))


def parse_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message expanded into the 20 typed event fields, raw text and ``corrupt`` mark."""
    return parse_payment_messages(messages(spark, tables_dir))


def event_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event instant and UTC date for every message whose payload is a JSON object."""
    parsed = with_event_time(parse_payment_messages(messages(spark, tables_dir)))
    return parsed.filter(~F.col("corrupt")).select("message_id", "event_time", "event_time_ts", "bronze_date")


def bronze_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of the whole message table (batch form of the ingest stream)."""
    return to_bronze(messages(spark, tables_dir))


def bronze_bad_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine: messages that cannot become events, with the first failing check.

    The rows are written to a quarantine table, which is returned.
    """
    bad = bad_message_reasons(messages(spark, tables_dir))
    return replace_table(bad, quarantine or new_work_dir(spark, "quarantine"))


def lookup_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable events with the five profile fields (defaults when absent) and ``has_profile``."""
    return enriched(spark, tables_dir).select(
        "message_id", "customer_id", *fr.PROFILE_DEFAULTS, "has_profile")


def fraud_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver(spark, tables_dir).select(
        "message_id", "amount", "customer_risk_score", "previous_fraud_count", "is_velocity_burst",
        "high_amount_flag", "high_customer_risk_flag", "fraud_rule_triggered")


def alert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert candidates: silver rows that tripped any rule."""
    return fr.alert_candidates(silver(spark, tables_dir)).select(
        "message_id", "transaction_id", "customer_id", "amount", "customer_risk_score",
        "previous_fraud_count", "is_velocity_burst")


def alert_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts(spark, tables_dir).select("message_id", "amount", "customer_risk_score", "alert_reason")


def alert_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts(spark, tables_dir).select("message_id", "amount", "customer_risk_score", "severity")


def alert_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts(spark, tables_dir).select("message_id", "alert_key", "alert_id")


ALERT_MESSAGE_COLUMNS = ["message_id", "transaction_id", "customer_id", "amount", "customer_risk_score",
                         "previous_fraud_count", "is_velocity_burst", "alert_key"]


def to_keyed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert as a message: key ``alert_key`` and the alert row as a JSON object."""
    rows = alerts(spark, tables_dir)
    return rows.select("message_id", F.col("alert_key").alias("key"),
                       F.to_json(F.struct(*ALERT_MESSAGE_COLUMNS)).alias("value"))


def alert_digest(spark: SparkSession, tables_dir: str, outbox: str | None = None) -> DataFrame:
    """Daily digest of alerts, written to an outbox table for delivery and returned."""
    digest = fr.alert_digest(alerts(spark, tables_dir), ["bronze_date"])
    return replace_table(digest, outbox or new_work_dir(spark, "alert-outbox"))


def risk_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    derived = fr.derived_risk_signals(events(spark, tables_dir), profiles(spark, tables_dir))
    return derived.select("message_id", "country", "home_country", "merchant_category",
                          "derived_international", "derived_high_risk_merchant")


def baseline_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir).select(
        "message_id", "amount", fr.baseline_risk_score().alias("recomputed_score"),
        F.col("baseline_risk_score").alias("given_score"))


def velocity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments of the same customer in the trailing five minutes; bursts of three or more."""
    counted = fr.velocity_counts(events(spark, tables_dir).select(
        "message_id", "customer_id", "transaction_id", "event_time_ts"))
    return counted.select("message_id", "customer_id", "event_time_ts", "velocity_count", "velocity_flag")


def feed_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly feed health by arrival hour, with running totals."""
    parsed = with_event_time(parse_payment_messages(messages(spark, tables_dir)))
    from sparkmarts.sources.messages import usable_condition
    return fr.feed_counters(parsed.withColumn("_usable", usable_condition()))


def fraud_rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule flag against fraud label, per merchant category."""
    rows = silver(spark, tables_dir).filter(F.col("fraud_label").isNotNull())
    return fr.confusion_counts(rows, F.col("fraud_rule_triggered"), F.col("fraud_label"),
                               ["merchant_category"])


def ml_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule flag scored as a classifier of the fraud label: confusion counts and ratios."""
    rows = silver(spark, tables_dir).filter(F.col("fraud_label").isNotNull())
    scored = fr.confusion_counts(rows, F.col("fraud_rule_triggered"), F.col("fraud_label"))
    return scored.select("n", "tp", "fp", "fn", "tn",
                         F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n"))
                         .otherwise(0.0).cast("double").alias("accuracy"),
                         "precision", "recall", "f1")


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer daily fraud summary over all of silver (no write)."""
    return fr.customer_daily_summary(silver(spark, tables_dir))


def fraud_gold_daily_refresh(spark: SparkSession, tables_dir: str, gold: str | None = None) -> DataFrame:
    """Full recompute of gold from silver; the whole table is replaced, partitioned by date."""
    with small_tasks(spark):
        return replace_table(daily_summary(spark, tables_dir), gold or new_work_dir(spark, "gold-daily"), ["business_date"])


def fraud_customer_mart_build(spark: SparkSession, tables_dir: str,
                              table_name: str = "fct_customer_fraud_summary") -> DataFrame:
    """Customer fraud mart as a named table; a failing not-null test ends the job and leaves the old table."""
    path = new_work_dir(spark, "mart")
    mart = replace_table(fr.customer_fraud_mart(silver(spark, tables_dir)), f"{path}/tested")
    assert_checks(not_null_report(mart, ["customer_id", "total_transactions"], table_name))
    save_named_table(mart, table_name, f"{path}/table")
    return spark.table(table_name)


def payment_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of landed offsets; lost messages lie before those with ``missing_before`` above 0."""
    runs = offset_runs(messages(spark, tables_dir))
    return runs.select("topic_partition", "first_offset", "last_offset", "messages", "missing_before", "first_received", "last_received")


def _first_landings(payments: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction, the first that landed."""
    return first_per_key(payments.select("transaction_id", *columns, "kafka_timestamp", "message_id"), ["transaction_id"], ["kafka_timestamp", "message_id"])


def customer_profile_refresh(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Replace the profile table in ``home`` by one that knows each customer's payments; the landed profiles are the first."""
    home = home or new_work_dir(spark, "profiles")
    known = current_table(spark, home)
    payments = _first_landings(events(spark, tables_dir), "customer_id", "amount", "fraud_label")
    return replace_table(fr.refreshed_profiles(profiles(spark, tables_dir) if known is None else known, payments), home)


def payment_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that the payment feed really carries, how often and since when."""
    return member_types(messages(spark, tables_dir))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def payment_history_features(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Feature table for fraud models: each payment with what was known of its customer just before."""
    home = home or new_work_dir(spark, "payment-history")
    first = _first_landings(events(spark, tables_dir), "customer_id", "event_time_ts", "card_id", "amount", "fraud_label")
    payments = _stored(first, f"{new_work_dir(spark, 'payments')}/first-landings")
    return replace_table(history_features(payments), home)


def payment_account_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped into rings by shared accounts and cards, with each ring's payments and frauds."""
    work = new_work_dir(spark, "account-rings")
    payments = _stored(events(spark, tables_dir).select("customer_id", "account_id", "card_id", "transaction_id", "fraud_label"), f"{work}/payments")
    groups = joined_groups(shared_means(payments), lambda links, step: _stored(links, f"{work}/links-{step}"))
    return customer_rings(payments, groups)
