"""What was known of a customer just before each payment, for fraud models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTALS = ["payments", "amounts", "amount_sum", "frauds"]


def earlier_totals(payments: DataFrame) -> DataFrame:
    """Per customer and instant with payments: totals and latest instant of all strictly earlier payments.

    Totals are summed within hours and then over the hours before, so that even a customer with very
    many payments is spread over many tasks.
    """
    instants = payments.groupBy("customer_id", "event_time_ts").agg(
        F.count("*").alias("payments"), F.count("amount").alias("amounts"), F.sum("amount").alias("amount_sum"),
        F.count_if(F.col("fraud_label") == 1).alias("frauds")).withColumn("hour", F.date_trunc("hour", "event_time_ts"))
    hours = instants.groupBy("customer_id", "hour").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("event_time_ts").alias("latest"))

    def before(keys: list[str], order: str, latest: str, suffix: str) -> list:
        rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [*[F.sum(c).over(rows).alias(f"{c}_{suffix}") for c in TOTALS], F.max(latest).over(rows).alias(f"latest_{suffix}")]

    past_hours = hours.select("customer_id", "hour", *before(["customer_id"], "hour", "latest", "past"))
    this_hour = instants.select("customer_id", "event_time_ts", "hour", *before(["customer_id", "hour"], "event_time_ts", "event_time_ts", "now"))
    return this_hour.join(past_hours, ["customer_id", "hour"]).select(
        "customer_id", "event_time_ts", F.coalesce("latest_now", "latest_past").alias("latest"),
        *[(F.coalesce(f"{c}_past", F.lit(0)) + F.coalesce(f"{c}_now", F.lit(0))).alias(c) for c in TOTALS])


def history_features(payments: DataFrame) -> DataFrame:
    """One row per payment with its customer's history; later payments never change it, however late they arrive.

    Payments at the same instant don't see each other. ``payments`` has one row per transaction.
    """
    first_uses = payments.where("card_id is not null").groupBy("customer_id", "card_id").agg(F.min("event_time_ts").alias("first_use"))
    since = (F.unix_micros("event_time_ts") - F.unix_micros("latest")) / 1_000_000
    return (payments.join(earlier_totals(payments), ["customer_id", "event_time_ts"]).join(first_uses, ["customer_id", "card_id"], "left").select(
        "transaction_id", "customer_id", "event_time_ts", F.col("payments").alias("prior_payments"),
        F.when(F.col("amounts") > 0, F.col("amount_sum") / F.col("amounts")).alias("prior_avg_amount"),
        F.col("frauds").alias("prior_fraud"), since.alias("seconds_since_last"),
        F.coalesce(F.col("first_use") == F.col("event_time_ts"), F.lit(False)).alias("new_card"), "amount", "fraud_label"))
