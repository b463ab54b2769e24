"""Payment fraud transforms: profile enrichment, rule flags, alerts and summaries.

All functions are ``DataFrame -> DataFrame`` over usable payment events (see
``sparkmarts.sources.messages``) and work unchanged on streaming frames unless
noted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.rounding import LARGEST, exact_decimal, half_up_mean, half_up_sum, round_half_up
from sparkmarts.functions.times import MICROS_PER_SECOND, utc_hour_start

# Rule thresholds of the fraud engine.
HIGH_AMOUNT = 8000.0
EXTREME_AMOUNT = 10000.0
HIGH_RISK = 0.7
CRITICAL_RISK = 0.9
REPEAT_FRAUD_COUNT = 2

# Profile fields joined onto events, with the value used when a customer has
# no profile or the field is null.
PROFILE_DEFAULTS = {
    "customer_risk_score": 0.0,
    "kyc_verified": False,
    "account_age_days": 0,
    "previous_fraud_count": 0,
    "avg_transaction_amount": 0.0,
}
PROFILE_TYPES = {
    "customer_risk_score": "double",
    "kyc_verified": "boolean",
    "account_age_days": "int",
    "previous_fraud_count": "int",
    "avg_transaction_amount": "double",
}

# Merchant categories treated as high risk.
HIGH_RISK_MERCHANT_CATEGORIES = ["gaming", "crypto_exchange", "gift_cards", "electronics", "travel", "wire_transfer"]

SEVERITY_ORDER = ["CRITICAL", "HIGH", "MEDIUM"]


def enrich_with_profiles(events: DataFrame, profiles: DataFrame,
                         extra_columns: Sequence[str] = ()) -> DataFrame:
    """Left-join the five profile fields by exact ``customer_id``; every event is kept.

    Missing profiles and null fields take ``PROFILE_DEFAULTS``; ``has_profile``
    tells whether a profile row exists. Profile keys must be unique. Spark
    picks the join by the measured size and splits skewed customers.
    """
    dim = profiles.select(
        F.col("customer_id").alias("_profile_customer_id"),
        *[F.col(c).cast(PROFILE_TYPES[c]).alias(c) for c in PROFILE_DEFAULTS],
        *extra_columns,
        F.lit(True).alias("has_profile"))
    joined = events.join(dim, events["customer_id"] == dim["_profile_customer_id"], "left")
    filled = [F.coalesce(F.col(c), F.lit(v).cast(PROFILE_TYPES[c])).alias(c)
              for c, v in PROFILE_DEFAULTS.items()]
    keep = [c for c in events.columns]
    return joined.select(*keep, *filled, *extra_columns,
                         F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"))


def _flag(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def add_rule_flags(df: DataFrame, high_amount: float = HIGH_AMOUNT, high_risk: float = HIGH_RISK,
                   repeat_fraud: int = REPEAT_FRAUD_COUNT) -> DataFrame:
    """Add ``high_amount_flag``, ``high_customer_risk_flag`` and ``fraud_rule_triggered``.

    Never null: a null input counts as false.
    """
    high_amount_flag = _flag(F.col("amount") > F.lit(high_amount))
    high_risk_flag = _flag(F.col("customer_risk_score") > F.lit(high_risk))
    triggered = (high_amount_flag | high_risk_flag
                 | _flag(F.col("previous_fraud_count") >= F.lit(repeat_fraud))
                 | _flag(F.col("is_velocity_burst")))
    return df.withColumns({
        "high_amount_flag": high_amount_flag,
        "high_customer_risk_flag": high_risk_flag,
        "fraud_rule_triggered": triggered,
    })


def alert_candidates(flagged: DataFrame) -> DataFrame:
    """Rows that tripped any fraud rule."""
    return flagged.filter(F.col("high_amount_flag") | F.col("high_customer_risk_flag")
                          | F.col("fraud_rule_triggered"))


def alert_reason() -> Column:
    """First matching reason in the fixed rule order."""
    amount, risk = F.col("amount"), F.col("customer_risk_score")
    return (F.when(_flag(amount >= EXTREME_AMOUNT), "EXTREME_AMOUNT")
            .when(_flag(amount > HIGH_AMOUNT), "HIGH_AMOUNT")
            .when(_flag(risk > HIGH_RISK), "HIGH_CUSTOMER_RISK")
            .when(_flag(F.col("previous_fraud_count") >= REPEAT_FRAUD_COUNT), "REPEAT_FRAUD_HISTORY")
            .when(_flag(F.col("is_velocity_burst")), "VELOCITY_BURST")
            .otherwise("RULE_TRIGGERED"))


def alert_severity() -> Column:
    """CRITICAL / HIGH / MEDIUM from amount and customer risk, independent of the reason."""
    amount, risk = F.col("amount"), F.col("customer_risk_score")
    return (F.when(_flag(amount >= EXTREME_AMOUNT) | _flag(risk >= CRITICAL_RISK), "CRITICAL")
            .when(_flag(amount > HIGH_AMOUNT) | _flag(risk > HIGH_RISK), "HIGH")
            .otherwise("MEDIUM"))


def alert_key() -> Column:
    """Readable alert key ``customer_id:transaction_id``."""
    return F.concat_ws(":", F.col("customer_id"), F.col("transaction_id"))


def alert_id() -> Column:
    """Replay-stable id: lowercase hex SHA-256 of the UTF-8 alert key."""
    return F.sha2(F.col("alert_key"), 256)


def build_alerts(flagged: DataFrame, clock: Column | None = None) -> DataFrame:
    """Alerts of flagged silver rows: reason, severity, key, id and ``alert_time``."""
    return (alert_candidates(flagged)
            .withColumn("alert_key", alert_key())
            .withColumn("alert_id", alert_id())
            .withColumn("alert_reason", alert_reason())
            .withColumn("severity", alert_severity())
            .withColumn("alert_time", clock if clock is not None else F.current_timestamp()))


def keyed_json(df: DataFrame, key_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Message form of rows: ``key`` text and ``value``, a JSON object of the columns.

    Null columns are omitted from the object.
    """
    return df.select(F.col(key_col).cast("string").alias("key"),
                     F.to_json(F.struct(*value_cols)).alias("value"))


def severity_rank() -> Column:
    return (F.when(F.col("severity") == "CRITICAL", 0)
            .when(F.col("severity") == "HIGH", 1).otherwise(2))


def alert_digest(alerts: DataFrame, group_cols: Sequence[str], top_n: int = 5,
                 header: Column | None = None, bullet: str = "") -> DataFrame:
    """One message per group of alerts: true count and the ``top_n`` most severe.

    Order: severity, amount descending (nulls last), alert key. The top rows
    come from ``row_number() <= top_n``, which Spark limits per partition before
    the shuffle, so a huge group never travels whole to one task.
    """
    group_cols = list(group_cols)
    order = Window.partitionBy(*group_cols).orderBy(
        severity_rank(), F.col("amount").desc_nulls_last(), F.col("alert_key"))
    top = (alerts.withColumn("_rank", F.row_number().over(order))
           .filter(F.col("_rank") <= top_n)
           .groupBy(*group_cols)
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("_rank"), "alert_key", "customer_id", "amount",
               "customer_risk_score", "alert_reason", "severity"))).alias("_top")))
    counts = alerts.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("alert_count"))
    if header is None:
        header = F.concat(F.lit("Fraud alert digest "),
                          F.concat_ws(" ", *[F.col(c).cast("string") for c in group_cols]),
                          F.lit(": "), F.col("alert_count").cast("string"), F.lit(" alerts"))
    lines = F.transform(F.col("_top"), lambda a: F.concat_ws(
        " | ", F.concat(F.lit(bullet), a["customer_id"]), F.coalesce(a["amount"].cast("string"), F.lit("null")),
        a["customer_risk_score"].cast("string"), a["alert_reason"], a["severity"]))
    return (counts.join(top, group_cols, "left")
            .select(*group_cols, "alert_count",
                    F.transform(F.col("_top"), lambda a: a["alert_key"]).alias("top_keys"),
                    F.concat_ws("\n", header, F.array_join(lines, "\n")).alias("digest")))


def customer_daily_summary(silver: DataFrame) -> DataFrame:
    """Gold per (business_date, customer_id): counts, amount sums and means, risk figures.

    Amounts and risks are summed as exact decimals and rounded half-up (2 dp
    for money, 4 dp for risk); currencies are summed unconverted.
    """
    amount, risk = F.col("amount"), F.col("customer_risk_score")
    return silver.groupBy(F.col("bronze_date").alias("business_date"), "customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("fraud_rule_triggered")).alias("fraud_txn_count"),
        half_up_sum(amount, 2).alias("total_amount"),
        half_up_mean(amount, 2).alias("avg_amount"),
        half_up_mean(risk, 4).alias("avg_customer_risk_score"),
        round_half_up(F.max(risk), 4).alias("max_customer_risk_score"),
        F.count_if(F.col("high_amount_flag")).alias("high_amount_txn_count"),
        F.count_if(F.col("high_customer_risk_flag")).alias("high_risk_txn_count"))


def customer_fraud_mart(silver: DataFrame) -> DataFrame:
    """Mart per (bronze_date, customer_id): totals, rule hits, amount and risk figures.

    Like the gold summary but with the maximum risk unrounded.
    """
    amount, risk = F.col("amount"), F.col("customer_risk_score")
    return silver.groupBy("bronze_date", "customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("fraud_rule_triggered")).alias("fraud_transactions"),
        half_up_mean(amount, 2).alias("avg_transaction_amount"),
        half_up_sum(amount, 2).alias("total_transaction_amount"),
        half_up_mean(risk, 4).alias("avg_customer_risk_score"),
        F.max(risk).alias("max_customer_risk_score"))


def derived_risk_signals(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """International (country differs from the profile's home country) and high-risk-merchant signals."""
    dim = profiles.select(F.col("customer_id").alias("_profile_customer_id"), "home_country")
    joined = events.join(dim, events["customer_id"] == dim["_profile_customer_id"], "left")
    return joined.withColumns({
        "derived_international": _flag(F.col("country") != F.col("home_country")),
        "derived_high_risk_merchant": _flag(F.col("merchant_category").isin(*HIGH_RISK_MERCHANT_CATEGORIES)),
    }).drop("_profile_customer_id")


def baseline_risk_score() -> Column:
    """0.08 + min(amount/50000, 0.30) + 0.20 intl + 0.25 high-risk merchant + 0.30 burst, max 0.99, 4 dp.

    Rounded half-up once, from all digits of the amount; null when any input is null.
    """
    signals = [("is_international", "0.20"), ("is_high_risk_merchant", "0.25"), ("is_velocity_burst", "0.30")]
    raised = F.lit("0.08").cast("decimal(3,2)")
    for flag, share in signals:
        raised = (raised + F.when(F.col(flag), F.lit(share)).otherwise(F.lit("0")).cast("decimal(3,2)")).cast("decimal(3,2)")
    # amount / 50000 as an exact decimal product (a decimal division would round first); from 15000 on the share is capped.
    share = exact_decimal(F.least(F.col("amount"), F.lit(15_000.0))).cast("decimal(31,20)") * F.lit("0.00002").cast("decimal(5,5)")
    exact = F.round(F.least(share + raised, F.lit("0.99").cast("decimal(3,2)")), 4).cast("double")
    # Only amounts far below zero have no exact share.
    score = F.when(F.col("amount") > -LARGEST, exact).otherwise(F.round(F.col("amount") / 50_000 + raised.cast("double"), 4))
    present = F.col("amount").isNotNull()
    for flag, _ in signals:
        present &= F.col(flag).isNotNull()
    return F.when(present, score)


def velocity_counts(events: DataFrame, key: str = "customer_id", ts: str = "event_time_ts",
                    distinct_col: str = "transaction_id", window_seconds: int = 300,
                    threshold: int = 3, bucket_seconds: int = 600) -> DataFrame:
    """Trailing-window burst count per event: distinct ids of the same key in [ts - t, ts].

    Each id adds 1 at its time and takes it back when its window ends or the id
    comes again, whichever is first; the running sum is the distinct count.

    Skew-safe: rows are partitioned by (key, time bucket) instead of by key,
    and each bucket also receives a copy of the last ``window_seconds`` of the
    previous bucket, so one hot customer spreads over many tasks while every
    window stays complete.
    """
    if window_seconds > bucket_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    window_us = window_seconds * MICROS_PER_SECOND
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    with_bucket = events.withColumn("_us", F.unix_micros(F.col(ts))).withColumn("_bucket", F.floor(F.col("_us") / bucket_us))
    in_halo = F.col("_us") >= (F.col("_bucket") + 1) * bucket_us - window_us
    copies = with_bucket.withColumn(
        "_copy", F.explode(F.when(in_halo, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    # One shuffle on (key, bucket) serves both windows below.
    placed = (copies.withColumn("_bucket", F.col("_bucket") + F.col("_copy").cast("long"))
              .repartition(key, "_bucket"))
    again = F.lead("_us").over(Window.partitionBy(key, "_bucket", distinct_col).orderBy("_us"))
    until = F.least(F.coalesce(again, F.col("_us") + window_us + 1), F.col("_us") + window_us + 1)
    steps = placed.withColumn("_until", until).withColumn("_step", F.explode(F.array(
        F.struct(F.col("_us").alias("at"), F.lit(1).alias("change")), F.struct(F.col("_until").alias("at"), F.lit(-1).alias("change")))))
    so_far = Window.partitionBy(key, "_bucket").orderBy("_step.at").rangeBetween(Window.unboundedPreceding, 0)
    counted = steps.withColumn("velocity_count", F.sum("_step.change").over(so_far).cast("long"))
    return (counted.filter(~F.col("_copy") & (F.col("_step.change") == 1))
            .withColumn("velocity_flag", F.col("velocity_count") >= threshold)
            .drop("_us", "_bucket", "_until", "_step", "_copy"))


def feed_counters(parsed: DataFrame, bucket_col: str = "kafka_timestamp") -> DataFrame:
    """Hourly feed health with running totals.

    Per UTC hour of ``bucket_col``: messages, usable events, fraud-labelled
    events and unparsable messages; ``cum_*`` are running totals over hours.
    The running sum is a window over the hourly aggregate only.
    """
    hourly = parsed.groupBy(utc_hour_start(F.col(bucket_col)).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_usable")).alias("events"),
        F.count_if(F.col("_usable") & (F.col("fraud_label") == 1)).alias("fraud_events"),
        F.count_if(F.col("corrupt")).alias("errors"))
    return running_totals(hourly)


def running_totals(hourly: DataFrame) -> DataFrame:
    """Add ``cum_*`` running totals over ``bucket_start`` to an hourly counter table."""
    running = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select(
        "bucket_start", "messages", "events", "fraud_events", "errors",
        *[F.sum(c).over(running).cast("long").alias(f"cum_{c}")
          for c in ("messages", "events", "fraud_events", "errors")])


def confusion_counts(df: DataFrame, prediction: Column, label: Column,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """n, tp, fp, fn, tn with precision, recall and F1 of the positive class.

    Each ratio is 0 when its denominator is 0.
    """
    pred = prediction.cast("boolean")
    lab = label == 1
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & lab).alias("tp"),
        F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & lab).alias("fn"),
        F.count_if(~pred & ~lab).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(0.0)
    return agg.withColumns({"precision": precision.cast("double"), "recall": recall.cast("double"),
                            "f1": f1.cast("double")})


def refreshed_profiles(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """Profiles with each customer's mean amount and number of frauds from ``payments``, one row per payment.

    Customers without payments keep their row, new customers get one. Without any amount the old mean stays.
    """
    paid = payments.groupBy(F.col("customer_id").alias("payer")).agg(
        half_up_mean(F.col("amount"), 2).alias("mean_amount"), F.count_if(F.col("fraud_label") == 1).cast("int").alias("frauds"))
    joined = profiles.join(paid, F.col("customer_id") == F.col("payer"), "full")
    has_paid = F.col("payer").isNotNull()
    return joined.select(
        F.coalesce("customer_id", "payer").alias("customer_id"), "customer_risk_score", "kyc_verified", "account_age_days",
        F.when(has_paid, F.col("frauds")).otherwise(F.col("previous_fraud_count")).alias("previous_fraud_count"),
        F.coalesce("mean_amount", "avg_transaction_amount").alias("avg_transaction_amount"), "home_country",
        F.when(has_paid, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"))


def reconcile_layers(bronze: DataFrame, silver: DataFrame, alerts: DataFrame, gold: DataFrame) -> DataFrame:
    """Rows of each layer per event date (null for messages without one), and whether they balance."""
    one = F.lit(1)
    layers = [
        bronze.select("bronze_date", one.alias("bronze_rows"), F.col("is_bad").cast("int").alias("bad_rows")),
        silver.select("bronze_date", one.alias("silver_rows")),
        alerts.select("bronze_date", one.alias("alert_rows")),
        gold.select(F.col("business_date").alias("bronze_date"), F.col("txn_count").alias("gold_transactions"), F.col("fraud_txn_count").alias("gold_rule_hits"))]
    counts = ["bronze_rows", "bad_rows", "silver_rows", "alert_rows", "gold_transactions", "gold_rule_hits"]
    rows = layers[0]
    for layer in layers[1:]:
        rows = rows.unionByName(layer, allowMissingColumns=True)
    return rows.groupBy("bronze_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]).withColumn(
        "balanced", (F.col("bronze_rows") == F.col("bad_rows") + F.col("silver_rows")) & (F.col("silver_rows") == F.col("gold_transactions"))
        & (F.col("alert_rows") == F.col("gold_rule_hits")))
