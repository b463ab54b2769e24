"""Structured Streaming jobs over the payment message feed.

Each ``start_*`` function takes a streaming DataFrame (or reads one from a
path), wires the shared batch transforms into a sink with its own checkpoint
and returns the running ``StreamingQuery``. ``trigger`` is passed through to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` for a
bounded catch-up run or ``{"processingTime": "30 seconds"}``).

Sinks are replay-safe: the file sink commits through its own log, and every
``foreachBatch`` writer replaces a ``batch_id=<n>`` folder, so a batch that is
replayed after a failure rewrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkmarts.functions.times import utc_hour_start
from sparkmarts.operators import fraud as fr
from sparkmarts.sinks.tables import batch_folder, small_tasks, unsorted_writes, write_batch_idempotent, write_batch_once, write_stream_batch
from sparkmarts.sinks.versions import replace_slices
from sparkmarts.sources.tables import read_if_exists
from sparkmarts.sources.messages import MESSAGE_SCHEMA, parse_payment_messages, to_bronze, usable_condition, with_event_time

Trigger = dict


def _start(writer, trigger: Trigger | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


# ---------------------------------------------------------------- bronze

def start_bronze(messages: DataFrame, bronze_path: str, checkpoint: str,
                 trigger: Trigger | None = None) -> StreamingQuery:
    """Messages -> bronze rows appended to a table partitioned by ``bronze_date``.

    Every message is kept, bad ones marked ``is_bad``. The file sink's commit
    log plus the checkpoint make a restart neither skip nor repeat a message.
    Run it within ``unsorted_writes`` to spare each task the sorting of its rows.
    """
    writer = (to_bronze(messages).writeStream.format("parquet").outputMode("append").option("compression", "zstd")
              .partitionBy("bronze_date").option("path", bronze_path).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


# ---------------------------------------------------------------- silver

SILVER_DROP = ["json_str", "ingest_time", "is_bad"]


def bronze_schema(spark: SparkSession) -> T.StructType:
    """Columns of the bronze table, which a feed without messages doesn't show."""
    return to_bronze(spark.createDataFrame([], MESSAGE_SCHEMA)).schema


def silver_schema(spark: SparkSession) -> T.StructType:
    """Columns of the silver table with its folders, which a feed of bad messages doesn't show."""
    profiles = spark.createDataFrame([], ", ".join(["customer_id string", *(f"{c} {t}" for c, t in fr.PROFILE_TYPES.items())]))
    rows = silver_rows(spark.createDataFrame([], bronze_schema(spark)), profiles)
    return T.StructType(rows.schema.fields).add("stream", "string").add("batch_id", "integer")


def silver_rows(bronze_batch: DataFrame, profiles: DataFrame) -> DataFrame:
    """Usable bronze rows enriched with profiles and flagged, stamped ``silver_ingest_time``."""
    usable = bronze_batch.filter(~F.col("is_bad")).drop(*SILVER_DROP)
    return (fr.add_rule_flags(fr.enrich_with_profiles(usable, profiles))
            .drop("has_profile").withColumn("silver_ingest_time", F.current_timestamp()))


def split_frequent_keys(batch: DataFrame) -> None:
    """Let joins in a stream's batches spread the rows of one frequent customer over several tasks, unsorted.

    By default a shuffled partition is split only beyond 256 MB, and both sides of a join are
    sorted, which takes memory for a task's whole payments. Where the profiles of every partition
    are small, they are hashed instead and the payments pass by. A stream has a session of its own,
    so the caller's settings stay as they are.
    """
    for name in ("advisoryPartitionSizeInBytes", "skewJoin.skewedPartitionThresholdInBytes", "maxShuffledHashJoinLocalMapThreshold"):
        batch.sparkSession.conf.set(f"spark.sql.adaptive.{name}", "32m")


def write_dated_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a stream's micro-batch once, in a folder per ``bronze_date``."""
    with unsorted_writes(rows.sparkSession):
        write_batch_once(rows, path, batch_id, ["bronze_date"])


def start_silver(bronze: DataFrame, load_profiles: Callable[[], DataFrame], silver_path: str,
                 checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Bronze stream -> silver, one replay-safe folder per micro-batch.

    ``load_profiles`` is called for every micro-batch, so profile updates are
    seen by the next batch. Silver is partitioned by batch and ``bronze_date``
    so later date-bounded reads prune files. A replayed batch that is already
    committed is left alone: new files would look like new rows to the streams
    that read silver.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        split_frequent_keys(batch)
        rows = silver_rows(batch, load_profiles())
        write_dated_rows(rows, silver_path, batch_id)

    writer = bronze.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ---------------------------------------------------------------- alerts

ALERT_COLUMNS = ["message_id", "alert_key", "alert_id", "transaction_id", "customer_id", "bronze_date", "amount",
                 "customer_risk_score", "previous_fraud_count", "is_velocity_burst", "alert_reason", "severity",
                 "alert_time"]


def publish_to_files(root: str) -> Callable[[DataFrame, int], None]:
    """Alert publisher writing ``(key, value)`` JSON messages to a folder per stream and batch under ``root``.

    For a broker, pass a publisher that writes the same two columns with
    ``df.write.format("kafka")``; delivery is then at-least-once.
    """
    def publish(messages: DataFrame, batch_id: int) -> None:
        messages.write.mode("overwrite").json(batch_folder(messages.sparkSession, root, batch_id))
    return publish


def start_alert_routing(silver: DataFrame, publish: Callable[[DataFrame, int], None], audit_path: str,
                        outbox_path: str, checkpoint: str, trigger: Trigger | None = None,
                        digest_size: int = 5) -> StreamingQuery:
    """Silver stream -> alerts: publish, audit, then a digest per non-empty batch.

    The alert frame is persisted once and reused by the three writes; batches
    without alerts write nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        alerts = fr.build_alerts(batch).select(*ALERT_COLUMNS).persist()
        try:
            if alerts.isEmpty():
                return
            publish(fr.keyed_json(alerts, "alert_key", [c for c in ALERT_COLUMNS]), batch_id)
            write_stream_batch(alerts, audit_path, batch_id)
            digest = fr.alert_digest(alerts.withColumn("batch_id", F.lit(batch_id)), ["batch_id"], digest_size,
                                     F.format_string("Fraud alerts batch %d: %d alert(s)", "batch_id", "alert_count"), "- ")
            write_stream_batch(digest.drop("batch_id"), outbox_path, batch_id)
        finally:
            alerts.unpersist()

    writer = silver.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ---------------------------------------------------------------- incremental gold

def start_gold_merge(messages: DataFrame, load_profiles: Callable[[], DataFrame], silver_path: str,
                     gold_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Messages -> silver append, then recompute and replace only the gold dates a batch touched.

    Late events land in their own event date, whose partition is rebuilt from
    all silver rows of that date so far. A new version of the touched dates is
    published at once, so readers (``read_slices``) see each date's old or new rows,
    never none; other dates stay.
    """
    spark = messages.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        split_frequent_keys(batch)
        bronze = to_bronze(batch)
        rows = silver_rows(bronze, load_profiles())
        write_dated_rows(rows, silver_path, batch_id)
        # The touched dates: at most the days a batch spans. A batch of bad messages has no files to infer a schema from.
        written = spark.read.schema(rows.schema).parquet(batch_folder(spark, silver_path, batch_id))
        dates = [r[0] for r in written.select("bronze_date").distinct().collect()]
        if not dates:
            return
        so_far = spark.read.parquet(silver_path).filter(F.col("bronze_date").isin(dates))
        with small_tasks(spark):
            replace_slices(fr.customer_daily_summary(so_far), gold_path, "business_date")

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ---------------------------------------------------------------- feed counters

COUNTER_COLUMNS = ["messages", "events", "fraud_events", "errors"]


def hourly_counters(messages: DataFrame) -> DataFrame:
    """Counters per UTC hour of arrival of the given messages."""
    parsed = with_event_time(parse_payment_messages(messages)).withColumn("_usable", usable_condition())
    return (parsed.groupBy(utc_hour_start(F.col("kafka_timestamp")).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_usable")).alias("events"),
                 F.count_if(F.col("_usable") & (F.col("fraud_label") == 1)).alias("fraud_events"),
                 F.count_if(F.col("corrupt")).alias("errors")))


COUNTS_SCHEMA = "bucket_start timestamp, messages long, events long, fraud_events long, errors long, batch_id int"


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket_start").agg(*[F.sum(c).alias(c) for c in COUNTER_COLUMNS])


def start_feed_counters(messages: DataFrame, out_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Hourly counters of a stream that lose no message, however late it comes.

    Each batch adds its counts to ``out_path/counts``, and its messages, last offset and
    latest time per topic partition to ``out_path/progress``. An hour that every partition has passed is
    final and is appended to ``out_path/final`` once. A message that still comes for
    it is appended there as a further row with the difference, so that sums over
    ``final`` stay right and the correction can be seen.
    """
    spark = messages.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_idempotent(hourly_counters(batch), f"{out_path}/counts", batch_id)
        write_batch_idempotent(batch.groupBy("topic_partition").agg(
            F.count("*").alias("messages"), F.max("partition_offset").alias("last_offset"), F.max("kafka_timestamp").alias("latest")),
            f"{out_path}/progress", batch_id)
        passed = (spark.read.parquet(f"{out_path}/progress").groupBy("topic_partition").agg(F.max("latest").alias("latest"))
                  .agg(F.min("latest")).first()[0])
        if passed is None:
            return
        known = _sums(spark.read.parquet(f"{out_path}/counts").filter(F.col("bucket_start") < utc_hour_start(F.lit(passed))))
        final = read_if_exists(spark, f"{out_path}/final")
        if final is not None:
            before = final.filter(F.col("batch_id") < batch_id).select(
                "bucket_start", *[(-F.col(c)).alias(c) for c in COUNTER_COLUMNS])
            known = _sums(known.unionByName(before))
        write_batch_idempotent(known.filter("messages > 0"), f"{out_path}/final", batch_id)

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


PROGRESS_SCHEMA = "topic_partition int, messages long, last_offset long, latest timestamp, batch_id int"


def read_topic_lag(spark: SparkSession, out_path: str) -> DataFrame:
    """How far the feed counters have got in each topic partition, and its lag behind the most advanced one."""
    reached = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out_path}/progress").groupBy("topic_partition").agg(
        F.sum("messages").alias("messages"), F.max("last_offset").alias("last_offset"), F.max("latest").alias("last_received"))
    newest = F.max(F.unix_micros("last_received")).over(Window.partitionBy(F.lit(1)))
    return reached.withColumn("lag_seconds", (newest - F.unix_micros("last_received")) / 1_000_000)


def read_feed_counters(spark: SparkSession, out_path: str) -> DataFrame:
    """All hours so far with running totals: final ones, and open ones as counted up to now (``is_final`` false)."""
    counts = _sums(spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_path}/counts"))
    final = read_if_exists(spark, f"{out_path}/final")
    if final is None:
        return fr.running_totals(counts).withColumn("is_final", F.lit(False))
    closed = final.select("bucket_start").distinct().withColumn("_final", F.lit(True))
    return (fr.running_totals(counts).join(closed, "bucket_start", "left")
            .withColumn("is_final", F.coalesce("_final", F.lit(False))).drop("_final"))
