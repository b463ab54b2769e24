"""Payment messages as landed from the message topic, parsed into bronze rows.

A landed message carries ``message_id``, ``kafka_timestamp`` (broker receive
time) and ``payload`` (UTF-8 JSON text, or junk). Bronze keeps every message:
the 20 event fields read by name with strict JSON types, the raw payload as
``json_str``, the event instant and its UTC date, and an ``is_bad`` mark for
messages that cannot become events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmarts.functions.times import iso_instant, utc_date

# The 20 fields of a payment event, in payload order, with their types.
PAYMENT_EVENT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("is_international", T.BooleanType()),
    T.StructField("is_velocity_burst", T.BooleanType()),
    T.StructField("is_high_risk_merchant", T.BooleanType()),
    T.StructField("baseline_risk_score", T.DoubleType()),
    T.StructField("fraud_label", T.IntegerType()),
])
EVENT_FIELDS = [f.name for f in PAYMENT_EVENT_SCHEMA.fields]
REQUIRED_FIELDS = ["transaction_id", "customer_id", "event_time"]

# Landed message layout, for stream readers.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


# The text ``from_json`` gives a text field whose JSON value was a number,
# boolean, array or object.
_COERCED_TEXT = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|[\[{].*)\z"


def is_json_object(payload: Column) -> Column:
    """Whether a text is exactly one JSON object; a second value or junk after it makes it false."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.coalesce(payload.rlike(r"^\s*\{") & alone, F.lit(False))


def parse_payment_messages(messages: DataFrame, payload_col: str = "payload", names: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """One row per message: id, the 20 typed fields or those in ``names``, ``json_str``, broker time, ``corrupt``.

    ``corrupt`` is true when the payload is not a JSON object (truncated,
    plain text, empty or null); such rows carry 20 nulls. Fields are read by
    name with ``from_json``, which nulls a number sent as text or a flag sent
    as ``"yes"``. Texts like ``"NaN"``, which it takes for numbers, are nulled too.
    A text field sent as a number or boolean would be coerced to text; where
    a value looks like such a literal, the field's own JSON type decides.
    """
    payload, schema = F.col(payload_col), T.StructType([f for f in PAYMENT_EVENT_SCHEMA.fields if f.name in names])
    staged = messages.select(
        "message_id", "kafka_timestamp", payload.alias("json_str"),
        F.from_json(payload, schema).alias("_j"), is_json_object(payload).alias("_obj"))
    fields = []
    for f in schema.fields:
        value = F.col(f"_j.{f.name}")
        if isinstance(f.dataType, T.StringType):
            kind = F.expr(f"schema_of_variant(try_variant_get(try_parse_json(json_str), '$.{f.name}', 'variant'))")
            value = F.when(~value.rlike(_COERCED_TEXT), value).when(F.col("_obj") & kind.eqNullSafe("STRING"), value)
        elif isinstance(f.dataType, T.DoubleType):
            value = F.when(F.abs(value) < float("inf"), value)
        fields.append(F.when(F.col("_obj"), value).alias(f.name))
    parsed = staged.select("message_id", *fields, "json_str", "kafka_timestamp", (~F.col("_obj")).alias("corrupt"))
    return materialized(parsed)


def materialized(df: DataFrame) -> DataFrame:
    """The same rows behind a one-element ``inline``.

    Filters on parsed fields would otherwise be pushed below the parsing
    projection with the JSON and regex expressions copied into them, so each
    payload would be parsed again for every predicate. A generator is not
    crossed by such predicates, so every expression is evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``event_time_ts`` (instant of an ISO-8601 text with offset) and its UTC ``bronze_date``."""
    ts = iso_instant(F.col("event_time"))
    return parsed.withColumn("event_time_ts", ts).withColumn("bronze_date", utc_date(F.col("event_time_ts")))


def usable_condition() -> Column:
    """A message is a usable event when it is a JSON object with id, customer and instant."""
    return (~F.col("corrupt") & F.col("transaction_id").isNotNull()
            & F.col("customer_id").isNotNull() & F.col("event_time_ts").isNotNull())


def to_bronze(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Bronze rows: parsed fields, event time, ``is_bad`` mark and ``ingest_time``."""
    parsed = with_event_time(parse_payment_messages(messages))
    return (parsed
            .withColumn("is_bad", ~usable_condition())
            .withColumn("ingest_time", clock if clock is not None else F.current_timestamp())
            .select("message_id", *EVENT_FIELDS, "json_str", "kafka_timestamp",
                    "event_time_ts", "bronze_date", "is_bad", "ingest_time"))


def usable_events(messages: DataFrame, names: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Usable events of landed messages: bronze rows that are not bad.

    Every field costs time. A job that needs few of them gives their ``names``, and gets the
    fields that make an event usable too.
    """
    parsed = with_event_time(parse_payment_messages(messages, names=[*REQUIRED_FIELDS, *names]))
    return parsed.filter(usable_condition()).drop("corrupt")


def bad_message_reasons(messages: DataFrame) -> DataFrame:
    """Quarantine rows: each failing message with the first check it fails.

    Checks in order: ``not_json``, ``missing_transaction_id``,
    ``missing_customer_id``, ``bad_event_time``.
    """
    parsed = with_event_time(parse_payment_messages(messages))
    reason = (F.when(F.col("corrupt"), "not_json")
              .when(F.col("transaction_id").isNull(), "missing_transaction_id")
              .when(F.col("customer_id").isNull(), "missing_customer_id")
              .when(F.col("event_time_ts").isNull(), "bad_event_time"))
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("message_id", "kafka_timestamp", "json_str", "reason"))


def read_message_topic(spark, servers: str, topic: str, starting_offsets: str = "latest",
                       options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a message topic as a stream with the landed-message columns.

    Needs the Kafka connector on the classpath. Lost offsets are tolerated
    (``failOnDataLoss=false``); ``kafka.*`` options pass through. The result has
    ``message_id`` (partition and offset packed into one long), ``topic_partition``,
    ``partition_offset``, ``kafka_timestamp`` and ``payload``, so it feeds the
    same parsing as landed tables.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
        F.col("partition").alias("topic_partition"), F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("kafka_timestamp"), F.col("value").cast("string").alias("payload"))


def offset_runs(messages: DataFrame, offsets_per_range: int = 1_000_000) -> DataFrame:
    """Unbroken runs of offsets per topic partition, with the number of lost offsets before each.

    Runs are first found within ranges of offsets, so that a busy topic partition spreads over
    many tasks, and then joined where one range goes on in the next.
    """
    def numbered(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first, last)
        gap = F.col(first) - F.lag(last).over(order) - 1
        return rows.withColumn("gap", F.greatest(F.coalesce(gap, F.lit(0)), F.lit(0))).withColumn(
            "run", F.sum((F.col("gap") > 0).cast("long")).over(order))

    placed = messages.select("topic_partition", "partition_offset", "kafka_timestamp",
                             F.floor(F.col("partition_offset") / offsets_per_range).alias("range"))
    pieces = numbered(placed, ["topic_partition", "range"], "partition_offset", "partition_offset").groupBy("topic_partition", "range", "run").agg(
        F.min("partition_offset").alias("first_offset"), F.max("partition_offset").alias("last_offset"), F.count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_received"), F.max("kafka_timestamp").alias("last_received")).drop("run")
    return numbered(pieces, ["topic_partition"], "first_offset", "last_offset").groupBy("topic_partition", "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("messages").alias("messages"),
        F.max("gap").alias("missing_before"), F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received")).drop("run")


#: JSON type that each declared payment field should have.
DECLARED_TYPES = {f.name: {"string": "string", "boolean": "boolean"}.get(f.dataType.typeName(), "number") for f in PAYMENT_EVENT_SCHEMA.fields}


def member_types(messages: DataFrame) -> DataFrame:
    """How often and since when JSON payloads carry each top-level member with each JSON type.

    Declared fields also have the type ``absent``, for objects without them. Payloads that
    aren't JSON objects don't count. Everything is counted in one pass over the messages.
    """
    members = F.from_json("payload", "map<string,variant>")
    kind = F.regexp_extract(F.schema_of_variant(F.col("member.value")), "^[A-Z]+", 0)
    json_type = (F.when(F.col("member.value").isNull() | (kind == "VOID"), "null").when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind)).otherwise("number"))
    objects = messages.where(is_json_object(F.col("payload"))).select("kafka_timestamp", members.alias("members"))
    absent = F.array_except(F.array(*[F.lit(name) for name in DECLARED_TYPES]), F.map_keys("members"))
    # An entry without a name stands for the payload itself, so that the total comes from the same pass.
    entries = F.concat(
        F.transform(F.map_entries("members"), lambda m: F.struct(m["key"].alias("field"), F.lit(False).alias("absent"), m["value"].alias("value"))),
        F.transform(F.array_append(absent, F.lit(None)), lambda name: F.struct(name.alias("field"), F.lit(True).alias("absent"), F.lit(None).cast("variant").alias("value"))))
    counted = (objects.select("kafka_timestamp", F.explode(entries).alias("member"))
               .groupBy("member.field", F.when(F.col("member.absent"), "absent").otherwise(json_type).alias("json_type"))
               .agg(F.count("*").alias("messages"), F.min("kafka_timestamp").alias("first_seen"), F.max("kafka_timestamp").alias("last_seen")))
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy(F.lit(1)))
    declared = F.create_map(*[F.lit(x) for pair in DECLARED_TYPES.items() for x in pair])
    return counted.withColumn("share", F.col("messages") / total).where("field is not null").select(
        "field", "json_type", "messages", "share", "first_seen", "last_seen",
        F.coalesce(F.try_element_at(declared, F.col("field")) == F.col("json_type"), F.lit(False)).alias("expected"))
