"""Stream jobs on feeds without usable messages, and first landings over many batches. All messages are made up."""

import json

import pytest
from pyspark.sql import functions as F

from sparkmarts.operators import fraud
from sparkmarts.plans import fraud as fraud_plans
from sparkmarts.plans import streams
from sparkmarts.sources.messages import MESSAGE_SCHEMA
from sparkmarts.streaming import first_landings, payments

JOBS = [streams.fraud_bronze_ingest, streams.fraud_silver_enrich, streams.fraud_alert_routing, streams.alert_digest_batch,
        streams.gold_late_date_merge, streams.payment_silver_dedup, streams.payment_replay_dedup, streams.feed_counters_stream,
        streams.velocity_check_stream]
PROFILES = "customer_id string, customer_risk_score double, kyc_verified boolean, account_age_days int, previous_fraud_count int, avg_transaction_amount double"


def land(spark, folder, messages, mode="append"):
    rows = spark.createDataFrame(messages, "message_id long, topic_partition int, partition_offset long, at string, payload string")
    (rows.select("message_id", "topic_partition", "partition_offset", F.col("at").cast("timestamp").alias("kafka_timestamp"), "payload")
     .coalesce(1).write.mode(mode).parquet(f"{folder}/payment_messages.parquet"))
    spark.createDataFrame([], PROFILES).write.mode("overwrite").parquet(f"{folder}/customer_profiles.parquet")


@pytest.fixture(scope="module", params=["empty", "bad"])
def feed(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(request.param))
    land(spark, folder, [] if request.param == "empty" else [(1, 0, 1, "2026-03-01 10:00:00", "junk"), (2, 0, 2, "2026-03-01 11:00:00", "{}")])
    return folder, request.param


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_feeds_without_usable_messages_give_their_columns(spark, feed, job):
    folder, kind = feed
    result = job(spark, folder)
    counted = job in (streams.fraud_bronze_ingest, streams.feed_counters_stream)
    assert result.count() == (2 if kind == "bad" and counted else 0)
    assert len(result.columns) > 3


def payment(transaction, amount, customer="C1"):
    return json.dumps({"transaction_id": transaction, "customer_id": customer, "event_time": "2026-03-01T10:00:00Z", "amount": amount})


def test_first_landings_over_several_batches(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "home")
    batches = [
        [(1, 0, 1, "2026-03-01 10:00:00", payment("a", 1.0)), (2, 0, 2, "2026-03-01 10:05:00", payment("b", 2.0)),
         (3, 0, 3, "2026-03-01 10:06:00", payment("a", 9.0))],
        # The landing of b that was first comes late, from another partition.
        [(4, 1, 1, "2026-03-01 10:01:00", payment("b", 2.5)), (5, 0, 4, "2026-03-01 10:07:00", payment("a", 9.0)),
         (6, 0, 5, "2026-03-01 10:08:00", payment("c", 3.0))],
        [(7, 0, 6, "2026-03-01 10:09:00", payment("b", 9.0)), (8, 1, 2, "2026-03-01 10:00:30", payment("b", 2.7))],
    ]
    wanted = [{"a": 1, "b": 2}, {"a": 1, "b": 4, "c": 6}, {"a": 1, "b": 8, "c": 6}]
    for messages, want in zip(batches, wanted):
        land(spark, folder, messages)
        for _ in range(2):
            rows = streams.payment_silver_dedup(spark, folder, root)
            assert sorted((r.transaction_id, r.message_id) for r in rows.collect()) == sorted(want.items())
    assert fraud.customer_daily_summary(rows).agg(F.sum("txn_count")).first()[0] == 3


def test_first_landings_without_corrections_shuffle_no_rows(spark):
    written = spark.createDataFrame([("a", 1, 10, False, "s", 0), ("b", 2, 11, False, "s", 0)],
                                    "transaction_id string, message_id long, kafka_timestamp long, is_correction boolean, stream string, batch_id int")
    rows = first_landings.first_landings(written)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.message_id for r in rows.collect()) == [1, 2]


def test_whole_rows_meet_their_marks_with_and_without_a_shuffle(spark):
    rows = spark.createDataFrame([(k, f"text {k}") for k in range(8)], "message_id long, text string")
    new = spark.createDataFrame([(k, k % 3 == 0) for k in range(6)], "message_id long, is_correction boolean")
    others = first_landings.unlike_most(rows, new)
    assert sorted(map(tuple, others.collect())) == [(0, True), (3, True), (6, False), (7, False)]
    for few in (True, False):
        got = first_landings.only_first(rows, others, few).select("message_id", "text", "is_correction").collect()
        assert sorted(map(tuple, got)) == [(k, f"text {k}", k % 3 == 0) for k in range(6)]


def test_streams_split_frequent_keys_in_their_own_session(spark, tmp_path, monkeypatch):
    name, silver_rows, seen = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", payments.silver_rows, []
    before = spark.conf.get(name)
    monkeypatch.setattr(payments, "silver_rows", lambda batch, profiles: seen.append(batch.sparkSession.conf.get(name)) or silver_rows(batch, profiles))
    land(spark, tmp_path, [(1, 0, 0, "2026-03-01 00:00:00", "{}")])
    streams.gold_late_date_merge(spark, str(tmp_path))
    streams.fraud_silver_enrich(spark, str(tmp_path))
    assert seen.count("32m") == 2 and spark.conf.get(name) == before


def test_dated_tables_are_written_without_sorting_them(spark, tmp_path, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    start, write, before = payments.start_bronze, payments.write_batch_once, spark.conf.get(name)
    monkeypatch.setattr(payments, "start_bronze", lambda messages, *rest: seen.append(messages.sparkSession.conf.get(name)) or start(messages, *rest))
    monkeypatch.setattr(payments, "write_batch_once", lambda rows, *rest: seen.append(rows.sparkSession.conf.get(name)) or write(rows, *rest))
    land(spark, tmp_path, [(1, 0, 0, "2026-03-01 00:00:00", "{}")])
    streams.fraud_silver_enrich(spark, str(tmp_path))
    streams.gold_late_date_merge(spark, str(tmp_path))
    assert seen == ["100"] * 3 and spark.conf.get(name) == before


def test_payments_are_not_sorted_to_find_their_profiles(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    payments.split_frequent_keys(session.range(1))
    # Made-up customers; every second one has a profile.
    customers = session.range(100).selectExpr("concat('C', id) as customer_id")
    profiles = session.range(0, 100, 2).selectExpr(
        "concat('C', id) as customer_id", *[f"cast(null as {kind}) as {name}" for name, kind in fraud.PROFILE_TYPES.items()])
    found = fraud.enrich_with_profiles(customers, profiles)
    assert sum(r.has_profile for r in found.collect()) == 50
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_gold_is_summed_in_small_tasks(spark, tmp_path, monkeypatch):
    names, seen = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"), []
    before = [spark.conf.get(name) for name in names]
    for module, write in ((streams, "replace_table"), (payments, "replace_slices"), (fraud_plans, "replace_table")):
        monkeypatch.setattr(module, write, lambda rows, *rest, write=getattr(module, write): seen.append(
            [rows.sparkSession.conf.get(name) for name in names]) or write(rows, *rest))
    payload = {"transaction_id": "T1", "customer_id": "C1", "event_time": "2026-03-01T00:00:00Z", "amount": 9000.0}
    land(spark, tmp_path, [(1, 0, 0, "2026-03-01 00:00:00", json.dumps(payload))])
    assert [r.balanced for r in streams.fraud_layer_reconciliation(spark, str(tmp_path)).collect()] == [True]
    assert streams.gold_late_date_merge(spark, str(tmp_path)).count() == 1
    assert fraud_plans.fraud_gold_daily_refresh(spark, str(tmp_path)).count() == 1
    assert seen == [["32m", "32m"]] * 3 and [spark.conf.get(name) for name in names] == before
