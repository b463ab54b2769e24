"""Streams over bad batches and late files."""

from sparkmarts.sources.messages import MESSAGE_SCHEMA
from sparkmarts.streaming import payments as ps

NOW = {"availableNow": True}


def land(spark, folder, rows):
    frame = spark.createDataFrame(rows, "message_id long, topic_partition int, partition_offset long, at string, payload string")
    (frame.selectExpr("message_id", "topic_partition", "partition_offset", "cast(at as timestamp) kafka_timestamp", "payload")
     .coalesce(1).write.mode("append").parquet(folder))


def test_gold_merge_survives_a_batch_of_bad_messages(spark, tmp_path):
    source = str(tmp_path / "in")
    land(spark, source, [(1, 0, 1, "2026-03-01 10:00:00", "junk")])
    profiles = spark.createDataFrame([], "customer_id string, customer_risk_score double, kyc_verified boolean, account_age_days int, "
                                         "previous_fraud_count int, avg_transaction_amount double")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    query = ps.start_gold_merge(stream, lambda: profiles, str(tmp_path / "silver"), str(tmp_path / "gold"), str(tmp_path / "chk"), NOW)
    query.awaitTermination()
    assert query.exception() is None


def test_late_files_and_restarts_lose_no_message(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in ([(1, 0, 1, "2026-03-01 10:00:00", "a"), (2, 0, 2, "2026-03-01 12:30:00", "b")],
                 [(3, 0, 3, "2026-03-01 10:30:00", "late"), (4, 0, 4, "2026-03-01 13:30:00", "c")]):
        land(spark, source, rows)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
        ps.start_feed_counters(stream, out, str(tmp_path / "chk"), NOW).awaitTermination()
    got = [(r.bucket_start.hour, r.messages, r.cum_messages, r.is_final) for r in ps.read_feed_counters(spark, out).orderBy("bucket_start").collect()]
    assert [g[1:] for g in got] == [(2, 2, True), (1, 3, True), (1, 4, False)]
    final = spark.read.parquet(f"{out}/final").groupBy("bucket_start").sum("messages").orderBy("bucket_start").collect()
    assert [r[1] for r in final] == [2, 1]
