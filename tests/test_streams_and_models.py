"""Streaming restarts, replay safety, model persistence and approximate figures."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmarts.operators import ml
from sparkmarts.plans import fraud, passengers, retail
from sparkmarts.plans import ml as ml_plans
from sparkmarts.sources.messages import MESSAGE_SCHEMA
from sparkmarts.streaming import payments as ps


def _split_messages(spark, tables_dir, folder, parts):
    """The message table landed as several files, one per arrival slice (simulating a topic's arrivals)."""
    msgs = spark.read.parquet(os.path.join(tables_dir, "payment_messages.parquet"))
    ranked = msgs.withColumn("_slice", F.ntile(parts).over(Window.orderBy("kafka_timestamp", "message_id")))
    for i in range(1, parts + 1):
        (ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"slice={i}")))
    return msgs


def test_bronze_restart_neither_skips_nor_repeats(spark, odd, tmp_path):
    root = str(tmp_path)
    src = os.path.join(root, "landing")
    msgs = _split_messages(spark, odd, src, 3)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    stream = stream.select("message_id", "topic_partition", "partition_offset", "kafka_timestamp", "payload")
    first = ps.start_bronze(stream, f"{root}/bronze", f"{root}/chk", {"availableNow": True})
    first.awaitTermination()
    again = ps.start_bronze(stream, f"{root}/bronze", f"{root}/chk", {"availableNow": True})
    again.awaitTermination()
    bronze = spark.read.parquet(f"{root}/bronze")
    assert bronze.count() == msgs.count()
    assert bronze.select("message_id").distinct().count() == msgs.count()


def test_replayed_batch_is_not_duplicated(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "message_id long, v string")
    from sparkmarts.sinks.tables import write_batch_idempotent
    for _ in range(2):
        write_batch_idempotent(rows, str(tmp_path / "audit"), 7)
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 1


def test_split_is_stable_and_about_a_fifth(spark, sf001):
    rows = ml_plans.ml_split(spark, sf001)
    a = {r.message_id: r.split for r in rows.collect()}
    b = {r.message_id: r.split for r in ml_plans.ml_split(spark, sf001).repartition(5).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_reloaded_model_scores_identically(spark, sf001, tmp_path):
    rows = ml_plans.eligible_rows(spark, sf001).withColumn("split", ml.split_column()).persist()
    model = ml.train(rows.filter(F.col("split") == "train"), num_trees=10, max_depth=5)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    test_rows = rows.filter(F.col("split") == "test")
    before = {r.message_id: r.probability for r in ml.score(model, test_rows).collect()}
    after = {r.message_id: r.probability for r in ml.score(ml.load(path), test_rows).collect()}
    assert before == after
    m = ml.metrics(ml.score(model, test_rows)).first()
    assert m.n == len(before) and 0.0 <= m.f1 <= 1.0
    rows.unpersist()


def test_forest_does_not_depend_on_the_order_of_rows(spark, sf001):
    rows = ml_plans.eligible_rows(spark, sf001).coalesce(1).persist()
    forests = [ml.train(rows.sortWithinPartitions(order), num_trees=5, max_depth=4).stages[-1].toDebugString.split("\n", 1)[1]
               for order in (F.asc("message_id"), F.desc("message_id"))]
    assert forests[0] == forests[1]
    rows.unpersist()


def test_approximate_distinct_within_bounds(spark, sf001):
    approx = retail.retail_daily_transactions_approx(spark, sf001)
    exact = retail.sales(spark, sf001).groupBy("transaction_date", "store_id").agg(
        F.count_distinct("transaction_id").alias("exact"))
    joined = approx.join(exact, ["transaction_date", "store_id"]).collect()
    errors = [abs(r.approx_transactions - r.exact) / r.exact for r in joined]
    assert len(joined) == approx.count()
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_median_is_a_value_near_the_middle(spark, sf001):
    ages = [r.Age for r in spark.read.parquet(os.path.join(sf001, "passenger_manifest.parquet"))
            .filter("Age IS NOT NULL").collect()]
    ages.sort()
    filled = passengers.impute_median_approx(spark, sf001).filter("age_imputed").select("Age").distinct().collect()
    assert len(filled) == 1
    f = filled[0].Age
    lo, hi = ages[int(0.495 * (len(ages) - 1))], ages[int(0.505 * (len(ages) - 1)) + 1]
    assert f in ages and lo <= f <= hi


def test_velocity_stream_over_batches_matches_brute_force(spark, odd, tmp_path):
    from sparkmarts.plans.fraud_sql import VELOCITY_CHECK_STREAM_SQL
    from sparkmarts.streaming.velocity import start_velocity_stream
    from tests.compare import diff, duckdb_rows
    root = str(tmp_path)
    _split_messages(spark, odd, f"{root}/landing", 3)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    q = start_velocity_stream(stream, f"{root}/out", f"{root}/history", f"{root}/chk", {"availableNow": True})
    q.awaitTermination()
    got = spark.read.parquet(f"{root}/out").select(
        "message_id", "customer_id", "event_time_ts", "velocity_count", "velocity_flag").collect()
    _, expected = duckdb_rows(odd, VELOCITY_CHECK_STREAM_SQL)
    assert not diff([tuple(r) for r in got], expected)


def test_stream_scores_are_null_where_a_feature_is_missing(spark, odd):
    scored = ml_plans.fraud_stream_scoring(spark, odd)
    usable = fraud.events(spark, odd).select("message_id", ml.complete_features().alias("complete"))
    joined = usable.join(scored, "message_id", "full")
    assert joined.where("complete is null or complete <> (prediction is not null and probability is not null)").isEmpty()
    assert scored.count() == usable.count() and not scored.where("prediction is null").isEmpty()
