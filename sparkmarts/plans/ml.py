"""Fraud model jobs over ``payment_messages``: features, split, training, scoring, run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators import ml
from sparkmarts.session import new_work_dir
from sparkmarts.sinks.versions import replace_table
from sparkmarts.sources.messages import usable_events
from sparkmarts.sources.tables import read_table, read_table_stream


def eligible_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.eligible(usable_events(read_table(spark, tables_dir, "payment_messages"), [*ml.FEATURE_COLUMNS, ml.LABEL_COLUMN]))


def ml_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five model features as an array of doubles, and the label, per eligible event."""
    return ml.features_array(eligible_rows(spark, tables_dir))


def ml_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible ~80/20 train/test assignment per eligible event."""
    return eligible_rows(spark, tables_dir).select("message_id", ml.split_column().alias("split"))


def ml_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest trained on the train split; every test row scored."""
    # Training passes over the rows several times; a table of a few columns saves parsing them again.
    rows = replace_table(eligible_rows(spark, tables_dir).withColumn("split", ml.split_column()), new_work_dir(spark, "model-rows"))
    model = ml.train(rows.filter(F.col("split") == "train"))
    scored = ml.score(model, rows.filter(F.col("split") == "test"))
    return scored.select("message_id", F.col("prediction").cast("int"), "probability", "label")


def _train_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Train once; the model goes to ``root/models``, its record is appended to ``root/runs`` and returned."""
    root = root or new_work_dir(spark, "fraud-model")
    record = ml.train_and_record(spark, eligible_rows(spark, tables_dir), f"{root}/models", f"{root}/runs")
    return spark.read.parquet(f"{root}/runs").filter(F.col("run_id") == record.first()["run_id"])


def ml_run_record(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The appended run record: parameters, held-out metrics and saved model location."""
    return _train_run(spark, tables_dir, root).drop("params")


def fraud_model_training(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Train, evaluate on the held-out fifth, save and record; returns the run's figures."""
    return _train_run(spark, tables_dir, root).select("run_id", "n_train", "n_test", "accuracy", "precision", "recall", "f1")


SCORE_COLUMNS = ["message_id", "transaction_id", "prediction", "probability"]


def start_stream_scoring(model, messages_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict):
    """Score usable events of a message stream; rows with a missing feature get null scores.

    Appends through the file sink (exactly-once with its checkpoint).
    """
    filled = usable_events(messages_stream, ml.FEATURE_COLUMNS).select("message_id", "transaction_id", ml.complete_features().alias("complete"), *ml.feature_values()).fillna(
        0.0, ml.FEATURE_COLUMNS)
    scored = ml.score(model, filled).select(
        "message_id", "transaction_id", F.when(F.col("complete"), F.col("prediction").cast("int")).alias("prediction"),
        F.when(F.col("complete"), F.col("probability")).alias("probability"))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return writer.trigger(**trigger).start()


def fraud_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forest, reload it, and score the message stream into a table."""
    model = ml.load(_train_run(spark, tables_dir).first()["model_uri"])
    root = new_work_dir(spark, "stream-scoring")
    query = start_stream_scoring(model, read_table_stream(spark, tables_dir, "payment_messages"),
                                 f"{root}/scores", f"{root}/_chk", {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{root}/scores").select(*SCORE_COLUMNS)
