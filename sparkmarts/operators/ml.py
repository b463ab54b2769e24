"""Fraud model: features, reproducible split, MLlib random forest, metrics and run records."""

from __future__ import annotations

import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators.fraud import confusion_counts

# Model inputs, in order; booleans enter as 1.0 / 0.0.
FEATURE_COLUMNS = ["amount", "is_international", "is_velocity_burst", "is_high_risk_merchant", "baseline_risk_score"]
LABEL_COLUMN = "fraud_label"
SEED = 42
TEST_FRACTION = 0.2
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 10, "seed": SEED}
# Finer split candidates than the default 32 bins: the useful amount cut-offs sit in the top few percent.
MAX_BINS = 256
RUN_SCHEMA = ("run_id string, model_type string, num_trees int, max_depth int, seed long, n_train long, "
              "n_test long, accuracy double, precision double, recall double, f1 double, model_uri string, "
              "params string")


def feature_values() -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]


def complete_features() -> Column:
    ok = F.lit(True)
    for c in FEATURE_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return ok


def eligible(events: DataFrame) -> DataFrame:
    """Events with every feature and the label present, features as doubles."""
    return (events.filter(complete_features() & F.col(LABEL_COLUMN).isNotNull())
            .select("message_id", *feature_values(), F.col(LABEL_COLUMN).cast("int").alias("label")))


def features_array(df: DataFrame) -> DataFrame:
    return df.select("message_id", F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"), "label")


def split_column(id_col: str = "message_id", seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """``train``/``test`` from a seeded 64-bit hash of the id alone.

    Independent of partitioning, row order and the other rows, unlike
    ``randomSplit``.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return F.when(unit < test_fraction, "test").otherwise("train")


def forest_pipeline(num_trees: int = 100, max_depth: int = 10, seed: int = SEED) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, maxBins=MAX_BINS)
    return Pipeline(stages=[assembler, forest])


def train(train_rows: DataFrame, **params) -> PipelineModel:
    """Fit the forest. Each partition's rows are sorted by their features first.

    Similar rows then follow each other down the same branches of every tree, which makes
    passes over deep trees faster. The order in which rows arrive in a partition doesn't matter.
    """
    return forest_pipeline(**params).fit(train_rows.sortWithinPartitions(*reversed(FEATURE_COLUMNS), "label"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``prediction`` (1 exactly when P(class 1) > 0.5) and ``probability`` of class 1."""
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return (scored.drop("features", "rawPrediction", "prediction")
            .withColumn("probability", p1)
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)))


def metrics(scored: DataFrame) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 of scored rows (0 on empty denominators)."""
    counts = confusion_counts(scored, F.col("prediction") == 1, F.col("label"))
    return counts.withColumn("accuracy", F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n"))
                             .otherwise(0.0).cast("double"))


def train_and_record(spark: SparkSession, rows: DataFrame, model_root: str, runs_path: str) -> DataFrame:
    """Split, train, evaluate on the held-out rows, save the model and append a run record.

    ``rows`` are eligible feature rows; returns the one-row run record.
    """
    split = rows.withColumn("split", split_column()).persist()
    try:
        train_rows = split.filter(F.col("split") == "train")
        test_rows = split.filter(F.col("split") == "test")
        model = train(train_rows, **{"num_trees": FOREST_PARAMS["numTrees"],
                                     "max_depth": FOREST_PARAMS["maxDepth"], "seed": SEED})
        run_id = uuid.uuid4().hex
        model_uri = f"{model_root.rstrip('/')}/{run_id}"
        model.write().overwrite().save(model_uri)
        m = metrics(score(model, test_rows)).first()
        n_train = train_rows.count()
    finally:
        split.unpersist()
    record = spark.createDataFrame([(
        run_id, "random_forest", FOREST_PARAMS["numTrees"], FOREST_PARAMS["maxDepth"], SEED, n_train, m["n"],
        float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]), model_uri,
        json.dumps({**FOREST_PARAMS, "maxBins": MAX_BINS, "test_fraction": TEST_FRACTION}))], RUN_SCHEMA)
    record.write.mode("append").parquet(runs_path)
    return record


def load(model_uri: str) -> PipelineModel:
    return PipelineModel.load(model_uri)
