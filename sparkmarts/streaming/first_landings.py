"""The first landing of every payment, kept while re-deliveries come in.

Per transaction id the stream's state holds when and as which message it landed first,
nothing else. A micro-batch looks up and changes the state of its own ids only. Set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, as
``build_session`` does, so that the state needn't fit in memory.

An earlier landing may arrive after a later one, in another micro-batch. It is then
written too, marked as a correction, and ``first_landings`` leaves out the row that it
replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmarts.sinks.tables import write_batch_once

STORED = ["stream", "batch_id"]
MOST_SENT = 2_000_000


def start_first_landings(silver: DataFrame, load_silver: Callable[[], DataFrame], out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Silver stream -> silver rows of first landings, one replay-safe folder per micro-batch.

    The earliest ``kafka_timestamp``, then the least ``message_id``, is first. The whole rows are
    fetched from the silver batches that arrived with this micro-batch.
    """
    # All rows of a micro-batch are seen at the same time, also when it is replayed.
    seen = silver.withColumn("seen", F.current_timestamp())
    known = seen.groupBy("transaction_id").agg(F.min(F.struct("kafka_timestamp", "message_id", "batch_id", "seen")).alias("first"),
                                               F.min("seen").alias("since"), F.max("seen").alias("latest"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # An id whose first landing came earlier has only been delivered again.
        new = batch.where("first.seen = latest").select("first.message_id", "first.batch_id", (F.col("since") < F.col("latest")).alias("is_correction")).persist()
        try:
            arrived = [r.batch_id for r in new.select("batch_id").distinct().collect()]
            rows = load_silver().where(F.col("batch_id").isin(arrived) & F.col("message_id").isNotNull()).drop(*STORED)
            others = unlike_most(rows, new).persist()
            write_batch_once(only_first(rows, others, others.count() <= MOST_SENT), out_path, batch_id, ["bronze_date"])
            others.unpersist()
        finally:
            new.unpersist()

    writer = known.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def unlike_most(rows: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of the silver rows that aren't ordinary first landings: corrections, and those not in ``new``."""
    found = rows.select("message_id").join(new.select("message_id", "is_correction"), "message_id", "left")
    return found.where("is_correction is null or is_correction").select("message_id", F.col("is_correction").isNotNull().alias("_corrects")).distinct()


def only_first(rows: DataFrame, others: DataFrame, few: bool) -> DataFrame:
    """Silver rows of first landings with ``is_correction``. If there are few others, whole rows needn't be shuffled."""
    marked = rows.join(F.broadcast(others) if few else others, "message_id", "left")
    return marked.where("_corrects is null or _corrects").withColumn("is_correction", F.coalesce("_corrects", F.lit(False))).drop("_corrects")


def first_landings(written: DataFrame) -> DataFrame:
    """One row per transaction of the table that ``start_first_landings`` wrote."""
    # The usual case, which shuffles nothing.
    if written.where("is_correction").isEmpty():
        return written.drop("is_correction", *STORED)
    landed = F.struct("kafka_timestamp", "message_id")
    corrected = written.where("is_correction").groupBy("transaction_id").agg(F.min(landed).alias("_first"))
    rows = written.join(corrected, "transaction_id", "left").where(F.col("_first").isNull() | (F.col("_first") == landed))
    return rows.drop("_first", "is_correction", *STORED)
