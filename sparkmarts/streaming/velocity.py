"""Arrival-ordered burst detection on the payment stream.

For each usable event ``e``, count distinct transaction ids of the same
customer with event time in ``[e - t, e]`` among events that had arrived by
then (earlier ``kafka_timestamp``, or equal with ``message_id`` not greater).
Late events count only for later arrivals, and see what arrived before them.

State is a history table of all usable events seen so far, written per
micro-batch and partitioned by event day. Each batch reads only the days it
touches and is joined with the history of its (customer, time bucket) groups; rows are hash-partitioned by (customer, bucket), each
bucket also holding the last ``t`` seconds of the previous one, sorted within
partitions by arrival, and swept once by ``mapInPandas`` with running sums over the
group's event times. A heavy customer is thus split across buckets of time.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmarts.sinks.tables import write_batch_idempotent
from sparkmarts.sources.messages import parse_payment_messages, usable_condition, with_event_time

HISTORY_COLUMNS = ["message_id", "customer_id", "transaction_id", "_us", "_arrival_us"]
SWEEP_SCHEMA = "message_id long, customer_id string, _us long, velocity_count long"


class WindowCounts:
    """Distinct ids in the window before any time, while ids arrive in any order of time.

    An id adds 1 at each of its times and takes it back when its window ends or the id comes
    again, whichever is first. The sum up to a time is the distinct count there. Sums are kept
    in a binary indexed tree over all times of the group, so an arrival takes logarithmic time.
    """

    def __init__(self, times: Iterable[int], window_us: int):
        self.window = window_us
        self.places = sorted({*times, *(time + window_us + 1 for time in times)})
        self.sums = [0] * (len(self.places) + 1)
        self.seen: dict[str, list[int]] = {}

    def _change(self, time: int, by: int) -> None:
        k = bisect.bisect_left(self.places, time) + 1
        while k < len(self.sums):
            self.sums[k] += by
            k += k & -k

    def add(self, name: str, time: int) -> None:
        known = self.seen.setdefault(name, [])
        k = bisect.bisect_left(known, time)
        if k < len(known) and known[k] == time:
            return
        end = time + self.window + 1
        if k and known[k - 1] + self.window + 1 > time:
            self._change(min([known[k - 1] + self.window + 1, *known[k:k + 1]]), 1)
            self._change(time, -1)
        self._change(time, 1)
        self._change(min([end, *known[k:k + 1]]), -1)
        known.insert(k, time)

    def at(self, time: int) -> int:
        k, total = bisect.bisect_right(self.places, time), 0
        while k:
            total += self.sums[k]
            k -= k & -k
        return total


def _sweep(window_us: int):
    """Count the windows of rows sorted by (customer, bucket, arrival); a group is one customer's bucket of time.

    Most groups hold a few rows, so many groups share a table and only the counts are made group by group.
    """
    def counted(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        names, times, probes, found = rows["transaction_id"].tolist(), rows["_us"].tolist(), rows["_probe"].tolist(), []
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
            counts = WindowCounts(times[low:high], window_us)
            for name, time, probe in zip(names[low:high], times[low:high], probes[low:high]):
                counts.add(name, time)
                found.append(counts.at(time) if probe else 0)
        return rows.assign(velocity_count=np.array(found, np.int64))[rows["_probe"].to_numpy(bool)][["message_id", "customer_id", "_us", "velocity_count"]]

    def run(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rest):
                continue
            starts = group_starts(rest)
            # The last group may go on in the next batch.
            if len(starts) > 1:
                yield counted(rest.iloc[:starts[-1]], starts[:-1])
                rest = rest.iloc[starts[-1]:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield counted(rest, group_starts(rest))
    return run


def group_starts(rows: pd.DataFrame) -> np.ndarray:
    """Places of the first row of each customer's bucket of time."""
    return np.flatnonzero((rows["customer_id"].ne(rows["customer_id"].shift()) | rows["_bucket"].ne(rows["_bucket"].shift())).to_numpy())


def arrival_velocity(batch_events: DataFrame, history: DataFrame | None, window_seconds: int = 300,
                     threshold: int = 3, bucket_seconds: int = 600) -> DataFrame:
    """Velocity counts for the batch's events given everything that arrived before the batch."""
    window_us, bucket_us = window_seconds * 1_000_000, bucket_seconds * 1_000_000
    new = batch_events.select(*HISTORY_COLUMNS).withColumn("_is_new", F.lit(1))
    rows = new
    if history is not None:
        keys = (new.select("customer_id", F.floor(F.col("_us") / bucket_us).alias("_b"))
                .withColumn("_b", F.explode(F.array(F.col("_b") - 1, F.col("_b")))).distinct())
        old = (history.select(*HISTORY_COLUMNS).withColumn("_b", F.floor(F.col("_us") / bucket_us))
               .join(keys, ["customer_id", "_b"], "left_semi").drop("_b").withColumn("_is_new", F.lit(0)))
        rows = new.unionByName(old)
    bucket = F.floor(F.col("_us") / bucket_us)
    in_halo = F.col("_us") >= (bucket + 1) * bucket_us - window_us
    placed = rows.withColumn("_copy", F.explode(
        F.when(in_halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    placed = (placed.withColumn("_bucket", bucket + F.col("_copy"))
              .withColumn("_probe", (F.col("_copy") == 0) & (F.col("_is_new") == 1)))
    ordered = (placed.repartition("customer_id", "_bucket")
               .sortWithinPartitions("customer_id", "_bucket", "_is_new", "_arrival_us", "message_id"))
    counted = ordered.select("customer_id", "_bucket", "message_id", "transaction_id", "_us", "_probe") \
        .mapInPandas(_sweep(window_us), SWEEP_SCHEMA)
    return counted.select("message_id", "customer_id", F.timestamp_micros("_us").alias("event_time_ts"),
                          "velocity_count", (F.col("velocity_count") >= threshold).alias("velocity_flag"))


def day(micros: Column) -> Column:
    """Number of the UTC day of a time in microseconds."""
    return F.floor(micros / 86_400_000_000)


def usable_for_velocity(messages: DataFrame) -> DataFrame:
    parsed = with_event_time(parse_payment_messages(messages)).filter(usable_condition())
    return parsed.select("message_id", "customer_id", "transaction_id",
                         F.unix_micros("event_time_ts").alias("_us"),
                         F.unix_micros("kafka_timestamp").alias("_arrival_us"))


def start_velocity_stream(messages: DataFrame, out_path: str, history_path: str, checkpoint: str,
                          trigger: dict | None = None, window_seconds: int = 300, threshold: int = 3,
                          bucket_seconds: int = 600) -> StreamingQuery:
    """Each usable event's arrival-ordered velocity count, emitted once and never revised."""
    spark: SparkSession = messages.sparkSession
    bucket_us = bucket_seconds * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        events = usable_for_velocity(batch).withColumn("event_day", day(F.col("_us")))
        write_batch_idempotent(events, history_path, batch_id, ["event_day"])
        # The schema is given, as a batch without usable events has no files to infer it from.
        known = spark.read.schema(events.withColumn("batch_id", F.lit(0).cast("long")).schema).parquet(history_path)
        events = known.filter(F.col("batch_id") == batch_id)
        touched = events.select(F.explode(F.sequence(day(F.col("_us") - 2 * bucket_us), day(F.col("_us"))))).distinct()
        days = [r[0] for r in touched.collect()]
        history = known.filter((F.col("batch_id") < batch_id) & F.col("event_day").isin(days)) if days else None
        result = arrival_velocity(events, history, window_seconds, threshold, bucket_seconds)
        write_batch_idempotent(result, out_path, batch_id)

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
