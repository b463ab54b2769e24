"""Loads that keep, replace or reject rows, on made-up tables."""

import datetime
import itertools
import json
import os
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmarts.operators import fraud as fr
from sparkmarts.operators.passengers import exact_median
from sparkmarts.operators.ranking import with_smaller_counts
from sparkmarts.plans import fraud, postings
from sparkmarts.sources.messages import offset_runs
from sparkmarts.streaming import velocity
from sparkmarts.streaming.velocity import WindowCounts
from tests.compare import diff


def responses(spark, snapshots):
    rows = []
    for snapshot, titles in snapshots.items():
        for k, some in enumerate(titles):
            body = json.dumps({"results": [{"title": t, "description": "a\r\n <b>é</b>  \\ \" "} for t in some]})
            rows.append((snapshot * 10 + k, snapshot, "x", 200, body))
    return spark.createDataFrame(rows, "response_id long, snapshot_id long, search_keyword string, http_status int, body string").withColumn(
        "fetched_at", F.lit("2026-01-05 10:00:00.123456").cast("timestamp"))


def test_snapshots_land_in_any_order_and_replace_themselves(spark, tmp_path):
    first = {1: [["ETL", "cook", "etl 2"], ["Big Data"]], 2: [["etl"]], 3: [["data analyst"], ["cook"], ["analytics", "etl"]]}
    want = [(1, 0, "ETL"), (1, 1, "etl 2"), (1, 2, "Big Data"), (2, 0, "etl"), (3, 0, "data analyst"), (3, 1, "analytics"), (3, 2, "etl")]
    for n, order in enumerate([[[1, 2, 3]], [[3], [1], [2]], [[2, 3], [1, 2], [2]]]):
        home = str(tmp_path / str(n))
        for some in order:
            postings.land_snapshots(responses(spark, {s: first[s] for s in some}), home)
        rows = postings.landed_snapshots(spark, home).orderBy("snapshot_id", "ordinal").collect()
        assert [(r.snapshot_id, r.ordinal, r.job_title) for r in rows] == want
        assert {r.description for r in rows} == {"a\r\n <b>é</b>  \\ \" "}
        assert {r.scraped_at.microsecond for r in rows} == {123456}
    postings.land_snapshots(responses(spark, {1: [["etl new"]]}), home)
    assert [r.job_title for r in postings.landed_snapshots(spark, home).where("snapshot_id = 1").collect()] == ["etl new"]
    assert postings.landed_snapshots(spark, str(tmp_path / "none")).count() == 0


def test_a_lost_silver_row_unbalances_its_date_only(spark, odd):
    bronze, silver = fraud.bronze_batch(spark, odd), fraud.silver(spark, odd)
    alerts, gold = fr.build_alerts(silver), fr.customer_daily_summary(silver)
    assert fr.reconcile_layers(bronze, silver, alerts, gold).where("not balanced").isEmpty()
    lost = silver.orderBy("message_id").first()
    found = fr.reconcile_layers(bronze, silver.where(F.col("message_id") != lost.message_id), alerts, gold).where("not balanced").collect()
    assert [r.bronze_date for r in found] == [lost.bronze_date]


def test_lost_offsets_are_found_at_range_borders(spark):
    offsets = {0: [*range(0, 20), *range(22, 35), 40, 40, *range(41, 60)], 1: [*range(5, 10), *range(30, 31)], 2: range(7, 55)}
    rows = [(p, o) for p, some in offsets.items() for o in some]
    frame = spark.createDataFrame(rows, "topic_partition int, partition_offset long").withColumn("kafka_timestamp", F.timestamp_seconds("partition_offset"))
    got = offset_runs(frame.repartition(4), 10).select("topic_partition", "first_offset", "last_offset", "messages", "missing_before").collect()
    assert sorted(map(tuple, got)) == [(0, 0, 19, 20, 0), (0, 22, 34, 13, 2), (0, 40, 59, 21, 5), (1, 5, 9, 5, 0), (1, 30, 30, 1, 20), (2, 7, 54, 48, 0)]


def test_smaller_values_are_counted_over_all_ranges(spark, tmp_path):
    values = [None, None, *[v % 37 for v in range(500)]]
    frame = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    got = with_smaller_counts(frame, "v", str(tmp_path / "ranges")).distinct().collect()
    assert {r.v: r.smaller_v for r in got} == {v: sum((w is not None, w or 0) < (v is not None, v or 0) for w in values) for v in set(values)}


def test_median_of_many_values_is_exact(spark):
    rng = random.Random(2)
    for values in ([5.0], [1.0, 2.0], [3.0] * 90 + [7.0] * 90, [rng.gauss(0, 1) for _ in range(2001)], [rng.choice([1e300, -1e308, 0.1, 1e-300]) for _ in range(500)],
                   [float(rng.randint(0, 9)) for _ in range(1000)], [2.0 ** k for k in range(-400, 400)]):
        frame = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
        assert exact_median(frame, "v", buckets=10, held=20) == pytest.approx(statistics.median(values), rel=1e-15)
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None


def test_windows_count_distinct_ids_in_any_order():
    rng = random.Random(5)
    arrivals = [(f"t{rng.randrange(60)}", rng.randrange(400)) for _ in range(600)]
    counts = WindowCounts(np.array([t for _, t in arrivals]), 50)
    for k, (name, time) in enumerate(arrivals):
        counts.add(name, time)
        assert counts.at(time) == len({n for n, t in arrivals[:k + 1] if time - 50 <= t <= time})


def test_many_customers_share_one_table_of_counts():
    rows = pd.DataFrame({"customer_id": [f"c{k // 2:05}" for k in range(9_000)], "_bucket": 7, "message_id": range(9_000),
                         "transaction_id": [f"t{k}" for k in range(9_000)], "_us": range(9_000), "_probe": True})
    # The first customer of the second half began in the first half.
    found = list(velocity._sweep(300)(iter([rows[:4_501], rows[4_501:]])))
    assert len(found) <= 3
    assert pd.concat(found)["velocity_count"].tolist() == [1, 2] * 4_500
