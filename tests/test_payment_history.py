"""History features equal the reference SQL, and later payments leave earlier rows alone."""

import pytest
from pyspark.sql import functions as F

from sparkmarts.operators.history import history_features
from sparkmarts.plans import fraud, fraud_sql
from tests.compare import duckdb_rows


def test_history_matches_reference_sql(spark, odd):
    columns, expected = duckdb_rows(odd, fraud_sql.HISTORY_FEATURES_SQL)
    found = fraud.payment_history_features(spark, odd).withColumn("event_time_ts", F.unix_micros("event_time_ts"))
    assert found.columns == columns
    at = columns.index("event_time_ts")
    want = {r[0]: (*r[:at], round(r[at].timestamp() * 1_000_000), *r[at + 1:]) for r in expected}
    rows = found.collect()
    assert len(rows) == len(want)
    for row in rows:
        for got, value in zip(row, want[row.transaction_id], strict=True):
            assert got == (pytest.approx(value, rel=1e-9) if isinstance(value, float) else value)


def test_later_payments_change_no_earlier_row(spark):
    # Made-up payments of one customer: two at the same instant, and one exactly at the start of the next hour.
    rows = [("a", "c", "2026-01-01 10:59:59.999999", "k1", 10.0, 1), ("b", "c", "2026-01-01 10:59:59.999999", "k1", None, None),
            ("d", "c", "2026-01-01 11:00:00", "k1", 30.0, 0), ("e", "c", "2026-01-02 09:00:00", None, 5.0, 0)]
    frame = spark.createDataFrame(rows, "transaction_id string, customer_id string, event_time_ts string, card_id string, amount double, fraud_label int")
    frame = frame.withColumn("event_time_ts", F.col("event_time_ts").cast("timestamp"))
    full = {r.transaction_id: tuple(r)[3:8] for r in history_features(frame).collect()}
    assert full == {"a": (0, None, 0, None, True), "b": (0, None, 0, None, True), "d": (2, 10.0, 1, 0.000001, False), "e": (3, 20.0, 1, 79200.0, False)}
    fewer = {r.transaction_id: tuple(r)[3:8] for r in history_features(frame.where("transaction_id < 'e'")).collect()}
    assert fewer == {k: v for k, v in full.items() if k != "e"}
