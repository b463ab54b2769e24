"""Rounding of sums, means and scores against Python's Decimal, with made-up amounts."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sparkmarts.functions.rounding import half_up_mean, half_up_sum
from sparkmarts.operators.fraud import baseline_risk_score

GROUPS = [[1.0049999999], [0.0049999996], [1.005], [0.1, 0.2], [2.675, None], [-1.005], [0.0049999999999999996], [None],
          [8000.0, 10000.01, 0.005], [99999999999.99, 0.01], [1.0, 1.01], [-0.005, -0.015], [0.01] * 3 + [0.02] * 3]


def rounded(value, digits):
    return float(value.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def test_sums_and_means_are_rounded_once(spark):
    frame = spark.createDataFrame([(k, v) for k, group in enumerate(GROUPS) for v in group], "k int, v double")
    got = {r.k: (r.total, r.mean) for r in frame.groupBy("k").agg(
        half_up_sum(F.col("v"), 2).alias("total"), half_up_mean(F.col("v"), 2).alias("mean")).collect()}
    for k, group in enumerate(GROUPS):
        known = [Decimal(repr(v)) for v in group if v is not None]
        assert got[k] == ((rounded(sum(known), 2), rounded(sum(known) / len(known), 2)) if known else (None, None)), group


def test_huge_amounts_end_no_job(spark):
    frame = spark.createDataFrame([(0, 1e30), (0, 1.0), (1, -1e30), (2, 1e308), (2, 1e308), (3, 9e10)] + [(4, 9e10)] * 2000, "k int, v double")
    got = {r.k: r.total for r in frame.groupBy("k").agg(half_up_sum(F.col("v"), 2).alias("total")).collect()}
    assert got == {0: 1e30, 1: -1e30, 2: float("inf"), 3: 9e10, 4: 1.8e14}


def test_risk_scores_are_exact(spark):
    amounts = [2.4999999, 2.5, 7.5, 0.0, 14999.9, 15000.0, 1e30, -2.5, 1234.5678912345]
    flags = "is_international boolean, is_high_risk_merchant boolean, is_velocity_burst boolean"
    frame = spark.createDataFrame([(a, i, m, b) for a in [*amounts, -1e20, None] for i in (True, False) for m in (True, False) for b in (True, False, None)],
                                  f"amount double, {flags}")
    for r in frame.withColumn("score", baseline_risk_score()).collect():
        if r.amount is None or r.is_velocity_burst is None:
            assert r.score is None
        elif r.amount == -1e20:
            assert r.score == pytest.approx(-2e15)
        else:
            share = min(Decimal(repr(r.amount)) / 50000, Decimal("0.3"))
            score = min(Decimal("0.08") + share + Decimal("0.2") * r.is_international + Decimal("0.25") * r.is_high_risk_merchant
                        + Decimal("0.3") * r.is_velocity_burst, Decimal("0.99"))
            assert r.score == rounded(score, 4), r
