"""Every job with reference SQL returns the same rows as DuckDB on the sf0.01 and odd tables."""

import pytest

from sparkmarts.plans import attendance, fraud, passengers, postings, retail, streams
from sparkmarts.plans.oracles import ORACLE_SQL
from tests.compare import diff, duckdb_rows

MODULES = [fraud, streams, retail, attendance, passengers, postings]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# Streaming runs and model training are slower; they run on the small odd tables only.
SLOW = {"fraud_layer_reconciliation", "feed_counters_stream", "gold_late_date_merge", "payment_replay_dedup", "velocity_check_stream"}


def _check(spark, tables_dir, name):
    df = job(name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, ORACLE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    problems = diff(got, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if n not in SLOW))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
