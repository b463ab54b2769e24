"""Jobs that run twice with the same output home."""

import os

from sparkmarts.plans import ml


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_run_records_are_appended(spark, odd, tmp_path):
    home = str(tmp_path)
    runs = [ml.ml_run_record(spark, odd, home).collect() for _ in range(2)]
    assert [len(r) for r in runs] == [1, 1]
    stored = {r.run_id for r in spark.read.parquet(f"{home}/runs").collect()}
    assert stored == {r[0].run_id for r in runs} and len(stored) == 2
