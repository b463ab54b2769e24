"""Compare a Spark result with a DuckDB result as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["payment_messages", "customer_profiles", "retail_products", "retail_stores", "retail_customers",
          "retail_transactions", "job_responses", "attendance_log", "passenger_manifest"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, as readable lines (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if a == b:
        return []
    out = [f"spark {len(a)} rows, duckdb {len(b)} rows"]
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    out += [f"spark only: {r}" for r in only_a] + [f"duckdb only: {r}" for r in only_b]
    return out
