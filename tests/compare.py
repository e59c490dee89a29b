"""Compare a Spark result with a DuckDB expected-result query as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from fanledger.sources.schemas import SCHEMAS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(folder, sql)
    got_rows = spark_df.collect()
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in got_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"rows spark={len(got_rows)} sql={len(expected)}; only in spark: {only_spark}; "
            f"only in sql: {only_sql}")
