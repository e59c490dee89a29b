"""Small hand-built tables for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fanledger.sources.schemas import SCHEMAS
from fanledger.sources.tables import Tables


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of one table from dicts; absent columns are null."""
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def tables(spark, **rows) -> Tables:
    """A catalogue from lists of dicts per table; other tables are empty."""
    return Tables.from_frames(spark, {name: frame(spark, name, r) for name, r in rows.items()})


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x))
