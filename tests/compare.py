"""Order-insensitive comparison of a Spark result with a DuckDB result.

Values are normalised before comparing: decimals by value, doubles to ten
significant digits (the two engines may add in different orders), zoned
timestamps to UTC without zone, and arrays to tuples.  Rows are compared as
multisets, so repeated rows must repeat equally often.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tillwright.sources.schemas import AUXILIARY_SCHEMAS, SOURCE_SCHEMAS

TABLES = (*SOURCE_SCHEMAS, *AUXILIARY_SCHEMAS)


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.10g}") if abs(v) > Decimal("1e15") else v.normalize() + 0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> Counter:
    return normalise(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), normalise(rel.fetchall())


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return f"missing {sum((expected - got).values())}: {missing}\nextra {sum((got - expected).values())}: {extra}"
