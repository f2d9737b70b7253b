"""Run reference SQL in DuckDB over the raw tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from closeloop.sources.schemas import RAW_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a, b = normalized(spark_rows), normalized(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    sb = set(b)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark={ra}\n   duck={rb}")
            if len(problems) >= limit:
                break
    del sb
    return problems
