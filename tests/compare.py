"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "ad_messages", "silver_windows", "gold_users", "stream_progress", "job_runs", "events",
]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchall()


def _norm(x, digits: int):
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        return float(f"{x:.{digits}g}")
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if hasattr(x, "asDict"):
        return tuple(_norm(v, digits) for v in x)
    if isinstance(x, dict):
        return tuple(_norm(v, digits) for v in x.values())
    return x


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(r1: tuple, r2: tuple, rel: float) -> bool:
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_rows, duck, digits: int = 15, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats equal to ``rel`` relative tolerance, NaN equal to NaN."""
    a, b = normalized(spark_rows, digits), normalized(duck, digits)
    only_spark, only_duck = a - b, b - a
    left = list(only_duck.elements())
    unmatched = []
    for row in only_spark.elements():
        hit = next((i for i, other in enumerate(left) if _close(row, other, rel)), None)
        if hit is None:
            unmatched.append(row)
        else:
            left.pop(hit)
    only_spark, only_duck = Counter(unmatched), Counter(left)
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
