"""Compare a DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(values) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def duck(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = rows(df.collect())
    want = rows(duck(tables_dir, sql))
    assert len(got) == len(want)
    assert got == want
