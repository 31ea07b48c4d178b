"""Comparing a Spark result with a reference result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

EPOCH = dt.datetime(1970, 1, 1)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[dict]]:
    """Column names and rows of a DuckDB statement over the tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def _rows(records: list[dict], columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def assert_same(spark_df, expected, columns=None, rel=1e-6) -> None:
    """Rows of a Spark DataFrame equal the expected rows (DuckDB names and records), in any order."""
    names, records = expected
    got = spark_df.toArrow().to_pylist()
    columns = list(columns or spark_df.columns)
    assert set(columns) <= set(names), f"columns {columns} vs {names}"
    a, b = _rows(got, columns), _rows(records, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"{x} != {y}"


def _close(x, y, rel) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def duckdb_result(folder: str, sql: str):
    return duckdb_rows(folder, sql)
