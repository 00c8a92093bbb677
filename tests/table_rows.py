"""Where the test tables are, and query results as comparable rows."""

import math
import os

import duckdb
import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if hasattr(value, "as_tuple"):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(rows, ordered=False):
    out = [tuple(normalize(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_sort_key)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in ("drone_events", "landed_files", "geofences"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con.execute(sql).fetchall()
