"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np

TABLES = ("attribute_catalog", "readings", "csv_lines", "scored_rows", "score_updates")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (Python values, nulls as None) of ``sql``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(round(float(value), digits)) + 0.0
    if isinstance(value, (np.floating,)):
        return _norm(float(value), digits)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, np.ndarray) and value.ndim == 0:
        return _norm(value.item(), digits)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def canonical_rows(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str, digits: int = 9) -> None:
    got = canonical_rows(spark_rows(spark_df), digits)
    columns, rows = duckdb_result(folder, sql)
    want = canonical_rows(rows, digits)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            where = [i for i, (a, b) in enumerate(zip(g, w)) if a != b]
            detail = [(i, g[i], w[i]) if not isinstance(g[i], tuple) else
                      (i, [(k, a, b) for k, (a, b) in enumerate(zip(g[i], w[i])) if a != b][:5])
                      for i in where]
            raise AssertionError(f"first difference in row {str(g)[:200]}: {str(detail)[:600]}")
