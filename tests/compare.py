"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb
import pandas as pd

LANDED = ["order_lines", "landings", "extract_text", "check_rules"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return None
        # + 0.0 folds -0.0 into 0.0: doubles compare by value.
        return round(float(value), 6) + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime.combine(value, datetime.time())
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for record in frame.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (v is pd.NaT) else v) for v in record))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6, abs_tol: float = 0.0) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= max(float_tol * max(1.0, abs(v)), abs_tol), (x, y)
            else:
                assert u == v, (x, y)
