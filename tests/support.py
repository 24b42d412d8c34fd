"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "securities", "index_bars", "daily_bars", "adjust_factors", "dividends", "balance_sheets",
    "income_statements", "cash_flows", "quote_feed", "seat_disclosures", "fund_holdings", "order_fills",
    "minute_quotes", "money_flows",
]


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)), key=_key)


def close(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-6) -> list[str]:
    """Differences between a Spark result and a DuckDB statement (same
    columns, in order); empty when they agree."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    g, w = rows_of(got), rows_of(want)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not all(close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
