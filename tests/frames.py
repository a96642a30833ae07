"""Comparison of Spark results with DuckDB results as plain row sets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["reading_log", "user_log", "company_log", "user_requests", "company_requests",
          "message_texts", "name_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, json_cols, col):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if col in json_cols:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1_000_000)
    if hasattr(v, "timestamp") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1_000_000)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).value // 1_000_000)
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), json_cols, col)
    return v


def rows_of(pdf: pd.DataFrame, json_cols=()) -> list[tuple]:
    out = []
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v, json_cols, c) for v, c in zip(rec, cols)))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in r))


def spark_rows(df, json_cols=()) -> list[tuple]:
    pdf = df.toPandas()
    return rows_of(pdf, json_cols)


def duck_rows(con, sql: str, json_cols=()) -> list[tuple]:
    pdf = con.execute(sql).fetchdf()
    return rows_of(pdf, json_cols)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"


def _coarse(r):
    return tuple(float(f"{x:.4g}") if isinstance(x, float) else x for x in r)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Equal row multisets, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    if a == b:
        return True
    key = lambda r: tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0)
                          for x in _coarse(r))
    for ra, rb in zip(sorted(a, key=key), sorted(b, key=key)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
