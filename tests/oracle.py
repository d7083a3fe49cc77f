"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("inbox_files", "ocr_queue", "page_texts", "flow_events", "language_codes", "lang_profiles", "documents")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (np.floating,)):
        return _norm(float(value))
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        if set(value) == {"key", "value"}:
            return ("kv", _norm(value["key"]), _norm(value["value"]))
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        items = [_norm(v) for v in value]
        if items and all(isinstance(i, tuple) and len(i) == 3 and i[0] == "kv" for i in items):
            return tuple(sorted((i[1], i[2]) for i in items))
        if items and all(isinstance(i, tuple) and len(i) == 2 for i in items) and isinstance(value, list) \
                and all(isinstance(v, tuple) for v in value):
            return tuple(sorted(items))
        return tuple(items)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def compare(spark_df, sql: str, base: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, empty when they agree."""
    got = spark_frame(spark_df)
    want = duck(base).execute(sql).df()
    problems = []
    if list(want.columns) != list(got.columns):
        problems.append(f"columns differ: spark {list(got.columns)} sql {list(want.columns)}")
    columns = [c for c in want.columns if c in got.columns]
    a, b = _rows(got, columns), _rows(want, columns)
    if a != b:
        extra, missing = a - b, b - a
        problems.append(f"{sum(extra.values())} rows only in spark, {sum(missing.values())} only in sql "
                        f"(spark {sum(a.values())}, sql {sum(b.values())})")
        problems += [f"  spark: {r}" for r in list(extra)[:limit]]
        problems += [f"  sql:   {r}" for r in list(missing)[:limit]]
    return problems
