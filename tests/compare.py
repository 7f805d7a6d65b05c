"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("backfill_ranges", "weather_orders", "pv_responses", "weather_responses",
          "outturn_bronze", "vintage_bronze", "weather_bronze",
          "pes_weather_orders", "pes_weather_responses", "pes_weather_bronze")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__float__") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a: list[tuple], b: list[tuple]) -> bool:
    """Rows equal after sorting, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=_key), sorted(b, key=_key)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-8, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Multiset equality of rows, column names matched by name."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(data_dir, sql)
    if sorted(s_names) != sorted(d_names):
        return False, f"columns differ: {s_names} vs {d_names}"
    order = [d_names.index(n) for n in s_names]
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in order) for r in d_rows)
    if left == right:
        return True, f"{len(s_rows)} rows"
    if _close(list(left.elements()), list(right.elements())):
        return True, f"{len(s_rows)} rows, equal within 1e-8"
    only_s = list((left - right).elements())[:5]
    only_d = list((right - left).elements())[:5]
    return False, f"spark {len(s_rows)} vs duckdb {len(d_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
