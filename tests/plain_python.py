"""Plain-Python statements of what the decoding jobs return, row by row.

Each function reads the landed tables with DuckDB into Python objects,
decodes every body with ``json.loads`` and applies the rules directly. The
Spark jobs are compared with these on whole tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import duckdb

UTC = dt.timezone.utc
MEASURES = ("generation_mw", "capacity_mwp", "installedcapacity_mwp", "lcl_mw", "ucl_mw", "site_count")
DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$")
SUFFIX = re.compile(r"_previous_day[0-9]+\Z")


def rows(data_dir: str, table: str, where: str = "TRUE") -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet') WHERE {where}")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def parse_instant(text):
    if text is None:
        return None
    t = text.strip()
    if not ISO.match(t):
        return None
    if len(t) == 10:
        t += "T00:00:00"
    if not re.search(r"(Z|[+-]\d{2}:?\d{2})$", t):
        t += "+00:00"
    try:
        return dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


def to_measure(text):
    if text is None or not DECIMAL.match(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def strip_suffix(name: str) -> str:
    return SUFFIX.sub("", name)


def generation_check(status, body):
    """(problem, header, rows) of a generation response."""
    if status != 200:
        return "status", None, None
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "not json", None, None
    header = obj["meta"] if "meta" in obj else obj.get("Meta")
    if not isinstance(header, list):
        return "no header", None, None
    data = obj.get("data")
    if not isinstance(data, list) or not all(isinstance(r, list) for r in data):
        return "no data", None, None
    header = [as_text(h) for h in header]
    if any(len(r) > len(header) for r in data) or (data and all(len(r) < len(header) for r in data)):
        return "row length", None, None
    return None, header, [[as_text(v) for v in r] for r in data]


def weather_check(status, body):
    """(problem, object) of a weather response."""
    if status != 200:
        return "status", None
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "not json", None
    hourly = obj.get("hourly")
    if not isinstance(hourly, dict) or not hourly:
        return "no hourly", None
    if "time" not in hourly:
        return "no time", None
    n = len(hourly["time"]) if isinstance(hourly["time"], list) else -1
    if any((len(v) if isinstance(v, list) else -1) != n for v in hourly.values()):
        return "array length", None
    names = [strip_suffix(k) for k in hourly]
    if len(set(names)) < len(names):
        return "duplicate variable", None
    return None, obj


def generation_rows(response: dict, header, data) -> list[dict]:
    """Normalised outturn rows of one usable response."""
    out = []
    pos = {name: i for i, name in reversed(list(enumerate(header)))}
    id_name = f"{response['entity_type']}_id"

    def cell(row, name):
        i = pos.get(name)
        return row[i] if i is not None and i < len(row) else None

    for index, row in enumerate(data):
        end = parse_instant(cell(row, "datetime_gmt"))
        rid = cell(row, id_name)
        try:
            rid = int(float(rid)) if rid is not None and float(rid).is_integer() else None
        except ValueError:
            rid = None
        rec = {
            "response_id": response["response_id"], "row_index": index,
            "entity_type": response["entity_type"], "region_id": rid,
            "time": end - dt.timedelta(minutes=30) if end else None, "period_end_utc": end,
        }
        for m in MEASURES:
            rec[m] = to_measure(cell(row, m))
        rec["updated_gmt"] = parse_instant(cell(row, "updated_gmt"))
        rec["captured_at_utc"] = naive_utc(response.get("captured_at_utc"))
        out.append(rec)
    return out


def request_key(url: str, params: str) -> str:
    text = json.dumps({"url": url, "params": json.loads(params)}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:16]
