"""Decoding jobs over whole landed tables, against a row-by-row Python statement."""

from __future__ import annotations

from collections import Counter

import pytest

from solarlake.plans import ingest_jobs
from tests import plain_python as ref
from tests.compare import _norm

FOLDERS = ["sf01", "odd"]


def _bag(records, columns):
    return Counter(tuple(_norm(ref.naive_utc(r[c])) for c in columns) for r in records)


def _spark_bag(df):
    cols = df.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _assert_same(df, expected_records):
    cols, got = _spark_bag(df)
    want = _bag(expected_records, cols)
    assert got == want, f"only spark: {list((got - want).elements())[:3]}; only python: {list((want - got).elements())[:3]}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_checks(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = [{"response_id": r["response_id"], "kind": "generation",
             "problem": ref.generation_check(r["status"], r["body"])[0]} for r in ref.rows(d, "pv_responses")]
    want += [{"response_id": r["response_id"], "kind": "weather",
              "problem": ref.weather_check(r["status"], r["body"])[0]} for r in ref.rows(d, "weather_responses")]
    _assert_same(ingest_jobs.run_payload_checks(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalise_outturn(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "pv_responses", "namespace IN ('pv_live', 'pv_live_vintage') AND url NOT LIKE '%_list'"):
        problem, header, data = ref.generation_check(r["status"], r["body"])
        if problem is None:
            want += ref.generation_rows(r, header, data)
    _assert_same(ingest_jobs.run_normalise_outturn(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_rows(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "pv_responses"):
        problem, header, data = ref.generation_check(r["status"], r["body"])
        if problem is None:
            for i, row in enumerate(data):
                for j, name in enumerate(header):
                    want.append({"response_id": r["response_id"], "row_index": i, "col_index": j, "name": name,
                                 "value": row[j] if j < len(row) else None})
    _assert_same(ingest_jobs.run_decode_rows(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_coercion_report(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "pv_responses", "namespace IN ('pv_live', 'pv_live_vintage') AND url NOT LIKE '%_list'"):
        problem, header, data = ref.generation_check(r["status"], r["body"])
        if problem is not None:
            continue
        for name in (*ref.MEASURES, "updated_gmt"):
            if name not in header:
                continue
            i = header.index(name)
            cells = [row[i] if i < len(row) else None for row in data]
            convert = ref.parse_instant if name == "updated_gmt" else ref.to_measure
            want.append({"response_id": r["response_id"], "column": name,
                         "junk": sum(c is not None and convert(c) is None for c in cells),
                         "nulls": sum(c is None for c in cells)})
    _assert_same(ingest_jobs.run_coercion_report(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_hourly(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "weather_responses"):
        problem, obj = ref.weather_check(r["status"], r["body"])
        if problem is None:
            hourly = obj["hourly"]
            for name, values in hourly.items():
                if name == "time":
                    continue
                for t, v in zip(hourly["time"], values):
                    want.append({"response_id": r["response_id"], "time": ref.parse_instant(t),
                                 "variable": ref.strip_suffix(name), "value": None if v is None else float(v)})
    _assert_same(ingest_jobs.run_decode_hourly(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_strip_lead_suffix(spark, request, folder):
    import json
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "weather_responses"):
        try:
            obj = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and isinstance(obj.get("hourly"), dict):
            want += [{"response_id": r["response_id"], "name": k, "variable": ref.strip_suffix(k)}
                     for k in obj["hourly"] if k != "time"]
    _assert_same(ingest_jobs.run_strip_lead_suffix(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_keys(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for t in ("pv_responses", "weather_responses"):
        for r in ref.rows(d, t):
            key = ref.request_key(r["url"], r["params"])
            want.append({"response_id": r["response_id"], "computed_key": key, "matches": key == r["request_key"]})
    _assert_same(ingest_jobs.run_request_keys(spark, d), want)
    assert all(w["matches"] for w in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_response_store_and_failures(spark, request, folder):
    d = request.getfixturevalue(folder)
    checked = []
    for r in ref.rows(d, "pv_responses"):
        checked.append((r["namespace"], r, ref.generation_check(r["status"], r["body"])[0],
                        r["namespace"] != "pv_live_vintage"))
    for r in ref.rows(d, "weather_responses"):
        problem = ref.weather_check(r["status"], r["body"])[0]
        stored_anyway = problem == "duplicate variable"
        checked.append(("weather", r, None if stored_anyway else problem, r["source"] != "live_forecast"))
    groups: dict = {}
    for ns, r, problem, cacheable in checked:
        groups.setdefault((ns, r["request_key"]), []).append((r, problem, cacheable))
    store, failures = [], []
    for (ns, key), members in groups.items():
        passing = [m[0] for m in members if m[1] is None and m[2]]
        if passing:
            first = min(passing, key=lambda r: (r["fetched_at"], r["response_id"]))
            store.append({"namespace": ns, "request_key": key, "response_id": first["response_id"],
                          "fetched_at": first["fetched_at"]})
        if all(m[1] is not None for m in members):
            last = max((m[0] for m in members), key=lambda r: (r["fetched_at"], r["response_id"]))
            failures.append({"namespace": ns, "request_key": key, "last_status": last["status"],
                             "last_error": last["error"], "attempts": last["attempts"], "failed_rows": len(members)})
    _assert_same(ingest_jobs.run_raw_response_store(spark, d), store)
    _assert_same(ingest_jobs.run_fetch_failures(spark, d), failures)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vintage_capture(spark, request, folder):
    d = request.getfixturevalue(folder)
    seen, want = set(), []
    for r in sorted(ref.rows(d, "pv_responses", "namespace = 'pv_live_vintage'"), key=lambda r: r["response_id"]):
        key = (r["entity_type"], r["region_id"], r["captured_at_utc"], r["body"])
        if key in seen:
            continue
        seen.add(key)
        problem, header, data = ref.generation_check(r["status"], r["body"])
        if problem is None:
            want += [x for x in ref.generation_rows(r, header, data) if x["time"] is not None]
    df = ingest_jobs.run_vintage_capture(spark, d)
    _assert_same(df, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_backfill(spark, request, folder):
    from solarlake.schemas import HOURLY_VARIABLES
    d = request.getfixturevalue(folder)
    best: dict = {}
    for r in ref.rows(d, "weather_responses", "source <> 'live_forecast'"):
        problem, obj = ref.weather_check(r["status"], r["body"])
        if problem is None:
            k = r["request_key"]
            if k not in best or (r["fetched_at"], r["response_id"]) < (best[k][0]["fetched_at"], best[k][0]["response_id"]):
                best[k] = (r, obj)
    want = []
    for r, obj in best.values():
        hourly = {ref.strip_suffix(k): v for k, v in obj["hourly"].items()}
        for i, t in enumerate(hourly["time"]):
            rec = {"time": ref.parse_instant(t)}
            for v in HOURLY_VARIABLES:
                x = hourly.get(v, [None] * len(hourly["time"]))[i]
                rec[v] = None if x is None else float(x)
            rec.update(source=r["source"], lead_days=r["lead_days"] or 0, latitude=obj.get("latitude"),
                       longitude=obj.get("longitude"), region_id=r["region_id"])
            want.append(rec)
    _assert_same(ingest_jobs.run_weather_backfill(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_list(spark, request, folder):
    d = request.getfixturevalue(folder)
    lists: dict = {}
    for r in ref.rows(d, "pv_responses", "status = 200 AND (url LIKE '%/pes_list' OR url LIKE '%/gsp_list')"):
        u = r["url"]
        if u not in lists or (r["fetched_at"], r["response_id"]) < (lists[u]["fetched_at"], lists[u]["response_id"]):
            lists[u] = r
    want = []
    for u, r in lists.items():
        kind = "pes" if u.endswith("/pes_list") else "gsp"
        problem, header, data = ref.generation_check(r["status"], r["body"])
        if problem is not None:
            continue

        def cell(row, name):
            return row[header.index(name)] if name in header and header.index(name) < len(row) else None

        def as_int(v):
            try:
                return int(float(v)) if v is not None else None
            except ValueError:
                return None

        for row in data:
            want.append({"list_type": kind, "region_id": as_int(cell(row, f"{kind}_id")),
                         "region_name": cell(row, f"{kind}_name"),
                         "parent_pes_id": as_int(cell(row, "pes_id")) if kind == "gsp" else None})
    _assert_same(ingest_jobs.run_region_list(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_boundary_rows(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "pv_responses", "namespace = 'pv_live' AND start_date IS NOT NULL AND url NOT LIKE '%_list'"):
        problem, header, data = ref.generation_check(r["status"], r["body"])
        if problem is not None:
            continue
        first = dt_start(r["start_date"])
        times = [x["time"] for x in ref.generation_rows(r, header, data) if x["time"] is not None and x["time"] < first]
        if times:
            want.append({"response_id": r["response_id"], "start_date": r["start_date"], "early_rows": len(times),
                         "earliest_time": min(times)})
    _assert_same(ingest_jobs.run_boundary_rows(spark, d), want)


def dt_start(day):
    import datetime as dt
    return dt.datetime(day.year, day.month, day.day)


@pytest.mark.parametrize("folder", FOLDERS)
def test_coordinate_drift(spark, request, folder):
    import json
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "weather_responses", "status = 200"):
        try:
            obj = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        lat, lon = obj.get("latitude"), obj.get("longitude")
        want.append({"response_id": r["response_id"],
                     "lat_offset": None if lat is None or r["latitude"] is None else lat - r["latitude"],
                     "lon_offset": None if lon is None or r["longitude"] is None else lon - r["longitude"]})
    _assert_same(ingest_jobs.run_coordinate_drift(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_hourly_covers_every_usable_response(spark, request, folder):
    from solarlake.plans import projections
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "weather_responses"):
        problem, obj = ref.weather_check(r["status"], r["body"])
        if problem is None:
            hourly = {ref.strip_suffix(k): v for k, v in obj["hourly"].items()}
            for t in hourly["time"]:
                want.append({"response_id": r["response_id"], "time": ref.parse_instant(t), "source": r["source"],
                             "lead_days": r["lead_days"] or 0, "latitude": obj.get("latitude"),
                             "longitude": obj.get("longitude"), "region_id": r["region_id"]})
    _assert_same(projections.run_weather_provenance(spark, d), want)
