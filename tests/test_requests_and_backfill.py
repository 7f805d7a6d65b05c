"""Request tables, backfills and point-in-time views over whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from solarlake.plans import ingest_jobs, settled_reports, vintage_reports
from tests import plain_python as ref
from tests.compare import _norm

FOLDERS = ["sf01", "odd"]
DEFAULT_VARS = ("shortwave_radiation,direct_radiation,diffuse_radiation,direct_normal_irradiance,temperature_2m,"
                "relative_humidity_2m,dew_point_2m,cloud_cover,cloud_cover_low,cloud_cover_mid,cloud_cover_high,"
                "wind_speed_10m,surface_pressure,precipitation,is_day").split(",")
DEFAULT_FIELDS = ["capacity_mwp", "installedcapacity_mwp", "lcl_mw", "ucl_mw", "site_count", "updated_gmt"]


def _bag(records, columns):
    return Counter(tuple(_norm(ref.naive_utc(r[c])) for c in columns) for r in records)


def _assert_same(df, records):
    cols = df.columns
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = _bag(records, cols)
    assert got == want, f"only spark: {list((got - want).elements())[:3]}; only python: {list((want - got).elements())[:3]}"


def chunks(start, end):
    out, cursor, i = [], start, 0
    while cursor <= end:
        stop = min(cursor + dt.timedelta(days=364), end)
        out.append((i, cursor, stop))
        cursor, i = stop + dt.timedelta(days=1), i + 1
    return out


def valid_range(r):
    et = (r["entity_type"] or "").strip().lower()
    return et in ("pes", "gsp") and r["start_date"] is not None and r["end_date"] is not None and \
        r["start_date"] <= r["end_date"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_outturn_requests(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for r in ref.rows(d, "backfill_ranges"):
        if not valid_range(r):
            continue
        fields = DEFAULT_FIELDS if r["extra_fields"] is None else list(r["extra_fields"])
        for i, a, b in chunks(r["start_date"], r["end_date"]):
            want.append({"order_id": r["order_id"], "chunk_index": i,
                         "url": f"https://generation.example.net/solar/api/v4/{r['entity_type'].strip().lower()}/{r['region_id']}",
                         "start": f"{a.isoformat()}T00:00:00Z", "end": f"{b.isoformat()}T23:59:59Z",
                         "extra_fields": ",".join(fields) if fields else None})
    _assert_same(ingest_jobs.run_outturn_requests(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_requests(spark, request, folder):
    d = request.getfixturevalue(folder)
    errors = {r.order_id: r.error for r in ingest_jobs.run_weather_request_checks(spark, d).collect()}
    want = []
    for r in ref.rows(d, "weather_orders"):
        if errors[r["order_id"]] is not None:
            continue
        variables = DEFAULT_VARS if r["variables"] is None else list(r["variables"])
        if r["source"] == "previous_runs":
            variables = [f"{v}_previous_day{r['lead_days']}" for v in variables]
        live = r["source"] == "live_forecast"
        want.append({"order_id": r["order_id"], "source": r["source"], "latitude": r["latitude"],
                     "longitude": r["longitude"], "hourly": ",".join(variables), "timezone": "UTC",
                     "forecast_days": (r["forecast_days"] if r["forecast_days"] is not None else 3) if live else None,
                     "start_date": None if live else r["start_date"].isoformat(),
                     "end_date": None if live else r["end_date"].isoformat()})
    _assert_same(ingest_jobs.run_weather_requests(spark, d), want)


def _stored_chunks(d):
    return ref.rows(d, "pv_responses", "namespace = 'pv_live'")


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_fetch(spark, request, folder):
    d = request.getfixturevalue(folder)
    ok = {(r["entity_type"], r["region_id"], r["start_date"], r["end_date"])
          for r in _stored_chunks(d) if r["status"] == 200}
    want = set()
    for r in ref.rows(d, "backfill_ranges"):
        if valid_range(r):
            et = r["entity_type"].strip().lower()
            for _, a, b in chunks(r["start_date"], r["end_date"]):
                if (et, r["region_id"], a, b) not in ok:
                    want.add((et, r["region_id"], a, b))
    records = [dict(zip(["entity_type", "region_id", "chunk_start", "chunk_end"], w)) for w in want]
    _assert_same(ingest_jobs.run_incremental_fetch(spark, d), records)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outturn_backfill(spark, request, folder):
    d = request.getfixturevalue(folder)
    best: dict = {}
    for r in _stored_chunks(d):
        problem, header, data = ref.generation_check(r["status"], r["body"])
        if problem is None:
            k = (r["entity_type"], r["region_id"], r["start_date"], r["end_date"])
            if k not in best or (r["fetched_at"], r["response_id"]) < (best[k][0]["fetched_at"], best[k][0]["response_id"]):
                best[k] = (r, header, data)
    served = set()
    for r in ref.rows(d, "backfill_ranges"):
        if valid_range(r):
            et = r["entity_type"].strip().lower()
            served |= {(et, r["region_id"], a, b) for _, a, b in chunks(r["start_date"], r["end_date"])}
    want = []
    for k in served:
        if k in best:
            r, header, data = best[k]
            want += [x for x in ref.generation_rows(r, header, data) if x["time"] is not None]
    _assert_same(ingest_jobs.run_outturn_backfill(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_live_forecast_latest(spark, request, folder):
    d = request.getfixturevalue(folder)
    best: dict = {}
    for r in ref.rows(d, "weather_responses", "source = 'live_forecast'"):
        problem, obj = ref.weather_check(r["status"], r["body"])
        if problem is not None:
            continue
        hourly = {ref.strip_suffix(k): v for k, v in obj["hourly"].items()}
        for i, t in enumerate(hourly["time"]):
            time = ref.parse_instant(t)
            if time is None:
                continue
            rank = (r["fetched_at"], r["response_id"])
            key = (r["region_id"], time)
            if key not in best or rank > best[key][0]:
                sw = hourly.get("shortwave_radiation", [None] * len(hourly["time"]))[i]
                temp = hourly.get("temperature_2m", [None] * len(hourly["time"]))[i]
                best[key] = (rank, {"region_id": r["region_id"], "time": time, "fetched_at": r["fetched_at"],
                                    "shortwave_radiation": None if sw is None else float(sw),
                                    "temperature_2m": None if temp is None else float(temp)})
    _assert_same(ingest_jobs.run_live_forecast_latest(spark, d), [v for _, v in best.values()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_values_as_of_cutoff(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = ref.rows(d, "vintage_bronze", "time IS NOT NULL")
    instants = sorted({ref.naive_utc(r["captured_at_utc"]) for r in rows})
    cutoff = instants[len(instants) // 2]
    best: dict = {}
    for r in rows:
        cap = ref.naive_utc(r["captured_at_utc"])
        if cap > cutoff:
            continue
        key = (r["entity_type"], r["region_id"], ref.naive_utc(r["time"]))
        g = r["generation_mw"]
        rank = (cap, g is not None, g if g is not None else 0.0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, {"entity_type": key[0], "region_id": key[1], "time": key[2],
                                "generation_mw": g, "captured_at_utc": cap})
    df = vintage_reports.run_values_as_of(spark, d, cutoff=cutoff.isoformat() + "Z")
    _assert_same(df, [v for _, v in best.values()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_time_order_law(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = settled_reports.run_time_order(spark, d).collect()
    total = Counter((r["entity_type"], r["region_id"]) for r in ref.rows(d, "outturn_bronze"))
    by_region: dict = {}
    for r in rows:
        by_region.setdefault((r.entity_type, r.region_id), []).append(r)
    assert {k: len(v) for k, v in by_region.items()} == dict(total)
    for series in by_region.values():
        series.sort(key=lambda r: r.seq)
        assert [r.seq for r in series] == list(range(1, len(series) + 1))
        times = [r.time for r in series]
        non_null = [t for t in times if t is not None]
        assert times[: len(non_null)] == non_null and non_null == sorted(non_null)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_reports_within_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    values: dict = {}
    for r in ref.rows(d, "outturn_bronze", "time IS NOT NULL AND generation_mw > 0"):
        values.setdefault((r["entity_type"], r["region_id"]), []).append(r["generation_mw"])
    for row in settled_reports.run_approx_generation_quantiles(spark, d).collect():
        xs = sorted(values[(row.entity_type, row.region_id)])
        n = len(xs)
        assert row.n == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
    periods: dict = {}
    counts: Counter = Counter()
    for r in ref.rows(d, "vintage_bronze", "time IS NOT NULL"):
        periods.setdefault((r["entity_type"], r["region_id"]), set()).add(r["time"])
        counts[(r["entity_type"], r["region_id"])] += 1
    for row in vintage_reports.run_approx_distinct_periods(spark, d).collect():
        key = (row.entity_type, row.region_id)
        assert row.rows == counts[key]
        assert abs(row.periods - len(periods[key])) <= 0.05 * len(periods[key])
