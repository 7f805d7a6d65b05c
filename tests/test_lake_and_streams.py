"""Lake sinks, streams and the fetch loop, on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from solarlake.plans import fetch
from solarlake.schemas import OUTTURN, PV_RESPONSES, VINTAGE
from solarlake.sources import http
from solarlake.streaming import vintage as streams

UTC = dt.timezone.utc


def half_hours(start: dt.datetime, end: dt.datetime):
    t = start
    while t <= end:
        yield t
        t += dt.timedelta(minutes=30)


def outturn_rows(spark, start, end, region=10, value=1.0, updated=None):
    rows = [("pes", region, t, t + dt.timedelta(minutes=30), value, None, None, None, None, None, updated)
            for t in half_hours(start, end)]
    return spark.createDataFrame(rows, OUTTURN)


def vintage_rows(spark, captured, values):
    rows = [("pes", 10, t, t + dt.timedelta(minutes=30), v, None, None, None, None, None, None, captured)
            for t, v in values]
    return spark.createDataFrame(rows, VINTAGE)


def landed(spark, rows):
    return spark.createDataFrame(rows, PV_RESPONSES)


def capture_row(rid, region, captured, body, namespace="pv_live_vintage"):
    return (rid, namespace, f"k{rid}", f"https://x.example/pes/{region}", "{}", "pes", region, None, None,
            captured, 200, 1, None, captured, body)


def capture_body(region, values):
    data = ", ".join(f'[{region}, "{t}", {v}]' for t, v in values)
    return f'{{"meta": ["pes_id", "datetime_gmt", "generation_mw"], "data": [{data}]}}'


def test_vintage_stream_restarts_without_duplicates(spark, scratch):
    landing = f"{scratch}/landing"
    c1 = dt.datetime(2025, 5, 1, 13, 5, tzinfo=UTC)
    c2 = dt.datetime(2025, 5, 1, 13, 10, tzinfo=UTC)
    body1 = capture_body(10, [("2025-05-01T12:30:00Z", 1.0), ("2025-05-01T13:00:00Z", 2.0)])
    body2 = capture_body(10, [("2025-05-01T13:00:00Z", 2.5)])
    landed(spark, [capture_row(1, 10, c1, body1), capture_row(2, 10, c1, body1),
                   capture_row(3, 10, c1, '{"detail": "Not Found"}')]).write.parquet(f"{landing}/a")
    paths = streams.VintageStreamPaths(f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt")
    source = streams.landed_responses(spark, f"{landing}/*")
    streams.run_until_caught_up(streams.start_vintage_stream(source, paths))
    assert streams.read_vintage_stream_table(spark, paths.table).count() == 2
    # A late capture lands after a restart; the earlier input is not read again.
    landed(spark, [capture_row(4, 10, c2, body2)]).write.parquet(f"{landing}/b")
    streams.run_until_caught_up(streams.start_vintage_stream(streams.landed_responses(spark, f"{landing}/*"), paths))
    streams.run_until_caught_up(streams.start_vintage_stream(streams.landed_responses(spark, f"{landing}/*"), paths))
    table = streams.read_vintage_stream_table(spark, paths.table)
    assert sorted((r.captured_at_utc.minute, r.generation_mw) for r in table.collect()) == [
        (5, 1.0), (5, 2.0), (10, 2.5)]
    assert spark.read.parquet(paths.quarantine).count() == 1


def test_retried_capture_batch_replaces_only_its_own_rows(spark, scratch):
    at = dt.datetime(2025, 5, 3, 9, 5, tzinfo=UTC)
    rows = vintage_rows(spark, at, [(at, 1.0)]).withColumn("capture", F.lit("x"))
    for batch in (0, 1, 1):
        streams._write_batch(rows, f"{scratch}/table", batch)
    assert streams.read_vintage_stream_table(spark, f"{scratch}/table").count() == 2


def test_latest_published_state_ignores_late_older_captures(spark, scratch):
    src = f"{scratch}/vintage_src"
    t = dt.datetime(2025, 5, 1, 12, tzinfo=UTC)
    newer = vintage_rows(spark, dt.datetime(2025, 5, 1, 13, 10, tzinfo=UTC), [(t, 2.0)])
    older = vintage_rows(spark, dt.datetime(2025, 5, 1, 13, 5, tzinfo=UTC), [(t, 1.0)])
    newer.write.parquet(f"{src}/a")
    source = spark.readStream.schema(VINTAGE).parquet(f"{src}/*")
    streams.run_until_caught_up([streams.start_latest_published(source, f"{scratch}/sink", f"{scratch}/ckpt")])
    older.write.parquet(f"{src}/b")
    source = spark.readStream.schema(VINTAGE).parquet(f"{src}/*")
    streams.run_until_caught_up([streams.start_latest_published(source, f"{scratch}/sink", f"{scratch}/ckpt")])
    (row,) = streams.read_latest_published(spark, f"{scratch}/sink").collect()
    assert row.generation_mw == 2.0 and row.captured_at_utc.minute == 10


class ScriptedTransport:
    """Answers every request with a fixed script of (status, body) pairs; invented for the tests."""

    script: list = []

    def __init__(self) -> None:
        self.calls = 0

    def get(self, request):
        answer = self.script[min(self.calls, len(self.script) - 1)]
        self.calls += 1
        if answer is None:
            raise ConnectionError("connection refused")
        return answer


def no_wait(seconds: float) -> None:
    return None


@pytest.mark.parametrize("script,expected", [
    ([(429, ""), (200, '{"ok": 1}')], ('{"ok": 1}', 200, None, 2)),
    ([(503, "")], (None, 503, "HTTP 503", 5)),
    ([(403, "{}")], (None, 403, "HTTP 403", 5)),
    ([None, (200, "[]")], ("[]", 200, None, 2)),
    ([(200, "<html>")], (None, 200, "body is not JSON", 1)),
    ([(500, ""), (500, ""), (500, ""), (500, ""), None], (None, None, "no response: connection refused", 5)),
])
def test_retry_policy(script, expected):
    waits = []
    ScriptedTransport.script = script
    answer, attempts = http.ask_patiently(
        ScriptedTransport(), {"url": "u", "params": "{}"}, http.RetryPolicy(), waits.append)
    assert (answer.body, answer.status, answer.error, attempts) == expected
    assert waits == [1.0, 2.0, 4.0, 8.0][: attempts - 1]


def test_many_requests_are_fetched_by_several_tasks(spark):
    requests = spark.range(1000).selectExpr("cast(id as string) as url", "'{}' as params")
    fetched = http.fetch_requests(requests, CountingTransport, sleep=no_wait)
    assert fetched.rdd.getNumPartitions() > 1
    assert fetched.filter("status = 200 and attempts = 1").count() == 1000


class CountingTransport:
    """Serves a valid weather payload; the body is invented for the tests."""

    def get(self, request):
        return 200, ('{"latitude": 53.4, "longitude": -1.5, "hourly": {"time": ["2024-05-01T00:00"], '
                     '"temperature_2m": [20.0]}}')


def test_second_run_fetches_only_uncached_requests(spark, scratch):
    orders = spark.createDataFrame(
        [(1, 7, 53.4, -1.5, "era5", dt.date(2024, 5, 1), dt.date(2024, 5, 1), None, None, None),
         (2, 7, 53.4, -1.5, "live_forecast", None, None, None, 1, None)],
        "order_id long, region_id int, latitude double, longitude double, source string, start_date date, "
        "end_date date, lead_days int, forecast_days int, variables array<string>")
    reqs = fetch.weather_request_table(orders)
    store = f"{scratch}/store"
    first = fetch.fetch_and_store(reqs, store, CountingTransport, sleep=no_wait)
    assert first.count() == 2
    second = fetch.fetch_and_store(reqs, store, CountingTransport, sleep=no_wait)
    assert [r.cacheable for r in second.collect()] == [False]
    assert spark.read.parquet(store).count() == 1


class GenerationTransport:
    """Serves half-hourly rows for the requested days; the values are invented for the tests."""

    def get(self, request):
        import json as _json
        params = _json.loads(request["params"])
        entity, region = request["url"].rsplit("/", 2)[-2:]
        start = dt.datetime.fromisoformat(params["start"].replace("Z", "+00:00"))
        end = dt.datetime.fromisoformat(params["end"].replace("Z", "+00:00"))
        rows, t = [], start + dt.timedelta(minutes=30)
        while t <= end + dt.timedelta(seconds=1):
            rows.append([int(region), t.strftime("%Y-%m-%dT%H:%M:%SZ"), 1.0])
            t += dt.timedelta(minutes=30)
        return 200, _json.dumps({"meta": [f"{entity}_id", "datetime_gmt", "generation_mw"], "data": rows})


class WeatherTransport:
    """Serves one hour a day for the asked variables and days; the values are invented for the tests."""

    def get(self, request):
        import json as _json
        params = _json.loads(request["params"])
        day = dt.date.fromisoformat(params.get("start_date", "2026-01-15"))
        last = dt.date.fromisoformat(params.get("end_date", "2026-01-15"))
        times = [(day + dt.timedelta(days=i)).isoformat() + "T00:00" for i in range((last - day).days + 1)]
        hourly = {"time": times} | {v: [4.5] * len(times) for v in params["hourly"].split(",")}
        return 200, _json.dumps({"latitude": 51.5, "longitude": -2.6, "hourly": hourly})


class RevisingTransport:
    """Serves one period whose value is the fetch's own second, or a list of regions; both invented for the tests."""

    def get(self, request):
        import json as _json
        import time as _time
        if request["url"].endswith("_list"):
            kind = request["entity_type"]
            return 200, _json.dumps({"meta": [f"{kind}_id", f"{kind}_name"], "data": [[21, f"{kind} twenty-one"]]})
        return 200, _json.dumps({"meta": ["pes_id", "datetime_gmt", "generation_mw"],
                                 "data": [[21, "2026-03-04T10:00:00Z", _time.time()]]})
