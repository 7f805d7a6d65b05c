"""Lake tables that change all at once, and the jobs that write them; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from solarlake.operators.settled import PERIOD
from solarlake.plans import lake_jobs, versioned
from solarlake.schemas import HOURLY_VARIABLES, PV_RESPONSES, WEATHER_ORDERS, WEATHER_RESPONSES
from tests.test_lake_and_streams import outturn_rows


def values(table, spark, version=None):
    return Counter((r.region_id, r.time, r.generation_mw) for r in table.read(spark, version).collect())


def test_a_stopped_run_leaves_the_old_table_and_can_be_repeated(spark, scratch, monkeypatch):
    table = versioned.outturn_table(f"{scratch}/table")
    assert table.read(spark).isEmpty() and not table.replace(table.read(spark))
    old = outturn_rows(spark, dt.datetime(2024, 1, 30), dt.datetime(2024, 2, 1, 23, 30), value=1.0)
    table.replace(old.unionAll(old.limit(1)))
    before = values(table, spark)
    assert sum(before.values()) == 3 * 48 + 1
    new = outturn_rows(spark, dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1, 23, 30), value=2.0)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        # All months are written, then the run stops before its manifest.
        patch.setattr(versioned.VersionedTable, "_manifest_path", stop)
        with pytest.raises(KeyboardInterrupt):
            table._commit(table._dated(new), spark, 1)
    # Another run stopped while it wrote its manifest.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/manifests/version=2")
    assert table.version(spark) == 1 and values(table, spark) == before
    for _ in range(2):
        assert table.merge(new, PERIOD)
        got = values(table, spark)
        assert sum(got.values()) == 2 * 48 + 1 + 30 * 48 and {k[2] for k in got if k[1] >= dt.datetime(2024, 2, 1)} == {2.0}
    assert values(table, spark, 1) == before
    table.replace(new.filter("time >= '2024-03-01'").limit(1))
    assert sum(values(table, spark).values()) == 2 * 48 + 1 + 29 * 48 + 1


def response(spark, rid, fetched, rows, extra="lcl_mw", namespace="pv_live", start=1, end=2):
    body = json.dumps({"meta": ["pes_id", "datetime_gmt", "generation_mw", extra], "data": rows})
    row = (rid, namespace, f"k{rid}", "https://x.example/pes/10", "{}", "pes", 10, dt.date(2024, 5, start), dt.date(2024, 5, end),
           None, 200, 1, None, dt.datetime(2024, 6, fetched), body)
    return spark.createDataFrame([row], PV_RESPONSES)


def test_refresh_takes_whole_rows_from_the_newest_response(spark, scratch):
    at = "2024-05-01T{:02}:00:00Z".format
    responses = [
        response(spark, 1, 1, [[10, at(9), 1.0, 5.0], [10, at(10), 1.0, 5.0], [10, None, 9.0, 9.0]]),
        response(spark, 2, 3, [[10, at(9), 2.0, None], [10, at(9), 3.0, None]]),
        response(spark, 3, 2, [[10, at(9), 8.0, 8.0], [10, at(11), 8.0, 8.0]], extra="ucl_mw"),
        response(spark, 4, 9, [[10, at(9), 7.0, 7.0]], namespace="pv_live_vintage"),
    ]
    together = versioned.outturn_table(f"{scratch}/together")
    together.replace(outturn_rows(spark, dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 1, 11, 30), value=1.0))
    every = responses[0].unionAll(responses[1]).unionAll(responses[2]).unionAll(responses[3])
    changed = lake_jobs.refresh_outturn(every, together)
    assert {(r.time.hour, r.before_mw, r.after_mw) for r in changed.collect()} == {(8, 1.0, 3.0), (10, 1.0, 8.0)}
    rows = {r.time: r for r in together.read(spark).collect()}
    first = rows[dt.datetime(2024, 5, 1, 8, 30)]
    assert len(rows) == 8 and (first.generation_mw, first.lcl_mw, first.ucl_mw) == (3.0, None, None)
    assert lake_jobs.refresh_outturn(every, together).isEmpty()
    apart = versioned.outturn_table(f"{scratch}/apart")
    apart.replace(outturn_rows(spark, dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 1, 11, 30), value=1.0))
    for i in (0, 2, 1, 3):
        lake_jobs.refresh_outturn(responses[i], apart)
    assert Counter(apart.read(spark).collect()) == Counter(together.read(spark).collect())


def test_weather_responses_answer_the_orders_with_their_parameters(spark, scratch):
    day = dt.date(2024, 5, 1)
    orders = [
        (1, 10, 50.0, 1.0, "era5", day, day, None, None, None),
        (2, 10, 50.0, 1.0, "era5", day, day, None, None, list(HOURLY_VARIABLES)),
        (3, 10, 50.0, 1.0, "previous_runs", day, day, 2, None, ["cloud_cover"]),
        (4, 11, 50.0, 1.0, "era5", day, day, None, None, None),
        (5, 10, 50.0, 1.0, "ERA5", day, day, None, None, None),
        (6, 10, 50.0, 1.0, "live_forecast", None, None, None, 1, None),
    ]

    def row(rid, source, lead, names, fetched, value, region=10, status=200):
        params = json.dumps({"latitude": 50.0, "hourly": ",".join(names)})
        body = json.dumps({"latitude": 50.1, "longitude": 1.1, "hourly": {"time": ["2024-05-01T12:00"], **{n: [value] for n in names}}})
        return (rid, "same", "u", params, source, lead, region, 50.0, 1.0, day, day, None, status, 1, None, dt.datetime(2024, 6, fetched), body)

    responses = [
        row(1, "era5", None, HOURLY_VARIABLES, 3, 3.0), row(2, "era5", None, HOURLY_VARIABLES, 2, 2.0),
        row(3, "era5", None, HOURLY_VARIABLES, 1, 1.0, status=500), row(4, "era5", None, ["cloud_cover"], 1, 4.0),
        row(5, "previous_runs", 2, ["cloud_cover_previous_day2"], 1, 5.0), row(6, "era5", None, HOURLY_VARIABLES, 1, 6.0, region=12),
    ]
    table = versioned.weather_table(f"{scratch}/weather")
    args = spark.createDataFrame(orders, WEATHER_ORDERS), spark.createDataFrame(responses, WEATHER_RESPONSES), table
    for _ in range(2):
        left = lake_jobs.load_weather(*args)
        got = {(r.source, r.lead_days, r.region_id, r.cloud_cover, r.latitude) for r in table.read(spark).collect()}
        assert got == {("era5", 0, 10, 2.0, 50.1), ("previous_runs", 2, 10, 5.0, 50.1)} and table.read(spark).count() == 2
    assert [r.region_id for r in left.unanswered_requests.collect()] == [11]
    assert [r.order_id for r in left.invalid_orders.collect()] == [5]
    assert [tuple(r) for r in left.unusable_responses.collect()] == [(3, "status")]
