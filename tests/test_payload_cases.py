"""Small hand-built payloads and requests covering each decoding and validation rule.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solarlake.functions.keys import request_key_text
from solarlake.functions.payloads import numbers_as_text
from solarlake.operators import decode, requests
from solarlake.operators.requests import InvalidRequests, enforce
from solarlake.plans import ingest
from solarlake.schemas import PV_RESPONSES, WEATHER_RESPONSES

UTC = dt.timezone.utc


def pv_frame(spark, bodies, entity_type="pes", status=200, namespace="pv_live"):
    rows = [(i, namespace, f"k{i}", f"https://x.example/{entity_type}/1", "{}", entity_type, 1,
             None, None, None, status, 1, None, dt.datetime(2026, 1, 1, tzinfo=UTC), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PV_RESPONSES)


def weather_frame(spark, bodies, source="previous_runs", lead=1, status=200):
    rows = [(i, f"k{i}", "https://wx.example/v1", "{}", source, lead, 7, 50.9, -3.1, None, None, None,
             status, 1, None, dt.datetime(2026, 1, 1, tzinfo=UTC), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, WEATHER_RESPONSES)


def problems(df):
    return [r.problem for r in df.orderBy("response_id").select("response_id", "payload.problem").collect()]


def normalised(spark, bodies, entity_type="pes"):
    parsed = decode.usable(decode.with_generation_payload(pv_frame(spark, bodies, entity_type)))
    return decode.generation_rows(parsed).orderBy("response_id", "row_index").collect()


def test_header_maps_columns_in_payload_order(spark):
    body = '{"meta": ["generation_mw", "datetime_gmt", "pes_id"], "data": [[742.25, "2024-09-17T08:30:00Z", 17]]}'
    (row,) = normalised(spark, [body])
    assert row.region_id == 17 and row.generation_mw == 742.25
    assert row.period_end_utc == dt.datetime(2024, 9, 17, 8, 30)
    assert row.time == dt.datetime(2024, 9, 17, 8, 0)


def test_upper_case_meta_is_accepted(spark):
    (row,) = normalised(spark, ['{"Meta": ["pes_id"], "data": [[17]]}'])
    assert row.region_id == 17 and row.time is None


def test_shape_problems_in_rule_order(spark):
    bodies = [
        '{"rows": 3}',
        "{}",
        "not json",
        "[1, 2]",
        '{"meta": null, "Meta": ["pes_id"], "data": [[17]]}',
        '{"meta": "x", "Meta": ["pes_id"], "data": [[17]]}',
        '{"meta": ["pes_id"], "data": 5}',
        '{"meta": ["pes_id"], "data": [[17, 11]]}',
        '{"meta": ["pes_id", "datetime_gmt"], "data": [[17]]}',
        '{"meta": ["pes_id", "datetime_gmt"], "data": [[17], [11, "2026-01-01T00:30:00Z"]]}',
        '{"meta": ["pes_id"], "data": []}',
        None,
    ]
    got = problems(decode.with_generation_payload(pv_frame(spark, bodies)))
    assert got == ["no header", "no header", "not json", "not json", "no header", "no header", "no data",
                   "row length", "row length", None, None, "not json"]


def test_failed_status_comes_first(spark):
    got = problems(decode.with_generation_payload(pv_frame(spark, ['{"meta": ["pes_id"], "data": []}'], status=503)))
    assert got == ["status"]


def test_short_rows_are_padded_and_gsp_ids_renamed(spark):
    body = ('{"meta": ["gsp_id", "datetime_gmt", "generation_mw", "lcl_mw"], '
            '"data": [[7, "2024-09-17T21:30:00Z", 0.0], [7, "2024-09-17T22:00:00Z", 0.0, 1.5]]}')
    rows = normalised(spark, [body], entity_type="gsp")
    assert [(r.entity_type, r.region_id, r.lcl_mw) for r in rows] == [("gsp", 7, None), ("gsp", 7, 1.5)]
    assert rows[0].capacity_mwp is None


def test_junk_measures_and_instants_become_null(spark):
    body = ('{"meta": ["pes_id", "datetime_gmt", "generation_mw", "capacity_mwp", "site_count", "updated_gmt"], '
            '"data": [[17, "2024-09-17T08:30:00Z", "742.25", "9100.0", "n/a", "2024-09-19T07:11:00Z"], '
            '[10, "2024-09-17T09:00:00Z", "NaN", "1d", "", "not yet"], '
            '[10, null, "-", " 12 ", null, "-"]]}')
    rows = normalised(spark, [body])
    assert (rows[0].generation_mw, rows[0].capacity_mwp, rows[0].site_count) == (742.25, 9100.0, None)
    assert rows[0].updated_gmt == dt.datetime(2024, 9, 19, 7, 11)
    assert (rows[1].generation_mw, rows[1].capacity_mwp, rows[1].site_count, rows[1].updated_gmt) == (
        None, None, None, None)
    assert rows[2].time is None and rows[2].generation_mw is None and rows[2].capacity_mwp == 12.0


def test_coercion_report_reports_zeros_for_empty_data(spark):
    parsed = decode.usable(decode.with_generation_payload(pv_frame(
        spark, ['{"meta": ["pes_id", "generation_mw", "updated_gmt"], "data": []}', '{"data": []}'])))
    got = sorted((r.response_id, r.column, r.junk, r.nulls) for r in decode.coercion_report(parsed).collect())
    assert got == [(0, "generation_mw", 0, 0), (0, "updated_gmt", 0, 0)]


def test_coercion_report_counts_junk_and_nulls(spark):
    body = ('{"meta": ["pes_id", "datetime_gmt", "generation_mw", "updated_gmt"], '
            '"data": [[17, "2024-09-17T08:30:00Z", "n/a", "later"], [17, "2024-09-17T09:00:00Z", null], '
            '[10, "2024-09-17T09:30:00Z", 3.5, "2024-09-19T07:11:00Z"]]}')
    parsed = decode.usable(decode.with_generation_payload(pv_frame(spark, [body])))
    got = {r.column: (r.junk, r.nulls) for r in decode.coercion_report(parsed).collect()}
    assert got == {"generation_mw": (1, 1), "updated_gmt": (1, 1)}


def test_decode_rows_keeps_text_and_padding(spark):
    body = '{"meta": ["pes_id", "Name "], "data": [[17, "A b"], [11]]}'
    parsed = decode.usable(decode.with_generation_payload(pv_frame(spark, [body])))
    got = [(r.row_index, r.col_index, r.name, r.value)
           for r in decode.decode_rows(parsed).orderBy("row_index", "col_index").collect()]
    assert got == [(0, 0, "pes_id", "17"), (0, 1, "Name ", "A b"), (1, 0, "pes_id", "11"), (1, 1, "Name ", None)]


def test_decode_rows_keeps_numbers_as_written(spark):
    body = ('{"meta": ["a", "b \\" 7.50,", "c"], "data": [[1508.50, "x, 2.0, \\"3.10", -0.0001], '
            '[12345678.5, 1E+3, true], [[6.0], null, "7.0"]]}')
    frame = pv_frame(spark, [body]).withColumn("body", numbers_as_text(F.col("body")))
    parsed = decode.usable(decode.with_generation_payload(frame))
    got = [r.value for r in decode.decode_rows(parsed).orderBy("row_index", "col_index").collect()]
    assert got[:6] == ["1508.50", 'x, 2.0, "3.10', "-0.0001", "12345678.5", "1E+3", "true"]
    assert got[7:] == [None, "7.0"]


def test_numbers_as_text_takes_long_bodies_and_leaves_malformed_ones(spark):
    long = '{"data": [' + ", ".join(['["t", null]'] * 100_000) + ", [1.50]]}"
    frame = spark.createDataFrame([(long,), ('{"a": 1.2.3}',), ('{"a": 01}',), (None,)], "body string")
    got = [r[0] for r in frame.select(numbers_as_text(F.col("body"))).collect()]
    assert got == [long.replace("1.50", '"1.50"'), '{"a": 1.2.3}', '{"a": 01}', None]


def test_empty_data_gives_no_rows_with_the_schema(spark):
    rows = normalised(spark, ['{"meta": ["pes_id", "datetime_gmt"], "data": []}'])
    assert rows == []


HOURLY = ('{"latitude": 50.9, "longitude": -3.1, "hourly": {"time": ["2023-11-08T00:00", "2023-11-08T01:00"], '
          '"temperature_2m_previous_day1": [13.5, 12.75]}}')


def test_weather_rows_strip_suffix_and_read_utc(spark):
    parsed = decode.with_weather_payload(weather_frame(spark, [HOURLY], lead=2))
    rows = decode.weather_rows(decode.usable(parsed)).orderBy("time").collect()
    assert [(r.time, r.temperature_2m) for r in rows] == [
        (dt.datetime(2023, 11, 8, 0, 0), 13.5), (dt.datetime(2023, 11, 8, 1, 0), 12.75)]
    assert rows[0].source == "previous_runs" and rows[0].lead_days == 2
    assert rows[0].latitude == 50.9 and rows[0].shortwave_radiation is None


def test_weather_sources_share_one_schema(spark):
    era5 = decode.weather_rows(decode.usable(decode.with_weather_payload(
        weather_frame(spark, [HOURLY.replace("_previous_day1", "")], source="era5", lead=None))))
    prev = decode.weather_rows(decode.usable(decode.with_weather_payload(weather_frame(spark, [HOURLY]))))
    assert era5.columns == prev.columns
    assert era5.select("lead_days").distinct().collect()[0][0] == 0


def test_weather_shape_problems(spark):
    bodies = [
        '{"latitude": 50.9}',
        "{}",
        '{"hourly": {}}',
        '{"hourly": {"x": [1]}}',
        '{"hourly": {"time": ["2023-11-08T00:00"], "x": [1, 2]}}',
        '{"hourly": {"time": ["2023-11-08T00:00"], "x_previous_day1": [1], "x_previous_day2": [2]}}',
        '{"hourly": {"time": ["2023-11-08T00:00"], "x": [null]}}',
    ]
    got = problems(decode.with_weather_payload(weather_frame(spark, bodies)))
    assert got == ["no hourly", "no hourly", "no hourly", "no time", "array length", "duplicate variable", None]


def test_lead_suffix_removal_rules(spark):
    names = ["x_previous_day1", "x_previous_day", "x_previous_dayX", "x_previous_day1_previous_day2",
             "Temp 2m_previous_day12", "x_previous_day1\n"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    from solarlake.functions.payloads import strip_lead_suffix
    got = [r[0] for r in df.select(strip_lead_suffix(F.col("name"))).collect()]
    assert got == ["x", "x_previous_day", "x_previous_dayX", "x_previous_day1", "Temp 2m", "x_previous_day1\n"]


RANGES = "order_id long, entity_type string, region_id int, start_date date, end_date date, extra_fields array<string>"


def test_chunks_tile_ranges_exactly(spark):
    cases = [("2019-07-04", "2019-07-04"), ("2021-10-10", "2021-10-09"), ("2012-02-29", "2020-02-29"),
             ("2022-03-15", "2023-03-14"), ("2022-03-15", "2023-03-15")]
    rows = [(i, "pes", 10, dt.date.fromisoformat(a), dt.date.fromisoformat(b), None) for i, (a, b) in enumerate(cases)]
    got = requests.date_chunks(spark.createDataFrame(rows, RANGES)).orderBy("order_id", "chunk_index").collect()
    per = {}
    for r in got:
        per.setdefault(r.order_id, []).append((r.chunk_start, r.chunk_end))
    assert [len(per.get(i, [])) for i in range(len(cases))] == [1, 0, 9, 1, 2]
    assert [c[0].isoformat() for c in per[4]] == ["2022-03-15", "2023-03-15"]
    for i, chunks in per.items():
        start, end = rows[i][3], rows[i][4]
        assert chunks[0][0] == start and chunks[-1][1] == end
        for (a, b), (c, _) in zip(chunks, chunks[1:]):
            assert c == b + dt.timedelta(days=1)
        assert all((b - a).days < 365 for a, b in chunks)


def test_backfill_checks_first_rule_wins_and_enforce(spark):
    rows = [(1, " PES", 10, dt.date(2025, 5, 1), dt.date(2025, 5, 2), None),
            (2, "solar", 10, dt.date(2024, 8, 19), dt.date(2024, 7, 30), None),
            (3, "gsp", 212, dt.date(2024, 8, 19), dt.date(2024, 7, 30), None),
            (4, "gsp", 7, None, dt.date(2025, 5, 1), None)]
    checked = requests.backfill_checks(spark.createDataFrame(rows, RANGES))
    assert [r.error for r in checked.orderBy("order_id").collect()] == [
        None, "unknown entity type", "start after end", "missing date"]
    with pytest.raises(InvalidRequests):
        enforce(checked, "fail")
    valid, bad = enforce(checked, "quarantine")
    assert valid.count() == 1 and bad.count() == 3


ORDERS = ("order_id long, region_id int, latitude double, longitude double, source string, start_date date, "
          "end_date date, lead_days int, forecast_days int, variables array<string>")


def test_weather_request_rules_and_parameters(spark):
    d1, d2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    rows = [
        (1, 7, 50.9, -3.1, "era5", None, None, None, None, None),
        (2, 7, 50.9, -3.1, "era5", d2, d1, None, None, None),
        (3, 7, 50.9, -3.1, "previous_runs", d1, d2, None, None, None),
        (4, 7, 50.9, -3.1, "previous_runs", d1, d2, 0, None, None),
        (5, 7, 50.9, -3.1, "previous_runs", d1, d2, 8, None, None),
        (6, 7, 50.9, -3.1, "previous_runs", d1, d2, 1, None, ["temperature_2m", "shortwave_radiation"]),
        (7, 7, 50.9, -3.1, "era5", d1, d2, 1, None, None),
        (8, 7, 50.9, -3.1, "live_forecast", None, None, None, 2, None),
        (9, 7, 50.9, -3.1, "ERA5", d1, d2, None, None, None),
        (10, 7, 50.9, -3.1, "era5", d1, d1, 0, None, None),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    errors = [r.error for r in requests.weather_request_checks(orders).orderBy("order_id").collect()]
    assert errors == ["dates required", "start after end", "lead required", "lead out of range",
                      "lead out of range", None, "lead not allowed", None, "unknown source", "lead not allowed"]
    built = {r.order_id: r for r in requests.weather_requests(orders).collect()}
    assert built[6].hourly == "temperature_2m_previous_day1,shortwave_radiation_previous_day1"
    assert built[8].forecast_days == 2 and built[8].start_date is None and built[8].timezone == "UTC"


def test_source_flags(spark):
    rows = [(i, 7, 50.9, -3.1, s, None, None, None, None, None)
            for i, s in enumerate(["era5", "historical_forecast", "previous_runs", "live_forecast", "Era5 "])]
    got = {r.source: (r.operational, r.cacheable, r.needs_dates, r.needs_lead)
           for r in requests.source_policy(spark.createDataFrame(rows, ORDERS)).collect()}
    assert got == {"era5": (False, True, True, False), "historical_forecast": (True, True, True, False),
                   "previous_runs": (True, True, True, True), "live_forecast": (True, False, False, False),
                   "Era5 ": (None, None, None, None)}


def test_session_time_zone_does_not_move_the_clock(spark):
    body = '{"meta": ["pes_id", "datetime_gmt"], "data": [[17, "2023-04-01T00:00:00Z"]]}'
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from solarlake.functions.time import utc_month
        parsed = decode.usable(decode.with_generation_payload(pv_frame(spark, [body])))
        row = decode.generation_rows(parsed).select(utc_month("time").alias("m"), utc_month("period_end_utc").alias(
            "e")).first()
        assert (row.m, row.e) == ("2023-03", "2023-04")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_region_list_keeps_names_and_parents(spark):
    # An invented region list: odd case, trailing spaces, one GSP listed twice.
    body = ('{"meta": ["gsp_id", "gsp_name", "pes_id"], "data": [[1, "Abc ", 10], [2, "déf", null], '
            '[1, "Abc ", 11], [3, "X", null], [3, "X", 12]]}')
    pv = pv_frame(spark, [body]).withColumn("url", F.lit("https://x.example/gsp_list"))
    rows = ingest.region_list_rows(pv)
    got = [(r.region_id, r.region_name, r.parent_pes_id) for r in rows.orderBy("row_index").collect()]
    assert got == [(1, "Abc ", 10), (2, "déf", None), (1, "Abc ", 11), (3, "X", None), (3, "X", 12)]
    parents = {r.gsp_id: r.pes_id for r in ingest.gsp_parents(rows).collect()}
    assert parents == {1: 10}


def test_whole_region_ids_are_read_however_written(spark):
    rows = normalised(spark, ['{"meta": ["pes_id"], "data": [[12.0], ["13"], [1.5], ["x"]]}'])
    assert [r.region_id for r in rows] == [12, 13, None, None]


def test_text_after_the_object_is_not_json(spark):
    bodies = ['{"meta": ["pes_id"], "data": []} trailing', ' {"meta": ["pes_id"], "data": []}\n']
    assert problems(decode.with_generation_payload(pv_frame(spark, bodies))) == ["not json", None]


def test_member_that_is_no_array_breaks_the_array_rule(spark):
    bodies = ['{"hourly": {"time": ["2023-11-08T00:00"], "x": 5}}', '{"hourly": {"x": 5}}']
    assert problems(decode.with_weather_payload(weather_frame(spark, bodies))) == ["array length", "no time"]


def test_request_keys_keep_the_text_of_values(spark):
    from solarlake.functions.keys import request_key_text
    params = '{"b": 52.0, "a": [1, 2], "c": "x, \\u00e9", "d": 1e-5, "e": null}'
    (row,) = spark.createDataFrame([("u", params)], "url string, params string").select(
        request_key_text(F.col("url"), F.col("params"))).collect()
    assert row[0] == '{"params": {"a": [1, 2], "b": 52.0, "c": "x, \\u00e9", "d": 1e-5, "e": null}, "url": "u"}'


def test_request_keys_take_nested_and_long_values(spark):
    values = {"a": '[[1, 2], {"k": "]}"}, 3]', "b": '"' + "x\\\\" * 50_000 + '"', "c": "[" * 20 + "]" * 20, "d": '{"e":  {"f": []}}', "g": "-1.50"}
    params = "{" + ", ".join(f'"{k}":{v}' for k, v in reversed(values.items())) + "}"
    frame = spark.createDataFrame([("u", params)], "url string, params string")
    (row,) = frame.select(request_key_text(F.col("url"), F.col("params")).alias("t")).collect()
    assert row.t == '{"params": {' + ", ".join(f'"{k}": {v}' for k, v in values.items()) + '}, "url": "u"}'


def test_two_objects_in_one_body_are_not_json(spark):
    one = '{"meta": ["pes_id"], "data": [[17]]}'
    bodies = [one, f"{one} {one}", f"{one}, {one}", one + "}", one[:-1] + ', "x": {"y": "} {"}} ', f'{one}, "x": {{}}']
    assert problems(decode.with_generation_payload(pv_frame(spark, bodies))) == [None, "not json", "not json", "not json", None, "not json"]
    hourly = '{"hourly": {"time": ["2024-01-01T00:00"]}}'
    assert problems(decode.with_weather_payload(weather_frame(spark, [hourly, hourly * 2]))) == [None, "not json"]
