"""Properties of the physical plans, not just the results."""

from __future__ import annotations

import pytest

from solarlake.plans import ingest, ingest_jobs, projections, settled_reports, vintage_reports, weather_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [
    ingest_jobs.run_normalise_outturn, ingest_jobs.run_decode_rows, ingest_jobs.run_coercion_report,
    ingest_jobs.run_outturn_backfill, ingest_jobs.run_vintage_capture, ingest_jobs.run_boundary_rows,
    ingest_jobs.run_region_list, projections.run_capture_stamp,
], ids=lambda f: f.__name__)
def test_generation_bodies_are_parsed_once_per_scan(spark, sf01, run):
    plan = executed_plan(run(spark, sf01))
    body_scans = sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "body" in line)
    assert body_scans >= 1
    assert plan.count("from_json(StructField(meta") <= body_scans


@pytest.mark.parametrize("run", [
    ingest_jobs.run_decode_hourly, ingest_jobs.run_weather_backfill, ingest_jobs.run_live_forecast_latest,
    projections.run_weather_hourly,
], ids=lambda f: f.__name__)
def test_weather_bodies_are_parsed_once_per_scan(spark, sf01, run):
    plan = executed_plan(run(spark, sf01))
    body_scans = sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "body" in line)
    assert plan.count("from_json(StructField(latitude") <= body_scans


@pytest.mark.parametrize("run", [
    settled_reports.run_monthly_energy, settled_reports.run_time_order, settled_reports.run_capacity_changes,
    settled_reports.run_peak_generation, vintage_reports.run_capture_gaps, vintage_reports.run_values_as_of,
    weather_reports.run_forecast_skill, ingest_jobs.run_normalise_outturn, ingest_jobs.run_request_keys,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf01, run):
    plan = executed_plan(run(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = executed_plan(weather_reports.run_leak_free_features(spark, sf01))
    assert "PushedFilters: [IsNotNull(lead_days), In(source" in plan
    assert "dew_point_2m" not in plan


def test_checked_store_is_parsed_only_for_the_bodies_served(spark, sf01):
    ranges, pv = ingest_jobs.backfill_ranges(spark, sf01), ingest_jobs.pv_responses(spark, sf01)
    usable = pv.join(ingest_jobs.run_payload_checks(spark, sf01).filter("kind = 'generation' and problem is null"), "response_id", "left_semi")
    served = ingest.outturn_backfill(ranges, usable, on_error="quarantine", checked=True).rows
    full = ingest.outturn_backfill(ranges, pv, on_error="quarantine").rows
    assert served.exceptAll(full).isEmpty() and full.exceptAll(served).isEmpty()
    of_raw = executed_plan(ingest.outturn_backfill(ranges, pv, on_error="quarantine").rows)
    of_store = executed_plan(ingest.outturn_backfill(ranges, pv, on_error="quarantine", checked=True).rows)
    assert of_store.count("from_json(StructField(meta") < of_raw.count("from_json(StructField(meta")
