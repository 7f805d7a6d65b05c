"""End-to-end backfills of generation and weather into the lake.

One generation run: validate the ranges (bad ones to a quarantine, or fail), tile them
into 365-day chunks, fetch only the chunks the raw store lacks, serve each
chunk from its newest usable stored response, and merge the decoded rows
into the outturn lake by period, rewriting only the touched region-months.
A rerun after a stop finds the fetched chunks in the store, fetches only
what is still missing and leaves the same lake.

Weather orders take the same way. Live forecasts are never stored, so every run
fetches them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.functions.time import parse_utc_instant, utc_date
from solarlake.operators.requests import backfill_checks, enforce, weather_request_checks
from solarlake.plans import ingest, lake
from solarlake.plans.fetch import (
    fetch_and_store,
    generation_request_table,
    region_list_request_table,
    weather_request_table,
)
from solarlake.sources.http import RetryPolicy, Transport


@dataclass
class BackfillRun:
    quarantine: DataFrame
    fetched: DataFrame
    unserved_chunks: DataFrame
    rows: DataFrame


def backfill_outturn(
    ranges: DataFrame,
    store_path: str,
    lake_path: str,
    transport_factory: Callable[[], Transport],
    base_url: str,
    policy: RetryPolicy = RetryPolicy(),
    on_error: str = "fail",
    partitions: int | None = None,
    sleep: Callable[[float], None] | None = None,
    refresh: bool = False,
) -> BackfillRun:
    """Backfill every valid range into the outturn lake at ``lake_path``.

    Recent periods keep being revised: ``refresh`` fetches stored chunks again.
    """
    spark = ranges.sparkSession
    valid, quarantine = enforce(backfill_checks(ranges), on_error)
    requests = generation_request_table(valid.drop("error"), base_url)
    fetched = fetch_and_store(requests, store_path, transport_factory, policy, partitions, sleep, refresh)
    store = spark.read.parquet(store_path) if lake.path_exists(spark, store_path) else None
    if store is None:
        empty = requests.limit(0)
        return BackfillRun(quarantine, fetched, empty, empty)
    served = ingest.outturn_backfill(valid.drop("error"), store, newest=True, checked=True)
    lake.merge_outturn(served.rows, lake_path)
    return BackfillRun(quarantine, fetched, served.unserved_chunks, served.rows)


@dataclass
class WeatherRun:
    quarantine: DataFrame
    fetched: DataFrame
    live: DataFrame


def backfill_weather(
    orders: DataFrame,
    store_path: str,
    lake_path: str,
    transport_factory: Callable[[], Transport],
    endpoints: dict[str, str] | None = None,
    policy: RetryPolicy = RetryPolicy(),
    on_error: str = "fail",
    partitions: int | None = None,
    sleep: Callable[[float], None] | None = None,
) -> WeatherRun:
    """Fetch weather orders and merge their hours into the weather lake at ``lake_path``.

    Live forecasts don't enter the lake; their hours are returned as ``live``.
    """
    spark = orders.sparkSession
    valid, quarantine = enforce(weather_request_checks(orders), on_error)
    requests = weather_request_table(valid.drop("error"), endpoints)
    fetched = fetch_and_store(requests, store_path, transport_factory, policy, partitions, sleep)
    if lake.path_exists(spark, store_path):
        rows = ingest.weather_for_requests(requests.filter("cacheable"), spark.read.parquet(store_path))
        lake.merge_weather(rows, lake_path)
    live = ingest.weather_for_requests(requests.filter("not cacheable"), fetched.drop("problem", "cacheable"))
    return WeatherRun(quarantine, fetched, live)


def fetch_region_lists(
    spark: SparkSession,
    store_path: str,
    transport_factory: Callable[[], Transport],
    base_url: str,
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """The regions of every entity type, fetched if the generation store lacks their lists."""
    requests = region_list_request_table(spark, base_url)
    fetch_and_store(requests, store_path, transport_factory, policy, sleep=sleep, refresh=refresh)
    return ingest.region_list(spark.read.parquet(store_path), newest=True)


def capture_vintage(
    regions: DataFrame,
    captured_at: str,
    landing_path: str,
    table_path: str,
    transport_factory: Callable[[], Transport],
    base_url: str,
    policy: RetryPolicy = RetryPolicy(),
    partitions: int | None = None,
    sleep: Callable[[float], None] | None = None,
) -> DataFrame:
    """Capture what is published now for every region and append it to the vintage table.

    Responses land in ``landing_path`` (never in the cache store), stamped
    with the one capture instant and in a folder for its UTC day, the only one
    that is read back. The decoded rows are appended to the vintage table, where
    a capture already present is skipped. Returns the landed responses of this
    run. The same landing folder can feed the streaming ingestion instead of
    this batch append.
    """
    from solarlake.plans.fetch import capture_request_table
    from solarlake.sources.http import fetch_requests

    spark = regions.sparkSession
    requests = capture_request_table(regions, captured_at, base_url)
    kwargs = {"sleep": sleep} if sleep is not None else {}
    fetched = fetch_requests(requests, transport_factory, policy, partitions, **kwargs).withColumn(
        "response_id", F.xxhash64("namespace", "request_key", "fetched_at"))
    dated = fetched.withColumn("capture_date", utc_date("captured_at_utc"))
    dated.write.mode("append").partitionBy("capture_date").parquet(landing_path)
    at = parse_utc_instant(F.lit(captured_at))
    same_day = spark.read.parquet(landing_path).filter(F.col("capture_date") == utc_date(at))
    landed = same_day.filter(F.col("captured_at_utc") == at).drop("capture_date")
    lake.append_vintage(ingest.vintage_capture(landed), table_path)
    return landed
