"""Fetch what the raw store lacks and keep what passes the checks.

Request tables carry ``namespace, request_key, url, params`` plus context
columns. The store is a Parquet table of responses keyed by
``(namespace, request_key)``. A run anti-joins its requests against the
store (cacheable requests only; live forecasts and captures always go out),
fetches the rest once, lands every outcome in a staging folder so the
fetch is never repeated by a later action, and appends the payloads that
pass the shape checks to the store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.functions.keys import request_key
from solarlake.functions.time import parse_utc_instant, utc_iso_text
from solarlake.operators.decode import with_generation_payload, with_weather_payload
from solarlake.operators.requests import outturn_request_rows, weather_request_rows
from solarlake.plans.lake import fresh_path, path_exists
from solarlake.schemas import ENTITY_TYPES, EXTRA_FIELDS, PV_NAMESPACE, VINTAGE_NAMESPACE, WEATHER_NAMESPACE
from solarlake.sources.http import RetryPolicy, Transport, fetch_requests

# Default endpoint of each weather dataset.
WEATHER_ENDPOINTS = {
    "era5": "https://wx-archive.example.org/v1/archive",
    "historical_forecast": "https://wx-histfc.example.org/v1/forecast",
    "previous_runs": "https://wx-prevruns.example.org/v1/forecast",
    "live_forecast": "https://wx-api.example.org/v1/forecast",
}


def generation_request_table(ranges: DataFrame, base_url: str) -> DataFrame:
    """Backfill ranges as keyed generation requests, one per chunk, with chunk context."""
    reqs = outturn_request_rows(ranges, base_url)
    params = F.to_json(F.struct(
        F.col("start"), F.col("end"), F.col("extra_fields")), {"ignoreNullFields": "true"})
    return reqs.select(
        F.lit(PV_NAMESPACE).alias("namespace"),
        request_key(F.col("url"), params).alias("request_key"),
        "url", params.alias("params"), F.lit(True).alias("cacheable"), "order_id", "chunk_index",
        "entity_type", "region_id", "start_date", "end_date",
    )


def region_list_request_table(spark: SparkSession, base_url: str) -> DataFrame:
    """One request for the list of regions of each entity type, with the columns of a generation request."""
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("entity_type"), F.lit("_list"))
    types = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in ENTITY_TYPES])).alias("entity_type"))
    return types.select(
        F.lit(PV_NAMESPACE).alias("namespace"),
        request_key(url, F.lit("{}")).alias("request_key"),
        url.alias("url"), F.lit("{}").alias("params"), F.lit(True).alias("cacheable"),
        "entity_type", F.lit(None).cast("int").alias("region_id"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
    )


def capture_request_table(regions: DataFrame, captured_at: str, base_url: str) -> DataFrame:
    """Requests for what is published now: the 24 hours before ``captured_at``, per region.

    ``regions`` holds ``entity_type, region_id``. The capture instant is
    fixed once by the caller and stamped on every request row, so all
    regions of one run share it however long the fetch takes. Captures are
    never cached.
    """
    at = parse_utc_instant(F.lit(captured_at))
    start = utc_iso_text(at - F.expr("INTERVAL 24 HOURS"))
    end = utc_iso_text(at)
    et = F.lower(F.trim(F.col("entity_type")))
    url = F.concat_ws("/", F.lit(base_url.rstrip("/")), et, F.col("region_id").cast("string"))
    params = F.to_json(F.struct(start.alias("start"), end.alias("end"),
                                F.lit(",".join(EXTRA_FIELDS)).alias("extra_fields")))
    return regions.select(
        F.lit(VINTAGE_NAMESPACE).alias("namespace"),
        request_key(url, params).alias("request_key"),
        url.alias("url"), params.alias("params"), F.lit(False).alias("cacheable"),
        et.alias("entity_type"), "region_id", at.alias("captured_at_utc"),
    ).dropDuplicates(["entity_type", "region_id"])


def weather_request_table(orders: DataFrame, endpoints: dict[str, str] | None = None) -> DataFrame:
    """Valid weather orders as keyed requests to their dataset's endpoint.

    Region, lead, location and days travel along, so that a stored response can
    be decoded without the order. Orders for one location share a request key.
    """
    endpoints = endpoints or WEATHER_ENDPOINTS
    reqs = weather_request_rows(orders)
    url = F.create_map(*[x for k, v in endpoints.items() for x in (F.lit(k), F.lit(v))])[F.col("source")]
    params = F.to_json(F.struct(
        "latitude", "longitude", "hourly", "timezone", "forecast_days", "start_date", "end_date"),
        {"ignoreNullFields": "true"})
    return reqs.select(
        F.lit(WEATHER_NAMESPACE).alias("namespace"),
        request_key(url, params).alias("request_key"),
        url.alias("url"), params.alias("params"),
        (F.col("source") != "live_forecast").alias("cacheable"), "order_id", "source",
        "lead_days", "region_id", "latitude", "longitude",
        F.col("first_day").alias("start_date"), F.col("last_day").alias("end_date"), "forecast_days",
    )


def missing_requests(requests: DataFrame, store: DataFrame | None) -> DataFrame:
    """Distinct requests to send: uncached ones always, cacheable ones only when not stored."""
    distinct = requests.dropDuplicates(["namespace", "request_key"])
    if store is None:
        return distinct
    stored = store.select("namespace", "request_key").distinct()
    cached = distinct.filter("cacheable").join(stored, ["namespace", "request_key"], "left_anti")
    return cached.unionByName(distinct.filter(~F.col("cacheable")))


def fetch_and_store(
    requests: DataFrame,
    store_path: str,
    transport_factory: Callable[[], Transport],
    policy: RetryPolicy = RetryPolicy(),
    partitions: int | None = None,
    sleep: Callable[[float], None] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Fetch requests the store lacks, append passing cacheable payloads, return every outcome.

    With ``refresh`` stored requests are sent again too, and their new copies
    are stored beside the old ones.

    Outcomes land in a fresh staging folder first, so the HTTP calls run
    exactly once per run even though the result feeds several writes.
    Request context columns travel with each outcome into the store; each
    stored row gets a ``response_id`` hashed from its key and fetch time.
    Keep one store per feed, since feeds carry different context columns.
    """
    spark = requests.sparkSession
    store = spark.read.parquet(store_path) if path_exists(spark, store_path) else None
    todo = missing_requests(requests, None if refresh else store).drop("order_id", "chunk_index")
    kwargs = {"sleep": sleep} if sleep is not None else {}
    fetched = fetch_requests(todo, transport_factory, policy, partitions, **kwargs).withColumn(
        "response_id", F.xxhash64("namespace", "request_key", "fetched_at"))
    staging = fresh_path(spark, "fetched")
    fetched.write.parquet(staging)
    outcomes = spark.read.parquet(staging)
    gen = with_generation_payload(outcomes.filter(F.col("namespace") != WEATHER_NAMESPACE))
    wx = with_weather_payload(outcomes.filter(F.col("namespace") == WEATHER_NAMESPACE))
    checked = gen.unionByName(wx, allowMissingColumns=True).select(
        *outcomes.columns, F.col("payload.problem").alias("problem"))
    passing = checked.select(
        *outcomes.columns,
        F.when(F.col("problem").isNull() & F.col("cacheable"), F.lit(True)).alias("_store"))
    to_store = passing.filter(F.col("_store").isNotNull()).drop("_store", "cacheable")
    to_store.write.mode("append").parquet(store_path)
    return checked
