"""Single-step views of the decoding pipeline, one per normalisation rule.

Each view is a projection of the full decode: Catalyst prunes every column
the view does not return, so a view costs no more than the columns it
shows. They exist so each rule can be inspected and tested on its own:

* ``region_key``: ``<entity_type>_id`` as integer ``region_id`` plus ``entity_type``.
* ``period_start``: ``datetime_gmt`` read as the UTC period end, ``time`` 30 minutes earlier.
* ``revision_time``: ``updated_gmt`` as an instant, junk as null.
* ``coerce_measures``: the six measures as finite doubles, junk as null.
* ``capture_stamp``: the capture instant carried onto every capture row.
* ``weather_provenance``: source, lead (0 when none) and the response's grid point per hour.
* ``weather_hourly``: every usable weather response, live forecasts included, as hourly rows.
* ``request_checks``: both request tables' validation in one table.
* ``union_chunks``: the rows of every served backfill chunk as one table, by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.operators import decode, requests
from solarlake.plans import ingest, ingest_jobs
from solarlake.schemas import MEASURES, VINTAGE_NAMESPACE
from solarlake.sources.tables import backfill_ranges, pv_responses, weather_orders, weather_responses

ROW_KEY = ["response_id", "row_index"]


def _normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalise_outturn(pv_responses(spark, data_dir))


def run_region_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).select(*ROW_KEY, "entity_type", "region_id")


def run_period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).select(*ROW_KEY, "period_end_utc", "time")


def run_revision_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).select(*ROW_KEY, "updated_gmt")


def run_coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).select(*ROW_KEY, *MEASURES)


def run_capture_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = pv_responses(spark, data_dir).filter(F.col("namespace") == VINTAGE_NAMESPACE)
    rows = decode.generation_rows(decode.usable(decode.with_generation_payload(pv)), carry=("captured_at_utc",))
    return rows.select(*ROW_KEY, "entity_type", "region_id", "time", "captured_at_utc")


def weather_hourly(weather: DataFrame) -> DataFrame:
    """Every usable weather response of any source as hourly rows, keyed by response."""
    return decode.weather_rows(decode.usable(decode.with_weather_payload(weather)))


def run_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_hourly(weather_responses(spark, data_dir))


def run_weather_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_hourly(weather_responses(spark, data_dir)).select(
        "response_id", "time", "source", "lead_days", "latitude", "longitude", "region_id")


def run_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    generation = requests.backfill_checks(backfill_ranges(spark, data_dir)).select(
        F.lit("generation").alias("feed"), "order_id", "error")
    weather = requests.weather_request_checks(weather_orders(spark, data_dir)).select(
        F.lit("weather").alias("feed"), "order_id", "error")
    return generation.unionByName(weather)


REQUEST_CHECKS_SQL = """
SELECT 'generation' AS feed, order_id,
       CASE WHEN entity_type IS NULL OR lower(trim(entity_type)) NOT IN ('pes', 'gsp') THEN 'unknown entity type'
            WHEN start_date > end_date THEN 'start after end'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'missing date' END AS error
FROM backfill_ranges
UNION ALL
SELECT 'weather', order_id,
       CASE WHEN source IS NULL OR source NOT IN ('era5', 'historical_forecast', 'previous_runs', 'live_forecast')
              THEN 'unknown source'
            WHEN source = 'previous_runs' AND lead_days IS NULL THEN 'lead required'
            WHEN source = 'previous_runs' AND NOT lead_days BETWEEN 1 AND 7 THEN 'lead out of range'
            WHEN source <> 'previous_runs' AND lead_days IS NOT NULL THEN 'lead not allowed'
            WHEN source <> 'live_forecast' AND (start_date IS NULL OR end_date IS NULL) THEN 'dates required'
            WHEN source <> 'live_forecast' AND start_date > end_date THEN 'start after end' END
FROM weather_orders
"""


UNION_CHUNKS_SQL = ingest_jobs.OUTTURN_BACKFILL_SQL

# The single-rule views select from the normalised rows.
WEATHER_HOURLY_SQL = ingest_jobs.HOURLY_ROWS_STATEMENT
WEATHER_PROVENANCE_SQL = ingest_jobs.HOURLY_PROVENANCE_STATEMENT


CAPTURE_STAMP_SQL = f"""
WITH {ingest_jobs.GENERATION_CHECKS_CTE},
usable AS (SELECT * FROM gen WHERE problem IS NULL AND namespace = 'pv_live_vintage'),
{ingest_jobs.normalised_cte("usable")}
SELECT response_id, row_index, entity_type, region_id, time, captured_at_utc FROM normalised
"""


def _normalised_columns(columns: str) -> str:
    return ingest_jobs.NORMALISE_OUTTURN_SQL.replace("SELECT * FROM normalised", f"SELECT {columns} FROM normalised")


REGION_KEY_SQL = _normalised_columns("response_id, row_index, entity_type, region_id")
PERIOD_START_SQL = _normalised_columns("response_id, row_index, period_end_utc, time")
REVISION_TIME_SQL = _normalised_columns("response_id, row_index, updated_gmt")
COERCE_MEASURES_SQL = _normalised_columns("response_id, row_index, " + ", ".join(MEASURES))


def run_union_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.outturn_backfill(
        backfill_ranges(spark, data_dir), pv_responses(spark, data_dir), on_error="quarantine").rows
