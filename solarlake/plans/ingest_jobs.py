"""Runnable ingestion queries over request tables and landed responses.

Each ``run_*`` function takes a session and the folder holding the tables
and returns a DataFrame; jobs that also write take their output folder as
an argument (see :mod:`solarlake.plans.lake`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.functions.payloads import numbers_as_text
from solarlake.operators import decode, requests, store
from solarlake.plans import ingest
from solarlake.schemas import HOURLY_VARIABLES, MEASURES
from solarlake.sources.tables import backfill_ranges, pv_responses, weather_orders, weather_responses

# Default base of the generation endpoint; requests go to <base>/<entity>/<region>.
DEFAULT_GENERATION_BASE_URL = "https://generation.example.net/solar/api/v4"


def run_normalise_outturn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalise_outturn(pv_responses(spark, data_dir))


def run_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = ingest.outturn_responses(pv_responses(spark, data_dir))
    return decode.coercion_report(decode.usable(decode.with_generation_payload(pv)))


def run_payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.payload_checks(pv_responses(spark, data_dir), weather_responses(spark, data_dir))


# Shape checks of generation bodies (DuckDB): header is 'meta' when that key
# exists, else 'Meta'; 'data' must be a list of lists; no row longer than the
# header and, when there are rows, not all of them shorter.
GENERATION_CHECKS_CTE = """
g0 AS (SELECT *, COALESCE(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object FROM pv_responses),
g1 AS (
  SELECT *,
         CASE WHEN is_object THEN
           CASE WHEN json_exists(body, '$.meta')
                THEN CASE WHEN json_type(body, '$.meta') = 'ARRAY' THEN json_extract(body, '$.meta') END
                WHEN json_type(body, '$.Meta') = 'ARRAY' THEN json_extract(body, '$.Meta') END
         END AS header_json,
         CASE WHEN is_object AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS rows
  FROM g0),
g2 AS (
  SELECT *, list_transform(rows, lambda r: CASE WHEN json_type(r) = 'ARRAY' THEN json_array_length(r) END) AS widths
  FROM g1),
gen AS (
  SELECT *, json_extract_string(header_json, '$[*]') AS header,
         CASE WHEN status <> 200 THEN 'status'
              WHEN NOT is_object THEN 'not json'
              WHEN header_json IS NULL THEN 'no header'
              WHEN rows IS NULL OR list_count(widths) < len(rows) THEN 'no data'
              WHEN COALESCE(list_max(widths) > json_array_length(header_json), false)
                OR (len(rows) > 0 AND list_max(widths) < json_array_length(header_json)) THEN 'row length'
         END AS problem
  FROM g2)
"""

# Shape checks of weather bodies (DuckDB).
WEATHER_CHECKS_CTE = """
w0 AS (SELECT *, COALESCE(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object
       FROM weather_responses),
w1 AS (
  SELECT *, CASE WHEN is_object AND json_type(body, '$.hourly') = 'OBJECT' THEN json_extract(body, '$.hourly') END
              AS hourly
  FROM w0),
w2 AS (SELECT *, json_keys(hourly) AS names FROM w1),
wx AS (
  SELECT *,
         CASE WHEN status <> 200 THEN 'status'
              WHEN NOT is_object THEN 'not json'
              WHEN hourly IS NULL OR len(names) = 0 THEN 'no hourly'
              WHEN NOT list_contains(names, 'time') THEN 'no time'
              WHEN list_bool_or(list_transform(names, lambda k:
                     COALESCE(CASE WHEN json_type(hourly, '$."' || k || '"') = 'ARRAY'
                                   THEN json_array_length(hourly, '$."' || k || '"') END, -1)
                     <> json_array_length(hourly, '$.time'))) THEN 'array length'
              WHEN len(list_distinct(list_transform(names, lambda k: regexp_replace(k, '_previous_day[0-9]+$', ''))))
                     < len(names) THEN 'duplicate variable'
         END AS problem
  FROM w2)
"""

PAYLOAD_CHECKS_SQL = f"""
WITH {GENERATION_CHECKS_CTE}, {WEATHER_CHECKS_CTE}
SELECT response_id, 'generation' AS kind, problem FROM gen
UNION ALL
SELECT response_id, 'weather' AS kind, problem FROM wx
"""

# An ISO-8601 instant as text (DuckDB); text without a zone is read as UTC.
_ISO = "'^\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?)?(Z|[+-]\\d{2}:?\\d{2})?$'"
_DECIMAL = "'^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*$'"


def _instant_sql(text: str) -> str:
    zoned = (f"CASE WHEN regexp_matches(trim({text}), '(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN trim({text}) "
             f"ELSE trim({text}) || 'Z' END")
    return f"CASE WHEN regexp_full_match(trim({text}), {_ISO}) THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END"


def _measure_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, {_DECIMAL}) AND isfinite(TRY_CAST(trim({text}) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({text}) AS DOUBLE) END")


_CELL_NAMES = {"region_id": "entity_type || '_id'", "datetime_gmt": "'datetime_gmt'",
               **{m: f"'{m}'" for m in MEASURES}, "updated_gmt": "'updated_gmt'"}

def normalised_cte(source: str) -> str:
    """CTEs ending in ``normalised``: the outturn rows of the usable payloads in ``source``."""
    texts = ", ".join(
        f"json_extract_string(row, '$[' || CAST(list_position(header, {n}) - 1 AS VARCHAR) || ']') AS t_{k}"
        for k, n in _CELL_NAMES.items())
    measures = ", ".join(f"{_measure_sql('t_' + m)} AS {m}" for m in MEASURES)
    return f"""
cells AS (
  SELECT response_id, entity_type, captured_at_utc, header, unnest(rows) AS row,
         CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_index
  FROM {source}),
texts AS (SELECT response_id, row_index, entity_type, captured_at_utc, {texts} FROM cells),
parsed AS (
  SELECT response_id, row_index, entity_type, TRY_CAST(t_region_id AS INTEGER) AS region_id,
         {_instant_sql("t_datetime_gmt")} AS period_end_utc, {measures},
         {_instant_sql("t_updated_gmt")} AS updated_gmt, captured_at_utc
  FROM texts),
normalised AS (
  SELECT response_id, row_index, entity_type, region_id, period_end_utc - INTERVAL 30 MINUTE AS time,
         period_end_utc, {", ".join(MEASURES)}, updated_gmt, captured_at_utc
  FROM parsed)
"""


NORMALISE_OUTTURN_SQL = f"""
WITH {GENERATION_CHECKS_CTE},
usable AS (
  SELECT * FROM gen
  WHERE problem IS NULL AND namespace IN ('pv_live', 'pv_live_vintage') AND NOT suffix(url, '_list')),
{normalised_cte("usable")}
SELECT * FROM normalised
"""

_OUTTURN_COLUMNS = ("entity_type, region_id, time, period_end_utc, generation_mw, capacity_mwp, "
                    "installedcapacity_mwp, lcl_mw, ucl_mw, site_count, updated_gmt")


def run_decode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = pv_responses(spark, data_dir).withColumn("body", numbers_as_text(F.col("body")))
    return decode.decode_rows(decode.usable(decode.with_generation_payload(responses)))


def run_decode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_hourly(decode.usable(decode.with_weather_payload(weather_responses(spark, data_dir))))


def run_strip_lead_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.hourly_names(weather_responses(spark, data_dir))


def run_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.coordinate_drift(weather_responses(spark, data_dir))


COORDINATE_DRIFT_SQL = """
SELECT response_id,
       TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) - latitude AS lat_offset,
       TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) - longitude AS lon_offset
FROM weather_responses
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

STRIP_LEAD_SUFFIX_SQL = """
SELECT response_id, name, regexp_replace(name, '_previous_day[0-9]+$', '') AS variable
FROM (SELECT response_id, unnest(json_keys(body, '$.hourly')) AS name FROM weather_responses
      WHERE json_valid(body) AND json_type(body, '$.hourly') = 'OBJECT')
WHERE name <> 'time'
"""


def run_outturn_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.outturn_backfill(
        backfill_ranges(spark, data_dir), pv_responses(spark, data_dir), on_error="quarantine").rows


def run_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.weather_backfill(weather_responses(spark, data_dir)).rows


def run_vintage_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.vintage_capture(pv_responses(spark, data_dir))


def run_live_forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.live_forecast_latest(weather_responses(spark, data_dir))


def run_incremental_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.incremental_requests(backfill_ranges(spark, data_dir), pv_responses(spark, data_dir))


def run_boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.boundary_rows(pv_responses(spark, data_dir))


def run_region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.region_list(pv_responses(spark, data_dir))


def run_raw_response_store(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = store.checked_responses(pv_responses(spark, data_dir), weather_responses(spark, data_dir))
    return store.raw_response_store(checked)


def run_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = store.checked_responses(pv_responses(spark, data_dir), weather_responses(spark, data_dir))
    return store.fetch_failures(checked)


def run_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.retry_summary(pv_responses(spark, data_dir), weather_responses(spark, data_dir))


RETRY_SUMMARY_SQL = """
SELECT feed, status, COUNT(*) AS responses, AVG(attempts) AS mean_attempts,
       COUNT(*) FILTER (WHERE attempts > 1) AS retried, COUNT(error) AS with_error
FROM (SELECT namespace AS feed, status, attempts, error FROM pv_responses
      UNION ALL SELECT 'weather:' || source, status, attempts, error FROM weather_responses)
GROUP BY ALL
"""


def run_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.request_keys(pv_responses(spark, data_dir), weather_responses(spark, data_dir))


REQUEST_KEYS_SQL = """
WITH r AS (SELECT response_id, url, params, request_key FROM pv_responses
           UNION ALL SELECT response_id, url, params, request_key FROM weather_responses),
k AS (
  SELECT response_id, request_key,
         '{"params": {' || COALESCE(array_to_string(list_transform(list_sort(json_keys(params)),
             lambda x: '"' || x || '": ' || CAST(json_extract(params, '$."' || x || '"') AS VARCHAR)), ', '), '')
         || '}, "url": "' || url || '"}' AS key_text
  FROM r)
SELECT response_id, substr(sha256(key_text), 1, 16) AS computed_key,
       COALESCE(substr(sha256(key_text), 1, 16) = request_key, false) AS matches
FROM k
"""


def run_backfill_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.backfill_checks(backfill_ranges(spark, data_dir)).select("order_id", "error")


BACKFILL_CHECKS_SQL = """
SELECT order_id,
       CASE WHEN entity_type IS NULL OR lower(trim(entity_type)) NOT IN ('pes', 'gsp') THEN 'unknown entity type'
            WHEN start_date > end_date THEN 'start after end'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'missing date' END AS error
FROM backfill_ranges
"""


def run_date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.date_chunks(backfill_ranges(spark, data_dir)).select(
        "order_id", "chunk_index", "chunk_start", "chunk_end")


DATE_CHUNKS_SQL = """
SELECT order_id, CAST(i AS INTEGER) AS chunk_index, start_date + CAST(365 * i AS INTEGER) AS chunk_start,
       least(start_date + CAST(365 * i + 364 AS INTEGER), end_date) AS chunk_end
FROM backfill_ranges, range(0, CAST(floor(date_diff('day', start_date, end_date) / 365) AS BIGINT) + 1) t(i)
WHERE start_date <= end_date
"""


def run_outturn_requests(
    spark: SparkSession, data_dir: str, base_url: str = DEFAULT_GENERATION_BASE_URL
) -> DataFrame:
    return requests.outturn_requests(backfill_ranges(spark, data_dir), base_url)


_VALID_CHUNKS_CTE = """
valid AS (
  SELECT order_id, lower(trim(entity_type)) AS entity, region_id, start_date, end_date, extra_fields
  FROM backfill_ranges
  WHERE lower(trim(entity_type)) IN ('pes', 'gsp') AND start_date <= end_date),
chunks AS (
  SELECT order_id, entity, region_id, extra_fields, CAST(i AS INTEGER) AS chunk_index,
         start_date + CAST(365 * i AS INTEGER) AS chunk_start,
         least(start_date + CAST(365 * i + 364 AS INTEGER), end_date) AS chunk_end
  FROM valid, range(0, CAST(floor(date_diff('day', start_date, end_date) / 365) AS BIGINT) + 1) t(i))
"""

OUTTURN_REQUESTS_SQL = f"""
WITH {_VALID_CHUNKS_CTE}
SELECT order_id, chunk_index,
       '{DEFAULT_GENERATION_BASE_URL}/' || entity || '/' || CAST(region_id AS VARCHAR) AS url,
       strftime(chunk_start, '%Y-%m-%d') || 'T00:00:00Z' AS start,
       strftime(chunk_end, '%Y-%m-%d') || 'T23:59:59Z' AS "end",
       CASE WHEN extra_fields IS NULL
            THEN 'capacity_mwp,installedcapacity_mwp,lcl_mw,ucl_mw,site_count,updated_gmt'
            WHEN len(extra_fields) = 0 THEN NULL
            ELSE array_to_string(extra_fields, ',') END AS extra_fields
FROM chunks
"""

INCREMENTAL_FETCH_SQL = f"""
WITH {_VALID_CHUNKS_CTE}
SELECT DISTINCT entity AS entity_type, region_id, chunk_start, chunk_end FROM chunks c
WHERE NOT EXISTS (SELECT 1 FROM pv_responses p
                  WHERE p.namespace = 'pv_live' AND p.status = 200 AND p.entity_type = c.entity
                    AND p.region_id = c.region_id AND p.start_date = c.chunk_start AND p.end_date = c.chunk_end)
"""

OUTTURN_BACKFILL_SQL = f"""
WITH {_VALID_CHUNKS_CTE}, {GENERATION_CHECKS_CTE},
winners AS (
  SELECT entity_type, region_id, start_date, end_date, arg_min(response_id, (fetched_at, response_id)) AS response_id
  FROM gen WHERE namespace = 'pv_live' AND problem IS NULL GROUP BY ALL),
served AS (
  SELECT DISTINCT w.response_id FROM chunks c JOIN winners w
    ON w.entity_type = c.entity AND w.region_id = c.region_id AND w.start_date = c.chunk_start
   AND w.end_date = c.chunk_end),
usable AS (SELECT * FROM gen WHERE response_id IN (SELECT response_id FROM served)),
{normalised_cte("usable")}
SELECT {_OUTTURN_COLUMNS} FROM normalised WHERE time IS NOT NULL
"""

VINTAGE_CAPTURE_SQL = f"""
WITH {GENERATION_CHECKS_CTE},
once AS (
  SELECT MIN(response_id) AS response_id FROM pv_responses WHERE namespace = 'pv_live_vintage'
  GROUP BY entity_type, region_id, captured_at_utc, body),
usable AS (SELECT * FROM gen WHERE problem IS NULL AND response_id IN (SELECT response_id FROM once)),
{normalised_cte("usable")}
SELECT {_OUTTURN_COLUMNS}, captured_at_utc FROM normalised WHERE time IS NOT NULL
"""


def run_weather_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.weather_request_checks(weather_orders(spark, data_dir)).select("order_id", "error")


WEATHER_REQUEST_CHECKS_SQL = """
SELECT order_id,
       CASE WHEN source IS NULL OR source NOT IN ('era5', 'historical_forecast', 'previous_runs', 'live_forecast')
              THEN 'unknown source'
            WHEN source = 'previous_runs' AND lead_days IS NULL THEN 'lead required'
            WHEN source = 'previous_runs' AND NOT lead_days BETWEEN 1 AND 7 THEN 'lead out of range'
            WHEN source <> 'previous_runs' AND lead_days IS NOT NULL THEN 'lead not allowed'
            WHEN source <> 'live_forecast' AND (start_date IS NULL OR end_date IS NULL) THEN 'dates required'
            WHEN source <> 'live_forecast' AND start_date > end_date THEN 'start after end' END AS error
FROM weather_orders
"""


def run_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.weather_requests(weather_orders(spark, data_dir))


WEATHER_REQUESTS_SQL = """
WITH valid AS (
  SELECT * FROM weather_orders
  WHERE source IN ('era5', 'historical_forecast', 'previous_runs', 'live_forecast')
    AND CASE WHEN source = 'previous_runs' THEN lead_days BETWEEN 1 AND 7 ELSE lead_days IS NULL END
    AND (source = 'live_forecast' OR (start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date))),
v AS (SELECT *, COALESCE(variables, ['shortwave_radiation', 'direct_radiation', 'diffuse_radiation',
        'direct_normal_irradiance', 'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'cloud_cover',
        'cloud_cover_low', 'cloud_cover_mid', 'cloud_cover_high', 'wind_speed_10m', 'surface_pressure',
        'precipitation', 'is_day']) AS vars
      FROM valid)
SELECT order_id, source, latitude, longitude,
       array_to_string(CASE WHEN source = 'previous_runs'
                            THEN list_transform(vars, lambda x: x || '_previous_day' || CAST(lead_days AS VARCHAR))
                            ELSE vars END, ',') AS hourly,
       'UTC' AS timezone,
       CASE WHEN source = 'live_forecast' THEN COALESCE(forecast_days, 3) END AS forecast_days,
       CASE WHEN source <> 'live_forecast' THEN strftime(start_date, '%Y-%m-%d') END AS start_date,
       CASE WHEN source <> 'live_forecast' THEN strftime(end_date, '%Y-%m-%d') END AS end_date
FROM v
"""


def run_source_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.source_policy(weather_orders(spark, data_dir))


SOURCE_POLICY_SQL = """
SELECT order_id, source,
       CASE WHEN source IN ('era5', 'historical_forecast', 'previous_runs', 'live_forecast')
            THEN source <> 'era5' END AS operational,
       CASE WHEN source IN ('era5', 'historical_forecast', 'previous_runs', 'live_forecast')
            THEN source <> 'live_forecast' END AS cacheable,
       CASE WHEN source IN ('era5', 'historical_forecast', 'previous_runs', 'live_forecast')
            THEN source <> 'live_forecast' END AS needs_dates,
       CASE WHEN source IN ('era5', 'historical_forecast', 'previous_runs', 'live_forecast')
            THEN source = 'previous_runs' END AS needs_lead
FROM weather_orders
"""


DECODE_ROWS_SQL = f"""
WITH {GENERATION_CHECKS_CTE},
r AS (SELECT response_id, header, unnest(rows) AS row, generate_subscripts(rows, 1) - 1 AS row_index
      FROM gen WHERE problem IS NULL),
c AS (SELECT response_id, row_index, row, unnest(header) AS name, generate_subscripts(header, 1) - 1 AS col_index
      FROM r)
SELECT response_id, CAST(row_index AS INTEGER) AS row_index, CAST(col_index AS INTEGER) AS col_index, name,
       json_extract_string(row, '$[' || CAST(col_index AS VARCHAR) || ']') AS value
FROM c
"""

_CHECKED_CTE = f"""
{GENERATION_CHECKS_CTE}, {WEATHER_CHECKS_CTE},
checked AS (
  SELECT namespace, request_key, response_id, fetched_at, status, error, attempts,
         namespace <> 'pv_live_vintage' AS cacheable, problem FROM gen
  UNION ALL
  SELECT 'weather', request_key, response_id, fetched_at, status, error, attempts,
         source <> 'live_forecast', NULLIF(problem, 'duplicate variable') AS problem FROM wx)
"""

RAW_RESPONSE_STORE_SQL = f"""
WITH {_CHECKED_CTE}
SELECT namespace, request_key, arg_min(response_id, (fetched_at, response_id)) AS response_id,
       MIN(fetched_at) AS fetched_at
FROM checked WHERE problem IS NULL AND cacheable GROUP BY ALL
"""

FETCH_FAILURES_SQL = f"""
WITH {_CHECKED_CTE}
SELECT namespace, request_key, arg_max_null(status, (fetched_at, response_id)) AS last_status,
       arg_max_null(error, (fetched_at, response_id)) AS last_error,
       arg_max_null(attempts, (fetched_at, response_id)) AS attempts, COUNT(*) AS failed_rows
FROM checked GROUP BY ALL HAVING bool_and(problem IS NOT NULL)
"""

COERCION_REPORT_SQL = f"""
WITH {GENERATION_CHECKS_CTE},
u AS (SELECT response_id, header, rows FROM gen
      WHERE problem IS NULL AND namespace IN ('pv_live', 'pv_live_vintage') AND NOT suffix(url, '_list')),
n AS (SELECT response_id, header, rows,
             unnest(['generation_mw', 'capacity_mwp', 'installedcapacity_mwp', 'lcl_mw', 'ucl_mw', 'site_count',
                     'updated_gmt']) AS "column"
      FROM u),
held AS (SELECT *, list_position(header, "column") AS pos FROM n WHERE list_position(header, "column") IS NOT NULL),
cells AS (SELECT response_id, "column",
                 list_transform(rows, lambda r: json_extract_string(r, '$[' || CAST(pos - 1 AS VARCHAR) || ']'))
                   AS texts
          FROM held)
SELECT response_id, "column",
       CAST(len(list_filter(texts, lambda t: t IS NOT NULL AND CASE WHEN "column" = 'updated_gmt'
              THEN ({_instant_sql("t")}) IS NULL ELSE ({_measure_sql("t")}) IS NULL END)) AS BIGINT) AS junk,
       CAST(len(list_filter(texts, lambda t: t IS NULL)) AS BIGINT) AS nulls
FROM cells
"""

BOUNDARY_ROWS_SQL = f"""
WITH {GENERATION_CHECKS_CTE},
usable AS (
  SELECT * FROM gen
  WHERE problem IS NULL AND namespace = 'pv_live' AND start_date IS NOT NULL AND NOT suffix(url, '_list')),
{normalised_cte("usable")}
SELECT n.response_id, p.start_date, COUNT(*) AS early_rows, MIN(n.time) AS earliest_time
FROM normalised n JOIN pv_responses p USING (response_id)
WHERE n.time < CAST(p.start_date AS TIMESTAMPTZ)
GROUP BY ALL
"""


def weather_rows_cte(source: str) -> str:
    """CTEs ending in ``wrows``: one wide row per hour of the usable payloads in ``source``."""
    defaults = ", ".join(f"'{v}'" for v in HOURLY_VARIABLES)
    lists = ", ".join(
        f"CASE WHEN keys[{i + 1}] IS NOT NULL THEN json_extract_string(json_extract(hourly, '$.\"' || keys[{i + 1}] || '\"'), '$[*]') END"
        f" AS l_{v}" for i, v in enumerate(HOURLY_VARIABLES))
    values = ", ".join(f"TRY_CAST(l_{v}[j] AS DOUBLE) AS {v}" for v in HOURLY_VARIABLES)
    return f"""
wk AS (
  SELECT *, json_extract_string(hourly, '$.time[*]') AS times,
         list_transform([{defaults}], lambda v: list_filter(names,
           lambda k: regexp_replace(k, '_previous_day[0-9]+$', '') = v)[1]) AS keys
  FROM {source}),
wl AS (SELECT response_id, source, lead_days, region_id, fetched_at, body, times, {lists} FROM wk),
wj AS (SELECT *, unnest(times) AS t, generate_subscripts(times, 1) AS j FROM wl),
wrows AS (
  SELECT response_id, {_instant_sql("t")} AS time, {values}, source, COALESCE(lead_days, 0) AS lead_days,
         TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude, region_id, fetched_at
  FROM wj)
"""


_WEATHER_COLUMNS = "time, " + ", ".join(HOURLY_VARIABLES) + ", source, lead_days, latitude, longitude, region_id"

WEATHER_BACKFILL_SQL = f"""
WITH {WEATHER_CHECKS_CTE},
winners AS (SELECT arg_min(response_id, (fetched_at, response_id)) AS response_id FROM wx
            WHERE problem IS NULL AND source <> 'live_forecast' GROUP BY request_key),
chosen AS (SELECT * FROM wx WHERE response_id IN (SELECT response_id FROM winners)),
{weather_rows_cte("chosen")}
SELECT {_WEATHER_COLUMNS} FROM wrows
"""

LIVE_FORECAST_LATEST_SQL = f"""
WITH {WEATHER_CHECKS_CTE},
live AS (SELECT * FROM wx WHERE problem IS NULL AND source = 'live_forecast'),
{weather_rows_cte("live")}
SELECT region_id, time, MAX(fetched_at) AS fetched_at,
       arg_max_null(shortwave_radiation, (fetched_at, response_id)) AS shortwave_radiation,
       arg_max_null(temperature_2m, (fetched_at, response_id)) AS temperature_2m
FROM wrows WHERE time IS NOT NULL GROUP BY ALL
"""

HOURLY_ROWS_STATEMENT = f"""
WITH {WEATHER_CHECKS_CTE},
usable AS (SELECT * FROM wx WHERE problem IS NULL),
{weather_rows_cte("usable")}
SELECT response_id, {_WEATHER_COLUMNS} FROM wrows
"""

HOURLY_PROVENANCE_STATEMENT = f"""
WITH {WEATHER_CHECKS_CTE},
usable AS (SELECT * FROM wx WHERE problem IS NULL),
{weather_rows_cte("usable")}
SELECT response_id, time, source, lead_days, latitude, longitude, region_id FROM wrows
"""

DECODE_HOURLY_SQL = f"""
WITH {WEATHER_CHECKS_CTE},
v AS (SELECT response_id, name, json_extract_string(hourly, '$.time[*]') AS times,
             json_extract_string(json_extract(hourly, '$."' || name || '"'), '$[*]') AS vals
      FROM (SELECT response_id, hourly, unnest(names) AS name FROM wx WHERE problem IS NULL)
      WHERE name <> 'time'),
x AS (SELECT response_id, regexp_replace(name, '_previous_day[0-9]+$', '') AS variable,
             unnest(times) AS t, unnest(vals) AS value FROM v)
SELECT response_id, {_instant_sql("t")} AS time, variable, TRY_CAST(value AS DOUBLE) AS value FROM x
"""


# Region-list rows (DuckDB): the earliest successful response per list url.
REGION_LIST_ROWS_STATEMENT = f"""
WITH {GENERATION_CHECKS_CTE},
lists AS (SELECT * FROM gen WHERE status = 200 AND regexp_matches(url, '/(pes|gsp)_list$')),
firsts AS (SELECT arg_min(response_id, (fetched_at, response_id)) AS response_id FROM lists GROUP BY url),
chosen AS (SELECT *, regexp_extract(url, '/(pes|gsp)_list$', 1) AS list_type FROM lists
           WHERE problem IS NULL AND response_id IN (SELECT response_id FROM firsts)),
r AS (SELECT response_id, list_type, header, unnest(rows) AS row, generate_subscripts(rows, 1) - 1 AS row_index
      FROM chosen),
t AS (SELECT response_id, row_index, list_type,
             json_extract_string(row, '$[' || CAST(list_position(header, list_type || '_id') - 1 AS VARCHAR) || ']')
               AS t_id,
             json_extract_string(row, '$[' || CAST(list_position(header, list_type || '_name') - 1 AS VARCHAR) || ']')
               AS region_name,
             CASE WHEN list_type = 'gsp' THEN json_extract_string(
               row, '$[' || CAST(list_position(header, 'pes_id') - 1 AS VARCHAR) || ']') END AS t_parent
      FROM r)
SELECT list_type, TRY_CAST(TRY_CAST(t_id AS DOUBLE) AS INTEGER) AS region_id, region_name,
       TRY_CAST(TRY_CAST(t_parent AS DOUBLE) AS INTEGER) AS parent_pes_id, response_id, row_index
FROM t
"""

REGION_LIST_SQL = f"""
SELECT list_type, region_id, region_name, parent_pes_id FROM ({REGION_LIST_ROWS_STATEMENT})
"""
