"""Table schemas and the fixed vocabularies of the two feeds.

Every table is read with an explicit schema so a job never depends on what
one Parquet file happened to infer (a column that is null in one file and
numeric in another would otherwise change type between files).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Measures the generation feed may carry beside generation_mw, in the order
# the API documents them; a request without a list asks for all of them.
EXTRA_FIELDS: tuple[str, ...] = (
    "capacity_mwp",
    "installedcapacity_mwp",
    "lcl_mw",
    "ucl_mw",
    "site_count",
    "updated_gmt",
)

# Numeric generation measures; junk text in any of them becomes null.
MEASURES: tuple[str, ...] = (
    "generation_mw",
    "capacity_mwp",
    "installedcapacity_mwp",
    "lcl_mw",
    "ucl_mw",
    "site_count",
)

# Default hourly weather variables, in request order.
HOURLY_VARIABLES: tuple[str, ...] = (
    "shortwave_radiation",
    "direct_radiation",
    "diffuse_radiation",
    "direct_normal_irradiance",
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "wind_speed_10m",
    "surface_pressure",
    "precipitation",
    "is_day",
)

# Weather datasets: name, operational (seen before valid time), cacheable
# (a stored answer stays valid), needs dates, needs a lead.
WEATHER_SOURCES: tuple[tuple[str, bool, bool, bool, bool], ...] = (
    ("era5", False, True, True, False),
    ("historical_forecast", True, True, True, False),
    ("previous_runs", True, True, True, True),
    ("live_forecast", True, False, False, False),
)

ENTITY_TYPES: tuple[str, ...] = ("pes", "gsp")

MAX_RANGE_DAYS = 365
MAX_LEAD_DAYS = 7
PERIOD_MINUTES = 30
DEFAULT_FORECAST_DAYS = 3
LEAD_SUFFIX = "_previous_day"

# Raw-store namespaces.
PV_NAMESPACE = "pv_live"
VINTAGE_NAMESPACE = "pv_live_vintage"
WEATHER_NAMESPACE = "weather"

D = T.DoubleType()
TS = T.TimestampType()

OUTTURN_FIELDS = [
    T.StructField("entity_type", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("time", TS),
    T.StructField("period_end_utc", TS),
    *[T.StructField(m, D) for m in MEASURES],
    T.StructField("updated_gmt", TS),
]
OUTTURN_COLUMNS = [f.name for f in OUTTURN_FIELDS]
OUTTURN = T.StructType(OUTTURN_FIELDS)
OUTTURN_BRONZE = T.StructType(OUTTURN_FIELDS + [T.StructField("month", T.StringType())])
VINTAGE = T.StructType(OUTTURN_FIELDS + [T.StructField("captured_at_utc", TS)])
VINTAGE_COLUMNS = [f.name for f in VINTAGE.fields]

WEATHER_FIELDS = [
    T.StructField("time", TS),
    *[T.StructField(v, D) for v in HOURLY_VARIABLES],
    T.StructField("source", T.StringType()),
    T.StructField("lead_days", T.IntegerType()),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("region_id", T.IntegerType()),
]
WEATHER = T.StructType(WEATHER_FIELDS)
WEATHER_COLUMNS = [f.name for f in WEATHER_FIELDS]
WEATHER_BRONZE = T.StructType(WEATHER_FIELDS + [T.StructField("month", T.StringType())])

BACKFILL_RANGES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("extra_fields", T.ArrayType(T.StringType())),
])

WEATHER_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("source", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("lead_days", T.IntegerType()),
    T.StructField("forecast_days", T.IntegerType()),
    T.StructField("variables", T.ArrayType(T.StringType())),
])

PV_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("captured_at_utc", TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", TS),
    T.StructField("body", T.StringType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("lead_days", T.IntegerType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("forecast_days", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", TS),
    T.StructField("body", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "backfill_ranges": BACKFILL_RANGES,
    "weather_orders": WEATHER_ORDERS,
    "pv_responses": PV_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "outturn_bronze": OUTTURN_BRONZE,
    "vintage_bronze": VINTAGE,
    "weather_bronze": WEATHER_BRONZE,
    # The same feeds for licence areas, whose region ids overlap those of supply points.
    "pes_weather_orders": WEATHER_ORDERS,
    "pes_weather_responses": WEATHER_RESPONSES,
    "pes_weather_bronze": WEATHER_BRONZE,
}
