"""Runnable reports over the weather lake and its alignment with generation.

SQL constants state exactly what a report returns (DuckDB dialect, tables
as views under their names); tests compare each report with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarlake.operators import weather
from solarlake.sources.tables import outturn_lake, weather_lake

_MONTH = "strftime(timezone('UTC', time), '%Y-%m')"


def run_weather_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_series_catalog(weather_lake(spark, data_dir))


WEATHER_SERIES_CATALOG_SQL = """
SELECT source, lead_days, region_id, MIN(time) AS first_time, MAX(time) AS last_time,
       COUNT(DISTINCT time) AS hours, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE shortwave_radiation IS NULL) AS null_radiation
FROM weather_bronze GROUP BY ALL
"""


def run_weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_daily_summary(weather_lake(spark, data_dir))


WEATHER_DAILY_SUMMARY_SQL = """
SELECT source, lead_days, region_id, CAST(timezone('UTC', time) AS DATE) AS day,
       SUM(shortwave_radiation) AS radiation_wh_m2, AVG(temperature_2m) AS mean_temperature,
       MAX(wind_speed_10m) AS max_wind, SUM(precipitation) AS precipitation_mm, COUNT(*) AS hours
FROM (SELECT DISTINCT * FROM weather_bronze) WHERE time IS NOT NULL GROUP BY ALL
"""


def run_leak_free_features(spark: SparkSession, data_dir: str, min_lead: int = 1) -> DataFrame:
    return weather.leak_free_features(weather_lake(spark, data_dir), min_lead)


LEAK_FREE_FEATURES_SQL = """
SELECT time, source, lead_days, region_id, shortwave_radiation, temperature_2m FROM weather_bronze
WHERE source IN ('historical_forecast', 'previous_runs', 'live_forecast') AND lead_days >= 1
"""


def run_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.forecast_skill(weather_lake(spark, data_dir))


FORECAST_SKILL_SQL = """
WITH h AS (
  SELECT source, lead_days, region_id, time, AVG(shortwave_radiation) AS shortwave_radiation,
         AVG(temperature_2m) AS temperature_2m, AVG(cloud_cover) AS cloud_cover,
         AVG(wind_speed_10m) AS wind_speed_10m
  FROM weather_bronze WHERE time IS NOT NULL GROUP BY ALL),
long AS (
  UNPIVOT h ON shortwave_radiation, temperature_2m, cloud_cover, wind_speed_10m
  INTO NAME variable VALUE value),
pairs AS (
  SELECT f.source, f.lead_days, f.variable, f.value - t.value AS d
  FROM long f JOIN long t ON t.source = 'era5' AND t.lead_days = 0 AND t.region_id = f.region_id
    AND t.time = f.time AND t.variable = f.variable
  WHERE f.source <> 'era5')
SELECT source, lead_days, variable, COUNT(*) AS n, AVG(d) AS bias, AVG(abs(d)) AS mae, sqrt(AVG(d * d)) AS rmse
FROM pairs GROUP BY ALL
"""


def run_forecast_skill_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.forecast_skill(weather_lake(spark, data_dir), by_hour=True)


FORECAST_SKILL_BY_HOUR_SQL = """
WITH h AS (
  SELECT source, lead_days, region_id, time, AVG(shortwave_radiation) AS shortwave_radiation,
         AVG(temperature_2m) AS temperature_2m, AVG(cloud_cover) AS cloud_cover,
         AVG(wind_speed_10m) AS wind_speed_10m
  FROM weather_bronze WHERE time IS NOT NULL GROUP BY ALL),
long AS (
  UNPIVOT h ON shortwave_radiation, temperature_2m, cloud_cover, wind_speed_10m
  INTO NAME variable VALUE value),
pairs AS (
  SELECT f.source, f.lead_days, CAST(hour(timezone('UTC', f.time)) AS INTEGER) AS hour_of_day, f.variable,
         f.value - t.value AS d
  FROM long f JOIN long t ON t.source = 'era5' AND t.lead_days = 0 AND t.region_id = f.region_id
    AND t.time = f.time AND t.variable = f.variable
  WHERE f.source <> 'era5')
SELECT source, lead_days, hour_of_day, variable, COUNT(*) AS n, AVG(d) AS bias, AVG(abs(d)) AS mae,
       sqrt(AVG(d * d)) AS rmse
FROM pairs GROUP BY ALL
"""


def run_weather_coverage_for_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_coverage_for_generation(outturn_lake(spark, data_dir), weather_lake(spark, data_dir))


WEATHER_COVERAGE_FOR_GENERATION_SQL = f"""
WITH m AS (SELECT DISTINCT region_id, {_MONTH} AS month FROM outturn_bronze
           WHERE entity_type = 'gsp' AND time IS NOT NULL),
w AS (SELECT region_id, {_MONTH} AS month,
             bool_or(source = 'era5' AND lead_days = 0) AS has_era5,
             bool_or(source = 'previous_runs' AND lead_days = 1) AS has_lead1
      FROM weather_bronze WHERE time IS NOT NULL GROUP BY ALL)
SELECT m.region_id, m.month, COALESCE(w.has_era5, false) AS has_era5, COALESCE(w.has_lead1, false) AS has_lead1
FROM m LEFT JOIN w USING (region_id, month)
WHERE NOT (COALESCE(w.has_era5, false) AND COALESCE(w.has_lead1, false))
"""


def run_generation_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.generation_weather_join(outturn_lake(spark, data_dir), weather_lake(spark, data_dir))


_JOIN_CTE = """
g AS (SELECT region_id, date_trunc('hour', time) AS hour, AVG(generation_mw) AS generation_mw
      FROM (SELECT DISTINCT * FROM outturn_bronze) WHERE entity_type = 'gsp' AND time IS NOT NULL GROUP BY ALL),
w AS (SELECT region_id, time AS hour, AVG(shortwave_radiation) AS shortwave_radiation,
             AVG(temperature_2m) AS temperature_2m, AVG(cloud_cover) AS cloud_cover
      FROM weather_bronze WHERE source = 'previous_runs' AND lead_days = 1 AND time IS NOT NULL GROUP BY ALL)
"""

GENERATION_WEATHER_JOIN_SQL = f"""
WITH {_JOIN_CTE}
SELECT g.region_id, g.hour, g.generation_mw, w.shortwave_radiation, w.temperature_2m, w.cloud_cover
FROM g JOIN w USING (region_id, hour)
"""


def run_day_ahead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.day_ahead_features(outturn_lake(spark, data_dir), weather_lake(spark, data_dir))


DAY_AHEAD_FEATURES_SQL = f"""
WITH {_JOIN_CTE}
SELECT g.region_id, g.hour, CAST(hour(timezone('UTC', g.hour)) AS INTEGER) AS hour_of_day,
       CAST(month(timezone('UTC', g.hour)) AS INTEGER) AS month,
       g.generation_mw, w.shortwave_radiation, w.temperature_2m, w.cloud_cover
FROM g JOIN w USING (region_id, hour) WHERE g.generation_mw IS NOT NULL
"""


def run_night_output_check(spark: SparkSession, data_dir: str, entity_type: str = "gsp") -> DataFrame:
    return weather.night_output_check(outturn_lake(spark, data_dir), weather_lake(spark, data_dir), entity_type)


NIGHT_OUTPUT_CHECK_SQL = """
SELECT DISTINCT o.region_id, o.time, o.generation_mw FROM outturn_bronze o
WHERE o.entity_type = 'gsp' AND o.time IS NOT NULL AND o.generation_mw > 0
  AND EXISTS (SELECT 1 FROM weather_bronze w WHERE w.source = 'era5' AND w.is_day = 0
              AND w.region_id = o.region_id AND date_trunc('hour', w.time) = date_trunc('hour', o.time))
"""
