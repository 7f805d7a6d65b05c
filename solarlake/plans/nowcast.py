"""Training rows for nowcasts: generation of the next hours from what a capture showed.

A nowcast starts from the values published at one instant. Its training rows are
therefore built per capture, from that capture's own values, so a revision that
was published later can't leak into a feature. Only the target is settled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.functions.time import MICROS_PER_HALF_HOUR, utc_hour
from solarlake.operators.settled import PERIOD, REGION, settled_values
from solarlake.plans.forecasts import all_weather
from solarlake.sources.tables import outturn_lake, vintage_table

#: Half-hours ahead of the latest published period.
STEPS = 8
_DAY = 48


def _later(time: Column, half_hours: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + half_hours.cast("long") * MICROS_PER_HALF_HOUR)


def published_values(vintage: DataFrame) -> DataFrame:
    """Per capture, the distinct ``time`` and ``mw`` it published, in one array ``published``.

    A capture covers a day, so the array stays short; copies of a capture add
    nothing to it.
    """
    rows = vintage.filter("generation_mw is not null and time is not null")
    return rows.groupBy(*REGION, "captured_at_utc").agg(
        F.collect_set(F.struct("time", F.col("generation_mw").alias("mw"))).alias("published"))


def nowcast_training_set(vintage: DataFrame, outturn: DataFrame, weather: DataFrame, steps: int = STEPS) -> DataFrame:
    """One row per capture and step ahead whose target has a settled value.

    ``last_mw`` is the latest value that the capture holds, ``day_before_mw`` its
    value a day before the target, ``radiation`` the forecast for the target's
    hour and ``target_mw`` the settled value. Where a capture has several values
    for a period, the greatest counts. ``weather`` carries an ``entity_type``.
    """
    last = F.array_max("published")
    captures = published_values(vintage).select(*REGION, "captured_at_utc", "published", last.alias("last"))
    ahead = captures.withColumn("steps_ahead", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    day_before = F.array_max(F.filter("published", lambda v: v["time"] == F.col("day_before")))
    rows = ahead.withColumn("day_before", _later(F.col("last.time"), F.col("steps_ahead") - _DAY)).select(
        *REGION, "captured_at_utc", "steps_ahead", _later(F.col("last.time"), F.col("steps_ahead")).alias("time"),
        F.col("last.mw").alias("last_mw"), day_before["mw"].alias("day_before_mw"))
    settled = settled_values(outturn).filter("settled_mw is not null")
    forecast = weather.filter((F.col("source") == "historical_forecast") & F.col("shortwave_radiation").isNotNull())
    hourly = forecast.groupBy(*REGION, utc_hour("time").alias("hour")).agg(F.avg("shortwave_radiation").alias("radiation"))
    targets = settled.withColumn("hour", utc_hour("time")).join(hourly, [*REGION, "hour"], "left").drop("hour")
    return rows.join(targets, PERIOD).select(
        *REGION, "captured_at_utc", "steps_ahead", F.col("time").alias("target_time"), "last_mw", "day_before_mw",
        "radiation", F.col("settled_mw").alias("target_mw"))


def run_nowcast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return nowcast_training_set(vintage_table(spark, data_dir), outturn_lake(spark, data_dir), all_weather(spark, data_dir))


NOWCAST_TRAINING_SET_SQL = """
WITH settled AS (
  SELECT entity_type, region_id, time,
         first(generation_mw ORDER BY updated_gmt DESC NULLS LAST, generation_mw DESC NULLS LAST) AS target_mw
  FROM outturn_bronze GROUP BY ALL),
published AS (
  SELECT entity_type, region_id, captured_at_utc, time, MAX(generation_mw) AS mw FROM vintage_bronze
  WHERE generation_mw IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT entity_type, region_id, captured_at_utc, MAX(time) AS time, arg_max(mw, time) AS last_mw
  FROM published GROUP BY ALL),
ahead AS (
  SELECT * EXCLUDE (time), time + steps_ahead * INTERVAL 30 MINUTE AS target_time
  FROM latest CROSS JOIN (SELECT CAST(range AS INTEGER) AS steps_ahead FROM range(1, 9))),
weather AS (
  SELECT 'gsp' AS entity_type, * FROM weather_bronze UNION ALL SELECT 'pes', * FROM pes_weather_bronze),
sun AS (
  SELECT entity_type, region_id, date_trunc('hour', time) AS hour, AVG(shortwave_radiation) AS radiation
  FROM weather WHERE source = 'historical_forecast' GROUP BY ALL)
SELECT a.entity_type, a.region_id, a.captured_at_utc, a.steps_ahead, a.target_time, a.last_mw, p.mw AS day_before_mw,
       w.radiation, s.target_mw
FROM ahead a
JOIN settled s ON s.entity_type = a.entity_type AND s.region_id = a.region_id AND s.time = a.target_time
LEFT JOIN published p ON p.entity_type = a.entity_type AND p.region_id = a.region_id
  AND p.captured_at_utc = a.captured_at_utc AND p.time = a.target_time - INTERVAL 24 HOUR
LEFT JOIN sun w ON w.entity_type = a.entity_type AND w.region_id = a.region_id
  AND w.hour = date_trunc('hour', a.target_time)
WHERE s.target_mw IS NOT NULL
"""
