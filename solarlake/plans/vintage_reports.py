"""Runnable reports over the vintage table (values as published at each capture).

SQL constants state exactly what a report returns (DuckDB dialect, tables
as views under their names); tests compare each report with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarlake.operators import vintage
from solarlake.sources.tables import outturn_lake, vintage_table

_SETTLED_CTE = """
settled AS (
  SELECT entity_type, region_id, time, generation_mw AS settled_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_type, region_id, time
                                 ORDER BY updated_gmt DESC NULLS LAST, generation_mw DESC NULLS LAST) AS rn
    FROM outturn_bronze WHERE time IS NOT NULL)
  WHERE rn = 1)
"""


def run_values_as_of(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Point-in-time values; without a cutoff, the latest published value of every period."""
    return vintage.values_as_of(vintage_table(spark, data_dir), cutoff)


VALUES_AS_OF_SQL = """
SELECT entity_type, region_id, time, generation_mw, captured_at_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_type, region_id, time
                               ORDER BY captured_at_utc DESC, generation_mw DESC NULLS LAST) AS rn
  FROM vintage_bronze WHERE time IS NOT NULL)
WHERE rn = 1
"""


def run_first_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.first_published(vintage_table(spark, data_dir), outturn_lake(spark, data_dir))


FIRST_PUBLISHED_SQL = f"""
WITH {_SETTLED_CTE},
firsts AS (
  SELECT entity_type, region_id, time, captured_at_utc AS first_captured_at, generation_mw AS first_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_type, region_id, time
                                 ORDER BY captured_at_utc, generation_mw DESC NULLS LAST) AS rn
    FROM vintage_bronze WHERE time IS NOT NULL)
  WHERE rn = 1)
SELECT f.*, s.settled_mw FROM firsts f LEFT JOIN settled s USING (entity_type, region_id, time)
"""


def run_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.revision_counts(vintage_table(spark, data_dir))


REVISION_COUNTS_SQL = """
SELECT entity_type, region_id, time, COUNT(DISTINCT captured_at_utc) AS captures,
       COUNT(DISTINCT generation_mw) AS distinct_values, MIN(generation_mw) AS min_mw, MAX(generation_mw) AS max_mw
FROM vintage_bronze WHERE time IS NOT NULL GROUP BY ALL
"""


def run_capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.capture_coverage(vintage_table(spark, data_dir))


CAPTURE_COVERAGE_SQL = """
SELECT entity_type, region_id, CAST(timezone('UTC', captured_at_utc) AS DATE) AS day,
       COUNT(DISTINCT captured_at_utc) AS captures, MIN(captured_at_utc) AS first_capture,
       MAX(captured_at_utc) AS last_capture, COUNT(*) AS rows
FROM vintage_bronze GROUP BY ALL
"""


def run_capture_gaps(spark: SparkSession, data_dir: str, threshold_hours: float = 6.0) -> DataFrame:
    return vintage.capture_gaps(vintage_table(spark, data_dir), threshold_hours)


CAPTURE_GAPS_SQL = """
WITH c AS (SELECT DISTINCT entity_type, region_id, captured_at_utc FROM vintage_bronze),
p AS (SELECT entity_type, region_id,
             lag(captured_at_utc) OVER (PARTITION BY entity_type, region_id ORDER BY captured_at_utc) AS gap_start,
             captured_at_utc AS gap_end FROM c)
SELECT entity_type, region_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 6
"""


def run_repeated_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.repeated_captures(vintage_table(spark, data_dir))


REPEATED_CAPTURES_SQL = """
WITH p AS (
  SELECT entity_type, region_id, captured_at_utc, time, COUNT(*) AS n,
         COUNT(DISTINCT (period_end_utc, generation_mw, capacity_mwp, installedcapacity_mwp, lcl_mw, ucl_mw,
                         site_count, updated_gmt)) = 1 AS same
  FROM vintage_bronze GROUP BY ALL)
SELECT entity_type, region_id, captured_at_utc, MAX(n) AS copies, bool_and(same) AS identical
FROM p WHERE n > 1 GROUP BY ALL
"""


def run_vintage_vs_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.vintage_vs_settled(vintage_table(spark, data_dir), outturn_lake(spark, data_dir))


VINTAGE_VS_SETTLED_SQL = f"""
WITH {_SETTLED_CTE},
pairs AS (
  SELECT v.entity_type, v.generation_mw - s.settled_mw AS err, s.settled_mw,
         CAST(floor((epoch_us(v.captured_at_utc) - epoch_us(v.period_end_utc)) / 3600000000.0) AS INTEGER)
           AS age_hours
  FROM (SELECT DISTINCT * FROM vintage_bronze) v
  JOIN settled s USING (entity_type, region_id, time)
  WHERE v.generation_mw IS NOT NULL AND s.settled_mw IS NOT NULL)
SELECT entity_type, age_hours, COUNT(*) AS n, AVG(err) AS mean_error, AVG(abs(err)) AS mean_abs_error,
       AVG(CASE WHEN settled_mw > 0 THEN abs(err) / settled_mw END) AS mean_rel_abs_error
FROM pairs GROUP BY ALL
"""


def run_approx_distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.approx_distinct_periods(vintage_table(spark, data_dir))


def run_capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.capture_latency(vintage_table(spark, data_dir))


CAPTURE_LATENCY_SQL = """
WITH f AS (
  SELECT entity_type, region_id, time, MIN(captured_at_utc) AS first_captured_at,
         MIN(period_end_utc) AS period_end_utc
  FROM vintage_bronze WHERE time IS NOT NULL GROUP BY ALL),
l AS (SELECT entity_type, region_id, CAST(hour(timezone('UTC', time)) AS INTEGER) AS hour_of_day,
             (epoch_us(first_captured_at) - epoch_us(period_end_utc)) / 3600000000.0 AS latency FROM f)
SELECT entity_type, region_id, hour_of_day, COUNT(*) AS periods, AVG(latency) AS mean_latency_hours,
       MAX(latency) AS max_latency_hours
FROM l GROUP BY ALL
"""
