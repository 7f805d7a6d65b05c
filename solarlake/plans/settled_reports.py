"""Runnable reports over the settled outturn lake.

Each ``run_*`` function takes a session and the folder holding the tables
and returns the report as a DataFrame. Where a report has an exact SQL
statement of what it returns, the statement sits beside it as a constant
(DuckDB dialect, tables as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarlake.operators import settled
from solarlake.plans import ingest_jobs
from solarlake.plans.ingest import gsp_parents, region_list_rows
from solarlake.sources.tables import outturn_lake, pv_responses

# UTC month text of a timestamptz column in DuckDB.
_MONTH = "strftime(timezone('UTC', time), '%Y-%m')"
_DAY = "CAST(timezone('UTC', time) AS DATE)"


def run_month_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.month_groups(outturn_lake(spark, data_dir))


MONTH_GROUPS_SQL = f"""
SELECT entity_type, region_id, CASE WHEN time IS NOT NULL THEN {_MONTH} END AS month, COUNT(*) AS rows
FROM outturn_bronze GROUP BY ALL
"""


def run_duplicate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.duplicate_periods(outturn_lake(spark, data_dir))


DUPLICATE_PERIODS_SQL = """
SELECT entity_type, region_id, time, COUNT(*) AS copies,
       COUNT(DISTINCT (period_end_utc, generation_mw, capacity_mwp, installedcapacity_mwp, lcl_mw, ucl_mw,
                       site_count, updated_gmt, month)) = 1 AS identical
FROM outturn_bronze WHERE time IS NOT NULL
GROUP BY ALL HAVING COUNT(*) > 1
"""


def run_outturn_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.outturn_dedup(outturn_lake(spark, data_dir))


OUTTURN_DEDUP_SQL = """
SELECT entity_type, region_id, time, period_end_utc, generation_mw, capacity_mwp, installedcapacity_mwp,
       lcl_mw, ucl_mw, site_count, updated_gmt
FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_type, region_id, time ORDER BY
      updated_gmt DESC NULLS LAST, generation_mw DESC NULLS LAST, period_end_utc DESC NULLS LAST,
      capacity_mwp DESC NULLS LAST, installedcapacity_mwp DESC NULLS LAST, lcl_mw DESC NULLS LAST,
      ucl_mw DESC NULLS LAST, site_count DESC NULLS LAST) AS rn
  FROM outturn_bronze WHERE time IS NOT NULL)
WHERE rn = 1
"""


def run_missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.missing_periods(outturn_lake(spark, data_dir))


MISSING_PERIODS_SQL = f"""
WITH months AS (
  SELECT DISTINCT entity_type, region_id, {_MONTH} AS month FROM outturn_bronze WHERE time IS NOT NULL),
expected AS (
  SELECT entity_type, region_id,
         unnest(generate_series(CAST(month || '-01 00:00:00+00' AS TIMESTAMPTZ),
                                CAST(month || '-01 00:00:00+00' AS TIMESTAMPTZ) + INTERVAL 1 MONTH
                                  - INTERVAL 30 MINUTE,
                                INTERVAL 30 MINUTE)) AS time
  FROM months)
SELECT e.entity_type, e.region_id, e.time FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM outturn_bronze o
                  WHERE o.entity_type = e.entity_type AND o.region_id = e.region_id AND o.time = e.time)
"""


def run_data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.data_completeness(outturn_lake(spark, data_dir))


DATA_COMPLETENESS_SQL = f"""
SELECT entity_type, region_id, month, periods, expected, null_generation,
       periods / expected AS ratio
FROM (
  SELECT entity_type, region_id, {_MONTH} AS month, COUNT(DISTINCT time) AS periods,
         CAST(48 * date_diff('day', CAST({_MONTH} || '-01' AS DATE),
                             CAST({_MONTH} || '-01' AS DATE) + INTERVAL 1 MONTH) AS BIGINT) AS expected,
         COUNT(*) FILTER (WHERE generation_mw IS NULL) AS null_generation
  FROM outturn_bronze WHERE time IS NOT NULL GROUP BY ALL)
"""


def run_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.time_order(outturn_lake(spark, data_dir))


def run_revision_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.revision_lag(outturn_lake(spark, data_dir))


REVISION_LAG_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM outturn_bronze WHERE time IS NOT NULL AND updated_gmt IS NOT NULL),
lags AS (SELECT entity_type, region_id, {_MONTH} AS month,
                (epoch_us(updated_gmt) - epoch_us(period_end_utc)) / 3600000000.0 AS lag FROM rows)
SELECT entity_type, region_id, month, COUNT(*) AS rows, AVG(lag) AS mean_lag_hours,
       MAX(lag) AS max_lag_hours, COUNT(*) FILTER (WHERE lag < 0) AS negative_lags
FROM lags GROUP BY ALL
"""


def run_confidence_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.confidence_band_check(outturn_lake(spark, data_dir))


CONFIDENCE_BAND_CHECK_SQL = """
SELECT entity_type, region_id, time, generation_mw, lcl_mw, ucl_mw,
       CASE WHEN lcl_mw > ucl_mw THEN 'inverted' WHEN generation_mw < lcl_mw THEN 'below' ELSE 'above' END AS side
FROM (SELECT DISTINCT * FROM outturn_bronze)
WHERE generation_mw IS NOT NULL AND lcl_mw IS NOT NULL AND ucl_mw IS NOT NULL
  AND (generation_mw < lcl_mw OR generation_mw > ucl_mw OR lcl_mw > ucl_mw)
"""


def run_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.capacity_changes(outturn_lake(spark, data_dir))


CAPACITY_CHANGES_SQL = """
WITH p AS (
  SELECT entity_type, region_id, time, MAX(installedcapacity_mwp) AS new_mwp FROM outturn_bronze
  WHERE time IS NOT NULL AND installedcapacity_mwp IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(new_mwp) OVER (PARTITION BY entity_type, region_id ORDER BY time) AS previous_mwp FROM p)
SELECT entity_type, region_id, time, previous_mwp, new_mwp FROM l
WHERE previous_mwp IS NOT NULL AND previous_mwp <> new_mwp
"""


def run_peak_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.peak_generation(outturn_lake(spark, data_dir))


PEAK_GENERATION_SQL = """
WITH p AS (
  SELECT entity_type, region_id, time, MAX(generation_mw) AS generation_mw FROM outturn_bronze
  WHERE time IS NOT NULL AND generation_mw IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_type, region_id
                                       ORDER BY generation_mw DESC, time) AS INTEGER) AS rank FROM p)
SELECT entity_type, region_id, rank, time, generation_mw FROM r WHERE rank <= 3
"""


def run_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.monthly_energy(outturn_lake(spark, data_dir))


MONTHLY_ENERGY_SQL = f"""
SELECT entity_type, region_id, {_MONTH} AS month, COUNT(*) AS n_periods,
       SUM(generation_mw) * 0.5 AS energy_mwh
FROM (SELECT DISTINCT * FROM outturn_bronze) WHERE time IS NOT NULL GROUP BY ALL
"""


def run_region_energy_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.region_energy_rankings(outturn_lake(spark, data_dir))


REGION_ENERGY_RANKINGS_SQL = f"""
WITH m AS (
  SELECT entity_type, region_id, {_MONTH} AS month, SUM(generation_mw) * 0.5 AS energy_mwh,
         AVG(installedcapacity_mwp) AS capacity_mwp
  FROM (SELECT DISTINCT * FROM outturn_bronze) WHERE time IS NOT NULL GROUP BY ALL)
SELECT entity_type, region_id, month, energy_mwh, capacity_mwp, energy_mwh / capacity_mwp AS yield_mwh_per_mwp,
       CAST(rank() OVER (PARTITION BY entity_type, month ORDER BY energy_mwh / capacity_mwp DESC) AS INTEGER) AS rank
FROM m WHERE energy_mwh IS NOT NULL AND capacity_mwp > 0
"""


def run_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.daily_energy(outturn_lake(spark, data_dir))


DAILY_ENERGY_SQL = f"""
SELECT entity_type, region_id, {_DAY} AS day, SUM(generation_mw) * 0.5 AS energy_mwh,
       MAX(generation_mw) AS peak_mw, COUNT(*) AS periods
FROM (SELECT DISTINCT * FROM outturn_bronze) WHERE time IS NOT NULL GROUP BY ALL
"""


def run_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.capacity_factor(outturn_lake(spark, data_dir))


CAPACITY_FACTOR_SQL = f"""
SELECT entity_type, region_id, {_MONTH} AS month, SUM(generation_mw) / SUM(capacity_mwp) AS capacity_factor,
       COUNT(*) AS rows
FROM (SELECT DISTINCT * FROM outturn_bronze)
WHERE time IS NOT NULL AND generation_mw IS NOT NULL AND capacity_mwp > 0 GROUP BY ALL
"""


def run_hourly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.hourly_generation(outturn_lake(spark, data_dir))


HOURLY_GENERATION_SQL = """
SELECT entity_type, region_id, date_trunc('hour', time) AS hour, AVG(generation_mw) AS generation_mw,
       COUNT(*) AS periods
FROM (SELECT DISTINCT * FROM outturn_bronze) WHERE time IS NOT NULL GROUP BY ALL
"""


def run_solar_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.solar_day_profile(outturn_lake(spark, data_dir))


SOLAR_DAY_PROFILE_SQL = f"""
SELECT entity_type, region_id, {_MONTH} AS month,
       CAST((hour(timezone('UTC', time)) * 60 + minute(timezone('UTC', time))) // 30 AS INTEGER) AS slot,
       AVG(generation_mw) AS mean_mw, COUNT(DISTINCT {_DAY}) AS days
FROM (SELECT DISTINCT * FROM outturn_bronze) WHERE time IS NOT NULL GROUP BY ALL
"""


def run_approx_generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.approx_generation_quantiles(outturn_lake(spark, data_dir))


def run_national_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled.national_reconciliation(outturn_lake(spark, data_dir))


_SETTLED_CTE = """
settled AS (
  SELECT entity_type, region_id, time, generation_mw AS settled_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_type, region_id, time
                                 ORDER BY updated_gmt DESC NULLS LAST, generation_mw DESC NULLS LAST) AS rn
    FROM outturn_bronze WHERE time IS NOT NULL)
  WHERE rn = 1)
"""


NATIONAL_RECONCILIATION_SQL = f"""
WITH {_SETTLED_CTE},
nat AS (SELECT time, settled_mw AS national_mw FROM settled
        WHERE entity_type = 'pes' AND region_id = 0 AND settled_mw IS NOT NULL),
areas AS (SELECT time, SUM(settled_mw) AS area_sum_mw, COUNT(*) AS area_count FROM settled
          WHERE entity_type = 'pes' AND region_id <> 0 AND settled_mw IS NOT NULL GROUP BY time)
SELECT n.time, n.national_mw, a.area_sum_mw, COALESCE(a.area_count, 0) AS area_count
FROM nat n LEFT JOIN areas a USING (time)
"""


def run_gsp_pes_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    parents = gsp_parents(region_list_rows(pv_responses(spark, data_dir)))
    return settled.gsp_pes_reconciliation(outturn_lake(spark, data_dir), parents)


GSP_PES_RECONCILIATION_SQL = f"""
WITH {_SETTLED_CTE},
rl AS ({ingest_jobs.REGION_LIST_ROWS_STATEMENT}),
parents AS (
  SELECT region_id AS gsp_id, arg_min_null(parent_pes_id, (response_id, row_index)) AS pes_id FROM rl
  WHERE list_type = 'gsp' AND region_id IS NOT NULL GROUP BY 1),
pes AS (SELECT region_id AS pes_id, time, settled_mw AS pes_mw FROM settled
        WHERE entity_type = 'pes' AND settled_mw IS NOT NULL),
sums AS (
  SELECT p.pes_id, s.time, SUM(s.settled_mw) AS gsp_sum_mw, COUNT(*) AS gsp_count
  FROM settled s JOIN parents p ON s.region_id = p.gsp_id
  WHERE s.entity_type = 'gsp' AND s.settled_mw IS NOT NULL AND p.pes_id IS NOT NULL GROUP BY ALL)
SELECT pes_id, time, pes_mw, gsp_sum_mw, gsp_count, pes_mw - gsp_sum_mw AS diff_mw
FROM pes JOIN sums USING (pes_id, time)
"""
