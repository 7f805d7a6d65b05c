"""Reports over the settled half-hourly outturn lake.

Design notes for scale:

* Every grouping key that can be hot (the national series holds a large
  share of all rows) is aggregated with Spark's partial (map-side)
  aggregation, so a hot region only ships one partial row per task.
* Per-region orderings (sequence numbers, previous values, top-k) never put
  a whole region into one window partition. They work inside (region, UTC
  day) buckets, which are bounded by 48 periods a day, and stitch the
  buckets together through a small per-day table.
* All calendar arithmetic is zone-free (:mod:`solarlake.functions.time`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarlake.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HALF_HOUR,
    half_hour_slot,
    hours_between,
    month_start_date,
    utc_date,
    utc_hour,
    utc_month,
)
from solarlake.schemas import OUTTURN_COLUMNS

REGION = ["entity_type", "region_id"]
PERIOD = ["entity_type", "region_id", "time"]

# Latest date, standing in for "no time" so such rows sort after all others.
LAST_BUCKET = "9999-12-31"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once."""
    return df.dropDuplicates()


def with_time(df: DataFrame) -> DataFrame:
    return df.filter(F.col("time").isNotNull())


def all_equal(columns: list[str]) -> Column:
    """Aggregate: true when every row of the group is equal in ``columns`` (nulls equal)."""
    row = F.struct(*[F.col(c) for c in columns])
    return F.min(row) == F.max(row)


def settled_values(outturn: DataFrame) -> DataFrame:
    """The settled value of each period: the most recently revised copy.

    Greatest ``updated_gmt`` wins (nulls lowest), then greatest
    ``generation_mw``. Returns ``entity_type, region_id, time, settled_mw``.
    """
    pick = F.max(F.struct("updated_gmt", "generation_mw"))
    return (
        with_time(outturn)
        .groupBy(*PERIOD)
        .agg(pick["generation_mw"].alias("settled_mw"))
    )


def month_groups(outturn: DataFrame) -> DataFrame:
    """Rows per entity type, region and UTC month of period start; null time is its own month."""
    return outturn.groupBy(
        *REGION, F.when(F.col("time").isNotNull(), utc_month("time")).alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_periods(outturn: DataFrame) -> DataFrame:
    """Periods stored more than once, and whether all copies agree in every column."""
    columns = outturn.columns
    return (
        with_time(outturn)
        .groupBy(*PERIOD)
        .agg(F.count(F.lit(1)).alias("copies"), all_equal(columns).alias("identical"))
        .filter(F.col("copies") > 1)
    )


def outturn_dedup(outturn: DataFrame) -> DataFrame:
    """One row per period: greatest updated_gmt, then generation_mw, then each other column."""
    order = ["updated_gmt", "generation_mw"] + [
        c for c in OUTTURN_COLUMNS if c not in PERIOD and c not in ("updated_gmt", "generation_mw")
    ]
    best = F.max(F.struct(*order)).alias("best")
    picked = with_time(outturn).groupBy(*PERIOD).agg(best)
    return picked.select(*PERIOD, *[F.col(f"best.{c}").alias(c) for c in OUTTURN_COLUMNS if c not in PERIOD])


def _month_bounds(month: Column) -> tuple[Column, Column]:
    start = month_start_date(month)
    return start, F.add_months(start, 1)


def missing_periods(outturn: DataFrame) -> DataFrame:
    """Half-hour starts absent from each stored region-month.

    One aggregation per region-month collects the half-hour starts present
    (a set of at most 1,488 values, since only aligned half-hours can be
    missing ones) and subtracts it from the month's expected sequence, so
    the job needs one shuffle of pre-aggregated sets and no join. A hot
    region is spread over its months; unaligned times never enter the set.
    """
    micros = F.unix_micros("time")
    aligned = F.when(F.pmod(micros, F.lit(MICROS_PER_HALF_HOUR)) == 0, micros)
    present = with_time(outturn).groupBy(*REGION, utc_month("time").alias("month")).agg(
        F.collect_set(aligned).alias("_present"))
    start, end = _month_bounds(F.col("month"))
    start_us = F.unix_date(start).cast("long") * MICROS_PER_DAY
    end_us = F.unix_date(end).cast("long") * MICROS_PER_DAY - MICROS_PER_HALF_HOUR
    expected = F.sequence(start_us, end_us, F.lit(MICROS_PER_HALF_HOUR))
    missing = F.array_except(expected, F.col("_present"))
    return present.select(*REGION, F.explode(missing).alias("us")).select(
        *REGION, F.timestamp_micros("us").alias("time"))


def data_completeness(outturn: DataFrame) -> DataFrame:
    """Distinct periods present, expected half-hours and null generation per region-month."""
    grouped = with_time(outturn).groupBy(*REGION, utc_month("time").alias("month")).agg(
        F.count_distinct("time").alias("periods"),
        F.sum(F.col("generation_mw").isNull().cast("long")).alias("null_generation"),
    )
    start, end = _month_bounds(F.col("month"))
    expected = (F.datediff(end, start) * 48).cast("long")
    return grouped.select(
        *REGION, "month", "periods", expected.alias("expected"), "null_generation",
        (F.col("periods") / expected).alias("ratio"),
    )


def time_order(outturn: DataFrame) -> DataFrame:
    """Number each region's rows by period start, nulls last.

    Rows are numbered inside (region, UTC day) buckets; each bucket's offset
    is the running count of earlier buckets, computed on a per-day count
    table. No window ever holds a whole region.
    """
    bucketed = outturn.select(
        *REGION, "time", "generation_mw",
        F.coalesce(utc_date("time"), F.lit(LAST_BUCKET).cast("date")).alias("_bucket"),
    )
    counts = bucketed.groupBy(*REGION, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*REGION).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *REGION, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*REGION, "_bucket").orderBy(F.col("time").asc_nulls_last())
    numbered = bucketed.withColumn("_rn", F.row_number().over(inside))
    return numbered.join(offsets, on=[*REGION, "_bucket"]).select(
        *REGION, (F.col("_offset") + F.col("_rn")).cast("long").alias("seq"), "time", "generation_mw")


def revision_lag(outturn: DataFrame) -> DataFrame:
    """Hours from period end to last revision, per region-month."""
    rows = distinct_rows(outturn).filter(F.col("time").isNotNull() & F.col("updated_gmt").isNotNull())
    lag = hours_between("updated_gmt", "period_end_utc")
    return rows.groupBy(*REGION, utc_month("time").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(lag).alias("mean_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
        F.sum((lag < 0).cast("long")).alias("negative_lags"),
    )


def confidence_band_check(outturn: DataFrame) -> DataFrame:
    """Rows whose generation lies outside their own confidence band, or whose band is inverted."""
    g, lo, hi = F.col("generation_mw"), F.col("lcl_mw"), F.col("ucl_mw")
    rows = distinct_rows(outturn).filter(g.isNotNull() & lo.isNotNull() & hi.isNotNull())
    side = F.when(lo > hi, "inverted").when(g < lo, "below").when(g > hi, "above")
    return rows.select(*REGION, "time", "generation_mw", "lcl_mw", "ucl_mw", side.alias("side")).filter(
        F.col("side").isNotNull())


def _previous_in_series(values: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Add ``previous`` = the value of the preceding row of each series.

    Segmented scan: a lag inside (series, UTC day) buckets, and for each
    bucket's first row the last value of the series' preceding non-empty
    day, taken from a per-day table.
    """
    day = utc_date(order)
    v = values.withColumn("_day", day)
    inside = Window.partitionBy(*keys, "_day").orderBy(order)
    v = v.withColumn("_prev_in_day", F.lag(value).over(inside))
    days = v.groupBy(*keys, "_day").agg(F.max_by(value, order).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_day")
    days = days.select(*keys, "_day", F.lag("_last").over(across).alias("_prev_day_last"))
    first_in_day = F.row_number().over(inside) == 1
    v = v.withColumn("_first", first_in_day)
    joined = v.join(days, on=[*keys, "_day"])
    previous = F.when(F.col("_first"), F.col("_prev_day_last")).otherwise(F.col("_prev_in_day"))
    return joined.withColumn("previous", previous).drop("_day", "_prev_in_day", "_prev_day_last", "_first")


def capacity_changes(outturn: DataFrame) -> DataFrame:
    """Each change of installed capacity along a region's periods."""
    cap = outturn.filter(F.col("time").isNotNull() & F.col("installedcapacity_mwp").isNotNull())
    per_period = cap.groupBy(*PERIOD).agg(F.max("installedcapacity_mwp").alias("new_mwp"))
    with_prev = _previous_in_series(per_period, REGION, "time", "new_mwp")
    return with_prev.filter(
        F.col("previous").isNotNull() & (F.col("previous") != F.col("new_mwp"))
    ).select(*PERIOD, F.col("previous").alias("previous_mwp"), "new_mwp")


def peak_generation(outturn: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-generating periods per region, ties to the earlier time.

    Top-k per (region, day) first, then top-k over those candidates: at most
    ``k`` rows per region-day reach the region-wide ranking.
    """
    rows = outturn.filter(F.col("time").isNotNull() & F.col("generation_mw").isNotNull())
    per_period = rows.groupBy(*PERIOD).agg(F.max("generation_mw").alias("generation_mw"))
    order = [F.col("generation_mw").desc(), F.col("time").asc()]
    daily = Window.partitionBy(*REGION, utc_date("time")).orderBy(*order)
    candidates = per_period.withColumn("_r", F.row_number().over(daily)).filter(F.col("_r") <= k)
    overall = Window.partitionBy(*REGION).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(overall)).filter(F.col("rank") <= k).select(
        *REGION, "rank", "time", "generation_mw")


def monthly_energy(outturn: DataFrame) -> DataFrame:
    """Energy per region and UTC month in MWh (half-hour MW times 0.5)."""
    rows = with_time(distinct_rows(outturn))
    return rows.groupBy(*REGION, utc_month("time").alias("month")).agg(
        F.count(F.lit(1)).alias("n_periods"),
        (F.sum("generation_mw") * 0.5).alias("energy_mwh"),
    )


def region_energy_rankings(outturn: DataFrame) -> DataFrame:
    """Regions ranked by specific yield (MWh per MWp of installed capacity) within each month.

    Energy is as in :func:`monthly_energy`; capacity is the mean non-null
    installed capacity of the region-month. Rank 1 is the best performer
    among regions of the same entity type; ties share a rank. The ranking
    window holds one row per region, so it is bounded by the region count.
    """
    rows = with_time(distinct_rows(outturn))
    monthly = rows.groupBy(*REGION, utc_month("time").alias("month")).agg(
        (F.sum("generation_mw") * 0.5).alias("energy_mwh"),
        F.avg("installedcapacity_mwp").alias("capacity_mwp"),
    ).filter(F.col("energy_mwh").isNotNull() & (F.col("capacity_mwp") > 0))
    ranked = monthly.withColumn("yield_mwh_per_mwp", F.col("energy_mwh") / F.col("capacity_mwp"))
    order = Window.partitionBy("entity_type", "month").orderBy(F.col("yield_mwh_per_mwp").desc())
    return ranked.select(
        *REGION, "month", "energy_mwh", "capacity_mwp", "yield_mwh_per_mwp",
        F.rank().over(order).cast("int").alias("rank"))


def daily_energy(outturn: DataFrame) -> DataFrame:
    """Energy and peak half-hour per region and UTC day."""
    rows = with_time(distinct_rows(outturn))
    return rows.groupBy(*REGION, utc_date("time").alias("day")).agg(
        (F.sum("generation_mw") * 0.5).alias("energy_mwh"),
        F.max("generation_mw").alias("peak_mw"),
        F.count(F.lit(1)).alias("periods"),
    )


def capacity_factor(outturn: DataFrame) -> DataFrame:
    """Generation relative to reported capacity per region-month."""
    rows = with_time(distinct_rows(outturn)).filter(
        F.col("generation_mw").isNotNull() & (F.col("capacity_mwp") > 0))
    return rows.groupBy(*REGION, utc_month("time").alias("month")).agg(
        (F.sum("generation_mw") / F.sum("capacity_mwp")).alias("capacity_factor"),
        F.count(F.lit(1)).alias("rows"),
    )


def hourly_generation(outturn: DataFrame) -> DataFrame:
    """Half-hourly generation resampled to UTC hours (the weather clock)."""
    rows = with_time(distinct_rows(outturn))
    return rows.groupBy(*REGION, utc_hour("time").alias("hour")).agg(
        F.avg("generation_mw").alias("generation_mw"),
        F.count(F.lit(1)).alias("periods"),
    )


def solar_day_profile(outturn: DataFrame) -> DataFrame:
    """Mean output for each half-hour slot of the UTC day, per region-month."""
    rows = with_time(distinct_rows(outturn))
    return rows.groupBy(
        *REGION, utc_month("time").alias("month"), half_hour_slot("time").alias("slot")
    ).agg(
        F.avg("generation_mw").alias("mean_mw"),
        F.count_distinct(utc_date("time")).alias("days"),
    )


def approx_generation_quantiles(outturn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th daytime generation percentiles per region.

    ``percentile_approx`` merges bounded sketches, so a hot region costs no
    more memory than a cold one; rank error is at most ``1/accuracy`` of n.
    """
    rows = outturn.filter(F.col("time").isNotNull() & (F.col("generation_mw") > 0))
    q = F.percentile_approx("generation_mw", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy(*REGION).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *REGION, "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def national_reconciliation(outturn: DataFrame) -> DataFrame:
    """National series beside the sum of licence areas, per period."""
    settled = settled_values(outturn).filter(F.col("entity_type") == "pes")
    national = settled.filter((F.col("region_id") == 0) & F.col("settled_mw").isNotNull()).select(
        "time", F.col("settled_mw").alias("national_mw"))
    areas = settled.filter((F.col("region_id") != 0) & F.col("settled_mw").isNotNull()).groupBy("time").agg(
        F.sum("settled_mw").alias("area_sum_mw"), F.count(F.lit(1)).alias("area_count"))
    return national.join(areas, on="time", how="left").select(
        "time", "national_mw", "area_sum_mw", F.coalesce("area_count", F.lit(0)).alias("area_count"))


def gsp_pes_reconciliation(outturn: DataFrame, parents: DataFrame) -> DataFrame:
    """Each licence area's value beside the sum of its grid supply points, per period.

    ``parents`` maps ``gsp_id`` to ``pes_id`` (one row per GSP).
    """
    settled = settled_values(outturn).filter(F.col("settled_mw").isNotNull())
    pes = settled.filter(F.col("entity_type") == "pes").select(
        F.col("region_id").alias("pes_id"), "time", F.col("settled_mw").alias("pes_mw"))
    gsp = settled.filter(F.col("entity_type") == "gsp").join(
        parents, F.col("region_id") == F.col("gsp_id"))
    sums = gsp.groupBy("pes_id", "time").agg(
        F.sum("settled_mw").alias("gsp_sum_mw"), F.count(F.lit(1)).alias("gsp_count"))
    return pes.join(sums, on=["pes_id", "time"]).select(
        "pes_id", "time", "pes_mw", "gsp_sum_mw", "gsp_count",
        (F.col("pes_mw") - F.col("gsp_sum_mw")).alias("diff_mw"))
