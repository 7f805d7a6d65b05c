"""Reports over the append-only vintage table: what was published when.

A period recurs in every capture that covered it, so nothing here
deduplicates on ``time`` unless a report says so. Groupings keyed by period
(entity type, region, time) spread even a hot region across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarlake.functions.time import hours_between, parse_utc_instant, utc_date, utc_hour_of_day
from solarlake.operators.settled import PERIOD, REGION, all_equal, settled_values, with_time


def values_as_of(vintage: DataFrame, cutoff: str | None = None) -> DataFrame:
    """For each period, the value of the latest capture at or before ``cutoff``.

    ``cutoff`` is ISO-8601 text; without a zone it is read as UTC.
    Late-landed captures count by ``captured_at_utc``, never by arrival
    order. Within one capture, the greatest value wins (nulls lowest).
    """
    rows = with_time(vintage)
    if cutoff is not None:
        rows = rows.filter(F.col("captured_at_utc") <= parse_utc_instant(F.lit(cutoff)))
    latest = F.max(F.struct("captured_at_utc", "generation_mw")).alias("latest")
    return rows.groupBy(*PERIOD).agg(latest).select(
        *PERIOD, "latest.generation_mw", "latest.captured_at_utc")


def first_published(vintage: DataFrame, outturn: DataFrame) -> DataFrame:
    """First published value of every period beside its settled value."""
    first = F.max(F.struct(
        (-F.unix_micros("captured_at_utc")).alias("neg_us"), F.col("generation_mw"))).alias("first")
    firsts = with_time(vintage).groupBy(*PERIOD).agg(first).select(
        *PERIOD,
        F.timestamp_micros(-F.col("first.neg_us")).alias("first_captured_at"),
        F.col("first.generation_mw").alias("first_mw"),
    )
    return firsts.join(settled_values(outturn), on=PERIOD, how="left").select(
        *PERIOD, "first_captured_at", "first_mw", "settled_mw")


def revision_counts(vintage: DataFrame) -> DataFrame:
    """How many captures saw each period, and how far its value moved."""
    return with_time(vintage).groupBy(*PERIOD).agg(
        F.count_distinct("captured_at_utc").alias("captures"),
        F.count_distinct("generation_mw").alias("distinct_values"),
        F.min("generation_mw").alias("min_mw"),
        F.max("generation_mw").alias("max_mw"),
    )


def capture_coverage(vintage: DataFrame) -> DataFrame:
    """Captures per region and UTC day of capture."""
    return vintage.groupBy(*REGION, utc_date("captured_at_utc").alias("day")).agg(
        F.count_distinct("captured_at_utc").alias("captures"),
        F.min("captured_at_utc").alias("first_capture"),
        F.max("captured_at_utc").alias("last_capture"),
        F.count(F.lit(1)).alias("rows"),
    )


def capture_gaps(vintage: DataFrame, threshold_hours: float = 6.0) -> DataFrame:
    """Stretches longer than ``threshold_hours`` between consecutive captures of a region.

    Consecutive pairs are found inside (region, UTC day) buckets, and across
    days from a per-day first/last table, so no window holds a whole region.
    """
    captures = vintage.select(*REGION, "captured_at_utc").distinct().withColumn(
        "_day", utc_date("captured_at_utc"))
    inside = Window.partitionBy(*REGION, "_day").orderBy("captured_at_utc")
    within = captures.select(
        *REGION, F.lag("captured_at_utc").over(inside).alias("gap_start"),
        F.col("captured_at_utc").alias("gap_end"))
    days = captures.groupBy(*REGION, "_day").agg(
        F.min("captured_at_utc").alias("_first"), F.max("captured_at_utc").alias("_last"))
    across = Window.partitionBy(*REGION).orderBy("_day")
    between = days.select(
        *REGION, F.lag("_last").over(across).alias("gap_start"), F.col("_first").alias("gap_end"))
    pairs = within.unionByName(between).filter(F.col("gap_start").isNotNull())
    hours = hours_between("gap_end", "gap_start")
    return pairs.select(*REGION, "gap_start", "gap_end", hours.alias("gap_hours")).filter(
        F.col("gap_hours") > threshold_hours)


def repeated_captures(vintage: DataFrame) -> DataFrame:
    """Captures appended more than once: the largest repeat count and whether repeats agree."""
    columns = vintage.columns
    per_period = vintage.groupBy(*REGION, "captured_at_utc", "time").agg(
        F.count(F.lit(1)).alias("n"), all_equal(columns).alias("same"))
    return per_period.filter(F.col("n") > 1).groupBy(*REGION, "captured_at_utc").agg(
        F.max("n").alias("copies"), F.bool_and("same").alias("identical"))


def vintage_vs_settled(vintage: DataFrame, outturn: DataFrame) -> DataFrame:
    """Published minus settled value, summarised by entity type and capture age in hours."""
    published = vintage.dropDuplicates().filter(
        F.col("time").isNotNull() & F.col("generation_mw").isNotNull())
    settled = settled_values(outturn).filter(F.col("settled_mw").isNotNull())
    pairs = published.join(settled, on=PERIOD)
    err = F.col("generation_mw") - F.col("settled_mw")
    age = F.floor(hours_between("captured_at_utc", "period_end_utc")).cast("int")
    rel = F.when(F.col("settled_mw") > 0, F.abs(err) / F.col("settled_mw"))
    return pairs.groupBy("entity_type", age.alias("age_hours")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(rel).alias("mean_rel_abs_error"),
    )


def approx_distinct_periods(vintage: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct periods per region, with the exact row count."""
    return with_time(vintage).groupBy(*REGION).agg(
        F.approx_count_distinct("time", rsd).alias("periods"),
        F.count(F.lit(1)).alias("rows"),
    )


def capture_latency(vintage: DataFrame) -> DataFrame:
    """How soon after a period ends it is first published, per region and UTC hour of day.

    A period's latency is its first capture instant minus its end, in
    hours. ``hour_of_day`` is the UTC hour of the period start; solar
    periods around noon are revised most, so latency is reported by hour.
    """
    firsts = with_time(vintage).groupBy(*PERIOD).agg(
        F.min("captured_at_utc").alias("first_captured_at"), F.min("period_end_utc").alias("period_end_utc"))
    latency = hours_between("first_captured_at", "period_end_utc")
    return firsts.groupBy(*REGION, utc_hour_of_day("time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(latency).alias("mean_latency_hours"),
        F.max(latency).alias("max_latency_hours"),
    )
