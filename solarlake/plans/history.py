"""Full-history backfill: which days of which regions are still to be requested.

Stored responses may have been fetched in any chunks. Their day ranges are
merged per region and what lies between them is cut into new requests, so a plan
never asks for a stored day again, and is empty once all history is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarlake.operators.decode import with_generation_payload
from solarlake.operators.requests import date_chunks
from solarlake.plans import ingest
from solarlake.plans.backfill_jobs import BackfillRun, backfill_outturn, fetch_region_lists
from solarlake.plans.ingest_jobs import DEFAULT_GENERATION_BASE_URL
from solarlake.plans.lake import fresh_path
from solarlake.schemas import PV_NAMESPACE
from solarlake.sources.http import RetryPolicy, Transport
from solarlake.sources.tables import pv_responses

REGION = ["entity_type", "region_id"]
FIRST_DAY = "2010-01-01"
LAST_DAY = "2025-12-31"


def stored_days(pv: DataFrame) -> DataFrame:
    """Day ranges that usable stored backfill responses answer, even with no rows.

    Returns ``entity_type, region_id, start_date, end_date``, one row per first day.
    """
    backfills = pv.filter((F.col("namespace") == PV_NAMESPACE) & F.col("start_date").isNotNull() & ~F.col("url").endswith("_list"))
    # The check sits in the aggregate, not in a filter, so that bodies are parsed once.
    last = F.max(F.when(F.col("payload.problem").isNull(), F.col("end_date"))).alias("end_date")
    return with_generation_payload(backfills).groupBy(*REGION, "start_date").agg(last).filter("end_date is not null")


def history_gap_plan(
    regions: DataFrame, stored: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """Chunks of at most 365 days that fill the days of each region that ``stored`` lacks.

    ``regions`` holds ``entity_type, region_id`` (repeats and null ids don't
    count), ``stored`` the columns of ``stored_days``; its ranges may overlap, and
    reversed ones hold no day.
    Each longest run of missing days from ``first_day`` to ``last_day`` is cut from
    its first day. Returns ``entity_type, region_id, chunk_start, chunk_end``.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    listed = regions.filter("region_id is not null").select(*REGION).distinct()
    in_span = (F.col("end_date") >= first) & (F.col("start_date") <= last) & (F.col("start_date") <= F.col("end_date"))
    held = stored.filter(in_span).join(listed, REGION, "left_semi")
    # An empty range behind the last day closes the last run.
    ends = listed.select(*REGION, F.date_add(last, 1).alias("start_date"), last.alias("end_date"))
    earlier = Window.partitionBy(*REGION).orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end_date").over(earlier), F.date_sub(first, 1))
    gaps = held.select(*ends.columns).unionByName(ends).select(
        *REGION, F.greatest(F.date_add(covered, 1), first).alias("gap_start"), F.date_sub("start_date", 1).alias("gap_end"))
    runs = gaps.select(*REGION, F.col("gap_start").alias("start_date"), F.col("gap_end").alias("end_date"))
    return date_chunks(runs).select(*REGION, "chunk_start", "chunk_end")


def listed_regions(pv: DataFrame) -> DataFrame:
    return ingest.region_list(pv).select(F.col("list_type").alias("entity_type"), "region_id")


def backfill_history(
    spark: SparkSession,
    store_path: str,
    lake_path: str,
    transport_factory: Callable[[], Transport],
    base_url: str = DEFAULT_GENERATION_BASE_URL,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    policy: RetryPolicy = RetryPolicy(),
    partitions: int | None = None,
    sleep: Callable[[float], None] | None = None,
) -> BackfillRun:
    """Fetch the missing history of every listed region and merge it into the outturn lake.

    The region lists are requested first if the store lacks them. A run that was
    stopped, or in which requests failed, is continued by the next one.
    """
    lists = fetch_region_lists(spark, store_path, transport_factory, base_url, policy, sleep)
    regions = lists.select(F.col("list_type").alias("entity_type"), "region_id")
    plan = history_gap_plan(regions, stored_days(spark.read.parquet(store_path)), first_day, last_day)
    ranges = plan.select(
        F.xxhash64(*REGION, "chunk_start").alias("order_id"), *REGION, F.col("chunk_start").alias("start_date"),
        F.col("chunk_end").alias("end_date"), F.lit(None).cast("array<string>").alias("extra_fields"))
    # The plan depends on the store, which the run appends to, so it is written down first.
    written = fresh_path(spark, "history-plan")
    ranges.write.parquet(written)
    return backfill_outturn(
        spark.read.schema(ranges.schema).parquet(written), store_path, lake_path, transport_factory, base_url, policy,
        partitions=partitions, sleep=sleep)


def run_history_gap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = pv_responses(spark, data_dir)
    return history_gap_plan(listed_regions(pv), stored_days(pv))
