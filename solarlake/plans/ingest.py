"""Ingestion plans: from request tables and landed responses to lake rows.

Each plan takes DataFrames and returns DataFrames; writing is left to
:mod:`solarlake.plans.lake`. Choosing which stored response serves a request
is done on light columns (keys, fetch time, id) with partial aggregation,
and the winning bodies are then decoded by a semi-join on ``response_id``:
large JSON bodies are parsed where they sit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlake.functions.time import date_start_utc, parse_utc_instant
from solarlake.operators.decode import (
    generation_rows,
    usable,
    weather_rows,
    with_generation_payload,
    with_weather_payload,
)
from solarlake.operators.requests import backfill_checks, clean_entity_type, date_chunks, enforce
from solarlake.schemas import OUTTURN_COLUMNS, PV_NAMESPACE, VINTAGE_COLUMNS, VINTAGE_NAMESPACE, WEATHER_COLUMNS

CHUNK_KEY = ["entity_type", "region_id", "chunk_start", "chunk_end"]
RESPONSE_CHUNK_KEY = ["entity_type", "region_id", "start_date", "end_date"]
#: A capture that landed twice has all of these in common.
CAPTURE_KEY = ["entity_type", "region_id", "captured_at_utc", "body_hash"]


def outturn_responses(pv: DataFrame) -> DataFrame:
    """Generation responses that carry series rows (not region lists)."""
    return pv.filter(
        F.col("namespace").isin(PV_NAMESPACE, VINTAGE_NAMESPACE) & ~F.col("url").endswith("_list"))


def normalise_outturn(pv: DataFrame) -> DataFrame:
    """Every usable generation response row on the outturn schema, keyed by response and row."""
    parsed = usable(with_generation_payload(outturn_responses(pv)))
    return generation_rows(parsed, carry=("captured_at_utc",))


def _earliest(df: DataFrame, keys: list[str], usable_only: bool = False, newest: bool = False) -> DataFrame:
    """Per key, the id of the earliest-fetched row (ties: lowest response_id), or of the newest.

    With ``usable_only`` only rows whose payload passed its checks compete;
    the condition sits inside the aggregate rather than in a filter, so the
    payload parse is evaluated once, in the projection feeding it.
    """
    candidate = F.struct("fetched_at", "response_id")
    if usable_only:
        candidate = F.when(F.col("payload.problem").isNull(), candidate)
    best = F.max(candidate) if newest else F.min(candidate)
    picked = df.groupBy(*keys).agg(best["response_id"].alias("response_id"))
    return picked.filter(F.col("response_id").isNotNull())


def backfill_chunks(ranges: DataFrame) -> DataFrame:
    """Distinct chunks that valid backfill ranges need."""
    valid = backfill_checks(ranges).filter(F.col("error").isNull()).withColumn(
        "entity_type", clean_entity_type(F.col("entity_type")))
    return date_chunks(valid).select(*CHUNK_KEY).distinct()


@dataclass
class OutturnBackfill:
    rows: DataFrame
    quarantine: DataFrame
    unserved_chunks: DataFrame


def outturn_backfill(
    ranges: DataFrame, pv: DataFrame, on_error: str = "fail", newest: bool = False, checked: bool = False
) -> OutturnBackfill:
    """Settled half-hourly rows for every requested region and range, from stored responses.

    Each distinct chunk is served once, by its earliest usable stored
    response, or with ``newest`` by its latest. Rows without a period are dropped; nothing else is
    deduplicated. Ranges that fail the checks fail the run, or with
    ``on_error="quarantine"`` go to ``quarantine`` while the valid ranges
    proceed; chunks no stored response serves go to ``unserved_chunks``.

    Only responses for the requested chunks are parsed to find the usable
    ones. A store that took in nothing but usable responses is ``checked``:
    there, only the bodies served are parsed.
    """
    _, quarantine = enforce(backfill_checks(ranges), on_error)
    chunks = backfill_chunks(ranges)
    asked = chunks.withColumnsRenamed({"chunk_start": "start_date", "chunk_end": "end_date"})
    stored = pv.filter(F.col("namespace") == PV_NAMESPACE).join(asked, RESPONSE_CHUNK_KEY, "left_semi")
    if not checked:
        stored = with_generation_payload(stored)
    winners = _earliest(stored, RESPONSE_CHUNK_KEY, usable_only=not checked, newest=newest)
    served = chunks.join(
        winners.withColumnsRenamed({"start_date": "chunk_start", "end_date": "chunk_end"}), on=CHUNK_KEY)
    unserved = chunks.join(served.select(*CHUNK_KEY), on=CHUNK_KEY, how="left_anti")
    bodies = pv.join(served.select("response_id"), on="response_id", how="left_semi")
    rows = generation_rows(with_generation_payload(bodies)).filter(F.col("time").isNotNull())
    return OutturnBackfill(rows.select(*OUTTURN_COLUMNS), quarantine, unserved)


def distinct_captures(pv: DataFrame) -> DataFrame:
    """One row for each capture and body that landed: ``CAPTURE_KEY`` and the lowest ``response_id``."""
    captures = pv.filter(F.col("namespace") == VINTAGE_NAMESPACE).withColumn("body_hash", F.sha2("body", 256))
    return captures.groupBy(*CAPTURE_KEY).agg(F.min("response_id").alias("response_id"))


def vintage_capture(pv: DataFrame) -> DataFrame:
    """Landed 24-hour captures as vintage rows stamped with their capture instant.

    A capture landed twice with an identical body counts once; a period
    recurs in every capture that covered it.
    """
    captures = pv.filter(F.col("namespace") == VINTAGE_NAMESPACE)
    kept = captures.join(distinct_captures(pv).select("response_id"), on="response_id", how="left_semi")
    rows = generation_rows(usable(with_generation_payload(kept)), carry=("captured_at_utc",)).filter(
        F.col("time").isNotNull())
    return rows.select(*VINTAGE_COLUMNS)


@dataclass
class WeatherBackfill:
    rows: DataFrame
    quarantine: DataFrame


def weather_backfill(weather: DataFrame) -> WeatherBackfill:
    """Every stored cacheable weather response as hourly rows in the shared schema.

    Per request, the earliest usable response serves it. Unusable payloads
    go to ``quarantine`` with their problem.
    """
    cacheable = weather.filter(F.col("source") != "live_forecast")
    checked = with_weather_payload(cacheable)
    quarantine = checked.select(
        "response_id", "request_key", "source", "region_id", "status", F.col("payload.problem").alias("problem")
    ).filter(F.col("problem").isNotNull())
    winners = _earliest(checked, ["request_key"], usable_only=True)
    chosen = cacheable.join(winners.select("response_id"), on="response_id", how="left_semi")
    rows = weather_rows(usable(with_weather_payload(chosen))).select(*WEATHER_COLUMNS)
    return WeatherBackfill(rows, quarantine)


def weather_for_requests(requests: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly rows for every region, source and lead that ``requests`` ask for.

    Per request key the earliest usable response serves all regions that share
    the request, whichever of them it was stored for.
    """
    asked = requests.select("request_key", "source", "lead_days", "region_id").distinct()
    stored = weather.join(asked.select("request_key"), "request_key", "left_semi")
    winners = _earliest(with_weather_payload(stored), ["request_key"], usable_only=True)
    chosen = stored.join(winners.select("response_id"), "response_id", "left_semi")
    served = chosen.drop("source", "lead_days", "region_id").join(asked, "request_key")
    return weather_rows(usable(with_weather_payload(served))).select(*WEATHER_COLUMNS)


def live_forecast_latest(
    weather: DataFrame, variables: tuple[str, ...] = ("shortwave_radiation", "temperature_2m")
) -> DataFrame:
    """Newest live forecast of the variables per region and hour (latest fetch, ties highest id)."""
    live = usable(with_weather_payload(weather.filter(F.col("source") == "live_forecast")))

    rows = weather_rows(live, variables, carry=("fetched_at",))
    newest = F.max(F.struct("fetched_at", "response_id", *variables)).alias("n")
    return rows.filter(F.col("time").isNotNull()).groupBy("region_id", "time").agg(newest).select(
        "region_id", "time", "n.fetched_at", *[f"n.{v}" for v in variables])


def incremental_requests(ranges: DataFrame, pv: DataFrame) -> DataFrame:
    """Chunks the backfill ranges need that the raw store has no successful response for."""
    stored = pv.filter((F.col("namespace") == PV_NAMESPACE) & (F.col("status") == 200)).select(
        "entity_type", "region_id",
        F.col("start_date").alias("chunk_start"), F.col("end_date").alias("chunk_end"))
    return backfill_chunks(ranges).join(stored, on=CHUNK_KEY, how="left_anti")


def boundary_rows(pv: DataFrame) -> DataFrame:
    """Backfill responses holding periods that start before their requested first day.

    Early rows are counted where the body was parsed, so little is shuffled.
    """
    parsed = usable(with_generation_payload(outturn_responses(pv).filter(
        (F.col("namespace") == PV_NAMESPACE) & F.col("start_date").isNotNull())))
    rows = parsed.select(
        "response_id", "start_date",
        F.array_position(F.col("payload.header"), F.lit("datetime_gmt")).alias("_pos"),
        F.posexplode_outer("payload.rows").alias("_i", "row"),
    ).filter(F.col("_i").isNotNull())
    end = parse_utc_instant(F.when(F.col("_pos") > 0, F.get(F.col("row"), (F.col("_pos") - 1).cast("int"))))
    starts = rows.select("response_id", "start_date", (end - F.expr("INTERVAL 30 MINUTES")).alias("time"))
    early = starts.filter(F.col("time") < date_start_utc("start_date"))
    return early.groupBy("response_id", "start_date").agg(
        F.count(F.lit(1)).alias("early_rows"), F.min("time").alias("earliest_time"))


def region_list_rows(pv: DataFrame, newest: bool = False) -> DataFrame:
    """Decoded PES and GSP region lists with their list position.

    Per list url the earliest successful response is used, or with ``newest`` the latest. Names are kept
    exactly as published; a region listed twice gives two rows. Columns:
    ``list_type, region_id, region_name, parent_pes_id, response_id, row_index``.
    """
    lists = pv.filter(F.col("url").rlike("/(pes|gsp)_list$") & (F.col("status") == 200))
    winners = _earliest(lists, ["url"], newest=newest)
    chosen = usable(with_generation_payload(lists.join(winners.select("response_id"), "response_id", "left_semi")))
    list_type = F.regexp_extract("url", "/(pes|gsp)_list$", 1)
    header = F.col("payload.header")

    def pos(name: Column) -> Column:
        return F.array_position(header, name)

    located = chosen.select(
        "response_id",
        list_type.alias("list_type"),
        pos(F.concat(list_type, F.lit("_id"))).alias("_p_id"),
        pos(F.concat(list_type, F.lit("_name"))).alias("_p_name"),
        F.when(list_type == "gsp", pos(F.lit("pes_id"))).otherwise(F.lit(0)).alias("_p_parent"),
        F.posexplode_outer("payload.rows").alias("row_index", "row"),
    ).filter(F.col("row_index").isNotNull())

    def cell(p: str) -> Column:
        return F.when(F.col(p) > 0, F.get(F.col("row"), (F.col(p) - 1).cast("int")))

    def as_int(c: Column) -> Column:
        return c.try_cast("double").try_cast("int")

    return located.select(
        "list_type",
        as_int(cell("_p_id")).alias("region_id"),
        cell("_p_name").alias("region_name"),
        as_int(cell("_p_parent")).alias("parent_pes_id"),
        "response_id",
        "row_index",
    )


def region_list(pv: DataFrame, newest: bool = False) -> DataFrame:
    """Decoded region lists: ``list_type, region_id, region_name, parent_pes_id``."""
    return region_list_rows(pv, newest).select("list_type", "region_id", "region_name", "parent_pes_id")


def gsp_parents(regions: DataFrame) -> DataFrame:
    """``gsp_id -> pes_id`` from :func:`region_list_rows`.

    A GSP listed twice counts once, with the parent of its first listing;
    a GSP whose first-listed parent is null has no parent.
    """
    gsp = regions.filter((F.col("list_type") == "gsp") & F.col("region_id").isNotNull())
    first = F.min_by("parent_pes_id", F.struct("response_id", "row_index"))
    return gsp.groupBy(F.col("region_id").alias("gsp_id")).agg(first.alias("pes_id")).filter(
        F.col("pes_id").isNotNull())
