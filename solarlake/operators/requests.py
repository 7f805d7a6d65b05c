"""Request tables: validate orders, tile ranges and build API parameters.

A request table has one row per HTTP request to make. Regions, sources and
leads are columns, so one plan covers every order; nothing loops on the
driver. Checks add an ``error`` column (first failing rule, else null) and
:func:`enforce` either fails the run or splits off a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.schemas import (
    DEFAULT_FORECAST_DAYS,
    ENTITY_TYPES,
    EXTRA_FIELDS,
    HOURLY_VARIABLES,
    LEAD_SUFFIX,
    MAX_LEAD_DAYS,
    MAX_RANGE_DAYS,
    WEATHER_SOURCES,
)

KNOWN_SOURCES = [s[0] for s in WEATHER_SOURCES]


class InvalidRequests(ValueError):
    """Raised when a request table holds rows that fail validation."""


def enforce(checked: DataFrame, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Split checked rows into (valid, quarantine).

    ``on_error="fail"`` raises on the first bad row (one small job that
    stops at the first match); ``"quarantine"`` returns the bad rows.
    """
    bad = checked.filter(F.col("error").isNotNull())
    if on_error == "fail":
        first = bad.limit(1).collect()
        if first:
            raise InvalidRequests(f"invalid request: {first[0].asDict()}")
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return checked.filter(F.col("error").isNull()), bad


def clean_entity_type(c: Column) -> Column:
    return F.lower(F.trim(c))


def backfill_checks(ranges: DataFrame) -> DataFrame:
    """Validate generation backfill ranges; ``error`` names the first failing rule."""
    et = clean_entity_type(F.col("entity_type"))
    error = (
        F.when(et.isNull() | ~et.isin(*ENTITY_TYPES), F.lit("unknown entity type"))
        .when(F.col("start_date") > F.col("end_date"), F.lit("start after end"))
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing date"))
    )
    return ranges.withColumn("error", error)


def date_chunks(ranges: DataFrame, max_days: int = MAX_RANGE_DAYS) -> DataFrame:
    """Tile each inclusive range into contiguous chunks of at most ``max_days``, from its start.

    Adds ``chunk_index, chunk_start, chunk_end``; reversed or open ranges give no chunk.
    """
    valid = ranges.filter(F.col("start_date") <= F.col("end_date"))
    last = F.floor(F.datediff("end_date", "start_date") / max_days).cast("int")
    chunked = valid.withColumn("chunk_index", F.explode(F.sequence(F.lit(0), last)))
    start = F.date_add("start_date", F.col("chunk_index") * max_days)
    return chunked.withColumn("chunk_start", start).withColumn(
        "chunk_end", F.least(F.date_add("chunk_start", max_days - 1), F.col("end_date")))


def outturn_request_rows(ranges: DataFrame, base_url: str) -> DataFrame:
    """Generation requests with their context: order, chunk, entity type, region and days."""
    valid = backfill_checks(ranges).filter(F.col("error").isNull())
    chunks = date_chunks(valid)
    et = clean_entity_type(F.col("entity_type"))
    fields = F.coalesce(F.col("extra_fields"), F.array(*[F.lit(f) for f in EXTRA_FIELDS]))
    return chunks.select(
        "order_id",
        "chunk_index",
        F.concat_ws("/", F.lit(base_url.rstrip("/")), et, F.col("region_id").cast("string")).alias("url"),
        F.concat(F.date_format("chunk_start", "yyyy-MM-dd"), F.lit("T00:00:00Z")).alias("start"),
        F.concat(F.date_format("chunk_end", "yyyy-MM-dd"), F.lit("T23:59:59Z")).alias("end"),
        F.when(F.size(fields) > 0, F.array_join(fields, ",")).alias("extra_fields"),
        et.alias("entity_type"),
        "region_id",
        F.col("chunk_start").alias("start_date"),
        F.col("chunk_end").alias("end_date"),
    )


def outturn_requests(ranges: DataFrame, base_url: str) -> DataFrame:
    """One generation request per chunk of each valid range.

    ``url`` is ``<base>/<entity>/<region>``; ``start``/``end`` cover whole
    UTC days; ``extra_fields`` is comma-joined, all six when the list is
    null and omitted (null) when it is empty.
    """
    return outturn_request_rows(ranges, base_url).select(
        "order_id", "chunk_index", "url", "start", "end", "extra_fields")


def weather_request_checks(orders: DataFrame) -> DataFrame:
    """Validate weather orders by the dataset rules; ``error`` names the first failing rule."""
    src, lead = F.col("source"), F.col("lead_days")
    dated = src != "live_forecast"
    error = (
        F.when(src.isNull() | ~src.isin(*KNOWN_SOURCES), F.lit("unknown source"))
        .when((src == "previous_runs") & lead.isNull(), F.lit("lead required"))
        .when((src == "previous_runs") & ~lead.between(1, MAX_LEAD_DAYS), F.lit("lead out of range"))
        .when((src != "previous_runs") & lead.isNotNull(), F.lit("lead not allowed"))
        .when(dated & (F.col("start_date").isNull() | F.col("end_date").isNull()), F.lit("dates required"))
        .when(dated & (F.col("start_date") > F.col("end_date")), F.lit("start after end"))
    )
    return orders.withColumn("error", error)


def weather_request_rows(orders: DataFrame) -> DataFrame:
    """Query parameters for each valid weather order, with its region, lead and days.

    Previous-runs variables carry the ``_previous_day<lead>`` suffix; live
    forecasts ask for ``forecast_days`` (3 by default) instead of dates.
    """
    valid = weather_request_checks(orders).filter(F.col("error").isNull())
    variables = F.coalesce(F.col("variables"), F.array(*[F.lit(v) for v in HOURLY_VARIABLES]))
    suffixed = F.when(
        F.col("source") == "previous_runs",
        F.transform(variables, lambda v: F.concat(v, F.lit(LEAD_SUFFIX), F.col("lead_days").cast("string"))),
    ).otherwise(variables)
    live = F.col("source") == "live_forecast"
    return valid.select(
        "order_id", "source", "latitude", "longitude",
        F.array_join(suffixed, ",").alias("hourly"),
        F.lit("UTC").alias("timezone"),
        F.when(live, F.coalesce("forecast_days", F.lit(DEFAULT_FORECAST_DAYS))).cast("int").alias("forecast_days"),
        F.when(~live, F.date_format("start_date", "yyyy-MM-dd")).alias("start_date"),
        F.when(~live, F.date_format("end_date", "yyyy-MM-dd")).alias("end_date"),
        "region_id",
        "lead_days",
        F.when(~live, F.col("start_date")).alias("first_day"),
        F.when(~live, F.col("end_date")).alias("last_day"),
    )


def weather_requests(orders: DataFrame) -> DataFrame:
    """Query parameters for each valid weather order."""
    return weather_request_rows(orders).drop("region_id", "lead_days", "first_day", "last_day")


def source_table(spark: SparkSession) -> DataFrame:
    """The four weather datasets and their flags (a fixed four-row table)."""
    return spark.createDataFrame(
        list(WEATHER_SOURCES),
        "source string, operational boolean, cacheable boolean, needs_dates boolean, needs_lead boolean",
    )


def source_policy(orders: DataFrame) -> DataFrame:
    """Tag each order with its dataset's flags; unknown source names get null flags."""
    sources = source_table(orders.sparkSession)
    return orders.select("order_id", "source").join(F.broadcast(sources), on="source", how="left").select(
        "order_id", "source", "operational", "cacheable", "needs_dates", "needs_lead")
