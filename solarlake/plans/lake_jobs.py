"""Jobs that bring stored responses into the lake, in one step that readers see at once.

Each job chooses the responses that count, decodes them and commits the months
they touch to a versioned table. A job that was stopped leaves the table as it
was; started again, it ends in the same table, and so does a second run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.operators.decode import generation_rows, payload_problems, usable, weather_rows, with_generation_payload, with_weather_payload
from solarlake.operators.requests import weather_request_checks, weather_request_rows
from solarlake.operators.settled import PERIOD, settled_values
from solarlake.plans.ingest import outturn_backfill
from solarlake.plans.versioned import VersionedTable
from solarlake.schemas import OUTTURN_COLUMNS, PV_NAMESPACE, WEATHER_COLUMNS

#: What a stored weather response must share with a request to answer it.
WEATHER_REQUEST = ["source", "lead_days", "region_id", "latitude", "longitude", "start_date", "end_date", "hourly"]


def newest_periods(pv: DataFrame) -> DataFrame:
    """One whole row per settled period, from the response that was fetched last.

    Of responses fetched at the same time the highest id counts, and within a
    response the last row of a period. A measure that is missing there stays
    null, even if an older copy has it.
    """
    backfills = pv.filter((F.col("namespace") == PV_NAMESPACE) & ~F.col("url").endswith("_list"))
    rows = generation_rows(usable(with_generation_payload(backfills)), carry=("fetched_at",)).filter("time is not null")
    values = [c for c in OUTTURN_COLUMNS if c not in PERIOD]
    newest = F.max(F.struct("fetched_at", "response_id", "row_index", *values)).alias("newest")
    return rows.groupBy(*PERIOD).agg(newest).select(*PERIOD, *[f"newest.{c}" for c in values])


def refresh_outturn(pv: DataFrame, table: VersionedTable) -> DataFrame:
    """Bring settled generation up to the newest stored copies.

    Periods that no response holds keep their rows. Returns the periods whose
    generation changed, as ``changed_periods`` does.
    """
    spark = pv.sparkSession
    before = table.version(spark)
    table.merge(newest_periods(pv), PERIOD)
    return changed_periods(spark, table, before)


def changed_periods(spark: SparkSession, table: VersionedTable, since: int) -> DataFrame:
    """Periods that ``table`` holds with another generation than in version ``since``.

    Returns ``entity_type, region_id, time, before_mw, after_mw``. Only months that
    were written since are compared.
    """
    now = table.version(spark)
    months = [*table.partitions, "run"]
    written = table.manifest(spark, now).join(table.manifest(spark, since), months, "left_anti")
    after = settled_values(table.of(written)).withColumnRenamed("settled_mw", "after_mw")
    before = settled_values(table.read(spark, since)).withColumnRenamed("settled_mw", "before_mw")
    both = before.join(after, PERIOD)
    return both.filter(~F.col("before_mw").eqNullSafe(F.col("after_mw"))).select(*PERIOD, "before_mw", "after_mw")


@dataclass
class OutturnLoad:
    """What a load left out: ranges and payloads with their problem, and chunks that nothing answers."""

    invalid_ranges: DataFrame
    unusable_responses: DataFrame
    unserved_chunks: DataFrame


def load_outturn(ranges: DataFrame, pv: DataFrame, table: VersionedTable) -> OutturnLoad:
    """Bring the generation that ``ranges`` ask for from stored responses into the table.

    Old rows stay unless a new row has their period. A period that several served
    chunks hold appears once for each.
    """
    served = outturn_backfill(ranges, pv, on_error="quarantine")
    table.merge(served.rows, PERIOD)
    unusable = payload_problems(with_generation_payload(pv.filter(F.col("namespace") == PV_NAMESPACE)))
    return OutturnLoad(served.quarantine, unusable, served.unserved_chunks)


@dataclass
class WeatherLoad:
    """What a load left out: orders and payloads with their problem, and requests to be fetched."""

    invalid_orders: DataFrame
    unusable_responses: DataFrame
    unanswered_requests: DataFrame


def weather_requests_made(orders: DataFrame) -> DataFrame:
    """The distinct requests that valid orders make, live forecasts aside."""
    requests = weather_request_rows(orders.filter("source <> 'live_forecast'")).drop("start_date", "end_date")
    return requests.withColumnsRenamed({"first_day": "start_date", "last_day": "end_date"}).select(*WEATHER_REQUEST).distinct()


def load_weather(orders: DataFrame, responses: DataFrame, table: VersionedTable) -> WeatherLoad:
    """Bring the weather that ``orders`` ask for from stored responses into the table.

    A response answers a request if all their parameters are equal, whatever
    either is called. The first usable answer counts. New rows take the place of
    every month of a series that they touch; live forecasts never enter.
    """
    asked = weather_requests_made(orders)
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in WEATHER_REQUEST]
    stored = responses.withColumn("hourly", F.get_json_object("params", "$.hourly"))
    # Only bodies that answer a request are parsed.
    answers = with_weather_payload(stored.alias("l").join(asked.alias("r"), same, "left_semi"))
    usable_answer = F.when(F.col("payload.problem").isNull(), F.struct("fetched_at", "response_id"))
    first = answers.groupBy(*WEATHER_REQUEST).agg(F.min(usable_answer).alias("first")).filter("first is not null")
    chosen = responses.join(first.select("first.response_id"), "response_id", "left_semi")
    table.replace(weather_rows(usable(with_weather_payload(chosen))).select(*WEATHER_COLUMNS))
    unanswered = asked.alias("l").join(first.alias("r"), same, "left_anti")
    invalid = weather_request_checks(orders).filter("error is not null")
    return WeatherLoad(invalid, payload_problems(answers), unanswered)
