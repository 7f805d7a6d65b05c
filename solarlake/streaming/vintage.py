"""Structured Streaming jobs for captures of published values.

``start_vintage_stream`` ingests landed capture responses as they arrive and
appends decoded rows to a vintage table. Each micro-batch writes files of its
own, which a retry after a stop writes anew, so a restart neither loses nor
repeats rows. There is no deduplication by period: a period legitimately
recurs in every capture that covered it, and captures may land however late.
Only a capture landed twice with an identical body is collapsed. What landed
before is looked up in the table itself, in the capture days of the batch, so
the stream keeps no state that would grow with the captures.

``stream_latest_published`` keeps, per period, the newest published value
in the state store and writes the updated periods of every micro-batch.
The state is a maximum over ``(captured_at_utc, generation_mw)``, so a
late capture can never replace a newer one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solarlake.functions.time import utc_date
from solarlake.operators.decode import generation_rows, usable, with_generation_payload
from solarlake.plans.ingest import CAPTURE_KEY, distinct_captures
from solarlake.plans.lake import path_exists
from solarlake.schemas import PV_RESPONSES, VINTAGE, VINTAGE_COLUMNS, VINTAGE_NAMESPACE

QUARANTINE_COLUMNS = ["response_id", "request_key", "entity_type", "region_id", "captured_at_utc", "problem"]


@dataclass
class VintageStreamPaths:
    """Where the stream lands: the vintage table, its quarantine, and checkpoints."""

    table: str
    quarantine: str
    checkpoint: str


def landed_responses(spark: SparkSession, landed: str) -> DataFrame:
    """A stream of landed generation responses: Parquet files appended to a folder, or one file."""
    return spark.readStream.schema(PV_RESPONSES).option("maxFilesPerTrigger", 1000).parquet(landed)


def _known_captures(spark: SparkSession, path: str, days: list[dt.date], batch_id: int) -> DataFrame:
    """Captures of ``days``, or without an instant, that batches other than ``batch_id`` wrote to ``path``."""
    schema = "capture string, capture_date date, batch long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select("capture")
    day = F.col("capture_date")
    written = spark.read.schema(schema).parquet(path)
    return written.filter((day.isin(days) | day.isNull()) & (F.col("batch") != batch_id)).select("capture").distinct()


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    dated = rows.withColumn("capture_date", utc_date("captured_at_utc")).withColumn("batch", F.lit(batch_id))
    # A retried batch replaces its own files and no others.
    (dated.hint("rebalance", "capture_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_date", "batch").parquet(path))


def start_vintage_stream(
    responses: DataFrame, paths: VintageStreamPaths, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the capture ingestion, unusable payloads to the quarantine; returns the running query.

    ``paths`` belong to one stream: another stream would count its batches
    from 0 again and replace what this one wrote.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Rows name the region that the body states, so they carry what identifies the response.
        identity = F.sha2(F.to_json(F.struct(*CAPTURE_KEY)), 256).alias("capture")
        day = utc_date("captured_at_utc").alias("day")
        captures = distinct_captures(batch).select("response_id", identity, day).persist()
        try:
            days = [r.day for r in captures.select("day").distinct().collect() if r.day]
            new = captures.select("response_id", "capture")
            for path in (paths.table, paths.quarantine):
                new = new.join(_known_captures(spark, path, days, batch_id), "capture", "left_anti")
            checked = with_generation_payload(batch.join(new, "response_id"))
            rows = generation_rows(usable(checked), carry=("captured_at_utc", "capture")).filter("time is not null")
            _write_batch(rows.select(*VINTAGE_COLUMNS, "capture"), paths.table, batch_id)
            problem = F.col("payload.problem").alias("problem")
            bad = checked.select(*QUARANTINE_COLUMNS[:-1], problem, "capture").filter("problem is not null")
            _write_batch(bad, paths.quarantine, batch_id)
        finally:
            captures.unpersist()

    captures = responses.filter(F.col("namespace") == VINTAGE_NAMESPACE)
    w = captures.writeStream.option("checkpointLocation", f"{paths.checkpoint}/captures").foreachBatch(ingest_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return [w.start()]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Block until every query has processed all input available at start."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def read_vintage_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The vintage table a stream wrote; empty if no capture has landed yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], VINTAGE).select(*VINTAGE_COLUMNS)
    return spark.read.schema(VINTAGE).parquet(path).select(*VINTAGE_COLUMNS)


def start_latest_published(
    vintage: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the newest published value of every period while captures stream in.

    Each micro-batch writes the periods it updated to ``<sink>/batch=<id>``;
    rewriting a batch folder on retry makes the sink idempotent.
    """
    latest = vintage.filter(F.col("time").isNotNull()).groupBy("entity_type", "region_id", "time").agg(
        F.max(F.struct("captured_at_utc", "generation_mw")).alias("latest"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("entity_type", "region_id", "time", "latest.generation_mw", "latest.captured_at_utc").write.mode(
            "overwrite").parquet(f"{sink}/batch={batch_id}")

    w = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_latest_published(spark: SparkSession, sink: str) -> DataFrame:
    """The current newest value per period from the update log a stream wrote."""
    updates = spark.read.schema(
        "entity_type string, region_id int, time timestamp, generation_mw double, "
        "captured_at_utc timestamp, batch long").parquet(sink)
    newest = F.max(F.struct("captured_at_utc", "generation_mw")).alias("n")
    return updates.groupBy("entity_type", "region_id", "time").agg(newest).select(
        "entity_type", "region_id", "time", "n.generation_mw", "n.captured_at_utc")
