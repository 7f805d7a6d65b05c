"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; on a
    cluster a missing setting is an error, because executors do not see each
    other's disks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="solarlake-")
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Later steps then neither repeat its work nor depend on shuffle files that
    a lost executor takes with it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def computed(
    df: DataFrame, value: str, keep: list[str], compute: Callable[[pa.Array], list[pa.Array]], fields: str
) -> DataFrame:
    """The columns ``keep`` of each row beside columns computed from ``value`` in Python.

    ``compute`` takes the values of an Arrow batch and returns one array for
    each of ``fields``, a DDL list of names and types. Rows are not moved.
    """
    kept = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(value).alias("value"))
    names = [part.split()[0] for part in fields.split(", ")]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), *compute(batch.column("value"))], ["row", *names])

    return kept.mapInArrow(over, f"row {kept.schema['row'].dataType.simpleString()}, {fields}")
