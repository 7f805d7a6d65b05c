"""Readers for the lake and landed-response tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Reads always carry the schema from :mod:`solarlake.schemas`, so
column pruning and filter pushdown reach the Parquet scan and types never
drift between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarlake.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def outturn_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outturn_bronze")


def vintage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vintage_bronze")


def weather_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_bronze")


def pv_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pv_responses")


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backfill_ranges")


def weather_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_orders")
