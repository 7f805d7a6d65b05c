"""Lake tables whose changes become visible all at once.

A run writes the months it touches into a folder of its own. Readers don't look
there until a manifest names it: a small table that says, for each month of each
series, which run holds it. A run that stops half-way leaves the old manifest in
force, so readers keep the old lake, and the run can simply be started again.

Old folders stay, so readers that began before a change finish with what they
started from, and earlier versions can be compared. Let one run write at a time:
of two that start from the same version, the later one would hide the other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarlake.functions.time import utc_month
from solarlake.plans.lake import (
    OUTTURN_LAKE_SCHEMA,
    OUTTURN_PARTITIONS,
    WEATHER_LAKE_SCHEMA,
    WEATHER_PARTITIONS,
    folder_names,
    fresh_path,
    path_exists,
)
from solarlake.schemas import OUTTURN_COLUMNS, WEATHER_COLUMNS


@dataclass(frozen=True)
class VersionedTable:
    """A partitioned Parquet table at ``path``, read through the latest manifest.

    ``partitions`` are the columns of ``schema`` that name a folder, ``month``
    among them; ``columns`` are those that a reader gets.
    """

    path: str
    schema: T.StructType
    partitions: tuple[str, ...]
    columns: tuple[str, ...]

    def _rows(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("run", T.StringType())])
        root = f"{self.path}/rows"
        return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/run={r}" for r in runs])

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/version={version}"

    def version(self, spark: SparkSession) -> int:
        """The number of the latest complete manifest; 0 if nothing was written yet.

        Spark marks a folder as complete when all of it is written.
        """
        numbers = [int(name.removeprefix("version=")) for name in folder_names(spark, f"{self.path}/manifests")]
        complete = (n for n in sorted(numbers, reverse=True) if path_exists(spark, f"{self._manifest_path(n)}/_SUCCESS"))
        return next(complete, 0)

    def manifest(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The partition columns of every month of the table and the run that wrote it."""
        version = self.version(spark) if version is None else version
        fields = [f for f in self.schema.fields if f.name in self.partitions]
        schema = T.StructType([*fields, T.StructField("run", T.StringType())])
        return spark.read.schema(schema).parquet(self._manifest_path(version)) if version else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The rows of the latest version, or of an earlier one."""
        return self.of(self.manifest(spark, version)).select(*self.columns)

    def of(self, months: DataFrame) -> DataFrame:
        """Rows of the months of a manifest, from the runs that it names.

        Run and month are never null, so they join by plain equality, by which
        Spark prunes the folders of other months.
        """
        spark = months.sparkSession
        runs = [r.run for r in months.select("run").distinct().collect()]
        if not runs:
            return spark.createDataFrame([], self.schema)
        return self._rows(spark, runs).alias("l").join(months.alias("r"), _same([*self.partitions, "run"]), "left_semi")

    def replace(self, rows: DataFrame) -> bool:
        """Let ``rows`` take the place of every partition that they touch.

        Rows without a time are left out. Returns False if there are none.
        """
        return self._commit(self._dated(rows), rows.sparkSession, self.version(rows.sparkSession))

    def merge(self, rows: DataFrame, key: list[str]) -> bool:
        """Like ``replace``, but keep the old rows of touched partitions whose key no new row has."""
        spark = rows.sparkSession
        version = self.version(spark)
        new = self._dated(rows)
        if version:
            # The new rows are read three times, so they are written down first.
            written = fresh_path(spark, "merge-new")
            new.write.parquet(written)
            new = spark.read.schema(new.schema).parquet(written)
            months = new.select(*self.partitions).distinct()
            touched = self.manifest(spark, version).alias("l").join(months.alias("r"), _same(self.partitions), "left_semi")
            old = self.of(touched).select(*new.columns)
            kept = old.alias("l").join(new.select(*key).distinct().alias("r"), _same(key), "left_anti")
            new = new.unionByName(kept)
        return self._commit(new, spark, version)

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.filter("time is not null").select(*self.columns).withColumn("month", utc_month("time")).select(
            *self.schema.fieldNames())

    def _commit(self, rows: DataFrame, spark: SparkSession, version: int) -> bool:
        run = uuid.uuid4().hex
        # Each month of a series is written by one task, so it is one file.
        rows.repartition(*self.partitions).write.partitionBy(*self.partitions).parquet(f"{self.path}/rows/run={run}")
        written = self._rows(spark, [run]).select(*self.partitions, "run").distinct()
        if written.isEmpty():
            return False
        others = self.manifest(spark, version).alias("l").join(written.alias("r"), _same(self.partitions), "left_anti")
        # Folders that a stopped run left unfinished keep their numbers.
        taken = [int(name.removeprefix("version=")) for name in folder_names(spark, f"{self.path}/manifests")]
        others.unionByName(written).coalesce(1).write.parquet(self._manifest_path(max(taken, default=0) + 1))
        return True


def _same(names: Iterable[str]) -> list[Column]:
    """Join conditions between ``l`` and ``r`` in which a null, such as a region without an id, equals null."""
    never_null = ("month", "run")
    pairs = [(n, F.col(f"l.{n}"), F.col(f"r.{n}")) for n in names]
    return [a == b if n in never_null else a.eqNullSafe(b) for n, a, b in pairs]


def outturn_table(path: str) -> VersionedTable:
    """Settled generation, by entity type, region and month."""
    return VersionedTable(path, OUTTURN_LAKE_SCHEMA, tuple(OUTTURN_PARTITIONS), tuple(OUTTURN_COLUMNS))


def weather_table(path: str) -> VersionedTable:
    """Hourly weather, by source, lead, region and month."""
    return VersionedTable(path, WEATHER_LAKE_SCHEMA, tuple(WEATHER_PARTITIONS), tuple(WEATHER_COLUMNS))

