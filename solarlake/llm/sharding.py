"""Shards of nearly equal bytes by sampled splitters.

Keys order documents by a hash of their text. A sample in which a document
counts by its size gives the quantiles at which the key space is cut into many
ranges; ranges that come out too full are cut again. Whole ranges are then
dealt to the shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from solarlake.llm.storage import staged, table

SHARDS = 16
#: Working columns, named so that they clash with none of the documents' own.
KEY, RANGE, BEFORE = "_sharding_key", "_sharding_range", "_sharding_before"
#: Ranges hold about so many bytes each; small inputs are cut into as many ranges at least.
RANGE_BYTES = 256 << 20
LEAST_RANGES = 2048
SAMPLES_PER_RANGE = 8
#: Low bits of a key, which separate documents of equal text.
_DOC_BITS = 20
_ROUNDS = 6
_LOW = (1 << _DOC_BITS) - 1


def size_of(text: str) -> Column:
    """UTF-8 bytes of a text column (null: none) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_key() -> Column:
    return F.xxhash64("text").bitwiseAND(~_LOW).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(_LOW))


def _splitters(rows: DataFrame, total: int, ranges: int, shard_bytes: float) -> np.ndarray:
    """Quantiles of the keys by size, from a sample of bounded expected number.

    They are moved to where a text begins, and a text that could fill a range has
    one to itself. Only copies of a text that exceed a whole shard are cut.
    """
    rate = SAMPLES_PER_RANGE * ranges / max(total, 1)
    chance = F.xxhash64(KEY, F.lit("sample")).bitwiseAND(2**40 - 1) / 2.0**40
    drawn = rows.where(chance < F.col("size") * rate).select(KEY, "size").toPandas().sort_values(KEY)
    if not len(drawn):
        return np.zeros(0, np.int64)
    begins = drawn[KEY].to_numpy(np.int64) & ~np.int64(_LOW)
    weight = np.maximum(drawn["size"].to_numpy() * rate, 1.0)
    sums = weight.cumsum()
    cuts = np.searchsorted(sums, sums[-1] * np.arange(1, ranges) / ranges, side="left")
    texts, at = np.unique(begins, return_inverse=True)
    held = np.bincount(at, weights=weight) / rate
    heavy = held > total / ranges
    pieces = np.where(held > shard_bytes, np.ceil(held * ranges / total), 0).astype(int)
    inner = [texts[i] + (np.arange(pieces[i]) << _DOC_BITS) // pieces[i] for i in np.flatnonzero(pieces)]
    return np.unique(np.concatenate([begins[cuts], texts[heavy], texts[heavy] + (_LOW + 1), *inner]))


def _range_of(splitters: np.ndarray, rows: DataFrame) -> Column:
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return F.pandas_udf(find, IntegerType())(KEY)


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to shards of nearly equal bytes.

    Adds ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within a
    shard) to the columns of ``docs``, replacing any of these names. Documents
    of equal text share a shard, unless they exceed a whole one. Rows that agree
    in both text and ``doc_id`` are never separated. An empty table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "shard", "slot")
    keyed = docs.withColumns({"size": size_of("text"), KEY: shard_key()})
    light = staged(keyed.select(KEY, "size"), "keys")
    total = light.agg(F.sum("size")).first()[0] or 0
    ranges = max(LEAST_RANGES, total // RANGE_BYTES)
    splitters, full = _splitters(light, total, ranges, total / shards), 2 * total / ranges
    for last in [*[False] * _ROUNDS, True]:
        within = light.withColumn(RANGE, _range_of(splitters, light))
        measures = [F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min(KEY).alias("low"), F.max(KEY).alias("high")]
        held = within.groupBy(F.col(RANGE).alias("range")).agg(*measures).toPandas()
        over = held[(held["bytes"] > full) & (held["low"] // (_LOW + 1) < held["high"] // (_LOW + 1))]
        if over.empty or last:
            break
        crowded = within.join(F.broadcast(spark.createDataFrame(over[["range"]].astype("int32"), f"{RANGE} int")), RANGE)
        crowd = int(over["bytes"].sum())
        finer = _splitters(crowded, crowd, 1 + 2 * crowd * ranges // total, total / shards)
        splitters = np.union1d(splitters, np.union1d(finer, over["high"].to_numpy(np.int64) & ~np.int64(_LOW)))
    loads, plan = [(0, 0, s) for s in range(shards)], []
    for row in held.sort_values(["bytes", "range"], ascending=False).itertuples():
        size, n, shard = heapq.heappop(loads)
        plan.append((int(row.range), shard, n))
        heapq.heappush(loads, (size + int(row.bytes), n + int(row.n), shard))
    dealt = F.broadcast(spark.createDataFrame(plan, f"{RANGE} int, shard int, {BEFORE} long"))
    placed = keyed.withColumn(RANGE, _range_of(splitters, keyed)).join(dealt, RANGE)
    within_range = F.row_number().over(Window.partitionBy(RANGE).orderBy(KEY, "doc_id"))
    return placed.withColumn("slot", F.col(BEFORE) + within_range - 1).drop(RANGE, BEFORE, KEY)


def run_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return sharded(docs.withColumn("text_crc32", crc)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
