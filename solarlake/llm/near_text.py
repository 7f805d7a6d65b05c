"""Near-duplicate documents by SetSketch registers over word shingles.

A document is the set of its distinct five-word shingles. Its sketch holds
truncated minima on an exponential scale, which two documents share more often
the more their sets overlap. Bands of equal registers propose pairs, the joint
likelihood of two sketches discards the hopeless ones, and the full sets
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from solarlake.llm.graph import components
from solarlake.llm.storage import staged, table
from solarlake.llm.words import SPACED, hash_words, mixed, runs, text_pieces

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_REGISTERS = 16, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Base and rate of the register scale: a register is floor(1 - log_BASE(minimum)).
BASE, RATE, TOP = 1.001, 20.0, 65534
#: Pairs are discarded when the similarity sought is this much less likely (in
#: log units) than the best fit: odds of about one in two million for a true pair.
LOG_ODDS = 12.5
#: A pair of the similarity sought shares 48 registers on average, and fewer
#: than this about once in three million.
LEAST_SHARED = 30
#: Further registers of which one bit each is kept, packed into 64-bit words. Two
#: sets of the similarity sought differ in an eighth of them on average, and in
#: more than this about once in three million.
BIT_REGISTERS = 4096
MOST_DIFFERENT = 618
_RANDOM = np.random.Generator(np.random.PCG64(7))
_FLIP = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_SCALE = _RANDOM.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

_BIT_FLIP = _RANDOM.integers(0, 2**32, BIT_REGISTERS, dtype=np.uint32)
_BIT_SCALE = _RANDOM.integers(0, 2**31, BIT_REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than a shingle has, but not none, is one shingle.
    """
    for _, _, data, rows in text_pieces(column):
        words = hash_words(data, rows, SPACED)
        shingles = runs(words.hashes, SHINGLE_WORDS)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield runs(words.hashes[a:b] + np.uint64(b - a), int(b - a)) if b > a else words.hashes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes."""
    low = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    short = shingles.astype(np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(low, ((short[i : i + 512, None] ^ _FLIP) * _SCALE).min(axis=0), out=low)
    minima = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, TOP).astype(np.int16)


def register_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of ``BIT_REGISTERS`` further minima of a non-empty set, in 64-bit words."""
    low = np.full(BIT_REGISTERS, 2**32 - 1, dtype=np.uint32)
    short = shingles.astype(np.uint32)
    for i in range(0, len(short), 16):
        np.minimum(low, ((short[i : i + 16, None] ^ _BIT_FLIP) * _BIT_SCALE).min(axis=0), out=low)
    return np.packbits(mixed(low.astype(np.uint64)) & np.uint64(1) > 0).view(np.int64)


def _bit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [register_bits(s.values.to_numpy().view(np.uint64)) for s in batch.column("shingles")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(bits, pa.list_(pa.int64()))], ["node", "bits"])


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            digests.append(np.array([mixed(s).sum(), mixed(~s).sum()], dtype=np.uint64).tobytes() if len(s) else None)
            sketches.append(registers(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(sketches, pa.list_(pa.int16())),
            ],
            ["doc_id", "text_key", "n_shingles", "digest", "sketch"],
        )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, row, held, size = batch.column("node"), 0, [], 0
        for s in shingle_sets(batch.column("text")):
            held.append(s.view(np.int64))
            size += len(s)
            if size > 1 << 20 or row + len(held) == len(nodes):
                lengths = np.cumsum([0, *map(len, held)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(held)))
                yield pa.RecordBatch.from_arrays([nodes.slice(row, len(held)), lists], ["node", "shingles"])
                row, held, size = row + len(held), [], 0


@F.pandas_udf(BooleanType())
def plausible(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    """Whether two sketches allow the similarity sought, by their joint likelihood.

    With known set sizes, the numbers of registers in which the first sketch is
    larger, smaller and equal depend on the similarity alone.
    """
    if not len(a):
        return pd.Series([], dtype=bool)
    x, y = np.stack(a), np.stack(b)
    more, less = (x > y).sum(axis=1)[:, None], (x < y).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b)).to_numpy()[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    sought = MIN_PERCENT / 100

    def chance(share: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(share, 0) * (BASE - 1) / BASE) / np.log(BASE)

    def best(low: np.ndarray | float, high: np.ndarray) -> np.ndarray:
        j = low + (high - low) * np.linspace(0, 1, 41)
        up, down = chance(u - v * j), chance(v - u * j)
        tiny = 1e-9
        logs = more * np.log(up + tiny) + less * np.log(down + tiny)
        return (logs + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, tiny))).max(axis=1)

    close = best(sought, np.maximum(most, sought))
    return pd.Series((most[:, 0] >= sought - 1e-9) & (close >= best(0.0, most) - LOG_ODDS))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """The nodes of each bucket that holds several: one row per bucket and node, and whether the node leads there."""
    bands = [F.xxhash64(F.lit(i), F.slice("sketch", i * BAND_REGISTERS + 1, BAND_REGISTERS)) for i in range(BANDS)]
    spots = nodes.select("node", "n_shingles", "sketch", F.explode(F.array(*bands)).alias("bucket"))
    order = F.struct(F.xxhash64("bucket", "node"), "node")
    shared = spots.groupBy("bucket").agg(F.count("*").alias("n"), F.min(order)["node"].alias("lead")).where("n > 1")
    # Spark's size estimate leaves out that each node has a row per band, so it
    # would broadcast far more than its limit through the driver.
    met = spots.hint("merge").join(shared, "bucket")
    return met.withColumn("leads", F.col("node") == F.col("lead")).drop("n", "lead")


def _near_leaders(live: DataFrame) -> DataFrame:
    """Pairs of a bucket's leading node ``a`` and another node ``b`` of it that may be similar enough.

    The join itself compares set sizes and registers, so pairs that merely share
    a bucket are never written.
    """
    a, b = (live.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n_shingles", "sketch", "leads")]) for side in "ab")
    equal = F.zip_with("sketch_a", "sketch_b", lambda x, y: (x == y).cast("int"))
    shared = F.aggregate(equal, F.lit(0), lambda n, e: n + e)
    met = a.where("leads_a").join(b.where("not leads_b"), "bucket")
    close = met.where(_sizes_fit() & (shared >= LEAST_SHARED))
    close = close.where(plausible("sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b"))
    return close.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _sizes_fit() -> Column:
    return F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * MIN_PERCENT


def sharing_rare_shingles(live: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of nodes of different ``label`` that may be similar enough, by their rarest shingles.

    Two sets of the similarity sought share one of the rarest shingles of each:
    those that remain if the least number that they must share is left out, and
    one more. Documents that share a frequent passage, but little else, don't meet.
    """
    shingles = live.select("node").join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    held = shingles.join(common, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("held"))
    needed = F.ceil(F.col("n_shingles") * MIN_PERCENT / 100)
    # Shingles that no other node has are the rarest, but can't be shared.
    rare = F.greatest(F.size("held") - needed + 1, F.lit(0)).cast("int")
    bits = live.select("node").join(sets, "node").mapInArrow(_bit_batches, "node bigint, bits array<bigint>")
    columns = ["node", "label", "n_shingles", "bits"]
    rows = live.join(held, "node").join(bits, "node").select(*columns, F.slice("held", F.lit(1), rare)["shingle"].alias("rare"))
    rows = rows.select(*columns, "rare", F.posexplode("rare").alias("place", "shingle"))
    # A pair counts at the first of the rare shingles that it shares.
    rows = staged(rows.withColumn("earlier", F.slice("rare", F.lit(1), F.col("place"))).drop("rare", "place"), "rare-shingles")
    a, b = (rows.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in [*columns, "earlier"]]) for side in "ab")
    differing = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    close = F.aggregate(differing, F.lit(0), lambda n, d: n + d) <= MOST_DIFFERENT
    apart = (F.col("node_a") < F.col("node_b")) & (F.col("label_a") != F.col("label_b"))
    # The files hold the repeated bits once, so Spark would take the rows for
    # much smaller than they are, and broadcast them.
    met = a.hint("merge").join(b, "shingle").where(apart & _sizes_fit() & ~F.arrays_overlap("earlier_a", "earlier_b") & close)
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes whose full sets are similar enough."""
    both = pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return both.where(100 * shared >= MIN_PERCENT * union).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a similarity of 0.75 or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``text_key`` (a 64-bit hash of the text),
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links reach)
    and ``kept`` (whether that is the row's own). Texts without words, null
    included, have no shingles and link with nothing. Rows with equal sets are
    one node. A null ``doc_id`` gives way to any other in its component.

    Nodes that share a band of registers meet in a bucket, and each bucket's
    leading node is compared with all others. That joins most copies. Where a
    bucket's nodes are still in several components, all their links are found by
    the rarest shingles of their sets, so neither step writes all pairs of a bucket.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = staged(
        keyed.mapInArrow(
            _sketch_batches, "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, sketch array<smallint>"
        ),
        "sketches",
    )
    nodes = staged(
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("low_id"),
            F.min(F.struct("doc_id", "text_key")).alias("pick"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    live = staged(shared_buckets(nodes), "buckets")

    wanted = nodes.join(live.select("node").distinct(), "node", "left_semi").select("node", "pick.*")
    texts = keyed.alias("d").join(
        wanted.alias("w"),
        F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_key") == F.col("w.text_key")),
    )
    sets = texts.select("node", "text").mapInArrow(_set_batches, "node bigint, shingles array<bigint>")
    sets = staged(sets.dropDuplicates(["node"]), "sets")

    links = staged(_confirmed(_near_leaders(live), sets), "links")
    labels = components(links)
    placed = live.select("bucket", "node", "n_shingles").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    split = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    apart = staged(placed.join(split, "bucket").select("node", "label", "n_shingles").distinct(), "apart")
    further = _confirmed(sharing_rare_shingles(apart, sets), sets)
    labels = components(links.unionByName(further))
    named = nodes.select("digest", "low_id", "node").join(labels, "node", "left")
    named = named.select("digest", "low_id", F.coalesce("label", "node").alias("label"))
    named = staged(named, "named")
    named = named.join(named.groupBy("label").agg(F.min("low_id").alias("component_id")), "label")
    found = rows.drop("sketch").join(named.select("digest", F.col("component_id").alias("reached")), "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("reached"))
    return found.select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The row of smallest ``doc_id`` stays; of rows that repeat it with the same
    text, one stays. Documents without words link with nothing and all stay.
    """
    found = near_duplicates(docs)
    stay = found.where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("_n"), F.max("n_shingles").alias("_size"))
    stay = stay.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    kept = docs.withColumn("_text", F.xxhash64("text")).join(
        stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    )
    repeated = (F.col("_n") > 1) & (F.col("_size") > 0)
    one = kept.where(repeated).dropDuplicates(["_id", "_key"])
    return kept.where(~repeated).unionByName(one).select(*docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))
