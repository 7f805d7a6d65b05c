"""Mix sources to target weights by pivotal rounding of copy numbers.

Every document of a source starts with the same fractional number of copies.
Two documents at a time, words move at random from one fraction to the other
until one of them is whole, so the source's total stays on target. What is
left of each group of documents meets in the next level of a tree.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.storage import computed, staged, table
from solarlake.llm.words import word_counts

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
GROUP_ROWS = 1000
#: Sources are planned together on the driver; more than this isn't a list of sources.
MOST_SOURCES = 200_000


def targets(sizes: list[int]) -> list[float]:
    """Share the total size among sources in order, by repeating weights.

    A target stops at ``MOST_REPEATS`` times its source's size, and the rest is
    shared anew by weight among the others until none is above.
    """
    weights = np.array([WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], dtype=float)
    limits = MOST_REPEATS * np.array(sizes, dtype=float)
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        left = float(sum(sizes)) - out[~free].sum()
        share = weights * max(left, 0.0) / weights[free].sum()
        over = free & (share > limits)
        if not over.any():
            out[free] = share[free]
            break
        out[over], free = limits[over], free & ~over
    return out.tolist()


def rounded(sizes: np.ndarray, parts: np.ndarray, seed: int) -> np.ndarray:
    """Make all fractions whole but one, keeping the sum of size times fraction.

    A move up and a move down are as likely as makes the expected fractions
    stay what they were.
    """
    out = parts.copy()
    draws = np.random.Generator(np.random.PCG64(seed)).random(len(sizes))
    held = -1
    for i, (size, part) in enumerate(zip(sizes.tolist(), parts.tolist(), strict=True)):
        if not size or part in (0.0, 1.0):
            out[i] = round(part)
            continue
        if held < 0:
            held = i
            continue
        mine, other = float(out[held]), float(sizes[held])
        up, down = min((1 - mine) * other, part * size), min(mine * other, (1 - part) * size)
        moved = up if draws[i] * (up + down) < down else -down
        mine, part = mine + moved / other, part - moved / size
        whole = [min(x, 1 - x) < 1e-9 for x in (mine, part)]
        out[held], out[i] = round(mine) if whole[0] else mine, round(part) if whole[1] else part
        held = held if not whole[0] else i if not whole[1] else -1
    return out


def settled_fraction(sizes: np.ndarray, before: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Round what is left, then turn documents over, large ones first, while that brings the sum nearer."""
    out = np.round(parts)
    error = float((sizes * (out - before)).sum())
    for i in np.argsort(-sizes, kind="stable"):
        change = float(sizes[i]) * (1 - 2 * out[i])
        if before[i] not in (0.0, 1.0) and abs(error + change) < abs(error):
            out[i], error = 1 - out[i], error + change
    return out


def _level(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row_key", "ascending")])
    last = rows.num_rows and rows.column("groups")[0].as_py() == 1
    sizes, before = rows.column("size").to_numpy(), rows.column("part").to_numpy()
    parts = rounded(sizes, before, zlib.crc32(repr([k.as_py() for k in key]).encode()))
    parts = settled_fraction(sizes, before, parts) if last else parts
    return rows.set_column(rows.schema.get_field_index("part"), "part", pa.array(parts, pa.float64()))


def copy_numbers(docs: DataFrame) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id``, ``row_key`` (a hash of the whole row), ``source``, ``size`` (words
    of the text; null has none), ``source_size``, ``target`` and ``copies`` (0 to
    ``MOST_REPEATS``). Sources are ordered by code point, null last. The same
    rows always get the same numbers. The last fraction of a source becomes the
    nearer whole number, and other documents of its group make up for the words
    that this adds or takes.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "source", "text", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("row_key"))
    sized = staged(
        computed(keyed, "text", ["doc_id", "source", "row_key"], lambda texts: [word_counts(texts)], "size bigint").select(
            "row.*", "size"
        ),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    totals = totals.orderBy(F.col("source").asc_nulls_last()).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"the source column has over {MOST_SOURCES} values")
    plan = [
        (r.source, r.size, t, r.n, t / r.size if r.size else 0.0)
        for r, t in zip(totals, targets([r.size for r in totals]), strict=True)
    ]
    sources = spark.createDataFrame(plan, "name string, source_size long, target double, n long, ratio double")
    rows = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    whole = F.floor("ratio")
    open_rows = rows.withColumn("whole", whole).withColumn("part", F.col("ratio") - whole).drop("ratio")
    left, done, level = max((r.n for r in totals), default=0), None, 0
    while True:
        groups = F.ceil(F.col("n") / GROUP_ROWS)
        spread = open_rows.withColumn("groups", groups).withColumn(
            "part_of", F.pmod(F.xxhash64(F.lit(level), "row_key", "doc_id"), F.col("groups"))
        )
        settled = staged(spread.groupBy("source", "part_of").applyInArrow(_level, spread.schema), "copies")
        is_whole = F.col("part").isin(0.0, 1.0)
        done = settled.where(is_whole) if done is None else done.unionByName(settled.where(is_whole))
        left = -(-left // GROUP_ROWS)
        if left <= 1:
            break
        open_rows = settled.where(~is_whole).withColumn("n", F.col("groups")).drop("groups", "part_of")
        level += 1
    copies = (F.col("whole") + F.col("part")).cast("int").alias("copies")
    return done.select("doc_id", "row_key", "source", "size", "source_size", "target", copies)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all columns."""
    numbers = copy_numbers(docs).groupBy(F.struct("row_key", "doc_id").alias("_key")).agg(F.sum("copies").alias("_copies"))
    row_key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("row_key")
    # Rows are joined and deduplicated by the same column, so their texts are shuffled once.
    keyed = docs.withColumn("_row", F.struct(row_key, "doc_id"))
    taken = keyed.join(numbers.where("_copies > 0"), F.col("_row") == F.col("_key")).dropDuplicates(["_key"])
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def run_copy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    found = copy_numbers(table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return found.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
