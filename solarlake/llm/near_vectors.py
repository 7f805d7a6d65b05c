"""Near-duplicate embeddings by counting collisions of random projections.

Every vector is projected on many random directions. The upper end of each
sorted projection is a window: two vectors collide in it if both belong to the
projections where they lie furthest out. Near vectors collide in several, so
pairs with ``COLLISIONS`` of them are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.graph import components
from solarlake.llm.storage import staged, table

MIN_COSINE = 0.95
#: With these numbers, two random pairs in a thousand of exactly the cosine
#: sought collide less than twice (measured); closer pairs are missed less often.
DIRECTIONS, FURTHEST, COLLISIONS = 256, 6, 2
TILE_ROWS, BUNDLE_ROWS = 1024, 4096
_PLACES = np.array(list(combinations(range(FURTHEST), COLLISIONS)))


def _directions(dimension: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(11)).standard_normal((dimension, DIRECTIONS))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector, the projections where it lies furthest out, by number."""
    for batch in batches:
        out: list[list[int] | None] = [None] * batch.num_rows
        by_size: dict[int, list[int]] = {}
        values = batch.column("embedding").to_pylist()
        for i, v in enumerate(values):
            by_size.setdefault(len(v), []).append(i)
        for size, rows in by_size.items():
            x = np.array([values[i] for i in rows], dtype=float)
            far = np.sort(np.argpartition(-(x @ _directions(size)), FURTHEST, axis=1)[:, :FURTHEST], axis=1)
            for i, places in zip(rows, far.tolist(), strict=True):
                out[i] = places
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("embedding"), pa.array(out, pa.list_(pa.int32()))], ["node", "embedding", "far"]
        )


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The code of the first projections that the paired rows of ``a`` and ``b`` share."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    order = np.argsort(~shared, axis=1, kind="stable")[:, :COLLISIONS]
    picked = np.take_along_axis(a, order, axis=1)
    return picked @ (DIRECTIONS ** np.arange(COLLISIONS))


def _tile_links(table: pa.Table) -> pa.Table:
    """Links between the two sides of each window tile.

    A pair that collides in more windows than one counts only in its first.
    Returns, for each node with links here, their weighted number and a link
    to a node that stands for all it is connected with in the tile.
    """
    spot, side, node = (table.column(c).to_numpy() for c in ("spot", "side", "node"))
    copies, size = table.column("copies").to_numpy(), table.column("size").to_numpy()
    vectors = table.column("embedding").to_pylist()
    far = np.array(table.column("far").to_pylist(), dtype=np.int64).reshape(-1, FURTHEST)
    order = np.lexsort((node, side, size, spot))
    edges = np.flatnonzero(np.diff(spot[order]) | np.diff(size[order])) + 1
    nodes, counts, others = [], [], []
    for rows in np.split(order, edges):
        x = np.array([vectors[i] for i in rows], dtype=float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        left, right = np.flatnonzero(side[rows] != 1), np.flatnonzero(side[rows] != 0)
        a, b = np.nonzero(x[left] @ x[right].T >= MIN_COSINE)
        a, b = rows[left[a]], rows[right[b]]
        once = (node[a] < node[b]) | ((side[a] != 2) & (node[a] != node[b]))
        a, b = a[once], b[once]
        here = _first_common(far[a], far[b]) == spot[a]
        a, b = a[here], b[here]
        if not len(a):
            continue
        label = np.arange(len(node))
        while True:
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            if (label == before).all():
                break
        both, weight = np.concatenate([a, b]), np.concatenate([copies[b], copies[a]])
        total = np.bincount(both, weights=weight, minlength=len(node))
        held = np.flatnonzero(total)
        nodes.append(node[held])
        counts.append(total[held].astype(np.int64))
        others.append(node[label[held]])
    if not nodes:
        return pa.table({c: pa.array([], pa.int64()) for c in ("a", "links", "b")})
    return pa.table({"a": np.concatenate(nodes), "links": np.concatenate(counts), "b": np.concatenate(others)})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors whose cosine is ``MIN_COSINE`` or more.

    Takes ``vec_id`` and ``embedding``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` that links reach) and ``kept``. Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, nor
    do vectors of different length with each other. Equal vectors are one node.

    Windows with many vectors are cut into tiles of ``TILE_ROWS`` a side, which
    are compared block by block, so no task holds a whole window.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    rows = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
    rows = rows.withColumn("vector_key", F.when(F.col("embedding").isNotNull(), F.md5(F.to_json(F.struct("embedding")).cast("binary"))))
    nodes = rows.where("vector_key is not null").groupBy("vector_key")
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("vec_id").alias("low_id"), F.first("embedding").alias("embedding"))
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    kind = nodes.schema["embedding"].dataType.simpleString()
    far = nodes.select("node", "embedding").mapInArrow(_windows, f"node bigint, embedding {kind}, far array<int>")
    far = staged(far.join(nodes.select("node", "copies"), "node").withColumn("size", F.size("embedding")), "windows")
    spots = [
        sum((F.col("far")[int(p)].cast("long") * DIRECTIONS**k for k, p in enumerate(places)), F.lit(0).cast("long"))
        for places in _PLACES
    ]
    held = far.select("node", F.explode(F.array(*spots)).alias("spot"))
    sizes = held.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1").withColumn("tiles", F.ceil(F.col("n") / TILE_ROWS).cast("int"))
    placed = staged(held.join(sizes, "spot"), "spots")
    total = placed.count()
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda t: F.struct(
            F.least(t, F.col("tile")).alias("i"),
            F.greatest(t, F.col("tile")).alias("j"),
            F.when(t == F.col("tile"), 2).when(F.col("tile") < t, 0).otherwise(1).alias("side"),
        ),
    )
    bundle = F.when(F.col("tiles") > 1, F.xxhash64("spot")).otherwise(F.pmod(F.xxhash64("spot"), F.lit(1 + total // BUNDLE_ROWS)))
    tiled = placed.withColumn("tile", tile).withColumn("at", F.explode(pairs)).select("node", "spot", bundle.alias("bundle"), "at.*")
    found = staged(
        tiled.join(far, "node").groupBy("bundle", "i", "j").applyInArrow(_tile_links, "a bigint, links bigint, b bigint"), "vector-links"
    )
    labels = components(found).toDF("node", "label")
    named = nodes.drop("embedding").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = named.join(found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node"), "node", "left")
    named = staged(named.withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1), "named-vectors")
    named = named.join(named.groupBy("label").agg(F.min("low_id").alias("reached")), "label").select("vector_key", "links", "reached")
    out = rows.select("vec_id", "vector_key").join(named, "vector_key", "left")
    component = F.when(F.col("vector_key").isNull(), F.col("vec_id")).otherwise(F.col("reached"))
    links = F.coalesce("links", F.lit(0)).cast("long").alias("n_links")
    return out.select("vec_id", links, component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(table(spark, data_dir, "embeddings"))
