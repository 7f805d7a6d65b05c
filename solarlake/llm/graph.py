"""Connected components of link tables, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarlake.llm.storage import staged


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected link table ``(a, b)`` by component.

    Returns ``node`` and ``label``, where nodes have equal labels exactly if
    links connect them; a label is one of the component's nodes. Each step
    points every node at its neighbour of lowest priority (a hash that changes
    from step to step), merges along the pointers and keeps the links between
    merged nodes, so the table shrinks by a constant factor a step whatever
    the shape of the components. Links with a null end and loops are ignored.
    """
    live = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    step = 0
    while not live.isEmpty():
        priority = F.xxhash64(F.lit(step), "b")
        ends = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = ends.groupBy("a").agg(F.min(F.struct(priority.alias("p"), "b")).alias("best"))
        own = F.xxhash64(F.lit(step), "a")
        pointers = staged(
            best.select(
                F.col("a").alias("node"), F.when(F.col("best.p") < own, F.col("best.b")).otherwise(F.col("a")).alias("to")
            ),
            "pointers",
        )
        if labels is None:
            labels = pointers.withColumnRenamed("to", "label")
        else:
            moved = pointers.withColumnRenamed("node", "label")
            labels = staged(
                labels.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels"
            )
        a, b = pointers.toDF("a", "to_a"), pointers.toDF("b", "to_b")
        merged = live.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        live = staged(merged.where("a <> b").distinct(), "links")
        step += 1
    return labels if labels is not None else live.toDF("node", "label")
