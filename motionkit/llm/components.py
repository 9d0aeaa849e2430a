"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionkit.llm.common import settled


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or not larger) neighbours at its smallest one."""
    if larger:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = sides.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select("b", "m").toDF("a", "b").unionByName(least.toDF("a", "b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``root``) for every node of ``edges`` (``a``, ``b``); the root is the least id.

    Each round aggregates and joins on nodes; a node with very many neighbours only
    contributes its least one, so no neighbourhood is gathered in a task.
    """
    state = settled(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while True:
        total = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == before:
            break
        before = total
        state = settled(_contract(_contract(state, larger=True), larger=False), "edges")
    roots = state.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("root"))
    return state.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots)
