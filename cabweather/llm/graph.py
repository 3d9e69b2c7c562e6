"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabweather.llm.tables import stored

LEAST_TASKS = 8              # that store the edges of a round
EDGES_PER_TASK = 250_000     # beyond which there are more


def _hooked(edges: DataFrame) -> DataFrame:
    """One ``parent`` edge from each ``a``, to the smallest of its ``b``; links its other ``b`` to that one.

    Every edge leads from the larger node ``a`` to the smaller ``b``.
    """
    by_node = Window.partitionBy("a").orderBy("b")
    ranked = edges.select("a", "b", F.lag("b").over(by_node).alias("before"), F.first("b").over(by_node).alias("low"))
    parent = F.col("before").isNull()
    return ranked.where(parent | (F.col("before") != F.col("b"))).select(
        F.when(parent, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"), parent.alias("parent"))


def _shortened(forest: DataFrame) -> DataFrame:
    """Edges that lead to the parent of the node they led to, if it has one."""
    parents = forest.where("parent").select(F.col("a").alias("node"), F.col("b").alias("next"))
    return forest.join(parents, F.col("b") == F.col("node"), "left").select("a", F.coalesce("next", "b").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for undirected ``(a, b)`` edges.

    Alternates between giving each node one smaller parent and skipping from parents to
    theirs, until every node's parent is the smallest of its component.  No node's
    neighbours are gathered.
    Nodes without an edge to another node are not in the result.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = n_tasks = None
    while True:
        hooked = _hooked(edges)
        forest = stored(hooked.coalesce(n_tasks) if n_tasks else hooked, "forest")
        now = tuple(forest.agg(F.count("*"), F.sum(F.xxhash64("a", "b", "parent").cast("decimal(20,0)"))).first())
        if now == seen:
            break
        seen, edges = now, _shortened(forest)
        n_tasks = max(LEAST_TASKS, now[0] // EDGES_PER_TASK)
    return forest.select("a", "b").union(forest.select("b", "b").distinct()).toDF("node", "component")
