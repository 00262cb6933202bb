"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it: its larger neighbours, or the others and itself."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        linked = near.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return linked.filter("a != b").distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the smallest id that is reachable.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats, loops and rows with a
    null do not matter. Nodes without an edge to another node are not returned. Edges are
    turned, in alternation, into links to each node's smallest neighbour until each
    component is one star; no node's neighbours are ever gathered in one place.
    """
    now = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now = stored(now, "component-edges")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        now = _stars(_stars(now, larger=True), larger=False)
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
