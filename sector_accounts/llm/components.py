"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_accounts.sources.tables import store


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """For each node, its neighbours tied to the least of them and the node itself.

    With ``larger_only`` the larger neighbours are tied, else the smaller ones and the node.
    """
    both = edges.union(edges.select("b", "a")) if larger_only else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.join(least, "a")
    tied = near.where(F.col("b") > F.col("a")).select("b", "least") if larger_only else near.select("b", "least").union(least.select("a", "least"))
    return tied.toDF("a", "b").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id that it is tied to, of all nodes of ``edges``
    (``a``, ``b``) that have a smaller one in their component.

    Large-star and small-star steps alternate until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest path. No node's neighbours are ever
    gathered, and every round ends in a stored table.
    """
    state, last = store(edges.where("a != b").select("a", "b").distinct(), "edges"), None
    while True:
        seen = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == last or not seen[0]:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component"))
        last = seen
        state = store(_point_to_least(_point_to_least(state, True), False), "edges")
