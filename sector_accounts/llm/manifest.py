"""A Merkle manifest of a data set: one root that commits to every row, and a proof for each row.

Rows form one tree per group, and the groups' roots form the tree above them. Only every third level
is stored. To prove a row, the levels between are computed again from the stored ones, for one small
subtree at a time, and dropped when the row's siblings have been read off them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_accounts.sources.tables import store

#: Children of a node, and the levels from one stored level to the next.
FANOUT, STEP = 3, 3
SPAN = FANOUT**STEP

PROOF = "array<struct<left string, right string>>"


def row_digest(*columns: str, **replaced: Column) -> Column:
    """SHA-256 of a row: for each column ``-`` if it is NULL, else its length in bytes, a colon and its text.
    A keyword gives another value for a column."""
    values = [replaced.get(c, F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks, so a tree can be of any size; what is ranked after that is
    one row per tree and task.
    """
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id())
    rows = store(rows.withColumn("task", F.shiftright("row", 33)), "sorted_leaves")
    whole = Window.partitionBy("tree")
    runs = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    starts = store(runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")), "tree_sizes")
    return rows.join(starts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _parents(level: str) -> Column:
    """The level above an array of digests."""
    runs = F.sequence(F.lit(0), F.expr(f"(size({level}) - 1) div {FANOUT}"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * FANOUT + 1, FANOUT), ""), 256))


def _subtrees(nodes: DataFrame, *carried: str) -> DataFrame:
    """Nodes of a stored level gathered into subtrees of at most ``SPAN``, with the levels above them up to the
    next stored one: ``level0`` to ``level3``. ``up`` says how many of those the tree still has."""
    cells = F.array_sort(F.collect_list(F.struct("place", "node", *carried)))
    trees = nodes.groupBy("tree", F.expr(f"place div {SPAN}").alias("above")).agg(cells.alias("cells"), F.first("size").alias("size"))
    heights = F.array(*[F.lit(FANOUT**i) for i in range(40)])
    trees = trees.withColumns({"up": F.least(F.lit(STEP), F.size(F.filter(heights, lambda p: p < F.col("size")))), "level0": F.col("cells.node")})
    for i in range(STEP):
        trees = trees.withColumn(f"level{i + 1}", F.when(F.col("up") > i, _parents(f"level{i}")).otherwise(F.col(f"level{i}")))
    return trees


def _siblings(i: int) -> Column:
    """What stands beside a node's ancestor in its run, ``i`` levels up."""
    at = F.expr(f"i div {FANOUT**i}")
    within = at % FANOUT
    return F.struct(
        F.array_join(F.slice(f"level{i}", at - within + 1, within), "").alias("left"),
        F.array_join(F.slice(f"level{i}", at + 2, FANOUT - 1 - within), "").alias("right"),
    )


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, leaves first; the last holds one node per tree."""
    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        up = _subtrees(levels[-1].select("tree", "place", "size", "node"))
        top = up.select("tree", F.col("above").alias("place"), F.expr(f"(size + {SPAN - 1}) div {SPAN}").alias("size"), F.col(f"level{STEP}")[0].alias("node"))
        levels.append(store(top, "tree_level"))
        largest = (largest + SPAN - 1) // SPAN
    return levels


def _prove(levels: list[DataFrame], roots: DataFrame, *carried: str) -> DataFrame:
    """The leaves with their ``proof``: siblings level by level, continued by that of their tree in ``roots``
    (``tree``, ``proof`` and other columns, which are passed on)."""
    passed = [c for c in roots.columns if c not in ("tree", "proof")]
    proven = roots.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        kept = carried if level is levels[0] else ()
        above = proven.select("tree", F.col("place").alias("above"), F.col("proof").alias("rest"), *passed)
        nodes = _subtrees(level, *kept).join(above, ["tree", "above"]).select("*", F.posexplode("cells").alias("i", "cell"))
        proof = F.concat(F.slice(F.array(*[_siblings(i) for i in range(STEP)]), F.lit(1), F.col("up")), "rest")
        proven = nodes.select("tree", "cell.*", proof.alias("proof"), *passed)
        if level is not levels[0]:
            proven = store(proven, "proofs")
    if len(levels) == 1:
        proven = levels[0].select("tree", "place", "node", *carried).join(roots, "tree")
    return proven.drop("place")


def build(rows: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` of all and their ``proof``.

    Rows stand in their tree by ``order``, NULL first; those equal in it by their digest, so repeated rows
    are leaves of their own and the root does not depend on how rows are delivered. Trees are ordered by their
    group's text, bytewise and NULL first. The columns ``group``, ``order``, ``digest`` and all others but
    ``subroot``, ``root`` and ``proof`` are passed on; an empty table gives an empty one.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("node"), F.struct(*kept).alias("kept"))
    trees = _grow(_placed(leaves, "order", "node"))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node")
    above = _grow(_placed(tops, "order"))
    root = above[-1].select("tree", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    subroots = store(_prove(above, root, "order").select(F.col("order").alias("tree"), F.col("node").alias("subroot"), "root", "proof"), "subroots")
    return _prove(trees, subroots, "kept").select("kept.*", "subroot", "root", "proof")


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
