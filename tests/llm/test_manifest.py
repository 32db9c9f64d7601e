"""The manifest against a tree that is built node by node."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest

from sector_accounts.llm import manifest


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands to the left and right of its ancestors."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    above, level = list(range(len(nodes))), nodes
    while len(level) > 1:
        for leaf, at in enumerate(above):
            run = at - at % 3
            proofs[leaf].append(("".join(level[run:at]), "".join(level[at + 1 : run + 3])))
        level = [_h(*level[i : i + 3]) for i in range(0, len(level), 3)]
        above = [at // 3 for at in above]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 1}, {None: 2, "": 28, "b": 1, "é": 82, "z": 730}])
def test_equals_a_tree_built_node_by_node(spark, sizes):
    rows = [(g, None if g == "b" else i - 2, f"{g}{i}", "x") for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id long, text string, root string").repartition(7)
    table = table.withColumn("leaf", manifest.row_digest("doc_id", "source", "text"))

    def leaf(row: tuple) -> str:
        return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[1], row[0], row[2])))

    trees = [[leaf(r) for r in rs] for _, rs in groupby(sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode())), key=lambda r: r[0])]
    grown = [_tree(t) for t in trees]
    root, above = _tree([g[0] for g in grown])
    want = {
        (node, subroot, root, _h(*(left + right for left, right in proof + top)), root)
        for leaves, (subroot, proofs), top in zip(trees, grown, above, strict=True) for node, proof in zip(leaves, proofs, strict=True)
    }
    got = manifest.build(table).select("leaf", "subroot", "root", manifest.proof_digest(), manifest.fold("leaf"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(rows)


def test_repeated_rows_and_tampering(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", None, None), ("b", 2, "")], "source string, doc_id long, text string")
    built = manifest.build(rows.withColumn("leaf", manifest.row_digest("doc_id", "text"))).withColumn("changed", manifest.row_digest("doc_id", "text", text=manifest.F.lit("y")))
    got = built.select(manifest.fold("leaf") == manifest.F.col("root"), manifest.fold("changed") == manifest.F.col("root")).collect()
    assert [tuple(r) for r in got] == [(True, False)] * 4


def test_empty_table(spark):
    assert manifest.build(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0
