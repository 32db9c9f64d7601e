"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sector_accounts.llm import nearest_vectors


def _brute(rows: dict[int, list[int]], queries: list[int], k: int) -> set[tuple]:
    out = set()
    for q in queries:
        scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CANDIDATES", 400)
    monkeypatch.setattr(nearest_vectors, "QUERIES", 30)
    draw = np.random.default_rng(5)
    rows = {i: v.tolist() for i, v in enumerate(draw.integers(-9, 9, (1500, 12)))}
    rows |= {i: [1] * 12 for i in range(2000, 2300)} | {i: [0] * 12 for i in range(2300, 2310)} | {3000: [5], 3001: [7], 3010: [1, 2]}
    queries = [i for i in rows if i % 10 == 0]
    table = spark.createDataFrame([*rows.items(), (0, rows[0]), (None, rows[0]), (4000, None), (4010, []), (4020, [None] * 12)], "id long, vector array<long>")
    got = nearest_vectors.nearest(table.withColumn("rank", F.lit("x")), F.col("id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == _brute(rows, queries, 5)


def test_reading_stops_early_and_stays_exact():
    draw = np.random.default_rng(6)
    vectors = draw.integers(-50, 50, (4000, 8))
    vectors[7] = vectors[8] * 3
    ids = np.arange(4000)
    left, everything = nearest_vectors._best(ids, vectors, vectors[[8, 9]], ids[[8, 9]], 3, np.array([-np.inf, -np.inf]))
    first = np.argsort(-(vectors @ vectors[8]), kind="stable")
    assert len(left) <= 500 and set(first[first != 8][:3]) <= set(left)
    assert 8 not in left and 9 not in everything


def test_embeddings_become_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([1.0, None],), ([1.0, float("nan")],), ([float("-inf")],), (None,)], "e array<float>")
    assert [r[0] for r in rows.select(nearest_vectors.scaled("e")).collect()] == [[128, -1], None, None, None, None]
    assert nearest_vectors.nearest(spark.createDataFrame([], "id long, vector array<long>"), F.col("id") > 0).count() == 0
