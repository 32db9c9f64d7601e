"""Exact search for the vectors with the greatest inner product, without random access.

For every component, the candidates of a block are listed by its value. The lists are read from both
ends, a stretch at a time, by all queries at once. What has been read of a candidate, and the value at
which each list stands, bound its score from below and above. A query stops when few candidates can
still be among its best; their final scores are then worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sector_accounts.sources.tables import read_table

#: Candidates whose components are listed together, and candidates and queries that one task compares.
BLOCK, CANDIDATES, QUERIES = 4096, 32768, 1024

#: Lists are read in so many stretches.
STRETCHES = 5


def _best(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, bars: np.ndarray) -> list[np.ndarray]:
    """For each query, the rows of ``vectors`` that can be among its ``k`` best and reach its bar, the score of
    the ``k``-th best so far. Where there is none yet, the lower bounds of this block's candidates give one.

    All queries read the lists together: those with a positive weight for a component from the upper end
    of its list, the others from the lower end.
    """
    size, width = vectors.shape
    order = np.argsort(vectors.T, axis=1, kind="stable")
    values = np.take_along_axis(vectors.T, order, axis=1).astype("f8")
    weights = np.hstack([queries.clip(min=0), queries.clip(max=0)]).astype("f8")
    worst = np.concatenate([values[:, 0], values[:, -1]])[:, None]
    known, read = np.zeros((2 * width, size)), np.zeros((2 * width, size), bool)
    left, found, bars = np.arange(len(queries)), [np.arange(0)] * len(queries), bars.copy()
    stretch = -(-size // STRETCHES)
    for stop in range(stretch, size + stretch, stretch):
        start, stop = stop - stretch, min(stop, size)
        for half, part in ((slice(width), slice(size - stop, size - start)), (slice(width, None), slice(start, stop))):
            np.put_along_axis(known[half], order[:, part], values[:, part], axis=1)
            np.put_along_axis(read[half], order[:, part], True, axis=1)
        # The value that a list has come to is the most that an unread candidate can have there.
        frontier = np.concatenate([values[:, size - stop], values[:, stop - 1]])[:, None]
        itself = own[left, None] == ids
        if size > k and np.isinf(bars[left]).any():
            least = np.where(itself, -np.inf, weights[left] @ np.where(read, known, worst))
            bars[left] = np.maximum(bars[left], np.partition(least, size - k, axis=1)[:, size - k])
        able = (weights[left] @ np.where(read, known, frontier) >= bars[left, None]) & ~itself
        done = (able.sum(axis=1) <= max(k, stretch)) | (stop == size)
        for i in np.flatnonzero(done):
            found[left[i]] = np.flatnonzero(able[i])
        left = left[~done]
        if not len(left):
            break
    return found


def _compare(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of some candidates for each of some queries."""
    if not candidates.num_rows or not queries.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    ids, vectors = _matrix(candidates)
    asked, wanted = _matrix(queries)
    found, bars = [(ids[:0], ids[:0])] * len(asked), np.full(len(asked), -np.inf)
    for start in range(0, len(ids), BLOCK):
        block = slice(start, start + BLOCK)
        for i, left in enumerate(_best(ids[block], vectors[block], wanted, asked, k, bars)):
            scores = np.concatenate([found[i][1], vectors[block][left] @ wanted[i]])
            both = np.concatenate([found[i][0], ids[block][left]])
            first = np.lexsort((both, -scores))[:k]
            found[i] = both[first], scores[first]
            # What earlier blocks gave is a bar for later ones.
            bars[i] = found[i][1][-1] if len(first) == k else -np.inf
    sizes = [len(f[0]) for f in found]
    parts = [np.concatenate([f[j] for f in found]) for j in (0, 1)]
    return pa.table({"query_id": np.repeat(asked, sizes), "vec_id": parts[0], "score": parts[1]})


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one row each."""
    values = np.concatenate([chunk.flatten().to_numpy() for chunk in table.column("vector").chunks])
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each query the ``k`` other vectors with the greatest inner product.

    ``vectors`` has ``id`` (long) and ``vector`` (an array of long); other columns are ignored. Rows without an id or
    vector, with a NULL component or without any take no part. Of rows that share an id, the one with the greatest vector
    counts. Only vectors of equal length are compared. Equal scores rank by id. Scores must stay below 2^53 in size.

    Queries and candidates are dealt into blocks of bounded size, and every pair of blocks is one task's work.
    """
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.where(usable).groupBy("id").agg(F.max("vector").alias("vector")).withColumn("length", F.size("vector"))
    n, asked = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    across, down = n // CANDIDATES + 1, asked // QUERIES + 1
    spread = F.pmod(F.xxhash64("id"), F.lit(across)), F.pmod(F.xxhash64("id"), F.lit(down))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))) for m in (across, down)]
    candidates = rows.select("id", "vector", "length", spread[0].alias("across"), every[1].alias("down"))
    queries = rows.where(is_query).select("id", "vector", "length", every[0].alias("across"), spread[1].alias("down"))
    keys = ("length", "across", "down")
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda left, right: _compare(left, right, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embedding: Column | str, scale: int = 256) -> Column:
    """An embedding as whole numbers, each component times ``scale`` and rounded down; NULL if a component is NULL or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the greatest inner product."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").cast("long").alias("id"), scaled("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 50 == 0)
