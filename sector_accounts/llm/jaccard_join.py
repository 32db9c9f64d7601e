"""Groups of documents whose sets of five-word shingles are similar.

Two sets with a Jaccard similarity of at least 3/4 share at least a number of shingles l among
the first n/4 + l of each, in any order that all documents follow. That length is adapted to
each document: where shingles that many documents hold promise many candidates, l is larger,
so that a pair must share more before it counts. Frequent shingles come last in the order.

- Shingles held by few documents give candidate pairs, which are counted.
- A shingle that more prefixes hold ties its holders to one of them, not to each other.
- The ties' connected components are families. No similar pair lies in two of them, and
  every pair inside one is compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.llm.batches import by_size
from sector_accounts.llm.components import components
from sector_accounts.sources.tables import read_table, store

WORDS = 5

#: One in so many occurrences of shingles, over all documents, is counted to estimate frequency.
COUNTED = 32

#: Counted occurrences from which a shingle promises many candidates, and from which it is frequent.
SHARED, FREQUENT = 2, 4

#: Shared shingles that are told apart at most, most frequent first. They shorten the work, but no
#: result or bound depends on them.
MAX_SHARED = 1 << 20

#: Documents that may meet in one shingle of their prefixes; beyond it, they are tied to one of them.
CROWD = 1024

#: Documents of a family that are compared at once, on either side, and the shingles that they hold together.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 19

#: Bits of the map that tells documents in families from most others. Its size is fixed; the more
#: documents are in families, the more others pass too.
MAP_BITS = 1 << 25

_MIX = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles; a text of fewer than five words
    is one shingle, one without words or NULL has none."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    word = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()] if len(coded) else np.zeros(0, "u8")
    full = pc.not_equal(pc.binary_length(words.flatten()), 0).to_numpy(zero_copy_only=False)  # blanks at the ends give empty words
    ends, word = np.concatenate([[0], np.cumsum(full)])[ends], word[full]
    factors = _mix(np.arange(1, WORDS + 1, dtype="u8") * np.uint64(_MIX)) | np.uint64(1)  # unrelated, so that orders of words differ
    runs = _mix(sum((word[i : len(word) - WORDS + 1 + i] * factors[i] for i in range(WORDS)), np.zeros(max(0, len(word) - WORDS + 1), "u8")))
    out = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if end - start >= WORDS:
            out.append(np.unique(runs[start : end - WORDS + 1]))
        else:
            out.append(_mix(np.array([sum(int(w) * int(f) for w, f in zip(word[start:end], factors, strict=False)) % 2**64], "u8")) if end > start else runs[:0])
    return out


def shared_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, sorted, and whether each is frequent. Of every
    document a random part of its shingles is counted."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            ids = _mix(pc.fill_null(batch.column(0), 0).to_numpy().astype("u8") * np.uint64(_MIX))
            chosen = [s[_mix(s ^ i) % np.uint64(COUNTED) == 0] for s, i in zip(shingle_sets(batch.column(1)), ids, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*chosen, np.zeros(0, "u8")]).view("i8"))], ["shingle"])

    counts = store(docs.mapInArrow(pick, "shingle long").groupBy("shingle").count().where(F.col("count") >= SHARED), "shared_shingles")
    # The least count from which on no more than MAX_SHARED shingles are left.
    sizes = counts.groupBy("count").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("count")).toPandas()
    least = sizes["count"][sizes["n"].cumsum() <= MAX_SHARED].min() if len(sizes) else SHARED
    found = counts.where(F.col("count") >= F.lit(None if pd.isna(least) else int(least))).toPandas()
    shingles = found["shingle"].to_numpy("i8").view("u8")
    order = np.argsort(shingles)
    return shingles[order], found["count"].to_numpy()[order] >= FREQUENT


def prefixes(docs: DataFrame, shared: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each document's number of shingles ``n``, digest of the whole set (NULL if empty), the
    number ``need`` that a similar document shares of its prefix, and the prefix itself, its
    ``rare`` and ``frequent`` shingles apart."""
    spread = docs.sparkSession.sparkContext.broadcast(shared)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = spread.value
        for batch in by_size(batches):
            rows = []
            for s in shingle_sets(batch.column(1)):
                n = len(s)
                slot = np.minimum(np.searchsorted(known, s), max(len(known) - 1, 0))
                hit = known[slot] == s if len(known) else np.zeros(n, bool)
                last = hit & often[slot] if len(known) else hit
                need = min(1 + n // (6 if hit.any() else 16), (3 * n + 3) // 4)
                size = n - (3 * n + 3) // 4 + need
                rare = s[~last][:size]
                rows.append((n, blake2b(s.tobytes(), digest_size=16).digest() if n else None, need, rare.view("i8"), s[last][: size - len(rare)].view("i8")))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))], ["doc_id", "n", "digest", "need", "rare", "frequent"])

    return docs.mapInArrow(cut, "doc_id long, n long, digest binary, need long, rare array<long>, frequent array<long>")


def rare_ties(sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that share as many rare shingles of their prefixes as they need. The holders
    of a shingle that turns out to be in more than ``CROWD`` prefixes are tied to one of them instead."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), "i8")  # of the last shingle, which may go on in the next batch
        crowd: tuple[int, int] | None = None  # the last shingle and a holder, if it is crowded

        def ties(a: np.ndarray, b: np.ndarray, need: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.minimum(a, b), np.maximum(a, b), need)], ["a", "b", "need"])

        for batch in batches:
            rows = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            old, starts = held.shape[1], np.flatnonzero(np.diff(rows[0], prepend=~rows[0, :1]))
            sizes = np.diff(starts, append=rows.shape[1])
            first, many = np.repeat(rows[1, starts], sizes), np.repeat(sizes > CROWD, sizes)
            if crowd and len(rows[0]) and rows[0, 0] == crowd[0]:
                first[: sizes[0]], many[: sizes[0]] = crowd[1], True
            if many.any():
                yield ties(first[many], rows[1, many], np.zeros(many.sum(), "i8"))
            if rows.shape[1]:
                crowd = (rows[0, -1], first[-1]) if many[-1] else None
            # Held rows have met each other before.
            new, rows = (np.arange(rows.shape[1]) >= old)[~many], rows[:, ~many]
            for k in range(1, rows.shape[1]):
                same = np.flatnonzero(rows[0, k:] == rows[0, :-k])
                if not len(same):
                    break
                same = same[new[same + k]]
                yield ties(rows[1, same], rows[1, same + k], np.minimum(rows[2, same], rows[2, same + k]))
            held = rows[:, rows[0] == rows[0, -1]] if rows.shape[1] and not crowd else rows[:, :0]

    each = sets.select(F.explode("rare").alias("shingle"), "doc_id", "need").repartition("shingle").sortWithinPartitions("shingle")
    found = each.mapInArrow(pairs, "a long, b long, need long").groupBy("a", "b", "need").count()
    return found.where(F.col("count") >= F.col("need")).select("a", "b")


def frequent_ties(sets: DataFrame) -> DataFrame:
    """Holders of a frequent shingle within their prefix, each tied to the first of them."""
    each = sets.select(F.explode("frequent").alias("shingle"), "doc_id")
    return each.join(each.groupBy("shingle").agg(F.min("doc_id").alias("a")), "shingle").select("a", F.col("doc_id").alias("b")).distinct()


def _similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar, by exact sizes of their intersections."""
    sides, shingles = np.repeat([0, 1], [len(left), len(right)]), np.concatenate([*left, *right])
    rows = np.repeat(np.concatenate([np.arange(len(left)), np.arange(len(right))]), [len(s) for s in (*left, *right)])
    side = np.repeat(sides, [len(s) for s in (*left, *right)])
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    both = np.zeros((len(left), len(right)), "f4")
    kept = np.cumsum(count > 1) - 1
    column, rows, side = (x[(count > 1)[column]] for x in (kept[column], rows, side))
    order = np.argsort(column, kind="stable")
    column, rows, side = column[order], rows[order], side[order]
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        marks = [np.zeros((len(x), width), "f4") for x in (left, right)]
        for i in (0, 1):
            own = side[part] == i
            marks[i][rows[part][own], column[part][own] - at] = 1
        both += marks[0] @ marks[1].T
    union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - both
    return 100 * both >= 75 * union


def _links(group: pa.Table) -> pa.Table:
    """A spanning set of links among the similar documents of one or two blocks."""
    ids, blocks = group["doc_id"].to_numpy(), group["block"].to_numpy()
    sets = shingle_sets(group["text"].combine_chunks())
    left, right = (np.flatnonzero(blocks == b) for b in (group["i"][0].as_py(), group["j"][0].as_py()))
    similar = _similar([sets[k] for k in left], [sets[k] for k in right])
    a, b = [], []
    rows, columns = np.ones(len(left), bool), np.ones(len(right), bool)
    while rows.any():  # one component of the block pair at a time
        front = np.zeros(len(left), bool)
        front[rows.argmax()] = True
        inside, beside = front.copy(), np.zeros(len(right), bool)
        while front.any():
            beside |= similar[front].any(axis=0)
            front = similar[:, beside].any(axis=1) & ~inside
            inside |= front
        members = np.concatenate([ids[left[inside]], ids[right[beside]]])
        a += [members.min()] * len(members)
        b += members.tolist()
        rows, columns = rows & ~inside, columns & ~beside
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def likely_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows of ``docs`` whose ``doc_id`` is in ``ids``, and of few others,
    without moving any text."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS)).alias("bit")
    # At most MAP_BITS / 64 rows, so that broadcasting them is safe.
    words = ids.select(bit).groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("bits"))
    return docs.select("doc_id", "text", bit).join(F.broadcast(words), F.expr("bit div 64 = word AND getbit(bits, cast(bit % 64 AS int)) = 1")).select("doc_id", "text")


def similar_links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Links that tie all similar documents of each family (``doc_id``, ``family``, ``n`` shingles) together."""
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    placed = families.join(families.groupBy("family").agg(blocks), "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    texts = likely_members(docs, families).join(placed, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keyed = texts.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "text")
    return keyed.groupBy("family", "i", "j").applyInArrow(_links, "a long, b long").where("a != b")


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that a document reaches over similar ones. Documents
    with equal sets count as one until the end. Documents without words, NULL ones too, are
    tied to nothing, and neither are rows without an id, whose ``component_id`` is NULL. Rows
    that repeat an id should have one text. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = prefixes(docs, shared_shingles(docs))
    # Rare shingles take about as much room as the texts, so they are found again when needed rather than stored.
    every = store(sets.drop("rare"), "shingle_sets")
    linked = every.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    first = linked.groupBy("digest").agg(F.min("doc_id").alias("id"))
    # Only the first of equal sets is compared. With the size of the others' ids known, Spark leaves the prefixes in place while they are few.
    others = store(linked.select("doc_id").distinct().join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_anti"), "equal_sets")
    rare, frequent = (df.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull()).join(others, "doc_id", "left_anti") for df in (sets, every))
    found = components(rare_ties(rare).union(frequent_ties(frequent)))
    families = found.select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    families = families.union(families.select("family", "family").distinct())
    sizes = every.groupBy("doc_id").agg(F.max("n").alias("n"))
    least = components(similar_links(docs, store(families.join(sizes, "doc_id"), "families")))

    first = first.join(least, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return every.select("doc_id", "n", "digest").join(first, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return group_similar(read_table(spark, root, "documents"))
