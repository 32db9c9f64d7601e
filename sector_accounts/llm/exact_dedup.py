"""Exact deduplication against an index of digests that were seen before.

Digests of earlier deliveries are dealt into buckets of bounded size, and each bucket gets a
minimal perfect hash: every distinct digest owns one slot, which holds the whole digest and
the document that stays for it. A new digest is compared byte for byte with the slot it hashes
to, so a digest that the index lacks is never taken for a member; such digests form groups of
their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.sources.tables import read_table, store

#: Digests in one bucket of the index, on average.
BUCKET_DIGESTS = 100_000

#: Bits per digest on each level of the perfect hash.
SPARE = 2


def normalized(text: F.Column) -> F.Column:
    """Text with each run of ASCII white space as one blank; NULL as an empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of every normalised text."""
    return docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(normalized(F.col(text_col)), 256)).alias("digest"))


def _position(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest on a level; the digest's own random words serve as hashes."""
    mixed = (digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype("i8")


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash for distinct digests, given as rows of four words.

    A digest that is alone at its place of a level is marked there; the others go on to the
    next level. A digest's number is the count of marks before its own.
    """
    levels, rest = [], digests
    while len(rest):
        place = _position(rest, len(levels), SPARE * len(rest))
        alone = np.bincount(place, minlength=SPARE * len(rest)) == 1
        levels.append(alone)
        rest = rest[~alone[place]]
    return levels


def slots_of(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot that each digest hashes to, -1 where no level marks it."""
    out, open_, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for number, marks in enumerate(levels):
        place = _position(digests[open_], number, len(marks))
        hit = marks[place]
        out[open_[hit]] = before + np.cumsum(marks)[place[hit]] - 1
        open_, before = open_[~hit], before + int(marks.sum())
    return out


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)


def _groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest: the smallest id, the number of rows, and its bucket."""
    groups = digests.groupBy("digest").agg(F.min("doc_id").cast("long").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """The index of ``history`` (``doc_id``, ``digest``), one row per bucket."""

    def build(group: pa.Table) -> pa.Table:
        digests = _words(group["digest"])
        levels = perfect_hash(digests)
        order = np.argsort(slots_of(levels, digests))
        return pa.table({
            "bucket": group["bucket"][:1],
            "levels": [[np.packbits(marks).tobytes() for marks in levels]],
            "sizes": [[len(marks) for marks in levels]],
            "digests": [digests[order].tobytes()],
            "keep_ids": [group["keep_id"].take(pa.array(order)).to_pylist()],
            "counts": [group["n"].take(pa.array(order)).to_pylist()],
        }, schema=pa.schema([("bucket", pa.int64()), ("levels", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
                             ("digests", pa.binary()), ("keep_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]))

    return _groups(history, buckets).groupBy("bucket").applyInArrow(
        build, "bucket long, levels array<binary>, sizes array<long>, digests binary, keep_ids array<long>, counts array<long>"
    )


def look_up(new: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Each distinct digest of ``new`` and of the index with the document that stays for it
    (``keep_id``) and the number of equal texts (``n``)."""

    def match(fresh: pa.Table, stored: pa.Table) -> pa.Table:
        digests, ids, counts = fresh["digest"].to_pylist(), fresh["keep_id"].to_pylist(), fresh["n"].to_pylist()
        out: dict[bytes, tuple[int | None, int]] = {}
        if len(stored):
            row = stored.slice(0, 1).to_pylist()[0]
            known = [row["digests"][i : i + 32] for i in range(0, len(row["digests"]), 32)]
            out = dict(zip(known, zip(row["keep_ids"], row["counts"], strict=True), strict=True))
            levels = [np.unpackbits(np.frombuffer(bits, "u1"), count=n).astype(bool) for bits, n in zip(row["levels"], row["sizes"], strict=True)]
            slots = slots_of(levels, _words(fresh["digest"])) if digests else []
        else:
            known, slots = [], [-1] * len(digests)
        for digest, keep, n, slot in zip(digests, ids, counts, slots, strict=True):
            if slot >= 0 and known[slot] == digest:
                earlier, before = out[digest]
                keep, n = min((i for i in (earlier, keep) if i is not None), default=None), before + n
            out[digest] = (keep, n)
        keeps, totals = zip(*out.values(), strict=True)
        return pa.table([pa.array(out.keys(), pa.binary()), pa.array(keeps, pa.int64()), pa.array(totals, pa.int64())], ["digest", "keep_id", "n"])

    return _groups(new, buckets).groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(match, "digest binary, keep_id long, n long")


def deduplicate(digests: DataFrame, seen: F.Column) -> DataFrame:
    """Which documents stay, given their digests (``doc_id`` integer, ``digest``).

    Rows where ``seen`` holds are the history that the index is built over; all others are
    looked up in it. Of equal digests the row with the smallest id stays. Rows that repeat an
    id with the same text are the same document and share its verdict; a group without any id
    keeps nothing. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    history = digests.where(F.coalesce(seen, F.lit(False)))
    new = digests.where(~F.coalesce(seen, F.lit(False)))
    buckets = digests.count() // BUCKET_DIGESTS + 1
    stay = look_up(new, build_index(history, buckets), buckets)
    return digests.join(stay, "digest").select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "digest"
    )


def first_half(digests: DataFrame) -> F.Column:
    """Whether a document belongs to the lower half of the id range."""
    ends = digests.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    return F.col("doc_id") <= F.lit(((ends.low or 0) + (ends.high or 0)) // 2)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all equal texts. The documents are taken as
    two deliveries: the lower half of the id range is the history of the upper half."""
    digests = store(text_digests(read_table(spark, root, "documents")), "text_digests")
    return deduplicate(digests, first_half(digests)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
