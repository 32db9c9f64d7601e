"""Sequence packing by power-of-two decomposition.

A document of n tokens is cut into as many full sequences as fit and one piece for every
binary digit of the rest, largest first. Each piece is a training sequence of its own: no
sequence crosses documents, none needs padding, and sequences of one length form a bucket
that a trainer draws whole batches from. Cutting looks at one document at a time, so packing
needs no shuffle at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.llm.batches import by_size
from sector_accounts.llm.tokens import encode_column, split_words, tokenizer_file, word_encoder
from sector_accounts.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048
END_ID = 1


def piece_lengths(n: int, max_tokens: int) -> list[int]:
    """Lengths that ``n`` tokens are cut into: full sequences, then falling powers of two."""
    rest = n % max_tokens
    return [max_tokens] * (n // max_tokens) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame,
    spec: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Training sequences of every document.

    ``spec`` is the text of a tokenizer file that lower-cases and drops white space. Ids of a
    document are those of its text followed by ``end_id``; a NULL or empty text gives that id
    alone. Repeated rows are packed once per row, a NULL id is passed on, and other columns
    are ignored. ``max_tokens`` must be a power of two. Returns per sequence: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``doc_tokens``, ``bucket`` (the
    base-two logarithm of the length), ``token_ids`` (packed little-endian unsigned 32-bit
    numbers) and ``sequence_id``.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            ends, ids = encode_column(split_words(batch.column(1)), word_encoder(shared.value, lower=True))
            ids = np.insert(ids, ends[1:], end_id)
            totals = np.diff(ends) + 1
            lengths = [piece_lengths(n, max_tokens) for n in totals.tolist()]
            rows = np.repeat(np.arange(len(totals)), [len(p) for p in lengths])
            flat = np.array([n for p in lengths for n in p], "i8")
            at = np.cumsum(flat) - flat
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(at - (np.cumsum(totals) - totals)[rows]),
                    pa.array(flat),
                    pa.array(totals[rows]),
                    pa.array(np.log2(flat).astype("i4")),
                    pa.Array.from_buffers(pa.large_binary(), len(flat), [None, pa.py_buffer(np.append(4 * at, 4 * len(ids))), pa.py_buffer(ids)]).cast(pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "bucket", "token_ids"],
            )

    pieces = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, bucket int, token_ids binary"
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences with one folder per length, so that a trainer reads equal lengths together."""
    sequences.write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into padding-free sequences of at most 2048 tokens: where each
    piece lies and a checksum of its ids."""
    sequences = pack(read_table(spark, root, "documents"), tokenizer_file(TOKENIZER))
    return sequences.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"), "bucket",
    )
