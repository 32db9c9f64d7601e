"""Encoding and decoding with a byte-level BPE tokenizer.

The most frequent words of the corpus are compiled, with their ids, into a shared-suffix
automaton that every executor maps into memory; words it lacks are merged by the tokenizer
itself. Both ways give the ids that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.llm.batches import SLICE, by_size
from sector_accounts.llm.lexicon import Lexicon, compile_lexicon
from sector_accounts.llm.tokens import byte_characters, encode_column, gather, split_parts, tokenizer_file, word_encoder
from sector_accounts.sources.tables import read_table, scratch_path, store

TOKENIZER = "byte_bpe_50k.json"

#: The automaton holds the words that make up at least this share of all occurrences; so there
#: can be no more than its inverse of them.
LEXICON_SHARE = 1 / (1 << 20)

_lexicons: dict[str, Lexicon] = {}


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word, with the white space before it, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0, 8 * SLICE):
            seen = split_parts(batch.column(0)).flatten().value_counts()
            yield pa.RecordBatch.from_arrays(seen.flatten(), ["word", "n"])

    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, spec: str, text_col: str = "text", share: float = LEXICON_SHARE) -> str:
    """Compile the words that make up ``share`` of all occurrences or more and hand the file to all executors; its name.

    The file lies in the shared folder, from where executors that join later fetch it too.
    """
    spark = docs.sparkSession
    counts = store(word_counts(docs, text_col), "word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    words = [r.word for r in counts.where(F.col("n") >= max(2, share * total)).select("word").collect()]
    data = compile_lexicon(dict(zip(words, word_encoder(spec, lower=False)(words), strict=True)))
    name = f"lexicon-{uuid.uuid4().hex}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{scratch_path(spark, 'lexicon')}/{name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(data))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _encoder(spec: str, lexicon: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ids and texts into batches of ``doc_id`` and ``ids``."""

    def ids_of(words: list[str]) -> list[bytes]:
        known = _lexicons[lexicon].lookup(words)
        others = [w for w in words if w not in known]
        known |= zip(others, word_encoder(spec, lower=False)(others), strict=True)
        return [known[w] for w in words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if lexicon not in _lexicons:
            _lexicons.clear()
            _lexicons[lexicon] = Lexicon(SparkFiles.get(lexicon))
        for batch in by_size(batches, most=2 * SLICE):
            ends, ids = encode_column(split_parts(batch.column(1)), ids_of)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return run


def _decoder(table: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``text`` to batches of ``doc_id`` and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(t) for t in table], "i8")
        starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(table), "u1")
        for batch in batches:
            ids, ends = batch.column(1).flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy())])
            data, ends = gather(letters, starts[ids], sizes[ids]).tobytes(), np.concatenate([[0], np.cumsum(sizes[ids])])[ends].tolist()
            texts = [data[i:j].decode("utf-8", "replace") for i, j in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return run


def encode(docs: DataFrame, spec: str, lexicon: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``.

    ``spec`` is the text of a byte-level BPE tokenizer file and ``lexicon`` the name that
    :func:`share_lexicon` gave. NULL and empty texts have no ids; strings of special tokens
    become those tokens; repeated rows and NULL ids are passed on; other columns are ignored.
    """
    shared, kind = docs.sparkSession.sparkContext.broadcast(spec), docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return texts.mapInArrow(lambda batches: _encoder(shared.value, lexicon)(batches), f"doc_id {kind}, ids array<int>")


def token_bytes(spec: str) -> list[bytes]:
    """What each id of a byte-level tokenizer file stands for."""
    byte_of = {c: bytes([b]) for b, c in enumerate(byte_characters())}
    parsed = json.loads(spec)
    tokens = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return [b"".join(byte_of.get(c) or c.encode("utf-8") for c in tokens.get(i, "")) for i in range(max(tokens) + 1)]


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for, special
    tokens included; bytes that are no UTF-8 become U+FFFD, NULL ids an empty text."""
    shared, kind = encoded.sparkSession.sparkContext.broadcast(token_bytes(spec)), encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoder(shared.value)(batches), f"doc_id {kind}, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, spec: str, lexicon: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, both in one worker and one slice of texts at a time."""
    shared = docs.sparkSession.sparkContext.broadcast((spec, token_bytes(spec)))
    texts, kind = docs.select(F.col(id_col), F.col(text_col).cast("string")), docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, table = shared.value
        return _decoder(table)(_encoder(file, lexicon)(batches))

    return texts.mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of the ids and
    of the decoded text."""
    docs, spec = read_table(spark, root, "documents"), tokenizer_file(TOKENIZER)
    both = encode_and_decode(docs, spec, share_lexicon(docs, spec))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
