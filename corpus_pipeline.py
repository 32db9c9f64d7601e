"""From raw documents to training sequences in five stages.

``STAGES`` lists the stages in order. Each takes the documents that its predecessor kept and
returns those that it keeps, with all their columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from sector_accounts.llm import exact_dedup, jaccard_join, language_id, packing, toxicity
from sector_accounts.llm.tokens import tokenizer_file
from sector_accounts.sources.tables import read_table, store


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart: ``doc_id`` where that does, else a new
    one, stored with the rows so that it stays."""
    n, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if n == ids and docs.schema["doc_id"].dataType in (IntegerType(), LongType()):
        return docs, "doc_id"
    key = "row_key"
    while key in docs.columns:
        key = f"_{key}"
    return store(docs.withColumn(key, F.monotonically_increasing_id()), "keyed_documents"), key


def _keep_first(docs: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """One row of each group (``id``, ``group``): that with the smallest ``doc_id``, or any if none has an id.

    Only keys are grouped. Those of the rows that go are stored, and while they are few, the rows that stay
    don't move.
    """
    ids = docs.select(F.col(key).alias("id"), "doc_id").join(groups, "id")
    first = ids.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "id"))["id"].alias("first"))
    gone = store(ids.join(first, "group").where("id != first").select(F.col("id").alias(key)), "dropped_documents")
    return docs.join(gone, key, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    score = toxicity.scorer(spark, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score("text") < toxicity.THRESHOLD)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus knows."""
    identify = language_id.identifier(spark, language_id.fit(docs))
    return docs.where(~identify("text")["rejected"])


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of equal texts, as one row."""
    keyed, key = _keyed(docs)
    digests = store(exact_dedup.text_digests(keyed, key), "text_digests")
    found = exact_dedup.deduplicate(digests, exact_dedup.first_half(digests))
    return _keep_first(keyed, key, found.selectExpr("doc_id AS id", "keep_id AS group")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, as one row."""
    keyed, key = _keyed(docs)
    found = jaccard_join.group_similar(keyed, key)
    return _keep_first(keyed, key, found.selectExpr("doc_id AS id", "component_id AS group")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences without padding, each from one document."""
    return packing.pack(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact_dedup", drop_repeats),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
