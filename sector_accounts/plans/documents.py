"""Jobs that repair and recover damaged notebook documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sector_accounts.operators import documents
from sector_accounts.sources.tables import read_table, scratch_path


def repair_json(spark: SparkSession, root: str) -> DataFrame:
    """The standard text repairs of each document, with a count of each kind of fix."""
    return documents.repair_json(read_table(spark, root, "json_docs"))


def salvage_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells found by pattern in the documents that no repair makes sound."""
    docs = read_table(spark, root, "json_docs")
    rec = documents.recover_documents(docs).where("route IN ('salvaged', 'failed')").select("doc_id")
    return documents.salvage_cells(docs.join(rec, "doc_id", "left_semi"))


def recover_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document recovered from its checkpoint, a text repair or salvaged cells.

    Recovered documents are stored below the shared folder (``documents/recovered``); the
    result reports the route taken per document.
    """
    rec = documents.recover_documents(read_table(spark, root, "json_docs"))
    path = scratch_path(spark, "documents", "recovered")
    rec.write.parquet(path)
    return spark.read.schema(rec.schema).parquet(path)
