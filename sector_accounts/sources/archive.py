"""Archive of raw provider replies, filed by agency and dataset."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def archived_replies(payloads: DataFrame) -> DataFrame:
    """Every non-empty reply with its size and lower-case hex SHA-256; cut-off replies are
    kept as they are."""
    return payloads.where(F.col("content").isNotNull() & (F.octet_length("content") > 0)).select(
        "payload_id",
        "agency",
        "dataset",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        "content",
    )


def archive_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Append the raw bytes of new replies to the archive at ``path``, partitioned by agency
    and dataset, and return the archive rows of the input (without their bytes).

    Replies already in the archive (by payload id) are not appended again, so re-running on
    the same input leaves the archive and the result unchanged.
    """
    spark = payloads.sparkSession
    rows = archived_replies(payloads)
    try:
        known = spark.read.parquet(path).select("payload_id")
        known.schema
        new = rows.join(known, "payload_id", "left_anti")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        new = rows
    new.write.mode("append").partitionBy("agency", "dataset").parquet(path)
    return rows.drop("content")
