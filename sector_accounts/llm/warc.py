"""A content-addressed web archive.

Payloads are stored once under their SHA-256 digest, and the exact headers of every record
apart from them. Joining both on the digest gives the original WARC records back, and each
payload's digest is computed anew when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.sources.tables import read_table, scratch_path

#: Equal payloads from this size on are written as revisits of the first.
MIN_REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*fields: F.Column) -> F.Column:
    """Header lines ended by an empty line; NULL fields are left out."""
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"))


def _field(name: str, value: F.Column) -> F.Column:
    # Control characters would end the line early.
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", ""))


def write_archive(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``path``, a new folder.

    Of equal payloads of at least 100 bytes the row with the smallest id becomes a response
    record and the others revisit it; smaller payloads are responses each. NULL html is an
    empty payload, a NULL url leaves its header line out. Rows that repeat an id and its html
    give a record each, of one type. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    hashed.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    heads = hashed.select("page_id", "url", "digest", F.octet_length("payload").alias("size"))
    firsts = heads.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("size") >= MIN_REVISIT_BYTES) & (F.col("page_id") != F.col("first_id"))
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), _field("Content-Length", F.col("size")))
    uri = lambda column: F.format_string("<urn:page:%s>", F.col(column).cast("string"))
    warc = _lines(
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", uri("page_id")),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, _field("WARC-Refers-To", uri("first_id"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", F.length("http") + F.when(revisit, 0).otherwise(F.col("size"))),
    )
    heads.join(firsts, "digest").withColumn("http", http).select("page_id", "digest", warc.alias("warc"), "http").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records below ``path``: ``page_id``, the exact header texts ``warc`` and ``http``,
    the full ``payload`` (of revisits too), its size and its digest as computed from the bytes
    just read. A payload that is not what its digest names ends the job."""
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    headers = spark.read.schema("page_id long, digest string, warc string, http string").parquet(f"{path}/headers")
    checked = F.when(F.col("payload_digest") == F.col("digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("string"))
    return headers.join(payloads, "digest").withColumn("payload_digest", checked).drop("digest")


def header(name: str) -> F.Column:
    """A field of the record header, NULL if the record lacks it."""
    value = F.regexp_extract("warc", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def record_bytes() -> F.Column:
    """The record as it stands in a WARC file; a revisit holds no payload."""
    body = F.when(header("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("warc").cast("binary"), F.col("http").cast("binary"), body, F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page archived and read back: size and digest of its payload, and whether its
    record is a response or revisits another page's."""
    path = scratch_path(spark, "web_archive")
    write_archive(read_table(spark, root, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", header("WARC-Type").alias("record_type"),
        F.regexp_extract(header("WARC-Refers-To"), r"urn:page:(-?\d+)", 1).cast("long").alias("refers_to"),
    )
