"""Jobs on what the provider connector leaves behind: attempt events, run logs, raw
replies, and the observation datasets decoded from them and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.operators import slices
from sector_accounts.schemas import observation_schema
from sector_accounts.sources import archive, datasets, fetch_log, sdmx_csv, sdmx_xml
from sector_accounts.sources.tables import gather, kept_path, read_table, scratch_path, store


def fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempted, successful and failed fetch attempts per dataset."""
    return fetch_log.fetch_summary(read_table(spark, root, "fetch_events"))


FETCH_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM fetch_events)
SELECT dataset, COUNT(*) AS attempted, COUNT(*) FILTER (WHERE ok) AS ok, COUNT(*) FILTER (WHERE NOT ok) AS failed
FROM e GROUP BY dataset
"""


def resume_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Requests that never succeeded; the list is stored for the next run to fetch."""
    todo = fetch_log.resume_fetch(read_table(spark, root, "fetch_events"))
    path = scratch_path(spark, "fetch", "resume")
    todo.write.parquet(path)
    return spark.read.schema(todo.schema).parquet(path)


RESUME_FETCH_SQL = """
WITH k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY attempt DESC, event_id DESC,
                                         status DESC NULLS LAST, error DESC NULLS LAST, url DESC NULLS LAST) AS rn
           FROM fetch_events),
r AS (SELECT request_id, MIN(dataset) AS dataset, MIN(agency) AS agency, MIN(key) AS key,
             COUNT(DISTINCT event_id) AS attempts, bool_or(ok) AS any_ok FROM fetch_events GROUP BY request_id)
SELECT r.request_id, r.dataset, r.agency, r.key, k.url, r.attempts, k.status AS last_status, k.error AS last_error,
       r.attempts >= 4 AS exhausted
FROM r JOIN k ON k.request_id = r.request_id AND k.rn = 1 WHERE NOT r.any_ok
"""


def scan_failure_log(spark: SparkSession, root: str) -> DataFrame:
    """Failure records of the fetch run log, split into fields."""
    return fetch_log.scan_failure_log(read_table(spark, root, "log_lines"))


SCAN_FAILURE_LOG_SQL = r"""
WITH l AS (SELECT trim(value) AS line FROM log_lines WHERE starts_with(trim(value), 'FAIL | dataset=')),
p AS (SELECT line, substr(line, 8) AS b FROM l)
SELECT line,
       CASE WHEN regexp_matches(b, 'dataset=(.*?) key=', 's') THEN regexp_extract(b, 'dataset=(.*?) key=', 1) END AS dataset,
       CASE WHEN regexp_matches(b, ' key=(.*?) params=', 's') THEN regexp_extract(b, ' key=(.*?) params=', 1) END AS key,
       CASE WHEN regexp_matches(b, ' params=(.*?) status=', 's') THEN regexp_extract(b, ' params=(.*?) status=', 1) END AS params,
       CASE WHEN regexp_matches(b, ' status=(.*?) url=', 's') THEN regexp_extract(b, ' status=(.*?) url=', 1) END AS status,
       CASE WHEN regexp_matches(regexp_extract(b, ' status=(.*?) url=', 1), '^[0-9]+$')
            THEN TRY_CAST(regexp_extract(b, ' status=(.*?) url=', 1) AS INTEGER) END AS status_code,
       CASE WHEN regexp_matches(b, ' url=(.*)$', 's') THEN regexp_extract(b, ' url=(.*)$', 1) END AS url
FROM p
"""


def ingest_nf_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Decode raw SDMX-CSV replies of non-financial accounts into observation rows.

    Rejected lines go to ``quarantine/payload_lines``; the observations are stored as the
    ``nf_tr_ingested`` dataset of the run, partitioned by geo.
    """
    decoded = store(sdmx_csv.decode_lines(sdmx_csv.payload_lines(read_table(spark, root, "payloads"))), "decoded_lines")
    sdmx_csv.rejected(decoded).write.parquet(scratch_path(spark, "quarantine", "payload_lines"))
    obs = sdmx_csv.observations(decoded)
    path = scratch_path(spark, "datasets", "nf_tr_ingested")
    gather(obs, "geo").write.partitionBy("geo").parquet(path)
    return spark.read.schema(obs.schema).parquet(path).select(*obs.columns)


def archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Keep every non-empty raw reply in the archive, with its size and checksum."""
    return archive.archive_payloads(read_table(spark, root, "payloads"), kept_path(spark, root, "archive", "payloads"))


ARCHIVE_PAYLOADS_SQL = """
SELECT payload_id, agency, dataset, fetched_at, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM payloads WHERE content IS NOT NULL AND octet_length(content) > 0
"""


def write_observations(spark: SparkSession, root: str) -> DataFrame:
    """Store the non-financial table as a dataset partitioned by country; per-country counts."""
    return datasets.write_dataset(read_table(spark, root, "nf_tr"), scratch_path(spark, "datasets", "nf_tr"))


WRITE_OBSERVATIONS_SQL = """
SELECT geo, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_null FROM nf_tr GROUP BY geo
"""


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    """Store the other-changes table (optional, skipped when empty) and read it back."""
    path = scratch_path(spark, "datasets", "f_oc")
    datasets.write_dataset(read_table(spark, root, "f_oc"), path, optional=True)
    return datasets.read_dataset(spark, path, observation_schema("f_oc"))


READ_OBSERVATIONS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM f_oc
"""


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Provider SDMX-CSV columns of the raw replies conformed to the observation layout."""
    decoded = sdmx_csv.decode_lines(sdmx_csv.payload_lines(read_table(spark, root, "payloads")))
    raw = decoded.where("valid").select(
        "payload_id",
        *[F.col(c).alias(c.upper()) for c in ("freq", "unit", "direct", "sector", "na_item", "s_adj", "geo")],
        F.col("_period").alias("TIME_PERIOD"),
        F.col("_obs").alias("OBS_VALUE"),
    )
    cols = [f.name for f in observation_schema("nf_tr").fields]
    return slices.conform_columns(raw, defaults={"dataset": None, "last_update": None}, keep=["payload_id", *cols])


def tidy_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw reply rows turned into long observation rows: quarter dates, numeric values, and
    the dataset and fetch time of the reply as provenance."""
    decoded = sdmx_csv.decode_lines(sdmx_csv.payload_lines(read_table(spark, root, "payloads")))
    raw = decoded.where("valid").select(
        *[F.col(c).alias(c.upper()) for c in ("freq", "unit", "direct", "sector", "na_item", "s_adj", "geo")],
        F.col("_period").alias("TIME_PERIOD"),
        F.col("_obs").alias("OBS_VALUE"),
        "dataset",
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss").alias("last_update"),
    )
    dims = ["freq", "unit", "direct", "sector", "na_item", "s_adj", "geo"]
    return slices.tidy_observations(raw, dims=dims)


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts, unserved requests and logged failures per dataset and status. The failure
    lines themselves are stored as a table of the run."""
    lines = store(scan_failure_log(spark, root), "failure_lines")
    return fetch_log.failure_report(read_table(spark, root, "fetch_events"), lines)


FAILURE_REPORT_SQL = f"""
WITH a AS (SELECT DISTINCT ON (event_id) * FROM fetch_events),
e AS (SELECT dataset, status, request_id, request_id NOT IN (SELECT request_id FROM a WHERE ok) AS lost FROM a WHERE NOT ok),
k AS (SELECT dataset, status, request_id, lost, 0 AS line FROM e
      UNION ALL SELECT dataset, status_code, NULL, NULL, 1 FROM ({SCAN_FAILURE_LOG_SQL}))
SELECT dataset, status, COUNT(*) FILTER (WHERE line = 0) AS failed, COUNT(DISTINCT request_id) AS requests,
       COUNT(DISTINCT request_id) FILTER (WHERE lost) AS unrecovered, CAST(SUM(line) AS BIGINT) AS lines
FROM k GROUP BY dataset, status
"""


def _quarantined(spark: SparkSession, decoded: DataFrame, id_col: str, name: str) -> DataFrame:
    """``decoded`` stored once, its rejected messages in their own table."""
    decoded = store(decoded, f"decoded_{name}")
    sdmx_xml.rejected(decoded, id_col).write.parquet(scratch_path(spark, "quarantine", name))
    return decoded


def decoded_messages(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """The delivered SDMX-ML data messages, of one dataset if given, decoded and stored; those
    that are not well-formed go to ``quarantine/sdmx_messages``."""
    messages = read_table(spark, root, "sdmx_messages")
    if dataset is not None:
        messages = messages.where(F.col("dataset") == dataset)
    return _quarantined(spark, sdmx_xml.decode_data(messages, read_table(spark, root, "codelists")), "message_id", "sdmx_messages")


def read_sdmx_structure_specific(spark: SparkSession, root: str) -> DataFrame:
    """Observations of the structure-specific messages, whose attributes are named per dataset."""
    return sdmx_xml.observations(decoded_messages(spark, root), sdmx_xml.STRUCTURE_SPECIFIC)


def read_sdmx_xml(spark: SparkSession, root: str) -> DataFrame:
    """Observations of every delivered SDMX-ML data message, generic or structure-specific."""
    return sdmx_xml.observations(decoded_messages(spark, root), sdmx_xml.GENERIC, sdmx_xml.STRUCTURE_SPECIFIC)


def decoded_structures(spark: SparkSession, root: str) -> DataFrame:
    """Dimensions and codes of every delivered structure message, one row per code, in the message's order.

    A message without dimensions gives one row without any. Those that are not well-formed go to
    ``quarantine/sdmx_structures``.
    """
    decoded = _quarantined(spark, sdmx_xml.decode_structures(read_table(spark, root, "sdmx_structures")), "structure_id", "sdmx_structures")
    rows = decoded.where(F.col("layout") == sdmx_xml.STRUCTURE)
    return rows.select("structure_id", "dataset", "dim", "dim_pos", "code", "code_pos", F.col("last_update").alias("prepared"))


def read_codelists(spark: SparkSession, root: str) -> DataFrame:
    """The code lists of every delivered structure message."""
    return decoded_structures(spark, root).where(F.col("dim").isNotNull())
