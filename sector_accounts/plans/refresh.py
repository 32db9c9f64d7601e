"""Jobs that keep the stored tables complete and up to date between full runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.operators import gaps, refresh
from sector_accounts.operators.current import current_rows
from sector_accounts.plans.current_sql import CURRENT_F_BS_SQL, CURRENT_F_GL_SQL, CURRENT_F_TR_SQL, current_view_sql
from sector_accounts.plans.ingest import decoded_structures
from sector_accounts.schemas import OBSERVATION_DIMENSIONS, observation_schema
from sector_accounts.sources import datasets, sdmx_csv
from sector_accounts.sources.tables import kept_path, read_table, store

#: Tables whose series report every quarter. Other volume changes are reported only where there are any.
REGULAR_TABLES = ("nf_tr", "f_tr", "f_bs", "f_gl")


def _upper_direction(nf_tr: DataFrame) -> DataFrame:
    return nf_tr.withColumn("direct", F.upper("direct"))


def gaps_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Series keys and periods to request again, since the stored series have holes there; the list is stored."""
    runs = []
    for name in REGULAR_TABLES:
        table = read_table(spark, root, name).where(F.col("freq") == "Q")
        runs.append(gaps.missing_runs(current_rows(_upper_direction(table) if name == "nf_tr" else table), name))
    return store(reduce(DataFrame.unionByName, runs), "gaps_to_refetch")


_VIEWS = {"nf_tr": current_view_sql("nf_tr", "* REPLACE (upper(direct) AS direct)"), "f_tr": CURRENT_F_TR_SQL, "f_bs": CURRENT_F_BS_SQL, "f_gl": CURRENT_F_GL_SQL}
_QUARTERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS t, [{', '.join(OBSERVATION_DIMENSIONS[name])}] AS key, year(time) * 4 + quarter(time) - 1 AS q, value FROM ({view}) WHERE freq = 'Q'"
    for name, view in _VIEWS.items()
)
GAPS_TO_REFETCH_SQL = f"""
WITH r AS MATERIALIZED ({_QUARTERS_SQL}),
s AS (SELECT t, key, unnest(range(min(q), max(q) + 1)) AS q FROM r GROUP BY t, key),
m AS (SELECT *, q - ROW_NUMBER() OVER (PARTITION BY t, key ORDER BY q) AS run FROM s ANTI JOIN (SELECT * FROM r WHERE value IS NOT NULL) USING (t, key, q))
SELECT t AS table_name, array_to_string(list_transform(key, lambda c: COALESCE(c, '')), '.') AS series_key,
       (min(q) // 4) || '-Q' || (min(q) % 4 + 1) AS start_period, (max(q) // 4) || '-Q' || (max(q) % 4 + 1) AS end_period, COUNT(*) AS n_quarters
FROM m GROUP BY t, key, run
"""


def refresh_codelists(spark: SparkSession, root: str) -> DataFrame:
    """Codes that came, stayed or went with the provider's latest structure messages.

    The updated code lists are stored as ``codelists``; messages that are not well-formed XML go to
    ``quarantine/sdmx_structures``.
    """
    agencies = read_table(spark, root, "sdmx_structures").select("structure_id", "agency")
    codelists = read_table(spark, root, "codelists")
    release = store(refresh.newest_release(decoded_structures(spark, root).join(agencies, "structure_id"), codelists), "code_release")
    store(refresh.updated_codelists(release, codelists), "codelists")
    return refresh.compare_codes(release, codelists)


def read_new_replies(spark: SparkSession, root: str) -> DataFrame:
    """Observations of every reply delivered so far, each reply being read once.

    Replies are a stream of files, ``payloads*.parquet``. What they hold is appended to a dataset that all runs over
    ``root`` share, and the stream's checkpoint beside it tells the next run, also after a stop, where to go on.
    """
    schema = read_table(spark, root, "payloads").schema
    replies = spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/payloads*.parquet")
    observations = sdmx_csv.observations(sdmx_csv.decode_lines(sdmx_csv.payload_lines(replies)))
    path = kept_path(spark, root, "replies", "observations")
    sink = observations.writeStream.format("parquet").option("checkpointLocation", kept_path(spark, root, "replies", "progress"))
    sink.trigger(availableNow=True).start(path).awaitTermination()
    return datasets.read_dataset(spark, path, observations.schema)


def refresh_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every replied observation beside the stored one, and which of them holds now.

    The whole table with new quarters added and changed values replaced is stored as ``nf_tr``.
    """
    delivered = _upper_direction(read_table(spark, root, "nf_tr"))
    compared = store(refresh.compare_replies(read_new_replies(spark, root), delivered), "compared_replies")
    columns = [f.name for f in observation_schema("nf_tr").fields]
    store(compared.select(*columns), "nf_tr", "geo")
    return compared.where(F.col("status").isNotNull()).select(*OBSERVATION_DIMENSIONS["nf_tr"], "time", "stored_value", "reply_value", "value", "status")
