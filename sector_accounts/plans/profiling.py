"""Jobs that profile and validate the delivered observation tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.operators import current as current_ops
from sector_accounts.operators import profile
from sector_accounts.schemas import OBSERVATION_DIMENSIONS, OBSERVATION_TABLES, PROVIDER_TABLES, observation_schema
from sector_accounts.sources.tables import read_table, scratch_path


def _tables(spark: SparkSession, root: str, names=OBSERVATION_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage per observation table and country."""
    parts = [
        profile.coverage(df, name, "ref_sector" if name == "w2w" else "sector")
        for name, df in _tables(spark, root).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _coverage_sql() -> str:
    parts = []
    for t in OBSERVATION_TABLES:
        sec = "ref_sector" if t == "w2w" else "sector"
        parts.append(
            f"""SELECT '{t}' AS table_name, geo, COUNT(*) AS n_rows,
                   {len(observation_schema(t).fields)}::INTEGER AS n_columns,
                   strftime(MIN(time), '%Y') || 'Q' || quarter(MIN(time)) AS first_quarter,
                   strftime(MAX(time), '%Y') || 'Q' || quarter(MAX(time)) AS last_quarter,
                   COUNT(DISTINCT {sec}) AS n_sectors,
                   list_sort(list_distinct(list(unit) FILTER (WHERE unit IS NOT NULL))) AS units
                FROM {t} GROUP BY geo"""
        )
    return "\nUNION ALL\n".join(parts)


COVERAGE_SQL = _coverage_sql()


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent units, sectors and adjustments of the non-financial table."""
    return profile.value_counts(read_table(spark, root, "nf_tr"), ["unit", "sector", "s_adj"])


VALUE_COUNTS_SQL = """
WITH l AS (SELECT 'unit' AS column_name, unit AS value FROM nf_tr
           UNION ALL SELECT 'sector', sector FROM nf_tr
           UNION ALL SELECT 's_adj', s_adj FROM nf_tr),
c AS (SELECT column_name, value, COUNT(*) AS n FROM l GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n FROM r WHERE rank <= 5
"""


def distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    """The items of the non-financial table with their row, country and sector counts."""
    return profile.distinct_codes(read_table(spark, root, "nf_tr"))


DISTINCT_CODES_SQL = """
SELECT na_item, COUNT(*) AS n_rows, COUNT(DISTINCT geo) AS n_geos, COUNT(DISTINCT sector) AS n_sectors
FROM nf_tr GROUP BY na_item ORDER BY na_item
"""


def provider_last_update(spark: SparkSession, root: str) -> DataFrame:
    """The provider's latest release stamp per dataset and country."""
    return profile.provider_last_update(_tables(spark, root))


_STAMPS = "\nUNION ALL\n".join(f"SELECT dataset, geo, last_update FROM {t}" for t in OBSERVATION_TABLES)
PROVIDER_LAST_UPDATE_SQL = f"""
SELECT dataset, geo, MAX(NULLIF(last_update, '')) AS last_update FROM ({_STAMPS}) GROUP BY dataset, geo
"""


def sector_universe(spark: SparkSession, root: str) -> DataFrame:
    """Sectors on either side of the whom-to-whom panel, per country."""
    return profile.sector_universe(read_table(spark, root, "w2w"))


SECTOR_UNIVERSE_SQL = """
WITH s AS (SELECT DISTINCT geo, sector FROM (SELECT geo, ref_sector AS sector FROM w2w
                                            UNION ALL SELECT geo, cp_sector FROM w2w) WHERE sector IS NOT NULL)
SELECT geo, sector, COUNT(*) OVER (PARTITION BY geo) AS n_sectors FROM s
"""


def observation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and conflicting series-quarters per table and country.

    The rows of every conflicting series-quarter are stored for review below the shared
    folder (``quarantine/conflicts/<table>``), and so are the summaries per country, which
    are returned.
    """
    paths = {name: scratch_path(spark, "profiles", "conflicts", name) for name in OBSERVATION_TABLES}

    def check(name: str) -> None:
        df, dims = read_table(spark, root, name), OBSERVATION_DIMENSIONS[name]
        current_ops.conflicting_rows(df, dims).write.parquet(scratch_path(spark, "quarantine", "conflicts", name))
        current_ops.conflict_summary(current_ops.conflict_series(df, dims), name).write.parquet(paths[name])

    # The tables are independent, so a small table's jobs fill cores that a large one leaves idle.
    with ThreadPoolExecutor(max_workers=len(paths)) as pool:
        list(pool.map(check, paths))
    return spark.read.parquet(*paths.values())


def _conflicts_sql() -> str:
    parts = []
    for t in OBSERVATION_TABLES:
        dims = ", ".join(OBSERVATION_DIMENSIONS[t])
        parts.append(
            f"""SELECT '{t}' AS table_name, geo, SUM(n) AS n_rows, SUM(nd) AS n_distinct,
                       COUNT(*) AS n_series_quarters, COUNT(*) FILTER (WHERE lo < hi) AS n_conflicting,
                       MAX(hi - lo) FILTER (WHERE lo < hi) AS max_spread
                FROM (SELECT {dims}, time, SUM(c) AS n, COUNT(*) AS nd, MIN(v) AS lo, MAX(v) AS hi
                      FROM (SELECT {dims}, time, v, dataset, last_update, COUNT(*) AS c
                            FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM {t})
                            GROUP BY ALL)
                      GROUP BY ALL)
                GROUP BY geo"""
        )
    return "\nUNION ALL\n".join(parts)


OBSERVATION_CONFLICTS_SQL = _conflicts_sql()


def schema_checks(spark: SparkSession, root: str) -> DataFrame:
    """Structural checks per country."""
    t = _tables(spark, root, ("nf_tr", "f_tr", "f_bs"))
    return profile.schema_checks(t["nf_tr"], t["f_tr"], t["f_bs"])


SCHEMA_CHECKS_SQL = """
WITH g AS (SELECT geo FROM nf_tr UNION SELECT geo FROM f_tr UNION SELECT geo FROM f_bs),
k AS (SELECT geo, CASE WHEN bool_and(na_item LIKE 'AF%') THEN 'af_only'
                       WHEN bool_or(na_item LIKE 'AF%') THEN 'mixed' ELSE 'f_only' END AS stock_codes
      FROM f_bs GROUP BY geo),
b AS (SELECT geo, bool_or(na_item = 'B9F') AS has_b9f FROM f_tr GROUP BY geo)
SELECT g.geo, true AS nf_columns_ok, true AS f_columns_ok, true AS no_time_period,
       COALESCE(k.stock_codes, 'none') AS stock_codes, COALESCE(b.has_b9f, false) AS has_b9f
FROM g LEFT JOIN k ON g.geo IS NOT DISTINCT FROM k.geo LEFT JOIN b ON g.geo IS NOT DISTINCT FROM b.geo
"""


def time_geo_check(spark: SparkSession, root: str) -> DataFrame:
    """Per provider table: quarterly periods, and countries against the code list."""
    return profile.time_geo_check(_tables(spark, root, PROVIDER_TABLES), read_table(spark, root, "codelists"))


def _time_geo_sql() -> str:
    parts = []
    for t in PROVIDER_TABLES:
        parts.append(
            f"""SELECT '{t}' AS table_name,
                  (SELECT COALESCE(bool_and(day(time) = 1 AND month(time) IN (1, 4, 7, 10)), true)
                   FROM {t} WHERE time IS NOT NULL) AS quarterly,
                  (SELECT COUNT(*) FROM (SELECT DISTINCT code FROM codelists
                       WHERE dim = 'geo' AND code IS NOT NULL AND dataset IN (SELECT dataset FROM {t})
                       EXCEPT SELECT geo FROM {t})) AS n_missing,
                  (SELECT COUNT(*) FROM (SELECT DISTINCT geo FROM {t} WHERE geo IS NOT NULL
                       EXCEPT SELECT code FROM codelists
                       WHERE dim = 'geo' AND code IS NOT NULL AND dataset IN (SELECT dataset FROM {t}))) AS n_unexpected"""
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, n_missing = 0 AND n_unexpected = 0 AS geos_ok FROM ({body})"


TIME_GEO_CHECK_SQL = _time_geo_sql()
