"""Jobs that select and reshape observation rows: series selectors, the standard
extracts, preferred units and codes, the loan panel and adjustment batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.operators import catalog, slices, stocks
from sector_accounts.sources.tables import read_table, store

# A selector as callers write them: dimension names in any case, codes with stray blanks,
# a wildcard for the adjustment and a dimension the table does not have.
EXAMPLE_SELECTOR = {"SECTOR": [" S13", "S11"], "na_item": ["B9", "D1"], "s_adj": "-", "colour": ["x"]}
EXAMPLE_START = "2010-01-01"
EXAMPLE_END = "2019-12-31"


def select_series(spark: SparkSession, root: str) -> DataFrame:
    """Government and corporate B9 and D1 rows of 2010 to 2019."""
    return slices.select_series(read_table(spark, root, "nf_tr"), EXAMPLE_SELECTOR, EXAMPLE_START, EXAMPLE_END)


SELECT_SERIES_SQL = """
SELECT * FROM nf_tr
WHERE sector IN ('S13', 'S11') AND na_item IN ('B9', 'D1') AND time BETWEEN DATE '2010-01-01' AND DATE '2019-12-31'
"""


def account_slices(spark: SparkSession, root: str) -> DataFrame:
    """The standard non-financial extract: two-sided items of residents plus B9 of all sectors."""
    two_sided = catalog.two_sided_items(read_table(spark, root, "series_catalog"))
    return slices.account_slices(read_table(spark, root, "nf_tr"), two_sided)


# The items that each financial table's extract holds.
FINANCIAL_ITEMS = {"f_tr": "^(F[1-8]|B9F|B9FX9)$", "f_bs": "^A?F", "f_gl": "^K7", "f_oc": "^K"}


def financial_slices(spark: SparkSession, root: str) -> DataFrame:
    """The standard extracts of the financial tables, each stored as its own dataset; an empty
    one of revaluations or other changes is not stored."""
    units = catalog.select_codes(read_table(spark, root, "codelists"))
    parts = []
    for name, items in FINANCIAL_ITEMS.items():
        part = slices.financial_slice(read_table(spark, root, name), units, items)
        if name in ("f_tr", "f_bs") or not part.isEmpty():
            part = store(part, name)
        parts.append(part.select(
            F.lit(name).alias("table_name"), "freq", "unit", "sector", "finpos", "na_item", "geo", "time", "value", "dataset", "last_update"))
    return slices.union_batches(*parts)


FINANCIAL_SLICES_SQL = """
WITH r AS (SELECT 'f_tr' AS table_name, * FROM f_tr WHERE regexp_full_match(na_item, 'F[1-8]|B9F|B9FX9')
           UNION ALL BY NAME SELECT 'f_bs' AS table_name, * FROM f_bs WHERE regexp_matches(na_item, '^A?F')
           UNION ALL BY NAME SELECT 'f_gl' AS table_name, * FROM f_gl WHERE na_item LIKE 'K7%'
           UNION ALL BY NAME SELECT 'f_oc' AS table_name, * FROM f_oc WHERE na_item LIKE 'K%'),
u AS (SELECT dataset, CASE WHEN bool_or(code = 'MIO_EUR') THEN 'MIO_EUR' WHEN bool_or(code = 'CP_MEUR') THEN 'CP_MEUR'
                           ELSE arg_min(code, code_pos) FILTER (WHERE code IS NOT NULL) END AS chosen
      FROM codelists WHERE dim = 'unit' GROUP BY dataset)
SELECT table_name, freq, unit, sector, finpos, na_item, geo, time, value, r.dataset, last_update
FROM r LEFT JOIN u ON r.dataset = u.dataset
WHERE freq = 'Q' AND sector IN ('S1', 'S11', 'S12', 'S13', 'S14_S15', 'S2') AND unit = COALESCE(chosen, 'MIO_EUR')
"""


def filter_preferred_units(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the non-financial rows in the preferred unit."""
    return slices.filter_preferred_units(read_table(spark, root, "nf_tr"))


FILTER_PREFERRED_UNITS_SQL = """
WITH r AS (SELECT *, CASE WHEN unit = 'CP_MEUR' THEN 0 WHEN unit = 'MIO_EUR' THEN 1
                          WHEN unit LIKE '%EUR%' THEN 2 ELSE 3 END AS rk FROM nf_tr),
b AS (SELECT geo, MIN(rk) AS best FROM r GROUP BY geo)
SELECT r.* EXCLUDE (rk) FROM r JOIN b ON r.geo IS NOT DISTINCT FROM b.geo WHERE r.rk = b.best OR b.best = 3
"""


def balancing_items(spark: SparkSession, root: str) -> DataFrame:
    """B9F, B9FX9 and B9X9F rows, NET positions preferred."""
    return slices.balancing_items(read_table(spark, root, "f_tr"))


BALANCING_ITEMS_SQL = """
WITH r AS (SELECT * FROM f_tr WHERE na_item IN ('B9F', 'B9FX9', 'B9X9F')),
n AS (SELECT geo, unit, sector, bool_or(finpos = 'NET') AS has_net FROM r GROUP BY ALL)
SELECT r.* FROM r JOIN n ON r.geo IS NOT DISTINCT FROM n.geo AND r.unit IS NOT DISTINCT FROM n.unit
                        AND r.sector IS NOT DISTINCT FROM n.sector
WHERE NOT n.has_net OR r.finpos = 'NET'
"""


def prefer_stock_codes(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows with AF codes only where a country mixes AF and F codes."""
    return stocks.prefer_stock_codes(read_table(spark, root, "f_bs"))


PREFER_STOCK_CODES_SQL = """
WITH k AS (SELECT geo, bool_or(na_item LIKE 'AF%') AND bool_or(na_item LIKE 'F%' AND na_item NOT LIKE 'FX%') AS mixed
           FROM f_bs GROUP BY geo)
SELECT f_bs.* FROM f_bs JOIN k ON f_bs.geo IS NOT DISTINCT FROM k.geo WHERE NOT k.mixed OR f_bs.na_item LIKE 'AF%'
"""


def w2w_panel(spark: SparkSession, root: str) -> DataFrame:
    """Resident-to-resident loan panel, stock positions LE preferred."""
    return slices.w2w_panel(read_table(spark, root, "w2w"))


W2W_PANEL_SQL = """
WITH r AS (SELECT * REPLACE (upper(trim(entry)) AS entry) FROM w2w
           WHERE instrument = 'F4' AND ref_sector IN ('S11','S12','S13','S14_S15')
             AND cp_sector IN ('S11','S12','S13','S14_S15') AND upper(trim(entry)) IN ('A', 'L')),
l AS (SELECT geo, bool_or(stock_flow_flag = 'LE') AS has_le FROM r GROUP BY geo)
SELECT r.geo, time, ref_sector, cp_sector, instrument, entry, stock_flow_flag, unit, value, dataset
FROM r JOIN l ON r.geo IS NOT DISTINCT FROM l.geo WHERE NOT l.has_le OR stock_flow_flag = 'LE'
"""


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Revaluations and other changes in volume appended into one adjustments table."""
    return slices.union_batches(read_table(spark, root, "f_gl"), read_table(spark, root, "f_oc"))


UNION_BATCHES_SQL = "SELECT * FROM f_gl UNION ALL BY NAME SELECT * FROM f_oc"
