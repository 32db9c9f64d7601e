"""Jobs that build the tables of a stock-flow consistent model from current observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.operators import catalog, consumption, flow_of_funds, model_tables, reconcile, revisions, slices
from sector_accounts.operators.current import current_rows
from sector_accounts.plans.current_sql import CURRENT_F_GL_SQL, CURRENT_F_OC_SQL, CURRENT_F_TR_SQL, current_view_sql
from sector_accounts.plans.ingest import decoded_messages
from sector_accounts.sources import sdmx_xml
from sector_accounts.sources.tables import read_table, store


def _current(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Current rows of tables whose codes are first spelled alike, those of an item and quarter together, as they are summed next."""
    tables = [model_tables.standard_codes(read_table(spark, root, name)) for name in names]
    return [current_rows(t, together=[c for c in ("geo", "na_item", "instrument", "time") if c in t.columns]) for t in tables]


def _stored_unless_empty(df: DataFrame, name: str) -> DataFrame:
    return df if df.isEmpty() else store(df, name)


# Views with codes spelled alike, taken before the current rows are chosen.
_NF = current_view_sql("nf_tr", "* REPLACE (upper(direct) AS direct)")
_BS = current_view_sql("f_bs", "* REPLACE (regexp_replace(na_item, '^A', '') AS na_item)")


def stock_flow_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and balance sheet matrices, items by sectors, per country and quarter."""
    return model_tables.stock_flow_matrices(*_current(spark, root, "nf_tr", "f_tr", "f_bs"))


STOCK_FLOW_MATRICES_SQL = f"""
WITH nf AS ({_NF}), tr AS ({CURRENT_F_TR_SQL}), bs AS ({_BS}),
e AS (SELECT geo, time, 'transactions' AS matrix, na_item AS item, sector, direct AS side,
             CASE direct WHEN 'RECV' THEN 1 ELSE -1 END * COALESCE(value, 0) AS v
      FROM nf WHERE unit = 'CP_MEUR' AND s_adj = 'NSA' AND direct IN ('RECV', 'PAID')
      UNION ALL SELECT geo, time, 'transactions', na_item, sector, 'both', CASE finpos WHEN 'LIAB' THEN 1 ELSE -1 END * COALESCE(value, 0)
      FROM tr WHERE unit = 'MIO_EUR' AND na_item SIMILAR TO 'F[1-8]' AND finpos IN ('ASS', 'LIAB')
      UNION ALL SELECT geo, time, 'balance_sheet', na_item, sector, 'both', CASE finpos WHEN 'ASS' THEN 1 ELSE -1 END * COALESCE(value, 0)
      FROM bs WHERE unit = 'MIO_EUR' AND na_item SIMILAR TO 'F[1-8]' AND finpos IN ('ASS', 'LIAB'))
SELECT geo, time, matrix, item, round(SUM(v) FILTER (WHERE sector = 'S11'), 6) AS nfc, round(SUM(v) FILTER (WHERE sector = 'S12'), 6) AS fc,
       round(SUM(v) FILTER (WHERE sector = 'S13'), 6) AS gov, round(SUM(v) FILTER (WHERE sector = 'S14_S15'), 6) AS hh,
       round(SUM(v) FILTER (WHERE sector = 'S2'), 6) AS rest, round(SUM(v), 6) AS total
FROM e WHERE sector IN ('S11', 'S12', 'S13', 'S14_S15', 'S2') GROUP BY geo, time, matrix, item
HAVING COUNT(DISTINCT side) = 2 OR MIN(side) = 'both'
"""


def sector_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Net lending, financing and the change in the balance sheet per country, quarter and sector, stored."""
    return store(model_tables.sector_reconciliation(*_current(spark, root, "nf_tr", "f_tr", "f_bs", "f_gl", "f_oc")), "sector_reconciliation")


SECTOR_RECONCILIATION_SQL = f"""
WITH nf AS ({_NF}), tr AS ({CURRENT_F_TR_SQL}), bs AS ({_BS}), gl AS ({CURRENT_F_GL_SQL}), oc AS ({CURRENT_F_OC_SQL}),
m AS (SELECT geo, time, sector, 'b9' AS m, value FROM nf WHERE na_item = 'B9' AND unit = 'CP_MEUR' AND s_adj = 'NSA'
      UNION ALL SELECT geo, time, sector, 'b9f', value FROM tr WHERE na_item IN ('B9F', 'B9FX9') AND unit = 'MIO_EUR'
      UNION ALL SELECT geo, time, sector, k, CASE finpos WHEN 'ASS' THEN value ELSE -value END FROM (
        SELECT 'closing' AS k, * FROM bs WHERE na_item SIMILAR TO 'F[1-8]' UNION ALL SELECT 'flow', * FROM tr WHERE na_item SIMILAR TO 'F[1-8]'
        UNION ALL SELECT 'reval', * FROM gl WHERE na_item LIKE 'K7%' UNION ALL SELECT 'other', * FROM oc WHERE na_item SIMILAR TO 'K[1-6].*')
      WHERE unit = 'MIO_EUR' AND finpos IN ('ASS', 'LIAB')),
s AS (PIVOT (SELECT geo, time, sector, m, COALESCE(value, 0) AS v FROM m) ON m IN ('b9', 'b9f', 'closing', 'flow', 'reval', 'other') USING SUM(v))
SELECT s.geo, s.time, s.sector, round(s.b9, 6) AS b9, round(s.b9f, 6) AS b9f, round(s.b9 - s.b9f, 6) AS gap, round(o.closing, 6) AS opening,
       round(s.flow, 6) AS flow, round(s.reval, 6) AS reval, round(s.other, 6) AS other, round(s.closing, 6) AS closing,
       round(s.closing - o.closing - COALESCE(s.flow, 0) - COALESCE(s.reval, 0) - COALESCE(s.other, 0), 6) AS residual
FROM s LEFT JOIN s AS o ON o.geo = s.geo AND o.sector = s.sector AND o.time = s.time - INTERVAL 3 MONTH
"""


def model_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The model's variables side by side, one row per country and quarter, stored."""
    return store(model_tables.model_dataset(*_current(spark, root, "nf_tr", "f_tr")), "model_dataset")


_ENDINGS = {"hh": "S14_S15", "nfc": "S11", "fc": "S12", "gov": "S13", "row": "S2", "tot": "S1"}
_VARIABLES_SQL = ", ".join(
    f"MAX(value) FILTER (WHERE na_item = '{item}' AND sector = '{sector}') AS {name}"
    for name, item, sector in [
        ("c", "P31", "S14_S15"), ("g", "P3", "S13"), ("i", "P51G", "S1"), ("yd_hh", "B6G", "S14_S15"), ("s_hh", "B8G", "S14_S15"),
        *((f"nl_{e}", "B9", s) for e, s in _ENDINGS.items()), *((f"nlf_{e}", "B9F", s) for e, s in _ENDINGS.items()),
    ]
)
MODEL_DATASET_SQL = f"""
WITH r AS (SELECT geo, time, na_item, sector, value FROM ({_NF})
           WHERE freq = 'Q' AND unit = 'CP_MEUR' AND s_adj = 'NSA' AND direct = 'PAID'
             AND (na_item || ' ' || sector IN ('P31 S14_S15', 'P3 S13', 'P51G S1', 'B6G S14_S15', 'B8G S14_S15') OR na_item = 'B9')
           UNION ALL SELECT geo, time, na_item, sector, value FROM ({CURRENT_F_TR_SQL})
           WHERE freq = 'Q' AND unit = 'MIO_EUR' AND finpos = 'NET' AND na_item = 'B9F')
SELECT geo, time, {_VARIABLES_SQL} FROM r WHERE sector IN ('S1', 'S11', 'S12', 'S13', 'S14_S15', 'S2') GROUP BY geo, time
"""


def consumption_function(spark: SparkSession, root: str) -> DataFrame:
    """How household consumption follows disposable income and wealth, per country."""
    return consumption.consumption_function(*_current(spark, root, "nf_tr", "f_bs"))


# The normal equations solved by hand; countries whose two columns depend on each other don't occur here.
CONSUMPTION_FUNCTION_SQL = f"""
WITH m AS (SELECT geo, time, c, yd_hh AS y FROM ({MODEL_DATASET_SQL}) WHERE c IS NOT NULL AND yd_hh IS NOT NULL),
w AS (SELECT geo, time + INTERVAL 3 MONTH AS time, SUM(CASE finpos WHEN 'ASS' THEN value ELSE -value END) AS w FROM ({_BS})
      WHERE unit = 'MIO_EUR' AND sector = 'S14_S15' AND na_item SIMILAR TO 'F[1-8]' AND finpos IN ('ASS', 'LIAB')
      GROUP BY geo, time HAVING COUNT(*) = COUNT(value)),
q AS (SELECT * FROM m JOIN w USING (geo, time)),
s AS (SELECT geo, COUNT(*) AS n, SUM(y * y) AS yy, SUM(w * w) AS ww, SUM(y * w) AS yw, SUM(c * y) AS cy, SUM(c * w) AS cw FROM q GROUP BY geo),
f AS (SELECT geo, n, CASE WHEN n >= 3 THEN (cy * ww - cw * yw) / (yy * ww - yw * yw) END AS a, CASE WHEN n >= 3 THEN (cw * yy - cy * yw) / (yy * ww - yw * yw) END AS b FROM s)
SELECT geo, n AS n_quarters, a AS a_income, b AS a_wealth, sqrt(AVG((c - a * y - b * w) ** 2)) AS rmse FROM q JOIN f USING (geo) GROUP BY ALL
"""


def balanced_flow_of_funds(spark: SparkSession, root: str) -> DataFrame:
    """Financial transactions that close over sectors and instruments, stored."""
    return store(flow_of_funds.balanced_flow_of_funds(*_current(spark, root, "nf_tr", "f_tr")), "balanced_flow_of_funds")


def revision_analysis(spark: SparkSession, root: str) -> DataFrame:
    """How much published non-financial figures change after their first release, per series."""
    return revisions.revision_analysis(read_table(spark, root, "nf_tr"))


REVISION_ANALYSIS_SQL = """
WITH v AS (SELECT * EXCLUDE (value, dataset), MAX(value) AS value FROM nf_tr
           WHERE last_update <> '' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
q AS (SELECT * EXCLUDE (value, last_update), COUNT(*) AS n, round(arg_max(value, last_update) - arg_min(value, last_update), 6) AS r
      FROM v GROUP BY ALL HAVING COUNT(*) > 1)
SELECT freq, unit, direct, sector, na_item, s_adj, geo, COUNT(*) AS n_quarters, COUNT(*) FILTER (WHERE r <> 0) AS n_revised, MAX(n) AS max_vintages,
       round(SUM(r), 6) / COUNT(*) AS mean_revision, round(SUM(abs(r)), 6) / COUNT(*) AS mean_abs_revision, MAX(abs(r)) AS max_abs_revision
FROM q GROUP BY freq, unit, direct, sector, na_item, s_adj, geo
"""


def w2w_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Whom-to-whom loans whose totals match the published balance sheets."""
    return reconcile.w2w_reconciled(*_current(spark, root, "w2w", "f_bs"))


def balancing_items_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Financial net lending of every country, from the transactions table or else from separately
    pulled replies; stored unless there is none."""
    replies = sdmx_xml.observations(decoded_messages(spark, root, "NASQ_10_F_TR"), sdmx_xml.STRUCTURE_SPECIFIC)
    return _stored_unless_empty(slices.balancing_items_with_fallback(read_table(spark, root, "f_tr"), replies), "balancing_items")


def loan_panel_from_replies(spark: SparkSession, root: str) -> DataFrame:
    """The resident-to-resident loan panel from the whom-to-whom replies, stored unless it is empty.

    Which dimension plays which role is read from the dataset's code lists, a handful of rows.
    """
    replies = sdmx_xml.observations(decoded_messages(spark, root, "QSA"), sdmx_xml.GENERIC, sdmx_xml.STRUCTURE_SPECIFIC)
    lists = read_table(spark, root, "codelists").where(F.col("dataset") == "QSA")
    roles = {r.role: r.dim for r in catalog.infer_dimension_roles(lists).collect()}
    return _stored_unless_empty(slices.w2w_panel(slices.reply_panel(replies, roles)), "loan_panel")
