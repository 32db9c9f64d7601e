"""Jobs of the publication gate: anchors, gate rules and content fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sector_accounts.operators import quality as ops
from sector_accounts.plans.current_sql import CURRENT_F_BS_SQL, CURRENT_F_TR_SQL, CURRENT_NF_TR_SQL
from sector_accounts.plans.identity_checks import current
from sector_accounts.sources.tables import read_table


def anchor_row(spark: SparkSession, root: str) -> DataFrame:
    """The latest government net-lending rows that anchor a run's report."""
    return ops.anchor_row(current(spark, root, "nf_tr"), current(spark, root, "f_tr"))


ANCHOR_ROW_SQL = f"""
WITH nf AS ({CURRENT_NF_TR_SQL}), ft AS ({CURRENT_F_TR_SQL}),
a AS (SELECT geo, 'nf_b9' AS anchor, time, unit, direct AS side, s_adj, value FROM nf WHERE na_item = 'B9' AND sector = 'S13'
      UNION ALL
      SELECT geo, 'f_b9f', time, unit, finpos, NULL, value FROM ft WHERE na_item = 'B9F' AND sector = 'S13'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY geo, anchor ORDER BY time DESC NULLS LAST, unit DESC NULLS LAST,
                                   side DESC NULLS LAST, s_adj DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM a)
SELECT geo, anchor, time, unit, side, s_adj, value FROM r WHERE rn = 1
"""


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Six pass/fail rules per country deciding whether its data may be published.

    The verification run (``plans.report.run_verification``) fails on these rows after it has
    stored its report.
    """
    return ops.quality_gate(current(spark, root, "nf_tr"), current(spark, root, "f_tr"), current(spark, root, "f_bs"))


QUALITY_GATE_SQL = f"""
WITH nf AS ({CURRENT_NF_TR_SQL}), ft AS ({CURRENT_F_TR_SQL}), fb AS ({CURRENT_F_BS_SQL}),
anc AS ({ANCHOR_ROW_SQL}),
g AS (SELECT geo FROM nf UNION SELECT geo FROM ft UNION SELECT geo FROM fb),
w AS (SELECT g.geo,
        COALESCE((SELECT bool_or(value IS NOT NULL) FROM anc WHERE anc.geo = g.geo AND anchor = 'nf_b9'), false) AS anchor_nf,
        COALESCE((SELECT bool_or(value IS NOT NULL) FROM anc WHERE anc.geo = g.geo AND anchor = 'f_b9f'), false) AS anchor_f,
        COALESCE((SELECT bool_or(unit = 'CP_MEUR') FROM nf WHERE nf.geo = g.geo), true) AS nf_unit,
        COALESCE((SELECT bool_or(s_adj = 'NSA') FROM nf WHERE nf.geo = g.geo), true) AS nf_s_adj,
        COALESCE((SELECT bool_or(unit = 'MIO_EUR') FROM ft WHERE ft.geo = g.geo), true) AS f_tr_unit,
        COALESCE((SELECT bool_or(unit = 'MIO_EUR') FROM fb WHERE fb.geo = g.geo), true) AS f_bs_unit
      FROM g),
l AS (SELECT geo, CASE WHEN anchor_nf AND anchor_f AND nf_unit AND nf_s_adj AND f_tr_unit AND f_bs_unit THEN 0 ELSE 2 END AS status,
             unnest([{{'rule': 'anchor_nf', 'passed': anchor_nf}}, {{'rule': 'anchor_f', 'passed': anchor_f}},
                     {{'rule': 'nf_unit', 'passed': nf_unit}}, {{'rule': 'nf_s_adj', 'passed': nf_s_adj}},
                     {{'rule': 'f_tr_unit', 'passed': f_tr_unit}}, {{'rule': 'f_bs_unit', 'passed': f_bs_unit}}]) AS r
      FROM w)
SELECT geo, r.rule AS rule, r.passed AS passed, CAST(status AS INTEGER) AS status FROM l
"""


def sample_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """A checksum of the first hundred sorted rows of each country's non-financial data."""
    return ops.sample_fingerprint(read_table(spark, root, "nf_tr"))


SAMPLE_FINGERPRINT_SQL = """
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM nf_tr),
r AS (SELECT geo,
             ROW_NUMBER() OVER (PARTITION BY geo ORDER BY time NULLS FIRST, sector NULLS FIRST, na_item NULLS FIRST,
                 direct NULLS FIRST, unit NULLS FIRST, value NULLS FIRST, dataset NULLS FIRST, freq NULLS FIRST,
                 geo NULLS FIRST, last_update NULLS FIRST, s_adj NULLS FIRST) AS rk,
             concat_ws(',', COALESCE(dataset, ''), COALESCE(direct, ''), COALESCE(freq, ''), COALESCE(geo, ''),
                       COALESCE(last_update, ''), COALESCE(na_item, ''), COALESCE(s_adj, ''), COALESCE(sector, ''),
                       COALESCE(strftime(time, '%Y-%m-%d'), ''), COALESCE(unit, ''),
                       COALESCE(CAST(CAST(round_even(value, 6) AS DECIMAL(38,6)) AS VARCHAR), '')) || chr(10) AS line
      FROM t)
SELECT geo, COUNT(*) AS n_rows,
       sha256('dataset,direct,freq,geo,last_update,na_item,s_adj,sector,time,unit,value' || chr(10)
              || string_agg(line, '' ORDER BY rk)) AS sha256
FROM r WHERE rk <= 100 GROUP BY geo
"""
