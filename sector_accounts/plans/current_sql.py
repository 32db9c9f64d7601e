"""Reference SQL of the current view of each observation table, used by other reference
queries as a common table expression."""

from __future__ import annotations

from sector_accounts.schemas import OBSERVATION_DIMENSIONS


def current_view_sql(table: str, spelling: str = "*") -> str:
    """The current view of a table, after its columns are spelled as the select list ``spelling`` says."""
    dims = ", ".join(OBSERVATION_DIMENSIONS[table])
    return f"""
    SELECT {dims}, time, value, dataset, last_update, n_rows FROM (
      SELECT {dims}, time,
             CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
             dataset, NULLIF(last_update, '') AS last_update,
             COUNT(*) OVER (PARTITION BY {dims}, time) AS n_rows,
             ROW_NUMBER() OVER (
               PARTITION BY {dims}, time
               ORDER BY NULLIF(last_update, '') IS NOT NULL DESC, NULLIF(last_update, '') DESC,
                        (value IS NOT NULL AND NOT isnan(value)) DESC,
                        CASE WHEN isnan(value) THEN NULL ELSE value END DESC,
                        dataset DESC NULLS LAST) AS rn
      FROM (SELECT {spelling} FROM {table})) WHERE rn = 1
    """


# The current view of each table: one row per series and quarter, latest stamp winning.
CURRENT_NF_TR_SQL = current_view_sql("nf_tr")
CURRENT_F_TR_SQL = current_view_sql("f_tr")
CURRENT_F_BS_SQL = current_view_sql("f_bs")
CURRENT_F_GL_SQL = current_view_sql("f_gl")
CURRENT_F_OC_SQL = current_view_sql("f_oc")
CURRENT_W2W_SQL = current_view_sql("w2w")
