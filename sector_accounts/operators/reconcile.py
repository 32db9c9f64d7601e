"""Whom-to-whom loans made to agree with the sector balance sheets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_accounts.schemas import F_UNIT

#: Largest relative gap between a creditor's loans and its target that counts as none.
CLOSE = 1e-6
ROUNDS = 1000


def fit_proportionally(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray | None:
    """``cells`` scaled by rows and columns in turn until their sums are ``rows`` and ``columns``, or
    None if that takes more than ``ROUNDS`` rounds. Empty cells stay empty."""
    for _ in range(ROUNDS):
        cells = cells * (rows / cells.sum(axis=1))[:, None]
        cells = cells * (columns / cells.sum(axis=0))
        if (abs(cells.sum(axis=1) - rows) <= CLOSE * rows).all():
            return cells
    return None


def _reconcile(creditors: list[str], debtors: list[str], loans: list[float], targets: dict[str, float | None]) -> tuple[str, list[float] | None]:
    """Status and reconciled loans of one country and quarter."""
    lenders, borrowers = sorted(set(creditors)), sorted(set(debtors))
    assets, debts = np.array([targets.get(f"ASS{s}") or 0.0 for s in lenders]), np.array([targets.get(f"LIAB{s}") or 0.0 for s in borrowers])
    if min(assets.min(), debts.min()) <= 0:
        return "no target", None
    at = [lenders.index(s) for s in creditors], [borrowers.index(s) for s in debtors]
    cells = np.zeros((len(assets), len(debts)))
    cells[at] = loans
    fitted = fit_proportionally(cells, assets, debts * (assets.sum() / debts.sum()))
    return ("open", None) if fitted is None else ("reconciled", fitted[at].tolist())


def w2w_reconciled(w2w: DataFrame, f_bs: DataFrame, instrument: str = "F4") -> DataFrame:
    """Loans between sectors whose totals match the balance sheets, from current rows with standard codes.

    The creditors' sums become their published assets; the debtors' published liabilities, scaled by one
    factor to the same total, become theirs. ``status`` holds for a whole country and quarter:
    ``no target`` if a published total is missing or not positive, ``open`` if no solution is found, else
    ``reconciled``. One country and quarter has at most as many cells as pairs of sectors; that is all that a
    worker solves at once.
    """
    cells = w2w.where(
        (F.col("instrument") == instrument) & (F.col("stock_flow_flag") == "LE") & (F.col("entry") == "A") & (F.col("unit") == F_UNIT) & (F.col("value") > 0)
    ).select("geo", "time", F.struct(F.col("ref_sector").alias("creditor"), F.col("cp_sector").alias("debtor"), F.col("value").alias("delivered")).alias("cell"))
    published = f_bs.where((F.col("na_item") == instrument) & (F.col("unit") == F_UNIT) & F.col("finpos").isin("ASS", "LIAB"))
    totals = published.groupBy("geo", "time", F.concat("finpos", "sector").alias("name")).agg(F.max("value").alias("value"))
    targets = totals.groupBy("geo", "time").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("targets"))
    tables = cells.groupBy("geo", "time").agg(F.array_sort(F.collect_list("cell")).alias("cells")).join(targets, ["geo", "time"], "left")

    @F.pandas_udf("status string, loans array<double>")
    def solve(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for part in parts:
            solved = [_reconcile(list(c), list(d), list(v), dict(t) if t else {}) for c, d, v, t in zip(*part, strict=True)]
            yield pd.DataFrame(solved, columns=["status", "loans"])

    solved = tables.withColumn("solved", solve("cells.creditor", "cells.debtor", "cells.delivered", "targets"))
    each = solved.select("geo", "time", F.posexplode("cells").alias("i", "cell"), "solved")
    return each.select("geo", "time", "cell.*", F.get("solved.loans", F.col("i")).alias("loan"), "solved.status")
