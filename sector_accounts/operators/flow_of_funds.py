"""Financial transactions changed as little as possible until they close."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_accounts.functions.values import exact_sum
from sector_accounts.operators.model_tables import INSTRUMENTS, MATRIX_SECTORS, uses_variables
from sector_accounts.schemas import F_UNIT

#: Weight of an entry that lacks a value: it takes up gaps before any reported figure moves.
UNKNOWN = 1e6


def close(entries: np.ndarray, weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``entries`` with the least weighted squared change after which each row sums to 0 and each column to ``columns``.

    ``columns`` must sum to 0. At the least change, an entry moves by its weight times the sum of a number of its row
    and one of its column. These numbers solve a linear system; one of them is free and set to 0.
    """
    n = len(entries)
    system = np.block([[np.diag(weights.sum(axis=1)), weights], [weights.T, np.diag(weights.sum(axis=0))]])[:-1, :-1]
    for _ in range(2):  # the second pass takes away what rounding left over
        open_ = np.concatenate([-entries.sum(axis=1), columns - entries.sum(axis=0)])[:-1]
        moves = np.append(np.linalg.solve(system, open_), 0.0)
        entries = entries + weights * (moves[:n, None] + moves[n:])
    return entries


def balanced_flow_of_funds(nf_tr: DataFrame, f_tr: DataFrame) -> DataFrame:
    """Each sector's net sources by instrument, as ``delivered`` and ``balanced``, from current rows with standard codes.

    Balanced entries sum to 0 over the sectors of an instrument, and over the instruments to minus the sector's net
    lending, whose own discrepancy is shared equally by the five sectors. Quarters without a known net lending of all
    five are left out. A quarter has at most eight instruments and five sectors; that is all that is solved at once.
    """
    rows = f_tr.where(
        (F.col("unit") == F_UNIT) & F.col("na_item").isin(*INSTRUMENTS) & F.col("finpos").isin("ASS", "LIAB") & F.col("sector").isin(*MATRIX_SECTORS.values()))
    amount = F.when(F.col("finpos") == "LIAB", F.col("value")).otherwise(-F.col("value"))
    of = [F.col("sector") == code for code in MATRIX_SECTORS.values()]
    items = rows.groupBy("geo", "time", F.col("na_item").alias("item")).agg(
        F.array(*[F.coalesce(exact_sum(F.when(s, amount)).cast("double"), F.lit(0.0)) for s in of]).alias("delivered"),
        F.array(*[F.coalesce(F.bool_or(s & F.col("value").isNull()), F.lit(False)) for s in of]).alias("gap"),
    )
    quarters = items.groupBy("geo", "time").agg(F.array_sort(F.collect_list(F.struct("item", "delivered", "gap"))).alias("items"))
    lending = uses_variables(nf_tr, {name: ("B9", code) for name, code in MATRIX_SECTORS.items()}).dropna()
    both = quarters.join(lending.select("geo", "time", F.array(*MATRIX_SECTORS).alias("lending")), ["geo", "time"])

    @F.pandas_udf("array<array<double>>")
    def balance(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for part in parts:
            closed = []
            for delivered, gap, net in zip(*part, strict=True):
                entries = np.stack(list(delivered))
                weights = np.where(np.stack(list(gap)), UNKNOWN, 1 + abs(entries))
                closed.append(close(entries, weights, net.mean() - net).tolist())
            yield pd.Series(closed, dtype="object")

    solved = both.withColumn("balanced", balance("items.delivered", "items.gap", "lending"))
    each = solved.select("geo", "time", F.posexplode("items").alias("i", "item"), "balanced")
    sectors = F.array(*[F.lit(name) for name in MATRIX_SECTORS])
    entry = F.explode(F.arrays_zip(sectors.alias("sector"), F.col("item.delivered").alias("delivered"), F.get("balanced", F.col("i")).alias("balanced")))
    flat = each.select("geo", "time", "item.item", entry.alias("entry"))
    # Adding 0 turns a rounded -0 into 0.
    return flat.select("geo", "time", "item", "entry.sector", *[(F.round(f"entry.{c}", 3) + 0.0).alias(c) for c in ("delivered", "balanced")])
