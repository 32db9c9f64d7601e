"""The consumption equation of a stock-flow consistent model, estimated per country."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_accounts.functions.values import exact_sum
from sector_accounts.operators.model_tables import INSTRUMENTS, MODEL_VARIABLES, uses_variables
from sector_accounts.schemas import F_UNIT

#: Fewest quarters that two coefficients are estimated from.
FEWEST = 3


def least_squares(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Coefficients of the columns of ``x`` and the root mean squared residual; None if the fit is not unique.

    Columns are brought to one length first, so that their units have no say in whether they are independent.
    """
    lengths = np.linalg.norm(x, axis=0)
    if not lengths.all():
        return None
    scaled, _, rank, _ = np.linalg.lstsq(x / lengths, y, rcond=1e-10)
    if rank < x.shape[1]:
        return None
    return scaled / lengths, float(np.sqrt(np.mean((y - x / lengths @ scaled) ** 2)))


def household_wealth(f_bs: DataFrame) -> DataFrame:
    """Households' financial assets less liabilities per country and quarter; NULL where a value is missing."""
    rows = f_bs.where(
        (F.col("unit") == F_UNIT) & (F.col("sector") == "S14_S15") & F.col("na_item").isin(*INSTRUMENTS) & F.col("finpos").isin("ASS", "LIAB"))
    net = exact_sum(F.when(F.col("finpos") == "ASS", F.col("value")).otherwise(-F.col("value"))).cast("double")
    return rows.groupBy("geo", "time").agg(F.when(F.bool_and(F.col("value").isNotNull()), net).alias("wealth"))


def consumption_function(nf_tr: DataFrame, f_bs: DataFrame) -> DataFrame:
    """Household consumption explained by disposable income and by financial wealth at the quarter's start.

    Takes current rows with standard codes. Per country, ``a_income`` and ``a_wealth`` are fitted by least squares
    without a constant, over the quarters where all three amounts are known. They are NULL with fewer than three
    quarters or without a unique solution. A country's quarters are few, so one worker fits it at once.
    """
    flows = uses_variables(nf_tr, {name: MODEL_VARIABLES[name] for name in ("c", "yd_hh")})
    opening = household_wealth(f_bs).withColumn("time", F.add_months("time", 3))
    known = flows.join(opening, ["geo", "time"]).dropna(subset=["c", "yd_hh", "wealth"])
    countries = known.groupBy("geo").agg(F.array_sort(F.collect_list(F.struct("time", "c", "yd_hh", "wealth"))).alias("q"))

    @F.pandas_udf("a_income double, a_wealth double, rmse double")
    def fit(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [least_squares(c, np.stack([income, wealth], axis=1)) if len(c) >= FEWEST else None for c, income, wealth in zip(*part, strict=True)]
            yield pd.DataFrame([(None, None, None) if f is None else (*f[0], f[1]) for f in found], columns=["a_income", "a_wealth", "rmse"], dtype="float64")

    fitted = countries.withColumn("fit", fit("q.c", "q.yd_hh", "q.wealth"))
    return fitted.select("geo", F.size("q").cast("long").alias("n_quarters"), "fit.*")
