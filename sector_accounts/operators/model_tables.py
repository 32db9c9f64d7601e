"""Tables that a stock-flow consistent model starts from, built from current observations:
the transactions and balance sheet matrices, the reconciled sector accounts and the
model's variables side by side.

Every table is one aggregation over the union of what it reads. Rows are first reduced to
a key, a name and a signed amount, so the shuffle carries nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_accounts.functions.values import exact_sum
from sector_accounts.schemas import F_UNIT, NF_UNIT, UNADJUSTED

INSTRUMENTS = tuple(f"F{i}" for i in range(1, 9))

# Columns of the two matrices and the sectors that they stand for.
MATRIX_SECTORS = {"nfc": "S11", "fc": "S12", "gov": "S13", "hh": "S14_S15", "rest": "S2"}

# Variables of the model table that one (item, sector) pair of the non-financial uses gives.
MODEL_VARIABLES = {"c": ("P31", "S14_S15"), "g": ("P3", "S13"), "i": ("P51G", "S1"), "yd_hh": ("B6G", "S14_S15"), "s_hh": ("B8G", "S14_S15")}

# Endings of the net lending variables, which exist for every sector.
SECTOR_ENDINGS = {"hh": "S14_S15", "nfc": "S11", "fc": "S12", "gov": "S13", "row": "S2", "tot": "S1"}


def standard_codes(df: DataFrame) -> DataFrame:
    """An observation table with its codes spelled alike: directions and entries in upper case,
    stock codes without their leading A, stock positions LE instead of S."""
    spelled = {
        "direct": F.upper("direct"),
        "na_item": F.regexp_replace("na_item", "^A", ""),
        "entry": F.upper(F.trim("entry")),
        "stock_flow_flag": F.when(F.col("stock_flow_flag") == "S", "LE").otherwise(F.col("stock_flow_flag")),
    }
    return df.withColumns({c: e for c, e in spelled.items() if c in df.columns})


def _national(nf_tr: DataFrame) -> DataFrame:
    return nf_tr.where((F.col("unit") == NF_UNIT) & (F.col("s_adj") == UNADJUSTED))


def _signed(df: DataFrame, side: str, plus: str, minus: str) -> DataFrame:
    """Rows on either side with their ``amount``: positive on ``plus``, negative on ``minus``,
    0 where the value is missing."""
    value = F.coalesce("value", F.lit(0.0))
    return df.where(F.col(side).isin(plus, minus)).withColumn("amount", F.when(F.col(side) == plus, value).otherwise(-value))


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first


def _sum_where(condition: Column) -> Column:
    """Exact sum of the amounts that meet the condition; NULL if none does."""
    return exact_sum(F.when(condition, F.col("amount")))


def stock_flow_matrices(nf_tr: DataFrame, f_tr: DataFrame, f_bs: DataFrame) -> DataFrame:
    """Items by sectors, per country and quarter, as sources less uses of funds and as assets
    less liabilities.

    Non-financial items count where both receipts and payments are reported. In consistent accounts
    every ``total`` is 0.
    """
    receipts = _signed(_national(nf_tr), "direct", "RECV", "PAID").withColumn("side", F.col("direct"))
    financial = [df.where((F.col("unit") == F_UNIT) & F.col("na_item").isin(*INSTRUMENTS)) for df in (f_tr, f_bs)]
    flows, stocks = _signed(financial[0], "finpos", "LIAB", "ASS"), _signed(financial[1], "finpos", "ASS", "LIAB")
    entries = _union(
        df.where(F.col("sector").isin(*MATRIX_SECTORS.values())).select("geo", "time", F.lit(matrix).alias("matrix"), F.col("na_item").alias("item"), "sector", "amount", side)
        for df, matrix, side in (
            (receipts, "transactions", F.col("side")),
            (flows, "transactions", F.lit(None).cast("string").alias("side")),
            (stocks, "balance_sheet", F.lit(None).cast("string").alias("side")),
        )
    )
    sums = {name: _sum_where(F.col("sector") == code) for name, code in MATRIX_SECTORS.items()}
    one_sided = F.bool_or(F.col("side") == "RECV") != F.bool_or(F.col("side") == "PAID")
    return (
        entries.groupBy("geo", "time", "matrix", "item")
        .agg(*[s.cast("double").alias(name) for name, s in sums.items()], exact_sum(F.col("amount")).cast("double").alias("total"), one_sided.alias("one_sided"))
        .where(F.col("one_sided").isNull() | ~F.col("one_sided"))
        .drop("one_sided")
    )


def sector_reconciliation(nf_tr: DataFrame, f_tr: DataFrame, f_bs: DataFrame, f_gl: DataFrame, f_oc: DataFrame) -> DataFrame:
    """Per country, quarter and sector: net lending against its financing, and the balance sheet
    at both ends of the quarter against what happened in between.

    The opening balance is the closing one of the quarter before by the calendar, not that of the row before.
    """
    position = {name: _signed(df.where(F.col("unit") == F_UNIT), "finpos", "ASS", "LIAB") for name, df in (("bs", f_bs), ("tr", f_tr), ("gl", f_gl), ("oc", f_oc))}
    plain = F.coalesce("value", F.lit(0.0))
    item = F.col("na_item")
    measures = {
        "b9": _national(nf_tr).where(item == "B9").withColumn("amount", plain),
        "b9f": f_tr.where((F.col("unit") == F_UNIT) & item.isin("B9F", "B9FX9")).withColumn("amount", plain),
        "closing": position["bs"].where(item.isin(*INSTRUMENTS)),
        "flow": position["tr"].where(item.isin(*INSTRUMENTS)),
        "reval": position["gl"].where(item.startswith("K7")),
        "other": position["oc"].where(item.rlike("^K[1-6]")),
    }
    rows = _union(df.select("geo", "time", "sector", F.lit(name).alias("measure"), "amount") for name, df in measures.items())
    sums = rows.groupBy("geo", "time", "sector").agg(*[_sum_where(F.col("measure") == name).alias(name) for name in measures])
    quarter_before = Window.partitionBy("geo", "sector").orderBy(F.year("time") * 12 + F.month("time")).rangeBetween(-3, -3)
    between = [F.coalesce(c, F.lit(0)) for c in ("flow", "reval", "other")]
    tied = sums.withColumn("opening", F.first("closing").over(quarter_before)).withColumns({
        "gap": F.col("b9") - F.col("b9f"),
        "residual": F.col("closing") - F.col("opening") - between[0] - between[1] - between[2],
    })
    amounts = ("b9", "b9f", "gap", "opening", "flow", "reval", "other", "closing", "residual")
    return tied.select("geo", "time", "sector", *[F.col(c).cast("double").alias(c) for c in amounts])


def _variables(rows: DataFrame, wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """The values of the wanted (item, sector) pairs as columns, one row per country and quarter that has any.

    Each is the value of one series, so the aggregation picks it; it sums nothing.
    """
    is_wanted = {name: (F.col("na_item") == item) & (F.col("sector") == sector) for name, (item, sector) in wanted.items()}
    variable = F.coalesce(*[F.when(c, F.lit(name)) for name, c in is_wanted.items()])
    return (
        rows.withColumn("variable", variable).where(F.col("variable").isNotNull())
        .groupBy("geo", "time").agg(*[F.max(F.when(F.col("variable") == name, F.col("value"))).alias(name) for name in wanted])
    )


def uses_variables(nf_tr: DataFrame, wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """Model variables that the uses side of the non-financial accounts gives, as columns."""
    return _variables(_national(nf_tr).where((F.col("freq") == "Q") & (F.col("direct") == "PAID")), wanted)


def model_dataset(nf_tr: DataFrame, f_tr: DataFrame) -> DataFrame:
    """The model's variables as columns, one row per country and quarter that has any of them."""
    uses = _national(nf_tr).where((F.col("freq") == "Q") & (F.col("direct") == "PAID"))
    net = f_tr.where((F.col("freq") == "Q") & (F.col("unit") == F_UNIT) & (F.col("finpos") == "NET") & (F.col("na_item") == "B9F"))
    wanted = MODEL_VARIABLES | {f"nl_{e}": ("B9", s) for e, s in SECTOR_ENDINGS.items()} | {f"nlf_{e}": ("B9F", s) for e, s in SECTOR_ENDINGS.items()}
    return _variables(_union(df.select("geo", "time", "na_item", "sector", "value") for df in (uses.where(F.col("na_item") != "B9F"), net)), wanted)
