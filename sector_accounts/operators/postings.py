"""Non-financial accounts built from order lines read as double-entry postings.

Each order line is one posting: the supplier side pays the amount and the part side
receives it, unless the posting is faulty (a returned full lot), in which case the
receipt is never booked. Country, quarter, sectors and item come from the line's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sector codes assigned to key remainders 0..4.
SECTOR_BY_REMAINDER = ("S11", "S12", "S13", "S14_S15", "S2")
# Country codes assigned to order-key remainders 0..2.
GEO_BY_REMAINDER = ("PL", "DE", "CZ")

AMOUNT_TYPE = "decimal(18,2)"


def _pick(codes: tuple[str, ...], key: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in codes]), (F.pmod(key, F.lit(len(codes))) + 1).cast("int"))


def postings(lineitem: DataFrame) -> DataFrame:
    """One posting per order line: geo, quarter, payer, payee, item, amount, faulty."""
    return lineitem.select(
        _pick(GEO_BY_REMAINDER, F.col("l_orderkey")).alias("geo"),
        F.trunc(F.col("l_shipdate").cast("date"), "quarter").alias("time"),
        _pick(SECTOR_BY_REMAINDER, F.col("l_suppkey")).alias("payer"),
        _pick(SECTOR_BY_REMAINDER, F.col("l_partkey")).alias("payee"),
        F.concat(F.lit("D"), F.col("l_linenumber").cast("string")).alias("na_item"),
        F.col("l_extendedprice").cast(AMOUNT_TYPE).alias("amount"),
        F.coalesce((F.col("l_quantity") == 50) & (F.col("l_returnflag") == "R"), F.lit(False)).alias("faulty"),
    )


def receipts_and_payments(lineitem: DataFrame) -> DataFrame:
    """Per (geo, time, na_item): the summed receipts and payments of all postings.

    Summed as conditional aggregates of the postings themselves, so the two legs of a
    posting are never materialised as separate rows.
    """
    p = postings(lineitem)
    return p.groupBy("geo", "time", "na_item").agg(
        F.coalesce(F.sum(F.when(~F.col("faulty"), F.col("amount"))), F.lit(0).cast(AMOUNT_TYPE)).alias("recv"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(AMOUNT_TYPE)).alias("paid"),
    )
