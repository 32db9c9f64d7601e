"""Structure metadata: code lists, the provider's series catalog and what to request.

Code lists are small (dimensions times codes) but the geo list grows with the number of
countries, so every choice here is an aggregate over the lists, joined back; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sector_accounts.functions.codes import parse_series_key


def two_sided_items(catalog: DataFrame, dataset: str = "NASQ_10_NF_TR") -> DataFrame:
    """(geo, na_item) offered with both a RECV and a PAID key among quarterly series whose
    adjustment is NSA or absent. Unparseable keys are ignored; repeated keys count once."""
    parts = catalog.where(F.col("dataset") == dataset).select(parse_series_key("series_key").alias("p"))
    p = F.col("p")
    keys = parts.where(
        p.isNotNull()
        & (p.getItem("freq") == "Q")
        & (p.getItem("s_adj").isNull() | (p.getItem("s_adj") == "NSA"))
    ).select(
        p.getItem("geo").alias("geo"),
        p.getItem("na_item").alias("na_item"),
        p.getItem("direct").alias("direct"),
    )
    return (
        keys.groupBy("geo", "na_item")
        .agg(F.max(F.col("direct") == "RECV").alias("_r"), F.max(F.col("direct") == "PAID").alias("_p"))
        .where(F.col("_r") & F.col("_p"))
        .select("geo", "na_item")
    )


# Role signatures: a dimension plays the role when its codes include any one of the sets.
ROLE_SIGNATURES: dict[str, tuple[tuple[str, ...], ...]] = {
    "instrument": (("F4",),),
    "entry": (("A", "L"), ("ASS", "LIAB")),
    "stock_flow": (("LE",), ("S", "F")),
    "consolidation": (("N",), ("NC",)),
}
RESIDENT_SIGNATURE = ("S11", "S12", "S13", "S14_S15")


def infer_dimension_roles(codelists: DataFrame) -> DataFrame:
    """Per dataset, the first dimension (in key order) playing each role; reference and
    counterpart sector are the first and second dimensions listing every resident sector."""
    dims = (
        codelists.where(F.col("code").isNotNull())
        .groupBy("dataset", "dim", "dim_pos")
        .agg(F.collect_set("code").alias("codes"))
    )

    def has_all(codes: Sequence[str]):
        return F.forall(F.array(*[F.lit(c) for c in codes]), lambda x: F.array_contains(F.col("codes"), x))

    roles = []
    for role, sigs in ROLE_SIGNATURES.items():
        cond = None
        for sig in sigs:
            c = has_all(sig)
            cond = c if cond is None else (cond | c)
        roles.append(F.when(cond, F.lit(role)))
    tagged = dims.select(
        "dataset",
        "dim",
        "dim_pos",
        F.filter(F.array(*roles), lambda r: r.isNotNull()).alias("roles"),
        has_all(RESIDENT_SIGNATURE).alias("_sectors"),
    )
    firsts = (
        tagged.select("dataset", "dim", "dim_pos", F.explode("roles").alias("role"))
        .groupBy("dataset", "role")
        .agg(F.min(F.struct("dim_pos", "dim")).alias("_m"))
        .select("dataset", "role", F.col("_m.dim").alias("dim"), F.col("_m.dim_pos").alias("dim_pos"))
    )
    w = Window.partitionBy("dataset").orderBy("dim_pos", "dim")
    sectors = (
        tagged.where("_sectors")
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= 2)
        .select(
            "dataset",
            F.when(F.col("_n") == 1, "ref_sector").otherwise("cp_sector").alias("role"),
            "dim",
            "dim_pos",
        )
    )
    return firsts.unionByName(sectors)


def select_codes(codelists: DataFrame, max_instruments: int = 40) -> DataFrame:
    """Per dataset with a unit dimension: the preferred unit (MIO_EUR, then CP_MEUR, then the
    first listed) and up to ``max_instruments`` financial instrument codes in list order."""
    units = codelists.where(F.col("dim") == "unit").groupBy("dataset").agg(
        F.max(F.col("code") == "MIO_EUR").alias("_mio"),
        F.max(F.col("code") == "CP_MEUR").alias("_cp"),
        F.min(F.when(F.col("code").isNotNull(), F.struct("code_pos", "code"))).alias("_first"),
    ).select(
        "dataset",
        F.when(F.col("_mio"), "MIO_EUR").when(F.col("_cp"), "CP_MEUR").otherwise(F.col("_first.code")).alias("unit"),
    )
    f_codes = (
        codelists.where((F.col("dim") == "na_item") & F.col("code").startswith("F"))
        .groupBy("dataset")
        .agg(F.array_sort(F.collect_list(F.struct("code_pos", "code"))).alias("_c"))
        .select("dataset", F.slice(F.transform("_c", lambda x: x["code"]), 1, max_instruments).alias("f_codes"))
    )
    return units.join(f_codes, "dataset", "left").select(
        "dataset", "unit", F.coalesce("f_codes", F.array().cast("array<string>")).alias("f_codes")
    )


def invalid_codes(df: DataFrame, codelists: DataFrame, dims: Sequence[str], max_allowed: int = 8) -> DataFrame:
    """Codes used in ``df`` that their dimension's code list does not allow.

    Usage is counted per series first, so that codes are taken apart once a series and not once
    a row, then per (dataset, dim, code), before any join. A dimension passes when the dataset
    has no such dimension or lists only a NULL code.
    """
    used = (
        df.groupBy("dataset", *dims).agg(F.count(F.lit(1)).alias("n"))
        .select(
            "dataset",
            "n",
            F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("code")) for d in dims])).alias("_u"),
        )
        .select("dataset", "n", "_u.dim", "_u.code")
        .where(F.col("code").isNotNull())
        .groupBy("dataset", "dim", "code")
        .agg(F.sum("n").alias("n_rows"))
    )
    listed = codelists.where(F.col("code").isNotNull())
    lists = listed.groupBy("dataset", "dim").agg(
        F.slice(F.array_sort(F.collect_set("code")), 1, max_allowed).alias("allowed")
    )
    allowed_codes = listed.select("dataset", "dim", "code").distinct()
    return (
        used.join(lists, ["dataset", "dim"], "inner")
        .join(allowed_codes, ["dataset", "dim", "code"], "left_anti")
        .select("dataset", "dim", "code", "n_rows", "allowed")
    )
