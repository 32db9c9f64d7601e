"""Table layouts and the code vocabulary of the sector accounts (ESA 2010)."""

from __future__ import annotations

from pyspark.sql import types as T

# Dimension columns of each observation table, in the provider's key order.
OBSERVATION_DIMENSIONS: dict[str, tuple[str, ...]] = {
    "nf_tr": ("freq", "unit", "direct", "sector", "na_item", "s_adj", "geo"),
    "f_tr": ("freq", "unit", "sector", "finpos", "na_item", "geo"),
    "f_bs": ("freq", "unit", "sector", "finpos", "na_item", "geo"),
    "f_gl": ("freq", "unit", "sector", "finpos", "na_item", "geo"),
    "f_oc": ("freq", "unit", "sector", "finpos", "na_item", "geo"),
    "w2w": ("ref_sector", "cp_sector", "instrument", "entry", "stock_flow_flag", "unit", "geo"),
}

OBSERVATION_TABLES = tuple(OBSERVATION_DIMENSIONS)
# The tables of the national accounts provider (whom-to-whom data comes from another one).
PROVIDER_TABLES = ("nf_tr", "f_tr", "f_bs", "f_gl", "f_oc")

# Columns every observation table carries besides its dimensions.
MEASURE_COLUMNS = ("time", "value", "dataset", "last_update")

# Resident institutional sectors: non-financial corporations, financial corporations,
# general government, households with non-profit institutions serving households.
RESIDENT_SECTORS = ("S11", "S12", "S13", "S14_S15")
REST_OF_WORLD = "S2"
TOTAL_ECONOMY = "S1"
ALL_SECTORS = ("S1", "S11", "S12", "S13", "S14_S15", "S2")

# Breach threshold of every identity, in million euro; a residual breaches when strictly above.
TOLERANCE = 0.5

# Units: current prices in million euro (non-financial) and million euro (financial).
NF_UNIT = "CP_MEUR"
F_UNIT = "MIO_EUR"
UNADJUSTED = "NSA"

# Headline items of the totals check: GDP, compensation of employees, final consumption,
# household consumption, gross fixed capital formation, net lending.
HEADLINE_ITEMS = ("B1G", "D1", "P3", "P31", "P51G", "B9")


def observation_schema(table: str) -> T.StructType:
    """The stored schema of an observation table: dimensions, then measures."""
    fields = [T.StructField(d, T.StringType()) for d in OBSERVATION_DIMENSIONS[table]]
    fields += [
        T.StructField("time", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("last_update", T.StringType()),
    ]
    return T.StructType(fields)


def dimensions_of(columns: list[str] | tuple[str, ...]) -> tuple[str, ...]:
    """Dimension columns of a frame: every column that is not a measure."""
    skip = set(MEASURE_COLUMNS)
    return tuple(c for c in columns if c not in skip)
