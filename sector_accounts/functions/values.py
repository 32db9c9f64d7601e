"""Missing values and order-independent sums of amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals with six places, so a sum does not depend on the order
# in which partitions are combined and a residual of exactly 0.5 stays exactly 0.5.
SUM_TYPE = "decimal(24,6)"


def clean_value(col: Column | str = "value") -> Column:
    """The value with NaN turned into NULL: both mean missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def exact_sum(col: Column) -> Column:
    """Sum of amounts computed exactly; NULL when no value is present."""
    return F.sum(col.cast(SUM_TYPE))


def dec(col: Column | str) -> Column:
    """An amount as an exact decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(SUM_TYPE)


def dsum0(col: Column) -> Column:
    """Exact decimal sum where NULL values add 0 and an empty group gives 0."""
    return F.coalesce(exact_sum(col), F.lit(0).cast(SUM_TYPE))


def sum0(col: Column) -> Column:
    """Exact sum as a double where NULL values add 0 and an empty group gives 0."""
    return dsum0(col).cast("double")


def when_sum0(cond: Column, col: Column | str = "value") -> Column:
    """Conditional exact decimal sum, 0 when no row meets the condition."""
    c = F.col(col) if isinstance(col, str) else col
    return dsum0(F.when(cond, c))


def as_double(*cols: str) -> list[Column]:
    """Decimal result columns as doubles, keeping their names."""
    return [F.col(c).cast("double").alias(c) for c in cols]


def count_if(cond: Column) -> Column:
    """Number of rows meeting the condition."""
    return F.count(F.when(cond, F.lit(1)))
