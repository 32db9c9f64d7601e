"""The current view of an observation table, and validation of what was delivered.

Providers deliver the same series and quarter several times: identical repeats and later
revisions. The current view keeps one row per series and quarter, chosen by the latest
release stamp. Rows are dealt out by series once, before they are grouped: few of them repeat,
so combining them earlier would only sort them twice, and what follows per series (such as the
change to the quarter before) needs no further shuffle or sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_accounts.functions.values import clean_value, count_if
from sector_accounts.schemas import dimensions_of

# About 300 MB while they are sorted.
ROWS_OF_A_TASK = 1_000_000


def _stamp(col: str = "last_update") -> Column:
    return F.nullif(F.col(col), F.lit(""))


def latest_pick() -> Column:
    """What the latest revision of a series and quarter has the greatest of."""
    # A struct's NULL fields compare as lowest.
    return F.struct(_stamp().alias("last_update"), clean_value("value").alias("value"), "dataset")


def series_columns(dims: Sequence[str]) -> list[str]:
    """The columns that rows of a series are dealt out and sorted by: ``dims`` without the frequency, which
    is nearly always the same, and the country first."""
    return sorted((d for d in dims if d != "freq"), key=lambda d: d != "geo") or list(dims)


def by_series(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Rows dealt out by ``series``, the same number of partitions to every core and at most about
    ``ROWS_OF_A_TASK`` rows in each. A larger table thus gives more tasks, not larger ones that spill.

    Spark's own choice goes by compressed bytes, of which rows that repeat their codes have very few.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * max(1, ceil(df.count() / (cores * ROWS_OF_A_TASK))), *series)


def latest_observations(df: DataFrame, dims: Sequence[str] | None = None, together: Sequence[str] = ()) -> DataFrame:
    """One row per series and quarter, the latest revision winning.

    A task gets whole series or, with ``together``, all rows that are equal in those key columns: sums by
    them and further keys then need no shuffle of their own.

    The kept row has the greatest ``last_update`` compared as text, NULL and empty stamps
    lowest; among those the greatest value, NaN and NULL lowest. ``n_rows`` counts every
    input row of the series and quarter. NULL dimension codes are values of their own.
    """
    dims = list(dims or [d for d in dimensions_of(df.columns) if d != "time"])
    keys = list(together) or series_columns(dims)
    return (
        by_series(df, keys)
        .groupBy(*dict.fromkeys([*keys, *series_columns(dims), "time", *dims]))
        .agg(F.max(latest_pick()).alias("_pick"), F.count(F.lit(1)).alias("n_rows"))
        .select(*dims, "time", "_pick.value", "_pick.dataset", "_pick.last_update", "n_rows")
    )


def current_rows(df: DataFrame, dims: Sequence[str] | None = None, together: Sequence[str] = ()) -> DataFrame:
    """The current view without its row count, in the table's own column order."""
    cur = latest_observations(df, dims, together)
    return cur.select(*[c for c in df.columns if c in cur.columns])


def conflict_series(df: DataFrame, dims: Sequence[str] | None = None) -> DataFrame:
    """Per series-quarter: ``n_rows``, ``n_distinct`` rows, lowest and highest value and
    ``conflicting`` (two different non-NULL values). Rows are shuffled once, by series, then
    reduced in place to distinct rows with their multiplicity and to series-quarters."""
    dims = list(dims or [d for d in dimensions_of(df.columns) if d != "time"])
    series = series_columns(dims)
    clean = by_series(df.withColumn("value", clean_value("value")), series)
    distinct_rows = clean.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy(*dims, "time").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).withColumn("conflicting", F.col("lo") < F.col("hi"))


def conflicting_rows(df: DataFrame, dims: Sequence[str] | None = None) -> DataFrame:
    """The rows of series-quarters that have two different non-NULL values, NaN values as NULL."""
    dims = list(dims or [d for d in dimensions_of(df.columns) if d != "time"])
    series = series_columns(dims)
    copies = Window.partitionBy(*series, "time", *[d for d in dims if d not in series])
    rows = by_series(df.withColumn("value", clean_value("value")), series)
    spread = rows.withColumn("_lo", F.min("value").over(copies)).withColumn("_hi", F.max("value").over(copies))
    return spread.where(F.col("_lo") < F.col("_hi")).select(*df.columns)


def conflict_summary(series: DataFrame, table_name: str) -> DataFrame:
    """:func:`conflict_series` reduced per geo."""
    summary = series.groupBy("geo").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_series_quarters"),
        count_if(F.col("conflicting")).alias("n_conflicting"),
        F.max(F.when(F.col("conflicting"), F.col("hi") - F.col("lo"))).alias("max_spread"),
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        "geo",
        F.col("n_rows").cast("long"),
        F.col("n_distinct").cast("long"),
        "n_series_quarters",
        F.col("n_conflicting").cast("long"),
        "max_spread",
    )


def observation_conflicts(df: DataFrame, table_name: str, dims: Sequence[str] | None = None):
    """Repeated rows and conflicting series-quarters per geo.

    Returns ``(summary, conflicting_keys)``: the per-geo summary and the series-quarters
    having at least two different non-NULL values.
    """
    dims = list(dims or [d for d in dimensions_of(df.columns) if d != "time"])
    series = conflict_series(df, dims)
    return conflict_summary(series, table_name), series.where("conflicting").select(*dims, "time")


def rows_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key columns equal a row of ``keys``, NULL matching NULL."""
    cond = [df[c].eqNullSafe(keys[c]) for c in on]
    return df.join(keys, cond, "left_semi")


def join_on_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``other`` (usually an aggregate of ``df``) back on ``keys``, NULL matching NULL.

    The keys of ``other`` are renamed first, so a frame derived from ``df`` joins without
    ambiguity; only ``df``'s key columns remain.
    """
    renamed = other.select(*[F.col(c).alias(f"_key_{c}") if c in keys else F.col(c) for c in other.columns])
    cond = [df[c].eqNullSafe(renamed[f"_key_{c}"]) for c in keys]
    out = df.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_key_{c}" for c in keys])
