"""Holes in stored series, as requests that would fill them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_accounts.functions.codes import series_key
from sector_accounts.schemas import dimensions_of


def _period(quarter: Column) -> Column:
    """A quarter counted from year 0 as the provider writes it, such as ``2021-Q3``."""
    return F.concat(F.lpad(F.floor(quarter / 4).cast("string"), 4, "0"), F.lit("-Q"), (quarter % 4 + 1).cast("string"))


def missing_runs(current: DataFrame, table_name: str, dims: Sequence[str] | None = None) -> DataFrame:
    """Each unbroken run of quarters without a value inside a series of current rows.

    A series runs from its first to its last quarter with a row, both included. It is one combination of
    dimension codes, NULL being a code of its own. A series is reduced to the quarters that have a value, so a
    group holds no more than the calendar has quarters. A complete series gives no row.
    """
    dims = list(dims or [d for d in dimensions_of(current.columns) if d != "time"])
    quarter = F.year("time") * 4 + F.quarter("time") - 1
    series = current.withColumn("quarter", quarter).groupBy(*dims).agg(
        F.min("quarter").alias("first"),
        F.max("quarter").alias("last"),
        F.array_sort(F.collect_set(F.when(F.col("value").isNotNull(), F.col("quarter")))).alias("known"),
    )
    # A run lies between two neighbours among the known quarters and those just outside the series.
    before = F.concat(F.array(F.col("first") - 1), "known")
    after = F.concat("known", F.array(F.col("last") + 1))
    between = F.filter(F.arrays_zip(before.alias("before"), after.alias("after")), lambda p: p["after"] - p["before"] > 1)
    runs = series.select(series_key(dims).alias("series_key"), F.explode(between).alias("run"))
    return runs.select(
        F.lit(table_name).alias("table_name"),
        "series_key",
        _period(F.col("run.before") + 1).alias("start_period"),
        _period(F.col("run.after") - 1).alias("end_period"),
        (F.col("run.after") - F.col("run.before") - 1).cast("long").alias("n_quarters"),
    )
