"""How published figures change from one vintage to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_accounts.functions.values import SUM_TYPE, clean_value, count_if
from sector_accounts.operators.current import by_series
from sector_accounts.schemas import dimensions_of


def revision_analysis(df: DataFrame, dims: Sequence[str] | None = None) -> DataFrame:
    """Per series, what changed between the first and the latest vintage of each quarter.

    A vintage is a ``last_update`` text; rows without one or without a value don't count, and of several
    values in one vintage the greatest does. Only quarters with at least two vintages count, and only
    series with such a quarter give a row. Rows are shuffled once, by series: quarters and series are then
    aggregated in place, each quarter from all its rows at once.
    """
    dims = list(dims or [d for d in dimensions_of(df.columns) if d != "time"])
    known = df.select(*dims, "time", "last_update", clean_value("value").alias("value")).where((F.col("last_update") != "") & F.col("value").isNotNull())
    latest = F.max_by("value", F.struct("last_update", "value"))
    first = F.min_by("value", F.struct("last_update", -F.col("value")))
    quarters = by_series(known, dims).groupBy(*dims, "time").agg(
        F.size(F.collect_set("last_update")).cast("long").alias("n"), (latest - first).alias("change")
    ).where("n > 1").withColumn("revision", F.round("change", 6).cast(SUM_TYPE))
    size = F.abs("revision")
    return quarters.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n_quarters"),
        count_if(F.col("revision") != 0).alias("n_revised"),
        F.max("n").alias("max_vintages"),
        (F.sum("revision").cast("double") / F.count(F.lit(1))).alias("mean_revision"),
        (F.sum(size).cast("double") / F.count(F.lit(1))).alias("mean_abs_revision"),
        F.max(size).cast("double").alias("max_abs_revision"),
    )
