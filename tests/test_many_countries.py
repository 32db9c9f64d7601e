"""Tables of very many countries: few files each, and no more work than their rows need."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from sector_accounts.operators import current
from sector_accounts.plans import model
from sector_accounts.sources.tables import  store
from tests.conftest import data_root


def _observations(spark, countries: int, quarters: int):
    """Rows made up for the test, dealt over several tasks."""
    n = countries * quarters
    return spark.range(0, n, 1, 8).select(
        F.lit("Q").alias("freq"), F.lit("MIO_EUR").alias("unit"), F.lit("S11").alias("sector"), F.lit("ASS").alias("finpos"), F.lit("AF4").alias("na_item"),
        F.concat(F.lit("C"), F.col("id") % countries).alias("geo"),
        F.add_months(F.lit(date(2000, 1, 1)), ((F.col("id") / countries).cast("int") * 3)).alias("time"),
        F.col("id").cast("double").alias("value"), F.lit("D").alias("dataset"), F.lit("2024").alias("last_update"))


def _files(folder: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder.removeprefix("file:")) for name in names)


def test_larger_tables_give_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(current, "ROWS_OF_A_TASK", 100)
    for countries in (100, 400):
        rows = current.current_rows(store(_observations(spark, countries, 10), "observations"))
        sizes = [r["count"] for r in rows.select("geo", F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
        assert sum(sizes) == countries * 10 and max(sizes) <= 250


def test_model_tables_get_an_item_and_quarter_in_one_task(spark):
    (rows,) = model._current(spark, data_root("sf0.001"), "f_tr")
    tasks = rows.select("geo", "na_item", "time", F.spark_partition_id().alias("task")).groupBy("geo", "na_item", "time").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] == 1


def test_conflicting_rows_and_their_counts(spark):
    row = ("Q", "MIO_EUR", "S11", "ASS", "AF4", "PL", date(2020, 1, 1))
    rows = spark.createDataFrame(
        [(*row, 1.0, "D", "a"), (*row, 1.0, "D", "a"), (*row, 2.0, "D", None), (*row[:6], date(2020, 4, 1), 3.0, "D", "a"), (*row[:6], date(2020, 4, 1), float("nan"), "D", "a")],
        "freq string, unit string, sector string, finpos string, na_item string, geo string, time date, value double, dataset string, last_update string")
    assert sorted(r.value for r in current.conflicting_rows(rows).collect()) == [1.0, 1.0, 2.0]
    assert [tuple(r) for r in current.conflict_summary(current.conflict_series(rows), "f_bs").collect()] == [("f_bs", "PL", 5, 4, 2, 1, 1.0)]
