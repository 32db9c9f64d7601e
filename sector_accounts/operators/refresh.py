"""Stored tables compared with newer deliveries, and what they become."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_accounts.operators.current import by_series, latest_pick, series_columns
from sector_accounts.schemas import OBSERVATION_DIMENSIONS


def newest_release(structures: DataFrame, codelists: DataFrame) -> DataFrame:
    """Per dataset, the codes of its latest structure message, in the layout of ``codelists``.

    ``structures`` holds decoded messages: ``structure_id``, ``agency``, ``dataset``, ``prepared`` and one dimension and
    code per row. A dataset whose latest message is no later than its stored code lists has no release; a message
    without a prepared time is never one. Dimensions are named in lower case. A message that repeats a code lists it
    once, at its first position. A release without dimensions gives one row without any.
    """
    latest = structures.where(F.col("prepared").isNotNull()).groupBy("dataset").agg(F.max(F.struct("prepared", "structure_id")).alias("latest"))
    stored = codelists.groupBy("dataset").agg(F.max("prepared").alias("stored"))
    newer = latest.join(stored, "dataset", "left").where(F.col("stored").isNull() | (F.col("latest.prepared") > F.col("stored")))
    release = structures.join(newer.select("dataset", "latest.structure_id"), ["dataset", "structure_id"])
    named = release.withColumn("dim", F.lower("dim"))
    return named.groupBy("agency", "dataset", "dim", "code", "prepared").agg(F.min("dim_pos").alias("dim_pos"), F.min("code_pos").alias("code_pos")).select(
        "agency", "dataset", "dim", "dim_pos", "code", "code_pos", "prepared")


def compare_codes(release: DataFrame, codelists: DataFrame) -> DataFrame:
    """Every code of the release or the stored lists with its ``status``: ``kept``, ``added`` or ``removed``.

    Codes of datasets without a release are all kept. Positions are those of the release, if it has the code.
    """
    both = release.withColumn("new", F.lit(True)).unionByName(codelists.select(*release.columns).withColumn("new", F.lit(False)))
    position = [F.coalesce(F.min(F.when(F.col("new"), F.col(c))), F.when(~F.bool_or("new"), F.min(c))).alias(c) for c in ("dim_pos", "code_pos")]
    codes = both.groupBy("dataset", "dim", "code").agg(*position, F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old"))
    released = release.select("dataset", F.lit(True).alias("released")).distinct()
    status = F.when(F.col("new") & ~F.col("old"), "added").when(~F.col("new") & F.col("released"), "removed").otherwise("kept")
    return codes.where(F.col("dim").isNotNull()).join(released, "dataset", "left").select("dataset", "dim", "code", "dim_pos", "code_pos", status.alias("status"))


def updated_codelists(release: DataFrame, codelists: DataFrame) -> DataFrame:
    """The stored code lists with those of every released dataset replaced."""
    others = codelists.join(release.select("dataset").distinct(), "dataset", "left_anti")
    return others.select(*release.columns).unionByName(release.where(F.col("dim").isNotNull()))


def compare_replies(replies: DataFrame, delivered: DataFrame) -> DataFrame:
    """Current observations beside what the provider last replied, one row per series and quarter of either.

    ``delivered`` may hold several revisions of a series and quarter: the latest counts, as in the current view. It is
    made current here, since one grouping then does for both.

    ``replies`` are observations with ``payload_id`` and ``fetched_at``, in any order and possibly repeated: the latest
    fetch counts, then the greatest id and value. ``status`` is NULL without a reply, else ``new``, ``outdated`` (the
    stored row was released after the day of the fetch), ``same`` or ``revised``. ``value``, ``dataset`` and
    ``last_update`` are those to keep.
    """
    dims = OBSERVATION_DIMENSIONS["nf_tr"]
    key, series = [*dims, "time"], series_columns(dims)
    stored = delivered.select(*key, latest_pick().alias("stored"))
    reply = replies.select(*key, F.struct("fetched_at", "payload_id", "value", "dataset").alias("reply"))
    rows = by_series(stored.unionByName(reply, allowMissingColumns=True), series)
    both = rows.groupBy(*series, "time", *[d for d in dims if d not in series]).agg(F.max("stored").alias("stored"), F.max("reply").alias("reply"))
    status = (
        F.when(F.col("reply").isNull(), F.lit(None))
        .when(F.col("stored").isNull(), "new")
        .when(F.substring("stored.last_update", 1, 10) > F.date_format("reply.fetched_at", "yyyy-MM-dd"), "outdated")
        .when(F.col("stored.value").eqNullSafe(F.col("reply.value")), "same")
        .otherwise("revised")
    )
    replaced = F.col("status").isin("new", "revised")
    stamp = F.date_format("reply.fetched_at", "yyyy-MM-dd'T'HH:mm:ss")
    return both.withColumn("status", status).select(
        *key,
        F.col("stored.value").alias("stored_value"),
        F.col("reply.value").alias("reply_value"),
        F.when(replaced, F.col("reply.value")).otherwise(F.col("stored.value")).alias("value"),
        F.when(replaced, F.col("reply.dataset")).otherwise(F.col("stored.dataset")).alias("dataset"),
        F.when(replaced, stamp).otherwise(F.col("stored.last_update")).alias("last_update"),
        "status",
    )
