"""Scans of the delivered tables and the shared folder where jobs store their results."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.functions.values import clean_value
from sector_accounts.schemas import observation_schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One delivered table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_observations(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A delivered observation table with its stored schema and NaN values as NULL."""
    df = read_table(spark, root, name)
    cols = [f.name for f in observation_schema(name).fields]
    return df.select(*[clean_value("value").alias("value") if c == "value" else c for c in cols])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Jobs store their datasets, quarantines and reports below it, so that results survive
    the loss of executors and long lineages are cut by reading them back.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    return d.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, in this library's own area."""
    return "/".join([shared_dir(spark), "sector_accounts", *parts])


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new path below the shared folder that no other call, run or input root ever gets."""
    return output_path(spark, "runs", uuid.uuid4().hex, *parts)


def kept_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A path below the shared folder that all runs over one input root share."""
    return output_path(spark, "kept", hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16], *parts)


def gather(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with equal ``cols`` brought together, those of a very large group in several tasks: written
    partitioned by ``cols``, each folder then gets few files and not one from every task."""
    return df.hint("rebalance", *cols)


def store(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written once to a new path and read back: its lineage ends there, and losing an
    executor costs no recomputation of it."""
    path = scratch_path(df.sparkSession, name)
    (gather(df, *partition_by) if partition_by else df).write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
