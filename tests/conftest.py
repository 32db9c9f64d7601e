from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(sf: str = "sf0.01") -> str:
    """Folder of the delivered tables at one scale; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("sector-accounts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    active = SparkSession.getActiveSession()
    if active is None:
        # Tests get their own shared folder when the environment names none.
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
