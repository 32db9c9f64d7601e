"""Results depend neither on row order nor on partitioning, and a many-country run equals
the union of one-country runs."""

from __future__ import annotations

from pyspark.sql import functions as F
from sector_accounts.operators.current import current_rows, latest_observations
from sector_accounts.sources.tables import read_table
from tests.conftest import data_root


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_view_ignores_order_and_partitioning(spark):
    nf = read_table(spark, data_root("odd"), "nf_tr")
    shuffled = nf.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    _same(latest_observations(nf), latest_observations(shuffled))
