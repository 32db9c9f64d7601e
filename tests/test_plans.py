"""Plan shape: filters reach the Parquet scan, narrow jobs read narrow schemas, the
current view shuffles once, and the identity jobs run no Python on executors."""

from __future__ import annotations

import re

import pytest

from sector_accounts.operators import revisions
from sector_accounts.operators.current import latest_observations
from sector_accounts.plans import  profiling
from sector_accounts.sources.tables import read_table
from tests.conftest import data_root


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_value_counts_read_only_their_columns(spark, capsys):
    plan = _plan(profiling.value_counts(spark, data_root("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<.*?>)", plan)
    assert schemas and all("na_item" not in s and "last_update" not in s for s in schemas)


def test_current_view_shuffles_once(spark, capsys):
    plan = _plan(latest_observations(read_table(spark, data_root("sf0.001"), "nf_tr")), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_vintages_are_grouped_once_a_quarter(spark):
    plan = revisions.revision_analysis(read_table(spark, data_root("sf0.001"), "nf_tr"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2
