"""Profiling jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from sector_accounts.plans import profiling as pr
from tests.compare import assert_same_rows
from tests.conftest import data_root

PAIRS = [
    (pr.coverage, pr.COVERAGE_SQL),
    (pr.value_counts, pr.VALUE_COUNTS_SQL),
    (pr.distinct_codes, pr.DISTINCT_CODES_SQL),
    (pr.provider_last_update, pr.PROVIDER_LAST_UPDATE_SQL),
    (pr.sector_universe, pr.SECTOR_UNIVERSE_SQL),
    (pr.observation_conflicts, pr.OBSERVATION_CONFLICTS_SQL),
    (pr.schema_checks, pr.SCHEMA_CHECKS_SQL),
    (pr.time_geo_check, pr.TIME_GEO_CHECK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)
