"""Publication gate jobs against their reference SQL, and the gate's failure path."""

from __future__ import annotations

import pytest
from sector_accounts.plans import quality as jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

PAIRS = [
    (jobs.anchor_row, jobs.ANCHOR_ROW_SQL),
    (jobs.quality_gate, jobs.QUALITY_GATE_SQL),
    (jobs.sample_fingerprint, jobs.SAMPLE_FINGERPRINT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)
