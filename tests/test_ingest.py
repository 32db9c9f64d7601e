"""Fetch-log, payload and dataset jobs: reference SQL, brute force and round trips."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pytest

from sector_accounts.plans import ingest
from tests.compare import assert_same_rows
from tests.conftest import data_root

PAIRS = [
    (ingest.fetch_summary, ingest.FETCH_SUMMARY_SQL),
    (ingest.resume_fetch, ingest.RESUME_FETCH_SQL),
    (ingest.scan_failure_log, ingest.SCAN_FAILURE_LOG_SQL),
    (ingest.archive_payloads, ingest.ARCHIVE_PAYLOADS_SQL),
    (ingest.write_observations, ingest.WRITE_OBSERVATIONS_SQL),
    (ingest.read_observations, ingest.READ_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)


def _decode_by_hand(root):
    rows = duckdb.sql(f"SELECT payload_id, fetched_at, content FROM '{root}/payloads.parquet'").fetchall()
    out = []
    for pid, fetched, content in rows:
        if not content:
            continue
        lines = bytes(content).decode("utf-8").split("\n")
        for line in lines[1:-1]:  # the last element follows the final newline
            f = line.split(",")
            if len(f) != 11 or not re.fullmatch(r"\d{4}-Q[1-4]", f[8]):
                continue
            if not (re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[9]) or f[9] == "nan"):
                continue
            y, q = int(f[8][:4]), int(f[8][-1])
            value = None if f[9] == "nan" else float(f[9])
            ds = re.search(r":([^(]*)\(", f[0])
            out.append((pid, *f[1:8], dt.date(y, 3 * q - 2, 1), value, f[10] or None, ds.group(1) if ds else "", fetched))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_matches_hand_decoding(spark, sf):
    root = data_root(sf)
    got = sorted((tuple(r) for r in ingest.ingest_nf_payloads(spark, root).collect()), key=repr)
    assert got == _decode_by_hand(root)


def test_archive_is_idempotent(spark):
    root = data_root("sf0.01")
    first = sorted(tuple(r) for r in ingest.archive_payloads(spark, root).collect())
    second = sorted(tuple(r) for r in ingest.archive_payloads(spark, root).collect())
    assert first == second
