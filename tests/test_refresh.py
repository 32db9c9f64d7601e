"""Holes in series, and stored tables brought up to date from newer deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from sector_accounts.operators import gaps, refresh
from sector_accounts.plans import refresh as jobs
from sector_accounts.schemas import observation_schema
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gaps_match_reference_sql(spark, sf):
    assert_same_rows(jobs.gaps_to_refetch(spark, data_root(sf)), data_root(sf), jobs.GAPS_TO_REFETCH_SQL)


def test_runs_of_missing_quarters(spark):
    def rows(geo, adj, *quarters):
        return [(geo, adj, dt.date(2020 + q // 4, q % 4 * 3 + 1, 1), v) for q, v in quarters]

    table = spark.createDataFrame(
        rows("PL", None, (0, None), (1, 1.0), (3, None), (4, None), (5, 2.0), (9, None))  # holes at both ends, and twice inside
        + rows("PL", "NSA", (0, 1.0), (1, 1.0)) + rows("CZ", "NSA", (2, None)),
        "geo string, s_adj string, time date, value double")
    got = {tuple(r) for r in gaps.missing_runs(table, "t").collect()}
    assert got == {("t", "PL.", "2020-Q1", "2020-Q1", 1), ("t", "PL.", "2020-Q3", "2021-Q1", 3), ("t", "PL.", "2021-Q3", "2022-Q2", 4), ("t", "CZ.NSA", "2020-Q3", "2020-Q3", 1)}


LISTS = "agency string, dataset string, dim string, dim_pos int, code string, code_pos int, prepared string"


def test_codes_come_and_go_with_the_latest_release(spark):
    stored = spark.createDataFrame([
        ("A", "D", "geo", 0, "PL", 0, "2024"), ("A", "D", "geo", 0, "CZ", 1, "2024"), ("A", "D", "unit", 1, None, None, "2024"),
        ("A", "E", "geo", 0, "PL", 0, "2024"), ("A", "F", "geo", 0, "PL", 0, "2024")], LISTS)
    messages = spark.createDataFrame([
        (1, "A", "D", "2025", "GEO", 0, "XX", 0),  # an equally late message with a smaller id
        (2, "A", "D", "2025", "UNIT", 0, None, None), (2, "A", "D", "2025", "GEO", 1, "AT", 0), (2, "A", "D", "2025", "GEO", 1, "PL", 1), (2, "A", "D", "2025", "GEO", 1, "AT", 2),
        (3, "A", "D", None, "GEO", 0, "YY", 0), (4, "A", "E", "2024", "GEO", 0, "AT", 0), (5, "A", "F", "2025", None, None, None, None), (6, "A", "G", "2020", "GEO", 0, "PL", 0),
    ], "structure_id long, agency string, dataset string, prepared string, dim string, dim_pos int, code string, code_pos int")
    release = refresh.newest_release(messages, stored)
    assert {tuple(r) for r in refresh.compare_codes(release, stored).collect()} == {
        ("D", "unit", None, 0, None, "kept"), ("D", "geo", "AT", 1, 0, "added"), ("D", "geo", "PL", 1, 1, "kept"), ("D", "geo", "CZ", 0, 1, "removed"),
        ("E", "geo", "PL", 0, 0, "kept"), ("F", "geo", "PL", 0, 0, "removed"), ("G", "geo", "PL", 0, 0, "added")}
    assert {(r.dataset, r.dim, r.code, r.prepared) for r in refresh.updated_codelists(release, stored).collect()} == {
        ("D", "unit", None, "2025"), ("D", "geo", "AT", "2025"), ("D", "geo", "PL", "2025"), ("E", "geo", "PL", "2024"), ("G", "geo", "PL", "2020")}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_delivered_releases_keep_every_stored_code_in_sight(spark, sf):
    rows = jobs.refresh_codelists(spark, data_root(sf)).collect()
    keys = [(r.dataset, r.dim, r.code) for r in rows]
    stored = {tuple(r) for r in spark.read.parquet(f"{data_root(sf)}/codelists.parquet").select("dataset", "dim", "code").collect()}
    assert len(keys) == len(set(keys)) and {(r.dataset, r.dim, r.code) for r in rows if r.status != "added"} == stored


HEADER = "DATAFLOW,FREQ,UNIT,DIRECT,SECTOR,NA_ITEM,S_ADJ,GEO,TIME_PERIOD,OBS_VALUE,OBS_FLAG\n"


def _deliver(spark, root, name, *replies):
    """Replies made up for the test: id, day of the fetch, and value by quarter."""
    rows = []
    for key, day, values in replies:
        lines = "".join(f"ESTAT:NF(1.0),Q,CP_MEUR,PAID,S13,D1,NSA,PL,2020-Q{q},{v},\n" for q, v in values.items())
        rows.append((key, dt.datetime(2024, 1, day), bytearray((HEADER + lines).encode())))
    spark.createDataFrame(rows, "payload_id long, fetched_at timestamp_ntz, content binary").coalesce(1).write.parquet(os.path.join(root, name))


def _table(spark, root, *rows):
    rows = [("Q", "CP_MEUR", d, "S13", "D1", "NSA", "PL", dt.date(2020, 3 * q - 2, 1), v, "NF", stamp) for q, d, v, stamp in rows]
    spark.createDataFrame(rows, observation_schema("nf_tr")).write.parquet(os.path.join(root, "nf_tr.parquet"))


def test_replies_update_the_table_and_are_read_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _table(spark, root, (1, "paid", 1.0, "2024-01-05T10"), (2, "PAID", 2.0, "2024-01-06"), (3, "PAID", None, None), (1, "RECV", 9.0, "x"))
    _deliver(spark, root, "payloads.parquet", (2, 5, {1: 1.5, 2: 2.5, 3: "nan"}), (1, 5, {1: 7.0, 4: 4.0}))

    def run():
        return {r.time.month // 3 + 1: (r.stored_value, r.reply_value, r.value, r.status) for r in jobs.refresh_observations(spark, root).collect()}

    first = {1: (1.0, 1.5, 1.5, "revised"), 2: (2.0, 2.5, 2.0, "outdated"), 3: (None, None, None, "same"), 4: (None, 4.0, 4.0, "new")}
    assert run() == first
    assert run() == first  # nothing new has arrived
    _deliver(spark, root, "payloads-2.parquet", (1, 5, {1: 7.0, 4: 4.0}), (3, 7, {2: 2.0}))  # one is delivered again
    assert run() == first | {2: (2.0, 2.0, 2.0, "same")}
    kept = jobs.read_new_replies(spark, root)
    assert kept.count() == 8


def test_merged_table_keeps_other_rows(spark):
    current = spark.createDataFrame([("Q", "U", "RECV", "S1", "D1", None, "PL", dt.date(2020, 1, 1), 9.0, "NF", "x")], observation_schema("nf_tr"))
    replies = current.selectExpr("* EXCEPT (value, last_update, s_adj)", "'NSA' AS s_adj", "1L AS payload_id", "timestamp_ntz'2024-01-05' AS fetched_at", "3D AS value")
    rows = {(r.s_adj, r.value, r.last_update, r.status) for r in refresh.compare_replies(replies, current).collect()}
    assert rows == {(None, 9.0, "x", None), ("NSA", 3.0, "2024-01-05T00:00:00", "new")}


def test_replies_meet_the_latest_of_several_revisions(spark):
    # One series and quarter, delivered twice; the older revision has the greater value.
    revisions = [("Q", "U", "RECV", "S1", "D1", None, "PL", dt.date(2020, 1, 1), v, "NF", stamp) for v, stamp in ((9.0, "2024-01-01"), (2.0, "2024-01-02"))]
    delivered = spark.createDataFrame(revisions, observation_schema("nf_tr"))
    replies = delivered.limit(1).selectExpr("* EXCEPT (value, last_update)", "1L AS payload_id", "timestamp_ntz'2024-01-05' AS fetched_at", "3D AS value")
    rows = [(r.stored_value, r.reply_value, r.value, r.status) for r in refresh.compare_replies(replies, delivered).collect()]
    assert rows == [(2.0, 3.0, 3.0, "revised")]
