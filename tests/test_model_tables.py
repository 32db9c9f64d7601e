"""Tables of the stock-flow consistent model, on small hand-written accounts and against SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from sector_accounts.operators import consumption, flow_of_funds, model_tables, reconcile, revisions
from sector_accounts.plans import model
from tests.compare import assert_same_rows
from tests.conftest import data_root

JOBS = [
    (model.stock_flow_matrices, model.STOCK_FLOW_MATRICES_SQL),
    (model.sector_reconciliation, model.SECTOR_RECONCILIATION_SQL),
    (model.model_dataset, model.MODEL_DATASET_SQL),
    (model.revision_analysis, model.REVISION_ANALYSIS_SQL),
    (model.consumption_function, model.CONSUMPTION_FUNCTION_SQL),
]
NF = "freq string, unit string, direct string, sector string, na_item string, s_adj string, geo string, time date, value double"
FIN = "freq string, unit string, sector string, finpos string, na_item string, geo string, time date, value double"
Q1, Q2, Q4 = dt.date(2020, 1, 1), dt.date(2020, 4, 1), dt.date(2020, 10, 1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, job, sql, sf):
    assert_same_rows(job(spark, data_root(sf)), data_root(sf), sql)


def _nf(spark, *rows):
    return spark.createDataFrame([("Q", "CP_MEUR", d, s, i, "NSA", "PL", t, v) for d, s, i, t, v in rows], NF)


def _fin(spark, *rows):
    return spark.createDataFrame([("Q", "MIO_EUR", s, p, i, "PL", t, v) for s, p, i, t, v in rows], FIN)


def test_matrices_close_and_leave_one_sided_items_out(spark):
    nf = _nf(spark, ("RECV", "S14_S15", "D1", Q1, 10.0), ("PAID", "S11", "D1", Q1, 7.0), ("PAID", "S13", "D1", Q1, 3.0), ("PAID", "S14_S15", "P31", Q1, 5.0), ("RECV", "S1", "P31", Q1, 5.0))
    flows = _fin(spark, ("S11", "LIAB", "F4", Q1, 4.0), ("S12", "ASS", "F4", Q1, 4.0), ("S12", "NET", "F4", Q1, 9.0))
    stocks = _fin(spark, ("S12", "ASS", "F4", Q1, 40.0), ("S11", "LIAB", "F4", Q1, None))
    rows = {(r.matrix, r.item): tuple(r)[4:] for r in model_tables.stock_flow_matrices(nf, flows, stocks).collect()}
    assert rows == {
        ("transactions", "D1"): (-7.0, None, -3.0, 10.0, None, 0.0),
        ("transactions", "F4"): (4.0, -4.0, None, None, None, 0.0),
        ("balance_sheet", "F4"): (0.0, 40.0, None, None, None, 40.0),
    }


def test_opening_balance_is_that_of_the_quarter_before(spark):
    none = _fin(spark).limit(0)
    stocks = _fin(spark, ("S13", "ASS", "F2", Q1, 10.0), ("S13", "ASS", "F2", Q2, 16.0), ("S13", "LIAB", "F4", Q4, 3.0))
    flows = _fin(spark, ("S13", "ASS", "F2", Q2, 4.0), ("S13", "NET", "B9F", Q2, 5.0), ("S13", "NET", "B9FX9", Q2, None))
    other = _fin(spark, ("S13", "ASS", "K7_F2", Q2, 99.0), ("S13", "ASS", "K1_F2", Q2, 1.0))
    got = {r.time: r for r in model_tables.sector_reconciliation(_nf(spark, ("PAID", "S13", "B9", Q2, 5.5)), flows, stocks, none, other).collect()}
    assert (got[Q2].b9, got[Q2].b9f, got[Q2].gap) == (5.5, 5.0, 0.5)
    assert (got[Q2].opening, got[Q2].closing, got[Q2].flow, got[Q2].reval, got[Q2].other, got[Q2].residual) == (10.0, 16.0, 4.0, None, 1.0, 1.0)
    # The row before Q4 is Q2, but the quarter before it is missing.
    assert got[Q1].opening is None and got[Q4].opening is None and got[Q4].residual is None and got[Q4].closing == -3.0


def test_model_variables_side_by_side(spark):
    nf = _nf(spark, ("PAID", "S14_S15", "P31", Q1, 3.0), ("RECV", "S13", "P3", Q1, 4.0), ("PAID", "S2", "B9", Q2, None), ("PAID", "S13", "B9F", Q4, 1.0))
    got = {r.time: r.asDict() for r in model_tables.model_dataset(nf, _fin(spark, ("S1", "NET", "B9F", Q1, -2.0), ("S1", "ASS", "B9F", Q4, 1.0))).collect()}
    assert set(got) == {Q1, Q2} and len(got[Q1]) == 19
    assert {k: v for k, v in got[Q1].items() if v is not None} == {"geo": "PL", "time": Q1, "c": 3.0, "nlf_tot": -2.0}


def test_revisions_between_first_and_latest_vintage(spark):
    rows = [("PL", Q1, 1.0, "b"), ("PL", Q1, 9.0, "a"), ("PL", Q1, 2.0, "b"), ("PL", Q1, 4.0, "c"), ("PL", Q1, 4.0, "c"), ("PL", Q1, 7.0, ""),
            ("PL", Q2, 3.0, "a"), ("PL", Q2, 3.0, "b"), ("PL", Q4, 3.0, "a"), ("PL", Q4, float("nan"), "b"), (None, Q1, 1.0, "a"), (None, Q1, 1.5, "b")]
    got = revisions.revision_analysis(spark.createDataFrame(rows, "geo string, time date, value double, last_update string"))
    assert {tuple(r) for r in got.collect()} == {("PL", 2, 1, 3, -2.5, 2.5, 5.0), (None, 1, 1, 2, 0.5, 0.5, 0.5)}


W2W = "ref_sector string, cp_sector string, instrument string, entry string, stock_flow_flag string, unit string, geo string, time date, value double"


def _loans(spark, geo, *cells):
    return spark.createDataFrame([(c, d, "F4", "A", "LE", "MIO_EUR", geo, Q1, v) for c, d, v in cells], W2W)


def _totals(spark, geo, assets, debts):
    rows = [("MIO_EUR", s, p, "F4", geo, Q1, v) for p, side in (("ASS", assets), ("LIAB", debts)) for s, v in side.items()]
    return spark.createDataFrame(rows, "unit string, sector string, finpos string, na_item string, geo string, time date, value double")


def test_loans_meet_both_totals(spark):
    loans = _loans(spark, "PL", ("S11", "S12", 1.0), ("S11", "S13", 3.0), ("S12", "S12", 2.0), ("S12", "S13", 0.5), ("S12", "S2", -1.0))
    rows = reconcile.w2w_reconciled(loans, _totals(spark, "PL", {"S11": 10.0, "S12": 20.0}, {"S12": 5.0, "S13": 10.0})).collect()
    assert len(rows) == 4 and {r.status for r in rows} == {"reconciled"}
    for side, want in (("creditor", {"S11": 10, "S12": 20}), ("debtor", {"S12": 10, "S13": 20})):
        for sector, total in want.items():
            assert sum(r.loan for r in rows if r[side] == sector) == pytest.approx(total, rel=1e-6)
    # Scaling rows and columns keeps the ratio of the cells' cross products.
    loan = {(r.creditor, r.debtor): r.loan for r in rows}
    assert loan["S11", "S12"] * loan["S12", "S13"] / (loan["S11", "S13"] * loan["S12", "S12"]) == pytest.approx(1 * 0.5 / (3 * 2))


def test_loans_without_target_or_solution(spark):
    alone = _loans(spark, "DE", ("S11", "S12", 1.0), ("S12", "S11", 1.0))
    loans = alone.union(_loans(spark, "FR", ("S11", "S12", 1.0)))
    totals = _totals(spark, "DE", {"S11": 1.0, "S12": 2.0}, {"S11": 1.0, "S12": 2.0}).union(_totals(spark, "FR", {"S11": 1.0}, {"S12": None}))
    got = {(r.geo, r.status, r.loan) for r in reconcile.w2w_reconciled(loans, totals).collect()}
    assert got == {("DE", "open", None), ("FR", "no target", None)}


@pytest.mark.parametrize("job", [model.w2w_reconciled, model.balancing_items_with_fallback, model.loan_panel_from_replies, model.balanced_flow_of_funds])
def test_jobs_on_delivered_tables(spark, job):
    assert job(spark, data_root("sf0.01")).count() > 0


def _household(spark, geo, quarters):
    """Accounts made up for the test: per quarter, consumption, income and the wealth three months before."""
    nf, bs = [], []
    for i, (c, income, wealth) in enumerate(quarters):
        at, before = (dt.date(2020 + n // 4, n % 4 * 3 + 1, 1) for n in (i + 1, i))
        nf += [("Q", "CP_MEUR", "PAID", "S14_S15", item, "NSA", geo, at, v) for item, v in (("P31", c), ("B6G", income))]
        bs += [("Q", "MIO_EUR", "S14_S15", p, "F2", geo, before, v) for p, v in (("ASS", wealth), ("LIAB", 1.0))]
    return spark.createDataFrame(nf, NF), spark.createDataFrame(bs, FIN)


def test_consumption_follows_income_and_opening_wealth(spark):
    exact = [(0.5 * y + 0.1 * (w - 1), y, w) for y, w in ((10.0, 101.0), (20.0, 51.0), (30.0, 71.0), (25.0, 11.0))]
    countries = {
        "AA": [*exact, (7.0, None, 5.0), (7.0, 5.0, None)],
        "BB": exact[:2],
        "CC": [(1.0, y, 3 * y + 1) for y in (0.1, 0.7, 1.3, 2.9)],
        "DD": [(None, 1.0, 2.0)],
        "EE": [(1.0, 0.0, 2.0)] * 3,
    }
    parts = [_household(spark, geo, rows) for geo, rows in countries.items()]
    nf, bs = (parts[0][i].union(parts[1][i]).union(parts[2][i]).union(parts[3][i]).union(parts[4][i]) for i in (0, 1))
    got = {r.geo: tuple(r)[1:] for r in consumption.consumption_function(nf, bs).collect()}
    assert got.pop("AA") == (4, pytest.approx(0.5), pytest.approx(0.1), pytest.approx(0, abs=1e-9))
    assert got == {"BB": (2, None, None, None), "CC": (4, None, None, None), "EE": (3, None, None, None)}


def test_closed_entries_are_the_nearest():
    """Against the projection along all directions that keep every sum."""
    rng = np.random.default_rng(3)
    for n in (1, 2, 8):
        entries, weights = rng.normal(0, 1e4, (n, 5)), np.where(rng.random((n, 5)) < 0.2, 1e6, rng.uniform(1, 1e5, (n, 5)))
        columns = rng.normal(0, 100, 5)
        columns -= columns.mean()
        got = flow_of_funds.close(entries, weights, columns)
        assert got.sum(axis=1) == pytest.approx(0, abs=1e-6) and got.sum(axis=0) == pytest.approx(columns, abs=1e-6)
        for i in range(n - 1):
            for j in range(4):  # swaps between neighbours span everything that keeps the sums
                change = (got - entries)[i : i + 2, j : j + 2] / weights[i : i + 2, j : j + 2]
                assert change[0, 0] - change[0, 1] - change[1, 0] + change[1, 1] == pytest.approx(0, abs=1e-9)


def test_flow_of_funds_closes_and_fills_gaps_first(spark):
    sectors = ("S11", "S12", "S13", "S14_S15", "S2")
    nf = _nf(spark, *[("PAID", s, "B9", t, v) for t in (Q1, Q2) for s, v in zip(sectors, (5.0, 0.0, -4.0, 3.0, 1.0), strict=True) if (t, s) != (Q2, "S2")])
    flows = _fin(spark, ("S11", "ASS", "F2", Q1, 4.0), ("S12", "LIAB", "F2", Q1, None), ("S11", "LIAB", "F4", Q1, 2.0), ("S12", "ASS", "F4", Q1, 2.0), ("S11", "ASS", "F2", Q2, 4.0))
    rows = flow_of_funds.balanced_flow_of_funds(nf, flows).collect()
    assert {r.time for r in rows} == {Q1} and len(rows) == 10  # Q2 lacks a net lending
    assert {(r.item, r.sector): r.delivered for r in rows if r.delivered} == {("F2", "nfc"): -4.0, ("F4", "nfc"): 2.0, ("F4", "fc"): -2.0}
    for item in ("F2", "F4"):
        assert sum(r.balanced for r in rows if r.item == item) == pytest.approx(0, abs=0.003)
    want = dict(zip(("nfc", "fc", "gov", "hh", "rest"), (-4.0, 1.0, 5.0, -2.0, 0.0), strict=True))
    assert {s: pytest.approx(sum(r.balanced for r in rows if r.sector == s), abs=0.002) for s in want} == want
