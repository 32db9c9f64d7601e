"""Document repair and recovery against a plain-Python version of the same rules."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from sector_accounts.operators import documents
from sector_accounts.plans import documents as jobs
from tests.conftest import data_root

REPAIRS = [
    ("n_bom", re.compile("^\ufeff+"), ""),
    ("n_control", re.compile(r"[\x00-\x08\x0B\x0C\x0E-\x1F]"), ""),
    ("n_nonfinite", re.compile(r"(?<=: )(?:-Infinity|Infinity|NaN)"), "null"),
    ("n_commas", re.compile(r",\s*(?=[\]}])"), ""),
    ("n_backslash", re.compile(r"\\(?=\n)"), r"\\\\"),
]


def repair_by_hand(text):
    if text is None:
        return None, {name: 0 for name, _, _ in REPAIRS}
    counts = {}
    for name, pat, repl in REPAIRS:
        text, counts[name] = pat.subn(repl, text)
    return text, counts


def _reject(_):
    raise ValueError("non-finite number")


def sound_by_hand(text):
    if text is None:
        return False
    try:
        doc = json.loads(text, parse_constant=_reject)
    except (ValueError, TypeError):
        return False
    if not isinstance(doc, dict) or not isinstance(doc.get("cells"), list):
        return False
    for c in doc["cells"]:
        if not isinstance(c, dict) or not isinstance(c.get("cell_type"), str):
            return False
        s = c.get("source")
        if not (isinstance(s, str) or (isinstance(s, list) and all(isinstance(x, str) for x in s))):
            return False
    return True


def _docs(root):
    return duckdb.sql(f"SELECT doc_id, text, checkpoint FROM '{root}/json_docs.parquet'").fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_repair_matches_hand_version(spark, sf):
    root = data_root(sf)
    got = {r.doc_id: r for r in jobs.repair_json(spark, root).collect()}
    for doc_id, text, _ in _docs(root):
        fixed, counts = repair_by_hand(text)
        r = got[doc_id]
        assert r.repaired == fixed
        assert r.changed == (text is not None and fixed != text)
        assert {k: getattr(r, k) for k in counts} == counts


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_recovery_routes_match_hand_version(spark, sf):
    root = data_root(sf)
    got = {r.doc_id: r for r in jobs.recover_documents(spark, root).collect()}
    assert len(got) == len({d for d, _, _ in _docs(root)})
    for doc_id, text, checkpoint in _docs(root):
        r = got[doc_id]
        if sound_by_hand(checkpoint):
            assert (r.route, r.document) == ("checkpoint", checkpoint)
        elif sound_by_hand(repair_by_hand(text)[0]):
            assert (r.route, r.document) == ("repaired", repair_by_hand(text)[0])
        else:
            assert r.route in ("salvaged", "failed")
            assert not r.sound
        if r.sound:
            cells = json.loads(r.document)["cells"]
            assert r.n_code == sum(c["cell_type"] == "code" for c in cells)
            assert r.n_markdown == sum(c["cell_type"] == "markdown" for c in cells)
        if r.route == "salvaged":
            assert sound_by_hand(r.document)


def test_repair_cases(spark):
    rows = [(1, '{"a": NaN, "b": [1,2,],}'), (2, '{"a":NaN}'), (3, '{"s": "x, ]"}'), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.repaired for r in documents.repair_json(df).collect()}
    assert got == {1: '{"a": null, "b": [1,2]}', 2: '{"a":NaN}', 3: '{"s": "x]"}', 4: None}


def test_salvage_finds_cells_in_cut_text(spark):
    # A made-up notebook cut off in the middle of its second cell.
    text = '{"cells": [{"cell_type": "markdown", "source": ["# Title\\n", "text"]}, {"cell_type": "code", "source": "x = 1'
    df = spark.createDataFrame([(7, text)], "doc_id long, text string")
    cells = [(r.cell_type, r.source) for r in documents.salvage_cells(df).collect()]
    assert cells == [("markdown", "# Title\ntext")]


def test_salvage_keeps_brackets_and_cells_apart(spark):
    # Made-up cells: brackets in sources, a cell without a source, an empty source and a very long one.
    code, link, long = ["x = y[0]\n", 'z = [1, "]"]'], "see [here](there)", "a[1] = 2\n" * 110_000
    cells = [("code", code), ("markdown", None), ("markdown", [link]), ("code", []), ("code", [long])]
    text = json.dumps({"cells": [{"cell_type": t, "metadata": {}} | ({} if s is None else {"source": s}) for t, s in cells]})[:-2] + ", oops"
    rows = documents.salvage_cells(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.cell_type, r.source) for r in rows] == [("code", "".join(code)), ("markdown", link), ("code", ""), ("code", long)]
