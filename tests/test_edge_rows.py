"""Single rows, made up for the tests, that once gave wrong results."""

from __future__ import annotations

import json

import pytest

from sector_accounts.operators.documents import recover_documents, salvage_cells


def test_long_cells_are_salvaged(spark):
    source = 'a\\b"c\n' * 200_000
    text = '{"cells": [{"cell_type": "code", "source": ' + json.dumps(source) + '}, {"cell_type": "markdown", "source": ["x", "y"]}, {'
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, checkpoint string")
    assert [(r.cell_type, r.source) for r in salvage_cells(docs).orderBy("cell_index").collect()] == [("code", source), ("markdown", "xy")]
    assert recover_documents(docs).first().route == "salvaged"
