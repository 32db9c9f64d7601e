"""SDMX-ML decoding: data messages in both layouts, structure messages, and what is rejected."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from xml.etree import ElementTree

import duckdb
import pytest

from sector_accounts.plans import ingest
from sector_accounts.sources import sdmx_xml
from tests.conftest import data_root

HEADER = "<{p}:Header><{p}:ID>M</{p}:ID><{p}:Prepared>2024-03-01T10:00:00+01:00</{p}:Prepared></{p}:Header>"


def _message(root: str, body: str, p: str = "m") -> bytes:
    """A message made up for the test, with the prefix ``p``."""
    head = HEADER.replace("{p}", p)
    return f'<?xml version="1.0" encoding="UTF-8"?><{p}:{root} xmlns:{p}="m" xmlns:g="g">{head}<{p}:DataSet>{body}</{p}:DataSet></{p}:{root}>'.encode()


SPECIFIC = _message("StructureSpecificData", (
    '<Series GEO="PL" Unit="A&amp;B" TITLE="x"><Obs TIME_PERIOD="2021-Q3" OBS_VALUE="1.5" OBS_STATUS="P"/>'
    '<Obs OBS_VALUE="NaN" TIME_PERIOD="2021-Q4"/><Obs TIME_PERIOD="2021" OBS_VALUE="n/a"/></Series>'
    '<Obs geo="CZ" TIME_PERIOD="2022-Q1"/>'), p="other")
GENERIC = _message("GenericData", (
    '<g:Series><g:SeriesKey><g:Value id="GEO" value="PL"/><g:Value id="UNIT" value="A&amp;B"/></g:SeriesKey>'
    '<g:Obs><g:ObsDimension value="2021-Q3"/><g:ObsValue value="1.5"/><g:Attributes><g:Value id="OBS_STATUS" value="P"/></g:Attributes></g:Obs>'
    '<g:Obs><g:ObsDimension value="2021-Q4"/><g:ObsValue value="NaN"/></g:Obs><g:Obs><g:ObsDimension value="2021"/></g:Obs></g:Series>'
    '<g:Series><g:SeriesKey><g:Value id="geo" value="CZ"/></g:SeriesKey><g:Obs><g:ObsDimension value="2022-Q1"/></g:Obs></g:Series>'))
STAMP = "2024-03-01T10:00:00+01:00"


@pytest.fixture
def decoded(spark):
    contents = [SPECIFIC, GENERIC, None, b"", SPECIFIC[:-9], b"<html/>", _message("GenericData", "")]
    messages = spark.createDataFrame([(i, "D", None if c is None else bytearray(c)) for i, c in enumerate(contents)], "message_id long, dataset string, content binary")
    lists = spark.createDataFrame([("D", "geo", "PL"), ("D", "geo", "CZ"), ("D", "UNIT", None), ("D", "colour", "red"), ("E", "title", "x")], "dataset string, dim string, code string")
    return sdmx_xml.decode_data(messages, lists)


def test_both_layouts_give_the_same_observations(decoded):
    want = [
        ({"UNIT": "A&B", "geo": "PL"}, dt.date(2021, 7, 1), 1.5, "P", STAMP),
        ({"UNIT": "A&B", "geo": "PL"}, dt.date(2021, 10, 1), None, None, STAMP),
        ({"UNIT": "A&B", "geo": "PL"}, None, None, None, STAMP),
        ({"geo": "CZ"}, dt.date(2022, 1, 1), None, None, STAMP),
    ]
    for i, layout in enumerate((sdmx_xml.STRUCTURE_SPECIFIC, sdmx_xml.GENERIC)):
        rows = sdmx_xml.observations(decoded, layout).collect()
        assert {r.message_id for r in rows} == {i}
        assert [(r.dims, r.time, r.value, r.obs_status, r.last_update) for r in rows] == want


def test_broken_messages_are_rejected_whole(decoded):
    rows = sdmx_xml.rejected(decoded).collect()
    assert [(r.message_id, bytes(r.content)) for r in rows] == [(4, SPECIFIC[:-9])]


STRUCTURE = b"""<m:Structure xmlns:m="m" xmlns:s="s"><m:Header><m:Prepared>2025</m:Prepared></m:Header><m:Structures>
<s:Codelists><s:Codelist id="CL" agencyID="B"><s:Code id="no"/></s:Codelist><s:Codelist id="CL" agencyID="A"><s:Code id="PL"/><s:Code id="AT"/></s:Codelist></s:Codelists>
<s:DataStructures><s:DataStructure id="D"><s:DataStructureComponents><s:DimensionList>
<s:Dimension id="FREQ"><s:ConceptIdentity><Ref id="CL"/></s:ConceptIdentity></s:Dimension>
<s:Dimension id="GEO"><s:LocalRepresentation><s:Enumeration><Ref id="CL" agencyID="A"/></s:Enumeration></s:LocalRepresentation></s:Dimension>
<s:TimeDimension id="TIME_PERIOD"/></s:DimensionList>
<s:AttributeList><s:Attribute id="X"><s:LocalRepresentation><s:Enumeration><Ref id="CL" agencyID="B"/></s:Enumeration></s:LocalRepresentation></s:Attribute></s:AttributeList>
</s:DataStructureComponents></s:DataStructure></s:DataStructures></m:Structures></m:Structure>"""


def test_structures_keep_both_orders_and_unlisted_dimensions(spark):
    messages = spark.createDataFrame([(1, "D", bytearray(STRUCTURE)), (2, "D", None), (3, "D", bytearray(b"broken"))], "structure_id long, dataset string, content binary")
    rows = sdmx_xml.decode_structures(messages).where("layout = 'Structure'").collect()
    assert [(r.last_update, r.dim, r.dim_pos, r.code, r.code_pos) for r in rows] == [
        ("2025", "FREQ", 0, None, None), ("2025", "GEO", 1, "PL", 0), ("2025", "GEO", 1, "AT", 1)]


def test_message_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.xml"), "wb") as f:
        f.write(GENERIC)
    lists = spark.createDataFrame([("D", "geo")], "dataset string, dim string")
    files = sdmx_xml.read_message_files(spark, folder, "D")
    assert sdmx_xml.observations(sdmx_xml.decode_data(files, lists), sdmx_xml.GENERIC).where("dims['geo'] = 'PL'").count() == 3


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_delivered_messages_against_an_element_tree(spark, sf):
    """Every observation of the delivered messages, counted by message, period, value and series attributes."""
    root = data_root(sf)
    want: Counter = Counter()
    for key, content in duckdb.execute(f"SELECT message_id, content FROM '{root}/sdmx_messages.parquet' WHERE octet_length(content) > 0").fetchall():
        try:
            tree = ElementTree.fromstring(content)
        except ElementTree.ParseError:
            continue
        for series in tree.iter():
            for obs in (o for o in series if o.tag.endswith("Obs")) if "Data" in tree.tag else ():
                pairs = {v.get("id"): v.get("value") for v in series.iter() if v.tag.endswith("}Value")}
                own = {c.tag.rpartition("}")[2]: c.get("value") for c in obs}
                area = {k.lower(): v for k, v in (series.attrib | pairs | obs.attrib).items()}
                period, value = own.get("ObsDimension", obs.get("TIME_PERIOD")), own.get("ObsValue", obs.get("OBS_VALUE"))
                known = value is not None and value != "NaN"
                want[key, period, float(value) if known else None, area.get("geo", area.get("ref_area"))] += 1
    rows = ingest.read_sdmx_xml(spark, root).selectExpr("message_id", "concat(year(time), '-Q', quarter(time)) p", "value", "coalesce(dims['geo'], dims['ref_area'], dims['REF_AREA']) g")
    got = Counter(tuple(r) for r in rows.collect())
    assert got == want and sum(got.values()) > 0
