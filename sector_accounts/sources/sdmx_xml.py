"""SDMX-ML 2.1 messages, stored one per row, decoded into observations and code lists.

Providers choose their own namespace prefixes and, in structure-specific messages, name the
attributes after the dataset's dimensions. So elements are matched by their local names, and
dimensions by the names that the code lists give. Each task reads its messages with the
standard XML parser; a message that breaks off gives no rows but its rejected content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.functions.periods import to_quarter
from sector_accounts.sources.tables import store

STRUCTURE_SPECIFIC = "StructureSpecificData"
GENERIC = "GenericData"
STRUCTURE = "Structure"

#: Decoded rows that a task holds at most before it passes them on, besides one message's.
CHUNK = 20_000

_QUARTER = r"^\d{4}-Q[1-4]$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

OBSERVATION_FIELDS = {"dims": "map<string,string>", "period": "string", "obs_value": "string", "obs_status": "string"}
CODE_FIELDS = {"dim": "string", "dim_pos": "int", "code": "string", "code_pos": "int"}
_ARROW = {"string": pa.string(), "int": pa.int32(), "map<string,string>": pa.map_(pa.string(), pa.string())}


def _walk(content: bytes, start: Callable[[list[str], dict[str, str]], None], end: Callable[[str], None]) -> tuple[str, str | None]:
    """Call ``start`` with the path of local names and the attributes of every element, and
    ``end`` with its name. Returns the root's name and the header's prepared time; raises
    ``ExpatError`` if the content is not well-formed."""
    path: list[str] = []
    root, prepared = "", []

    def opened(name: str, attributes: dict[str, str]) -> None:
        nonlocal root
        path.append(name.rpartition(":")[2])
        root = root or path[0]
        start(path, attributes)

    def text(data: str) -> None:
        if path[1:] == ["Header", "Prepared"]:
            prepared.append(data)

    parser = expat.ParserCreate()
    parser.StartElementHandler = opened
    parser.EndElementHandler = lambda _: end(path.pop())
    parser.CharacterDataHandler = text
    parser.Parse(content, True)
    return root, "".join(prepared).strip() or None


def read_observations(content: bytes, dims: list[str]) -> tuple[str, str | None, list[tuple]]:
    """Root name, prepared time and observations of a data message in either layout.

    An observation is ``(dimensions, period, value, status)`` as written. Its attributes are its
    own and its series'; in a generic message, the pairs of the series key are those of the series.
    """
    names = {d: d.lower() for d in dims}
    series: dict[str, str] = {}
    own: dict[str, str] = {}
    found: list[tuple] = []
    shared: list[tuple[str, str]] | None = None

    def codes(attributes: dict[str, str]) -> list[tuple[str, str]]:
        lower = {k.lower(): v for k, v in attributes.items()}
        return [(d, lower[n]) for d, n in names.items() if n in lower]

    def start(path: list[str], attributes: dict[str, str]) -> None:
        nonlocal series, own, shared
        name, inside = path[-1], path[-2] if len(path) > 1 else ""
        if name == "Series":
            series, own, shared = dict(attributes), {}, None
        elif name == "Obs":
            own = dict(attributes)
        elif name == "Value" and "id" in attributes:
            if inside == "SeriesKey":
                series[attributes["id"]] = attributes.get("value", "")
            elif inside == "ObsKey" or inside == "Attributes" and "Obs" in path and attributes["id"] == "OBS_STATUS":
                own[attributes["id"]] = attributes.get("value", "")
        elif name in ("ObsDimension", "ObsValue") and "value" in attributes:
            own["TIME_PERIOD" if name == "ObsDimension" else "OBS_VALUE"] = attributes["value"]

    def end(name: str) -> None:
        nonlocal series, shared
        if name == "Series":
            series, shared = {}, None
        elif name == "Obs":
            if own.keys() <= {"TIME_PERIOD", "OBS_VALUE", "OBS_STATUS"} and not dims_of_time:
                # Most observations add no dimension to those of their series.
                shared = codes(series) if shared is None else shared
                key = shared
            else:
                lower = {k.lower() for k in own}
                key = codes({k: v for k, v in series.items() if k.lower() not in lower} | own)
            all_of = series | own
            found.append((key, all_of.get("TIME_PERIOD"), all_of.get("OBS_VALUE"), all_of.get("OBS_STATUS")))

    dims_of_time = {"time_period", "obs_value", "obs_status"} & set(names.values())
    root, prepared = _walk(content, start, end)
    return root, prepared, found


def read_structure(content: bytes, _: list[str]) -> tuple[str, str | None, list[tuple]]:
    """Root name, prepared time and ``(dim, dim_pos, code, code_pos)`` rows of a structure message.

    A dimension that refers to no code list of the message gives one row without a code. The time
    dimension and attributes give none.
    """
    lists: list[tuple[dict[str, str], list[str]]] = []
    dimensions: list[tuple[str, dict[str, str]]] = []

    def start(path: list[str], attributes: dict[str, str]) -> None:
        name = path[-1]
        if name == "Codelist":
            lists.append((attributes, []))
        elif name == "Code" and path[-2] == "Codelist":
            lists[-1][1].append(attributes.get("id", ""))
        elif name == "Dimension" and path[-2] == "DimensionList":
            dimensions.append((attributes.get("id", ""), {}))
        elif name == "Ref" and path[-4:-1] == ["Dimension", "LocalRepresentation", "Enumeration"]:
            dimensions[-1][1].update(attributes)

    root, prepared = _walk(content, start, lambda _: None)
    rows: list[tuple] = []
    for i, (dim, ref) in enumerate(dimensions):
        same = [codes for of, codes in lists if "id" in ref and all(of.get(k) == ref[k] for k in ("id", "agencyID", "version") if k in ref and k in of)]
        rows += [(dim, i, code, j) for j, code in enumerate(same[0])] if same and same[0] else [(dim, i, None, None)]
    return root, prepared, rows


def _decode(messages: DataFrame, read: Callable, id_col: str, fields: dict[str, str]) -> DataFrame:
    """``messages`` (``id_col``, ``dataset``, ``dims``, ``content``) as rows of ``fields``.

    Each row has the message's id, its ``dataset``, its root's name as ``layout`` and ``last_update``. A
    well-formed message without rows gives one whose ``fields`` are NULL, and so does one that is not
    well-formed, without a ``layout`` and with its content as ``rejected``. Missing and empty contents
    give no row.
    """
    kind = messages.schema[id_col].dataType.simpleString()
    nothing = (None,) * len(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            types = [batch.schema.types[0], pa.string(), pa.string(), pa.string(), pa.binary(), *(_ARROW[t] for t in fields.values())]

            def pack(rows: list[tuple], types: list[pa.DataType] = types) -> pa.RecordBatch:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                return pa.RecordBatch.from_arrays(columns, [id_col, "dataset", "layout", "last_update", "rejected", *fields])

            for i in range(batch.num_rows):
                key, dataset, dims, content = (column[i].as_py() for column in batch.columns)
                if not content:
                    continue
                try:
                    layout, prepared, found = read(content, dims or [])
                    rows += [(key, dataset, layout, prepared, None, *row) for row in found or [nothing]]
                except expat.ExpatError:
                    rows.append((key, dataset, None, None, content, *nothing))
                if len(rows) >= CHUNK:
                    yield pack(rows)
                    rows = []
            if rows:
                yield pack(rows)

    schema = f"{id_col} {kind}, dataset string, layout string, last_update string, rejected binary, "
    return messages.select(id_col, "dataset", "dims", F.col("content").cast("binary")).mapInArrow(run, schema + ", ".join(map(" ".join, fields.items())))


def dataset_dimensions(codelists: DataFrame) -> DataFrame:
    """The names of each dataset's dimensions, as ``dims``. The table is stored: it is as small as the
    structure definitions, and with its size known Spark hands it to all tasks while it is."""
    return store(codelists.groupBy("dataset").agg(F.array_sort(F.collect_set("dim")).alias("dims")), "dataset_dimensions")


def decode_data(messages: DataFrame, codelists: DataFrame, id_col: str = "message_id") -> DataFrame:
    """Data messages as one row per observation: ``dims`` (codes by dimension name), ``period``,
    ``obs_value``, ``obs_status`` as written, beside the columns that all decoded messages have."""
    named = messages.join(dataset_dimensions(codelists), "dataset", "left")
    return _decode(named, read_observations, id_col, OBSERVATION_FIELDS)


def decode_structures(messages: DataFrame, id_col: str = "structure_id") -> DataFrame:
    """Structure messages as one row per dimension and code, both numbered from 0 in the message's order."""
    return _decode(messages.withColumn("dims", F.lit(None).cast("array<string>")), read_structure, id_col, CODE_FIELDS)


def rejected(decoded: DataFrame, id_col: str = "message_id") -> DataFrame:
    """Messages that are not well-formed, with their content."""
    return decoded.where(F.col("rejected").isNotNull()).select(id_col, "dataset", F.col("rejected").alias("content"))


def quarter(period: Column) -> Column:
    """The first day of a quarter written like ``2021-Q3``; NULL for any other period."""
    return F.when(period.rlike(_QUARTER), to_quarter(period))


def number(text: Column) -> Column:
    """A value as written, as a double; NULL if absent, ``NaN`` or no number."""
    text = F.trim(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def observations(decoded: DataFrame, *layouts: str, id_col: str = "message_id") -> DataFrame:
    """Observation rows of the messages in the given layouts."""
    rows = decoded.where(F.col("layout").isin(*layouts) & F.col("dims").isNotNull())
    return rows.select(
        id_col, "dataset", "dims", quarter(F.col("period")).alias("time"), number(F.col("obs_value")).alias("value"), "obs_status", "last_update"
    )


def read_message_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Message files below ``path`` in the form that the decoders take: ``message_id`` is the file's path."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("path").alias("message_id"), F.lit(dataset).alias("dataset"), "content")
