"""Recovery of damaged notebook documents (JSON text holding a ``cells`` array).

Every step is a column expression on one document: regular-expression repairs, a strict
structural test through Spark's JSON variant parser, and pattern salvage of cells. A
table of documents is therefore cleaned with no shuffle, one document per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text repairs, in the order they are applied: (count column, pattern, replacement).
# Leading byte-order marks; control characters other than tab, LF and CR; NaN and infinities
# after a colon and a space; commas before a closing bracket, with the blanks between; and a
# backslash directly before a line feed, which is doubled.
REPAIRS = (
    ("n_bom", "^\ufeff+", ""),
    ("n_control", r"[\x00-\x08\x0B\x0C\x0E-\x1F]", ""),
    ("n_nonfinite", r"(?<=: )(?:-Infinity|Infinity|NaN)", "null"),
    ("n_commas", r",\s*(?=[\]}])", ""),
    ("n_backslash", r"\\(?=\n)", r"\\\\"),
)


def repaired_text(text: Column) -> Column:
    """A text after all repairs, in order."""
    for _, pattern, replacement in REPAIRS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def repair_json(docs: DataFrame, col: str = "text") -> DataFrame:
    """Applies the text repairs in order and counts each kind of fix.

    Text inside JSON strings is edited too. NULL text gives NULL ``repaired``, ``changed``
    false and zero counts.
    """
    text = F.col(col)
    counts = []
    cur = text
    for name, pattern, repl in REPAIRS:
        if name == "n_bom":
            n = F.length(F.regexp_extract(cur, "^\ufeff*", 0))
        else:
            n = F.regexp_count(cur, F.lit(pattern))
        counts.append(F.coalesce(n, F.lit(0)).cast("int").alias(name))
        cur = F.regexp_replace(cur, pattern, repl)
    return docs.select(
        "doc_id",
        cur.alias("repaired"),
        F.coalesce(cur != text, F.lit(False)).alias("changed"),
        *counts,
    )


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_sound(col: Column) -> Column:
    """True when the text is strict JSON holding an object whose ``cells`` member is an array
    of objects, each with a string ``cell_type`` and a ``source`` that is a string or an
    array of strings."""
    v = F.try_parse_json(col)
    cells = F.try_variant_get(v, "$.cells", "array<variant>")

    def cell_ok(c):
        src = F.variant_get(c, "$.source", "variant")
        src_items = F.try_variant_get(c, "$.source", "array<variant>")
        return (
            _kind(c).startswith("OBJECT")
            & (_kind(F.variant_get(c, "$.cell_type", "variant")) == "STRING")
            & (
                (_kind(src) == "STRING")
                | (
                    _kind(src).isin("ARRAY<STRING>", "ARRAY<VOID>")
                    & F.forall(src_items, lambda x: ~F.is_variant_null(x))
                )
            )
        )

    ok = _kind(v).startswith("OBJECT") & cells.isNotNull() & F.forall(cells, cell_ok)
    return F.coalesce(ok, F.lit(False))


def cell_counts(col: Column) -> tuple[Column, Column]:
    """Numbers of code and markdown cells of a sound document."""
    types = F.transform(
        F.try_variant_get(F.try_parse_json(col), "$.cells", "array<variant>"),
        lambda c: F.variant_get(c, "$.cell_type", "string"),
    )
    return (
        F.size(F.filter(types, lambda t: t == "code")).cast("long"),
        F.size(F.filter(types, lambda t: t == "markdown")).cast("long"),
    )


# A JSON string. Possessive repetition never steps back, so its length costs no stack.
JSON_STRING = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'

# An array of JSON strings, whatever separates them; brackets inside a string don't end it.
STRING_ARRAY = rf"\[(?:[\s,]*+{JSON_STRING})*+[\s,]*+\]"

# The type of a cell and its source, one string or an array of them, before the next cell's type.
CELL_PATTERN = rf'"cell_type"\s*+:\s*+"(code|markdown)"(?:(?!"cell_type")[\s\S])*?"source"\s*+:\s*+({JSON_STRING}|{STRING_ARRAY})'


def _decode_source(src: Column) -> Column:
    """The JSON strings of a source put together; one that does not parse stays as written."""
    strings = F.regexp_extract_all(src, F.lit(JSON_STRING), F.lit(0))
    plain = lambda s: F.coalesce(F.from_json(F.concat(F.lit("["), s, F.lit("]")), "array<string>")[0], F.substring(s, F.lit(2), F.length(s) - 2))
    return F.array_join(F.transform(strings, plain), "")


def salvaged_cells(col: Column) -> Column:
    """The cells found by pattern in a text, as an array of (cell_type, source) structs."""
    types = F.regexp_extract_all(col, F.lit(CELL_PATTERN), 1)
    sources = F.regexp_extract_all(col, F.lit(CELL_PATTERN), 2)
    return F.transform(
        F.arrays_zip(types.alias("t"), sources.alias("s")),
        lambda z: F.struct(z["t"].alias("cell_type"), _decode_source(z["s"]).alias("source")),
    )


def salvage_cells(docs: DataFrame, col: str = "text") -> DataFrame:
    """One row per cell found by pattern: doc_id, position, type and source text."""
    return docs.select("doc_id", F.posexplode(salvaged_cells(F.col(col))).alias("cell_index", "cell")).select(
        "doc_id", F.col("cell_index").cast("int"), "cell.cell_type", "cell.source"
    )


NOTICE = "Recovered from a damaged document: cells were salvaged by pattern and outputs are lost."


def rebuild_document(cells: Column) -> Column:
    """A notebook document of a notice, the markdown cells, then the code cells."""

    def cell(kind, source):
        return F.struct(
            F.lit(kind).alias("cell_type"),
            F.create_map().cast("map<string,string>").alias("metadata"),
            source.alias("source"),
        )

    md = F.transform(F.filter(cells, lambda c: c["cell_type"] == "markdown"), lambda c: cell("markdown", c["source"]))
    code = F.transform(F.filter(cells, lambda c: c["cell_type"] == "code"), lambda c: cell("code", c["source"]))
    all_cells = F.concat(F.array(cell("markdown", F.lit(NOTICE))), md, code)
    return F.to_json(
        F.struct(
            all_cells.alias("cells"),
            F.create_map().cast("map<string,string>").alias("metadata"),
            F.lit(4).alias("nbformat"),
            F.lit(5).alias("nbformat_minor"),
        )
    )


def recover_documents(docs: DataFrame, text: str = "text", checkpoint: str = "checkpoint") -> DataFrame:
    """The first sound version of each document: its checkpoint copy, the repaired text, or a
    rebuild from salvaged cells; else failed. Reports the route and the cell counts."""
    d = docs.withColumn("repaired", repaired_text(F.col(text)))
    ck_ok = is_sound(F.col(checkpoint))
    rep_ok = is_sound(F.col("repaired"))
    found = F.when(~ck_ok & ~rep_ok, salvaged_cells(F.col(text)))
    has_cells = F.coalesce(F.size(found) > 0, F.lit(False))
    route = (
        F.when(ck_ok, F.lit("checkpoint"))
        .when(rep_ok, F.lit("repaired"))
        .when(has_cells, F.lit("salvaged"))
        .otherwise(F.lit("failed"))
    )
    staged = d.select("doc_id", route.alias("route"), F.col(checkpoint).alias("_ck"), "repaired", found.alias("_cells"))
    document = (
        F.when(F.col("route") == "checkpoint", F.col("_ck"))
        .when(F.col("route") == "repaired", F.col("repaired"))
        .when(F.col("route") == "salvaged", rebuild_document(F.col("_cells")))
    )
    out = staged.select("doc_id", "route", F.col("route").isin("checkpoint", "repaired").alias("sound"), document.alias("document"), "_cells")
    n_code, n_md = cell_counts(F.col("document"))
    sal_code = F.size(F.filter("_cells", lambda c: c["cell_type"] == "code")).cast("long")
    sal_md = (F.size(F.filter("_cells", lambda c: c["cell_type"] == "markdown")) + 1).cast("long")
    return out.select(
        "doc_id",
        "route",
        "sound",
        "document",
        F.when(F.col("sound"), n_code).when(F.col("route") == "salvaged", sal_code).alias("n_code"),
        F.when(F.col("sound"), n_md).when(F.col("route") == "salvaged", sal_md).alias("n_markdown"),
    )
