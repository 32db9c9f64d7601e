"""Which documents models learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that nothing is learned from: a third of all, by their id's checksum. A
    document without an id is not among them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
