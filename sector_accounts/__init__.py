"""Quarterly sector accounts on Spark.

Loads provider observation tables, derives their current view and checks the
accounting identities of the national sector accounts: resources against uses,
non-financial against financial net lending, stock changes against flows,
totals against their parts, and whom-to-whom symmetry. Every operator is a
function from DataFrames to DataFrames; the jobs in :mod:`sector_accounts.plans`
wire them to tables stored as Parquet.
"""

__all__ = ["schemas"]
