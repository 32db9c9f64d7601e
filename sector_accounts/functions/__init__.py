"""Column expressions: missing values, exact sums, quarters and code handling."""
from sector_accounts.functions.values import clean_value, exact_sum, sum0

__all__ = [
    "clean_value",
    "exact_sum",
    "sum0",
]
