"""Small lookup tables shipped to every task.

Gazetteers, watchlist terms and sentiment weights are dimension tables of
a few hundred rows.  They are collected only after checking their size
against a limit, and become literal arrays inside the plan, so each task
applies them per row without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

# Largest lookup table that is shipped inside a plan.
MAX_LOOKUP_ROWS = 50_000


class LookupTooLarge(ValueError):
    """A lookup table exceeds the size that may be shipped to every task."""


def collect_bounded(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS, what: str = "lookup table") -> list[Row]:
    """Collect ``df`` if it has at most ``max_rows`` rows, else raise ``LookupTooLarge``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"{what} has more than {max_rows} rows")
    return rows


def fits_broadcast(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows
