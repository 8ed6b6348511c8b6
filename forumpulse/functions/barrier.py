"""Keep an expensive column computed once per row.

The optimizer merges adjacent projections and pushes filters below them by
substituting column definitions.  A definition referenced inside an array
lambda counts as one reference but runs once per array element, and a
definition referenced by a pushed-down filter runs again in the filter.
For the array-heavy text columns that can multiply the work many times.
Passing the columns through a one-row generator stops both rewrites, so
each column is computed exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``df`` with ``columns`` computed once, before later steps use them."""
    others = [c for c in df.columns if c not in columns]
    packed = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(*others, F.inline(packed))
