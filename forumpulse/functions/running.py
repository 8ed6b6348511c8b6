"""Running sums of arrays, inside each row."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship the function by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def running_sums(numbers: Column) -> Column:
    """The running sums of each array of whole numbers; a null array gives an empty one.

    The built-in array functions take quadratic time for this, and a window
    has to sort one row per number.  Here numpy sums a whole batch of arrays.
    """
    @F.arrow_udf("array<bigint>")
    def sums(arrays: pa.Array) -> pa.Array:
        sizes = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        totals = np.concatenate([[0], np.cumsum(arrays.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)])
        own = totals[1:] - np.repeat(totals[bounds[:-1]], sizes)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own, pa.int64()))

    return sums(numbers)
