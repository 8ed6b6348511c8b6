"""Row functions over Arrow batches, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of a ``name type, name type`` column list."""
    pairs = (field.split() for field in columns.split(","))
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in pairs])


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    values = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(list(v), f.type) for v, f in zip(values, schema)], schema=schema)


def map_rows(frame: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str,
             chunk: int = 2048) -> DataFrame:
    """Apply a generator to the rows of each partition.

    ``function`` gets the partition's rows as tuples and yields result tuples
    of ``columns``; at most ``chunk`` results are held at once.
    """
    schema = arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        results = iter(function(rows))
        while part := list(islice(results, chunk)):
            yield to_batch(part, schema)

    return frame.mapInArrow(run, columns)
