"""Turning plain Python functions over rows into Arrow batch functions for Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def batches(rows: Iterator[tuple], schema: T.StructType, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows from an iterator of tuples."""
    arrow = to_arrow_schema(schema)
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield batch()
            held = []
    if held:
        yield batch()


def values(column: pa.Array) -> list:
    """Values of a column as Python objects; null lists of numbers come as empty ones, and are read all at once."""
    if not pa.types.is_list(column.type) or not pa.types.is_integer(column.type.value_type):
        return column.to_pylist()
    column = column.fill_null([]) if column.null_count else column
    numbers, ends = column.flatten().to_numpy(zero_copy_only=False).tolist(), column.offsets.to_numpy()
    ends = (ends - ends[0]).tolist()
    return [numbers[a:b] for a, b in zip(ends, ends[1:])]


def slices(source: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, which bounds what a task holds as Python objects."""
    for b in source:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


def with_columns(column: str, new: T.StructType, make: Callable[[list], list[list]], rows: int = 500):
    """A ``mapInArrow`` function replacing the first column, ``column``, by new ones made from its values.

    ``make`` takes the values of up to ``rows`` rows and returns one list for each new
    column. The other columns pass through untouched.
    """
    fields = list(to_arrow_schema(new))

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(source, rows):
            made = make(values(b.column(0)))
            arrays = [b.column(i) for i in range(1, b.num_columns)]
            arrays += [pa.array(v, f.type) for v, f in zip(made, fields)]
            names = b.schema.names[1:] + [f.name for f in fields]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run
