"""Helpers for applying NumPy functions to Arrow batches in slices small enough to fit in task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.llm.columns import null_to_empty

_SLICE_BYTES = 2 << 20

BatchFunction = Callable[[pa.RecordBatch], Sequence]
Arrays = TypeVar("Arrays", bound=tuple)


def readable(name: str = "text") -> Column:
    """Sanitise a text column for UDFs: convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(null_to_empty(name)).alias(name)


def map_arrow_slices(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each batch slice. It must return the columns of ``schema`` in order, or an empty sequence.

    Batches with a ``text`` column are sliced into about 2 MB of text each. A single longer text is never split.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                if columns := list(func(batch_slice)):
                    yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def share(spark: SparkSession, arrays: Arrays) -> Callable[[], Arrays]:
    """Broadcast a named tuple of arrays of bounded size, and return a getter for use on executors.

    Only the field values are broadcast, because executors cannot import the class.
    """
    tuple_cls = type(arrays)
    broadcast = spark.sparkContext.broadcast(tuple(arrays))
    return lambda: tuple_cls(*broadcast.value)


def make_slice_udf(func: BatchFunction, schema: str) -> Callable[..., Column]:
    """Create a struct-returning Arrow UDF, sliced like ``map_arrow_slices``. ``func`` must give one result per row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def run(inputs: pa.Array) -> pa.Array:
        results = (
            func(batch_slice)
            for batch_slice in _iter_slices(pa.RecordBatch.from_struct_array(inputs))
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    return lambda *columns: run(F.struct(*columns))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def _iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = (
        pc.binary_length(batch["text"]).to_numpy()
        if "text" in batch.schema.names
        else np.zeros(len(batch), int)
    )
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch[start:end]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts`` with a leading 0, giving ``len(counts) + 1`` offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``r`` holds ``values[offsets[r]:offsets[r + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. The inverse of ``to_list_array``."""
    return column.flatten().to_numpy(), counts_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_tuple_lists(column: pa.Array) -> list[list[tuple]]:
    """Convert a list array of numeric structs to Python lists of tuples."""
    tuples = list(
        zip(
            *(
                field.to_numpy(zero_copy_only=False).tolist()
                for field in column.flatten().flatten()
            )
        )
    )
    offsets = counts_to_offsets(column.value_lengths().to_numpy()).tolist()
    return [tuples[start:end] for start, end in zip(offsets, offsets[1:])]
