"""Shared helpers: packed binary columns and sizes of tables."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def byte_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary or string column in one byte array, and the
    offset at which each value begins (one more offset than values).

    NULL values count as empty.
    """
    arrow = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(arrow, pa.ChunkedArray):
        arrow = pa.concat_arrays(arrow.chunks) if arrow.num_chunks else pa.array([], pa.large_binary())
    arrow = arrow.cast(pa.large_binary())
    if arrow.null_count:
        arrow = arrow.fill_null(b"")
    offsets = np.frombuffer(arrow.buffers()[1], np.int64)[arrow.offset : arrow.offset + len(arrow) + 1]
    if not len(arrow) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(arrow) + 1, np.int64)
    data = np.frombuffer(arrow.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches with at most ``limit`` bytes in
    ``column``, or one row; work on a text takes many times its size."""
    for batch in batches:
        _, offsets = byte_column(batch[column])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`byte_column`."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def packed(*arrays) -> bytes:
    """Arrays as one compressed value, so that a shuffle moves few rows."""
    raw = pickle.dumps(arrays, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(value: bytes) -> tuple:
    return pickle.loads(pa.decompress(value[8:], int.from_bytes(value[:8], "little"), codec="zstd", asbytes=True))


def block_count(df: DataFrame, size: Column, per_block: int) -> int:
    """How many blocks of about ``per_block`` the rows of ``df`` fill, by the
    sum of ``size``."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(1, -(-int(total) // per_block))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add; names
    compare as Spark compares them, regardless of case."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
