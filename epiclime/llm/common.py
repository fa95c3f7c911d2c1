"""Helpers shared by the operators: tables, Arrow batches, bounded samples."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse.rstrip('/')}/{name}.parquet")


def crc_remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key written as text: a fold that never moves."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


#: Gives freed memory back to the system, where the C library can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``.

    A single longer text forms a run of its own; texts are never cut.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start = size = 0
    for i, n in enumerate(sizes.tolist()):
        if size and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
    # Workers live on after a task, and so would the memory that this batch's results took.
    pa.default_memory_pool().release_unused()
    _trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column as one array, and where each row starts and the last ends."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from concatenated values and the length of each row's list."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def bounded_sample(df: DataFrame, key: str, rows: int, each: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), chosen by a hash of ``key``; with ``each``, so many for each value of that column.

    The choice depends on the keys alone, so a recomputed task picks the same rows.
    """
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    if each:
        totals = df.groupBy(each).agg(F.count("*").alias("_total"))
        return df.join(totals, each).filter(draw * F.col("_total") < (1 << 30) * rows).select(*df.columns)
    total = df.count()
    if total <= rows:
        return df
    return df.filter(draw < int((1 << 30) * rows / total))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name
