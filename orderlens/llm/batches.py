"""Helpers for steps that read texts as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXT_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], most: int = _TEXT_BYTES) -> Iterator[tuple[list, list]]:
    """The ids and texts of (id, text) batches, about ``most`` characters of text at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            ids.append(key)
            texts.append(text)
            size += len(text or "")
            if size > most:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values: the bytes of ``values`` between each two neighbouring ``edges``."""
    offsets = np.ascontiguousarray(edges * values.dtype.itemsize, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, kind: np.dtype | type) -> tuple[np.ndarray, np.ndarray]:
    """What ``packed`` was given: all values in a row, and the edges between those of neighbouring rows."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    size = np.dtype(kind).itemsize
    count = int(edges[-1] - edges[0]) // size
    values = np.frombuffer(data, kind, count, int(edges[0])) if count else np.zeros(0, kind)
    return values, (edges - edges[0]) // size


def spread_keys(spark: SparkSession, kind: str = "int") -> list[int]:
    """Numbers that Spark's hash partitioning, by a column of type ``kind``, sends to a partition each."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.pmod(F.hash(F.col("id").cast(kind)), F.lit(parts))
    keys = spark.range(0, 40 * parts, 1, 1).groupBy(place).agg(F.min("id").cast("int").alias("key")).collect()
    return sorted(r["key"] for r in keys)


def broadcast_if_small(table: DataFrame, rows: int = 200_000) -> DataFrame:
    """Marks ``table`` for a broadcast if it has at most ``rows`` rows; otherwise joins with it are shuffled.

    The table is counted for this, so it should be stored or checkpointed.
    """
    return F.broadcast(table) if table.count() <= rows else table
