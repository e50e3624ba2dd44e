"""Embedding tables: usable vectors, and batches of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows whose vector is neither null, empty nor zero and has finite components only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return (rows.select(F.col("vec_id").cast("long"), "embedding")
            .where("vec_id is not null and embedding is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0)))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def same_length(column: pa.Array) -> Iterator[np.ndarray]:
    """Row numbers, for each length of a vector."""
    sizes = column.value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of a table sorted by ``key`` that end where a group ends, and the bounds of their groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and held and held[-1].column(key)[0].as_py() == keys[0]:
            held.append(batch)
            continue
        yield from _grouped([*held, batch.slice(0, last)], key)
        held = [batch.slice(last)]
    yield from _grouped(held, key)


def _grouped(parts: list[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    if sum(map(len, parts)):
        batch = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        keys = batch.column(key).to_numpy()
        yield batch, np.append(np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)), len(keys))
