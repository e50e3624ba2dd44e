"""Whole texts of an Arrow batch as byte arrays, and the hashes of their words.

All helpers run inside Spark tasks on one slice of a batch at a time, so their
memory is bounded by ``SLICE_BYTES`` or by the longest single text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

#: Arrays of eight bytes for each byte of a slice are common, so that a worker needs some hundred MB at most.
SLICE_BYTES = 512 << 10
_U = np.uint64

#: White space of the word rule ``[^\x20\x09-\x0D]+``.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: One random odd number per byte value, and the base of the rolling hash.
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def ship(*modules: str) -> None:
    """Sends these modules to the executors with the functions that use them, which need no installed copy."""
    for name in {__name__, *modules}:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def extended(schema: StructType, more: str) -> StructType:
    """The schema with the columns of a schema text added."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result."""
    h = h ^ (h >> _U(33))
    h = h * _U(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U(33))
    h = h * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts together have about SLICE_BYTES, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for whole in batches:
        for batch in slices(whole):
            texts = [None if t is None else len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True)
                     for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def packed(docs: DataFrame) -> DataFrame:
    """The rows with each text compressed, which takes a third less room in a shuffle; ``unpacked`` has the texts again."""
    return docs.mapInArrow(_pack, StructType([StructField(f.name, BinaryType() if f.name == "text" else f.dataType) for f in docs.schema]))


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``packed`` with their texts as bytes, about SLICE_BYTES or one longer text at a time."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts, size, start = [], 0, 0
        for k, text in enumerate(batch.column("text").to_pylist(), 1):
            if text is not None:
                n = int.from_bytes(text[:8], "little")
                text = codec.decompress(text[8:], n, asbytes=True) if n else b""
                size += n
            texts.append(text)
            if size >= SLICE_BYTES or k == len(batch):
                part = batch.slice(start, k - start)
                yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))
                texts, size, start = [], 0, k


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts, with the end; null counts as empty."""
    column = pc.fill_null(column.cast(pa.binary()), b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
    return have[:n]


def words(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word, with the end."""
    solid = ~SPACE[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


class Ranges:
    """Hashes of byte ranges, each in constant time; equal bytes have equal hashes wherever they stand."""

    def __init__(self, raw: np.ndarray):
        self.total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * _power(_BASE, len(raw)), out=self.total[1:])
        self.back = _power(pow(_BASE, -1, 1 << 64), len(raw) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Ranges(raw).hash(starts, ends)


def joined(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` neighbours of ``h``, in order."""
    out = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for k in range(n):
        out += h[k:k + len(out)] * _U(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    return mix(out)


class Sequence:
    """Hashes of ranges of a sequence of hashes, such as those of words, each in constant time."""

    def __init__(self, items: np.ndarray):
        self.total = np.append(_U(0), np.cumsum(items * _power(_BASE, len(items))))
        self.back = _power(pow(_BASE, -1, 1 << 64), len(items) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))
