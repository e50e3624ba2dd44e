"""Packing documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence.  Only the histogram of
piece lengths is packed: lengths are placed longest first, each into the pack
that is shortest so far, and equal packs are kept as one pattern with a count.
Pieces then find their place in the patterns by their rank among the pieces of
their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T
from tripscope.llm import tokens

LENGTH = 2048
#: Pieces of one length that are ranked in one task, about.
RANKED = 500_000


def shortest_pack_first(histogram: dict[int, int], length: int = LENGTH) -> list[tuple[list[int], int]]:
    """(piece lengths, how many packs look like this), from how many pieces each length has."""
    packs: dict[int, list[tuple[list[int], int]]] = {}  # by free room
    room = length
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        room = length
        while left:
            while room >= size and not packs.get(room):
                room -= 1
            if room < size:
                each = length // size  # new packs, each filled as far as this length goes
                for n, many in ((each, left // each), (left % each, 1)):
                    if n and many:
                        packs.setdefault(length - n * size, []).append(([size] * n, many))
                break
            pieces, many = packs[room].pop()
            used = min(many, left)
            if many > used:
                packs[room].append((pieces, many - used))
            packs.setdefault(room - size, []).append(([*pieces, size], used))
            left -= used
    return [x for found in packs.values() for x in found]


def _cut(path: str, length: int, keep_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(path)
        for whole in batches:
            for batch in T.slices(whole):
                rows = []
                for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                    for start in range(0, len(ids), length):
                        own = ids[start:start + length].tobytes()
                        rows.append((doc, start, len(own) // 4, zlib.crc32(own), len(ids), own if keep_ids else None))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [*[pa.int64()] * 5, pa.binary()])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, keep_ids: bool = True) -> DataFrame:
    """(doc_id, text) -> one row for each piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids.

    A null or empty text still has its end id.  Each id lies in one piece, and
    the pieces of a sequence follow each other without gaps from offset 0; what
    a sequence lacks at its end is padding.  Rows of one id are packed each on
    its own.  ``ids`` holds little-endian unsigned 32-bit integers, or null
    without ``keep_ids``.
    """
    T.ship(__name__, tokens.__name__)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = docs.mapInArrow(_cut(tokenizer, length, keep_ids), "doc_id long, start long, length long, ids_crc32 long, "
                             "doc_tokens long, ids binary").checkpoint()
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, sequence, ranked = [], 0, dict.fromkeys(histogram, 0)
    for sizes, many in shortest_pack_first(histogram, length):
        offset = 0
        for size in sizes:
            slots.append((size, ranked[size], sequence, offset))
            ranked[size] += many
            offset += size
        sequence += many
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    plan = pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # lengths and ranks as one ascending key
        slot = plan.value
        keys = slot[:, 0] << 48 | slot[:, 1]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            own = slot[np.searchsorted(keys, size << 48 | rank, "right") - 1]
            rest = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(own[:, 2] + rank - own[:, 1]), pa.array(own[:, 3])],
                                             [*rest.schema.names, "sequence_id", "offset"])

    cells = 1 + sum(histogram.values()) // RANKED
    pieces = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start"), F.lit(cells)))
    before = pieces.groupBy("length", "cell").agg(F.count("*").alias("n")).select(
        "length", "cell", F.expr("sum(n) over (partition by length order by cell) - n").alias("before"))
    ranks = (pieces.withColumn("rank", F.expr("row_number() over (partition by length, cell order by doc_id, start, ids_crc32) - 1"))
             .join(before, ["length", "cell"]).withColumn("rank", F.col("rank") + F.col("before")).drop("cell", "before"))
    ranks = ranks.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "rank")
    return ranks.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
                            "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer or tokens.tokenizer_file("byte_bpe_50k.json"), keep_ids=False).drop("ids")
