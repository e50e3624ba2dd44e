"""Token ids on disk: canonical length-limited Huffman codes in independent blocks.

A store is a folder with two Parquet tables.

``codes``   one row: ``lengths``, the code length of each id as a byte, 0 for
            ids that don't occur.  Codes are canonical: shorter first, then by id.
``blocks``  ``part``, ``block`` (ascending order of documents), ``doc_ids``,
            ``doc_tokens``, ``bits`` (the codes, first bit highest) and
            ``checkpoints`` (the bit offset of every 256th id), so that a block
            can be decoded from many places at once, or in part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T
from tripscope.llm import tokens
from tripscope.session import run_dir

MOST_BITS, STEP = 16, 256
#: Ids in a block, about; a longer document has a block of its own.
BLOCK = 1 << 20


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """The best code lengths of at most ``most`` bits (package-merge); more bits if there are more ids than codes."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    most = max(most, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(most):
        merged = np.concatenate([weight, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weight))
        merged = merged[rank]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for level in reversed(levels):
        own = int(level[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes, longest = np.zeros(len(lengths), np.uint64), int(lengths.max(initial=0))
    room = np.uint64(1) << (longest - lengths[order]).astype(np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (longest - lengths[order]).astype(np.uint64)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes in a row, and the bit offset of every STEP-th id."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    word = starts >> 5
    value = codes[ids] << (64 - (starts & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    both = np.bitwise_or.reduceat(value, first)  # codes don't overlap
    out = np.zeros(int(ends[-1] >> 5) + 2, np.uint32)
    out[word[first]] = (both >> np.uint64(32)).astype(np.uint32)
    out[word[first] + 1] |= both.astype(np.uint32)
    return out.astype(">u4").tobytes(), starts[::STEP]


def decode(bits: bytes, checkpoints: np.ndarray, n: int, lengths: np.ndarray) -> np.ndarray:
    """The ids, read from all checkpoints side by side, one table look-up for each."""
    longest = int(lengths.max())
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order, 1 << (longest - lengths[order]).astype(np.int64))
    table = np.append(table, np.zeros((1 << longest) - len(table), table.dtype)).astype(np.uint32)
    raw = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = np.append(raw[:-1] << np.uint64(32) | raw[1:], raw[-1:] << np.uint64(32))
    at, out = checkpoints.astype(np.int64), np.zeros((STEP, len(checkpoints)), np.uint32)
    shift = np.uint64(64 - longest)
    last = (len(raw) - 1) * 32
    for k in range(STEP):
        out[k] = table[((pairs[at >> 5] << (at & 31).astype(np.uint64)) >> shift).astype(np.int64)]
        at = np.minimum(at + lengths[out[k]], last)
    return out.T.ravel()[:n]


def _tokenize(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(path)
        for whole in batches:
            for batch in T.slices(whole):
                ids = encoder.encode(batch.column("text"))
                # two bytes for each id where they suffice
                small = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else x.tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(map(len, ids)), pa.int64()),
                                                  pa.array(small, pa.binary())], ["doc_id", "n_tokens", "ids"])
    return run


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids")):
        raw = ids.as_buffer()
        yield np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in _ids(batch):
            more = np.bincount(ids)
            if len(more) > len(counts):
                counts = np.pad(counts, (0, len(more) - len(counts)))
            counts[:len(more)] += more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": seen, "n": counts[seen]})


def _write(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.frombuffer(model.value, np.uint8)
        codes, part, block = canonical_codes(lengths), TaskContext.get().partitionId(), 0
        docs, held, size = [], [], 0

        def made() -> pa.RecordBatch:
            bits, at = encode(np.concatenate(held), lengths, codes)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "doc_tokens": pa.array([list(map(len, held))], pa.list_(pa.int64())),
                "bits": pa.array([bits], pa.binary()), "checkpoints": pa.array([at], pa.list_(pa.int64()))})

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), _ids(batch)):
                if held and size + len(ids) > BLOCK:
                    yield made()
                    docs, held, size, block = [], [], 0, block + 1
                docs.append(doc)
                size += len(ids)
                held.append(ids.astype(np.uint32))
        if held:
            yield made()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Writes the ids of (doc_id, text) to a new store, ascending by doc_id, null first.

    Each document ends with the end id; a null or empty text has nothing else.
    Rows of one id follow each other.
    """
    T.ship(__name__, tokens.__name__)
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    made = docs.mapInArrow(_tokenize(tokenizer), "doc_id long, n_tokens long, ids binary").checkpoint()
    counts = made.mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total).tobytes()
    spark.createDataFrame([(lengths,)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")
    (made.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "ids")
     .mapInArrow(_write(spark.sparkContext.broadcast(lengths)), "part int, block int, doc_ids array<long>, "
                 "doc_tokens array<long>, bits binary, checkpoints array<long>").write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """A store's documents: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids.

    ``ids`` holds little-endian unsigned 32-bit integers, or null without ``keep_ids``.
    """
    T.ship(__name__, tokens.__name__)
    lengths = spark.sparkContext.broadcast(spark.read.parquet(f"{path}/codes").first().lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.expr("aggregate(doc_tokens, 0L, (a, x) -> a + x)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.expr("sum(n) over (order by part) - n").alias("before"))
    starts = sizes.withColumn("within", F.expr("sum(n) over (partition by part order by block) - n")).join(
        F.broadcast(parts), "part").select("part", "block", (F.col("before") + F.col("within")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.frombuffer(lengths.value, np.uint8)
        for batch in batches:
            for k in range(len(batch)):
                block = {c: batch.column(c)[k] for c in batch.schema.names}
                n = block["doc_tokens"].values.to_numpy(zero_copy_only=False)
                ids = decode(block["bits"].as_buffer(), block["checkpoints"].values.to_numpy(zero_copy_only=False), int(n.sum()), size)
                ends = np.cumsum(n)
                each = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - n, ends)]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(ends - n + block["start"].as_py()), pa.array(n),
                     pa.array(map(zlib.crc32, each), pa.int64()), pa.array(each if keep_ids else [None] * len(each), pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return blocks.join(starts, ["part", "block"]).select("doc_ids", "doc_tokens", "bits", "checkpoints", "start").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Stores the ids of the whole corpus under the shared folder, and reads them back."""
    path = run_dir(spark, "tokens")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_tokens(docs, path, tokenizer or tokens.tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path, keep_ids=False).drop("ids")
