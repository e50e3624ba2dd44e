"""How the tokens of one tokenizer correspond to those of another.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte,
the text falls into groups that can be translated on their own; tokens whose
bytes overlap are linked.  Counted over the corpus, the links say which token of
one vocabulary is the usual counterpart of which of the other, as needed to move
embeddings or a distilled model between them.

Texts are shuffled by their full text first, so each distinct one is encoded and
aligned once and counts as often as it occurs.  Links are stored in blocks of
texts (see ``blocks``), which the corpus-wide counts reach with one row for each
distinct pair of a block.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import blocks as B
from tripscope.llm import text as T
from tripscope.llm import tokens
from tripscope.session import run_dir

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_TEXT = "digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_BLOCK = f"""block long, texts array<struct<{_TEXT.replace(' ', ':').replace(',:', ',')}>>, starts array<int>, cells array<int>, times array<int>,
    vocabulary array<long>, weights array<long>"""
_PLACE = 32
_SALTS = 64


class PieceEncoder:
    """Encodes texts with a sentencepiece model; remembers at most ``keep`` words, then starts afresh.

    No piece continues over a space, so the words of a text can be encoded on
    their own.  Texts with other white space before a space are encoded whole.
    """

    def __init__(self, path: str, keep: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.keep, self.known = SentencePieceProcessor(model_file=path), keep, {}
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.tokens = {k: bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [t.split(" ") if self.by_word and not _BLANKS.search(t) else None for t in texts]
        new = {w for ws in words if ws for w in ws if w not in self.known}
        if len(self.known) + len(new) > self.keep:
            self.known, new = {}, {w for ws in words if ws for w in ws}
        new = list(new)
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.model.encode(new, num_threads=1)))
        return [np.array(self.model.encode(t), np.int32) if ws is None else np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32)
                for t, ws in zip(texts, words)]


#: White space that words of their own would not keep together.
_BLANKS = re.compile(r"\A |\s(?: |\Z)")


@dataclass
class Aligned:
    """Texts that both tokenizers keep byte by byte: places in the input, tokens and links of each, ids of linked tokens, groups as text."""

    places: np.ndarray
    tokens: list[np.ndarray]
    links: np.ndarray
    pairs: np.ndarray
    groups: list[memoryview]


class Aligner:
    """Both tokenizers, the length of each token in bytes, and each id in decimals before each mark that may follow."""

    def __init__(self, path_a: str, path_b: str):
        self.encoders = tokens.ByteEncoder(path_a), PieceEncoder(path_b)
        self.width = 1 + max(max(e.tokens) for e in self.encoders)
        self.sizes = [np.array([len(e.tokens.get(k, b"")) for k in range(self.width)]) for e in self.encoders]
        self.written = pa.array([f"{k}{mark}" for mark in ",|;" for k in range(self.width)], pa.large_string())

    def align(self, texts: list[str]) -> Aligned:
        a, b = self.encoders
        ids = [np.array(a.encode(" " + t), np.int32) for t in texts], b.encode(texts)
        # a byte-level tokenizer keeps every text
        whole = [(" " + t).encode() for t in texts]
        places = np.flatnonzero([b"".join(map(b.tokens.__getitem__, own.tolist())) == w for own, w in zip(ids[1], whole)])
        many = [np.array([len(own[k]) for k in places], np.int64) for own in ids]
        edges = np.append(0, np.cumsum([len(whole[k]) for k in places], dtype=np.int64))  # of the texts, in bytes
        ids = [np.concatenate([np.zeros(0, np.int32), *(own[k] for k in places)]) for own in ids]

        ends = [np.cumsum(s[own]) for s, own in zip(self.sizes, ids)]
        marks = np.zeros((2, edges[-1] + 1), bool)
        for mark, e in zip(marks, ends):
            mark[e] = True
        before = np.cumsum(marks, axis=1, dtype=np.int32)  # tokens that end up to a byte
        # between two neighbouring ends lies a stretch with one token of each, and each link has one such stretch
        stretches = np.flatnonzero(marks.any(0))
        pairs = ids[0][before[0][stretches - 1]].astype(np.int64) << _PLACE | ids[1][before[1][stretches - 1]]
        shared = np.flatnonzero(marks.all(0))
        # in the text, a group's tokens of A go before those of B
        order = np.zeros(sum(map(len, ids)), np.int32)
        group = [np.searchsorted(shared, e) for e in ends]
        order[np.arange(len(ids[0])) + np.append(0, before[1][shared])[group[0]]] = ids[0] + self.width * marks[1][ends[0]]
        order[np.arange(len(ids[1])) + before[0][shared][group[1]]] = ids[1] + 2 * self.width * marks[0][ends[1]]
        _, at, data = self.written.take(pa.array(order)).buffers()
        at = np.frombuffer(at, np.int64)[np.append(0, np.cumsum(many[0] + many[1]))].tolist() if len(places) else []
        return Aligned(places, many, np.diff(np.searchsorted(stretches, edges, "right")), pairs,
                       [memoryview(data)[x:y - 1] for x, y in zip(at, at[1:])])


_ALIGNERS: dict[tuple[str, str], Aligner] = {}
_NAMES = ["digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _block(number: int, parts: list[tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    texts, weights, links, pairs = ([p[k] for p in parts] for k in range(4))
    weights, links = np.concatenate(weights), np.concatenate(links)
    coded = pa.array(np.concatenate(pairs)).dictionary_encode()
    cells = np.repeat(np.arange(len(links)) << _PLACE, links) | coded.indices.to_numpy()
    cells, times = np.unique(cells, return_counts=True)
    own, places = cells >> _PLACE, cells & (1 << _PLACE) - 1
    count = np.bincount(places, weights[own], len(coded.dictionary)).astype(np.int64)
    starts = np.append(0, np.cumsum(np.bincount(own, minlength=len(links))))
    made = [pa.array([B.block_number(number)])]
    for x in (pa.concat_arrays(texts), starts.astype(np.int32), places.astype(np.int32), times.astype(np.int32), coded.dictionary, count):
        made.append(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)))
    return pa.RecordBatch.from_arrays(made, ["block", "texts", "starts", "cells", "times", "vocabulary", "weights"])


def _align(path_a: str, path_b: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, digest, many) -> blocks of aligned texts with their links."""
    key = path_a, path_b
    aligner = _ALIGNERS.get(key) or _ALIGNERS.setdefault(key, Aligner(*key))
    parts, held, done = [], 0, 0
    for whole in batches:
        for batch in T.slices(whole):
            found = aligner.align(batch.column("text").to_pylist())
            a, b = found.tokens
            parts.append((pa.StructArray.from_arrays(
                [batch.column("digest").take(pa.array(found.places)), *map(pa.array, (a, b, a + b - found.links, found.links)),
                 pa.array([hashlib.sha256(g).hexdigest() for g in found.groups], pa.string())], _NAMES),
                batch.column("many").to_numpy()[found.places], found.links, found.pairs))
            held += batch.column("text").nbytes
            if held >= B.BLOCK_BYTES:
                yield _block(done, parts)
                parts, held, done = [], 0, done + 1
    if parts:
        yield _block(done, parts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the counts of its links amount to for each text."""
    for batch in batches:
        for k in range(len(batch)):
            texts, starts, cells, times, known = (batch.column(c).slice(k, 1).flatten() for c in ("texts", "starts", "cells", "times", "known"))
            cells, times, starts = cells.to_numpy(), times.to_numpy().astype(np.int64), starts.to_numpy()
            sums = [np.diff(np.append(0, np.cumsum(times * known.field(c).to_numpy(zero_copy_only=False)[cells]))[starts]) for c in ("best", "many")]
            yield pa.RecordBatch.from_arrays([*texts.flatten(), *map(pa.array, sums)],
                                             [*(f.name for f in texts.type), "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Aligns a byte-level tokenizer file A with a sentencepiece model B on every text of (doc_id, text, ...).

    Returns one row per document with the measures of its alignment, and the
    pairs (a, b, many, best): in how many documents tokens with the ids a and b
    are linked, and whether no other b is linked with a in more.  Rows that
    repeat count as documents of their own.  Texts that are null or empty, or that a
    tokenizer does not keep byte by byte, have no tokens.  Intermediate tables are written below ``path``.
    """
    T.ship(__name__, B.__name__, tokens.__name__)
    spark = docs.sparkSession
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("many")).select("text", digest, "many")
    texts.mapInArrow(partial(_align, path_a, path_b), _BLOCK).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    counts = (blocks.select(F.explode(F.arrays_zip("vocabulary", "weights")).alias("p"))
              .groupBy(F.col("p.vocabulary").alias("value")).agg(F.sum("p.weights").alias("many"))
              .withColumn("a", F.shiftright("value", _PLACE).cast("int")))
    most = counts.groupBy("a").agg(F.max("many").alias("most"))  # no more rows than A has ids
    (counts.join(F.broadcast(most), "a").select("value", "a", F.col("value").bitwiseAND((1 << _PLACE) - 1).cast("int").alias("b"), "many",
                                                (F.col("many") == F.col("most")).cast("long").alias("best")).write.parquet(f"{path}/pairs"))
    pairs = spark.read.parquet(f"{path}/pairs")

    measured = (blocks.drop("vocabulary", "weights").join(B.looked_up(blocks, pairs, "many", "best"), "block")
                .mapInArrow(_measure, f"{_TEXT}, n_best long, count_sum long"))
    # one text may be that of a third of all documents, so its measures are handed back in parts
    rows = docs.select("doc_id", digest, F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).alias("salt"))
    parts = rows.where("digest is not null").select("digest", "salt").distinct()
    rows = rows.join(parts.join(measured, "digest"), ["digest", "salt"], "left")
    return rows.select("doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES),
                       F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")), pairs.select("a", "b", "many", F.expr("best = 1").alias("best"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary on all documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = map(tokens.tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(docs, *files, run_dir(spark, "alignment"))[0]
