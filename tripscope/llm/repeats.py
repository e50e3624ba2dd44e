"""Removing passages that occur more than once, to the byte.

Every byte covered by a string of a given length, 400 bytes unless told
otherwise, that also starts anywhere else goes.
Sorting all suffixes of the corpus would move each byte many times over, so
suffixes are ranked by way of a cover of sample positions:

1. The sample of a suffix is the position of the least 24-byte hash in as many of
   its first bytes as that length.  Equal strings of the length have their sample
   at the same place, so they fall into one bucket: same sample string, same
   distance to it.
   Neighbouring suffixes share their sample and travel as one run.
2. Runs with the same bytes have the same rank.  Where two or more have it, all
   their suffixes are repeats, and one run stands for them from here on.
3. Where a sample string has several ranks, its runs are cut into steps of 16
   suffixes, which are ranked by the bytes that their suffixes have in common;
   steps that tie there but differ at the ends are ranked suffix by suffix.

Ranks are 64-bit hashes: any order will do, as only ties matter.  All ranking is
by aggregations that combine rows before they are moved, so a passage that very
many documents share is never gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T

LENGTH, GRAM, STEP = 400, 24, 16
_PLACE = 30


def least_of_each(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    blocks = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _runs(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of suffixes with one sample: its first suffix, their number, the distance to the sample, hashes."""
    for whole in batches:
        for batch in T.slices(whole):
            raw, at = T.utf8(batch.column("text"))
            if len(raw) < length:
                continue
            ranges, spots = T.Ranges(raw), np.arange(len(raw) - GRAM + 1)
            grams = ranges.hash(spots, spots + GRAM)
            place = np.uint64((1 << _PLACE) - 1)
            sample = (least_of_each(grams & ~place | spots.astype(np.uint64), length - GRAM + 1) & place).astype(np.int64)
            doc = np.repeat(np.arange(len(batch)), np.diff(at))[:len(sample)]
            inside = np.arange(len(sample)) + length <= at[doc + 1]
            change = np.append(True, (np.diff(sample) != 0) | (np.diff(doc) != 0) | (np.diff(inside.astype(np.int8)) != 0))
            first = np.flatnonzero(change)
            n = np.diff(np.append(first, len(sample)))
            first, n = first[inside[first]], n[inside[first]]
            far = sample[first] - first
            rank = T.mix(ranges.hash(first, first + n - 1 + length) + far.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tid").take(pa.array(doc[first])), pa.array((first - at[doc[first]]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(far.astype(np.int32)),
                 pa.array(grams[sample[first]].view(np.int64)), pa.array(rank.view(np.int64))],
                ["tid", "first", "n", "far", "sample", "rank"])


def _extract(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs of each text."""
    for whole in T.unpacked(batches):
        for batch in T.slices(whole):
            raw, at = T.utf8(batch.column("text"))
            runs = batch.column("runs")
            owner = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy())
            runs = runs.flatten()
            first, n = (runs.field(c).to_numpy() for c in ("first", "n"))
            start = at[owner] + first
            data = raw.tobytes()
            taken = pa.array([data[a:b] for a, b in zip(start.tolist(), (start + n - 1 + length).tolist())], pa.binary())
            names = ["first", "n", "far", "sample", "rank"]
            yield pa.RecordBatch.from_arrays([batch.column("tid").take(pa.array(owner)), *(runs.field(c) for c in names), taken],
                                             ["tid", *names, "bytes"])


def _steps(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps of suffixes with about the same distance to the sample: hashes of their common and of all their bytes."""
    for whole in batches:
        for batch in T.slices(whole, "bytes"):
            raw, at = T.utf8(batch.column("bytes"))
            n, far = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "far"))
            low, high = (far - n + 1) >> 4, far >> 4
            many = high - low + 1
            own = np.repeat(np.arange(len(n)), many)
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
            near = far[own] - STEP * step  # the suffix nearest to the sample, if the run has it
            a, b = np.maximum(near - STEP + 1, 0), np.minimum(near, n[own] - 1)
            ranges, sample = T.Ranges(raw), batch.column("sample").to_numpy().view(np.uint64)[own]
            base = at[own]
            core = T.mix(ranges.hash(base + near, base + near - STEP + 1 + length) + sample + step.astype(np.uint64))
            full = T.mix(ranges.hash(base + a, base + b + length) + core + (near - a << 8 | near - b).astype(np.uint64))
            take = pa.array(own)
            first = batch.column("first").to_numpy()[own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tid").take(take), batch.column("rank").take(take), pa.array(core.view(np.int64)), pa.array(full.view(np.int64)),
                 pa.array((first + a).astype(np.int32)), pa.array((b - a + 1).astype(np.int32)), pa.array(a.astype(np.int32))],
                ["tid", "rank", "core", "full", "first", "n", "skip"])


def _suffixes(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in T.slices(whole, "bytes"):
            raw, at = T.utf8(batch.column("bytes"))
            steps = batch.column("steps")
            owner = np.repeat(np.arange(len(batch)), steps.value_lengths().to_numpy())
            steps = steps.flatten()
            first, n, skip, core = (steps.field(c).to_numpy() for c in ("first", "n", "skip", "core"))
            own = np.repeat(np.arange(len(n)), n)
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = at[owner[own]] + skip[own] + k
            # equal strings in one bucket have the same distance to the sample
            h = T.mix(T.Ranges(raw).hash(start, start + length) + core[own].view(np.uint64))
            take = pa.array(owner[own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("tid").take(take), batch.column("rank").take(take), pa.array(h.view(np.int64)), pa.array((first[own] + k).astype(np.int32))],
                ["tid", "rank", "suffix", "first"])


def _tied(rows: DataFrame, by: str) -> DataFrame:
    """Values of a column that runs of different ranks share."""
    return rows.groupBy(by).agg(F.min("rank").alias("a"), F.max("rank").alias("b")).where("a < b").select(by)


def repeated_suffixes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(tid, text), tid the same for the same row -> tid, first, n: runs of positions at which a repeated string starts."""
    T.ship(__name__)
    runs = docs.mapInArrow(partial(_runs, length), "tid long, first int, n int, far int, sample long, rank long")
    # most samples occur once, and so does every string around them: only the others are written
    several = runs.groupBy("sample").agg(F.count("*").alias("times")).where("times > 1").select("sample")
    runs = runs.join(several, "sample", "left_semi").select(runs.columns).checkpoint()
    ranks = runs.groupBy("sample", "rank").agg(
        F.count("*").alias("many"), F.min(F.struct("tid", "first", "n", "far")).alias("one"))
    whole = runs.join(ranks.where("many > 1").select("sample", "rank"), ["sample", "rank"], "left_semi").select("tid", "first", "n")

    several = runs.groupBy("sample").agg(F.min("rank").alias("a"), F.max("rank").alias("b")).where("a < b").select("sample")
    wanted = ranks.join(several, "sample").select("one.*", "sample", "rank").groupBy("tid").agg(
        F.collect_list(F.struct("first", "n", "far", "sample", "rank")).alias("runs"))
    parts = T.packed(docs).join(wanted, "tid").mapInArrow(
        partial(_extract, length), "tid long, first int, n int, far int, sample long, rank long, bytes binary").checkpoint()
    steps = parts.mapInArrow(partial(_steps, length), "tid long, rank long, core long, full long, first int, n int, skip int").checkpoint()
    alike = steps.join(_tied(steps, "full"), "full", "left_semi").select("tid", "first", "n")
    open_cores = steps.groupBy("core").agg(F.min("full").alias("a"), F.max("full").alias("b")).where("a < b").select("core")
    unsure = steps.join(open_cores, "core").groupBy("tid", "rank").agg(
        F.collect_set(F.struct("first", "n", "skip", "core")).alias("steps"))
    single = parts.join(unsure, ["tid", "rank"]).mapInArrow(
        partial(_suffixes, length), "tid long, rank long, suffix long, first int").checkpoint()
    last = single.join(_tied(single, "suffix"), "suffix", "left_semi").select("tid", "first", F.lit(1).alias("n"))
    return whole.unionByName(alike).unionByName(last)


def _whole_words(text: bytes, a: int, b: int) -> int:
    """The words of a text that lie in its bytes from a to b with both ends."""
    cut = sum(0 < k < len(text) and not text[k - 1:k].isspace() and not text[k:k + 1].isspace() for k in (a, b))
    return max(0, len(text[a:b].split()) - cut)


def _remove(length: int, words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in T.unpacked(batches):
        for batch in T.slices(whole):
            texts = batch.column("text").cast(pa.binary())
            made = []
            for text, found in zip(texts.to_pylist(), batch.column("found")):
                text, spans, kept, at = text or b"", 0, [], 0
                if found.is_valid:
                    first, n = (found.values.field(c).to_numpy().astype(np.int64) for c in ("first", "n"))
                    order = np.argsort(first, kind="stable")
                    first, end = first[order], np.maximum.accumulate((first + n - 1 + length)[order])
                    new = np.flatnonzero(np.append(True, first[1:] > end[:-1]))
                    for a, b in zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()):
                        if b - a < LENGTH and _whole_words(text, a, b) < words:
                            continue
                        kept.append(text[at:a])
                        at = b
                        spans += 1
                rest = b"".join([*kept, text[at:]])
                made.append((len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            rest = batch.drop_columns(["text", "found"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *(pa.array(c, k) for c, k in zip(zip(*made), kinds))],
                [*rest.schema.names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int = 0) -> DataFrame:
    """Adds n_bytes, n_removed, n_spans and kept_sha256 to (text, ...), and leaves in ``text`` what is not repeated.

    ``kept_sha256`` is of the bytes that remain; ``text`` lacks characters of
    which only a part remains, and is the last column.  A null text counts as
    empty.  Equal rows repeat each other like any others.

    Strings of ``length`` bytes (40 or more) are compared.  With ``words``, a
    repeated stretch of fewer whole words stays if it is also under 400 bytes.
    """
    T.ship(__name__)
    names = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "tid", "found")]
    docs = docs.select(*names, F.xxhash64(*[c for c in ("doc_id", "text") if c in names]).alias("tid"))
    spans = (repeated_suffixes(docs.where(F.octet_length("text") >= length).select("tid", "text"), length).distinct()
             .groupBy("tid").agg(F.collect_list(F.struct("first", "n")).alias("found")))
    rest = docs.select(*[c for c in names if c != "text"]).schema
    return T.packed(docs).join(spans, "tid", "left").drop("tid").mapInArrow(partial(_remove, length, words), T.extended(
        rest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere in the corpus, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).drop("text")
