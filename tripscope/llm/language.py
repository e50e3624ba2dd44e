"""Language identification by mixture inference over byte n-grams.

Every language has a distribution of hashed byte trigrams.  A text is cut into
short spans, and expectation-maximisation estimates which share of the spans
each language wrote.  The languages are added in the order of their share as
long as a penalised likelihood (BIC) improves; the one with the largest share
is the answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T

GRAM_BITS, SPAN, TURNS = 16, 32, 12
UNKNOWN = "und"


def _grams(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes from each position on; what follows a text counts as spaces."""
    raw = T.LOWER[raw]
    second, third = np.full_like(raw, 32), np.full_like(raw, 32)
    second[:-1], third[:-2] = raw[1:], raw[2:]
    ends = at[1:][at[1:] > 0]
    second[ends - 1] = third[ends - 1] = 32
    third[np.maximum(ends - 2, 0)] = 32
    key = raw.astype(np.uint32) | second.astype(np.uint32) << np.uint32(8) | third.astype(np.uint32) << np.uint32(16)
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << GRAM_BITS, np.int64))
    for whole in batches:
        for batch in T.slices(whole):
            raw, at = T.utf8(batch.column("text"))
            grams = _grams(raw, at)
            for lang, a, b in zip(batch.column("lang").to_pylist(), at[:-1], at[1:]):
                counts[lang] += np.bincount(grams[a:b], minlength=1 << GRAM_BITS)
    for lang, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen)), "gram": seen.astype(np.int32), "n": n[seen]})


def learn_languages(docs: DataFrame, rows_per_language: int = 5_000) -> tuple[list[str], np.ndarray]:
    """The languages, and the log probability of each n-gram in each of them.

    Learns from ``text`` where ``lang`` is known.  At most about
    ``rows_per_language`` texts of a language are used, chosen by the hash of the text.
    """
    T.ship(__name__)
    known = docs.where("lang is not null and text is not null and text <> ''").select("text", "lang")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), rows_per_language / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "lang")
    rows = (sample.mapInArrow(_count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(set(rows["lang"]))
    counts = np.full((1 << GRAM_BITS, len(names)), 0.2)
    counts[rows["gram"], np.searchsorted(names, rows["lang"]) if names else []] += rows["n"]
    return names, np.log(counts / counts.sum(0)).astype(np.float32)


def _mixture(like: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The allowed languages' shares in each text, and the log-likelihood; like: of each span under each language."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(TURNS):
        part = like * share[owner]
        total = part.sum(1, keepdims=True)
        share = np.add.reduceat(part / np.maximum(total, 1e-30), first, axis=0) / sizes[:, None]
    return share, np.add.reduceat(np.log(np.maximum((like * share[owner]).sum(1), 1e-30)), first)


def infer(grams: np.ndarray, at: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The main language of each text (none of them empty), and its share."""
    lengths = np.diff(at)
    sizes = -(-lengths // SPAN)
    first = np.cumsum(sizes) - sizes
    spans = np.repeat(at[:-1] - first * SPAN, sizes) + np.arange(sizes.sum()) * SPAN
    like = np.add.reduceat(logs[grams], spans, axis=0).astype(np.float64)
    like = np.exp(like - like.max(1, keepdims=True))
    share, fit = _mixture(like, first, sizes, np.ones((len(sizes), logs.shape[1])))
    # no mixture of any languages fits better than this, as the likelihood is concave in the shares
    total = np.maximum((like * np.repeat(share, sizes, axis=0)).sum(1, keepdims=True), 1e-30)
    bound = fit + np.add.reduceat(like / total, first, axis=0).max(1) - sizes
    order = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, cost = share, np.full(len(sizes), np.inf)
    for n in range(1, logs.shape[1] + 1):
        if ((n - 1) * np.log(sizes + 1.0) - 2 * bound >= cost).all():
            break
        share, fit = _mixture(like, first, sizes, (order < n).astype(float))
        now = (n - 1) * np.log(sizes + 1.0) - 2 * fit
        best, cost = np.where((now < cost)[:, None], share, best), np.minimum(now, cost)
    return best.argmax(1), best.max(1)


def identify_languages(docs: DataFrame, names: list[str], logs: np.ndarray) -> DataFrame:
    """Adds lang_pred and score (the language's share of the text) to a table with ``text``; other columns stay.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learnt.
    """
    T.ship(__name__)
    model = docs.sparkSession.sparkContext.broadcast(logs)
    ascii_letter = np.zeros(256, bool)
    ascii_letter[[*range(65, 91), *range(97, 123)]] = True

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in T.slices(whole):
                raw, at = T.utf8(batch.column("text"))
                letters = np.concatenate([[0], np.cumsum(ascii_letter[raw])])[at]
                has = np.diff(letters) > 0
                for k in np.flatnonzero(~has):
                    has[k] = any(map(str.isalpha, batch.column("text")[int(k)].as_py() or ""))
                said, score = np.full(len(has), UNKNOWN, object), np.zeros(len(has))
                if has.any() and names:
                    keep = np.repeat(has, np.diff(at))
                    ends = np.concatenate([[0], np.cumsum(np.diff(at)[has])])
                    which, score[has] = infer(_grams(raw, at)[keep], ends, model.value)
                    said[has] = np.array(names, object)[which]
                made = pa.RecordBatch.from_arrays([pa.array(said, pa.string()), pa.array(np.minimum(score, 1.0))], ["lang_pred", "score"])
                yield pa.RecordBatch.from_arrays([*batch.columns, *made.columns], [*batch.schema.names, *made.schema.names])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(predict, T.extended(docs.schema, "lang_pred string, score double"))


def held_out(part: int, parts: int) -> Column:
    """Rows kept from training: the crc32 of the id's text leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", "lang", held_out(0, 5).alias("held_out"))
    names, logs = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), names, logs).drop("text")
