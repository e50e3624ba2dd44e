"""Text quality: logistic regression on hashed word n-grams.

The features of a text are its words, pairs of words, and runs of one to three
word shapes (letter case, punctuation at the ends, repetition of the word
before), hashed into a fixed number of weights.  Weights are learnt with
follow-the-regularised-leader updates, and a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T
from tripscope.llm.language import held_out

BITS, SHARDS, EPOCHS = 18, 6, 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
#: Kinds of bytes: lower case and letters beyond ASCII, upper case, digits, and each ASCII sign of its own.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[128:], _KIND[97:123], _KIND[65:91], _KIND[48:58] = 97, 97, 65, 48


def features(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Weight numbers of all words, one array for each kind of n-gram, and the index of each text's first word."""
    raw, at = T.utf8(column)
    starts, ends, first = T.words(raw, at)
    if not len(starts):
        return [], first
    h = T.hashes(T.LOWER[raw], starts, ends)
    again = np.zeros(len(h), np.uint64)
    again[1:] = h[1:] == h[:-1]
    shape = _KIND[raw[starts]] | _KIND[raw[np.minimum(starts + 1, ends - 1)]] << np.uint64(8) | (
        _KIND[raw[ends - 1]] << np.uint64(16)) | again << np.uint64(24)
    shape = T.mix(shape + np.uint64(1))
    out = []
    for values, n in ((h, 1), (h, 2), (shape, 1), (shape, 2), (shape, 3)):
        runs = np.zeros(len(h), np.uint64)  # a run that leaves its text is cut below
        runs[:max(0, len(h) - n + 1)] = T.joined(values, n)
        for k in range(1, n):
            runs[np.maximum(first[1:] - k, 0)] = 0
        out.append((runs >> np.uint64(64 - BITS)).astype(np.int64))
    return out, first


def _train(sample: pa.Table) -> pa.Table:
    rows = []
    for whole in sample.to_batches():
        for batch in T.slices(whole):
            found, first = features(batch.column("text"))
            for label, a, b in zip(batch.column("label").to_pylist(), first[:-1], first[1:]):
                if b > a:
                    spots, n = np.unique(np.concatenate([f[a:b] for f in found]), return_counts=True)
                    rows.append((label, spots.astype(np.int32), (n / (b - a)).astype(np.float32)))
    if not rows:
        return pa.table({"weights": pa.array([], pa.binary())})
    z, n, bias = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(2)
    weigh = lambda z, n: np.where(np.abs(z) > L1, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)
    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            label, spots, x = rows[k]
            w, b = weigh(z[spots], n[spots]), weigh(*bias)
            miss = 1 / (1 + np.exp(-np.clip(w @ x + b, -30, 30))) - label
            g = miss * x
            z[spots] += g - (np.sqrt(n[spots] + g * g) - np.sqrt(n[spots])) / ALPHA * w
            n[spots] += g * g
            bias += [miss - (np.sqrt(bias[1] + miss**2) - np.sqrt(bias[1])) / ALPHA * b, miss**2]
    weights = np.append(weigh(z, n), weigh(*bias)).astype("<f4")
    return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})


def learn_quality(labelled: DataFrame, most_rows: int = 24_000) -> np.ndarray:
    """(text, label 0 or 1) -> the weights, with the bias as the last one.

    Learns from about ``most_rows`` rows at most, chosen by the hash of the text and
    all further columns, such as an id; rows equal in all of them count once.  They are dealt
    to a fixed number of learners whose weights are averaged.  Without a labelled
    text with words all weights are 0.
    """
    T.ship(__name__, "tripscope.llm.language")
    labelled = labelled.where("label is not null and text is not null")
    share = min(1.0, most_rows / max(1, labelled.count()))
    sample = (labelled.select("text", F.col("label").cast("int").alias("label"), F.xxhash64(*[c for c in labelled.columns if c != "label"]).alias("row"))
              .where(F.pmod("row", F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["row", "label"]))
    learner = F.pmod(F.shiftright("row", 20), F.lit(SHARDS)).alias("learner")
    found = sample.select(learner, "text", "label").groupBy("learner").applyInArrow(_train, "weights binary").collect()
    each = [np.frombuffer(r.weights, "<f4") for r in found]
    return np.mean(each, axis=0) if each else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds score (0 to 1) and predicted (1 from a score of 0.5 on) to a table with ``text``; other columns stay.

    A text that is null or has no words gets the score of the bias alone.
    """
    T.ship(__name__, "tripscope.llm.language")
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for whole in batches:
            for batch in T.slices(whole):
                found, first = features(batch.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(sum(w[f].astype(np.float64) for f in found))]) if found else np.zeros(1)
                raw = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1) + w[-1]
                score = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                                 [*batch.schema.names, "score", "predicted"])

    docs = docs.drop("score", "predicted")
    return docs.mapInArrow(predict, T.extended(docs.schema, "score double, predicted int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", held_out(1, 3).alias("held_out"))
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("label")))
    weights = learn_quality(docs.where("not held_out").join(labels, "doc_id"))
    return score_quality(docs, weights).drop("text")
