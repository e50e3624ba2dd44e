"""Removing passages of words that an earlier document has too.

Every word covered by 13 words in a row that also start in a document with a
smaller id goes.  Recompression finds them: neighbouring equal symbols (runs)
and then pairs of a left and a right symbol are replaced by symbols of their own,
round after round.  A symbol's name is made of its parts alone, so texts that
share a passage share the symbols inside it, wherever the passage stands.

1. After one round, nearly every stretch of 13 words holds a pair whose making
   depends on words of the stretch only, five as a rule.  A first count over the corpus finds
   those that several documents have; a stretch with a pair of one document alone
   is no repeat, which settles most of a corpus.
2. What is left is followed up to high symbols of dozens of words.  Documents
   that share one have its whole passage in common: all but the earliest
   lose it at once.
3. Only stretches across the edge of two high symbols are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T

WORDS = 13
#: Symbols as long as this are not joined any more, and the rounds to get there.
LONG, ROUNDS = 32, 12
_U = np.uint64


class Symbols:
    """Texts as symbols: where each starts (with the end), its name, its text, and from which word to which its making depends."""

    def __init__(self, names: np.ndarray, text: np.ndarray):
        n = len(names)
        self.starts, self.names, self.text = np.arange(n + 1), names, text
        # the first and last word on which the edge before each symbol depends; those of a text on what no other need have
        edge = np.append(np.append(True, text[1:] != text[:-1])[:n], True)
        self.low, self.high = np.where(edge, -(1 << 40), self.starts), self.starts.copy()

    def _keep(self, joined: np.ndarray) -> np.ndarray:
        """Drops the edges before the symbols marked in ``joined``; returns where the new symbols began."""
        first = np.flatnonzero(np.append(True, ~joined)[:len(self.names)])
        edges = np.append(first, len(self.names))
        self.text, self.starts, self.low, self.high = self.text[first], self.starts[edges], self.low[edges], self.high[edges]
        return first

    def join_runs(self) -> None:
        """Equal neighbours become one symbol, named by what repeats and how often."""
        if len(self.names) < 2:
            return
        same = (self.names[1:] == self.names[:-1]) & (self.text[1:] == self.text[:-1])
        self.low[1:-1] = np.minimum(self.low[1:-1], np.minimum(self.low[:-2], self.starts[:-2]))
        self.high[1:-1] = np.maximum(self.high[1:-1], np.maximum(self.high[2:], self.starts[2:]))
        names, n = self.names, len(self.names)
        first = self._keep(same)
        times = np.diff(np.append(first, n))
        self.names = np.where(times > 1, T.mix(names[first] + times.astype(_U) * _U(0x9E3779B97F4A7C15)), names[first])

    def join_pairs(self, turn: int, longest: int) -> None:
        """Each name is a left or a right one in this round; a left one and the right one after it become a symbol."""
        if len(self.names) < 2:
            return
        short = np.diff(self.starts) < longest
        right = (T.mix(self.names + _U(turn)) & _U(1)).astype(bool)
        pair = short[:-1] & short[1:] & ~right[:-1] & right[1:] & (self.text[1:] == self.text[:-1])
        low, high = self.reach()
        alone = right[:-1] | ~short[:-1]  # the left symbol keeps the edge, whatever follows
        self.low[1:-1] = np.minimum(self.low[1:-1], np.where(alone, low[:-1], np.minimum(low[:-1], low[1:])))
        self.high[1:-1] = np.maximum(self.high[1:-1], np.where(alone, high[:-1], np.maximum(high[:-1], high[1:])))
        names, pair = self.names, np.append(pair, False)
        first = self._keep(pair[:-1])
        after = names[np.minimum(first + 1, len(names) - 1)]
        self.names = np.where(pair[first], T.mix(names[first] * _U(3) + after * _U(0xD6E8FEB86659FD93)), names[first])

    def reach(self) -> tuple[np.ndarray, np.ndarray]:
        """The words on which each symbol depends, its own included: the first, and the one after the last."""
        return (np.minimum(np.minimum(self.low[:-1], self.low[1:]), self.starts[:-1]),
                np.maximum(np.maximum(self.high[:-1], self.high[1:]), self.starts[1:]))


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word, the text it is of, and each text's first word, with the end."""
    raw, at = T.utf8(batch.column("text"))
    starts, ends, first = T.words(raw, at)
    return T.hashes(raw, starts, ends), np.repeat(np.arange(len(batch)), np.diff(first)), first


def _pairs(names: np.ndarray, text: np.ndarray, length: int) -> tuple[Symbols, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after one round, and of the pairs that fit a stretch: the first and last word they depend on, and a hash of these words."""
    symbols = Symbols(names, text)
    symbols.join_runs()
    symbols.join_pairs(0, 2)
    low, high = symbols.reach()
    fit = (high - low <= length) & (np.diff(symbols.starts) > 1)
    return symbols, low[fit], high[fit], T.Sequence(names).hash(low[fit], high[fit])


def _keys(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in T.slices(whole):
            names, text, _ = _words(batch)
            _, low, _, key = _pairs(names, text, length)
            order = np.lexsort((key, text[low]))
            key, own = key[order], text[low][order]
            new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))[:len(key)]
            yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)), batch.column("doc_id").take(pa.array(own[new]))], ["key", "doc_id"])


def _passages(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring stretches that may be repeats and start in one high symbol: a hash of all their words, and one of each stretch."""
    for whole in batches:
        for batch in T.slices(whole):
            names, text, first = _words(batch)
            if len(names) < length:
                continue
            symbols, low, high, key = _pairs(names, text, length)
            shared = batch.column("shared")
            own = np.repeat(np.arange(len(batch)), np.fromiter((len(x.values) if x.is_valid else 0 for x in shared), np.int64, len(batch)))
            shared = shared.drop_null().flatten()
            listed = T.mix(shared.field("key").to_numpy().view(_U) + own.astype(_U))
            later = shared.field("later").to_numpy(zero_copy_only=False)
            stretches = len(names) - length + 1

            def without(known: np.ndarray) -> np.ndarray:
                """Marks the stretches of one text that hold no pair but those that the text lists."""
                other = ~np.isin(T.mix(key + text[low].astype(_U)), known)
                change = np.zeros(len(names) + 1, np.int64)
                np.add.at(change, np.maximum(high[other] - length, 0), 1)
                np.add.at(change, low[other] + 1, -1)
                return (np.cumsum(change)[:stretches] == 0) & (text[:stretches] == text[length - 1:])

            may, late = without(listed), without(listed[later])
            for turn in range(1, ROUNDS):
                symbols.join_runs()
                symbols.join_pairs(turn, LONG)
            cut = np.zeros(len(names) + 1, bool)
            cut[symbols.starts] = True
            cut[1:stretches] |= late[1:] != late[:-1]
            starts = np.flatnonzero(may & (cut[:stretches] | np.append(True, ~may[:-1])))
            ends = np.flatnonzero(may & (cut[1:stretches + 1] | np.append(~may[1:], True))) + 1
            each = T.joined(names, length)
            inside = np.append(0, np.cumsum(may))
            hashes = pa.ListArray.from_arrays(pa.array(np.append(inside[starts], inside[-1]).astype(np.int32)), pa.array(each[may].view(np.int64)))
            own = text[starts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(own)) for c in ("tid", "doc_id")), pa.array((starts - first[own]).astype(np.int32)),
                 pa.array((ends - starts).astype(np.int32)), pa.array(late[starts]), pa.array(T.Sequence(names).hash(starts, ends - 1 + length).view(np.int64)), hashes],
                ["tid", "doc_id", "first", "n", "late", "key", "stretches"])


def repeated_stretches(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """(doc_id, text, tid), tid the same for the same row -> doc_id, tid, first, n: runs of places where a repeated stretch starts."""
    T.ship(__name__)
    keys = docs.select("doc_id", "text").mapInArrow(partial(_keys, length), "key long, doc_id long")
    several = keys.groupBy("key").agg(F.count("*").alias("times"), F.min("doc_id").alias("least")).where("times > 1")
    shared = keys.join(several, "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", (F.col("least") < F.col("doc_id")).alias("later"))).alias("shared"))
    passages = docs.join(shared, "doc_id", "left").mapInArrow(
        partial(_passages, length), "tid long, doc_id long, first int, n int, late boolean, key long, stretches array<long>")
    # all passages say where something stands first, but only late ones, whose pairs all stand in earlier documents, can be repeats
    least = passages.groupBy("key").agg(F.min("doc_id").alias("least"))
    late = passages.where("late").join(least, "key")
    whole = late.where("least < doc_id").select("doc_id", "tid", "first", "n")
    single = late.where("not least < doc_id").select("tid", "doc_id", "first", F.posexplode("stretches").alias("place", "key"))
    least = passages.select("doc_id", F.explode("stretches").alias("key")).groupBy("key").agg(F.min("doc_id").alias("least"))
    later = single.join(least, "key").where("least < doc_id")
    return whole.unionByName(later.select("doc_id", "tid", (F.col("first") + F.col("place")).alias("first"), F.lit(1).alias("n")))


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in T.slices(whole):
            made = []
            for text, tid, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("tid").to_pylist(), batch.column("found")):
                words = (text or b"").split()  # of bytes: at \x20 and \x09-\x0D only
                kept = words
                if found.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    ids, first, n = (found.values.field(c).to_numpy() for c in ("tid", "first", "n"))
                    first, n = first[ids == tid], n[ids == tid]
                    np.add.at(change, first, 1)
                    np.add.at(change, first + n - 1 + length, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                made.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            rest = batch.drop_columns(["text", "tid", "found"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *(pa.array(c, k) for c, k in zip(zip(*made), (pa.int64(), pa.int64(), pa.string())))],
                                             [*rest.schema.names, "n_words", "n_removed", "text"])


def remove_repeated_words(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """Adds n_words and n_removed to (doc_id, text, ...), and leaves in ``text`` the words that are no repeats, joined by one space.

    A null text has no words.  Rows that share an id are one document, which
    never repeats itself; a row without an id neither loses words nor costs
    others theirs.  ``text`` becomes the last column.
    """
    T.ship(__name__)
    names = [c for c in docs.columns if c not in ("n_words", "n_removed", "tid", "found")]
    docs = docs.select(*names, F.xxhash64("doc_id", "text").alias("tid"))
    # both joins with the texts deal them out by id, so that a corpus of these columns is shuffled once
    found = (repeated_stretches(docs.select("doc_id", "text", "tid"), length).distinct()
             .groupBy("doc_id").agg(F.collect_list(F.struct("tid", "first", "n")).alias("found")))
    rest = docs.select(*[c for c in names if c != "text"]).schema
    return docs.join(found, "doc_id", "left").select(*names, "tid", "found").mapInArrow(
        partial(_cut, length), T.extended(rest, "n_words long, n_removed long, text string"))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one has in the same 13 words, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(docs).withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
