"""How quality filters of a corpus overlap, whatever their order.

Five filters look at each text: A few words, B few distinct words, C many
capitals, D markup symbols, E a copy of an earlier text.  Which of them to keep,
and in which order, depends on what each removes that no other would.

The first two are read off a sparse document-term matrix.  Each task encodes a
block of texts as compressed sparse rows over the words of the block, and one
dictionary of all words gives each of these its number in the whole corpus.  A row's sum is the number of words, its count of
entries that of distinct words.  Five flags a document are then all that the
audit needs: documents are counted by their flags, and the 120 orders of the
filters are worked out on these counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripscope.llm import blocks as B
from tripscope.llm import text as T
from tripscope.session import run_dir

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5  # words, percent of the words, percent of the characters
SYMBOLS = b"#$%&*|"

_ROW = pa.struct([("doc_id", pa.int64()), ("source", pa.string()), ("digest", pa.binary()), ("capitals", pa.bool_()), ("symbols", pa.bool_())])
_BLOCK = """block long, rows array<struct<doc_id:long,source:string,digest:binary,capitals:boolean,symbols:boolean>>, starts array<int>,
    cells array<int>, counts array<int>, vocabulary array<binary>"""


def _of_each(marked: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    return np.diff(np.append(0, np.cumsum(marked, dtype=np.int64))[at])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as sparse rows over the words of the block."""
    capital, symbol = np.zeros(256, bool), np.zeros(256, bool)
    capital[ord("A"):ord("Z") + 1] = symbol[list(SYMBOLS)] = True
    done = 0

    def block():
        rows, starts = pa.concat_arrays([r for r, *_ in parts]), np.cumsum(np.concatenate([[0], *(n for _, n, *_ in parts)]))
        made = [pa.array([B.block_number(done)])]
        for x in (rows, starts.astype(np.int32), np.concatenate([t for *_, t, _ in parts]), np.concatenate([c for *_, c in parts])):
            made.append(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)))
        made.append(pa.ListArray.from_arrays(pa.array([0, len(places)], pa.int32()), pa.array(list(places), pa.binary())))
        return pa.RecordBatch.from_arrays(made, ["block", "rows", "starts", "cells", "counts", "vocabulary"])

    parts, places, held = [], B.Places(), 0
    for whole in batches:
        for batch in T.slices(whole):
            raw, at = T.utf8(batch.column("text"))
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            words = [t.split() for t in texts]  # of bytes: at \x20 and \x09-\x0D only
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            cells = np.fromiter((places[w] for ws in words for w in ws), np.int64, sizes.sum())
            cells, counts = np.unique(np.repeat(np.arange(len(words)), sizes) << 32 | cells, return_counts=True)
            many = _of_each(capital[raw], at), _of_each((raw & 0xC0) != 0x80, at)
            rows = pa.StructArray.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("source").cast(pa.string()),
                pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary()),
                pa.array(100 * many[0] > MOST_CAPITALS * many[1]), pa.array(_of_each(symbol[raw], at) > 0)], fields=list(_ROW))
            parts.append((rows, np.bincount(cells >> 32, minlength=len(words)), (cells & 0xFFFFFFFF).astype(np.int32), counts.astype(np.int32)))
            held += len(raw)
            if held >= B.BLOCK_BYTES:
                yield block()
                parts, places, held, done = [], B.Places(), 0, done + 1
    if parts:
        yield block()


def document_term_matrix(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, text, source, ...) -> the matrix in blocks of texts, written below ``path``.

    A block has ``rows`` (doc_id, source and what else is known of each text) and
    compressed sparse rows: text k has the entries of ``cells`` and ``counts`` from
    ``starts[k]`` to ``starts[k + 1]``.  A cell is a place in the ``vocabulary`` of the block and in
    ``terms``, which holds the number of the same word in the whole corpus.  A null text is a row without entries.
    """
    T.ship(__name__, B.__name__)
    spark = docs.sparkSession
    docs.select(F.col("doc_id").cast("long"), "text", "source").mapInArrow(_encode, _BLOCK).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    # a word is numbered after one of the blocks that have it; it has one row for each of them
    words = B.vocabulary_rows(blocks).withColumn("row", F.monotonically_increasing_id())
    numbered = words.select("block", "place", F.min("row").over(Window.partitionBy("value")).alias("term"))
    (numbered.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("terms"))
     .select("block", "terms.term").write.parquet(f"{path}/terms"))
    return blocks.join(spark.read.parquet(f"{path}/terms").withColumnRenamed("term", "terms"), "block", "left")


def _row_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            rows, starts, counts = (batch.column(c).slice(k, 1).flatten() for c in ("rows", "starts", "counts"))
            starts = starts.to_numpy()
            sums = np.diff(np.append(0, np.cumsum(counts.to_numpy(), dtype=np.int64))[starts])
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(sums), pa.array(np.diff(starts).astype(np.int64))],
                                             [*(f.name for f in _ROW), "words", "distinct_words"])


def filter_flags(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, text, source, ...) -> doc_id, source, words, distinct_words and ``fails``, the letters of the filters that the text fails.

    Null texts count as empty.  E compares whole texts by a 128-bit digest: the
    row with the smallest id passes, as do rows that share that id and rows
    without an id.  The matrix is written below ``path``.
    """
    rows = document_term_matrix(docs, path).select("rows", "starts", "counts").mapInArrow(
        _row_sums, "doc_id long, source string, digest binary, capitals boolean, symbols boolean, words long, distinct_words long")
    fails = {"A": F.col("words") < LEAST_WORDS, "B": 100 * F.col("distinct_words") < LEAST_DISTINCT * F.col("words"),
             "C": F.col("capitals"), "D": F.col("symbols"), "E": F.col("doc_id") > F.col("least")}
    return B.with_least(rows, "digest", "doc_id").select(
        "doc_id", "source", "words", "distinct_words", F.concat(*(F.when(f, k).otherwise("") for k, f in fails.items())).alias("fails"))


def audit(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each order of the filters, for each source.

    flags: (doc_id, source, fails).  labels: (doc_id, quality, toxic); a
    document with several is good or toxic if one of them says so.  The result has one row
    per part, filter_order and step; see the README for its columns.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counted = (flags.join(marks, "doc_id", "left")
               .groupBy(F.coalesce("source", F.lit("")).alias("part"), "fails")
               .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = (counted.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("fails_it", F.expr("contains(fails, letter)"))
             .withColumn("gone", F.expr("translate(left(filter_order, step - 1), fails, '') <> left(filter_order, step - 1)")))
    here = F.expr("fails_it and not gone")
    total = lambda n, when: F.sum(F.when(when, F.col(n)).otherwise(0))
    rows = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total("n", F.expr("not fails_it and not gone")).alias("kept"), total("n", here).alias("removed"),
        total("n", F.expr("fails_it and gone")).alias("redundant"), total("n", F.expr("fails = letter")).alias("unique_fails"),
        total("good", here).alias("good_lost"), total("toxic", here).alias("toxic_lost"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five filters over all documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return audit(filter_flags(docs, run_dir(spark, "filters")), spark.read.parquet(f"{tables_dir}/labels.parquet"))
