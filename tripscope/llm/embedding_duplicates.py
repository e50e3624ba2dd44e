"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, components.

The signs of a vector's products with random hyperplanes are its code, one code
for each table.  Vectors that share a code in any table are compared exactly.
The number of hyperplanes follows the number of vectors, so that a bucket holds
about as many at every size, and the number of tables follows from that, so
that a pair at the threshold is missed with a chance of one in a thousand.  Where
that takes too many tables, there are fewer hyperplanes and larger buckets.

Equal vectors are one entry with a count.  A large bucket is cut into blocks,
and every two blocks are compared in a task of their own.  A task gives a row
for each vector that has links, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T
from tripscope.llm import vectors as V
from tripscope.llm.components import connected_components

BUCKET, BLOCK, MISSED, MOST_TABLES = 64, 1500, 1e-3, 120


def tables_needed(count: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes for each table, and tables."""
    planes = min(16, max(6, math.ceil(math.log2(max(count, 1) / BUCKET))))
    while True:
        same = (1 - math.acos(threshold) / math.pi) ** planes
        tables = math.ceil(math.log(MISSED) / math.log(1 - same))
        if tables <= MOST_TABLES:
            return planes, tables
        planes -= 1


def _codes(planes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            codes = np.zeros((len(batch), tables), np.int32)
            for rows in V.same_length(vectors):
                x = V.matrix(vectors.take(pa.array(rows)))
                normals = np.random.default_rng(x.shape[1]).standard_normal((x.shape[1], planes * tables))
                signs = (x @ normals > 0).reshape(len(x), tables, planes)
                codes[rows] = signs @ (1 << np.arange(planes))
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * tables, codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])
    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each row reaches by the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float):
    def one(table: int, ids, many, side, codes, x) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(ids)
        ids, many, side, codes, x = ids[order], many[order], side[order], codes[order], x[order]
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        found = []
        for k in range(0, len(x), 1000):
            a, b = np.nonzero(x[k:k + 1000] @ x.T >= threshold)
            keep = a + k < b
            found.append((a[keep] + k, b[keep]))
        a, b = (np.concatenate(c) for c in zip(*found))
        keep = (side[a] != side[b]) | (side[a] < 0)
        a, b = a[keep], b[keep]
        links = np.zeros(len(x), np.int64)
        for k in range(0, len(a), 200_000):  # a pair counts in the first table that has it
            p, q = a[k:k + 200_000], b[k:k + 200_000]
            new = ~(codes[p, :table] == codes[q, :table]).any(1)
            np.add.at(links, p[new], many[q[new]])
            np.add.at(links, q[new], many[p[new]])
        linked = np.unique(np.concatenate([a, b]))
        return ids[linked], links[linked], ids[_roots(len(x), a, b)[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in V.whole_groups(batches, "unit"):
            made = [(np.zeros(0, np.int64),) * 3]
            ids, many, side, unit = (batch.column(c).to_numpy() for c in ("vec_id", "many", "side", "unit"))
            codes = batch.column("codes").flatten().to_numpy().reshape(len(batch), -1)
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    vectors = batch.column("embedding").slice(a, b - a)
                    for rows in V.same_length(vectors):
                        own = rows + a
                        made.append(one(int(unit[a] >> 56), ids[own], many[own], side[own], codes[own], V.matrix(vectors.take(pa.array(rows)))))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made)], ["vec_id", "links", "root"])
    return run


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, embedding) -> vec_id, n_links, component_id, kept; a row for each row.

    Links have a cosine of at least ``threshold``.  A vector that is null, empty
    or zero or has a component that is null or not finite links with nothing,
    and neither do vectors of different lengths.  Rows of one id are one vector
    if they are equal; a null id has a null component and is kept.
    """
    T.ship(__name__, V.__name__)
    good = V.usable(rows)
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("many")).checkpoint()
    planes, tables = tables_needed(classes.count(), threshold)
    coded = classes.mapInArrow(_codes(planes, tables), T.extended(classes.schema, "codes array<int>")).checkpoint()
    spots = coded.select("vec_id", F.posexplode("codes").alias("table", "code"))
    large = spots.groupBy("table", "code").agg(F.count("*").alias("n")).where("n > 1").select(
        "table", "code", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # a unit is a bucket, or two blocks of one; ``side`` is the block, or -1 where all pairs count
    units = (spots.join(large, ["table", "code"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"), F.expr(
                 "shiftleft(cast(table as bigint), 56) | shiftleft(cast(code as bigint), 40)"
                 " | shiftleft(cast(least(own, other) as bigint), 20) | greatest(own, other)").alias("unit")))
    found = (units.join(coded, "vec_id").select("unit", "vec_id", "many", "side", "codes", "embedding")
             .repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(_compare(threshold), "vec_id long, links long, root long").checkpoint())
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (classes.join(links, "vec_id", "left").join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("many") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    placed = good.join(named, "embedding").select("vec_id", "n_links", "component_id")
    rest = rows.select(F.col("vec_id").cast("long")).join(good.select("vec_id").distinct(), "vec_id", "left_anti")
    return placed.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
                              ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are near-duplicates, whatever their labels, and which one of each group stays."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
