"""Nearest neighbours by inner product, through stable projections and kd-trees.

Vectors get one more component that makes them equally long, which turns the
largest inner product into the smallest distance.  A few Gaussian projections
keep distances up to a chi-square factor.  A kd-tree over the projected vectors,
fitted on a bounded sample, deals all of them out to cells; in each cell a
smaller tree is built.  A query looks at leaves in the order of their projected
distance.  Of their vectors it verifies those exactly that pass the chi-square
test: one that is among the nearest fails it with a chance of ``MISSED``.  The
search ends where whole leaves fail.  It starts in the query's own cell and goes
on only to those others that pass the test.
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

AXES, LEAF, MISSED = 16, 128, 0.06
#: Vectors in a cell, queries for each task of a cell, and vectors that the cells are fitted on, about.
CELL, QUERIES, SAMPLE = 16_000, 20_000, 50_000


def chi_square_limit(missed: float = MISSED, axes: int = AXES) -> float:
    """What a chi-square variable of an even number of degrees exceeds with this chance."""
    low, high = 0.0, 1e3
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(axes // 2))
        low, high = (x, high) if above > missed else (low, x)
    return high


def project(x: np.ndarray, longest: float) -> np.ndarray:
    """Projections of vectors of ``longest`` length at most; with ``longest`` 0, of queries."""
    axes = np.random.default_rng(x.shape[1]).standard_normal((x.shape[1] + 1, AXES))
    return x @ axes[:-1] + np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))[:, None] * axes[-1] * (longest > 0)


def fit_cells(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Axis and median of each split, the halves of split k being splits 2k+1 and 2k+2."""
    splits, level = [], [points]
    for _ in range(depth):
        halves = []
        for part in level:
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            middle = float(np.median(part[:, axis])) if len(part) else 0.0
            splits.append((axis, middle))
            halves += [part[part[:, axis] < middle], part[part[:, axis] >= middle]]
        level = halves
    return splits


def cell_of(points: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    at, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    if splits:
        axis, middle = (np.array(c) for c in zip(*splits))
        for _ in range(int(math.log2(len(splits) + 1))):
            at = 2 * at + 1 + (points[rows, axis[at]] >= middle[at])
    return at - len(splits)


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree."""
    out, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        values = points[rows, np.ptp(points[rows], axis=0).argmax()]
        order = np.argpartition(values, len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return out


def box_distance(low: np.ndarray, high: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The squared distance of each point (rows) from each box (columns)."""
    out = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        out += np.maximum(np.maximum(low[:, k] - points[:, k, None], points[:, k, None] - high[:, k]), 0) ** 2
    return out


def _search(longest: float, want: int):
    limit = chi_square_limit()

    def run(data: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(data) and len(asked):
            ids = data["class_id"].to_numpy()
            x, q = (V.matrix(t["embedding"].combine_chunks()) for t in (data, asked))
            points, at = project(x, longest), project(q, 0.0)
            parts = leaves(points)
            low, high = (np.array([f(points[r], axis=0) for r in parts]) for f in (np.min, np.max))
            far = box_distance(low, high, at)
            known = asked["score"].to_numpy()
            room, size = (q * q).sum(1) + longest**2, (points * points).sum(1)
            for k, name in enumerate(asked["query_class"].to_numpy()):
                order, done, step = np.argsort(far[k]), 0, 4
                best, score = np.zeros(0, np.int64), np.zeros(0)
                worst, apart = known[k], size - 2 * (points @ at[k]) + at[k] @ at[k]
                while done < len(order) and far[k, order[done]] <= (reach := limit * max(room[k] - 2 * worst, 0) + 1e-9):
                    rows = np.concatenate([parts[p] for p in order[done:done + step]])
                    rows = rows[apart[rows] <= reach]
                    best, score = np.append(best, rows), np.append(score, x[rows] @ q[k])
                    if len(best) > want:
                        top = np.lexsort((ids[best], -score))[:want]
                        best, score = best[top], score[top]
                        worst = max(worst, score[-1])
                    done, step = done + step, 2 * step
                out.append((np.full(len(best), name), ids[best], score))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["query_class", "class_id", "score"])
    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(vec_id, embedding) -> the ``k`` rows with the largest inner product for each vec_id of ``queries``.

    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id, and a row is no neighbour of itself.  Queries are rows of the table.
    A vector that is null, empty or zero, has a component that is null or not
    finite, or is not of the most usual length takes no part.
    """
    T.ship(__name__, V.__name__)
    spark, want = rows.sparkSession, k + 1
    good = V.usable(rows)
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.where(F.size("embedding") == (usual.n if usual else 0))
    # equal vectors are searched once; of each, the smallest ids are enough for any answer
    classes = (good.withColumn("place", F.expr("row_number() over (partition by embedding order by vec_id)"))
               .where(F.col("place") <= want).groupBy("embedding")
               .agg(F.min("vec_id").alias("class_id"), F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint())
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, longest = classes.agg(F.count("*"), F.coalesce(F.sqrt(F.max(square)), F.lit(0.0))).first()
    longest *= 1 + 1e-12
    depth = max(0, math.ceil(math.log2(max(count, 1) / CELL)))
    sample = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(1 << 20)) < min(1.0, SAMPLE / max(count, 1)) * (1 << 20))
    points = [r.embedding for r in sample.select("embedding").collect()] if depth else []
    splits = fit_cells(project(np.array(points, np.float64), longest) if points else np.zeros((0, AXES)), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at = project(V.matrix(batch.column("embedding")), longest)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(at.ravel()), AXES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("class_id"), batch.column("embedding"), pa.array(cell_of(at, splits)), lists],
                                                 ["class_id", "embedding", "cell", "at"])

    kind = dict(rows.dtypes)["embedding"]
    placed = classes.mapInArrow(place, f"class_id long, embedding {kind}, cell long, at array<double>").checkpoint()
    boxes = sorted(placed.groupBy("cell").agg(*(f(F.col("at")[a]) for f in (F.min, F.max) for a in range(AXES))).collect())
    box = spark.sparkContext.broadcast(np.array(boxes, np.float64).reshape(-1, 1 + 2 * AXES))

    asked = good.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    asked = asked.join(classes.select("embedding", "class_id"), "embedding").select(
        F.col("vec_id").alias("query_id"), F.col("class_id").alias("query_class")).checkpoint()
    first = (placed.join(asked.select(F.col("query_class").alias("class_id")).distinct(), "class_id", "left_semi")
             .select(F.col("class_id").alias("query_class"), "embedding", "cell", F.lit(float("-inf")).alias("score")))

    def searched(some: DataFrame) -> DataFrame:
        # a cell is searched in one task, or in several where very many queries come to it
        blocks = some.groupBy("cell").agg((F.count("*") / QUERIES).cast("int").alias("last")).checkpoint()
        data = placed.join(blocks, "cell").select("class_id", "embedding", "cell", F.explode(F.sequence(F.lit(0), "last")).alias("block"))
        some = some.join(blocks, "cell").select("query_class", "score", F.col("embedding").alias("embedding"), F.col("cell").alias("cell"),
                                                F.pmod(F.xxhash64("query_class"), F.col("last") + 1).cast("int").alias("block"))
        return data.groupBy("cell", "block").cogroup(some.groupBy("cell", "block")).applyInArrow(
            _search(longest, want), "query_class long, class_id long, score double")

    home = searched(first).checkpoint()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit, cells = chi_square_limit(), box.value
        for batch in batches:
            if len(batch):
                q = V.matrix(batch.column("embedding"))
                room = (q * q).sum(1) + longest**2 - 2 * batch.column("score").to_numpy()
                near = box_distance(cells[:, 1:1 + AXES], cells[:, 1 + AXES:], project(q, 0.0)) <= limit * np.maximum(room, 0)[:, None] + 1e-9
                a, b = np.nonzero(near & (cells[:, 0] != batch.column("cell").to_numpy()[:, None]))
                rest = batch.select(["query_class", "embedding", "score"]).take(pa.array(a))
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(cells[b, 0].astype(np.int64))], [*rest.schema.names, "cell"])

    so_far = home.groupBy("query_class").agg(F.when(F.count("*") >= want, F.min("score")).otherwise(float("-inf")).alias("score"))
    more = first.drop("score").join(so_far, "query_class").select("query_class", "embedding", "score", "cell").mapInArrow(
        route, f"query_class long, embedding {kind}, score double, cell long")
    found = home.unionByName(searched(more)) if depth else home
    ranked = F.expr("row_number() over (partition by query_class order by score desc, class_id)")
    found = found.withColumn("place", ranked).where(F.col("place") <= want).drop("place")
    return (asked.join(found, "query_class").join(classes.select("class_id", "ids"), "class_id")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
            .withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
