"""Mixing sources to target weights in exact amounts.

The hash of a row puts it in one of the blocks of its source, which are of about
equal size.  A source's target, in words, is reached with whole passes over its
blocks and one more over the first of them; only the block where that one ends
needs an order of rows.  A splitting tree deals the blocks out: each node draws
from a multivariate hypergeometric distribution how many blocks of each source
go to its left half, down to single output shards.  A shard then takes its quota
from a permutation of each source's blocks, so that no two shards hold the same
block, and is shuffled on its own.  What a mix takes more than once of a block
thus stays in one shard, and each text travels once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import run_dir

WEIGHTS = (3, 1, 2)
WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]"


def source_targets(sizes: dict[str | None, int], share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """The words that each source gives, from the words it has.

    ``share`` times all words are split by weight, the weights repeating over
    the sources in code point order, null last.  No source gives more than
    ``most`` times what it has; the excess is split among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), dict.fromkeys(order, 0.0)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in free}
        out |= {s: most * sizes[s] for s in full}
        left, free = left - sum(out[s] for s in full), free - full
    return out


def split_blocks(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source (columns) each shard (rows) gets; all shards get about the same number."""
    if shards == 1:
        return blocks[None]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate([split_blocks(taken, left, rng), split_blocks(blocks - taken, shards - left, rng)])


def _with_cells(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to (source, key, ...) the columns of its source, and ``cell``, the number of the row's block in it."""
    sources = F.broadcast(sources.withColumnRenamed("source", "_source"))
    return rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "cell", F.pmod(F.shiftright("key", 8), F.col("cells")).cast("int"))


def _deal(rows: DataFrame, share: float, most: float, seed: int, block_words: int, shard_words: int,
          most_blocks: int) -> tuple[DataFrame, DataFrame]:
    """(source, key, size) of all rows -> the table of sources, and that of the blocks that the mix takes.

    A block is taken ``times`` times and goes to ``shard``.  Where the last pass
    ends in it, rows with a key below ``cut_key`` are taken once more, and
    ``cut_words`` words of each row with that key.
    """
    spark, rng = rows.sparkSession, np.random.default_rng(seed)
    totals = {r.source: r.n for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(totals, share, most)
    block_words = max(block_words, sum(targets.values()) / most_blocks)
    sources = spark.createDataFrame([(s, totals[s], float(t), max(1, math.ceil(t / block_words))) for s, t in targets.items()],
                                    "source string, source_size long, target double, cells int")
    rows = _with_cells(rows.where("size > 0"), sources)
    cells: dict[str | None, list[tuple[int, int]]] = {s: [] for s in targets}
    for r in rows.groupBy("source", "cell").agg(F.sum("size").alias("n")).collect():
        cells[r.source].append((r.cell, r.n))

    taken, ends = {s: [] for s in targets}, []
    for s, own in cells.items():
        times, room = divmod(round(targets[s]), max(1, totals[s]))
        for cell, n in sorted(own):
            if 0 < room < n:
                ends.append((s, cell, room))
            if times or room:
                taken[s].append((cell, times + (room >= n)))
            room = max(0, room - n)
    cut = {}
    if ends:
        last = F.broadcast(spark.createDataFrame(ends, "_s string, _c int, room long"))
        same = rows.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("cell") == F.col("_c"))).groupBy(
            "source", "cell", "room", "key").agg(F.sum("size").alias("n"), F.count("*").alias("copies"))
        found = same.withColumn("before", F.expr("sum(n) over (partition by source, cell order by key) - n"))
        cut = {(r.source, r.cell): (r.key, (r.room - r.before) // r.copies)
               for r in found.where("before <= room and room < before + n").collect()}

    shards = max(1, round(sum(targets.values()) / shard_words))
    quotas = split_blocks(np.array([len(taken[s]) for s in targets], np.int64), shards, rng) if targets else np.zeros((1, 0), int)
    blocks = []
    for k, (s, own) in enumerate(taken.items()):
        places = rng.permutation(np.repeat(np.arange(shards), quotas[:, k])).tolist()
        blocks += [(s, cell, times, shard, *cut.get((s, cell), (None, None))) for (cell, times), shard in zip(own, places)]
    return sources, spark.createDataFrame(blocks, "_s string, _c int, times int, shard int, cut_key long, cut_words long")


def _planned(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7, block_words: int = 20_000,
             shard_words: int = 4_000_000, most_blocks: int = 200_000) -> DataFrame:
    """``row`` (the columns of ``docs``), key, source, size, source_size, target and parts, as in ``plan_mix``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source",
                       F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sources, blocks = _deal(rows.select("source", "key", "size").checkpoint(), share, most, seed, block_words, shard_words, most_blocks)
    rows = _with_cells(rows, sources).join(
        F.broadcast(blocks), F.col("source").eqNullSafe(F.col("_s")) & (F.col("cell") == F.col("_c")), "left")
    whole = F.coalesce("times", F.lit(0)) + F.coalesce((F.col("key") < F.col("cut_key")).cast("int"), F.lit(0))
    return rows.withColumn("whole", whole).select(
        "row", "key", "source", "size", "source_size", "target", F.expr("""filter(transform(sequence(0, whole), p -> struct(
            p as pass, if(p < whole, size, if(key = cut_key, cut_words, 0L)) as words, shard)), x -> x.words > 0)""").alias("parts"))


def plan_mix(docs: DataFrame, **how) -> DataFrame:
    """Adds to (doc_id, text, source, ...) what the mix takes of each row.

    New columns, which replace those of the same name: size (words; 0 without
    text), source_size, target, taken, and ``parts``, an array of (pass, words,
    shard): all or the first ``words`` words of the text go to this shard, once
    for each pass.  At most one text of a source is cut; rows equal in id and
    text are cut alike.  Texts without words are never taken.

    ``how``: ``share`` and ``most`` as in ``source_targets``; ``seed``;
    ``block_words`` and ``shard_words``, the sizes of blocks and shards; and
    ``most_blocks``.  The tables of sources and of blocks are held on the driver
    and broadcast: blocks grow where there would be more than ``most_blocks``.
    """
    made = ["size", "source_size", "target", "taken", "parts"]
    rows = _planned(docs, **how).withColumn("taken", F.expr("aggregate(parts, 0L, (a, x) -> a + x.words)"))
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in made], *made)


def _drawn(docs: DataFrame, left_out: bool, **how) -> DataFrame:
    """The mixed rows as (row, text, part, ...), shuffled within each shard; with ``left_out`` also those not taken, without text."""
    planned = _planned(docs, **how)
    if not left_out:
        planned = planned.where(F.size("parts") > 0)
    text = F.when(F.size("parts") > 0, F.col("row.text"))
    planned = planned.withColumn("text", text).withColumn("row", F.col("row").dropFields("text"))
    planned = planned.repartition(F.coalesce(F.get("parts", F.lit(0))["shard"].cast("long"), F.col("key")))
    drawn = planned.withColumn("part", F.explode_outer("parts")).drop("parts")
    cut = F.split("text", rf"(?<={WORD[:-1]})(?={SPACE})")
    drawn = drawn.withColumn("text", F.when(F.col("part.words") < F.col("size"), F.array_join(
        F.slice(cut, F.lit(1), F.col("part.words").cast("int")), "")).otherwise(F.col("text")))
    return drawn.sortWithinPartitions("part.shard", F.xxhash64("key", "part.pass"))


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """The mixed rows themselves, with the columns of ``docs`` and ``shard``, shuffled within each shard.

    A text that is taken twice has two rows; of the text that a target cuts, the
    first words stay.  A column ``shard`` is replaced, all others survive.
    ``how`` is that of ``plan_mix``.
    """
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "shard"]
    return _drawn(docs, False, **how).select(*columns, "part.shard")


def mixed_words(docs: DataFrame, path: str, **how) -> DataFrame:
    """Writes the mixed rows of (doc_id, text, source) to a new folder, and counts there what they hold of each document.

    Returns doc_id, source, size, source_size, target, taken and parts, as in
    ``plan_mix``; a row for each row, also for those that the mix leaves out.
    """
    own = ["doc_id", "source", "size", "source_size", "target"]
    drawn = _drawn(docs.select("doc_id", "text", "source"), True, **how)
    drawn.select("row.doc_id", "text", *own[1:], "key", "part.pass", "part.shard").write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    part = F.struct("pass", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), "shard")
    # rows equal in id and text give equal parts
    taken = (rows.where("shard is not null").select(*own, "key", part.alias("part")).groupBy(*own, "key")
             .agg(F.array_sort(F.collect_set("part")).alias("parts"), F.count_if(F.col("part.pass") == 0).alias("copies"))
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
             .select(*own, F.expr("aggregate(parts, 0L, (a, x) -> a + x.words)").alias("taken"), "parts"))
    left = rows.where("shard is null").select(*own, F.lit(0).cast("long").alias("taken"), F.array().cast(
        taken.schema["parts"].dataType).alias("parts"))
    return taken.unionByName(left)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with the standard weights holds, counted in the mixed rows."""
    return mixed_words(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"{run_dir(spark, 'mix')}/rows")
