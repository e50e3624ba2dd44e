"""Near-duplicate documents: MinHash bands, odd sketches, full-set verification.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; linked documents form a component, of which the
one with the smallest id stays.

1. One pass over the texts makes, for each document, the size and a 128-bit
   fingerprint of its shingle set, 32 bands of four MinHash samples, and an odd
   sketch: each of 512 samples flips one bit of a 2048-bit map, so that the
   bits in which two maps differ tell how many samples differ, and tell high
   similarities apart best.
2. Documents with equal sets become one class, and only its smallest id goes on.
3. In every band bucket, each member is paired with the most central one, whose
   buckets hold most documents.  Pairs whose sketches rule the similarity out are
   dropped; the rest are confirmed on the full sets.  Nearly all of a large group
   of copies is one component by then.
4. Members of a bucket that are still in different components are paired with
   each other, sketched and confirmed likewise, so that no link is missed.  The
   shingles that only one of these documents has bound its similarity to any
   other, so that most of them need no partner of most sizes.

A pair at the threshold shares no bucket with a chance of 5 in a million, and is
ruled out by its sketches with one of about 1 in 1,000.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import text as T
from tripscope.llm.components import connected_components

WORDS, BANDS, ROWS = 5, 32, 4
#: The sketches use more samples than the bands, which makes them more exact.
SAMPLES, SKETCH_BITS = 512, 2048
#: Sketches may show a pair this much less similar than it is.
SLACK = 0.066
#: Set sizes within this ratio share a size class.
SIZE_STEP = 1.03
#: Documents on each side of a block of pairs whose full sets are compared together.
SIDE = 16
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: ``WORDS`` words in a row, or all words of a shorter text."""
    raw, at = T.utf8(column)
    raw = T.LOWER[raw]
    starts, ends, first = T.words(raw, at)
    h = T.hashes(raw, starts, ends)
    runs = T.joined(h, WORDS)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(runs[a:b - WORDS + 1])
        else:
            yield T.joined(h[a:b], b - a) if b > a else runs[:0]


def minhash(items: np.ndarray) -> np.ndarray:
    """The least product of the items with each factor."""
    out = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(items), 4096):
        np.minimum(out, (items[k:k + 4096, None] * _FACTORS).min(0), out=out)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bit i is the parity of the samples that fall on it."""
    spots = T.mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(spots.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in T.slices(whole):
            rows = []
            for items in shingle_sets(batch.column("text")):
                if not len(items):
                    rows.append((0, 0, 0, None, None))
                    continue
                samples = minhash(items)
                bands = T.mix(T.joined(samples[:BANDS * ROWS], ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64))
                prints = [int(f(T.mix(items)).view(np.int64)) for f in (np.sum, np.bitwise_xor.reduce)]
                rows.append((len(items), *prints, bands.view(np.int64), odd_sketch(samples)))
            size, a, b, bands, odd = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd"])


def _pack(items: np.ndarray) -> bytes:
    """Six bytes of each hash; sets travel between machines."""
    return items.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(value: bytes) -> np.ndarray:
    short = np.frombuffer(value, np.uint8).reshape(-1, 6)
    return np.pad(short, ((0, 0), (0, 2))).view(np.uint64).ravel()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.unpacked(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([_pack(s) for s in shingle_sets(batch.column("text"))], pa.binary())],
            ["doc_id", "items"])


def _linked(x: np.ndarray, y: np.ndarray, threshold: int) -> bool:
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= threshold * (len(both) - shared)


def _similar(threshold: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for pairs, members in zip(batch.column("pairs"), batch.column("members")):
                sets = defaultdict(list)
                for member in members.as_py():
                    sets[member["doc_id"]].append(_unpack(member["items"]))
                found += [p for p in pairs.as_py() if any(_linked(x, y, threshold) for x in sets[p["a"]] for y in sets[p["b"]])]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return confirm


def _confirmed(texts: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) that are linked, by the full sets of their packed ``texts``.

    Pairs of one ``near`` value share many documents.  They are dealt into blocks of about ``SIDE`` times
    ``SIDE`` pairs, so that a set travels once for each block and not once for each pair.
    """
    T.ship(__name__)
    pairs = pairs.groupBy("a", "b").agg(F.min("near").alias("near")).checkpoint()
    sides = pairs.groupBy("near").agg(*(F.ceil(F.approx_count_distinct(c) / SIDE).alias(f"n_{c}") for c in "ab"))
    places = (F.pmod(F.xxhash64(c), F.col(f"n_{c}")) for c in "ab")
    pairs = pairs.join(sides, "near").select(F.xxhash64("near", *places).alias("block"), "a", "b")
    asked = pairs.select(F.col("block").alias("at"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = texts.join(asked.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, items binary")
    members = asked.join(sets, "doc_id").groupBy("at").agg(F.collect_list(F.struct("doc_id", "items")).alias("members"))
    blocks = pairs.groupBy("block").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    return (blocks.join(members, F.col("block") == F.col("at")).select("pairs", "members")
            .mapInArrow(_similar(threshold), "a long, b long").checkpoint())


def _differing(x: str, y: str) -> F.Column:
    bits = [F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(SKETCH_BITS // 64)]
    return sum(bits[1:], bits[0])


def _likely(pairs: DataFrame, odd: DataFrame, most: int) -> DataFrame:
    """The pairs (near, a, b) whose sketches differ in at most ``most`` bits."""
    x, y = (odd.select(F.col("doc_id").alias(c), F.col("odd").alias(f"odd_{c}")) for c in "ab")
    return pairs.join(x, "a").join(y, "b").where(_differing("odd_a", "odd_b") <= most).select("near", "a", "b")


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of buckets that hold several components: bucket, doc_id, component and the bucket's largest
    component (``main``).  Buckets of two are left out: their pair has been compared."""
    placed = (members.where("n > 2").select("bucket", "doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("top"))
    mixed = mixed.where("parts > 1").select("bucket", F.col("top.component").alias("main"))
    return placed.join(mixed, "bucket")


def _own_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.unpacked(batches):
        sets = list(shingle_sets(batch.column("text")))
        ids = np.repeat(batch.column("doc_id").to_numpy(), [len(s) for s in sets])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "item"])


def _unshared(texts: DataFrame) -> DataFrame:
    """How many shingles of each document of packed ``texts`` no other one here has: doc_id, alone; no row for an id with several texts."""
    items = texts.mapInArrow(_own_shingles, "doc_id long, item long")
    alone = items.groupBy("item").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    once = texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n = 1")
    return alone.groupBy("doc_id").agg(F.count("*").alias("alone")).join(once, "doc_id", "left_semi")


def _size_class(size: F.Column) -> F.Column:
    return F.floor(F.log(size) / float(np.log(SIZE_STEP))).cast("int")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links."""
    return connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """(doc_id, text) -> doc_id, n_shingles, component_id, kept; a row for each row.

    ``threshold`` is the least similarity in percent.  A document without words
    is linked with nothing.  Rows of one id count as one document with any
    of their texts; a row whose id is null is linked with nothing and kept.
    Other columns are ignored.
    """
    T.ship(__name__)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    least = threshold / 100 - SLACK
    most = int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - least) / SKETCH_BITS)))
    made = docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>").checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    classes = made.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    first = (made.join(classes.select(*same, F.col("first_id").alias("doc_id")), [*same, "doc_id"], "left_semi")
             .dropDuplicates(["doc_id", *same]))
    odd = first.select("doc_id", "odd")
    spots = first.select("doc_id", F.explode("bands").alias("bucket"))
    members = spots.join(spots.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
    members = members.join(members.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id").checkpoint()
    hubs = members.groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).alias("top")).select("bucket", F.col("top.doc_id").alias("hub"))
    pairs = members.join(hubs, "bucket").where("doc_id <> hub")
    pairs = pairs.select(F.col("hub").alias("near"), F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    texts = T.packed(docs)
    found = connected_components(_confirmed(texts, _likely(pairs, odd, most), threshold))

    apart = _apart(members, found).checkpoint()
    ids = apart.select("doc_id").distinct()
    texts = texts.join(ids, "doc_id", "left_semi").checkpoint()  # all that is compared from here on
    size, share = F.col("n_shingles"), threshold / 100
    shared = size - F.coalesce("alone", F.lit(0))
    left = (first.join(ids, "doc_id", "left_semi").join(_unshared(texts), "doc_id", "left")
            .withColumn("low", F.ceil(size * share - 1e-6))
            .withColumn("high", F.floor(F.least(size / share, shared * (1 + 1 / share) - size) + 1e-6))
            .where("low <= high").withColumn("class", _size_class(size))
            .select("doc_id", size.alias("size"), "low", "high", "class", "odd", "bands").checkpoint())
    apart = apart.join(left, "doc_id")
    few = apart.where("component <> main").select(
        "bucket", F.explode(F.sequence(_size_class(F.col("low")), _size_class(F.col("high")))).alias("class"),
        *(F.col(c).alias(f"x_{c}") for c in ("doc_id", "odd", "bands", "component", "size", "low", "high")))
    pairs = (few.join(apart, ["bucket", "class"])
             .where("x_component <> component and (component = main or x_doc_id < doc_id)")
             .where("size between x_low and x_high and x_size between low and high")
             .where(_differing("x_odd", "odd") <= most)
             .where(F.array_intersect("bands", "x_bands")[0] == F.col("bucket"))  # once, not in each bucket they share
             .select(F.col("main").alias("near"), F.col("x_doc_id").alias("a"), F.col("doc_id").alias("b")))
    found = _joined(found, _confirmed(texts, pairs, threshold))

    named = (classes.join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    return (made.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus are near-duplicates, and which one of each group stays."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
