"""Document operators against brute force on small made-up texts, odd rows included."""

import hashlib
import itertools
import random
import re
import time
import tracemalloc
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tripscope.llm import language, mixing, near_duplicates, packing, quality, repeats, token_store, tokens
from tripscope.llm import text as T

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, short, empty, null and long ones, and a column whose name clashes."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(90)
    near = base.split()
    near[60] = "Changed"
    texts = [base, base, base.upper(), " ".join(near), text(200) + "\n" + passage, passage + " " + text(40), text(3), text(3) + "\té",
             "", None, " \n ", "und " * 300, text(3000), "ünï " + passage + " ß", text(50), "12 345 !!"]
    rows = [(k, t, "xy"[k % 2] if k % 5 else None, [None, "a", "b"][k % 3], None, -1) for k, t in enumerate(texts)]
    rows += [rows[14], (None, text(30), None, None, None, 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_the_components_of_similar_sets(docs, empty):
    rows = docs.collect()
    sets = {r.doc_id: shingles(r.text) for r in rows if r.doc_id is not None}
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    assert root[3] == 0 and near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_read_the_texts_three_times(spark, docs):
    """For the sketches, for the most central pairs, and once for all that is compared after them."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    near_duplicates.near_duplicates(docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, text string")).count()
    assert read.value == 3 * docs.count()


def test_repeated_bytes_are_those_of_strings_that_start_twice(docs, empty):
    rows = [((r.text or "").encode(), r.doc_id) for r in docs.collect()]
    seen = {}
    for text, _ in rows:
        for k in range(len(text) - 399):
            seen[text[k:k + 400]] = seen.get(text[k:k + 400], 0) + 1
    expected = []
    for text, doc in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((str(doc), len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(x[2] for x in expected) > 2000 and repeats.remove_repeats(empty).count() == 0


def ids_of(text, name):
    found = tokens.encoder(tokens.tokenizer_file(name)).tokenizer.encode(text or "", add_special_tokens=False)
    return np.array([*found.ids, 1], "<u4")


def test_words_encoded_alone_give_the_ids_of_the_whole_text():
    odd = ["a\x1cb !\x1c c", "x\t\n  y  ", " lead", "a\n \nb", "É́ é x", "it's IT'S 'S  ' s", "😀 b 😀👍🏽 c", "a<|endoftext|> b", ""]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = tokens.WordEncoder(tokens.tokenizer_file(name), keep=3)
        for text in odd:
            assert encoder.ids(text).tolist() == ids_of(text, name).tolist()


def test_each_distinct_word_is_encoded_once_whatever_follows_it():
    encoder = tokens.WordEncoder(tokens.tokenizer_file("word_bpe_49k.json"))
    texts = ["So word, word. word\nword; (word) wörd's ×word ǅword", None, "So word! word? word", " word  word\u00a0 word "]
    with mock.patch.object(encoder, "_learn", wraps=encoder._learn) as learn:
        for _ in range(2):
            for text, ids in zip(texts, encoder.encode(pa.array(texts))):
                assert ids.tolist() == ids_of(text, "word_bpe_49k.json").tolist()
    learned = [w for call in learn.call_args_list for w in call.args[0]]
    assert learned.count(" word") == 1 and len(learned) == len(set(learned))


def test_token_store_round_trip(spark, docs, tmp_path):
    path, name = str(tmp_path / "store"), "word_bpe_49k.json"
    token_store.write_tokens(docs, path, tokens.tokenizer_file(name))
    found = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(r.doc_id) for r in docs.collect())
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda d: (d is not None, d))
    texts, start = {r.doc_id: r.text for r in docs.collect()}, 0
    for r in found:
        ids = ids_of(texts[r.doc_id], name).tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += r.n_tokens


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)] + [0, 5])
    for most in (5, 8, 16):
        lengths = token_store.code_lengths(counts, most)
        assert lengths.max() <= most and lengths[30] == 0
        assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    assert token_store.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_packing_places_every_id_once(docs, empty):
    file = tokens.tokenizer_file("byte_bpe_50k.json")
    found = packing.pack_documents(docs, file, length=128).collect()
    texts = [r.text for r in docs.collect()]
    assert sum(r.length for r in found) == sum(len(ids_of(t, "byte_bpe_50k.json")) for t in texts)
    packs = {}
    for r in found:
        packs.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    for pieces in packs.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack_documents(empty, file).count() == 0


def test_shortest_pack_first_uses_each_length_as_often_as_it_occurs():
    histogram = {2048: 3, 1500: 7, 700: 9, 500: 20, 48: 100, 1: 5}
    used = {}
    for pieces, many in packing.shortest_pack_first(histogram):
        assert sum(pieces) <= 2048
        for size in pieces:
            used[size] = used.get(size, 0) + many
    assert used == histogram


def test_many_empty_texts_are_stored_in_time():
    context = mock.Mock(value=token_store.code_lengths(np.array([0, 7])).tobytes())
    rows = pa.RecordBatch.from_pydict({"doc_id": range(100_000), "n_tokens": [1] * 100_000, "ids": [b"\1\0"] * 100_000})
    start = time.process_time()
    with mock.patch.object(token_store, "TaskContext"):
        token_store.TaskContext.get.return_value.partitionId.return_value = 0
        made = list(token_store._write(context)([rows]))
    assert sum(len(b.column("doc_ids")[0]) for b in made) == 100_000 and time.process_time() - start < 10


def test_mix_takes_the_targets_and_shards_share_no_words(docs, empty):
    rows = mixing.plan_mix(docs, block_words=50, shard_words=1000).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert sum(r.size for r in own) == own[0].source_size and all(r.taken <= 2 * r.size for r in own)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), abs=3)
    mixed = mixing.mix_sources(docs, block_words=50, shard_words=1000).collect()
    assert sum(len(shingle.split()) for shingle in (r.text for r in mixed)) == sum(r.taken for r in rows)
    assert len({r.shard for r in mixed}) > 1 and mixing.plan_mix(empty).count() == 0


def test_taken_words_are_counted_in_the_mixed_rows(spark, docs, tmp_path):
    how = {"block_words": 50, "shard_words": 1000}
    own = ["doc_id", "source", "size", "source_size", "target", "taken", "parts"]
    found = mixing.mixed_words(docs, str(tmp_path / "mix"), **how)
    plan = mixing.plan_mix(docs.select("doc_id", "text", "source"), **how).select(own)
    assert found.columns == own and sorted(map(str, found.collect())) == sorted(map(str, plan.collect()))
    written = spark.read.parquet(str(tmp_path / "mix")).where("shard is not null").collect()
    mixed = mixing.mix_sources(docs, **how).collect()
    assert sorted((r.shard, r.text) for r in written) == sorted((r.shard, r.text) for r in mixed)


def test_mixed_rows_keep_columns_whatever_their_names(docs):
    named = docs.selectExpr("doc_id", "text", "source", "doc_id as taken", "doc_id as size", "doc_id as pass", "doc_id as `key`", "doc_id as parts")
    mixed = mixing.mix_sources(named, block_words=50).collect()
    assert mixed and mixed[0].__fields__ == [*named.columns, "shard"]
    assert all({r.taken, r["size"], r["pass"], r["key"], r.parts} == {r.doc_id} for r in mixed)


def test_each_block_goes_to_one_shard_and_reruns_agree(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "repeat('word ', 1 + id % 7) as text", "if(id % 3 = 0, 'a', 'b') as source")
    how = {"block_words": 100, "shard_words": 2000}
    found = {r.doc_id: r for r in mixing.plan_mix(rows, **how).collect()}
    again = {r.doc_id: r for r in mixing.plan_mix(rows.repartition(5), **how).collect()}
    assert found == again and all(len({p.shard for p in r.parts}) <= 1 for r in found.values())
    sizes = {}
    for r in found.values():
        for part in r.parts:
            sizes[part.shard] = sizes.get(part.shard, 0) + part.words
    assert len(sizes) == 9 and max(sizes.values()) < 1.5 * min(sizes.values())
    for source in "ab":
        own = [r for r in found.values() if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)


def test_targets_stop_at_twice_the_source():
    targets = mixing.source_targets({"b": 10, "a": 10, None: 1000})
    assert targets == {"a": 20.0, "b": 20.0, None: 1490.0}


def test_blocks_are_dealt_whole():
    quotas = mixing.split_blocks(np.array([50, 7, 0]), 5, np.random.default_rng(1))
    assert quotas.shape == (5, 3) and quotas.sum(0).tolist() == [50, 7, 0] and np.ptp(quotas.sum(1)) <= 2


def test_languages_are_found_on_held_out_documents(spark, medium):
    found = language.document_languages(spark, medium).where("held_out").collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.97 * len(found)


def test_a_text_in_many_languages_gives_each_its_share():
    rng = np.random.default_rng(2)
    # made-up languages, each with letters of its own
    parts = [bytes(rng.choice(np.frombuffer(own, np.uint8), 32 * 40)) for own in (b"abc", b"def", b"ghi", b"jkl", b"mno", b"pqr", b"stu")]
    counts = np.full((1 << language.GRAM_BITS, len(parts)), 0.2)
    for k, part in enumerate(parts):
        raw = np.frombuffer(part, np.uint8)
        np.add.at(counts[:, k], language._grams(raw, np.array([0, len(raw)])), 1)
    logs = np.log(counts / counts.sum(0)).astype(np.float32)
    text = np.frombuffer(b"".join([parts[2], *parts[:6]]), np.uint8)
    which, share = language.infer(language._grams(text, np.array([0, len(text)])), np.array([0, len(text)]), logs)
    assert which.tolist() == [2] and share[0] == pytest.approx(2 / 7, abs=0.01)


def test_texts_without_letters_have_no_language(docs, empty):
    names, logs = language.learn_languages(docs)
    found = {r.doc_id: r for r in language.identify_languages(docs, names, logs).collect()}
    assert names == ["x", "y"]
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {8, 9, 10, 15}
    assert all(0 <= r.score <= 1 for r in found.values())
    names, logs = language.learn_languages(empty)
    assert {r.lang_pred for r in language.identify_languages(docs, names, logs).collect()} == {"und"}


def test_quality_is_found_on_held_out_documents(spark, medium):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    found = [r for r in quality.document_quality(spark, medium).where("held_out").collect() if labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in found) >= 0.95 * len(found)


def test_quality_counts_equal_rows_once(spark):
    # made-up texts, one of them repeated
    rows = spark.createDataFrame([(0, "good clear words", 1), (1, "BAD!! bad!!", 0)], "doc_id long, text string, label int")
    many = rows.unionByName(spark.range(5000).selectExpr("0L as doc_id", "'good clear words' as text", "1 as label"))
    assert np.array_equal(quality.learn_quality(rows), quality.learn_quality(many))


def test_quality_without_labels_is_undecided(docs):
    weights = quality.learn_quality(docs.selectExpr("text", "cast(null as int) as label"))
    assert {r.score for r in quality.score_quality(docs, weights).collect()} == {0.5}


def test_finding_repeats_takes_little_memory_a_task():
    letters = np.random.default_rng(5).integers(97, 123, 6 << 20, np.uint8).tobytes().decode()
    texts = [letters[k:k + 4096] for k in range(0, len(letters), 4096)]
    batch = pa.RecordBatch.from_pydict({"tid": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        assert sum(map(len, repeats._runs(repeats.LENGTH, iter([batch])))) > 0
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_texts_are_moved_compressed_and_come_back_whole(spark):
    texts = ["a passage of some words " * 60_000, "", None, "ünï", "a passage of some words " * 60_000]
    packed = T.packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    assert packed.selectExpr("max(octet_length(text))").first()[0] < len(texts[0]) // 100
    back = packed.mapInArrow(T.unpacked, "doc_id long, text binary").collect()
    assert {r.doc_id: None if r.text is None else r.text.decode() for r in back} == dict(enumerate(texts))
