"""Removal of repeated word passages against a plain search for each stretch."""

import hashlib
import random
import re

import pytest

from tripscope.llm import repeated_words


def plain(rows, length=13):
    """Kept words of each row, found by listing the ids that hold each stretch."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows]
    first = {}
    for r, ws in zip(rows, words):
        if r.doc_id is not None:
            for k in range(len(ws) - length + 1):
                key = tuple(ws[k:k + length])
                first[key] = min(first.get(key, r.doc_id), r.doc_id)
    for r, ws in zip(rows, words):
        gone = set()
        if r.doc_id is not None:
            for k in range(len(ws) - length + 1):
                if first[tuple(ws[k:k + length])] < r.doc_id:
                    gone.update(range(k, k + length))
        yield str(r.doc_id), len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts that share passages of 12 words and more, with runs, periodic and few words, copies, nulls and clashing names."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(n) for n in (12, 13, 14, 20, 70, 400)]
    texts = [text(200), "", None, "a " * 13, "a " * 40, "x y " * 30, "y x " * 9, "x y z " * 20, text(5000), "é\x1cß " * 14, "é\x1cß\n" * 14, shared[1], shared[1]]
    texts += [" ".join([text(rng.randint(0, 30)), rng.choice(shared), text(rng.randint(0, 9)), rng.choice(shared), text(rng.randint(0, 30))]) for _ in range(60)]
    texts += [" ".join(rng.choices("pq", k=60)) for _ in range(12)]
    rows = [(rng.randrange(2**62), t, k) for k, t in enumerate(texts)]
    rows += [rows[20], rows[20][:1] + (rows[21][1], 0), (None, rows[22][1], 0), (5, shared[5], 0), (-7, shared[5] + " end", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(4).cache()


def test_removed_words_equal_a_plain_search(docs):
    expected = sorted(plain(docs.collect()))
    found = repeated_words.remove_repeated_words(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == expected
    assert sum(x[2] for x in expected) > 5000 and sum(0 < x[2] < x[1] for x in expected) > 40


def test_registered_job_on_documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in plain(rows))
    found = repeated_words.repeated_word_passages(spark, small).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected


def test_empty_table(docs):
    assert repeated_words.remove_repeated_words(docs.limit(0)).count() == 0
