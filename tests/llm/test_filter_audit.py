"""The audit of filters against a plain count, document by document."""

import re
from itertools import permutations

import pytest

from tripscope.llm import filter_audit


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts on both sides of each limit, with copies, nulls, repeated rows and a column whose name clashes."""
    many = " ".join(f"w{k}" for k in range(60))
    texts = [many, many, many + " #", "a b c", "", None, "A" * 6 + "b" * 94, "A" * 5 + "é" * 95, " ".join(["so"] * 36 + [f"x{k}" for k in range(64)]),
             " ".join(["so"] * 37 + [f"x{k}" for k in range(63)]), "a\x0bb\x1cc d " * 20, "x" * 50_000 + " y" * 20_000, many, "", "A|B", "a b c"]
    rows = [(k * 7 % 16, t, [None, "web", "books", ""][k % 4], k) for k, t in enumerate(texts)]
    rows += [rows[0], (None, many, "web", 0), (2**62, "a b c", "web", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words int").repartition(4).cache()


def failed(rows):
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  bool(re.search("[#$%&*|]", text)), r.doc_id is not None and r.doc_id > first[text]]
        yield r.doc_id, r.source, {k for k, c in zip("ABCDE", checks) if c}


def test_every_order_and_step_equals_a_plain_count(spark, docs, tmp_path):
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 14)] + [(None, 1, 1), (3, None, None)]
    found = filter_audit.audit(filter_audit.filter_flags(docs, str(tmp_path / "a")),
                               spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = {k for k, q, _ in labels if q and k is not None}, {k for k, _, t in labels if t and k is not None}
    rows = list(failed(docs.collect()))
    assert {len(f) for *_, f in rows} >= {0, 1, 2, 3} and len({k for *_, f in rows for k in f}) == 5
    parts = {s or "" for _, s, _ in rows}
    assert len(found) == len(parts) * 600
    shapley = {}
    for r in found:
        here, now = [(d, f) for d, s, f in rows if (s or "") == r.part], r.filter_order[r.step - 1]
        before = set(r.filter_order[:r.step - 1])
        gone = [d for d, f in here if now in f and not f & before]
        assert (r.kept, r.removed) == (sum(not f & (before | {now}) for _, f in here), len(gone))
        assert r.redundant == sum(now in f and bool(f & before) for _, f in here)
        assert r.unique_fails == sum(f == {now} for _, f in here)
        assert (r.good_lost, r.toxic_lost) == (sum(d in good for d in gone), sum(d in toxic for d in gone))
        shapley[r.part, now] = shapley.get((r.part, now), 0) + r.removed
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert {r.filter_order for r in found} == {"".join(p) for p in permutations("ABCDE")}


def test_matrix_holds_each_word_of_each_text(spark, docs, tmp_path):
    blocks = filter_audit.document_term_matrix(docs, str(tmp_path / "m")).collect()
    words = {(t, bytes(w).decode()) for b in blocks for t, w in zip(b.terms or [], b.vocabulary)}
    assert len(words) == len({t for t, _ in words}) == len({w for _, w in words})
    words, found = dict(words), []
    for b in blocks:
        for k, row in enumerate(b.rows):
            cells = slice(b.starts[k], b.starts[k + 1])
            found.append((str(row.doc_id), sorted((words[b.terms[c]], n) for c, n in zip(b.cells[cells], b.counts[cells]))))
    expected = []
    for r in docs.collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        expected.append((str(r.doc_id), sorted((w, own.count(w)) for w in set(own))))
    assert sorted(found) == sorted(expected)


def test_empty_table(spark, docs, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.filter_flags(docs.limit(0), str(tmp_path / "e")), labels).count() == 0
