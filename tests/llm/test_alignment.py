"""Token alignment against a plain comparison of every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripscope.llm import alignment, tokens

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with odd white space, unknown characters, strings of special tokens, copies, nulls and a clashing column."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(60)]
    texts = ["The cat sat.", "The cat sat.", "the quick  brown\n fox", " leading", "trailing ", "", None, "\n", " ", "a▁b", "ﬁ ﷺ 日本語 🙂🙂 ź", "x\x00y",
             "<s> hi </s> <|endoftext|> <unk>", "tab\t\tx 　y\x1c z", "\xa0 nbsp \xa0", "don't I'll 12345 !?!?", "y" * 3000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(20)]
    rows = [(k, t, 7) for k, t in enumerate(texts)] + [(None, "The cat sat.", 1), (0, "The cat sat.", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(4).cache()


def aligned(text, a, b):
    """Token ids of both, linked places and groups, from byte ranges."""
    if not text:
        return None
    whole, one = (" " + text).encode(), tokens.byte_characters()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = ([bytes(one[c] for c in a.id_to_token(k)) for k in ids[0]],
             [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k in ids[1] for p in [b.id_to_piece(k)]])
    if any(b"".join(p) != whole for p in parts):
        return None
    ranges = []
    for p in parts:
        at, own = 0, []
        for x in p:
            own.append((at, at + len(x)))
            at += len(x)
        ranges.append(own)
    links = [(ids[0][i], ids[1][j]) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if s < f and t < e]
    cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
    groups = [[[str(k) for k, (s, e) in zip(ids[n], ranges[n]) if lo < e <= hi] for n in (0, 1)] for lo, hi in zip([0, *cuts], cuts)]
    return ids, links, ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups), len(groups)


def test_measures_and_pairs_equal_plain_alignment(docs, tmp_path):
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    rows = [(r.doc_id, aligned(r.text, a, b)) for r in docs.collect()]
    counts = Counter(p for _, x in rows if x for p in set(x[1]))
    best = {k: max(n for (i, _), n in counts.items() if i == k) for k, _ in counts}
    expected = [(str(d), *((len(x[0][0]), len(x[0][1]), x[3], len(x[1]), sum(counts[p] == best[p[0]] for p in x[1]),
                            sum(counts[p] for p in x[1]), hashlib.sha256(x[2].encode()).hexdigest()) if x else (0, 0, 0, 0, 0, 0, "")))
                for d, x in rows]
    found, pairs = alignment.align_tokenizers(docs, A, B, str(tmp_path / "a"))
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == sorted(expected)
    assert {(r.a, r.b): (r.many, r.best) for r in pairs.collect()} == {p: (n, n == best[p[0]]) for p, n in counts.items()}
    assert sum(x[1] == 0 for x in expected) == 3 and max(counts.values()) >= 4


def test_empty_table(docs, tmp_path):
    found, pairs = alignment.align_tokenizers(docs.limit(0), A, B, str(tmp_path / "e"))
    assert found.count() == pairs.count() == 0


def test_encoders_give_the_ids_of_the_tokenizers(docs):
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    fast, pieces = tokens.ByteEncoder(A), alignment.PieceEncoder(B, keep=40)
    for text in [r.text or "" for r in docs.collect()] + [" " * 1_200_000 + "a", "ab" * 60_000]:
        assert fast.encode(text) == a.encode(text, add_special_tokens=False).ids
        assert pieces.encode([text])[0].tolist() == b.encode(text)
