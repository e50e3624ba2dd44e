"""Vector and page operators against brute force on small made-up rows."""

import itertools
import time
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tripscope.llm import embedding_duplicates, main_text, neighbours
from tripscope.llm.components import connected_components


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: a chain of close ones, copies, unusable ones, and one of another length."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((60, 16)).astype(np.float32)
    for k in range(1, 6):
        x[k] = x[k - 1] + 0.3 * rng.standard_normal(16)
    x[10:14] = x[10]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)]
    rows += [(60, None, 1), (61, [0.0] * 16, 1), (62, [float("nan")] + [1.0] * 15, 1), (63, [None] + [1.0] * 15, 1),
             (64, [], 1), (65, [1.0, 2.0], 1), (None, x[0].tolist(), 1), rows[7]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), x.astype(float)


def test_close_vectors_are_linked(vectors):
    rows, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(60)
    for _ in root:
        root = np.array([root[near[k]].min() for k in range(60)])
    found = embedding_duplicates.near_duplicate_vectors(rows).collect()
    assert len(found) == rows.count()
    for r in found:
        if r.vec_id is None or r.vec_id >= 60:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
        else:
            copies = r.vec_id == 7  # this row stands twice
            assert (r.n_links, r.component_id) == (near[r.vec_id].sum() - 1 + copies, root[r.vec_id])
    assert near.sum() > 75 and embedding_duplicates.near_duplicate_vectors(rows.limit(0)).count() == 0


def test_few_pairs_are_missed_at_every_threshold_and_size():
    for threshold in (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.99):
        for count in (0, 10_000, 3_000_000, 10**10):
            planes, tables = embedding_duplicates.tables_needed(count, threshold)
            missed = (1 - (1 - math.acos(threshold) / math.pi) ** planes) ** tables
            assert missed <= 0.001 and 1 <= planes <= 16 and tables <= 120
    assert embedding_duplicates.tables_needed(10**10, 0.9) == (16, 79)


def test_neighbours_have_the_largest_products(vectors):
    rows, x = vectors
    found = neighbours.nearest(rows.where("vec_id <> 7"), rows.where("vec_id in (0, 11, 61)"), k=20).collect()
    ids = np.array([k for k in range(60) if k != 7])
    hits = 0
    for q in (0, 11):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        products = {k: float(x[q] @ x[k]) for k in ids if k != q}
        best = sorted(products, key=lambda k: (-products[k], k))[:20]
        hits += len({r.vec_id for r in own} & set(best))
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(r.score == pytest.approx(products[r.vec_id]) for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
    assert hits >= 36 and {r.query_id for r in found} == {0, 11}
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


@pytest.mark.parametrize("queries", [20_000, 7])
def test_neighbours_over_several_cells(spark, monkeypatch, queries):
    monkeypatch.setattr(neighbours, "CELL", 200)
    monkeypatch.setattr(neighbours, "QUERIES", queries)
    x = np.random.default_rng(5).standard_normal((1500, 12))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 1500, 50):
        products = x @ x[q]
        products[q] = -np.inf
        hits += len(set(np.argsort(-products)[:10]) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 300


def test_vectors_far_away_are_not_verified():
    """Made-up clusters in one cell: the products of other clusters' vectors are never computed."""
    rng = np.random.default_rng(6)
    centres = np.repeat(rng.standard_normal((20, 64)), 100, axis=0)
    x = centres + 0.1 * rng.standard_normal((2000, 64))
    longest = float(np.linalg.norm(x, axis=1).max())
    data = pa.table({"class_id": np.arange(2000), "embedding": pa.array(x.tolist())})
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and self.shape == x.shape:
                seen.append(len(at))
            return np.asarray(super().__getitem__(at))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbours.V, "matrix", lambda column: np.array(column.to_pylist(), float).view(Watched))
        asked = data.slice(0, 1).rename_columns(["query_class", "embedding"]).append_column("score", pa.array([-np.inf]))
        found = neighbours._search(longest, 21)(data, asked)
    best = np.argsort(-(x @ x[0]))[:21]
    assert len(set(best) & set(found["class_id"].to_pylist())) >= 19 and 0 < sum(seen) < 1500


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 120), 100) | {200: 200, 201: 200}


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(500):
        n = rng.randint(1, 7)
        costs = [rng.uniform(-1.5, 1.5) for _ in range(n)]
        edges = [(a, b, rng.random()) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def price(labels):
            own = sum(max(c, 0) if x else max(-c, 0) for c, x in zip(costs, labels))
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert price(main_text.minimum_cut(costs, edges)) == pytest.approx(min(map(price, itertools.product([0, 1], repeat=n))))


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><!-- <p>gone</p> --><div class="cookie-notice"><p>We use cookies here.</p></div>
<article><h1>Head &amp; line</h1><p>First   paragraph<br>goes <b>on</b>.<p>Second one.<aside>Aside</aside><div class="comments"><p>Nice post!</p></div>
</article><form>Name <input></form><footer>&copy; Site</footer>"""


def test_main_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, None), (3, "v", "", ""), (4, "w", "plain words " * 20 + "<", "")],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert found[1].text == "Head & line\nFirst paragraph goes on.\nSecond one."
    assert [found[k].text for k in (2, 3)] == ["", ""] and found[4].text == ("plain words " * 20 + "<")
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_layout_names_around_the_article_do_not_cost_it():
    story, remark = "The story goes on and on. " * 9, "What a long remark this is, longer than the story. " * 9
    comments = f'<div class="comments"><article class="comment-body"><p>{remark}</p></article></div>'
    for page in (f'<html class="has-sidebar"><body class="single has-sidebar"><article><p>{story}</p></article>{comments}</body></html>',
                 f'<body><main class="no-sidebar"><article class="post comments-open"><p>{story}</p>{comments}</article></main></body>',
                 f'<body><form><div class="sidebar-right"><article><p>{story}</p></article>{comments}</div></form></body>',
                 f'<body><main><div class="with-sidebar"><article><p>{story}</p></article></div>{comments}</main></body>'):
        assert main_text.main_text(page) == story.strip()


def test_neighbours_correct_a_single_label():
    """A paragraph of one link looks like a menu; between paragraphs of a story it belongs to them, in a row of links it doesn't."""
    story, link = "The story goes on and on. " * 9, "<p><a href=/r>See the full report</a></p>"
    assert main_text.main_text(f"<article><p>{story}</p>{link}<p>{story}</p></article>").split("\n")[1] == "See the full report"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(main_text, "NEIGHBOURS", 0.0)
        patch.setattr(main_text, "SIBLINGS", 0.0)
        assert "report" not in main_text.main_text(f"<article><p>{story}</p>{link}<p>{story}</p></article>")
    assert main_text.main_text(f"<article><div>{link * 5}</div></article>") == ""


def test_a_self_closed_drawing_ends_at_once():
    page = '<article><p>Before it.</p><svg class="a>b" /><p>After it.</p><svg><path d="M0"/><text>Drawn</text></svg><p>The end.</p></article>'
    assert main_text.main_text(page) == "Before it.\nAfter it.\nThe end."
    assert main_text.main_text("<article><p>Before it.</p><svg/><p>After it.</p></article>") == "Before it.\nAfter it."


@pytest.mark.parametrize("piece", ["<a ", '<a ">" ', "<! \"", "<svg <", "<p '", "</"])
def test_tags_that_never_end_take_time_in_proportion(piece):
    start = time.process_time()
    main_text.main_text("<p>Before it.</p>" + piece * 40_000)
    assert time.process_time() - start < 5
