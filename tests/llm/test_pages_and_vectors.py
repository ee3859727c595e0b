"""Web pages and embeddings, on small invented rows."""

import hashlib
import re

import numpy as np
import pytest

from marketlens.llm import html_text, near_vectors, neighbours, warc
from marketlens.session import scratch_path

LONG = "word " * 40
PAGE = f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><header><a href=/>Home</a></header>
<div id="cookie-notice">We use cookies here to count our visitors, do you agree?</div><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<article><h1>Fish &amp; chips</h1><p>{LONG}<p><b>Short</b>  one.<br>More.</article>
<section class="comments"><p>{LONG} said a reader</p></section><footer>&copy; nobody"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (2, None, None, 0), (None, "u", "", 0), (1, "u", PAGE, 0)],
                                  "page_id long, url string, html string, text int")
    rows = html_text.extract(pages).collect()
    want = f"Fish & chips\n\n{LONG.strip()}\n\nShort one. More."
    assert sorted(r.text for r in rows) == ["", "", want, want] and all(r.n_chars == len(r.text) for r in rows)


@pytest.fixture(scope="module")
def tree():
    table = np.array([line.split() for line in html_text.LABELLED.split("\n") if line], float)
    return html_text.train_tree(table[:, :-1], table[:, -1])


@pytest.mark.parametrize("inside, read", [
    ("<svg-icon name=x></svg-icon>", ""), ("<video-js></video-js>", ""), ("<select-box>one</select-box>", "one"),
    ("<svg viewBox='0 0 1 1'/>", ""), ("<svg/>", ""), ("<svg><text>drawn</text></svg>", ""), ("<script/src=a>var x</script>", ""),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>", "x=2"), ("<math/>", "")])
def test_text_around_skipped_elements(tree, inside, read):
    page = f"<article><p>{LONG}{inside} after</p><p>{LONG}</p></article>"
    assert html_text.main_text(page, tree) == f"{LONG}{read} after".replace("  ", " ") + f"\n\n{LONG.strip()}"


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap">', "</div>"), ('<div class="has-sidebar">', "</div>"),
    ('<form method="post" id="page">', "</form>"), ('<div class="cookies-accepted">', "</div>")])
def test_wrappers_are_no_furniture(tree, start, end):
    side = '<div class="sidebar"><article><p>A teaser of five words</p></article><p>Find us on the web</p></div>'
    comments = f'<div id="comments"><article><p>{LONG * 9}</p></article></div>'
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    want = f"Title\n\n{LONG.strip()}\n\n{LONG.strip()}"
    for element in ("article", "main", *(["div"] if "cookies" not in start else [])):
        assert html_text.main_text(f"{start}<{element}>{text}</{element}>{side}{comments}{end}", tree) == want
        assert html_text.main_text(f"{start}<{element}>{text}</{element}>{end}{side}{comments}", tree) == want


def test_words_and_links_decide_where_marks_do_not(tree):
    text, price = LONG.strip(), ("price " * 30).strip()
    assert html_text.main_text(f"<div><h1>A title here</h1><p>{LONG}</p><p>{LONG}</p><a href=x>Home</a></div>", tree).endswith(f"{text}\n\n{text}")
    assert html_text.main_text(f"<article><p>{LONG}</p><p class=share-price>{price}</p><p>{LONG}</p></article>", tree) == f"{text}\n\n{price}\n\n{text}"
    links = "".join(f"<li><a href={i}>{name}</a>" for i, name in enumerate(("One", "Two more", "Three")))
    assert html_text.main_text(f"<article><p>{LONG}</p><ul>{links}</ul><p>{LONG}</p></article>", tree) == f"{text}\n\n{text}"


def test_pages_without_helpful_elements_or_names(spark, base, tree):
    """At least 98% of the words that the page's own marks show to be main text are found without them, and few others."""
    right = missed = wrong = 0
    for row in spark.read.parquet(f"{base}/pages.parquet").select("html").dropna().collect():
        want = set(html_text.main_text(row.html, tree).split("\n\n"))
        plain = re.sub(r"<(/?)(article|main|nav|aside|header|footer|section|form)\b", r"<\1div", row.html)
        plain = re.sub(r"""\s(class|id|role)=("[^"]*"|'[^']*'|[^\s>]+)""", "", plain)
        got = set(html_text.main_text(plain, tree).split("\n\n"))
        right += sum(len(t.split()) for t in want & got)
        missed += sum(len(t.split()) for t in want - got)
        wrong += sum(len(t.split()) for t in got - want)
    assert missed < 0.02 * right and wrong < 0.1 * right


def test_archives_round_trip(spark):
    big, other = "<p>é</p>" * 40, "<p>x</p>" * 40
    rows = [(5, "http://a/ä b\r\nX: y", big), (3, None, big), (7, "http://c", big), (1, "http://d", "tiny"), (2, "http://e", "tiny"),
            (4, "http://f", None), (None, "http://g", other), (9, "http://h", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, scratch_path(spark, "warc"))).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items()} == {5: 3, 3: None, 7: 3, 1: None, 2: None, 4: None, None: 9, 9: None}
    assert {r.record_type for r in got.values() if r.refers_to is None} == {"response"}
    empty = warc.write_archives(pages.limit(0), scratch_path(spark, "warc"))
    assert warc.read_archives(empty).count() == 0


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.03 * random.normal(size=16)).astype(np.float32).tolist(), i % 2) for i in range(600)]
    rows += [(600, rows[0][1], 0), (601, rows[0][1], None), (602, None, 0), (603, [0.0] * 16, 0), (604, [float("nan")] * 16, 0)]
    return rows


SCHEMA = "vec_id long, embedding array<float>, label int"


def test_near_vectors_equal_brute_force(spark, vectors):
    got = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(vectors, SCHEMA)).collect()}
    good = [v for v in vectors if v[1] and v[2] is not None and np.isfinite(v[1]).all() and any(v[1])]
    x = np.array([v[1] for v in good], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([v[2] for v in good])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    want = dict.fromkeys(got, 0) | {v[0]: int(n) - 1 for v, n in zip(good, linked.sum(axis=1))}
    assert {i: r.n_links for i, r in got.items()} == want
    assert got[600].component_id == 0 and got[601].component_id == 601 and got[604].component_id == 604
    assert near_vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_vectors_of_a_tiny_table(spark):
    rows = [(1, [1.0, 0.0, 0.0], 0), (2, [1.0, 0.1, 0.0], 0), (3, [0.0, 0.0, 1.0], 0)]
    got = near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_near_vectors_in_a_large_group_of_near_copies(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(3000, 64))
    x[::3] = x[0] + 0.1 * random.normal(size=(1000, 64))
    x = x.astype(np.float32)
    got = near_vectors.near_duplicates(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)).collect()
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert links.max() > 900 and {r.vec_id: r.n_links for r in got} == dict(enumerate(links.tolist()))
    assert {r.component_id for r in got if r.vec_id % 3 == 0} == {0}


def test_nearest_neighbours(spark, vectors):
    rows = neighbours.nearest_neighbours(spark.createDataFrame(vectors, SCHEMA), neighbours.F.col("vec_id") % 20 == 0, k=10).collect()
    good = {v[0]: np.array(v[1], float) for v in vectors if v[1] and np.isfinite(v[1]).all() and any(v[1])}
    hits = 0
    for q in (i for i in good if i % 20 == 0):
        best = sorted((i for i in good if i != q), key=lambda i: (-float(good[q] @ good[i]), i))[:10]
        mine = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(abs(r.score - good[q] @ good[r.vec_id]) < 1e-9 for r in mine)
        hits += len(set(best) & {r.vec_id for r in mine})
    assert hits >= 0.9 * len(rows)
    few = spark.createDataFrame(vectors[:3], SCHEMA)
    assert neighbours.nearest_neighbours(few, neighbours.F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest_neighbours(few.limit(0), neighbours.F.col("vec_id") == 0).count() == 0
