"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is read once as a flat list of text blocks.  Each block is described by
its number of words and the share of them inside links, the same for its two
neighbours, and whether the page itself marks its surroundings as article or as
furniture.  A decision tree trained on a small labelled table says which blocks
are main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.warc import read_pages

#: Blocks labelled by hand: words, link share, words and link share of the block before and
#: of the one after, inside an article, marked as furniture (half: as a group of links); last, 1 for main text.
LABELLED = """
6 0 0 0 120 0 1 0 1
120 0 6 0 80 .02 1 0 1
80 .02 120 0 3 0 1 0 1
3 0 80 0 45 0 1 0 1
1 0 30 0 60 0 1 0 1
25 .3 60 0 60 0 1 0 1
4 1 60 0 90 0 1 0 1
2 0 2 0 2 0 1 0 1
9 0 0 0 0 0 1 0 1
300 0 5 0 12 0 1 0 1
14 0 90 0 0 0 1 0 1
12 .5 40 0 6 1 1 0 1
3 0 1 1 40 0 1 0 1
6 0 2 1 120 0 1 0 1
10 0 3 1 5 0 1 0 1
2 1 1 1 30 0 1 0 1
50 .8 2 1 2 1 1 0 1
4 0 5 1 2 1 1 0 1
1 1 0 0 1 1 0 1 0
1 1 1 1 1 1 0 1 0
2 1 1 1 8 0 0 1 0
8 0 1 1 10 0 0 1 0
25 0 1 1 10 0 0 1 0
60 0 5 .5 40 0 0 1 0
140 0 60 0 90 0 0 1 0
12 0 60 0 0 0 0 1 0
30 .1 80 0 0 0 0 1 0
5 0 100 0 50 0 1 1 0
70 0 100 0 50 0 1 1 0
35 0 70 0 45 0 1 1 0
3 1 50 0 60 0 1 1 0
1 0 90 0 3 1 1 1 0
7 0 3 1 90 0 0 0 1
90 0 7 0 110 .05 0 0 1
110 .05 90 0 60 0 0 0 1
60 0 110 0 4 1 0 0 1
40 .1 90 0 70 0 0 0 1
18 0 90 0 75 0 0 0 1
9 0 90 0 75 0 0 0 1
4 0 110 0 95 0 0 0 1
22 .1 35 0 40 0 0 0 1
35 0 0 0 50 0 0 0 1
150 .02 2 1 3 1 0 0 1
1 1 0 0 1 1 0 0 0
1 1 1 1 1 1 0 0 0
2 1 1 1 3 1 0 0 0
3 1 2 1 40 0 0 0 0
5 1 60 0 4 1 0 0 0
8 .9 5 1 9 1 0 0 0
15 .8 8 .9 12 1 0 0 0
30 .7 15 .8 5 1 0 0 0
4 0 2 1 3 1 0 0 0
3 0 1 1 2 1 0 0 0
6 .2 4 1 0 0 0 0 0
8 0 5 1 0 0 0 0 0
9 .3 3 1 4 .5 0 0 0
61 0 80 0 1 1 0 0 1
60 0 60 0 1 1 0 0 1
45 0 70 0 2 1 0 0 1
35 0 50 0 1 1 0 0 1
1 1 5 0 2 1 1 0 0
3 1 60 0 2 1 1 0 0
2 1 1 1 1 1 1 0 0
2 1 3 1 2 1 1 0 0
1 1 2 1 60 0 1 0 0
4 1 2 1 90 0 1 0 0
1 0 60 0 3 0 1 0 1
1 0 40 0 0 0 1 0 1
1 0 1 0 50 0 1 0 1
1 0 80 0 1 0 1 0 1
2 0 50 0 0 0 1 0 1
1 0 0 0 70 0 1 0 1
1 0 3 0 2 0 1 0 1
1 0 15 0 12 0 1 0 1
3 0 12 0 8 0 1 0 1
30 0 60 0 60 0 1 .5 1
55 .1 60 0 3 1 1 .5 1
25 0 90 0 40 0 0 .5 1
70 0 5 0 60 0 0 .5 1
2 1 60 0 2 1 1 .5 0
1 0 60 0 1 1 1 .5 0
4 0 90 0 1 1 0 .5 0
3 .5 2 1 50 0 0 .5 0
8 0 50 0 1 0 0 .5 0
"""

#: Elements that end the text block before them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that mark furniture.
FURNITURE = frozenset("aside button dialog fieldset footer form header menu nav".split())
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|header|menu|modal|nav\w*|newsletter|"
    r"notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
#: Those that mark text by others or from other pages, however much it is, and those that also name the
#: layout of a wrapper around the whole page, as in "has-sidebar".
OTHERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies|respond)(?=$|[\s_-])", re.I)
LAYOUT = re.compile(r"(?:^|[\s_-])(?:ads?|banner|footer|form|header|menu|nav\w*|sidebar|toolbar|widget)(?=$|[\s_-])", re.I)
#: Those that name a group of links or buttons; the same words also occur in names of text, as in "share-price".
LINKS = re.compile(r"(?:^|[\s_-])(?:breadcrumbs?|pagination|share|sharing|social)(?=$|[\s_-])", re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # elements whose content is not read; a self-closed svg has none
    r"|<(script|style|noscript|template|iframe|object|svg(?![^>]*/>)|select|textarea|title|canvas|audio|video)(?=[\s/>])[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?/][^>]*>", re.I | re.S)


def _furniture(marks: list[tuple[int, str]], blocks: list[tuple[int, float, bool, int]]) -> list[float]:
    """How far each mark, ``(surrounding mark, kind)``, makes its text furniture: 0, 1, or half for ``links``.

    A ``main`` element is never furniture.  An ``article`` is only inside ``fixed`` marks, or marks
    that hold a small part of the page's text, as a sidebar with teasers does.  A ``layout`` mark
    counts for nothing if it holds most of the text and no article stands outside all marks.
    """
    words, told = [0.0] * len(marks), [0.0] * len(marks)  # outside links; of these, in articles
    for n, links, article, mark in blocks:
        words[mark] += n * (1 - links)
        told[mark] += n * (1 - links) * article
    bare = [True]
    for around, kind in marks[1:]:
        bare.append(bare[around] and kind in ("main", "article"))
    apart = any(t for t, b in zip(told, bare) if b)
    for i in range(len(marks) - 1, 0, -1):
        around, kind = marks[i]
        if kind != "fixed":
            words[around] += words[i]
            told[around] += told[i]
    furniture, closed = [0.0], [False]  # closed: to articles inside as well
    for i, (around, kind) in enumerate(marks[1:], 1):
        if kind in ("main", "article"):
            closed.append(kind == "article" and closed[around])
            furniture.append(float(closed[i]))
        else:
            wraps = kind == "layout" and not apart and 2 * words[i] > words[0]
            small = 4 * words[i] < words[0] or 4 * told[i] < told[0]
            furniture.append(max(furniture[around], 0.5 if kind == "links" else float(not wraps)))
            closed.append(closed[around] or kind == "fixed" or small and not wraps)
    return furniture


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """Blocks of text in page order, and the features of each as in the labelled table."""
    texts: list[str] = []
    rows: list[tuple[int, float, bool, int]] = []
    open_: list[tuple[str, bool, bool, int]] = []  # element, inside link, article, number of the innermost mark
    marks = [(0, "page")]
    parts: list[str] = []
    linked = 0
    where = (False, False, 0)

    def end_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            texts.append(" ".join(words))
            rows.append((len(words), min(1.0, linked / len(words)), where[1], where[2]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if where[0]:
                linked += len(text.split())

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        closing, name, attributes = found[2], (found[3] or "").lower(), found[4]
        if not name:
            continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            if any(e[0] == name for e in open_):
                while open_.pop()[0] != name:
                    pass
        elif name not in VOID and not attributes.endswith("/"):
            if name in BLOCKS or name == "a":  # what may not contain itself ends where the next one starts
                same = ("p",) if name not in ("a", "li") else (name, "p")
                if open_ and any(e[0] in same for e in open_[-4:]):
                    last = max(i for i, e in enumerate(open_) if e[0] in same)
                    if not any(e[0] in ("ul", "ol", "table", "div") for e in open_[last:]):
                        del open_[last:]
            link, article, mark = open_[-1][1:] if open_ else (False, False, 0)
            named = " ".join(v.strip("\"'") for v in _ATTRIBUTE.findall(attributes)) if attributes else ""
            article = article or name in ("article", "main")
            kind = ""
            if name in ("article", "main"):
                kind = name
            elif name in FURNITURE and name != "form" and not (article and name == "header"):  # an article's own header holds its title
                kind = "fixed"
            elif name not in ("html", "body") and (name == "form" or named and MARKS.search(named)):
                kind = "fixed" if OTHERS.search(named) else "layout" if name == "form" or LAYOUT.search(named) else (
                    "links" if LINKS.search(named) else "part")
            if kind:
                marks.append((mark, kind))
                mark = len(marks) - 1
            open_.append((name, link or name == "a", article, mark))
        where = open_[-1][1:] if open_ else (False, False, 0)
    add(page[at:])
    end_block()
    own = np.array([r[:2] for r in rows], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    furniture = _furniture(marks, rows)
    around = np.array([(r[2], furniture[r[3]]) for r in rows], float).reshape(-1, 2)
    return texts, np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], around]) if rows else np.zeros((0, 8))


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a leaf is 0 or 1, a branch is
    ``(feature, threshold, tree up to it, tree above it)``."""
    if depth == 0 or len(set(labels)) < 2:
        return int(2 * labels.sum() >= len(labels))
    best = None
    for f in range(features.shape[1]):
        values = np.unique(features[:, f])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, f] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, float(threshold), low)
    if best is None:
        return int(2 * labels.sum() >= len(labels))
    _, f, threshold, low = best
    return f, threshold, train_tree(features[low], labels[low], depth - 1), train_tree(features[~low], labels[~low], depth - 1)


def classify(tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, int):
        return np.full(len(features), tree == 1)
    f, threshold, low, high = tree
    return np.where(features[:, f] <= threshold, classify(low, features), classify(high, features))


def main_text(page: str | None, tree) -> str:
    """The main text: its blocks in page order, an empty line between two; empty if there is none."""
    texts, features = text_blocks(page or "")
    return "\n\n".join(t for t, main in zip(texts, classify(tree, features)) if main)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its characters) of every page.

    A null or empty ``html`` gives an empty text; rows are independent, so repeated
    or null ids and other columns make no difference.
    """
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    tree = train_tree(table[:, :-1], table[:, -1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract(read_pages(spark, folder))
