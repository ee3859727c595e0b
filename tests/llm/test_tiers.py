"""Packing into several context sizes: every token once, no padding, even steps."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import tiers
from marketlens.llm.tokens import TextEncoder, vocabulary

CONTEXTS = (4, 8, 16)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_every_token_once_and_all_but_the_last_sequence_full(sizes):
    sequences = tiers.fill_tiers(sizes, CONTEXTS)
    seen = sorted((item, at) for _, runs in sequences for item, start, n in runs for at in range(start, start + n))
    assert seen == [(i, at) for i, n in enumerate(sizes) for at in range(n)]
    lengths = [(context, sum(n for *_, n in runs)) for context, runs in sequences]
    assert all(c == n for c, n in lengths if c) and [n for c, n in lengths if not c] in ([], [sum(sizes) % 4])


def test_documents_stay_whole_where_shorter_ones_fill_the_gap():
    sequences = tiers.fill_tiers([12, 3, 1, 7, 1], CONTEXTS)
    assert sequences == [(16, [(0, 0, 12), (1, 0, 3), (4, 0, 1)]), (8, [(3, 0, 7), (2, 0, 1)])]
    assert tiers.fill_tiers([3, 2, 2], CONTEXTS, (1, 2)) == [(4, [(0, 0, 3), (2, 0, 1)]), (2, [(1, 0, 2)]), (1, [(2, 1, 1)])]


def test_steps_are_even():
    random = np.random.default_rng(3)
    contexts, work = random.choice([4, 8], 500), random.integers(1, 100, 500)
    steps = tiers.deal_steps(contexts, work, 64)
    for step in np.unique(steps):
        assert len(set(contexts[steps == step])) == 1
    for context in (4, 8):
        of = steps[contexts == context]
        counts, loads = np.unique(of, return_counts=True)[1], [work[steps == s].sum() for s in np.unique(of)]
        assert max(counts) - min(counts) <= 1 and max(counts) * context <= 64 and max(loads) - min(loads) <= 100


@pytest.mark.parametrize("window", [50, 8_000_000])
def test_documents_are_packed_whole(spark, window):
    path = vocabulary("word_bpe_49k.json")
    texts = ["", None, "one", "The cat sat on the mat.", "x " * 500, " some more\n\nwords ", "The cat sat on the mat."] * 9
    docs = spark.createDataFrame([(i if i != 3 else None, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, context string")
    rows = tiers.pack_tiers(docs.repartition(3), path, contexts=(8, 16, 32), window=window).collect()
    encode, pieces, places = TextEncoder(path), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
        places.setdefault((r.sequence_id, r.context), []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        found = sorted(pieces[i if i != 3 else None])
        ids = b"".join(p[1] for p in found)
        assert ids == encode.encode(text) + b"\2\0\0\0" and {p[2] for p in found} == {len(ids) // 4}
        assert [4 * p[0] for p in found] == np.cumsum([0] + [len(p[1]) for p in found])[:-1].tolist()
    for (_, context), spans in places.items():
        spans.sort()
        assert [a for a, _ in spans] == np.cumsum([0] + [n for _, n in spans])[:-1].tolist() and sum(n for _, n in spans) == context
    assert len({s for s, _ in places}) == len(places) and sum(c < 8 for _, c in places) <= 3
    assert tiers.pack_tiers(docs.limit(0), path).count() == 0
