import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import scale_dir
from wxroll.llm import ranked_search


def terms(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranking(docs, items, k=10):
    """Scores every document for every item."""
    counts = [(i, Counter(terms(x))) for i, x in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held, found = Counter(x for _, c in counts for x in c), []
    for item, text in items:
        scores = []
        for doc, c in counts:
            length = 25 + 75 * c.total() * n_docs // max(n_words, 1)
            weight = lambda x: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[x] + 1)))
            score = sum(weight(x) * (10**9 * c[x] // (1000 * c[x] + 8 * length)) for x in terms(text) if c[x])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), min_size=12, max_size=12), min_size=1, max_size=6), st.integers(1, 4), st.integers(0, 30), st.data())
def test_lists_are_read_far_enough(impacts, k, floor, data):
    """``impacts`` holds one list of document impacts per word; 0 means that the document lacks the word."""
    weights = np.array(data.draw(st.lists(st.integers(0, 5), min_size=len(impacts), max_size=len(impacts))))
    entries = [sorted(((x, doc) for doc, x in enumerate(row) if x), reverse=True) for row in impacts]
    begins = np.cumsum([0, *map(len, entries)])
    flat = np.array([x for row in entries for x in row], np.int64).reshape(-1, 2)
    query = ranked_search.Query(np.arange(len(impacts)), weights)
    ranked_search.FIRST_READ, before = 1, ranked_search.FIRST_READ
    try:
        found = ranked_search.best_of_block(query, begins, flat[:, 1], flat[:, 0], np.arange(12), k, floor)
    finally:
        ranked_search.FIRST_READ = before
    scores = weights @ np.array(impacts)
    best = sorted(((int(x), doc) for doc, x in enumerate(scores) if x >= max(floor, 1)), key=lambda x: (-x[0], x[1]))[:k]
    assert sorted(found, key=lambda x: (-x[0], x[1]))[:k] == best


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_item(spark, sf):
    docs, items = (spark.read.parquet(f"{scale_dir(sf)}/{x}.parquet") for x in ("documents", "benchmark"))
    expected = ranking(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(map(tuple, ranked_search.run_ranked_search(spark, scale_dir(sf)).collect())) == sorted(expected)


def test_odd_rows(spark, monkeypatch):
    texts = [None, "", "...", "a b", "B a", "a " * 50_000, "É é K", "a b c"]
    rows = [(i if i != 7 else None, x, 0, "x") for i, x in enumerate(texts)] + [(9, "a b", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, words string")
    items = spark.createDataFrame([(1, "A a b"), (1, "A a b"), (2, None), (3, "é"), (None, "c b")], "item_id long, text string")
    expected = ranking([r[:2] for r in rows], [(1, "A a b"), (3, "é"), (None, "c b")], 2)
    found = ranked_search.rank_documents(docs, items, 2)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    monkeypatch.setattr(ranked_search, "QUERIES", 1)
    assert sorted(map(str, map(tuple, ranked_search.rank_documents(docs, items, 2).collect()))) == sorted(map(str, expected))
    assert ranked_search.rank_documents(docs.limit(0), items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0
