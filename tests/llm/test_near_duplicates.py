import random

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.conftest import scale_dir
from wxroll.llm import near_duplicates
from wxroll.llm.components import connected_components


def brute_force(docs):
    """Shingle counts and components from all pairs that share a shingle."""
    sets, at = [], {}
    for _, text in docs:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, found in enumerate(sets):
        near = {j for s in found for j in at.get(s, ())}
        for j in near:
            common = len(found & sets[j])
            if 100 * common >= 75 * (len(found) + len(sets[j]) - common):
                parent[root(i)] = root(j)
        for s in found:
            at.setdefault(s, []).append(i)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted(str((d, len(sets[i]), least.get(root(i)))) for i, (d, _) in enumerate(docs))


def check(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(str(tuple(r)) for r in found) == brute_force(docs)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, sf):
    rows = spark.read.parquet(f"{scale_dir(sf)}/documents.parquet").select("doc_id", "text").collect()
    check(spark, [tuple(r) for r in rows])


def test_copies_near_the_threshold(spark):
    """Copies with more and more changed words, short texts, and a passage that unrelated texts share."""
    rnd = random.Random(5)
    words = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    docs, passage = [], words(60)
    for size in (3, 5, 8, 12, 30, 60, 90, 150, 400, 1500):
        base = words(size)
        for changes in range(12):
            copy = list(base)
            for _ in range(changes * size // 300 if size > 100 else changes // 2):
                copy[rnd.randrange(size)] = words(1)[0]
            docs.append(" ".join(copy))
    docs += [" ".join(words(50) + passage + words(rnd.randrange(60))) for _ in range(150)]
    docs += [None, "", " \n", "Same  Words", "same words", "other words"]
    rows = list(enumerate(docs, 10)) + [(10, docs[0]), (None, docs[3]), (None, "only without an id")]
    rnd.shuffle(rows)
    check(spark, rows)


def test_few_unlinked_texts_are_compared_whole(spark, monkeypatch):
    """Made-up words: texts of one origin share signatures, but any two have only some 63 % of their shingles in common."""
    rnd = random.Random(11)
    origin, docs = [f"w{i}" for i in range(400)], []
    for doc in range(60):
        text = list(origin)
        for place in rnd.sample(range(400), 10):
            text[place] = f"d{doc}x{place}"
        docs.append((doc, " ".join(text)))
    compared, linked = [], near_duplicates.linked

    def counted(pairs, sets):
        compared.append(pairs.count())
        return linked(pairs, sets)

    monkeypatch.setattr(near_duplicates, "linked", counted)
    check(spark, docs)
    assert sum(compared) < len(docs)


def test_no_documents(spark):
    check(spark, [])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 99)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 99: 99, 100: 99}


def test_short_texts_whose_shingles_collide(spark):
    """Made-up words: two shingles of a pair share a bit of the map, and another text has the pair's signature and the smallest node."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    node = lambda text: near_duplicates.signed(np.array([xxh3_64_intdigest(near_duplicates.shingles(text).tobytes())], np.uint64))[0]
    bits = lambda text: {int(x >> np.uint64(32)) % (near_duplicates.MAP_WORDS * 64) for x in near_duplicates.shingles(text)}
    while True:
        text = words(8)
        least = near_duplicates.signatures(near_duplicates.shingles(" ".join(text)))
        shorter = near_duplicates.signatures(near_duplicates.shingles(" ".join(text[:7])))
        looked_up = [{(band, x) for band, n, found in side for x in found[:n].tolist()} for side in (least, shorter)]
        if len(bits(" ".join(text[:7]))) == 2 and looked_up[0] & looked_up[1]:
            break
    pair = [" ".join(text), " ".join(text[:7])]
    first = near_duplicates.shingles(pair[1])[0]
    phrase = next(text[i : i + 5] for i in range(3) if near_duplicates.shingles(" ".join(text[i : i + 5]))[0] == first)
    while True:
        other = " ".join(phrase + words(2))
        if near_duplicates.shingles(other)[0] == first and node(other) < min(map(node, pair)):
            break
    docs = spark.createDataFrame([(1, pair[0]), (2, pair[1]), (3, other)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}
