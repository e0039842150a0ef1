import math

import numpy as np
import pytest

from tests.conftest import scale_dir
from wxroll.llm import vector_search


def brute_force(rows, neighbours=10):
    clean = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids, points = np.array([i for i, _ in clean]), np.array([v for _, v in clean])
    for i, v in clean:
        if i % 100 == 0:
            score = np.sqrt(((points - np.array(v)) ** 2).sum(1))
            others = sorted((s, int(j)) for s, j in zip(score, ids) if j != i)[:neighbours]
            yield i, [(j, float(s)) for s, j in others]


def compare(found, expected):
    """The share of true neighbours found; scores and order are checked for those found."""
    got, hits, total = {}, 0, 0
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, others in expected:
        mine = got.get(query, [])
        assert mine == sorted(mine, key=lambda x: (x[1], x[0])) and len(mine) == len(others)
        known = dict(others)
        assert all(abs(known[j] - s) < 1e-12 for j, s in mine if j in known)
        hits += len(known.keys() & dict(mine).keys())
        total += len(others)
    return hits / max(total, 1)


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_recall(spark, sf):
    rows = [tuple(r) for r in spark.read.parquet(f"{scale_dir(sf)}/embeddings.parquet").select("vec_id", "embedding").collect()]
    vectors = {}
    for i, v in rows:
        vectors.setdefault(i, set()).add(tuple(v or ()))
    repeated = {i for i, found in vectors.items() if len(found) > 1}
    found = vector_search.run_vector_search(spark, scale_dir(sf)).collect()
    assert compare([r for r in found if r.query_id not in repeated], [(i, x) for i, x in brute_force(rows) if i not in repeated]) >= 0.95


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(0, 500)] + [(i, [float(i % 7), 1.0]) for i in range(500, 900)]
    rows += [(1000, None), (1100, [0.0, 0.0]), (1200, [None, 1.0]), (1300, [float("nan"), 1.0]), (1400, [1.0]), (0, [1.0, 2.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    assert compare(found, brute_force([r for r in rows if r[0] != 1400])) == 1
    assert {r.query_id for r in found} == set(range(0, 900, 100))


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [(r.vec_id, r["rank"]) for r in vector_search.nearest_neighbours(table, table.limit(1)).collect()] == [(1, 1), (2, 2)]
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0
