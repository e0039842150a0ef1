import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from wxroll.llm import mixing


def expected_targets(sizes: dict) -> dict:
    """Weights 5, 2, 1 in turn share 150% of all words; capped at twice the size, excess reshared."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, full = 1.5 * sum(sizes.values()), set(sizes), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= {s: 2 * sizes[s] for s in over}
        free -= over
        left -= sum(2 * sizes[s] for s in over)
    return full


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_targets_and_taken_words(spark, sf):
    docs = spark.read.parquet(f"{scale_dir(sf)}/documents.parquet").select("doc_id", "source", "text").collect()
    found = mixing.run_mixing(spark, scale_dir(sf)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((r.doc_id is None, r.doc_id or 0) for r in docs)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted(r.size for r in found) == sorted(size(r.text) for r in docs)
    sizes = defaultdict(int)
    for r in docs:
        sizes[r.source] += size(r.text)
    targets = expected_targets(sizes)
    pairs = {(r.source_size, round(r.target, 3)) for r in found}
    assert pairs == {(sizes[s], round(targets[s], 3)) for s in sizes}
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[(r.source_size, r.target)] += r.taken
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.run_mixing(spark, scale_dir(sf)).collect()))


def test_sequence_follows_the_schedules(spark):
    rows = [(i, source, "one two  three four", i) for i, source in enumerate("a" * 300 + "b" * 300)]
    docs = mixing.with_word_count(spark.createDataFrame(rows, "doc_id long, source string, text string, position long").drop("position"))
    schedules = spark.createDataFrame([("a", [2.0, 0.0]), ("b", [0.0, 1.0, 2.0])], "source string, schedule array<double>")
    found = mixing.mixed_documents(mixing.plan_mix(docs, schedules)).collect()
    assert [r.position for r in found] == sorted(r.position for r in found)
    assert sum(len(r.text.split()) for r in found) == 1.5 * 600 * 4
    assert {r.text for r in found} >= {"one two  three four"}
    early = [r.source for r in found if r.position < 0.5]
    assert abs(early.count("a") / len(early) - 0.75) < 0.02


def test_empty_table_and_empty_sources(spark):
    schema = "doc_id long, source string, text string"
    empty = mixing.with_word_count(spark.createDataFrame([], schema))
    assert mixing.plan_mix(empty, mixing.alternating_schedules(empty)).count() == 0
    rows = [(1, None, None), (2, "x", " "), (2, "x", " "), (None, "y", "a b"), (3, "z", "a b c d")]
    docs = mixing.with_word_count(spark.createDataFrame(rows, schema))
    found = mixing.plan_mix(docs, mixing.alternating_schedules(docs)).agg(F.sum("taken").alias("n"), F.count("*").alias("rows")).first()
    assert (found.n, found.rows) == (9, 5)
