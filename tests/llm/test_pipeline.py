"""The whole corpus pipeline on small made-up tables, with columns named like those that stages add."""

import pytest

import corpus_pipeline

CLASHING = ("target", "place", "turn", "size", "taken", "position", "schedule", "node", "key", "hash", "words")


@pytest.mark.parametrize("count", [0, 120])
def test_all_stages(spark, tmp_path, count):
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda i: letters[i % 26] + letters[i // 26 % 26] + letters[i // 676 % 26]
    texts = [" ".join(word(i * 37 + j * j) for j in range(60)) for i in range(count)]
    texts = [f"{x} grumbleface" if i % 8 == 0 else x for i, x in enumerate(texts)]
    item = "the question that nobody in the old town could answer was how many bells ring at noon"
    texts[1:4] = [f"{texts[1]} {item}", texts[2], texts[2] + " end"] if count else []
    rows = [(i, x, "en", "web" if i % 3 else None, len(x), *[i] * len(CLASHING)) for i, x in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)
    tables = {
        "documents": spark.createDataFrame(rows, schema),
        "labels": spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(count)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)] if count else [], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    docs, kept = tables["documents"], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == tables["documents"].columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.collect()})
        assert all(r.n_chars == len(r.text) and r.target == r.doc_id for r in docs.collect())
    if not count:
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    else:
        assert not {i for i in range(count) if i % 8 == 0} & kept[0] and len(kept[0]) == 105
        assert len(kept[0] - kept[1]) == 1 and {2, 3} & kept[1]
        assert kept[1] - kept[2] == {1}
