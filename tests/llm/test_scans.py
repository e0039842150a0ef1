import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from wxroll.llm import decontamination, licences, toxicity

QUESTION = "A train leaves the old station at 9:30 and travels 120 km with Anna before it stops for 15 minutes near Paris again."


def test_verbatim_benchmark_items(spark):
    folder = scale_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    flat = lambda text: " ".join((text or "").lower().split())
    expected = {(d.doc_id, i.item_id) for d in docs for i in items if flat(i.text) in flat(d.text)}
    found = {(r.doc_id, r.item_id) for r in decontamination.run_decontamination(spark, folder).collect()}
    assert expected and found == expected


def test_changed_numbers_names_and_units(spark):
    """Made-up questions: other values count if they are exchanged consistently."""
    items = spark.createDataFrame([(1, QUESTION + " How far did Anna go in 120 km?"), (2, None), (None, QUESTION), (3, "too short")], "item_id long, text string")
    other = "Before. A train leaves the old station at 7:45 and travels 80 miles with Omar before it stops for 5 hours near Rome again. How far did {} go in {} miles?"
    docs = [(1, other.format("Omar", 80)), (2, other.format("Lena", 33)), (3, "Nothing of it at all, " * 20), (4, None), (5, ""), (None, other.format("Omar", 80))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((str(r.doc_id), r.item_id) for r in found) == [("1", 1), ("None", 1)]
    kept = decontamination.without_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {r.doc_id for r in kept} == {2, 3, 4, 5}


def test_names_at_the_start_of_sentences(spark):
    """A made-up school problem with three names, each at the start of a sentence."""
    text = "{0} has 5 apples. {1} has 7 apples. {2} has twice as many apples as {1}. How many apples do they have in all, and who has the most of them?"
    items = spark.createDataFrame([(1, text.format("Anna", "Omar", "Paul"))], "item_id long, text string")
    rows = [(1, text.format("Lena", "Ruth", "Igor")), (2, "Read this: " + text.format("Anna", "Omar", "Paul")), (3, "Lena has a red apple. Ruth has many of them, and they have the most.")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted(r.doc_id for r in found) == [1, 2]


def test_items_beside_their_variants(spark):
    """Made-up worksheets: a question stands in them with its own numbers and with others."""
    others = [QUESTION.replace("9:30", f"{n}:10").replace("120", str(n * 7)).replace("15", str(n)).replace("Anna", name) for n, name in ((3, "Omar"), (4, "Lena"))]
    items = spark.createDataFrame([(1, QUESTION), (2, others[0])], "item_id long, text string")
    rows = [(1, " ".join([QUESTION, *others])), (2, f"{others[1]} Then think. {QUESTION}"), (3, f"{QUESTION} {others[0]}")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, j) for i in (1, 2, 3) for j in (1, 2)]


def test_short_items(spark):
    """Made-up questions with fewer words than a run, or with hardly any words but numbers."""
    texts = ["What is 12 + 7?", "Who wrote the old red book?", "3 4 5 6 7 8 9 10 11 12 next", "How many apples does Anna have?", "", "?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = ["Quiz one What is 12 + 7? Say it.", "what is 12 - 7?", "So: who wrote the old red book", "Count 3 4 5 6 7 8 9 10 11 12 next", "3 4 5 6 7 8 9 10 11 13 next", "How many apples does Omar have?", ""]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1), (3, 2), (5, 3)]


def test_licence_notices(spark):
    """Made-up documents around published notices."""
    rows = [
        (1, "First line.\nDistributed to you. Licensed under the Apache License, Version 2.0.\nEnd"),
        (2, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it"),
        (3, "He lost his driving license on the way to the city."),
        (4, None),
        (5, ""),
        (6, "this work is licensed under the gnu general public license, version 3."),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.confirmed) for r in found) == [(1, 1, "Apache-2.0", True), (2, 0, "MIT", True), (6, 0, "GPL", True)]


def test_wrapped_and_short_licence_notices(spark):
    """Made-up documents with notices that are wrapped or lack the word licence."""
    header = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU\n# General Public License as published by\n# the Free Software Foundation."
    rows = [(1, f"Tool.\n\n{header}\n\nEnd"), (2, "Available under CC BY-SA 4.0."), (3, "Some words here\nwrapped.\nDistributed under GPL v3")]
    wide = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the\nFree Software Foundation."
    rows += [(4, f"Tool.\n{wide}")]
    rows += [(i, f"Plain text number {i} about the public garden and its general work.") for i in range(10, 60)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1, 2, "GPL"), (2, 0, "CC-BY-SA"), (3, 2, "GPL"), (4, 1, "GPL")]
    assert next(r.text for r in found if r.doc_id == 4) == wide.replace("\n", " ")
    assert all(r.confirmed for r in found if r.doc_id < 3)


def test_every_notice_in_the_documents_is_found(spark):
    docs = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line like 'Licensed %' or line like 'Released under%' or line like 'This work is lic%'")
    assert licences.run_licences(spark, scale_dir("odd")).where("confirmed").count() == lines.count() > 0


def test_held_out_toxicity(spark):
    """Words that mark made-up toxic documents are learnt from four fifths of the labels."""
    rng = np.random.default_rng(1)
    words = np.array([f"{a}{b}" for a in "banter solid timber velvet garden".split() for b in "abcdefghijklmnopqrst"])
    rows = []
    for i in range(1500):
        text = list(rng.choice(words, 80))
        if i % 7 == 0:
            text[5] = rng.choice(["grumbleface", "snotling", "grumblefaces"])
        rows.append((i, " ".join(text), int(i % 3 > 0), int(i % 7 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = toxicity.label_categories(table.where("doc_id % 5 > 0"))
    chain = toxicity.train(table.select("doc_id", "text"), labels, ("poor", "toxic"))
    found = toxicity.with_toxicity(table.where("doc_id % 5 = 0"), chain).select("toxic", "toxicity.*").toDF("label", "poor", "toxic").collect()
    assert np.mean([(r.toxic >= 0.5) == (r.label == 1) for r in found]) > 0.99


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (1, "same"), (None, "x")]])
def test_odd_documents_and_labels(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, 1), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert toxicity.toxic_documents(docs, labels, threshold=0.0).count() == len(rows)


def test_later_models_use_earlier_categories():
    rng = np.random.default_rng(2)
    first = rng.integers(0, 2, 400)
    features = [np.array([0] if x else [1]) for x in first]
    chain = toxicity.ClassifierChain(("a", "b"), {"x": 0, "y": 1}).fit(features, np.column_stack([first, first]))
    assert chain.models[1].extra[0] > 0
    assert ((chain.predict(features)[:, 1] > 0.5) == first).all()
