"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over words and word pairs names the licence family of
a paragraph or says that it has none. The probability that a family needs is set on
paragraphs held out from training. A comparison with the family's known notices
confirms each finding. Everything runs in DataFrame and MLlib operations.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import hash_sample, read_table
from wxroll.session import materialize

UNKNOWN = "unknown"
#: Stands between the lines of a wrapped paragraph.
JOINT = "\x1e"
#: Usual notices of licence families, as published with the licences.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Distributed under GPL v3.",
        "Licensed under the GPLv3.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "Distributed under LGPL v3.",
        "Licensed under the LGPLv3.",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}
#: Sentences about rights that name no family.
OTHER_NOTICES = (
    "All rights reserved.",
    "Licensed under the terms of the agreement between the parties.",
    "A driving license is needed to rent a car.",
    "This product is licensed, not sold.",
    "The license of the restaurant was renewed by the city.",
    "No permission is granted to copy this text.",
    "Released under the old name of the band.",
    "The software is subject to the terms of a separate license.",
)
#: Names and phrases of licences; paragraphs with one of them are no examples of ordinary text.
NAMED = r"(?i)licen[cs]e|permission is|redistribution|creative commons|\b(?:spdx|gnu|[al]?gpl(?:v?[0-9])?|mpl|bsd|mit|apache|cc[ -]by)\b"
#: Words of the notices that say nothing about licences by themselves.
ORDINARY = frozenset(
    "a an and any are by can charge copy except file following following. for form free general hereby in is it may met not obtaining of or person "
    "program provided public source subject that the this to under use version with without work you".split()
)
#: A paragraph without any other word of the notices has nothing that the classifier could know a licence by.
CUES = r"(?i)licen[cs]e|(?<![\p{L}\p{N}])(?:[al]?gpl|" + "|".join(
    sorted({word for texts in NOTICES.values() for text in texts for word in re.findall(r"[a-z]{2,}", text.lower())} - ORDINARY)
) + r")(?!\p{L}{2})"
#: The end of a line that goes on in the next one: that begins in lower case or with a number, or the
#: line is long and ends within a sentence. Marks of comments may stand before the text. The pattern begins
#: with the line feed, so that other places are passed over at once; lines of over 200 characters are
#: paragraphs by themselves.
WRAPPED = (
    r"[ \t\r]*+\n(?<!(?:\n|^)[ \t\r]{0,9}\n)(?<![^\n]{201}\n)[ \t]*(?:[*#/;%]+[ \t]*)?(?:(?=[\p{Ll}\p{Nd}(])"
    r"|(?<=[^\n.!?:;]\n[ \t*#/;%]{0,9})(?<=[^\n]{40}\n[ \t*#/;%]{0,9})(?=[\p{L}\"]))"
)


def terms(text: Column) -> Column:
    """The words of a paragraph and its pairs of neighbouring words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|\.(?!\p{N})"), "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda x: x.contains(" ")))


class LicenceClassifier:
    """A trained classifier: vocabulary, regression, families, and the probability that a family needs."""

    def __init__(self, vocabulary: CountVectorizerModel, model: LogisticRegressionModel, needed: float):
        self.vocabulary, self.model, self.needed = vocabulary, model, needed

    def predict(self, paragraphs: DataFrame) -> DataFrame:
        """Adds ``family`` and its ``probability`` to paragraphs with ``terms``."""
        found = self.model.transform(self.vocabulary.transform(paragraphs)).withColumn("_p", vector_to_array("probability"))
        best = F.array_max("_p")
        families = F.array(*map(F.lit, [UNKNOWN, *NOTICES]))
        named = F.when(best >= self.needed, F.element_at(families, F.array_position("_p", best).cast("int"))).otherwise(UNKNOWN)
        return found.drop("features", "rawPrediction", "prediction", "probability").withColumns({"family": named, "probability": best}).drop("_p")


def train(docs: DataFrame, sample_rows: int = 2000) -> LicenceClassifier:
    """Trains on the known notices, alone and within other text, and on paragraphs without licence words.

    The latter are the first paragraphs of up to ``sample_rows`` documents; every
    fourth, and every other notice that names no family, is held out to set the
    probability that a family needs.
    """
    spark = docs.sparkSession
    background = docs.select(F.substring(F.split_part("text", F.lit("\n"), F.lit(1)), 1, 400).alias("paragraph"))
    background = background.where("paragraph != ''").where(~F.col("paragraph").rlike(NAMED))
    background = [row.paragraph for row in hash_sample(background, "paragraph", sample_rows).distinct().orderBy("paragraph").collect()]
    rows = [(text, 0.0, i % 4 == 0) for i, text in enumerate(background)]
    for i, text in enumerate(OTHER_NOTICES):
        rows += [(text, 0.0, i % 2 == 0)] * 5
    around = ["", *(" ".join(text.split()[:6]) for text in background[:9])]
    for number, notices in enumerate(NOTICES.values(), 1):
        rows += [(f"{before} {text}".strip(), float(number), False) for text in notices for before in around]
        rows += [(f"{text} {after}".strip(), float(number), False) for text in notices for after in around]
    table = materialize(spark.createDataFrame(rows, "text string, label double, held_out boolean").coalesce(1).select(terms(F.col("text")).alias("terms"), "label", "held_out"))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=3.0, vocabSize=4000).fit(table.where("label > 0"))
    known = materialize(vocabulary.transform(table.where("not held_out")).select("features", "label"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(known)
    unseen = model.transform(vocabulary.transform(table.where("held_out"))).select(F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES))).alias("p"))
    highest = unseen.agg(F.max("p")).first()[0] or 0.0
    return LicenceClassifier(vocabulary, model, min(max(0.5, highest), 0.9))


def find_licences(docs: DataFrame, similarity: float = 0.6) -> DataFrame:
    """The paragraphs of documents that state a licence.

    A paragraph is a line, or several if the text is wrapped. A row holds
    ``doc_id``, ``paragraph`` (the number of its first line from 0), ``family``,
    ``probability``, ``similarity`` (the largest share of a known notice's words
    and word pairs that the paragraph has), ``confirmed`` (whether that reaches
    ``similarity``) and ``text``. Null and empty texts have no paragraphs.
    """
    classifier = train(docs)
    lines = docs.select("doc_id", "text").where(F.col("text").rlike(CUES))
    # Wrapped line ends become a mark, so that the lines before a paragraph can still be counted.
    joined = F.regexp_replace(F.translate("text", JOINT, " "), WRAPPED, JOINT)
    lines = lines.select("doc_id", F.split(joined, "\n").alias("all")).select("doc_id", "all", F.posexplode("all").alias("place", "text"))
    before = F.regexp_count(F.array_join(F.slice("all", F.lit(1), F.col("place")), ""), F.lit(JOINT))
    lines = lines.where(F.col("text").rlike(CUES)).select("doc_id", (F.col("place") + before).alias("paragraph"), F.translate("text", JOINT, " ").alias("text"))
    found = classifier.predict(lines.withColumn("terms", terms(F.col("text")))).where(F.col("family") != UNKNOWN)
    notices = docs.sparkSession.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts], "of string, notice string")
    notices = notices.select("of", F.array_distinct(terms(F.col("notice"))).alias("notice")).groupBy("of").agg(F.collect_list("notice").alias("notices"))
    share = F.array_max(F.transform("notices", lambda x: F.size(F.array_intersect(x, "terms")) / F.size(x)))
    compared = found.join(F.broadcast(notices), F.col("family") == F.col("of")).withColumn("similarity", share)
    return compared.select("doc_id", "paragraph", "family", "probability", "similarity", (F.col("similarity") >= similarity).alias("confirmed"), "text")


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents of ``folder``."""
    return find_licences(read_table(spark, folder, "documents"))
