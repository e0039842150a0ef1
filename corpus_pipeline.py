"""Prepares a text corpus for training: cleans, deduplicates, mixes and encodes it.

Each stage takes what the one before it kept. All but the last return documents
with their columns; the last one writes token id files and describes what they hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from wxroll.llm.storage import read_table, written_order
from wxroll.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a classifier chain, trained on the labels, finds toxic."""
    chain = toxicity.train(docs, toxicity.label_categories(read_table(spark, sf_dir, "labels")), ("poor", "toxic"))
    return toxicity.with_toxicity(docs, chain, "_toxicity").where("_toxicity.toxic < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that contain benchmark items."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes the sources by their weights, in training order; documents may repeat or be cut."""
    own = ("doc_id", "source", "text")
    # Other columns travel packed, so that they may have any name.
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in own]).alias("_others")
    planned = mixing.plan_mix(mixing.with_word_count(docs.select(*own, others)), mixing.alternating_schedules(docs))
    length = {"n_chars": F.char_length("text").cast("long")}
    return mixing.mixed_documents(planned).select([F.col(c) if c in own else length.get(c, F.col("_others").getField(c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token ids of the corpus, in the order in which ``docs`` was written, and returns each document's place in the files."""
    files, tokenizer = new_work_dir(spark, "corpus-tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs.withColumn("_written", written_order()), files, tokenizer, end_id=2, order="_written", max_words=120_000)
    return token_files.describe_token_files(spark, files)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents of ``sf_dir``; each stage's result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
