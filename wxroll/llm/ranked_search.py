"""Ranked lexical search: the documents that answer each query best, by the weights of the words they share.

Documents are searched in blocks of bounded size. Within a block, every query word has a list of documents sorted
by impact, the greatest first. A query reads its lists in turn and keeps, for every document, the score read so far
and the most it could still reach. It stops once no other document can join or tie with the best ones and their
scores are complete. The best scores of earlier blocks let later ones stop sooner.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, ship_package
from wxroll.session import new_work_dir

# Letters A to Z become small; every other sign of ASCII that is no letter or digit parts words.
LOWER = bytes(x + 32 if 65 <= x <= 90 else x if x > 127 or chr(x).isalnum() else 32 for x in range(256))
QUERIES = 5_000  # queries answered in one pass over the documents
POSTINGS = 500_000  # entries of word lists that a task holds at a time
FIRST_READ = 256


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8."""
    return (text or "").encode().translate(LOWER).split(b" ")


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of words (``n``), and which words of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, numbers, times = [], [0], [], []
            for text in batch.column(1):
                found = Counter(words(text.as_py()))
                lengths.append(found.total() - found.pop(b"", 0))
                known = found.keys() & vocabulary.keys()
                numbers += [vocabulary[x] for x in known]
                times += [found[x] for x in known]
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (numbers, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "words", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, words array<int>, times array<int>")


@dataclass
class Query:
    """A query's distinct words by number, and their weights times their repeats."""

    words: np.ndarray
    weights: np.ndarray


def best_of_block(query: Query, begins: np.ndarray, docs: np.ndarray, impacts: np.ndarray, ids: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
    """The (score, document) pairs of a block that can be among the ``k`` best, from lists read only as far as needed.

    List ``w`` lies in ``begins[w]:begins[w + 1]``, its greatest impact first. Documents below ``floor`` are left out.
    """
    at, ends = begins[query.words].copy(), begins[query.words + 1]
    low, seen, step = np.zeros(len(ids), np.int64), np.zeros((len(at), len(ids)), bool), FIRST_READ
    while True:
        for i in np.flatnonzero(at < ends):
            part = slice(at[i], min(at[i] + step, ends[i]))
            low[docs[part]] += query.weights[i] * impacts[part]
            seen[i, docs[part]] = True
            at[i] = part.stop
        step *= 2
        unread = np.zeros(len(at), np.int64)
        unread[at < ends] = query.weights[at < ends] * impacts[at[at < ends]]
        bound = max(floor, np.partition(low, -k)[-k] if len(low) > k else 0, 1)
        if unread.sum() >= bound:
            continue  # a document not met yet could still be among the best
        near = np.flatnonzero(low + unread.sum() >= bound)
        missing = unread @ ~seen[:, near]
        near = near[(low[near] + missing >= bound)]
        if not (unread @ ~seen[:, near]).any():
            return [(int(low[x]), int(ids[x])) for x in near]


def search_blocks(counted: DataFrame, queries: list[Query], n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task's share for every query: ``query``, ``doc_id``, ``score``."""
    size = 1 + max((int(x.words.max()) for x in queries if len(x.words)), default=0)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, postings = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                held.append(part)
                postings += len(part.column(2).flatten())
                if postings >= POSTINGS:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, postings = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for block in blocks(batches):
            ids, lengths = (block.column(i).to_numpy() for i in (0, 1))
            lists, times = (block.column(i).combine_chunks() for i in (2, 3))
            docs = np.repeat(np.arange(len(ids), dtype=np.int32), lists.value_lengths().to_numpy())
            numbers, times = lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * lengths * n_docs // max(n_words, 1)
            impacts = 1_000_000_000 * times // (1000 * times + 8 * length[docs])
            order = np.lexsort((-impacts, numbers))
            begins = np.searchsorted(numbers[order], np.arange(size + 1))
            docs, impacts = docs[order], impacts[order]
            for i, query in enumerate(queries):
                floor = best[i][-1][0] if len(best[i]) == k else 1
                found = best_of_block(query, begins, docs, impacts, ids, k, floor)
                best[i] = sorted(best[i] + found, key=lambda x: (-x[0], x[1]))[:k]
        rows = [(i, doc, score) for i, found in enumerate(best) for score, doc in found]
        columns = [pa.array([x[c] for x in rows], kind) for c, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go by smaller ``doc_id``. A word
    weighs more the fewer documents hold it, and counts less in longer documents. Repeated items are answered once,
    items and documents without words not at all. Documents without an id count in the statistics only. Items are
    taken in groups of ``QUERIES``, each with one pass over the texts, so tasks hold a bounded number of queries.
    """
    ship_package(docs.sparkSession)
    items = items.select("item_id", "text").distinct()
    groups = max(1, math.ceil(items.count() / QUERIES))
    results = [_rank(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == i), k) for i in range(groups)]
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.unionAll(more)
    return ranked


def _rank(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [(r.item_id, Counter(x for x in words(r.text) if x)) for r in items.orderBy("item_id", "text").collect()]
    vocabulary = {x: i for i, x in enumerate(sorted(set().union(*[x for _, x in asked])))}
    folder = new_work_dir(spark, "word-counts")
    count_words(docs, vocabulary).write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weigh = lambda x: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(x, 0) + 1)))
    queries = []
    for _, found in asked:
        numbers = np.array([vocabulary[x] for x in found], np.int64)
        queries.append(Query(numbers, np.array([weigh(int(x)) for x in numbers], np.int64) * np.array(list(found.values()), np.int64)))
    best = search_blocks(counted.where("doc_id is not null"), queries, n_docs, n_words, k)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(asked)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of ``folder`` for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
