"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each model sees which telling
letter sequences a text has, and the probabilities of the categories before its
own. Those probabilities come, in training, from models that did not see the
document (out-of-fold), so later models learn how far to trust them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, ship_package
from wxroll.session import materialize

#: Lengths of the letter sequences, over words with a mark at either end.
LENGTHS = (4, 5)
FOLDS = 4


def sequences(word: str) -> tuple[str, ...]:
    word = f"<{word}>"
    return tuple({word[i : i + n] for n in LENGTHS for i in range(len(word) - n + 1)})


class WordFeatures(dict):
    """The features of words, looked up once per word; ``numbers`` restricts them to a vocabulary."""

    def __init__(self, numbers: dict[str, int] | None = None):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple:
        if len(self) > (20_000 if self.numbers is None else 300_000):
            self.clear()
        found = sequences(word)
        if self.numbers is not None:
            found = tuple(self.numbers[x] for x in found if x in self.numbers)
        self[word] = found
        return found

    def of(self, text: str | None) -> set:
        """The distinct features of a whole text."""
        return set().union(*map(self.__getitem__, set((text or "").lower().split())))


@dataclass
class Linear:
    """Logistic regression over sparse yes-or-no features and a few numbers."""

    weights: np.ndarray
    extra: np.ndarray
    base: float

    @classmethod
    def fit(cls, rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, wanted: np.ndarray, width: int, penalty: float = 0.3) -> Linear:
        """Fits by gradient steps with momentum; ``rows`` and ``columns`` list the features that are present.

        Without any example nothing is likely.
        """
        if not len(wanted):
            return cls(np.zeros(width), np.zeros(extra.shape[1]), -30.0)
        count, state = len(wanted), np.zeros(width + extra.shape[1] + 1)
        ahead, step = state.copy(), 4.0 / (count * (1 + np.bincount(rows, minlength=1).max(initial=0) + (extra**2).sum(1).max(initial=0)))
        for turn in range(600):
            model = cls(ahead[:width], ahead[width:-1], ahead[-1])
            wrong = model.probabilities(rows, columns, extra) - wanted
            slope = np.concatenate([np.bincount(columns, wrong[rows], width), extra.T @ wrong, [wrong.sum()]])
            slope[:-1] += penalty * ahead[:-1]
            new = ahead - step * slope
            ahead, state = new + turn / (turn + 3) * (new - state), new
        return cls(state[:width], state[width:-1], state[-1])

    def probabilities(self, rows: np.ndarray, columns: np.ndarray, extra: np.ndarray) -> np.ndarray:
        total = np.bincount(rows, self.weights[columns], len(extra)) + extra @ self.extra + self.base
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@dataclass
class ClassifierChain:
    """Linear models for categories in order; each also sees the probabilities of those before it."""

    categories: tuple[str, ...]
    numbers: dict[str, int]
    models: list[Linear] = field(default_factory=list)

    def fit(self, features: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> ClassifierChain:
        rows, columns = flat(features)
        fold = np.random.default_rng(seed).permutation(len(features)) % FOLDS
        extra = np.zeros((len(features), 0))
        for wanted in labels.T.astype(float):
            unseen = np.zeros(len(features))
            for k in range(FOLDS if len(self.models) + 1 < len(self.categories) else 0):
                known = fold[rows] != k
                part = Linear.fit(np.cumsum(fold != k)[rows[known]] - 1, columns[known], extra[fold != k], wanted[fold != k], len(self.numbers))
                unseen[fold == k] = part.probabilities(rows, columns, extra)[fold == k]
            self.models.append(Linear.fit(rows, columns, extra, wanted, len(self.numbers)))
            extra = np.column_stack([extra, unseen])
        return self

    def predict(self, features: list[np.ndarray]) -> np.ndarray:
        """The probability of each category for each text."""
        rows, columns = flat(features)
        found = np.zeros((len(features), 0))
        for model in self.models:
            found = np.column_stack([found, model.probabilities(rows, columns, found)])
        return found


def flat(features: list) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the features that are present."""
    sizes = [len(x) for x in features]
    return np.repeat(np.arange(len(features)), sizes), np.fromiter((y for x in features for y in x), np.int64, sum(sizes))


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], sample_rows: int = 12_000, width: int = 1500) -> ClassifierChain:
    """Trains a chain on up to ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` a ``doc_id`` and a true or
    false column per category; null labels count as false, repeated ones as true
    if any is. The ``width`` letter sequences that speak most for each category
    are the features. The driver receives only their numbers.
    """
    ship_package(docs.sparkSession)
    flags = [F.max(F.coalesce(F.col(c).cast("boolean"), F.lit(False)).cast("int")).alias(c) for c in categories]
    chosen = labels.where("doc_id is not null").groupBy("doc_id").agg(*flags).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    names = list(categories)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen, of = WordFeatures(), Counter(), [Counter() for _ in names]
        for batch in batches:
            for text, *given in zip(batch["text"], *(batch[c] for c in names)):
                found = words.of(text)
                seen.update(found)
                for counter, yes in zip(of, given):
                    if yes:
                        counter.update(found)
        every = list(seen)
        for k in range(0, len(every), 100_000):
            some = every[k : k + 100_000]
            counts = {"n": [seen[x] for x in some]} | {f"n_{i}": [c[x] for x in some] for i, c in enumerate(of)}
            yield pd.DataFrame({"sequence": pd.Series(some, dtype=object)} | counts)

    columns = [f"n_{i}" for i in range(len(names))]
    counted = sample.mapInPandas(count, ", ".join(["sequence string", "n long", *(f"{c} long" for c in columns)]))
    counted = materialize(counted.groupBy("sequence").agg(*(F.sum(c).alias(c) for c in ["n", *columns])).where("n > 1"))
    totals = sample.agg(F.count("*"), *(F.sum(c) for c in names)).first()
    numbers: dict[str, int] = {}
    for column, positives in zip(columns, totals[1:]):
        rate = (positives or 0) / max(totals[0], 1)
        surplus = (F.col(column) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
        for row in counted.where(surplus > 2).orderBy(F.desc(surplus), "sequence").limit(width).collect():
            numbers.setdefault(row["sequence"], len(numbers))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordFeatures(numbers)
        for batch in batches:
            yield batch.drop(columns="text").assign(features=[sorted(words.of(text)) for text in batch["text"]])

    schema = ", ".join(["doc_id long", *(f"{c} int" for c in names), "features array<int>"])
    found = sample.mapInPandas(look_up, schema).toPandas().sort_values("doc_id", kind="stable")
    return ClassifierChain(categories, numbers).fit(list(found["features"]), found[names].to_numpy())


def with_toxicity(docs: DataFrame, chain: ClassifierChain, output: str = "toxicity") -> DataFrame:
    """Adds a struct ``output`` with the probability of each of the chain's categories for the whole ``text``.

    Null and empty texts get the probabilities of a text without telling
    sequences. Other columns stay; one named ``output`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordFeatures(chain.numbers)
        for texts in batches:
            found = chain.predict([sorted(words.of(text)) for text in texts])
            yield pd.DataFrame(found, columns=list(chain.categories))

    return docs.withColumn(output, predict("text"))


def label_categories(labels: DataFrame) -> DataFrame:
    """The categories that the labels of documents give, from broad to narrow: poor quality, then toxic."""
    return labels.select("doc_id", (F.col("quality") == 0).alias("poor"), (F.col("toxic") == 1).alias("toxic"))


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are toxic with at least the probability ``threshold``, with all probabilities."""
    chain = train(docs, label_categories(labels), ("poor", "toxic"))
    return with_toxicity(docs, chain).where(F.col("toxicity.toxic") >= threshold)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxic documents of ``folder``, by a chain trained on its labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = toxic_documents(docs, read_table(spark, folder, "labels"))
    return found.select("doc_id", F.col("toxicity.toxic").alias("toxic"), F.col("toxicity.poor").alias("poor"))
