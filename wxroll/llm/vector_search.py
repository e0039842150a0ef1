"""Approximate nearest neighbours by an adaptive scan of rotated dimensions.

Vectors are kept in lists around trained centres, and a query reads the lists
nearest to it. Vectors are rotated at random, so any first few of their dimensions
are a fair sample of all. A list is read in blocks of dimensions: after each block a
hypothesis test on the partial distance drops the vectors that are almost surely
farther than the query's neighbours known so far. The rest is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxroll.llm.storage import hash_sample, read_table, ship_package
from wxroll.session import materialize

#: Dimensions read between two tests.
BLOCK = 16
#: Standard deviations by which a partial distance must exceed its expected share to drop a vector.
SURE = 2.5
#: Most vectors, and most queries, of a list that one task handles.
GROUP = 4096


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


@dataclass
class Index:
    """Centres of the lists, a rotation, a sample of vectors, and the number of lists to read."""

    centres: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    sample_lists: np.ndarray
    probes: int

    @classmethod
    def train(cls, sample: np.ndarray, lists: int, neighbours: int, recall: float, seed: int = 7) -> Index:
        """Finds centres by k-means, and how many lists hold ``recall`` of the neighbours within the sample."""
        random, size = np.random.default_rng(seed), sample.shape[1]
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        centres = sample[random.permutation(len(sample))[:lists]]
        for _ in range(10):
            nearest = square_distances(sample, centres).argmin(1)
            sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
            np.add.at(sums, nearest, sample)
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        tried = sample[random.permutation(len(sample))[:300]]
        near = np.argsort(square_distances(tried, sample), axis=1)[:, 1 : neighbours + 1]
        order = np.argsort(np.argsort(square_distances(tried, centres), axis=1), axis=1)
        ranks = np.take_along_axis(order, square_distances(sample, centres).argmin(1)[near], axis=1)
        probes = int(np.quantile(ranks, recall, method="higher")) + 1 if ranks.size else len(centres)
        return cls(centres, rotation, sample, square_distances(sample, centres).argmin(1), probes)

    def probe(self, queries: np.ndarray, neighbours: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The lists each query reads, and a squared distance within which they hold enough neighbours."""
        order = np.argsort(square_distances(queries, self.centres), axis=1)
        held = np.bincount(self.sample_lists, minlength=len(self.centres))[order].cumsum(axis=1)
        needed = np.maximum((held <= neighbours).sum(axis=1) + 1, self.probes)
        ranks = np.argsort(order, axis=1)
        known = np.where(ranks[:, self.sample_lists] < needed[:, None], square_distances(queries, self.sample), np.inf)
        limits = np.partition(known, neighbours, axis=1)[:, neighbours] if len(self.sample) > neighbours else np.full(len(queries), np.inf)
        return [row[:n] for row, n in zip(order, needed)], limits * (1 + 1e-9)


def scan(queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of queries and vectors that may be neighbours, after tests on growing parts of the dimensions.

    ``limits`` are squared distances within which each query is known to have enough neighbours.
    """
    if len(vectors) > neighbours:
        first = np.partition(square_distances(queries, vectors[: 16 * neighbours]), neighbours, axis=1)[:, neighbours]
        limits = np.minimum(limits, first)
    size, rows = vectors.shape[1], np.arange(len(vectors))
    turned, seen = queries @ rotation, vectors @ rotation
    partial, alive = np.zeros((len(queries), len(vectors))), np.ones((len(queries), len(vectors)), bool)
    for start in range(0, size, BLOCK):
        done = min(start + BLOCK, size)
        partial += square_distances(turned[:, start:done], seen[:, start:done])
        share = done / size
        slack = 1 + SURE * np.sqrt((1 - share) / done) if done < size else 1 + 1e-9
        alive &= partial <= (limits * share * slack**2)[:, None] + 1e-12
        kept = alive.any(axis=0)
        rows, seen, partial, alive = rows[kept], seen[kept], partial[:, kept], alive[:, kept]
    query, column = np.nonzero(alive)
    return query, rows[column]


def usable(vector: str) -> F.Column:
    """Whether a vector has only finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, recall: float = 0.97, sample_rows: int = 20_000
) -> DataFrame:
    """The nearest vectors of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Scores are Euclidean
    distances in double precision; ties go to the smaller id. A query's own id is
    no candidate. Null, zero and non-finite vectors, null ids, and vectors whose
    length is not the most common one take no part; repeated rows count once.
    Equal vectors are searched once and stand for their smallest ids, which is
    all that can be among the nearest. Every vector is indexed; centres, the
    rotation and the number of lists to read come from up to ``sample_rows``
    vectors, so that about ``recall`` of the neighbours lie in the lists read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable("embedding") & F.col("vec_id").isNotNull())
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    few = clean.distinct().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= neighbours + 1)
    distinct = materialize(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    distinct = distinct.where(F.size("embedding") == sizes["size"])
    sample = hash_sample(distinct.select("embedding"), "embedding", sample_rows).toPandas()["embedding"]
    lists = max(1, min(int(sizes["count"] ** 0.5), sample_rows // 20))
    index = Index.train(np.stack(sample), lists, neighbours, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = square_distances(np.stack(batch["embedding"]), index.centres).argmin(1)
                yield batch.assign(list=found)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.iloc[k : k + 256]
                points = np.stack(part["embedding"])
                lists, limits = index.probe(points, neighbours)
                yield part.assign(limit=limits, list=lists)

    placed = materialize(distinct.mapInPandas(place, "embedding array<double>, ids array<long>, list int"))
    wanted = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    wanted = wanted.where(usable("embedding") & F.col("vec_id").isNotNull() & (F.size("embedding") == sizes["size"])).distinct()
    wanted = materialize(wanted.withColumn("query", F.xxhash64("embedding")))
    points = wanted.dropDuplicates(["query"]).select("query", "embedding")
    probed = points.mapInPandas(probe, "query long, embedding array<double>, limit double, list array<int>")
    probed = materialize(probed.withColumn("list", F.explode("list")))

    # A large list, and the queries that read it, are dealt into groups; each group of one meets each of the other.
    groups = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / GROUP).cast("int").alias(name))
    shape = groups(placed, "vector_groups").join(groups(probed, "query_groups"), "list")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    some = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    left = placed.join(shape, "list").withColumns({"v": some("ids", "vector_groups"), "q": every("query_groups")})
    right = probed.join(shape, "list").withColumns({"q": some("query", "query_groups"), "v": every("vector_groups")})

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        known, asked = np.stack(vectors["embedding"]), np.stack(queries["embedding"])
        query, row = scan(asked, queries["limit"].to_numpy(), known, index.rotation, neighbours)
        score = np.sqrt(((asked[query] - known[row]) ** 2).sum(1))
        found = pd.DataFrame({"query": queries["query"].to_numpy()[query], "ids": vectors["ids"].to_numpy()[row], "score": score})
        found["least"] = found["ids"].str[0]
        return found.sort_values(["score", "least"]).groupby("query").head(neighbours + 1)[["query", "ids", "score"]]

    keep = lambda df, *more: df.select("list", "v", "q", "embedding", *more)
    pairs = keep(left, "ids").groupBy("list", "v", "q").cogroup(keep(right, "query", "limit").groupBy("list", "v", "q"))
    found = pairs.applyInPandas(search, "query long, ids array<long>, score double").select("query", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= neighbours + 1)
    ranked = wanted.select(F.col("vec_id").alias("query_id"), "query").join(found, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("score", "vec_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every vector of ``folder`` whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
