"""Groups of documents whose word shingles are similar, found by PartEnum signatures.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Sets are put into bands of similar size. Within a band
all shingles are dealt into partitions, so many that a linked pair differs in only
some of them; a set's signatures are its contents of single partitions, and a linked
pair shares some. Sets with a common signature are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from wxroll.llm.components import connected_components
from wxroll.llm.storage import read_table, row_key, ship_package
from wxroll.session import bounded_broadcast, materialize

WORDS = 5
#: Similar sets have 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Partitions whose contents serve as signatures. At similarity 0.75 a partition agrees with a
#: probability of at least 0.35, so a pair has none in common once in 30 million.
PARTITIONS = 40
#: Bands up to this size use single shingles as signatures, which no linked pair can miss.
SMALL = 60
#: Common partitions that a pair of larger sets needs to be compared (fewer: 3 in a million at 0.75).
AGREEING = 3
#: Maps of sets are compared before whole sets are. In bands up to this size they cover all shingles and rule out no linked pair.
WHOLE = 1200
#: Shingles of the largest sets of a larger band that are sampled for maps. A sample under ALIKE percent
#: is over 4 standard deviations below 75.
SAMPLE = 400
ALIKE = 64
#: 64-bit words of a map.
MAP_WORDS = 16
MAP = [f"w{i}" for i in range(MAP_WORDS)]
#: Rows of two short columns (some 30 MB) up to which a table is sent to all executors.
SMALL_TABLE = 1_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordHashes(dict):
    """Hashes of words, each computed once while it is known; tasks forget them at their end, as workers serve other stages."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


word_hashes = WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a text with fewer words has one of all its words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    if len(hashes) < WORDS:
        return mix((hashes * FACTORS[: len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes)))
    count = len(hashes) - WORDS + 1
    return np.unique(mix(sum(hashes[i : i + count] * FACTORS[i] for i in range(WORDS))))


def largest_size(band: int) -> int:
    """The largest set of a band."""
    largest = 0
    for _ in range(band + 1):
        largest = (largest + 1) * 100 // SIMILAR
    return largest


#: Numbers of bands of small sets, and of sets whose maps cover all shingles.
SMALL_BANDS, WHOLE_BANDS = (next(band for band in range(99) if largest_size(band) > size) for size in (SMALL, WHOLE))


@lru_cache(100_000)
def bands(size: int) -> list[tuple[int, int]]:
    """The band of a set's size and the next one, as number and largest size; linked sets have one in common."""
    own = next(band for band in range(999) if largest_size(band) >= size)
    return [(band, largest_size(band)) for band in (own, own + 1)]


def signatures(hashes: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """For each band of a set: the band, how many signatures to look up, and the signatures.

    Small bands look up the smallest quarter of the shingles and keep all of them for comparison.
    """
    found = []
    for number, largest in bands(len(hashes)):
        if largest <= SMALL:
            found.append((number, len(hashes) - -(-len(hashes) * SIMILAR // 100) + 1, mix(hashes + np.uint64(number))))
            continue
        parts = max(2 * largest * (100 - SIMILAR) // (100 + SIMILAR), PARTITIONS)
        part = (hashes >> np.uint64(20)) % np.uint64(parts)
        chosen = np.flatnonzero(part < PARTITIONS)
        chosen = chosen[np.argsort(part[chosen], kind="stable")]
        part, starts = np.unique(part[chosen], return_index=True)
        contents = np.add.reduceat(hashes[chosen], starts) if len(starts) else np.zeros(0, np.uint64)
        found.append((number, len(part), mix(mix(contents) + part * FACTORS[0] + np.uint64(number))))
    return found


def signed(value: np.ndarray) -> np.ndarray:
    return value.astype(np.uint64).view(np.int64)


def describe(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, its ``key``, ``n_shingles``, ``node`` (a hash of its set) and the set's ``bands`` with signatures."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.iloc[k : k + 500]
                sets = [shingles(text) for text in part["text"]]
                node = signed(np.array([xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64))
                found = [[{"band": b, "looked_up": n, "signatures": signed(s)} for b, n, s in signatures(x)] if len(x) else [] for x in sets]
                yield pd.DataFrame({"doc_id": part["doc_id"], "key": part["key"], "n_shingles": [len(x) for x in sets], "node": node, "bands": found})
        word_hashes.clear()

    ids = docs.select(F.col("doc_id").cast("string").alias("doc_id"), row_key().alias("key"), "text")
    schema = "doc_id string, key string, n_shingles long, node long, bands array<struct<band: int, looked_up: int, signatures: array<long>>>"
    return ids.mapInPandas(rows, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The whole shingle set of each document: ``node``, ``hashes`` (packed 64-bit integers)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                sets = [shingles(text).tobytes() for text in batch["text"].iloc[k : k + 500]]
                yield pd.DataFrame({"node": signed(np.array(list(map(xxh3_64_intdigest, sets)), np.uint64)), "hashes": sets})
        word_hashes.clear()

    return docs.select("text").mapInPandas(rows, "node long, hashes binary")


def one_set_per_node(docs: DataFrame, described: DataFrame) -> DataFrame:
    """The shingle sets of the nodes in ``described``, each from one document; only texts of repeated rows are shuffled."""
    rows = described.groupBy("node", "key").agg((F.count("*") > 1).alias("repeated"))
    owners = materialize(rows.groupBy("node").agg(F.min(F.struct("key", "repeated")).alias("owner")).select(F.col("owner.key").alias("_key"), "owner.repeated"))
    keyed, repeated = docs.select("text", row_key().alias("_key")), owners.where("repeated")
    sets = shingle_sets(keyed.join(bounded_broadcast(owners.where("not repeated"), SMALL_TABLE), "_key", "left_semi"))
    if repeated.isEmpty():
        return sets
    return sets.unionAll(shingle_sets(keyed.join(bounded_broadcast(repeated, SMALL_TABLE), "_key", "left_semi").dropDuplicates(["_key"])))


def sets_of(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of these nodes; only numbers of nodes are sent around to find them."""
    return sets.join(bounded_broadcast(nodes.toDF("node").distinct(), SMALL_TABLE), "node", "left_semi")


@F.pandas_udf(StructType([StructField(name, LongType()) for name in (*MAP, "sampled")]))
def mapped(sets: pd.Series, band: pd.Series) -> pd.DataFrame:
    """Maps of all shingles, or in large bands of those that every set samples alike, and how many these are.

    A bit tells whether an odd number of shingles fall on it. Shingles that two sets have in common
    change both maps alike, so the sets differ in at least as many shingles as their maps do in bits.
    """
    maps, counts = np.zeros((len(sets), MAP_WORDS * 64), np.uint8), np.zeros(len(sets), np.int64)
    for k, (hashes, number) in enumerate(zip(sets, band)):
        values = np.frombuffer(hashes, np.uint64)
        if number >= WHOLE_BANDS:
            values = values[(values & np.uint64(0xFFFFF)) * np.uint64(largest_size(number)) < np.uint64(SAMPLE << 20)]
        places = (values >> np.uint64(32)) % np.uint64(MAP_WORDS * 64)
        maps[k], counts[k] = np.bincount(places.astype(np.int64), minlength=MAP_WORDS * 64) & 1, len(values)
    return pd.DataFrame(np.packbits(maps, axis=1).view(np.int64), columns=MAP).assign(sampled=counts)


def map_columns() -> list[Column]:
    """The fields of ``map`` as plain columns that are never null, which keep the code of joins short: the JVM leaves overlong code uncompiled."""
    return [F.coalesce(F.col("map")[name], F.lit(0)).cast("long").alias(name) for name in (*MAP, "sampled")]


def differing_bits() -> Column:
    """In how many bits the maps of ``l`` and ``r`` differ."""
    return reduce(add, (F.bit_count(F.col(f"l.{w}").bitwiseXOR(F.col(f"r.{w}"))) for w in MAP))


def may_be_similar(percent: int | Column) -> Column:
    """Whether the samples of ``l`` and ``r`` can have this similarity, by the bits in which their maps differ."""
    return (100 + percent) * differing_bits() <= (100 - percent) * (F.col("l.sampled") + F.col("r.sampled"))


def without_unlike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) but for those whose maps rule out a link, so that fewer whole sets are sent around."""
    pairs = materialize(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    maps = sets_of(nodes, sets).select("node", mapped("hashes", F.lit(0)).alias("map")).select("node", *map_columns())
    both = pairs.join(maps.alias("l"), F.col("a") == F.col("l.node")).join(maps.alias("r"), F.col("b") == F.col("r.node"))
    return both.where(may_be_similar(SIMILAR)).select("a", "b")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose whole sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        def compare(x: bytes, y: bytes) -> bool:
            common = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            return 100 * common >= SIMILAR * ((len(x) + len(y)) // 8 - common)

        return pd.Series([compare(x, y) for x, y in zip(first, second)], dtype=bool)

    pairs = materialize(pairs)
    first, second = (sets_of(pairs.select(n), sets).select(F.col("node").alias(n), F.col("hashes").alias(f"set_{n}")) for n in "ab")
    return first.join(bounded_broadcast(pairs, SMALL_TABLE), "a").join(second, "b").where(similar("set_a", "set_b")).select("a", "b")


def unlinked_candidates(shared: DataFrame, found: DataFrame, sizes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) of different components in ``found`` that may be similar, and how many bits of their maps are ``differing``.

    Larger sets must agree in several partitions, so each set can leave out its most
    frequent signatures but for one: the rarest common one of such a pair is never among them.
    """
    placed = shared.drop("central").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"))
    placed = placed.join(mixed.where("low < high").select("signature", "holders"), "signature")
    frequent = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.desc("holders"), "signature"))
    placed = placed.withColumn("frequent", frequent).where((F.col("frequent") >= AGREEING) | (F.col("band") < SMALL_BANDS))
    held = placed.groupBy("node", "band").agg(F.sort_array(F.collect_set("signature")).alias("held"), F.min("component").alias("component"))
    held = materialize(held.join(sizes, "node"))
    samples = held.join(sets_of(held.select("node"), sets), "node").withColumn("map", mapped("hashes", "band"))
    samples = materialize(samples.select("*", *map_columns()).drop("hashes", "map"))
    apart = samples.select("*", F.posexplode("held").alias("place", "signature"))
    apart = apart.withColumn("smaller", F.slice("held", F.lit(1), F.col("place"))).drop("held", "place")
    # The rows are few but meet often: a fixed number of partitions keeps all cores busy.
    apart = apart.repartition(int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions")), "signature")

    left, right = apart.alias("l"), apart.alias("r")
    alike = may_be_similar(F.when(F.col("l.band") < WHOLE_BANDS, SIMILAR).otherwise(ALIKE))
    sized = 100 * F.least("l.n_shingles", "r.n_shingles") >= SIMILAR * F.greatest("l.n_shingles", "r.n_shingles")
    # A pair with several common signatures is met at the smallest one, in the last band that it shares.
    # Both sides use the same columns, so that Spark shuffles them once.
    last_band = F.greatest("l.band", "r.band") == F.greatest("l.own_band", "r.own_band")
    smallest = ~F.arrays_overlap("l.smaller", "r.smaller")
    # Most repeated meetings show in the first signatures, which are quick to look up.
    met_before = reduce(or_, (F.coalesce(F.array_contains("r.smaller", F.get("l.smaller", F.lit(i))), F.lit(False)) for i in range(3)))
    met = (F.col("l.signature") == F.col("r.signature")) & (F.col("l.component") < F.col("r.component")) & last_band & sized & ~met_before & alike & smallest
    return left.join(right, met).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"), differing_bits().alias("differing"))


def apart_in(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) that lie in different components."""
    for node in "ab":
        own = found.select(F.col("node").alias(node), F.col("component").alias(f"component_{node}"))
        pairs = pairs.join(own, node, "left").withColumn(f"component_{node}", F.coalesce(f"component_{node}", node))
    return pairs.where("component_a != component_b").select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``key``, ``n_shingles`` and ``component_id``: the smallest ``doc_id`` reachable by links.

    ``key`` tells rows with missing or repeated ids apart. ``kept`` is true for
    one document of each group, which has the smallest id.

    Documents with equal sets are one node of the graph. Every signature first
    ties its nodes to the most typical of them, which finds groups of copies with
    few comparisons. Then only nodes that share a signature but are not yet in one
    component are compared with each other. Documents without words are linked
    with nothing. Repeated rows stay; a null ``doc_id`` takes part but gives no
    component id unless all documents of the group have none.
    """
    ship_package(docs.sparkSession)
    described = materialize(describe(docs))
    filled = described.where("n_shingles > 0")
    entries = filled.select("node", F.explode("bands").alias("x")).select("node", "x.*")
    looked_up = entries.select("node", "band", F.explode(F.slice("signatures", F.lit(1), F.col("looked_up"))).alias("signature"))
    common = looked_up.groupBy("signature").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("holders"))
    common = materialize(common.where("first < last").select("signature", "holders"))
    shared = looked_up.join(bounded_broadcast(common, SMALL_TABLE), "signature").distinct()
    # The set with the most frequent signatures is closest to what its group has in common.
    central = F.sum("holders").over(Window.partitionBy("node", "band"))
    shared = materialize(shared.select("node", "band", "signature", F.struct(central.alias("weight"), "node").alias("central")))
    leaders = materialize(shared.groupBy("signature").agg(F.max("central")["node"].alias("leader")))

    sets = materialize(one_set_per_node(docs, described.join(shared.select("node").distinct(), "node", "left_semi")))

    led = shared.join(bounded_broadcast(leaders, SMALL_TABLE), "signature").where("node != leader")
    ties = led.groupBy(F.col("node").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("n"), F.min("band").alias("band"))
    ties = ties.where((F.col("n") >= AGREEING) | (F.col("band") < SMALL_BANDS))
    links = materialize(linked(without_unlike(ties.select("a", "b"), sets), sets))
    found = materialize(connected_components(links))
    sizes = filled.select("node", "n_shingles", F.col("bands")[0]["band"].alias("own_band")).distinct()
    others = materialize(unlinked_candidates(shared, found, sizes, sets).groupBy("a", "b").agg(F.min("differing").alias("differing")))
    # The closest partner of each node joins most groups; then few pairs are left to compare.
    closest = others.groupBy("a").agg(F.min_by("b", "differing").alias("b"))
    closest = closest.union(others.groupBy("b").agg(F.min_by("a", "differing").alias("a")).select("a", "b")).distinct()
    for ahead in (True, False):
        more = materialize(linked(closest if ahead else apart_in(others, found), sets))
        if not more.isEmpty():
            links = links.unionAll(more)
            found = materialize(connected_components(links))

    grouped = described.drop("bands").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = grouped.where("n_shingles > 0").groupBy("component")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), "key"))
    least = groups.agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("component").alias("of"), "first")
    joined = grouped.join(least, (F.col("component") == F.col("of")) & (F.col("n_shingles") > 0), "left")
    kept = F.coalesce(F.col("key") == F.col("first.key"), F.lit(True))
    return joined.select("doc_id", "key", "n_shingles", F.coalesce("first.id", "doc_id").alias("component_id"), kept.alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns; repeated rows count once."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document of ``folder``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id")
