"""Benchmark questions in training documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed slots. Runs
of template words that documents and benchmark items share are found by a hash join.
A document is reported where such runs cover much of an item and the values in the
slots are exchanged consistently: each value of the item stands for one in the document,
or in one of the places where the document has the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, row_key
from wxroll.session import bounded_broadcast, materialize

#: Template words in a run.
WINDOW = 8
#: Words of a run that are no slots, at least.
PLAIN = 4
#: Characters that mark a word as a number, a name or a unit.
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
UNITS = (
    "km|cm|mm|m|miles?|feet|foot|ft|inch(?:es)?|kg|g|mg|tons?|pounds?|lbs?|ounces?|oz|litres?|liters?|l|ml|gallons?|"
    "seconds?|sec|s|minutes?|min|hours?|h|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?"
)


#: A marked word, of which a template keeps the mark.
SLOT = r"([\x01-\x03])[\p{L}\p{Nd}_]+"


def mark_slots(text: Column) -> Column:
    """A text with a mark before each number, name and unit."""
    plain = F.translate(F.coalesce(text, F.lit("")), NUMBER + NAME + UNIT, "   ")
    joined = F.regexp_replace(plain, r"(?<=[0-9])[.,:/](?=[0-9])", "_")
    # Capitals at the start of sentences count too: an ordinary word there is a slot that keeps its value.
    names = F.regexp_replace(joined, r"\p{Lu}(?=\p{Ll})(?<![\p{L}\p{M}\p{Nd}_]\p{Lu})", rf"{NAME}$0")
    units = F.regexp_replace(names, rf"[0-9] ?(?=(?:{UNITS})\b)", f"$0 {UNIT}")
    return F.regexp_replace(units, r"[0-9][0-9_]*", rf" {NUMBER}$0")


def words(marked: Column) -> Column:
    """The lower-case words of a marked text."""
    return F.array_remove(F.split(F.lower(marked), r"[^\p{L}\p{M}\p{Nd}_\x01-\x03]+"), "")


def template(marked: Column) -> Column:
    """The words of a marked text with only the marks of its slots."""
    return words(F.regexp_replace(marked, SLOT, "$1"))


def run_hashes(marked: Column) -> Column:
    """The hashes of all runs of template words in a marked text."""
    each = lambda x: F.transform(F.sequence(F.lit(1), F.size(x) - WINDOW + 1), lambda i: F.xxhash64(F.slice(x, i, WINDOW)))
    # The outer transform has one element: it splits the text once for all runs.
    split_once = F.transform(F.array(template(marked)), lambda x: F.when(F.size(x) >= WINDOW, each(x)))
    return F.element_at(split_once, 1)


def is_slot(word: Column) -> Column:
    return F.ascii(word) <= 3


def has_plain_words(run: Column) -> Column:
    """Whether enough words of a run are no slots."""
    return F.size(F.filter(run, lambda x: ~is_slot(x))) >= PLAIN


def verbatim(text: Column) -> Column:
    """The lower-case words and signs of a text, such as those of a sum."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{Nd}]+|[\p{S}*/%-]"), F.lit(0))


def whole_runs(items: DataFrame) -> DataFrame:
    """Items as one run of their own ``length``: ``exact``, and as templates if they have enough plain words."""
    marked = mark_slots(F.col("text"))
    forms = [(True, verbatim(F.col("text")), verbatim(F.col("text"))), (False, words(marked), template(marked))]
    forms = F.array(*(F.struct(F.lit(exact).alias("exact"), run.alias("run"), hashed.alias("hashed")) for exact, run, hashed in forms))
    runs = items.select("item_id", F.inline(forms)).where((F.size("run") > 0) & (F.col("exact") | has_plain_words(F.col("run"))))
    return runs.select("item_id", F.xxhash64("exact", "hashed").alias("hash"), "exact", "run", F.size("hashed").alias("length"))


def whole_run_hashes(docs: DataFrame, lengths: list[tuple[bool, int]]) -> DataFrame:
    """The hashes of all runs of these lengths in documents, for ``whole_runs``."""
    kinds = F.array(*(F.struct(F.lit(exact).alias("exact"), F.lit(length).alias("length")) for exact, length in lengths))
    each = lambda x: F.transform(F.sequence(F.lit(1), F.size(x) - F.col("length") + 1), lambda i: F.xxhash64("exact", F.slice(x, i, F.col("length"))))
    split = F.when(F.col("exact"), verbatim(F.col("text"))).otherwise(template(mark_slots(F.col("text"))))
    hashes = F.element_at(F.transform(F.array(split), lambda x: F.when(F.size(x) >= F.col("length"), each(x))), 1)
    return docs.select("*", F.inline(kinds)).select("doc_id", "key", F.posexplode(hashes).alias("place", "hash"))


def occurrences() -> Column:
    """The groups of runs that a found run belongs to; one of them holds each place where a document has an item.

    Runs of one place have about the same ``shift`` between document and item. Groups
    are the same shift, overlapping ranges of shifts for texts with words put in or left
    out, and the whole document for items whose parts lie further apart.
    """
    group = lambda kind, number: F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"))
    groups = [F.when(F.col("nth") == 0, group(0, F.lit(0))), group(1, F.col("shift"))]
    for kind, part in ((2, 8), (3, 2)):
        step = F.floor(F.col("shift") / F.greatest(F.col("item_size") / part, F.lit(1.0)))
        groups += [group(kind, step), group(kind, step - 1)]
    return F.explode(F.array_compact(F.array(*groups))).alias("group")


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5, consistency: float = 0.9) -> DataFrame:
    """The benchmark items that documents contain.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A row names a document (also by its ``key``, see ``row_key``) and an item,
    the share of the item's runs found, and the share of its slot values that
    stand for one value throughout, both where the document has most of the item.
    Runs made mostly of slots do not count. Items without other runs, as short
    ones, are looked up whole; with few plain words, only with their own values.
    Null texts are empty, and empty items are in no document.
    """
    items = items.where("item_id is not null").select("item_id", "text")
    marked = items.select("item_id", mark_slots(F.col("text")).alias("marked"))
    asked = marked.select("item_id", words(F.col("marked")).alias("item_words"), F.posexplode(run_hashes(F.col("marked"))).alias("at", "hash"))
    asked = asked.select("item_id", "hash", "at", F.slice("item_words", F.col("at") + 1, WINDOW).alias("run"), F.size("item_words").alias("item_size"))
    asked = materialize(asked.where(has_plain_words(F.col("run"))).withColumn("part", F.col("hash")))
    whole = materialize(whole_runs(items.join(asked.select("item_id").distinct(), "item_id", "left_anti")))
    lengths = [tuple(row) for row in whole.select("exact", "length").distinct().collect()]
    # The forms of a whole item are one part of it: any of them covers it.
    asked = asked.unionByName(whole.select("item_id", "hash", F.lit(0).alias("at"), "run", F.col("length").alias("item_size"), F.lit(0).cast("long").alias("part")))
    asked = asked.groupBy("item_id", "hash", "part").agg(F.max("item_size").alias("item_size"), F.sort_array(F.collect_set(F.struct("at", "run"))).alias("item_runs"))
    asked = materialize(asked)
    totals = asked.groupBy("item_id").agg(F.countDistinct("part").alias("runs"))

    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    runs = keyed.select("doc_id", "key", F.posexplode(run_hashes(mark_slots(F.col("text")))).alias("place", "hash"))
    if lengths:
        runs = runs.unionByName(whole_run_hashes(keyed, lengths))
    found = materialize(runs.join(bounded_broadcast(asked, 200_000), "hash"))
    covered = found.groupBy("doc_id", "key", "item_id").agg(F.countDistinct("part").alias("found"))
    covered = covered.join(totals, "item_id").where(F.col("found") / F.col("runs") >= coverage)
    covered = materialize(covered.select("doc_id", "key", "item_id", "runs"))

    pairs = covered.select("key", "item_id", "runs").distinct()
    placed = found.drop("doc_id").join(pairs, ["key", "item_id"]).select("*", F.posexplode("item_runs").alias("nth", "item_run"))
    placed = placed.select("key", "item_id", "runs", "part", "place", "nth", "item_size", (F.col("place") - F.col("item_run.at")).alias("shift"), "item_run.run")
    placed = materialize(placed.distinct())
    groups = placed.select("key", "item_id", "runs", "part", occurrences()).groupBy("key", "item_id", "group", "runs")
    groups = groups.agg((F.countDistinct("part") / F.col("runs")).alias("coverage")).where(F.col("coverage") >= coverage).drop("runs")

    slotted = placed.where(F.exists("run", is_slot)).withColumnRenamed("run", "item_run")
    texts = keyed.join(slotted.select("key").distinct(), "key", "left_semi").select("key", words(mark_slots(F.col("text"))).alias("words"))
    texts = materialize(texts.dropDuplicates(["key"]))
    both = F.arrays_zip("item_run", F.slice("words", F.col("place") + 1, F.size("item_run")).alias("run"))
    slots = slotted.join(texts, "key").select("key", "item_id", "nth", "shift", "item_size", F.explode(F.filter(both, lambda x: is_slot(x["item_run"]))).alias("slot"))
    slots = slots.select("key", "item_id", "nth", "shift", "item_size", "slot.item_run", "slot.run").distinct()
    values = slots.select("key", "item_id", "item_run", "run", occurrences()).groupBy("key", "item_id", "group", "item_run")
    values = values.agg((F.min("run") == F.max("run")).cast("int").alias("same")).groupBy("key", "item_id", "group").agg(F.avg("same").alias("consistency"))
    checked = groups.join(values, ["key", "item_id", "group"], "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
    best = checked.where(F.col("consistency") >= consistency).groupBy("key", "item_id").agg(F.max(F.struct("coverage", "consistency")).alias("best"))
    return covered.join(best, ["key", "item_id"]).select("doc_id", "key", "item_id", "best.coverage", "best.consistency")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = find_leaks(docs, items).select(F.col("key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(leaks, "_key", "left_anti").drop("_key")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` that contain items of its benchmark."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "consistency")
