"""Mixing text sources to target shares along a training run.

Each source has a weight schedule: its weight at evenly spaced moments of the
training run, joined by straight lines. The area under a schedule decides how many
words of the source the run takes. A document's place in its source is turned into
a training position by inverting the words that the schedule has asked for so far,
so sorting by position gives the order of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table
from wxroll.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: Parts of a source whose rows are summed apart, so that no task holds a whole source.
PARTS = 1024


def with_word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``size``: the words of each text between ASCII white space (null: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The words to take from each source: ``target``.

    ``sizes`` has a ``source`` and its ``source_size``, ``schedules`` a source
    and its ``schedule`` (an array of at least two weights). Sources share
    ``share`` times all words by the areas under their schedules. None gives more
    than ``most`` times its size; what that leaves goes to the others by weight.
    """
    area = F.aggregate(F.slice("schedule", 2, F.size("schedule") - 2), F.lit(0.0), lambda x, y: x + y)
    ends = (F.element_at("schedule", 1) + F.element_at("schedule", -1)) / 2
    known = sizes.join(schedules.withColumnRenamed("source", "scheduled"), F.col("source").eqNullSafe(F.col("scheduled"))).drop("scheduled")
    known = known.withColumns({"weight": (area + ends) / (F.size("schedule") - 1), "cap": most * F.col("source_size")})
    # In the order of cap / weight, the sources that reach their cap come first. The level is
    # the words per unit of weight that the first source below its cap gets, with those before it full.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    known = known.where("weight > 0").withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    best = F.max(fits).over(Window.partitionBy())
    target = F.least("cap", F.coalesce(best * F.col("weight"), F.col("cap")))
    return known.select("source", "source_size", "schedule", target.alias("target"))


def position(share: Column, schedule: Column) -> Column:
    """The moment (0 to 1) by which a schedule has asked for a share of its words."""
    steps = F.size(schedule) - 1
    pair = lambda i: (F.element_at(schedule, i + 1), F.element_at(schedule, i + 2))
    add = lambda done, i: F.concat(done, F.array(F.element_at(done, -1) + (pair(i)[0] + pair(i)[1]) / 2))
    areas = F.aggregate(F.sequence(F.lit(0), steps - 1), F.array(F.lit(0.0)), add)
    asked = share * F.element_at(areas, -1)
    step = F.least(F.size(F.filter(areas, lambda x: x <= asked)), steps) - 1
    rest, (first, last) = asked - F.element_at(areas, step + 1), pair(step)
    root = first + F.sqrt(F.greatest(first * first + 2 * (last - first) * rest, F.lit(0.0)))
    return F.least((step + F.coalesce(F.try_divide(2 * rest, root), F.lit(0.0))) / steps, F.lit(1.0))


def plan_mix(docs: DataFrame, schedules: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds to each document how much of it the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size``; other columns stay. New
    columns: ``source_size``, ``target`` (both of the source), ``taken`` (words
    taken, repeats counted), ``place`` (words of the source before the document)
    and ``schedule``. A source is read in a fixed shuffled order, again from
    the start when it is used up; the document where its target is reached is
    taken in part. Documents of sources without a schedule take nothing. A null
    source is a source like others. Runs over the same rows agree.
    """
    names = docs.columns
    order = F.xxhash64("doc_id", "size", F.lit(17))
    docs = docs.withColumns({"_order": order, "_part": F.pmod(F.shiftright(order, 20), F.lit(PARTS))})
    parts = materialize(docs.groupBy("source", "_part").agg(F.sum("size").alias("_part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_part_size").alias("source_size")), schedules, share, most)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_part_size").over(earlier), F.lit(0))).drop("_part_size")
    parts = parts.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    parts = parts.withColumnsRenamed({"source": "_of", "_part": "_of_part"})
    within = Window.partitionBy("source", "_part").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    same = F.col("source").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_of_part"))
    words = F.coalesce(F.round("target"), F.lit(0)).cast("long")
    turns = F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0)).cast("long")
    rest = words - turns * F.coalesce("source_size", F.lit(0))
    last = F.greatest(F.least(rest - F.col("place"), F.col("size")), F.lit(0))
    planned = docs.join(parts, same, "left").withColumn("place", place).withColumn("taken", turns * F.col("size") + last)
    return planned.select(*names, "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "taken", "place", "schedule")


def training_position(turn: Column) -> Column:
    """When the training run takes a planned document for the given time (counted from 0)."""
    start = (turn * F.col("source_size") + F.col("place")) / F.col("target")
    return position(start, F.col("schedule"))


def mixed_documents(planned: DataFrame) -> DataFrame:
    """The training sequence of a plan that has the ``text``: one row for each time a document is taken.

    Rows are sorted by ``position`` (0 to 1) over range partitions. A document
    taken in part is cut after a word.
    """
    turns = F.ceil(F.try_divide(F.col("taken"), F.col("size")))
    rows = planned.where("taken > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), turns.cast("int") - 1)))
    words = F.least(F.col("taken") - F.col("turn") * F.col("size"), F.col("size"))
    cut = F.array_join(F.slice(F.split("text", WORD_END), F.lit(1), words.cast("int")), "")
    rows = rows.withColumns({"text": F.when(words == F.col("size"), F.col("text")).otherwise(cut), "position": training_position(F.col("turn"))})
    return rows.drop("place", "schedule", "turn").orderBy("position", "doc_id")


def alternating_schedules(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A schedule for each source of ``docs``: the weights in turn, by source name, null last.

    Every other source fades from one and a half times its weight to half of it,
    the ones between grow likewise.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), rank % len(weights) + 1)
    start = F.when(rank % 2 == 0, 1.5).otherwise(0.5)
    return docs.select("source").distinct().select("source", F.array(weight * start, weight * (2 - start)).alias("schedule"))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of ``folder`` the mix of all sources takes, in training order.

    ``position`` (0 to 1) says when a document is first taken; those left out come first, without one.
    """
    docs = with_word_count(read_table(spark, folder, "documents")).select("doc_id", "source", "size")
    planned = plan_mix(materialize(docs), alternating_schedules(docs))
    ordered = planned.withColumn("position", F.when(F.col("taken") > 0, training_position(F.lit(0)))).orderBy("position", "doc_id")
    return ordered.select("doc_id", "size", "source_size", "target", "taken", "position")
