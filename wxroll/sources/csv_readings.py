"""Readings exported as CSV files, read line by line so that no line is lost or altered.

Each file starts with a header that names the columns of the readings table, in
any order. Every other line either becomes one raw reading with exactly the
written values, or is kept as it stands with the reason why it was rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxroll.functions.timeparts import parse_wall_clock
from wxroll.session import bounded_broadcast
from wxroll.sources.readings import RAW_READINGS_SCHEMA

COLUMNS = RAW_READINGS_SCHEMA.fieldNames()
# Numbers and instants (UTC) as exports write them; a cast alone would also take forms such as "1.5d".
FORMS = {
    T.LongType(): r"^[+-]?\d+\z",
    T.DoubleType(): r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\z",
    T.TimestampType(): r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z",
}
MAX_BROADCAST_FILES = 1_000_000


def _typed(text: Column, kind: T.DataType) -> Column:
    if kind == T.StringType():
        return text
    value = F.concat(F.rtrim(text, F.lit("Z")), F.lit("Z")) if kind == T.TimestampType() else text
    return F.when(text.rlike(FORMS[kind]), value.try_cast(kind))


def _once(fields: Column) -> Column:
    """The fields of a struct as columns that are computed once per row.

    A generator, unlike a projection, is never repeated in the expressions that use its columns.
    """
    return F.inline(F.array(fields))


def read_csv_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every data line of the CSV files: ``file``, ``line``, ``reason`` and the raw readings columns.

    ``reason`` is null for lines that give a counted reading, else ``header`` (the file has no header with exactly
    the columns of the readings table, or several that differ), ``repeated header``, ``fields`` (missing or surplus
    fields), ``value`` (an unreadable number or arrival time) or ``timestamp`` (no valid wall-clock time). Empty
    fields are null. Fields may stand in double quotes, which are doubled inside them.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    names = F.split(F.regexp_replace("line", '^\ufeff|"', ""), ",")
    headers = (
        lines.where(F.col("line").contains(COLUMNS[0]) & (F.array_sort(names) == F.array(*map(F.lit, sorted(COLUMNS)))))
        .groupBy("file", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("file")
        .agg(F.min("line").alias("header"), F.count(F.lit(1)).alias("headers"), F.min("copies").alias("copies"))
        .where("headers = 1")
        .select("file", "header", "copies", F.split(F.regexp_replace("header", '^\ufeff|"', ""), ",").alias("names"))
    )
    parts = ", ".join(f"f{i} string" for i in range(len(COLUMNS)))
    options = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "bad", "mode": "PERMISSIVE"}
    parsed = lines.select("*", _once(F.from_csv("line", f"{parts}, bad string", options)))
    parsed = parsed.join(bounded_broadcast(headers, MAX_BROADCAST_FILES), "file", "left")
    parsed = parsed.where(F.col("header").isNull() | (F.col("line") != F.col("header"))).select(
        "file",
        "line",
        "names",
        (F.col("bad").isNotNull() | (F.col("line") == "")).alias("bad"),
        F.array(*[F.nullif(f"f{i}", F.lit("")) for i in range(len(COLUMNS))]).alias("texts"),
    )
    by_name = [F.get("texts", F.array_position("names", F.lit(c)).cast("int") - 1).alias(f"_{c}") for c in COLUMNS]
    named = parsed.select("file", "line", "names", "bad", _once(F.struct(*by_name)))
    values = [_typed(F.col(f"_{f.name}"), f.dataType).alias(f.name) for f in RAW_READINGS_SCHEMA]
    counted = parse_wall_clock(F.col("_timestamp")).isNotNull().alias("counted")
    typed = named.select("*", _once(F.struct(*values, counted)))
    unreadable = F.lit(False)
    for c in COLUMNS:
        unreadable |= F.col(f"_{c}").isNotNull() & F.col(c).isNull()
    reason = (
        F.when(F.col("names").isNull(), F.lit("header"))
        .when(F.col("bad"), F.lit("fields"))
        .when(unreadable, F.lit("value"))
        .when(~F.col("counted"), F.lit("timestamp"))
    )
    data = typed.select("file", "line", reason.alias("reason"), *COLUMNS)
    again = headers.where("copies > 1").select(
        "file", F.explode(F.array_repeat("header", F.col("copies").cast("int") - 1)).alias("line"), F.lit("repeated header").alias("reason")
    )
    return data.unionByName(again, allowMissingColumns=True)
