"""Fill-in-middle training texts: the parts of a document change places inside one buffer.

A text is cut at two line ends. Three marks go into its bytes, one before each part, and
rotations then bring the parts into the order that a model is trained on. The same rotations,
taken backwards, restore the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, ship_package

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
PARTS = "text string, form string, n_lines long, prefix_chars long, middle_chars long"


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchanges the parts ``start:middle`` and ``middle:end`` of a buffer by three reversals."""
    for first, last in ((start, middle), (middle, end), (start, end)):
        buffer[first:last] = buffer[first:last][::-1]


def line_ends(data: bytes) -> np.ndarray:
    """Where the lines of a text end; the last one may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    return ends if not data or data.endswith(b"\n") else np.append(ends, len(data))


def rearrange(data: bytes, first: int, second: int, form: str) -> bytes:
    """Cuts a text at two places and puts its parts into the order of ``form``.

    ``psm``: prefix, suffix, middle. ``spm``: suffix, prefix, middle.
    """
    buffer = bytearray(data)
    for place, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    rotate(buffer, middle, suffix, len(buffer))
    if form == "spm":
        rotate(buffer, 0, middle, len(buffer) - (suffix - middle))
    return bytes(buffer)


def restore(data: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given; plain texts stay as they are."""
    if form == "plain":
        return data
    buffer = bytearray(data)
    if form == "spm":
        rotate(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(mark)
        del buffer[place : place + len(mark)]
    return bytes(buffer)


def fill_in_middle(text: str | None, draws: tuple[int, int, int, int], rate: int, spm_rate: int) -> tuple:
    """The fields of ``PARTS`` for one text; the draws choose both cuts, whether to cut at all, and the form."""
    data = (text or "").encode()
    ends = line_ends(data)
    if not data or any(mark in data for mark in MARKS) or draws[2] % 100 >= rate:
        return text or "", "plain", len(ends), None, None
    places = np.append(0, ends)
    first, second = sorted(int(places[draw % len(places)]) for draw in draws[:2])
    form = "spm" if draws[3] % 100 < spm_rate else "psm"
    chars = len(data[:first].decode()), len(data[first:second].decode())
    return rearrange(data, first, second, form).decode(), form, len(ends), *chars


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on ``key`` and ``seed`` alone, so repeated runs agree."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def with_fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", output: str = "fill", seed: int = 7, rate: int = 100, spm_rate: int = 50
) -> DataFrame:
    """Adds the training form of each whole text as a struct ``output`` (see ``PARTS``).

    ``rate`` per cent of the texts are cut; ``spm_rate`` per cent of those begin with the suffix. Empty and null
    texts and those that hold a mark of their own stay ``plain``, without lengths of parts. Rows with the same key
    get the same draws. Other columns stay; one named ``output`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(PARTS)
    def fill(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *numbers in batches:
            rows = [fill_in_middle(x, y, rate, spm_rate) for x, y in zip(texts, zip(*numbers))]
            frame = pd.DataFrame(rows, columns=["text", "form", "n_lines", "prefix_chars", "middle_chars"])
            yield frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(output, fill(F.col(text), *draws(F.col(key), seed)))


def restored_text(text: Column, form: Column) -> Column:
    """The original text of a training text and its form."""

    @F.pandas_udf("string")
    def back(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, forms in batches:
            yield pd.Series([restore(x.encode(), y).decode() for x, y in zip(texts, forms)], dtype=object)

    return back(text, form)


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of the training text of every document of ``folder``, and of the text restored from it."""
    filled = with_fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    both = filled.select("doc_id", "fill", restored_text(F.col("fill.text"), F.col("fill.form")).alias("restored"))
    return both.select(
        "doc_id",
        F.col("fill.n_lines").alias("n"),
        "fill.form",
        "fill.prefix_chars",
        "fill.middle_chars",
        F.sha2(F.col("fill.text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )
