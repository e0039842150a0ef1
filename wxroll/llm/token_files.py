"""Token id files: concatenated ids with document boundaries in Elias-Fano code.

A file holds documents that follow each other, by default those of one id range in ascending order:

* ``TOKF0001``, then the numbers of documents, of ids, of documents without an
  id, the smallest document id and the bytes of a token id (five 8-byte integers);
* the document ends and the document ids, each a rising sequence in Elias-Fano code;
* the token ids of all documents, one after another, in 2 or 4 bytes each.

Where document ids do not rise, a file starts with ``TOKF0002``. In place of the
coded ids it has the places of documents without an id in Elias-Fano code, then
the id of each document in 8 bytes (0 if it has none).

Elias-Fano code takes about ``2 + log2(range / count)`` bits a value instead of
64. All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, ship_package, write_file
from wxroll.session import new_work_dir

MAGIC, UNORDERED = b"TOKF0001", b"TOKF0002"
HEADER = struct.Struct("<8s5q")
#: Most words kept with their ids by each Python worker; beyond that the later half is forgotten.
MAX_WORDS = 500_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"


class EliasFano:
    """A rising sequence of unsigned integers in near-minimal space.

    The low bits of each value are stored as they are; the high bits as one set
    bit per value, after as many unset bits as the high part has grown.
    """

    HEADER = struct.Struct("<3q")
    BLOCK = 64

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self.ranks = np.concatenate([[0], np.add.reduceat(ones, np.arange(0, len(ones), self.BLOCK)).cumsum()]) if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        largest = int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(len(values), 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1 if len(values) else 0, np.uint8)
        high[places] = 1
        return cls(len(values), low_bits, low, np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return self.HEADER.pack(self.count, self.low_bits, len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_buffer(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The sequence at the start of ``data``, and the data after it."""
        count, low_bits, high_size = cls.HEADER.unpack_from(data)
        data, low_size = data[cls.HEADER.size :], (count * low_bits + 7) // 8
        low, high = (np.frombuffer(part, np.uint8) for part in (data[:low_size], data[low_size : low_size + high_size]))
        return cls(count, low_bits, low, high), data[low_size + high_size :]

    def _value(self, indexes: np.ndarray, places: np.ndarray) -> np.ndarray:
        first = indexes * self.low_bits
        bits = first[:, None] + np.arange(self.low_bits)
        ones = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 if self.low_bits else np.zeros((len(indexes), 0), np.uint8)
        low = (ones.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return ((places - indexes).astype(np.uint64) << np.uint64(self.low_bits)) | low

    def select(self, index: int) -> int:
        """The value at ``index``, found through the counts of set bits before each block."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        block = int(np.searchsorted(self.ranks, index, side="right")) - 1
        start = block * self.BLOCK
        ones = np.flatnonzero(np.unpackbits(self.high[start : start + self.BLOCK], bitorder="little"))
        place = start * 8 + ones[index - self.ranks[block]]
        return int(self._value(np.array([index]), np.array([place]))[0])

    def values(self) -> np.ndarray:
        """All values in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        return self._value(np.arange(self.count), places)


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such tokenizers never merge across the start of a word that follows a
    space, nor between a letter or digit and a full stop, comma or line end. So
    the ids of a text are those of its parts between such places, in order.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        self.max_words = max_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.starts = re.compile(rf"(?= \S)|(?<=[0-9{LETTERS}])(?=[.,\n])")
        self.uneven = re.compile(rf"[^0-9{LETTERS}][.,]|\s\n| (?:\s|$)|\0")
        self.ids: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.dtype.char, x.ids).tobytes() for x in found]

    def _split(self, text: str) -> list[str]:
        if self.uneven.search(text):
            return self.starts.split(text)
        for char in " .,\n":
            text = text.replace(char, f"\0{char}")
        return text.split("\0")

    def batch(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as packed integers; a missing text has none."""
        for text in texts:
            text = text or ""
            if any(token in text for token in self.added):
                yield self._library([text])[0]
                continue
            if len(self.ids) > self.max_words:
                self.ids = dict(islice(self.ids.items(), self.max_words // 2))  # common words came first
            words = self._split(text)
            new = list({word for word in words if word not in self.ids})
            self.ids.update(zip(new, self._library(new)))
            yield b"".join(map(self.ids.__getitem__, words))


@lru_cache(2)
def encoder(path: str, max_words: int = MAX_WORDS) -> WordEncoder:
    """The encoder of a tokenizer file, kept by each Python worker."""
    return WordEncoder(path, max_words)


def pack_file(doc_ids: list[int | None], texts: list[bytes], width: int) -> bytes:
    """One token id file of documents in the given order."""
    absent = [place for place, x in enumerate(doc_ids) if x is None]
    missing = len(absent)
    ends = np.cumsum([len(x) // width for x in texts], dtype=np.uint64)
    ids = np.array([x for x in doc_ids[missing:] if x is not None], np.int64)
    if len(ids) == len(doc_ids) - missing and (ids[1:] >= ids[:-1]).all():  # missing ones come first, the others rise
        magic, smallest = MAGIC, int(ids[0]) if len(ids) else 0
        coded = EliasFano.encode(ids.astype(np.uint64) - np.int64(smallest).astype(np.uint64)).to_bytes()
    else:
        magic, smallest = UNORDERED, 0
        coded = EliasFano.encode(np.array(absent, np.uint64)).to_bytes() + np.array([x or 0 for x in doc_ids], "<i8").tobytes()
    head = HEADER.pack(magic, len(texts), int(ends[-1]), missing, smallest, width)
    return b"".join([head, EliasFano.encode(ends).to_bytes(), coded, *texts])


def unpack_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The document ids, document ends and token ids of a file."""
    magic, count, total, missing, smallest, width = HEADER.unpack_from(data)
    if magic not in (MAGIC, UNORDERED):
        raise ValueError("not a token id file")
    ends, rest = EliasFano.from_buffer(memoryview(data)[HEADER.size :])
    coded, rest = EliasFano.from_buffer(rest)
    if magic == MAGIC:
        doc_ids = [None] * missing + (coded.values() + np.int64(smallest).astype(np.uint64)).astype(np.int64).tolist()
    else:
        doc_ids, rest = np.frombuffer(rest[: 8 * count], "<i8").tolist(), rest[8 * count :]
        for place in coded.values().tolist():
            doc_ids[place] = None
    tokens = np.frombuffer(rest, f"<u{width}")
    if len(tokens) != total or ends.count != count:
        raise ValueError("token id file is cut short")
    return doc_ids, ends.values().astype(np.int64), tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_ids: int = 8_000_000,
    order: str | None = None,
    max_words: int = MAX_WORDS,
) -> None:
    """Encodes the whole ``text`` of every row and writes token id files in ascending order of the column ``order``.

    ``end_id`` follows each document; null and empty texts have only that.
    Without ``order``, rows are in ``doc_id`` order: those with a null
    ``doc_id`` come first, repeated ones follow each other. A
    file takes up to about ``file_ids`` ids, or one longer document. The table
    ``folder/manifest`` names the files of successful tasks in order, so files
    left by lost or repeated tasks are never read. Workers keep the ids of up to
    ``max_words`` words: fewer take less memory and more time.
    """

    ship_package(docs.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number = encoder(tokenizer_path, max_words), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encode.dtype).tobytes()
        ids, texts, size = [], [], 0

        def flush() -> pd.DataFrame:
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tok"
            write_file(f"{folder}/files/{name}", pack_file(ids, texts, encode.dtype.itemsize))
            return pd.DataFrame({"file": [name], "file_ids": [size]})

        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"], encode.batch(batch["text"])):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(tokens + end)
                size += len(texts[-1]) // encode.dtype.itemsize
                if size >= file_ids:
                    yield flush()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    place = F.col(order) if order else F.col("doc_id").cast("long")
    ordered = (
        docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", place.alias("place"))
        .repartitionByRange("place")
        .sortWithinPartitions("place", "text")
        .select("doc_id", "text")
    )
    ordered.mapInPandas(write, "file string, file_ids long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds the document's token ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = manifest.select("file", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("file_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["file"], batch["content"]):
                doc_ids, ends, tokens = unpack_file(data)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                for k in range(0, len(doc_ids), 1000):
                    some = slice(k, k + 1000)
                    ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[some], ends[some])]
                    yield pd.DataFrame({"doc_id": pd.array(doc_ids[some], "Int64"), "place": starts[some], "ids": ids, "file": name})

    schema = "doc_id long, place long, ids binary, file string"
    if manifest.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, ids binary")
    files = spark.read.format("binaryFile").load(f"{folder}/files").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    found = files.mapInPandas(read, schema).join(manifest, "file")
    return found.select("doc_id", (F.col("file_start") + F.col("place")).alias("start"), "ids")


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: the ids before it, its number of ids and their CRC-32."""
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents of ``folder`` as token id files and describes what they hold, read back."""
    files = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return describe_token_files(spark, files)
