"""Web archives (WARC) in Zstandard files with a shared dictionary: writer and validating reader.

An archive starts with a skippable frame that holds the compression dictionary.
Each record follows as one frame, so any record can be read by itself. The reader
also takes archives of other programs, whose dictionary may be compressed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import hash_sample, read_table, ship_package, write_file
from wxroll.session import new_work_dir

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
VERSION = "WARC/1.1"
READABLE_VERSIONS = ("WARC/1.0", VERSION)
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16


def digest(payload: bytes) -> str:
    """The payload digest of WARC headers: SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that refers to the page that has it."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"{VERSION}\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def unpack_record(data: bytes) -> dict:
    """The fields and payload of a record; raises ValueError where headers, lengths or the digest are wrong.

    Only ids that ``pack_record`` wrote give a ``page_id``. The payload is what follows
    the HTTP header, or the whole block of a record without one.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    needed = {"warc-type", "warc-record-id", "warc-date", "content-length"}
    if not found or version not in READABLE_VERSIONS or not needed <= fields.keys():
        raise ValueError("record without a valid WARC header")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} has a wrong length")
    http, payload = b"", rest[:-4]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    size = next((int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(payload))
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    kind, (method, _, said) = fields["warc-type"], fields.get("warc-payload-digest", "").partition(":")
    if kind == "response" and (size != len(payload) or method.lower() == "sha1" and said != digest(payload)):
        raise ValueError(f"record {fields['warc-record-id']} has a damaged payload")
    return {
        "record_id": fields["warc-record-id"],
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": page("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": said if kind == "revisit" else digest(payload),
        "payload": None if kind == "revisit" else payload,
    }


def read_frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive, decoded frame by frame with the dictionary in its leading frame."""
    at, dictionary = 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        content = data[8:at]
        if content.startswith(FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(data):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            chunk = data[at : at + CHUNK]
            if not chunk:
                raise ValueError("archive ends within a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, samples: int = 400, sample_chars: int = 8000, size: int = 32_768) -> bytes:
    """A compression dictionary from the beginnings of at most ``samples`` pages; empty where these are too few."""
    some = hash_sample(pages.where("html is not null").select("html"), "html", samples).distinct()
    texts = [row.html.encode() for row in some.select(F.substring("html", 1, sample_chars).alias("html")).collect()]
    if len(texts) < 50 or sum(map(len, texts)) < 10 * size:
        return b""
    return zstandard.train_dictionary(size, texts).as_bytes()


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the smallest ``page_id`` with the same payload, for every other page that has it.

    Payloads under ``min_bytes`` are never shared. Rows that repeat the
    smallest ``page_id`` stay responses; a page without an id is a revisit if
    any page with an id has its payload.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    large = keyed.where(F.octet_length("html") >= min_bytes)
    first = large.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    repeats = large.select("page_id", "sha1").join(first.drop("n"), "sha1").where("not page_id <=> refers_to").distinct()
    repeats = repeats.select(F.col("page_id").alias("repeat_id"), F.col("sha1").alias("repeat_sha1"), "refers_to")
    same = keyed["page_id"].eqNullSafe(repeats["repeat_id"]) & (keyed["sha1"] == repeats["repeat_sha1"])
    return keyed.join(repeats, same, "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z", file_bytes: int = 64 << 20) -> None:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``; a null page is empty).

    Archives take records up to about ``file_bytes`` before compression.
    ``folder/manifest`` names those of successful tasks.
    """
    ship_package(pages.sparkSession)
    dictionary = train_dictionary(pages)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        frames, size = [lead], 0

        def flush() -> pd.DataFrame:
            name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
            write_file(f"{folder}/files/{name}", b"".join(frames))
            return pd.DataFrame({"file": [name], "records": [len(frames) - 1]})

        whole = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                record = pack_record(whole(page_id), url, html.encode(), whole(refers_to), date)
                frames.append(encoder.compress(record))
                size += len(record)
                if size >= file_bytes:
                    yield flush()
                    frames, size = [lead], 0
        if size:
            yield flush()

    text = [F.col(name).cast("string").alias(name) for name in ("page_id", "url", "html", "refers_to")]
    marked = mark_revisits(pages, min_revisit_bytes).select(*text)
    marked.mapInPandas(write, "file string, records long").write.parquet(f"{folder}/manifest")


def read_archive_files(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives at ``path`` (a file, folder or glob), each validated, and the name of their ``file``.

    A revisit's ``payload_bytes`` and ``payload_digest`` describe the full
    payload, which the page in ``refers_to`` has. ``payload`` is left out unless
    ``payloads`` is set.
    """
    ship_package(spark)
    columns = ["record_id string", "page_id long", "url string", "record_type string", "refers_to long", "payload_bytes long", "payload_digest string"]
    columns += ["payload binary"] * payloads

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(rows: list[dict]) -> pd.DataFrame:
            ids = {name: "Int64" for name in ("page_id", "refers_to")}
            return pd.DataFrame(rows, columns=[*(c.split()[0] for c in columns), "file"]).astype(ids)

        for batch in batches:
            for name, data in zip(batch["file"], batch["content"]):
                rows = []
                for frame in read_frames(data):
                    rows.append(unpack_record(frame) | {"file": name})
                    if not payloads:
                        del rows[-1]["payload"]
                    if len(rows) == 500:
                        yield table(rows)
                        rows = []
                yield table(rows)

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInPandas(read, ", ".join([*columns, "file string"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``folder`` that the manifest of ``write_archives`` names."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    if manifest.isEmpty():
        # There is no folder of files then; this reads nothing and has the same columns.
        return read_archive_files(spark, f"{folder}/manifest", payloads).limit(0).drop("file")
    return read_archive_files(spark, f"{folder}/files", payloads).join(manifest, "file", "left_semi").drop("file")


def run_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page of ``folder`` and lists the records read back."""
    archives = new_work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
