"""Tables and files of the corpus operators."""

from __future__ import annotations

import re
import shutil
import tempfile
from pathlib import Path

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_shipped: set[str] = set()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written_order() -> Column:
    """Sorts the rows of a Parquet table that Spark wrote as they were written: by task, file and row."""
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    return F.struct(task.alias("task"), name.alias("file"), F.col("_metadata.row_index").alias("row"))


def write_file(uri: str, data: bytes) -> None:
    """Writes one file to shared storage from inside a task; ``uri`` is a path or a file, hdfs, s3 or gs address."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri))
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        out.write(data)


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the application's Python workers once, so that functions in tasks can import it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells documents apart where ids are missing or repeated."""
    return F.concat_ws(":", F.col(doc_id).cast("string"), F.xxhash64(doc_id, text))


def hash_sample(rows: DataFrame, column: str, size: int) -> DataFrame:
    """About the ``size`` rows with the smallest hashes of ``column``; only hashes pass through the driver."""
    hashed = rows.withColumn("_hash", F.xxhash64(column))
    last = hashed.select("_hash").orderBy("_hash").limit(size).agg(F.max("_hash")).first()[0]
    return hashed.where(F.col("_hash") <= F.lit(last)).drop("_hash")
