"""Small helpers that the training-data operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.tables import new_folder, stored

WHITE_SPACE = r"[\x20\x09-\x0D]"
TEXTS_AT_ONCE = 64

__all__ = [
    "free_name", "new_file_folder", "new_folder", "open_filesystem", "read", "stored", "text_or_empty", "texts_of", "tokenizer_file",
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def new_file_folder(spark: SparkSession, purpose: str) -> str:
    """Like ``new_folder``, as a full URI that tasks can open with ``open_filesystem``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(new_folder(spark, purpose))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().toString()


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def text_or_empty(column: str = "text") -> F.Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[str | None]:
    """The texts of a batch, of which only a few at a time are held as Python strings."""
    for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
        yield from batch.column(column).slice(at, TEXTS_AT_ONCE).to_pylist()


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
