"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Iterator
from functools import wraps

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from reelstack.session import scratch_path

#: Bytes of rows that a Python worker gets at once, about.
BATCH_BYTES = 4 << 20


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once and read it back.

    Later steps then see the same rows however often they read them, a lost executor costs
    no recomputation of what came before, and Spark knows the table's true size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like `staged`, but dealt into buckets by `key`, so that joins on it do not move the table."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files lie outside the warehouse and stay
    return table


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, for tasks that write or read files of their own, and its path there."""
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def unused(df: DataFrame, name: str) -> str:
    """`name`, or a longer one if `df` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python workers in batches of `BATCH_BYTES`, unless the session names another size.

    Otherwise a batch is 10,000 rows, however long their texts, and is held by the executor and by the worker.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def give_back_memory() -> None:
    """Return to the system what a finished task held.

    Spark keeps Python workers for later tasks, and their allocators keep the memory of the largest one.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)


def tidy(task):
    """A generator function for a task's batches that gives back its memory when it ends."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            give_back_memory()
    return run
