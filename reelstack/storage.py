"""Table storage for the pipeline's maintained tables.

A keyed table is a row of immutable versions.  Its files are written first; a small entry in the table's log
(``<root>/_versions/<name>/<number>.json``) then makes them current.  An entry is created complete and only if its
number is still free, so of two writers that started from the same version one must start again from the other's.  A
rewrite never overwrites the files that a plan is reading, and a failed write leaves the previous version current.
Append-only tables (logs) are plain Parquet appends.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstack.session import checkpoint_root, scratch_path

#: Rows that one part of a table kept in parts holds, about.
PART_ROWS = 1_000_000


class _Log:
    """Numbered entries of one folder, each written whole and at most once.

    Needs a file system that renames atomically and refuses to rename over an existing file, as HDFS does; on a local disk a
    hard link does the same.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = self._folder.getFileSystem(self._conf)

    def _file(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def exists(self) -> bool:
        return self._fs.exists(self._folder)

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest entry; (0, {}) before the first."""
        if not self.exists():
            return 0, {}
        names = [f.getPath().getName() for f in self._fs.listStatus(self._folder)]
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()]
        if not numbers:
            return 0, {}
        stream = self._fs.open(self._file(f"{max(numbers):08d}.json"))
        try:
            return max(numbers), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, content: dict) -> bool:
        """Create the entry; False if another writer has taken its number."""
        self._fs.mkdirs(self._folder)
        draft, final = self._file(f"draft-{uuid.uuid4().hex}"), self._file(f"{number:08d}.json")
        if self._fs.getScheme() == "file":
            draft, final = (urlparse(p.toString()).path for p in (draft, final))
            with open(draft, "w") as f:
                json.dump(content, f)
            try:
                os.link(draft, final)
            except FileExistsError:
                return False
            finally:
                os.unlink(draft)
            return True
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        plain = self._jvm.org.apache.hadoop.fs.Options.Rename.NONE
        options = self._jvm.java.lang.reflect.Array.newInstance(plain.getClass(), 1)
        options[0] = plain
        try:
            self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self._conf).rename(draft, final, options)
        except Exception:
            if not self._fs.exists(final):
                raise
            self._fs.delete(draft, False)
            return False
        return True


def _part(keys: Sequence[str], split: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(split)).cast("int")


class TableStore:
    """Versioned and append-only Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")

    # -- versioned tables -------------------------------------------------------------------
    def _log(self, name: str) -> _Log:
        return _Log(self.spark, f"{self.root}/_versions/{name}")

    def holds_batch(self, name: str, writer: str, batch: int) -> bool:
        """Whether `writer`, which numbers its batches upwards, has committed this one to `name` already."""
        return batch <= self._log(name).latest()[1].get("batches", {}).get(writer, -1)

    def exists(self, name: str) -> bool:
        return self._log(name).latest()[0] > 0

    def _at(self, entry: dict, name: str, schema: StructType | str | None) -> DataFrame:
        if entry:
            return self.spark.read.parquet(*(entry["parts"].values() if "parts" in entry else [entry["path"]]))
        if schema is None:
            raise FileNotFoundError(name)
        return self.spark.createDataFrame([], schema)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The current version of `name`; an empty table of `schema` when none exists."""
        return self._at(self._log(name).latest()[1], name, schema)

    def _write(self, name: str, df: DataFrame) -> str:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def commit(self, name: str, df: DataFrame) -> DataFrame:
        """Make `df` the current version of `name`, whatever it was before, and return it as written.

        For tables made anew each time.  A result that builds on the current version belongs in `update`.
        """
        log, path = self._log(name), self._write(name, df)
        while True:
            number, entry = log.latest()
            if log.add(number + 1, {"path": path, "batches": entry.get("batches", {})}):
                return self.spark.read.parquet(path)

    def update(self, name: str, schema: StructType | str, change: Callable[[DataFrame], DataFrame | None],
               writer: str | None = None, batch: int | None = None) -> DataFrame:
        """Make ``change(current version)`` the next version of `name` and return it as written.

        If another writer commits first, `change` runs again on that version, so no update is lost.  If it returns None the
        table stays as it is.  A stream names itself and its batch; a batch that is in the table already changes nothing.
        """
        log = self._log(name)
        while True:
            number, entry = log.latest()
            batches = entry.get("batches", {})
            if writer is not None and batch <= batches.get(writer, -1):
                return self._at(entry, name, schema)
            changed = change(self._at(entry, name, schema))
            if changed is None:
                return self._at(entry, name, schema)
            path = self._write(name, changed)
            if log.add(number + 1, {"path": path, "batches": batches | ({writer: batch} if writer else {})}):
                return self.spark.read.parquet(path)

    def put_rows(self, name: str, schema: StructType | str, keys: Sequence[str], change: Callable[[DataFrame], DataFrame],
                 part_rows: int = PART_ROWS, writer: str | None = None, batch: int | None = None) -> DataFrame:
        """Put the rows of ``change(current version)`` in the place of those with equal keys, and return them.

        `change` gives the table's columns, and others if the caller wants them back; each key at most once, and none null.
        The table is kept in parts by a hash of its keys, and only the parts that get rows are written again.  Without rows
        the version stays.  A table that was written whole, or has outgrown its parts, is divided anew.  A stream names itself and
        its batch, as in `update`.
        """
        checkpoint_root(self.spark)
        log = self._log(name)
        while True:
            number, entry = log.latest()
            current, batches = self._at(entry, name, schema), entry.get("batches", {})
            if writer is not None and batch <= batches.get(writer, -1):
                return self._at({}, name, schema)
            rows = change(current).checkpoint()
            given = rows.count()
            if not given:
                return rows
            parts, split = entry.get("parts", {}), entry.get("split", 0)
            needed = (current.count() + given) // part_rows + 1
            if needed > 4 * split:
                split, kept, old = needed, {}, current
            else:
                touched = {str(r[0]) for r in rows.select(_part(keys, split)).distinct().collect()}
                kept = {part: path for part, path in parts.items() if part not in touched}
                old = self._at({"parts": {p: parts[p] for p in touched & parts.keys()}} if touched & parts.keys() else {},
                               name, current.schema)
            path = f"{self.root}/{name}/{uuid.uuid4().hex}"
            (old.join(rows.select(*keys), list(keys), "left_anti").select(current.columns).unionByName(rows.select(current.columns))
             .withColumn("_part", _part(keys, split)).repartition("_part").write.partitionBy("_part").parquet(path))
            written = {str(r[0]): f"{path}/_part={r[0]}" for r in self.spark.read.parquet(path).select("_part").distinct().collect()}
            if log.add(number + 1, {"parts": kept | written, "split": split,
                                    "batches": batches | ({writer: batch} if writer else {})}):
                return rows

    # -- append-only tables -----------------------------------------------------------------
    def append_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows in a folder of their own, so that several writers can append at once."""
        df.write.parquet(f"{self.append_path(name)}/{uuid.uuid4().hex}")

    def appended(self, name: str) -> DataFrame | None:
        """All rows appended to `name`; None before the first append."""
        if _Log(self.spark, self.append_path(name)).exists():
            return self.spark.read.option("recursiveFileLookup", "true").parquet(self.append_path(name))

    def read_appended(self, name: str, schema: StructType | str) -> DataFrame:
        """All rows appended to `name` (an empty table of `schema` before the first append)."""
        if not _Log(self.spark, self.append_path(name)).exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.append_path(name))
