"""Batch loads of landing and upload folders into bronze tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.sources.delimited import FORMATS, number_records, read_positioned, typed_rows
from reelstack.sources.landing import (
    HISTORY_SCHEMA, LANDING_ROUTES, UPLOAD_KINDS, accepted_rows, empty_history, listed_files, load_history, new_files,
    routed_positioned,
)
from reelstack.storage import TableStore
from reelstack.tables import BRONZE_SCHEMAS

HISTORY_TABLE = "load_history"


def bronze_name(table: str) -> str:
    return f"bronze_{table}"


def read_bronze(store: TableStore, table: str) -> DataFrame:
    """The rows of all finished loads of `table`.

    Rows carry the id of the load that wrote them and count once its history is written, so
    what a stopped load left behind is never seen, and its files are loaded by the next one.
    """
    finished = read_history(store).where(F.col("target_table") == table).select(F.col("run_id").alias("_run")).distinct()
    rows = store.read_appended(bronze_name(table), f"{BRONZE_SCHEMAS[table]}, _run string")
    return rows.join(finished, "_run", "left_semi").drop("_run")


def read_history(store: TableStore) -> DataFrame:
    return store.read_appended(HISTORY_TABLE, HISTORY_SCHEMA)


def _load(store: TableStore, files: DataFrame, positioned: DataFrame, table: str, policy: str, now, run_id: str) -> None:
    """Stage the parsed rows, then append the accepted rows and one history row per file.

    Files are parsed once, into a staged Parquet table (which also cuts the
    lineage); record numbers, typing, the history and the accepted rows are all
    derived from it.  The history, written last, makes the load's rows count.
    `files` is listed before the rows are read: a listed file without rows is empty,
    and one that arrives in between is known by its rows.
    """
    known = read_history(store)
    fresh = new_files(positioned, known, table)
    staging = f"{store.root}/_staging/{run_id}/{table}"
    fresh.write.mode("overwrite").parquet(staging)
    staged = store.spark.read.parquet(staging)
    flagged = typed_rows(number_records(staged), BRONZE_SCHEMAS[table])
    empty = new_files(files, known, table).join(staged.select("_file").distinct(), "_file", "left_anti")
    history = load_history(flagged, table, policy, now, run_id).unionByName(empty_history(empty, table, now, run_id))
    store.append(bronze_name(table), accepted_rows(flagged, policy).withColumn("_run", F.lit(run_id)))
    store.append(HISTORY_TABLE, history)


def run_history(store: TableStore, run_id: str) -> DataFrame:
    """The history rows one load run wrote."""
    return read_history(store).where(F.col("run_id") == run_id).drop("run_id", "file_path")


def land_files(spark: SparkSession, landing: str, store: TableStore, now, tables=None) -> DataFrame:
    """Load every routed landing file under whole-file rejection; returns this run's history.

    A file already in the history is skipped, so offering it again loads nothing.
    """
    run_id = uuid.uuid4().hex
    for route in LANDING_ROUTES:
        if tables is None or route.table in tables:
            files = listed_files(spark, landing, route.glob, route.name_pattern)
            _load(store, files, routed_positioned(spark, landing, route), route.table, "skip_file", now, run_id)
    return run_history(store, run_id)


def ingest_uploads(spark: SparkSession, uploads: str, store: TableStore, now, tables=None) -> DataFrame:
    """Load whatever sits in the per-table upload folders, dropping bad rows; returns the history.

    Files already in the history are skipped.  Input files are never deleted here:
    removing processed uploads is left to the storage's lifecycle rules.
    """
    run_id = uuid.uuid4().hex
    for table in [t for t in UPLOAD_KINDS if tables is None or t in tables]:
        folder = f"{uploads.rstrip('/')}/{table}"
        files = listed_files(spark, folder)
        positioned = read_positioned(spark, folder, BRONZE_SCHEMAS[table], FORMATS[UPLOAD_KINDS[table]])
        _load(store, files, positioned, table, "continue", now, run_id)
    return run_history(store, run_id)
