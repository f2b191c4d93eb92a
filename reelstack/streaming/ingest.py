"""Auto-ingest: keep bronze tables current as landing files arrive.

One file-source stream per bronze table reads only that table's files (glob plus
an anchored name rule).  Each micro-batch holds whole files; it is loaded under
whole-file rejection and written to a folder named by the batch id, so a
replayed batch rewrites the same files instead of appending twice.  The stream's
checkpoint records which files were consumed, so a restart loads only new files
and files present before the first start are loaded too.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.sources.delimited import (
    FORMATS, configure_reader, text_schema, typed_rows, with_file_columns, with_records,
)
from reelstack.sources.landing import (HISTORY_SCHEMA, LANDING_ROUTES, Route, accepted_rows, base_name, empty_history,
                                       listed_files, load_history)
from reelstack.tables import BRONZE_SCHEMAS


def _batch_loader(route: Route, out_root: str, now):
    schema = BRONZE_SCHEMAS[route.table]

    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(base_name(F.col("_file")).rlike(route.name_pattern))
        if files.isEmpty():
            return
        flagged = typed_rows(with_records(files), schema)
        history = load_history(flagged, route.table, "skip_file", now, f"{route.table}-{batch_id}")
        rows = accepted_rows(flagged, "skip_file")
        rows.write.mode("overwrite").parquet(f"{out_root}/bronze_{route.table}/batch={batch_id}")
        history.write.mode("overwrite").parquet(f"{out_root}/load_history/table={route.table}/batch={batch_id}")
    return load


def auto_ingest(spark: SparkSession, landing: str, out_root: str, checkpoint_root: str, now,
                routes=LANDING_ROUTES, available_now: bool = True, wait: bool = True):
    """Start one stream per route; with `available_now`, process what has landed and stop."""
    queries = []
    for route in routes:
        fmt = FORMATS[route.kind]
        # As batch loads do, so that files in sub-folders are found.
        reader = configure_reader(spark.readStream.schema(text_schema(BRONZE_SCHEMAS[route.table])), fmt, route.glob)
        stream = with_file_columns(reader.option("recursiveFileLookup", "true").csv(landing), BRONZE_SCHEMAS[route.table])
        writer = (stream.writeStream.foreachBatch(_batch_loader(route, out_root, now))
                  .option("checkpointLocation", f"{checkpoint_root}/{route.table}")
                  .queryName(f"auto_ingest_{route.table}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
        queries.append(writer.start())
    if wait:
        for q in queries:
            q.awaitTermination()
        _record_empty_files(spark, landing, out_root, now, routes)
    return queries


def _record_empty_files(spark: SparkSession, landing: str, out_root: str, now, routes) -> None:
    """Write the load history of files that hold no record, which the streams never show.

    Files without history are few: these, and those that landed just now.  They are read again to tell them apart.
    Files of no bytes at all are missing from Spark's own listing and get no history.
    """
    listed = reduce(DataFrame.unionByName, [listed_files(spark, landing, r.glob, r.name_pattern).withColumn("target_table", F.lit(r.table))
                                            for r in routes])
    known = ingest_history(spark, out_root).select(F.col("file_path").alias("_file"), "target_table")
    missing = listed.join(known, ["_file", "target_table"], "left_anti").select(*listed.columns).collect()
    for route in routes:
        files = [f for f in missing if f["target_table"] == route.table]
        if files:
            reader = configure_reader(spark.read.schema(text_schema(BRONZE_SCHEMAS[route.table])), FORMATS[route.kind], "*")
            filled = with_file_columns(reader.csv([f["_file"] for f in files]), BRONZE_SCHEMAS[route.table]).select("_file").distinct()
            empty = spark.createDataFrame(files, listed.schema).join(filled, "_file", "left_anti")
            run = f"{route.table}-empty-{uuid.uuid4().hex}"
            empty_history(empty, route.table, now, run).write.parquet(f"{out_root}/load_history/table={route.table}/batch={run}")


def ingested_rows(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """The bronze rows auto-ingest has appended for `table`."""
    path = f"{out_root}/bronze_{table}"
    spark.createDataFrame([], BRONZE_SCHEMAS[table]).write.mode("ignore").parquet(f"{path}/batch=-1")
    return spark.read.schema(BRONZE_SCHEMAS[table]).parquet(path)


def ingest_history(spark: SparkSession, out_root: str) -> DataFrame:
    """All load-history rows auto-ingest has written."""
    path = f"{out_root}/load_history"
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(f"{path}/table=none/batch=-1")
    return spark.read.parquet(path).select(*[c.split(" ")[0] for c in HISTORY_SCHEMA.split(", ")])


def ingest_summary(history: DataFrame) -> DataFrame:
    """Per target table: accepted files, rejected files and rows loaded."""
    return history.groupBy("target_table").agg(
        F.count_if(F.col("status") == "SUCCESS").alias("files_loaded"),
        F.count_if(F.col("status") == "FAILED").alias("files_rejected"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"))
