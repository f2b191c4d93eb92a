"""Routing landing files to bronze tables and loading them under an error policy.

Two policies: whole-file rejection (one bad record rejects its file) for the
landing area, and row rejection (bad records dropped, the rest loaded) for
upload folders.  Both produce one load-history row per file.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions import ts_literal
from reelstack.sources.delimited import FORMATS, read_delimited, read_positioned
from reelstack.tables import BRONZE_SCHEMAS

HISTORY_COLUMNS = ["file_name", "target_table", "row_count", "rows_loaded", "rows_rejected", "status",
                   "first_error_line", "first_error_column", "file_size", "loaded_at"]
HISTORY_SCHEMA = ("file_name string, target_table string, row_count bigint, rows_loaded bigint, "
                  "rows_rejected bigint, status string, first_error_line bigint, first_error_column string, "
                  "file_size bigint, loaded_at timestamp_ntz, run_id string, file_path string")


@dataclass(frozen=True)
class Route:
    """Files for one bronze table: a glob that limits what is read, then an anchored
    regular expression on the file's base name."""
    table: str
    kind: str
    glob: str
    name_pattern: str


# Landing-area routes.  Title dumps are gzip tab-separated; the rest are CSV.  The
# ratings-site names are anchored so that e.g. genome-tags.csv is not a tags file.
LANDING_ROUTES = (
    Route("title_basics", "tsv", "*title.basics*", r"title\.basics"),
    Route("title_ratings", "tsv", "*title.ratings*", r"title\.ratings"),
    Route("title_principals", "tsv", "*title.principals*", r"title\.principals"),
    Route("name_basics", "tsv", "*name.basics*", r"name\.basics"),
    Route("movies_metadata", "csv", "*movies_metadata*", r"movies_metadata"),
    Route("credits", "csv", "*credits*", r"credits"),
    Route("movies", "csv", "*movies.csv*", r"^(?:.*[_.])?movies\.csv(?:\.gz)?$"),
    Route("ratings", "csv_lines", "*ratings.csv*", r"^(?:.*[_.])?ratings\.csv(?:\.gz)?$"),
    Route("tags", "csv", "*tags.csv*", r"^(?:.*[_.])?tags\.csv(?:\.gz)?$"),
)

# Upload folders: one folder per table, read whole.
UPLOAD_KINDS = {
    "title_basics": "tsv", "title_ratings": "tsv", "title_principals": "tsv", "name_basics": "tsv",
    "movies_metadata": "csv", "credits": "csv", "movies": "csv", "ratings": "csv_lines", "tags": "csv",
    "netflix_titles": "csv",
}


def base_name(path_col) -> F.Column:
    return F.element_at(F.split(path_col, "/"), -1)


def routed_rows(spark: SparkSession, landing: str, route: Route) -> DataFrame:
    """Typed, flagged rows of the landing files that belong to `route`'s table."""
    rows = read_delimited(spark, landing, BRONZE_SCHEMAS[route.table], route.kind, route.glob)
    return rows.where(base_name(F.col("_file")).rlike(route.name_pattern))


def routed_positioned(spark: SparkSession, landing: str, route: Route) -> DataFrame:
    """Text rows with file positions of the landing files that belong to `route`'s table."""
    rows = read_positioned(spark, landing, BRONZE_SCHEMAS[route.table], FORMATS[route.kind], route.glob)
    return rows.where(base_name(F.col("_file")).rlike(route.name_pattern))


def listed_files(spark: SparkSession, path: str, glob: str = "*", name_pattern: str = "") -> DataFrame:
    """(_file, _size) of the files under `path`, from their metadata alone."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .load(path).select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")))
    return files.where(base_name(F.col("_file")).rlike(name_pattern))


def empty_history(files: DataFrame, table: str, now, run_id: str = "") -> DataFrame:
    """History rows of files without any record: nothing to load, and nothing wrong."""
    none = F.lit(0).cast("bigint")
    return files.select(
        base_name(F.col("_file")).alias("file_name"), F.lit(table).alias("target_table"), none.alias("row_count"),
        none.alias("rows_loaded"), none.alias("rows_rejected"), F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("bigint").alias("first_error_line"), F.lit(None).cast("string").alias("first_error_column"),
        F.col("_size").alias("file_size"), ts_literal(now).alias("loaded_at"), F.lit(run_id).alias("run_id"),
        F.col("_file").alias("file_path"))


def load_history(flagged: DataFrame, table: str, policy: str, now, run_id: str = "") -> DataFrame:
    """One row per file: records, loaded, rejected, status and the first error.

    policy ``skip_file``: a file with any bad record loads nothing (SUCCESS or FAILED).
    policy ``continue``: bad records are dropped (SUCCESS, PARTIAL or FAILED).
    """
    bad = F.col("_bad_column").isNotNull()
    # A record's number and its bad column's place as one number: grouping then needs no sort of all records.
    names = F.array(*[F.lit(c) for c in flagged.columns if not c.startswith("_")])
    places = F.size(names) + 1
    first = F.min(F.when(bad, F.col("_record") * places + F.array_position(names, F.col("_bad_column"))))
    per_file = flagged.groupBy("_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(bad).alias("n_bad"), first.alias("first"),
        F.max("_size").alias("file_size"))
    if policy == "skip_file":
        loaded = F.when(F.col("n_bad") == 0, F.col("row_count")).otherwise(F.lit(0))
        status = F.when(F.col("n_bad") == 0, "SUCCESS").otherwise("FAILED")
    else:
        loaded = F.col("row_count") - F.col("n_bad")
        status = (F.when(F.col("n_bad") == 0, "SUCCESS").when(loaded > 0, "PARTIAL").otherwise("FAILED"))
    return per_file.select(
        base_name(F.col("_file")).alias("file_name"), F.lit(table).alias("target_table"),
        "row_count", loaded.cast("bigint").alias("rows_loaded"),
        (F.col("row_count") - loaded).cast("bigint").alias("rows_rejected"), status.alias("status"),
        F.floor(F.col("first") / places).cast("bigint").alias("first_error_line"),
        F.when(F.col("first").isNotNull(), F.element_at(names, F.pmod("first", places).cast("int"))).alias("first_error_column"),
        F.col("file_size").cast("bigint").alias("file_size"), ts_literal(now).alias("loaded_at"),
        F.lit(run_id).alias("run_id"), F.col("_file").alias("file_path"))


def accepted_rows(flagged: DataFrame, policy: str) -> DataFrame:
    """Rows to append to bronze under the policy (declared columns only).

    The list of files is broadcast, so that rows stay where they are read: a join by file would bring each file to one task.
    """
    declared = [c for c in flagged.columns if not c.startswith("_")]
    if policy == "continue":
        return flagged.where(F.col("_bad_column").isNull()).select(*declared)
    clean_files = (flagged.groupBy("_file").agg(F.count_if(F.col("_bad_column").isNotNull()).alias("n_bad"))
                   .where(F.col("n_bad") == 0).select("_file"))
    return flagged.join(F.broadcast(clean_files), "_file", "left_semi").select(*declared)


def new_files(flagged: DataFrame, loaded_history: DataFrame, table: str) -> DataFrame:
    """Drop rows of files this table already has a history row for (offered again: load nothing).

    A file is known by its full path and size: one of the same name elsewhere is another file.  The list of known files is
    broadcast, as in `accepted_rows`.
    """
    seen = loaded_history.where(F.col("target_table") == table).select(
        F.col("file_path").alias("_file"), F.col("file_size").alias("_size")).distinct()
    return flagged.join(F.broadcast(seen), ["_file", "_size"], "left_anti").select(*flagged.columns)


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def route_files(spark: SparkSession, landing: str, routes=LANDING_ROUTES) -> DataFrame:
    """Every (file, target table) pair whose route matches the file's name.

    The listing comes from Spark's binary-file source with the content column
    pruned, so no file is read; a file matching two routes is reported twice.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
               .select("path", "length", "modificationTime"))
    parts = [listing.where(base_name(F.col("path")).rlike(r.name_pattern))
             .select(base_name(F.col("path")).alias("file_name"), F.lit(r.table).alias("target_table"),
                     F.lit(r.kind).alias("format"), F.col("length").alias("file_size"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
             for r in routes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
