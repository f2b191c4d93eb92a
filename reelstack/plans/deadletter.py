"""Dead-letter queues: rows the pipeline could not use, kept with a reason.

Quarantine copies rows and leaves the source untouched.  Queue ids are content
hashes of the source, the rule, the rejected row and its occurrence number
among identical rows, so a repeated sweep produces the same ids and appending
only rows whose id is not queued yet adds nothing the second time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstack.functions import hour_boundaries, ts_literal, whole_number
from reelstack.operators.copies import expand_copies

INGESTION_SCHEMA = (
    "dlq_id string, source_stage string, file_name string, target_table string, error_code string, "
    "error_message string, error_line_number bigint, error_column_name string, rejected_record string, "
    "pipe_name string, failure_timestamp timestamp_ntz, reprocessed boolean, reprocessed_at timestamp_ntz, "
    "reprocess_attempt bigint")
TRANSFORMATION_SCHEMA = (
    "dlq_id string, source_table string, target_table string, transformation_step string, failure_reason string, "
    "rejected_record string, primary_key_value string, failure_timestamp timestamp_ntz, reprocessed boolean, "
    "reprocessed_at timestamp_ntz")
CDC_SCHEMA = (
    "dlq_id string, stream_name string, target_table string, cdc_action string, error_code string, "
    "error_message string, rejected_record string, primary_key_value string, failure_timestamp timestamp_ntz, "
    "retry_count bigint, max_retries bigint, reprocessed boolean, reprocessed_at timestamp_ntz")
DQ_SCHEMA = (
    "dlq_id string, source_table string, test_name string, test_category string, failure_reason string, "
    "rejected_record string, primary_key_value string, failure_timestamp timestamp_ntz, resolved boolean, "
    "resolved_at timestamp_ntz, resolved_by string")

QUEUES = ("INGESTION", "TRANSFORMATION", "CDC", "DATA_QUALITY")
CDC_SCHEMA_COLUMNS = [c.split(" ")[0] for c in CDC_SCHEMA.split(", ")]


def _dt_(now) -> _dt.datetime:
    return now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))


def _occurrences(rows: DataFrame) -> DataFrame:
    """Number identical rows 1..k (``__occ``) via one grouped count, so duplicates get distinct ids."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__k"))
    return expand_copies(counted, "__k", "__occ").drop("__k")


def _queue_id(*parts) -> Column:
    return F.sha2(F.concat_ws("␟", *[F.coalesce(p.cast("string"), F.lit("␀")) for p in parts]), 256)


def transformation_rows(rows: DataFrame, source_table: str, target_table: str, step: str,
                        reason: Column, key: Column, now) -> DataFrame:
    """Transformation-queue rows for `rows`, one per row (repeats included)."""
    staged = rows.select(reason.alias("failure_reason"), F.to_json(F.struct(*rows.columns)).alias("rejected_record"),
                         key.alias("primary_key_value"))
    numbered = _occurrences(staged)
    return numbered.select(
        _queue_id(F.lit(source_table), F.lit(step), F.col("rejected_record"), F.col("failure_reason"),
                  F.col("__occ")).alias("dlq_id"),
        F.lit(source_table).alias("source_table"), F.lit(target_table).alias("target_table"),
        F.lit(step).alias("transformation_step"), "failure_reason", "rejected_record", "primary_key_value",
        ts_literal(now).alias("failure_timestamp"), F.lit(False).alias("reprocessed"),
        F.lit(None).cast("timestamp_ntz").alias("reprocessed_at"))


def dq_rows(rows: DataFrame, source_table: str, test_name: str, category: str, reason: Column,
            record: Column, key: Column, now) -> DataFrame:
    """Data-quality-queue rows for `rows`, one per row (repeats included)."""
    staged = rows.select(reason.alias("failure_reason"), record.alias("rejected_record"),
                         key.alias("primary_key_value"))
    numbered = _occurrences(staged)
    return numbered.select(
        _queue_id(F.lit(source_table), F.lit(test_name), F.col("rejected_record"), F.col("failure_reason"),
                  F.col("__occ")).alias("dlq_id"),
        F.lit(source_table).alias("source_table"), F.lit(test_name).alias("test_name"),
        F.lit(category).alias("test_category"), "failure_reason", "rejected_record", "primary_key_value",
        ts_literal(now).alias("failure_timestamp"), F.lit(False).alias("resolved"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"), F.lit(None).cast("string").alias("resolved_by"))


def quarantine_metadata(metadata: DataFrame, now) -> DataFrame:
    """Catalogue rows the cleaning drops: non-numeric id, null title, or a null id with a title."""
    numeric = whole_number("id").isNotNull()
    bad = metadata.where(~numeric | F.col("title").isNull())
    reason = (F.when(F.col("id").isNotNull() & ~numeric, F.concat(F.lit("Non-numeric ID: "), F.col("id")))
              .when(F.col("title").isNull(), F.lit("NULL title"))
              .otherwise(F.lit("Unknown failure")))
    return transformation_rows(bad, "BRONZE_API_KAGGLE2.MOVIES_METADATA", "SILVER.MOVIES_METADATA",
                               "TRY_CAST(ID AS NUMBER)", reason, F.coalesce(F.col("id"), F.lit("NULL")), now)


def quarantine_imdb(basics: DataFrame, now) -> DataFrame:
    """Title rows of any type lacking a key, a title or a start year."""
    bad = basics.where(F.col("tconst").isNull() | F.col("primarytitle").isNull() | F.col("startyear").isNull())
    reason = (F.when(F.col("tconst").isNull(), "NULL TCONST").when(F.col("primarytitle").isNull(), "NULL title")
              .otherwise("NULL STARTYEAR"))
    return transformation_rows(bad, "BRONZE_API_IMDB.TITLE_BASICS", "SILVER.IMDB_MOVIES",
                               "TITLETYPE filter + STARTYEAR NOT NULL", reason,
                               F.coalesce(F.col("tconst"), F.lit("NULL")), now)


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows whose movie does not exist (null movie_id included).

    The orphan key set is found from distinct rating keys first; the ratings are
    then semi-joined to it, which adaptive execution broadcasts when that set is
    small, so the large table is not shuffled on its skewed key.
    """
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    orphan_keys = (ratings.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
                   .join(known, "movie_id", "left_anti"))
    return (ratings.join(orphan_keys, "movie_id", "left_semi")
            .unionByName(ratings.where(F.col("movie_id").isNull())))


def quarantine_orphans(ratings: DataFrame, movies: DataFrame, now) -> DataFrame:
    """Ratings that reference no movie, keyed ``user_id:movie_id``."""
    rows = orphan_ratings(ratings, movies)
    reason = F.concat(F.lit("MOVIE_ID "), F.col("movie_id").cast("string"), F.lit(" does not exist in MOVIES table"))
    record = F.to_json(F.struct(F.col("user_id").alias("USER_ID"), F.col("movie_id").alias("MOVIE_ID"),
                                F.col("rating").alias("RATING"), F.col("rating_timestamp").alias("TIMESTAMP")))
    key = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("movie_id").cast("string"))
    return dq_rows(rows, "BRONZE_API_MOVIE_LENS.RATINGS", "referential_integrity", "REFERENTIAL", reason, record,
                   key, now)


def quarantine_out_of_range(title_ratings: DataFrame, now, lo: float = 1.0, hi: float = 10.0) -> DataFrame:
    """IMDb rating rows outside [lo, hi]; a null rating is not rejected."""
    rows = title_ratings.where((F.col("averagerating") < lo) | (F.col("averagerating") > hi))
    reason = F.concat(F.lit("AVERAGERATING "), F.col("averagerating").cast("decimal(38,1)").cast("string"),
                      F.lit(" outside valid range 1.0-10.0"))
    record = F.to_json(F.struct(F.col("tconst").alias("TCONST"), F.col("averagerating").alias("AVERAGERATING"),
                                F.col("numvotes").alias("NUMVOTES")))
    return dq_rows(rows, "BRONZE_API_IMDB.TITLE_RATINGS", "range_check", "RANGE", reason, record, F.col("tconst"),
                   now)


def new_rows(candidates: DataFrame, queue: DataFrame) -> DataFrame:
    """Candidates whose dlq_id is not in the queue yet."""
    return candidates.join(queue.select("dlq_id"), "dlq_id", "left_anti")


def capture_copy_errors(history: DataFrame, target_table: str, stage: str, pipe_name: str, now) -> DataFrame:
    """Ingestion-queue rows for the table's FAILED or PARTIAL loads of the last hour."""
    since = ts_literal(_dt_(now) - _dt.timedelta(hours=1))
    failed = history.where((F.col("target_table") == target_table) & F.col("status").isin("FAILED", "PARTIAL")
                           & (F.col("loaded_at") >= since) & (F.col("loaded_at") <= ts_literal(now)))
    message = F.concat(F.lit("Load "), F.col("status"), F.lit(": first bad value in column "),
                       F.coalesce(F.col("first_error_column"), F.lit("?")), F.lit(" at record "),
                       F.coalesce(F.col("first_error_line").cast("string"), F.lit("?")))
    return failed.select(
        _queue_id(F.col("file_name"), F.col("target_table"), F.col("first_error_line"),
                  F.col("first_error_column")).alias("dlq_id"),
        F.lit(stage).alias("source_stage"), "file_name", "target_table",
        message.alias("error_message"),
        F.col("first_error_line").alias("error_line_number"),
        F.col("first_error_column").alias("error_column_name"),
        F.lit(pipe_name).alias("pipe_name"), ts_literal(now).alias("failure_timestamp"),
        F.lit(False).alias("reprocessed"), F.lit(0).cast("bigint").alias("reprocess_attempt"))


def reprocess_ingestion(queue: DataFrame, target_table: str, now, max_attempts: int = 3) -> DataFrame:
    """The table's pending rows with fewer than `max_attempts` attempts: reprocessed, stamped,
    attempt + 1.  Only flags change; nothing is loaded again."""
    due = ((F.col("target_table") == target_table) & ~F.col("reprocessed")
           & (F.col("reprocess_attempt") < max_attempts))
    return queue.withColumns({
        "reprocessed": F.when(due, F.lit(True)).otherwise(F.col("reprocessed")),
        "reprocessed_at": F.when(due, ts_literal(now)).otherwise(F.col("reprocessed_at")),
        "reprocess_attempt": F.when(due, F.col("reprocess_attempt") + 1).otherwise(F.col("reprocess_attempt")),
    })


def reprocess_cdc(queue: DataFrame, now) -> DataFrame:
    """Pending rows below their retry limit: retry + 1, stamped, and reprocessed once the new
    count reaches the limit.  All conditions read the old values (one projection)."""
    due = ~F.col("reprocessed") & (F.col("retry_count") < F.col("max_retries"))
    return queue.withColumns({
        "retry_count": F.when(due, F.col("retry_count") + 1).otherwise(F.col("retry_count")),
        "reprocessed_at": F.when(due, ts_literal(now)).otherwise(F.col("reprocessed_at")),
        "reprocessed": F.when(due, F.col("retry_count") + 1 >= F.col("max_retries")).otherwise(F.col("reprocessed")),
    })


def cdc_failure_row(spark, stream_name: str, target_table: str, action: str, code: str, message: str, now,
                    record: str | None = None, key: str | None = None) -> DataFrame:
    """One CDC-queue row for a failed merge (retry 0 of 3, pending)."""
    df = spark.createDataFrame(
        [(stream_name, target_table, action, code, message, record, key, _dt_(now), 0, 3, False, None)],
        CDC_SCHEMA.replace("dlq_id string, ", ""))
    return df.select(_queue_id(F.col("stream_name"), F.col("error_code"), F.col("error_message"),
                               F.col("failure_timestamp")).alias("dlq_id"), *df.columns)


def dlq_summary(ingestion: DataFrame, transformation: DataFrame, cdc: DataFrame, dq: DataFrame) -> DataFrame:
    """Always four rows: per queue, total, pending, resolved and latest failure time."""
    def one(df, name, flag):
        return df.agg(F.lit(name).alias("dlq_category"), F.count(F.lit(1)).alias("total_failures"),
                      F.count_if(~F.col(flag)).alias("pending"), F.count_if(F.col(flag)).alias("resolved"),
                      F.max("failure_timestamp").alias("last_failure"))
    return (one(ingestion, "INGESTION", "reprocessed").unionByName(one(transformation, "TRANSFORMATION", "reprocessed"))
            .unionByName(one(cdc, "CDC", "reprocessed")).unionByName(one(dq, "DATA_QUALITY", "resolved")))


def dlq_recent_failures(ingestion, transformation, cdc, dq, now) -> DataFrame:
    """All queue rows of the last 24 hours, newest first."""
    since = ts_literal(_dt_(now) - _dt.timedelta(hours=24))

    def part(df, name, table, reason, flag):
        return df.select("dlq_id", F.lit(name).alias("category"), F.col(table).alias("affected_table"),
                         F.col(reason).alias("reason"), "failure_timestamp", F.col(flag).alias("reprocessed"))
    rows = (part(ingestion, "INGESTION", "target_table", "error_message", "reprocessed")
            .unionByName(part(transformation, "TRANSFORMATION", "target_table", "failure_reason", "reprocessed"))
            .unionByName(part(cdc, "CDC", "target_table", "error_message", "reprocessed"))
            .unionByName(part(dq, "DATA_QUALITY", "source_table", "failure_reason", "resolved")))
    return rows.where(F.col("failure_timestamp") >= since).orderBy(F.col("failure_timestamp").desc(), "dlq_id")


def dlq_aging(ingestion: DataFrame, cdc: DataFrame, now, hours: int = 24) -> DataFrame:
    """Pending ingestion and CDC rows older than `hours`, with attempts and hour boundaries crossed."""
    limit = ts_literal(_dt_(now) - _dt.timedelta(hours=hours))

    def part(df, name, attempts):
        return (df.where(~F.col("reprocessed") & (F.col("failure_timestamp") < limit))
                .select(F.lit(name).alias("category"), "dlq_id", "target_table", "failure_timestamp",
                        F.col(attempts).alias("attempts"),
                        hour_boundaries("failure_timestamp", ts_literal(now)).alias("hours_old")))
    return part(ingestion, "INGESTION", "reprocess_attempt").unionByName(part(cdc, "CDC", "retry_count"))
