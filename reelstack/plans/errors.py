"""The error log, failure incidents and usage of compute resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions import ts_literal
from reelstack.functions.dates import whole_seconds
from reelstack.operators.keys import running_count
from reelstack.plans.monitoring import new_id

ERROR_EVENTS_SCHEMA = ("event_id bigint, error_id bigint, action string, event_time timestamp_ntz, task_name string, "
                       "error_code string, error_message string, error_severity string, source_schema string, "
                       "resolved_by string")
_REPORTED = ("task_name", "error_code", "error_message", "error_severity", "source_schema")
#: The stored log: for each error the first report and the first resolution heard of so far.
ERROR_LOG_SCHEMA = (
    "error_id bigint, report struct<undated: boolean, event_time: timestamp_ntz, event_id: bigint, task_name: string, "
    "error_code: string, error_message: string, error_severity: string, source_schema: string>, "
    "resolution struct<undated: boolean, event_time: timestamp_ntz, event_id: bigint, resolved_by: string>")


def fold_error_events(log: DataFrame, events: DataFrame) -> DataFrame:
    """The stored log after `events`.

    Only the earliest report and resolution of an error count (undated ones last, then the lowest event_id), so neither
    the order of events nor their division into runs matters, and an event taken in twice changes nothing.
    """
    def first_of(action, columns):
        return F.when(F.col("action") == action, F.struct(F.col("event_time").isNull().alias("undated"), "event_time", "event_id",
                                                          *columns))

    heard = events.where(F.col("error_id").isNotNull() & F.col("action").isin("REPORT", "RESOLVE")).select(
        "error_id", first_of("REPORT", _REPORTED).alias("report"), first_of("RESOLVE", ["resolved_by"]).alias("resolution"))
    return (log.unionByName(heard).groupBy("error_id")
            .agg(F.min("report").alias("report"), F.min("resolution").alias("resolution")))


def error_log(log: DataFrame) -> DataFrame:
    """One row per reported error, with its resolution if there is one."""
    return log.where("report is not null").select(
        "error_id", F.col("report.event_time").alias("error_timestamp"), *[f"report.{c}" for c in _REPORTED],
        F.col("resolution").isNotNull().alias("resolved"), F.col("resolution.event_time").alias("resolved_at"),
        "resolution.resolved_by")


def report_event(spark: SparkSession, task_name: str, code: str, message: str, severity: str, source_schema: str, now) -> DataFrame:
    """The event that reports a new error."""
    return spark.createDataFrame([(new_id(), new_id(), "REPORT", None, task_name, code, message, severity, source_schema, None)],
                                 ERROR_EVENTS_SCHEMA).withColumn("event_time", ts_literal(now))


def resolve_event(spark: SparkSession, error_id: int, resolved_by: str, now) -> DataFrame:
    """The event that marks an error as resolved."""
    return spark.createDataFrame([(new_id(), error_id, "RESOLVE", None, None, None, None, None, None, resolved_by)],
                                 ERROR_EVENTS_SCHEMA).withColumn("event_time", ts_literal(now))


ERROR_LOG_SQL = """
WITH r AS (SELECT * FROM error_events WHERE action = 'REPORT'
           QUALIFY row_number() OVER (PARTITION BY error_id ORDER BY event_time NULLS LAST, event_id) = 1),
     s AS (SELECT * FROM error_events WHERE action = 'RESOLVE'
           QUALIFY row_number() OVER (PARTITION BY error_id ORDER BY event_time NULLS LAST, event_id) = 1)
SELECT r.error_id, r.event_time AS error_timestamp, r.task_name, r.error_code, r.error_message, r.error_severity,
       r.source_schema, s.error_id IS NOT NULL AS resolved, s.event_time AS resolved_at, s.resolved_by
FROM r LEFT JOIN s ON r.error_id = s.error_id
"""


def failure_incidents(run_log: DataFrame) -> DataFrame:
    """Every unbroken series of a task's failed runs, with its length, first error and recovery.

    Runs between two successes share the number of successes before them, which is counted over ranges of ordered rows.  An
    incident is then one group, combined before the shuffle, so even a task with most of all runs stays spread out.
    """
    runs = run_log.where(F.col("status").isin("SUCCESS", "FAILED") & F.col("execution_start").isNotNull()).select(
        "task_name", "execution_start", "execution_id", "status", "error_message", "execution_end")
    numbered = running_count(runs, ["task_name", "execution_start", "execution_id"], F.col("status") == "SUCCESS", "_series")
    first = F.min(F.when(F.col("status") == "FAILED", F.struct("execution_start", "execution_id", "error_message")))
    ended = F.min(F.when(F.col("status") == "SUCCESS", F.struct("execution_id", "execution_end")))
    return (numbered.groupBy("task_name", "_series")
            .agg(first.alias("_first"), ended.alias("_ended"), F.count_if(F.col("status") == "FAILED").alias("failed_runs"))
            .where("failed_runs > 0")
            .select(F.col("_first.execution_id").alias("first_execution_id"), "task_name",
                    F.col("_first.execution_start").alias("started_at"), "failed_runs",
                    F.col("_first.error_message").alias("first_error"), F.col("_ended.execution_id").alias("recovered_by"),
                    F.col("_ended.execution_end").alias("recovered_at"),
                    whole_seconds(F.col("_first.execution_start"), F.col("_ended.execution_end")).alias("outage_seconds")))


FAILURE_INCIDENTS_SQL = """
WITH runs AS (SELECT *, count(*) FILTER (WHERE status = 'SUCCESS') OVER (PARTITION BY task_name
                  ORDER BY execution_start, execution_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS series
              FROM run_log WHERE status IN ('SUCCESS', 'FAILED') AND execution_start IS NOT NULL),
failed AS (SELECT task_name, series, count(*) AS n, first(execution_id ORDER BY execution_start, execution_id) AS id,
                  first(error_message ORDER BY execution_start, execution_id) AS error, min(execution_start) AS began
           FROM runs WHERE status = 'FAILED' GROUP BY task_name, series)
SELECT f.id AS first_execution_id, f.task_name, f.began AS started_at, f.n AS failed_runs, f.error AS first_error,
       s.execution_id AS recovered_by, s.execution_end AS recovered_at,
       CAST(floor(epoch(s.execution_end) - epoch(f.began)) AS BIGINT) AS outage_seconds
FROM failed f LEFT JOIN runs s ON s.status = 'SUCCESS' AND s.series = f.series AND s.task_name IS NOT DISTINCT FROM f.task_name
"""


def usage_by_resource(usage: DataFrame, since=None) -> DataFrame:
    """Total use per resource, over all rows or those that start at or after `since`."""
    if since is not None:
        usage = usage.where(F.col("start_time") >= ts_literal(since))
    return usage.groupBy("resource").agg(F.sum("used").alias("total_used"))


USAGE_BY_RESOURCE_SQL = "SELECT resource, sum(used) AS total_used FROM usage GROUP BY resource"
