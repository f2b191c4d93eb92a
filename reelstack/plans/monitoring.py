"""Monitoring: alert conditions, run-log maintenance and usage queries.

Each alert is a query returning one row ``(alert, fired, observed)`` evaluated
against an explicit clock `now`, so an alert can be replayed for any moment.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions import ts_literal
from reelstack.functions.dates import whole_seconds

ROOT_TASK = "orchestrate_refresh"
RUN_LOG_SCHEMA = (
    "execution_id bigint, task_name string, task_type string, source_schema string, target_table string, "
    "status string, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, "
    "execution_start timestamp_ntz, execution_end timestamp_ntz, duration_seconds bigint, "
    "error_message string, warehouse_name string, credits_used double")


def _dt_(now) -> _dt.datetime:
    if isinstance(now, str):
        return _dt.datetime.fromisoformat(now)
    return now


def _since(now, **delta) -> Column:
    return ts_literal(_dt_(now) - _dt.timedelta(**delta))


def _alert(df: DataFrame, name: str, observed: Column, fired) -> DataFrame:
    """One alert row from a one-row aggregate: `fired` is a function of the observed column."""
    one = df.agg(observed.cast("double").alias("observed"))
    return one.select(F.lit(name).alias("alert"), F.coalesce(fired(F.col("observed")), F.lit(False)).alias("fired"),
                      "observed")


def alert_task_failure(run_log: DataFrame, now) -> DataFrame:
    """Fires when a FAILED run ended at or after now - 15 minutes."""
    recent = (F.col("status") == "FAILED") & (F.col("execution_end") >= _since(now, minutes=15))
    return _alert(run_log, "task_failure", F.count_if(recent), lambda o: o > 0)


def alert_usage_spike(run_log: DataFrame, now, resource: str = "wh_etl_small", limit: float = 2) -> DataFrame:
    """Fires when one warehouse's credits over runs started in the last hour exceed `limit`."""
    mine = (F.col("warehouse_name") == resource) & (F.col("execution_start") >= _since(now, hours=1))
    used = F.coalesce(F.sum(F.when(mine, F.col("credits_used"))), F.lit(0.0))
    return _alert(run_log, "usage_spike", used, lambda o: o > limit)


def alert_data_staleness(table: DataFrame, now, minutes: int = 30) -> DataFrame:
    """Fires when the newest last_updated is older than now - `minutes`; empty tables stay quiet."""
    newest = F.max("last_updated")
    age = whole_seconds(newest, ts_literal(now)) / 60.0
    one = table.agg(newest.alias("newest"), age.alias("observed"))
    return one.select(F.lit("data_staleness").alias("alert"),
                      F.coalesce(F.col("newest") < _since(now, minutes=minutes), F.lit(False)).alias("fired"),
                      F.col("observed").cast("double").alias("observed"))


def alert_dq_failure(results: DataFrame, now) -> DataFrame:
    """Fires when any check result executed in the last hour is FAIL."""
    recent = (F.col("status") == "FAIL") & (F.col("executed_at") >= _since(now, hours=1))
    return _alert(results, "dq_failure", F.count_if(recent), lambda o: o > 0)


def alert_dlq_threshold(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Fires when any single dead-letter queue holds more than `limit` pending rows."""
    return _alert(summary, "dlq_threshold", F.max("pending"), lambda o: o > limit)


def alert_load_failure(history: DataFrame, now) -> DataFrame:
    """Fires when a landing file failed wholly in the last hour (partial loads excluded)."""
    recent = (F.col("status") == "FAILED") & (F.col("loaded_at") >= _since(now, hours=1))
    return _alert(history, "load_failure", F.count_if(recent), lambda o: o > 0)


def close_runs(run_log: DataFrame, now) -> DataFrame:
    """The root task's RUNNING rows started in the last 30 minutes become SUCCESS,
    ending at `now` with their whole-second duration; all other rows and columns are unchanged."""
    closing = ((F.col("task_name") == ROOT_TASK) & (F.col("status") == "RUNNING")
               & (F.col("execution_start") >= _since(now, minutes=30)))
    end = ts_literal(now)
    return run_log.withColumns({
        "status": F.when(closing, F.lit("SUCCESS")).otherwise(F.col("status")),
        "execution_end": F.when(closing, end).otherwise(F.col("execution_end")),
        "duration_seconds": F.when(closing, whole_seconds("execution_start", end)).otherwise(F.col("duration_seconds")),
    })


def sla_status(run_log: DataFrame, now, within: int = 300, warning: int = 600) -> DataFrame:
    """Runs started in the last 7 days, newest first, graded against the service levels."""
    d = F.col("duration_seconds")
    grade = (F.when(d.isNull(), "RUNNING").when(d <= within, "WITHIN SLA (5 min)")
             .when(d <= warning, "WARNING (5-10 min)").otherwise("SLA BREACH (>10 min)"))
    return (run_log.where(F.col("execution_start") >= _since(now, days=7))
            .select("execution_id", "task_name", "status", "execution_start", "execution_end",
                    "duration_seconds", grade.alias("sla_status"))
            .orderBy(F.col("execution_start").desc(), F.col("execution_id").desc()))


def usage_today(run_log: DataFrame, now) -> DataFrame:
    """Credits used per warehouse by runs started since midnight of `now`'s day."""
    midnight = _dt_(now).replace(hour=0, minute=0, second=0, microsecond=0)
    return (run_log.where(F.col("execution_start") >= ts_literal(midnight))
            .groupBy("warehouse_name").agg(F.sum("credits_used").alias("total_credits")))


def recent_activity(log: DataFrame, time_col: str, n: int, tie: str | None = None) -> DataFrame:
    """The latest `n` rows of a log by `time_col` (nulls last), ties by `tie` descending."""
    order = [F.col(time_col).desc_nulls_last()] + ([F.col(tie).desc()] if tie else [])
    return log.orderBy(*order).limit(n)


def recent_runs(run_log: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most recently started runs."""
    return recent_activity(run_log, "execution_start", n, "execution_id")


def new_id() -> int:
    """A random positive 63-bit id."""
    return uuid.uuid4().int >> 65


def execution_row(spark: SparkSession, task_name: str, task_type: str, source_schema: str, target_table: str,
                  status: str, start, end=None, rows_inserted: int = 0, rows_updated: int = 0,
                  rows_deleted: int = 0, error_message: str | None = None,
                  warehouse_name: str | None = None, credits_used: float | None = None,
                  execution_id: int | None = None) -> DataFrame:
    """One run-log row.  Without an `execution_id` it gets a new one; rows of the same run share theirs."""
    duration = int((_dt_(end) - _dt_(start)).total_seconds()) if end is not None and start is not None else None
    row = [(new_id() if execution_id is None else execution_id, task_name, task_type, source_schema, target_table, status,
            rows_inserted, rows_updated, rows_deleted, _dt_(start) if start else None, _dt_(end) if end else None, duration, error_message,
            warehouse_name, credits_used)]
    return spark.createDataFrame(row, RUN_LOG_SCHEMA)


# Reference SQL at the default clock (2025-07-01 00:00:00).
ALERT_TASK_FAILURE_SQL = """
SELECT 'task_failure' AS alert, count(*) FILTER (WHERE status = 'FAILED'
       AND execution_end >= TIMESTAMP '2025-06-30 23:45:00') > 0 AS fired,
       CAST(count(*) FILTER (WHERE status = 'FAILED' AND execution_end >= TIMESTAMP '2025-06-30 23:45:00') AS DOUBLE)
       AS observed
FROM run_log
"""

ALERT_USAGE_SPIKE_SQL = """
SELECT 'usage_spike' AS alert, coalesce(sum(credits_used), 0) > 2 AS fired,
       CAST(coalesce(sum(credits_used), 0) AS DOUBLE) AS observed
FROM run_log WHERE warehouse_name = 'wh_etl_small' AND execution_start >= TIMESTAMP '2025-06-30 23:00:00'
"""

CLOSE_RUNS_SQL = """
SELECT execution_id, task_name,
       CASE WHEN c THEN 'SUCCESS' ELSE status END AS status, execution_start,
       CASE WHEN c THEN TIMESTAMP '2025-07-01 00:00:00' ELSE execution_end END AS execution_end,
       CASE WHEN c THEN date_diff('second', execution_start, TIMESTAMP '2025-07-01 00:00:00')
            ELSE duration_seconds END AS duration_seconds
FROM (SELECT *, coalesce(task_name = 'orchestrate_refresh' AND status = 'RUNNING'
             AND execution_start >= TIMESTAMP '2025-06-30 23:30:00', false) AS c FROM run_log)
"""

SLA_STATUS_SQL = """
SELECT execution_id, task_name, status, execution_start, execution_end, duration_seconds,
       CASE WHEN duration_seconds IS NULL THEN 'RUNNING' WHEN duration_seconds <= 300 THEN 'WITHIN SLA (5 min)'
            WHEN duration_seconds <= 600 THEN 'WARNING (5-10 min)' ELSE 'SLA BREACH (>10 min)' END AS sla_status
FROM run_log WHERE execution_start >= TIMESTAMP '2025-06-24 00:00:00'
"""

USAGE_TODAY_SQL = """
SELECT warehouse_name, sum(credits_used) AS total_credits FROM run_log
WHERE execution_start >= TIMESTAMP '2025-06-30 00:00:00' GROUP BY warehouse_name
"""

RECENT_RUNS_SQL = """
SELECT * FROM run_log ORDER BY execution_start DESC NULLS LAST, execution_id DESC LIMIT 20
"""
