"""Date and time helpers; all times are UTC and stored without a time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value) -> Column:
    """A timestamp_ntz literal from a datetime or ISO text (no time-zone shift)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_ntz(c) -> Column:
    """Any timestamp column as timestamp_ntz, read in the session (UTC) zone."""
    return _c(c).cast("timestamp_ntz")


def epoch_date(c) -> Column:
    """UTC calendar date of epoch seconds (null for null)."""
    return F.to_date(F.timestamp_seconds(_c(c)))


def month_day_year_date(c) -> Column:
    """'September 9, 2019' (outer spaces ignored) to a date; other forms give null."""
    return F.try_to_date(F.trim(_c(c)), "MMMM d, yyyy")


def hour_boundaries(start, end) -> Column:
    """Number of hour boundaries crossed going from `start` to `end` (10:59 -> 11:01 is 1)."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", _c(start)), F.date_trunc("hour", _c(end)))


def whole_seconds(start, end) -> Column:
    """Whole seconds from `start` to `end`."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))
