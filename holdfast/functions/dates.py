"""Arithmetic on dates and store-local ``timestamp_ntz`` values, ignoring the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import ColumnOrName, as_column, int_div

EPOCH = datetime(1970, 1, 1)


def store_time_literal(timestamp: date) -> Column:
    """Return a store-local ``timestamp_ntz`` literal; a plain date is treated as midnight."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def days(n_days: int) -> Column:
    """Return an interval of exactly ``n_days`` times 24 hours."""
    return F.make_dt_interval(F.lit(n_days))


def to_store_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a store-local timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(to_store_date(timestamp), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month number, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day)


def day_bucket(timestamp: ColumnOrName, bucket_days: int) -> Column:
    """Return the index of the ``bucket_days``-day bucket that contains the timestamp."""
    return int_div(F.unix_date(to_store_date(timestamp)), bucket_days)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from one store-local timestamp to another."""
    return (as_column(end) - as_column(start)).cast("bigint")


def in_days_before(timestamp: ColumnOrName, end_date: date, n_days: int) -> Column:
    """Check whether a store-local timestamp is in the ``n_days`` days before ``end_date``."""
    timestamp = as_column(timestamp)
    return (timestamp >= store_time_literal(end_date - timedelta(days=n_days))) & (
        timestamp < store_time_literal(end_date)
    )
