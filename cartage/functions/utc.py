"""Date and time functions in UTC. Spark's built-ins use the session time zone, which the caller controls."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = datetime.date(1970, 1, 1)


def period_number(timestamp: str | Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: str | Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_add(F.lit(_EPOCH), period_number(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: str | Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), 24).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: str | Column, seconds: int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def format_utc(timestamp: str | Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    return (F.lit(_EPOCH).cast("timestamp_ntz") + since_epoch).cast("string")


def hour_label(timestamp: str | Column) -> Column:
    """Format a timestamp as an hourly partition value, ``yyyy-MM-ddTHH``."""
    return _bound_partition_label(
        F.translate(F.substring(format_utc(timestamp), 1, 13), " ", "T"), "19", "20"
    )


def month_label(date: Column) -> Column:
    """Format a date as a monthly partition value, ``yyyy-MM``."""
    return _bound_partition_label(F.substring(date.cast("string"), 1, 7), "20")


def _bound_partition_label(label: Column, *century_prefixes: str) -> Column:
    """Map nulls and years outside the given centuries to ``other``, so bad clocks cannot create unbounded partitions."""
    return F.when(
        label.like("____-%") & F.substring(label, 1, 2).isin(*century_prefixes), label
    ).otherwise("other")
