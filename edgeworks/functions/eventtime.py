"""Reading the access log's ``yyyyMMddHHmm`` time numbers as UTC date-times.

The number is split into its fields arithmetically and rebuilt with
``try_make_timestamp(..., 'UTC')``, so the result does not depend on the session
time zone and an impossible value (such as ``1234567``) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fields(time: Column):
    year = (time / 100_000_000).cast("int")
    valid = time.between(0, 9999_12_31_23_59) & (year >= 1)
    month = ((time / 1_000_000).cast("bigint") % 100).cast("int")
    day = ((time / 10_000).cast("bigint") % 100).cast("int")
    hour = ((time / 100).cast("bigint") % 100).cast("int")
    minute = (time % 100).cast("int")
    return valid, year, month, day, hour, minute


def event_timestamp(time: Column | str) -> Column:
    """The UTC instant of a ``yyyyMMddHHmm`` number, or null when it is not a valid one."""
    t = F.col(time) if isinstance(time, str) else time
    valid, year, month, day, hour, minute = _fields(t)
    return F.when(
        valid, F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
    )


def event_hour(time: Column | str) -> Column:
    """Start of the UTC hour holding a ``yyyyMMddHHmm`` number, or null when invalid."""
    t = F.col(time) if isinstance(time, str) else time
    ts = event_timestamp(t)
    valid, year, month, day, hour, _ = _fields(t)
    return F.when(ts.isNotNull(), F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC")))


def event_day(time: Column | str) -> Column:
    """UTC calendar date of a ``yyyyMMddHHmm`` number, or null when invalid."""
    t = F.col(time) if isinstance(time, str) else time
    ts = event_timestamp(t)
    valid, year, month, day, _, _ = _fields(t)
    return F.when(ts.isNotNull(), F.make_date(year, month, day))
