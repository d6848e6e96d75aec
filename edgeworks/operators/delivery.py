"""Which log files the edge servers delivered, hour by hour.

Servers write one file an hour, ``SERVER/access-yyyyMMddHH.log``, sometimes delivered again with the
suffix ``.1``.  An hour is due once any server has a file of it, so a server that is silent
while others write stands out.  The hours of a day travel as the bits of one number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.functions.plan import compute_once

LOG_FILE = r"\A([^/]+)/access-([0-9]{10})\.log(?:\.1)?\z"


def file_hours(lines: DataFrame) -> DataFrame:
    """Lines of well-formed log files with their ``server``, ``day`` and ``hour``; other lines are left out."""
    digits = F.regexp_extract("source_file", LOG_FILE, 2)
    part = lambda at, size: F.substring("_digits", at, size).try_cast("int")
    named = compute_once(lines, {"server": F.regexp_extract("source_file", LOG_FILE, 1), "_digits": digits})
    midnight = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    real = (F.col("server") != "") & (part(1, 4) > 0) & (part(9, 2) < 24) & midnight.isNotNull()
    return named.where(real).withColumns({"day": F.make_date(part(1, 4), part(5, 2), part(7, 2)), "hour": part(9, 2)}).drop("_digits")


def delivery_report(parsed: DataFrame) -> DataFrame:
    """Per server and day: due hours without a file, lines, and how many of them are damaged.

    ``parsed`` has lines with their file and the ``reason`` for which ingest rejects them, if any.  A server
    without any file on a day has a row too.
    """
    delivered = file_hours(parsed).groupBy("server", "day").agg(
        F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours"),
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("rejected"),
    )
    due = delivered.groupBy("day").agg(F.bit_or("hours").alias("due"))
    # Every pair of server and day is a row of the report.  The calendar holds a day once, so it stays small.
    expected = delivered.select("server").distinct().crossJoin(F.broadcast(due))
    missing = F.expr("filter(sequence(0, 23), h -> getbit(due & ~coalesce(hours, 0), h) = 1)")
    return expected.join(delivered, ["server", "day"], "left").select(
        "server", "day", missing.alias("missing_hours"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )
