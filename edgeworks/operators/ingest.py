"""Access-log ingest: raw ``time,domain,traffic`` lines to typed records.

The log format is the one JVM producers write: the line is trimmed as
``String.trim`` does, split on commas as ``String.split(",")`` does (trailing empty
pieces dropped), and needs at least three pieces; extra pieces are ignored and
pieces are not trimmed.  ``time`` must be a signed decimal 64-bit integer, and
``traffic`` a Java double literal.  Each line is either accepted or rejected with
the first failed check as its reason, so accepted plus rejected equals the input.

All checks are column expressions; the parse runs inside whole-stage codegen on a
table or a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeworks.functions.javatext import java_split, java_trim, parse_java_double, parse_java_long
from edgeworks.functions.plan import compute_once

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
BAD_TRAFFIC = "bad_traffic"

RECORD_COLUMNS = ["time", "domain", "traffic"]


def parse_access_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``time``, ``domain``, ``traffic`` and ``reason`` (null when accepted) to each line."""
    split = compute_once(lines, {"_pieces": java_split(java_trim(F.col(value)), ",")})
    parsed = compute_once(
        split,
        {
            "_n": F.size("_pieces"),
            "time": parse_java_long(F.get("_pieces", 0)),
            "domain": F.get("_pieces", 1),
            "traffic": parse_java_double(F.get("_pieces", 2)),
        },
    )
    reason = (
        F.when(F.col(value).isNull() | (F.col("_n") < 3), F.lit(TOO_FEW_FIELDS))
        .when(F.col("time").isNull(), F.lit(BAD_TIME))
        .when(F.col("traffic").isNull(), F.lit(BAD_TRAFFIC))
    )
    return parsed.withColumn("reason", reason).drop("_pieces", "_n")


def accepted_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of :func:`parse_access_lines` that follow the format, as typed records."""
    cols = (keep or ["seq"]) + RECORD_COLUMNS
    return parsed.where(F.col("reason").isNull()).select(*cols)


def rejected_lines(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of :func:`parse_access_lines` that break the format, raw line plus reason."""
    cols = (keep or ["seq", "source_file", "value"]) + ["reason"]
    return parsed.where(F.col("reason").isNotNull()).select(*cols)


def access_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Shortcut: parse lines and keep the accepted records (``seq`` plus the record)."""
    return accepted_records(parse_access_lines(lines), keep)


def outcome(reason: Column) -> Column:
    """``accepted`` or ``rejected``: the partition value used when both sides are written at once."""
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
