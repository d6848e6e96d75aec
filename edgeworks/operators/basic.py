"""Small row operators that jobs compose: number ranges, scalar maps and thresholds,
projections and the unnesting of keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def number_range(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """``value`` from ``first`` to ``last`` inclusive, split over ``partitions`` readers."""
    return spark.range(first, last + 1, 1, partitions).select(F.col("id").alias("value"))


def double_values(df: DataFrame, column: str = "value") -> DataFrame:
    """Each value times two (64-bit; ANSI mode raises on overflow)."""
    return df.select((F.col(column).cast("bigint") * 2).alias(column))


def keep_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``; NaN and null never pass."""
    c = F.col(column)
    not_nan = ~F.isnan(c) if dict(df.dtypes)[column] in ("double", "float") else F.lit(True)
    return df.where((c > F.lit(threshold)) & not_nan)


def domain_traffic(records: DataFrame) -> DataFrame:
    """``domain, traffic``: the part of a record an upsert needs."""
    return records.select("domain", "traffic")


def unnest_records(keyed: DataFrame) -> DataFrame:
    """Restore records from ``key, record`` pairs, with the partition that holds each."""
    return keyed.select("record.*", F.spark_partition_id().alias("partition_id"))


def exclude_literal(df: DataFrame, literal: str, column: str = "value") -> DataFrame:
    """Rows whose ``column`` is not exactly ``literal`` (code points; case counts, no
    trimming).  Null is not equal to the literal, so null rows are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(literal)))
