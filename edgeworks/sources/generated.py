"""A distributed, seeded generator of synthetic access-log records, for load tests.

Every column is derived from an MD5 of the seed and the row id, so a retried task
produces the same rows and any engine with MD5 can reproduce them.  ``time`` is the
placeholder ``1234567`` (not a valid date-time), ``domain`` is drawn uniformly
from three names and ``traffic`` uniformly from [1000, 1001).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Domains the generator draws from, and the placeholder time it writes.
SYNTHETIC_DOMAINS = ["cn.tim", "tim.com", "pk.com"]
SYNTHETIC_TIME = 1234567


def _draw(seed: int, row: Column, salt: str) -> Column:
    """A uniform 32-bit integer from the first 8 hex digits of md5(seed:salt:row)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), row.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _records(df: DataFrame, row: Column, seed: int) -> DataFrame:
    domains = F.array(*[F.lit(d) for d in SYNTHETIC_DOMAINS])
    pick = F.pmod(_draw(seed, row, "domain"), F.lit(len(SYNTHETIC_DOMAINS))).cast("int")
    return df.select(
        F.lit(SYNTHETIC_TIME).cast("bigint").alias("time"),
        F.element_at(domains, pick + 1).alias("domain"),
        (F.lit(1000.0) + _draw(seed, row, "traffic") / F.lit(float(2**32))).alias("traffic"),
    )


def synthetic_access_log(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` synthetic records generated in parallel by ``partitions`` tasks."""
    return _records(spark.range(0, rows, 1, partitions), F.col("id"), seed)


def synthetic_access_stream(spark: SparkSession, rows_per_second: int, seed: int = 0) -> DataFrame:
    """An unbounded stream of synthetic records at ``rows_per_second``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return _records(rate, F.col("value"), seed)
