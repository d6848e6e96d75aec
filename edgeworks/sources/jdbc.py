"""Relational sources: the student table read in parallel id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeworks.operators.students import zero_null_numbers


def read_students(
    spark: SparkSession,
    url: str,
    table: str = "student",
    lower_bound: int = 0,
    upper_bound: int = 1_000_000,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read the whole student table as ``num_partitions`` parallel range scans of ``id``.

    The bounds only decide how the id range is cut; rows outside them are still
    read by the first and last partition.  Null numbers read as 0, as ``getInt``
    reads them; names are kept exactly.  Needs the database's JDBC driver.
    """
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
    return zero_null_numbers(df.select("id", "name", "age"))
