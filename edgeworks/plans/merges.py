"""Jobs that merge two inputs: co-map, co-flat-map and line-source unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.operators import merge, students, topic
from edgeworks.sources.tables import read_table


def co_map_lines_students(spark: SparkSession, folder: str) -> DataFrame:
    """Lines get the suffix ``-CoMap``; students give their name; both merged."""
    lines = read_table(spark, folder, "word_lines")
    people = students.zero_null_numbers(read_table(spark, folder, "students"))
    return merge.co_map(
        lines,
        people,
        lambda df: df.select(F.concat(F.col("value"), F.lit("-CoMap")).alias("value")),
        lambda df: df.select(F.col("name").alias("value")),
    )


def co_flat_map_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word lines split on spaces and access lines split on commas, merged."""
    return merge.co_flat_map(
        read_table(spark, folder, "word_lines"), read_table(spark, folder, "access_lines"), " ", ","
    )


def union_log_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines from files and decodable ``edge-access`` topic records in one line stream."""
    files = read_table(spark, folder, "access_lines")
    records = topic.topic_lines(read_table(spark, folder, "log_messages"), "edge-access", dedup=False)
    decoded = records.where(F.col("problem").isNull()).select(F.col("line").alias("value"))
    return merge.tagged_union(file=files.select("value"), topic=decoded)
