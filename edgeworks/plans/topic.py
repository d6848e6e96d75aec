"""Batch jobs over an export of message-topic records (``log_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeworks.operators import topic
from edgeworks.sources.tables import read_table


def kafka_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose payload is missing or not valid UTF-8."""
    return topic.invalid_values(read_table(spark, folder, "log_messages"))


def kafka_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offsets, redeliveries, offset range and bad values."""
    return topic.offset_audit(read_table(spark, folder, "log_messages"))
