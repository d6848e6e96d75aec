"""Text-line sources: batch text files with arrival order, and line streams.

A line stream can come from a folder of files (replayable, so the production
choice), a message topic, or a network socket (not replayable: a restart loses
lines that were in flight).  All three give a ``value`` string column, so the
same operators run on any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of text files: ``source_file, value, seq`` with one row per line.

    ``seq`` orders lines by file, position of the file split and position in the
    split: taken at the scan, it is increasing in file order within each file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        "value",
        F.monotonically_increasing_id().alias("_pos"),
    )
    return lines.select("source_file", "value", F.col("_pos").alias("seq"))


def line_stream(
    spark: SparkSession,
    kind: str,
    path: str | None = None,
    host: str | None = None,
    port: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of text lines with a ``value`` column.

    ``kind`` is ``files`` (text files landing in ``path``) or ``socket``
    (``host``/``port``, one reader, for demos only since it cannot replay).
    """
    if kind == "files":
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(path)
    if kind == "socket":
        return (
            spark.readStream.format("socket")
            .option("host", host)
            .option("port", str(port))
            .option("includeTimestamp", "true")
            .load()
        )
    raise ValueError(f"unknown line stream kind {kind!r}")
