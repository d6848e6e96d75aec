"""Running streaming queries to completion and reading their committed output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; state and offsets go to ``checkpoint``.

    Starting again with the same checkpoint resumes after the last committed batch.  The first
    run fixes the number of state partitions at the session's ``spark.sql.shuffle.partitions``.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append a stream to a file table; the sink's log makes every batch land exactly once."""
    run_available(stream.writeStream.format(fmt).outputMode("append").option("path", path), checkpoint)
