"""Read the project's tables, as batch DataFrames or as streams, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeworks.schemas import TABLES


#: Session setting: number of partitions over which event tables are dealt after reading.
INPUT_PARTITIONS = "spark.edgeworks.inputPartitions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables that grow with the traffic; the others are small reference tables.
EVENT_TABLES = {"access_lines", "log_messages", "word_lines", "transactions"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<folder>/<name>.parquet``.

    Event tables are dealt over more partitions if the session asks for it, see :func:`balanced`.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
    return balanced(df) if name in EVENT_TABLES else df


def balanced(df: DataFrame) -> DataFrame:
    """Deal ``df`` round-robin over as many partitions as ``INPUT_PARTITIONS`` says, if it is set.

    This helps with inputs in a few files that Spark can't split (one row group each), so that
    all cores take part in parsing.  By default rows stay where they are read.
    """
    wanted = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream read of table ``name``: every file that lands in its folder is a new batch.

    A table stored as a directory is streamed from that directory; a table stored as
    a single file is streamed from its parent folder through a file-name filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def snapshot_stream(df: DataFrame, path: str) -> DataFrame:
    """A bounded table as a stream: written once to ``path`` and streamed from there.

    Spark cannot union a stream with a table.  Snapshotting the table as files lets
    it join a union of streams; the file source emits each file exactly once, also
    across restarts of the query.  ``path`` must not exist yet.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.readStream.schema(df.schema).parquet(path)
