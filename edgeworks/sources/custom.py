"""A user-written, partitioned data source for log lines in ``.xz`` archives, which Spark can't read itself.

Shows how teams plug their own readers into Spark with the Python data source API.
Every archive is one partition, read by one task; the Spark driver only lists names.
A stream's offsets are the names of the archives that were there, so an archive may
arrive under any name, and a query can be stopped (cancelled) with ``query.stop()``
and resumed from its checkpoint.  Move old archives away to keep the list short.

Option ``path`` is the folder.  Lines end at a line feed and keep a carriage return;
bytes that aren't UTF-8 become replacement characters.  Archives must arrive whole,
by a rename; names that start with a dot or an underscore are left alone.
"""

from __future__ import annotations

import lzma
import posixpath
from itertools import batched

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "archive string, line long, value string"
LINES_AT_ONCE = 10_000


def open_filesystem(path: str):
    """The pyarrow filesystem for ``path`` (local, HDFS, S3, ...) and the path inside it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class _Archives:
    """What the batch and the stream reader share: listing and reading archives."""

    def __init__(self, options):
        self.path = options["path"]

    def names(self) -> list[str]:
        from pyarrow import fs

        filesystem, root = open_filesystem(self.path)
        found = (posixpath.basename(f.path) for f in filesystem.get_file_info(fs.FileSelector(root)) if f.is_file)
        return sorted(name for name in found if name.endswith(".xz") and name[0] not in "._")

    def read(self, partition: InputPartition):
        import pyarrow as pa

        filesystem, root = open_filesystem(self.path)
        with filesystem.open_input_file(posixpath.join(root, partition.value)) as packed, lzma.open(packed) as lines:
            for part in batched(enumerate(lines), LINES_AT_ONCE):
                yield pa.RecordBatch.from_pydict(
                    {
                        "archive": [partition.value] * len(part),
                        "line": [number for number, _ in part],
                        "value": [line.removesuffix(b"\n").decode(errors="replace") for _, line in part],
                    }
                )


class ArchiveReader(_Archives, DataSourceReader):
    def partitions(self):
        return [InputPartition(name) for name in self.names()]


class ArchiveStreamReader(_Archives, DataSourceStreamReader):
    def initialOffset(self):
        return {"archives": []}

    def latestOffset(self):
        return {"archives": self.names()}

    def partitions(self, start, end):
        return [InputPartition(name) for name in sorted(set(end["archives"]) - set(start["archives"]))]

    def commit(self, end):
        pass


class LineArchiveSource(DataSource):
    """``spark.read.format("line_archives").load(path)`` and the same for ``readStream``."""

    @classmethod
    def name(cls):
        return "line_archives"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ArchiveReader(self.options)

    def streamReader(self, schema):
        return ArchiveStreamReader(self.options)


def register(spark) -> None:
    """Make the source available to ``spark.read.format`` / ``spark.readStream.format``."""
    spark.dataSource.register(LineArchiveSource)
