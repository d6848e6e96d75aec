"""Replay-safe keyed stores: upserts of absolute values, keyed by one or more columns.

A streaming micro-batch may run twice (a failure after the write but before the
commit), so every write here sets keys to absolute values computed from the
stream's state, never increments.  Writing the same batch twice leaves the same
content.

:class:`VersionedTable` keeps a store as a table in shared file storage.  Batch
``b`` of a stream writes version ``b + 1`` computed from the newest committed
version at or below ``b``; a replay of ``b`` rewrites the same version from the
same input.  Spark's output committer writes ``_SUCCESS`` last, so a version
interrupted mid-write is ignored by readers.  :class:`GroupedTable` does the same
for tables that are large next to a batch: it rewrites only the groups of keys that a
batch touches.  Relational and key-value back-ends receive the same per-batch rows through :func:`jdbc_upsert` and
:func:`hash_upsert_partitions`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


class VersionedTable:
    """A table in shared storage whose content is replaced as a whole, version by version.

    ``keep`` versions written by this object stay on storage; older ones it wrote
    itself are removed after each write, so storage does not grow with the number
    of micro-batches.  Versions written by earlier runs are never touched.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keep: int = 3):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[2:]))
        return sorted(found)

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def _committed(self, version: int) -> bool:
        root, fs = self._fs()
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._dir(version)}/_SUCCESS")
        return fs.exists(marker)

    def read(self, at_most: int | None = None) -> DataFrame:
        """Content of the newest committed version (at most ``at_most``); empty if none.

        A stream's batch ``b`` normally finds version ``b`` committed by the batch
        before it, which costs one existence check; otherwise the versions are listed.
        """
        if at_most is not None and self._committed(at_most):
            return self.spark.read.schema(self.schema).parquet(self._dir(at_most))
        chosen = [v for v in self.versions() if at_most is None or v <= at_most]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._dir(chosen[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` (replacing an earlier attempt at the same version)."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(self._dir(version))
        if version not in self._written:
            self._written.append(version)
        self._drop_old()

    def _drop_old(self) -> None:
        """Remove versions this object wrote that are more than ``keep`` versions old."""
        if len(self._written) <= self.keep:
            return
        newest = max(self._written)
        root, fs = self._fs()
        jvm = self.spark.sparkContext._jvm
        for v in sorted(self._written):
            if v <= newest - self.keep:
                fs.delete(jvm.org.apache.hadoop.fs.Path(self._dir(v)), True)
                self._written.remove(v)

    def seed(self, df: DataFrame) -> None:
        """Write the initial content as version 0 unless the table already has content."""
        if not self.versions():
            self.write(df, 0)

    def upsert(self, updates: DataFrame, keys: list[str], value_cols: list[str], version: int) -> None:
        """Write ``version``: the one before it with the values of ``updates``, see :func:`upsert_rows`."""
        self.write(upsert_rows(self.read(version - 1), updates, keys, value_cols), version)


class GroupedTable:
    """A keyed table in shared storage of which a new version rewrites only what changed.

    Rows are stored by groups of keys (a hash of ``keys``).  Every version has a short list that names the
    version in which each group was last written; the rows of all other groups stay where they are.  The
    list is committed after the rows, so readers never see half a version, and a replayed batch writes
    its groups again with the same content.

    Choose ``groups`` so that one holds about 100 MB, or name a ``group`` expression of your own, such as
    the day of a row.  Groups replaced more than ``keep``
    versions ago are removed if this object wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], groups: int = 32, keep: int = 3,
                 group: Column | None = None):
        self.spark, self.path, self.schema, self.keep = spark, path.rstrip("/"), schema, keep
        self._group = (F.pmod(F.xxhash64(*keys), F.lit(groups)) if group is None else group).cast("int")
        listed = StructType([StructField("group", IntegerType()), StructField("version", LongType())])
        self._lists = VersionedTable(spark, f"{self.path}/lists", listed, keep)
        self._own: set[tuple[int, int]] = set()
        self._recent: dict[int, dict[int, int]] = {}

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return self._lists.versions()

    def stored_groups(self, at_most: int | None = None) -> list[int]:
        """Groups that hold rows."""
        return sorted(self._listed(at_most))

    def _dir(self, group: int, version: int) -> str:
        return f"{self.path}/rows/v={version:012d}/group={group}"

    def _listed(self, at_most: int | None) -> dict[int, int]:
        return {r["group"]: r["version"] for r in self._lists.read(at_most).collect()}  # one row for each group

    def _touched(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self._group).distinct().collect())  # one row for each group at most

    def _rows(self, listed: dict[int, int]) -> DataFrame:
        if not listed:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._dir(g, v) for g, v in sorted(listed.items())])

    def read(self, at_most: int | None = None, near: DataFrame | None = None) -> DataFrame:
        """Content of the newest version (at most ``at_most``); only the groups with keys of ``near``, if given."""
        listed = self._listed(at_most)
        if near is not None:
            listed = {g: listed[g] for g in self._touched(near) if g in listed}
        return self._rows(listed)

    def seed(self, df: DataFrame) -> None:
        """Write the initial content as version 0 unless the table already has content."""
        if not self.versions():
            self._write(df, {}, self._touched(df), 0)

    def upsert(self, updates: DataFrame, keys: list[str], value_cols: list[str], version: int) -> None:
        """Write ``version``: the one before it with the values of ``updates``, see :func:`upsert_rows`."""
        listed, touched = self._listed(version - 1), self._touched(updates)
        before = self._rows({g: listed[g] for g in touched if g in listed})
        self._write(upsert_rows(before, updates, keys, value_cols), listed, touched, version)

    def replace_groups(self, rows: DataFrame, groups: list[int], version: int) -> None:
        """Write ``version``: the one before it with ``rows`` in place of everything in ``groups``."""
        listed = {g: v for g, v in self._listed(version - 1).items() if g not in groups}
        self._write(rows, listed, self._touched(rows), version)

    def _write(self, df: DataFrame, listed: dict[int, int], touched: list[int], version: int) -> None:
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn("group", self._group)
        if touched:
            typed.hint("rebalance", "group").write.mode("overwrite").partitionBy("group").parquet(f"{self.path}/rows/v={version:012d}")
        listed = listed | dict.fromkeys(touched, version)
        self._lists.write(self.spark.createDataFrame(sorted(listed.items()), self._lists.schema), version)
        self._own |= {(g, version) for g in touched}
        self._recent[version] = listed
        self._drop_old()

    def _drop_old(self) -> None:
        """Remove groups this object wrote that none of the last versions lists."""
        self._recent = {v: self._recent[v] for v in sorted(self._recent)[-self.keep :]}
        needed = {pair for listed in self._recent.values() for pair in listed.items()}
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for group, version in [pair for pair in self._own - needed if pair[1] < min(self._recent)]:
            old = path(self._dir(group, version))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
            self._own.remove((group, version))


def upsert_rows(store: DataFrame, updates: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Store content after setting ``value_cols`` of every row whose keys equal an update's.

    Every stored row matching an update is replaced (duplicates included); an update
    matching no stored row is added; all other rows, including rows with null keys,
    stay as they are.  Keys compare exactly, and a null key never matches.
    """
    renamed = updates.select(
        *[F.col(k).alias(f"_u_{k}") for k in keys], *[F.col(v).alias(f"_u_{v}") for v in value_cols]
    ).withColumn("_hit", F.lit(True))
    cond = None
    for k in keys:
        c = store[k] == renamed[f"_u_{k}"]
        cond = c if cond is None else cond & c
    joined = store.join(renamed, cond, "left")
    kept = joined.select(
        *[F.col(k) for k in keys],
        *[F.when(F.col("_hit"), F.col(f"_u_{v}")).otherwise(F.col(v)).alias(v) for v in value_cols],
    )
    added = updates.join(store.select(*keys).distinct(), on=keys, how="left_anti").select(*keys, *value_cols)
    return kept.unionByName(added)


def versioned_upsert(
    table: VersionedTable | GroupedTable, keys: list[str], value_cols: list[str]
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` callback merging each batch's absolute values into ``table``.

    An empty batch writes nothing; the next batch reads the newest earlier version.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # it is read several times, and each read would run the stream's update again
        try:
            if not batch.isEmpty():
                table.upsert(batch, keys, value_cols, batch_id + 1)
        finally:
            batch.unpersist()

    return write


def upsert_statements(table: str, staging: str, key: str, value: str) -> tuple[str, str]:
    """SQL that updates the keys a table has and inserts those it lacks; names come quoted for the database."""
    update = (
        f"UPDATE {table} SET {value} = (SELECT s.{value} FROM {staging} s WHERE s.{key} = {table}.{key}) "
        f"WHERE {key} IN (SELECT {key} FROM {staging})"
    )
    insert = (
        f"INSERT INTO {table} ({key}, {value}) SELECT s.{key}, s.{value} FROM {staging} s "
        f"WHERE s.{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"
    )
    return update, insert


def jdbc_upsert(
    batch: DataFrame,
    url: str,
    table: str,
    key: str,
    value: str,
    staging_table: str,
    properties: dict | None = None,
) -> None:
    """Upsert ``(key, value)`` rows into a relational table.

    The rows are written to a staging table in parallel, then one set-based
    UPDATE of matching rows and one INSERT of missing keys run in a single
    transaction on the database.  Replays set the same absolute values.  Needs a
    JDBC driver for ``url`` on the classpath and a classic (non-Connect) session.
    """
    props = dict(properties or {})
    batch.select(key, value).write.mode("overwrite").jdbc(url, staging_table, properties=props)
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
        for statement in upsert_statements(table, staging_table, quote(key), quote(value)):
            stmt.executeUpdate(statement)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def hash_upsert_partitions(batch: DataFrame, client_factory: Callable[[], object], pipeline_size: int = 500) -> None:
    """Write ``(hash_name, field, value)`` rows to a key-value store with ``HSET``.

    ``client_factory`` builds a client on each executor (for example a Redis client);
    commands are sent in pipelined groups of ``pipeline_size``.  Values are absolute,
    so a replayed batch writes the same content.
    """

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            pipe = client.pipeline()
            pending = 0
            for row in rows:
                pipe.hset(row["hash_name"], row["field"], row["value"])
                pending += 1
                if pending >= pipeline_size:
                    pipe.execute()
                    pending = 0
            if pending:
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    batch.select("hash_name", "field", "value").foreachPartition(write_partition)
