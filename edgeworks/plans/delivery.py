"""Delivering per-domain traffic totals from a stream to stores outside Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.functions.javatext import java_double_string
from edgeworks.plans.streams import TrafficUpsertJob
from edgeworks.sinks.external import deliver, first_look, held


@dataclass(frozen=True)
class Target:
    """A store to keep current; ``connect`` opens a session (:mod:`edgeworks.sinks.external`), ``text`` asks for values as text."""

    name: str
    connect: Callable[[], object]
    text: bool = False


class TrafficDelivery:
    """Keeps the total of every domain of a stream of access lines current in several targets.

    Totals are absolute, so a micro-batch that comes twice changes nothing.  Before a domain is delivered for the
    first time, what the target holds of it is noted; the note is committed before anything is sent, so it
    is right even if the batch fails and comes again.  Rejected lines go to the quarantine.
    """

    def __init__(self, spark: SparkSession, base: str, targets: list[Target]):
        self.spark, self.base, self.targets = spark, base, targets
        self.job = TrafficUpsertJob(spark, base, store_kind="table", print_records=False, writer=self._send)

    def _notes(self, target: Target) -> DataFrame:
        folder = f"{self.base}/notes/{target.name}"
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], "key string, entries long")
        return self.spark.read.schema("key string, entries long").parquet(f"{folder}/*").dropDuplicates(["key"])

    def _send(self, updates: DataFrame) -> None:
        for target in self.targets:
            notes = first_look(updates, self._notes(target), target.connect)
            notes.write.parquet(f"{self.base}/notes/{target.name}/{uuid.uuid4().hex}")
            value = java_double_string("traffic").alias("traffic") if target.text else F.col("traffic")
            deliver(updates.select("domain", value), target.connect)

    def run(self, lines: DataFrame, checkpoint: str) -> None:
        """Deliver what a stream of access lines has available; started again, it goes on from there."""
        self.job.run_lines(lines, checkpoint)

    def report(self) -> DataFrame:
        """What each target holds now: ``target, domain, entries, added, traffic`` for every domain of the stream."""
        domains, parts = self.job.state.read().select("domain"), []
        for target in self.targets:
            found = held(domains, target.connect).join(self._notes(target).select("key", F.col("entries").alias("before")), "key")
            parts.append(found.select(
                F.lit(target.name).alias("target"), F.col("key").alias("domain"), "entries",
                (F.col("before") == 0).alias("added"), F.col("value").try_cast("double").alias("traffic"),
            ))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
