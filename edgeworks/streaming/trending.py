"""Words that gained most against the day before, kept current from a message topic.

Two tables live in the job's folder, both split by day: how often each word occurred, and the ranked words.  A
micro-batch rewrites the days its records belong to, and the ranks of the days after them, which compare with
them.  So a late record still counts for its own day and changes the next day's gains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeworks.operators import topic, words
from edgeworks.sinks.store import GroupedTable
from edgeworks.streaming.runner import run_available
from edgeworks.streaming.seen_offsets import SeenOffsets


class TrendingWords:
    """``trends()`` has ``day, rank, word, count, gain`` of the ``top`` words of every day but the first."""

    def __init__(self, spark: SparkSession, base: str, top: int = 20):
        self.spark, self.top = spark, top
        table = lambda name, columns: GroupedTable(
            spark, f"{base}/{name}", spark.createDataFrame([], columns).schema, ["day"], group=F.unix_date("day")
        )
        self.counts = table("counts", "day date, word string, count bigint")
        self.ranks = table("ranks", "day date, rank int, word string, count bigint, gain bigint")
        self.seen = SeenOffsets(spark, f"{base}/seen")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the words of topic records; a batch that comes again gives the same tables."""
        batch = batch.persist()
        try:
            fresh = topic.decode_values(self.seen.first_deliveries(batch, batch_id)).where(F.col("problem").isNull())
            day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
            found = words.tokenize(fresh.withColumn("day", day), value="line", keep=["day"])
            added = found.groupBy("day", "word").agg(F.count(F.lit(1)).alias("added")).persist()
            try:
                self._add(added, batch_id)
            finally:
                added.unpersist()
        finally:
            batch.unpersist()

    def _add(self, added: DataFrame, batch_id: int) -> None:
        days = {r[0] for r in added.select(F.unix_date("day")).distinct().collect()}  # one row for each day of the batch
        before = self.counts.read(at_most=batch_id, near=added)
        summed = before.join(added, ["day", "word"], "full").select(
            "day", "word", (F.coalesce("count", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("count")
        )
        known = self.counts.stored_groups(batch_id)
        self.counts.replace_groups(summed, sorted(days), batch_id + 1)
        stored = sorted(set(known) | days)
        changed = days | {d + 1 for d in days} | set(known[:1])  # the day that was first may have one before it now
        ranked = self._ranked(sorted(changed & set(stored[1:])), batch_id + 1).persist()
        try:
            self.ranks.replace_groups(ranked, sorted(changed), batch_id + 1)
        finally:
            ranked.unpersist()

    def _ranked(self, days: list[int], version: int) -> DataFrame:
        """The words that gained most on each of ``days``; ties at the cut all stay."""
        wanted = self.spark.createDataFrame([(d + k,) for d in days for k in (-1, 0)], "d int").select(F.date_from_unix_date("d").alias("day"))
        counts = self.counts.read(at_most=version, near=wanted)
        earlier = counts.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("before"))
        gain = F.col("count") - F.coalesce("before", F.lit(0))
        gained = counts.where(F.unix_date("day").isin(days)).join(earlier, ["day", "word"], "left").withColumn("gain", gain)
        # Spark applies a limit on a rank in every task before it brings a day's words together.
        rank = F.rank().over(Window.partitionBy("day").orderBy(F.col("gain").desc()))
        return gained.where("gain > 0").withColumn("rank", rank).where(F.col("rank") <= self.top)

    def run(self, records: DataFrame, checkpoint: str) -> None:
        """Process what a stream of topic records has available; started again, it goes on from there."""
        run_available(records.writeStream.foreachBatch(self.process), checkpoint)

    def trends(self) -> DataFrame:
        return self.ranks.read()
