"""Fraud cases for investigators, kept current from a stream of card transactions.

A case is a bout of alerts of one account, each less than ``quiet`` after the one before.  It closes when event time is
``quiet`` past its last alert.  Two streams work together:

* Transactions are stored by day.  For every account and hour that a micro-batch touches, the alerts are found anew, and if they
  changed, one row with their first, last and number is handed on.  So a late transaction may add, move or undo alerts.
* These few rows reach :class:`CaseRule`, which runs for each account and decides where its cases begin and end.

Both streams only hand on whole facts, never differences, so a micro-batch that runs twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.operators import transactions
from edgeworks.sinks.store import GroupedTable, VersionedTable
from edgeworks.streaming.keyed_rules import Decision, KeyedRule, apply_rule, rule_memory
from edgeworks.streaming.runner import run_available

HOUR = 3_600_000_000
_PAYMENTS = "txn_id bigint, account_id bigint, ts timestamp, amount double, day date, batch bigint"
_BOUTS = "account_id bigint, hour bigint, first bigint, last bigint, n bigint, version bigint, clock timestamp"


class CaseRule(KeyedRule):
    """Joins the hours in which an account has alerts into cases; ``alerts = 0`` takes a case back.

    ``quiet`` is in microseconds, an hour or more, so that the alerts of an hour always share a case.
    """

    memory = "hours array<struct<hour: bigint, first: bigint, last: bigint, n: bigint, version: bigint>>, told bigint"
    output = "account_id bigint, opened bigint, closes bigint, alerts bigint, closed boolean"

    def __init__(self, quiet: int):
        self.quiet = quiet

    def _cases(self, hours: list[tuple], now: int) -> dict[int, tuple]:
        """Start of every case with its end, number of alerts and whether it has closed."""
        found = []
        for _, first, last, n, _ in sorted(h for h in hours if h[3]):
            if found and first < found[-1][1]:
                found[-1][1:] = [last + self.quiet, found[-1][2] + n]
            else:
                found.append([first, last + self.quiet, n])
        return {opened: (closes, n, closes // 1000 <= now) for opened, closes, n in found}

    def _decide(self, key: tuple, before: dict[int, tuple], hours: list[tuple], now: int) -> Decision:
        cases = self._cases(hours, now)
        rows = [(key[0], opened, *case) for opened, case in cases.items() if before.get(opened) != case]
        rows += [(key[0], opened, before[opened][0], 0, True) for opened in before if opened not in cases]
        return Decision(rows, (hours, now), min((c[0] // 1000 for c in cases.values() if not c[2]), default=None))

    def on_rows(self, key, memory, rows, now) -> Decision:
        known, told = ([tuple(h) for h in memory[0]], memory[1]) if memory else ([], now)
        newest = {h[0]: h for h in known}
        for r in rows:
            if r["hour"] is not None and (r["hour"] not in newest or newest[r["hour"]][4] <= r["version"]):
                newest[r["hour"]] = (r["hour"], r["first"], r["last"], r["n"], r["version"])
        return self._decide(key, self._cases(known, told), sorted(newest.values()), now)

    def on_timer(self, key, memory, now) -> Decision:
        hours = [tuple(h) for h in memory[0]]
        return self._decide(key, self._cases(hours, memory[1]), hours, now)


class FraudCases:
    """``cases()`` has ``account_id, opened, closes, alerts, txns, amount, closed``, one row for each case."""

    def __init__(self, spark: SparkSession, base: str, quiet_seconds: int = 86400):
        if quiet_seconds < 3600:
            raise ValueError("quiet_seconds must be an hour or more")
        self.spark, self.base, self.quiet = spark, base, quiet_seconds * 1_000_000
        self.clock = VersionedTable(spark, f"{base}/clock", spark.createDataFrame([], "newest timestamp").schema)
        stored = spark.createDataFrame([], CaseRule.output).schema
        self.table = GroupedTable(spark, f"{base}/cases", stored, ["account_id"])
        for name, columns in (("payments", _PAYMENTS), ("bouts", _BOUTS)):  # streams and readers need a folder to look at
            spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{base}/{name}/{'day=1970-01-01/' if name == 'payments' else ''}batch=-1")

    def _payments(self) -> DataFrame:
        return self.spark.read.schema(_PAYMENTS).option("basePath", f"{self.base}/payments").parquet(f"{self.base}/payments")

    def _bouts(self, payments: DataFrame) -> DataFrame:
        """First and last alert and their number for each account and hour."""
        at = F.unix_micros("large_ts")
        found = transactions.small_then_large(payments).groupBy("account_id", F.floor(at / HOUR).alias("hour"))
        return found.agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the transactions of a micro-batch and hand on the hours whose alerts they change."""
        day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / (24 * HOUR)).cast("int"))
        rows = batch.where("ts is not null").select("txn_id", "account_id", "ts", "amount", day.alias("day"), F.lit(batch_id).alias("batch")).persist()
        try:
            days = [r[0] for r in rows.select("day").distinct().collect()]  # one row for each day of the batch
            if not days:
                return
            rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "day", "batch"
            ).parquet(f"{self.base}/payments")
            known = self.clock.read(at_most=batch_id).select("newest")
            self.clock.write(known.union(rows.select("ts")).agg(F.max("newest").alias("newest")), batch_id + 1)
            newest = self.clock.read(at_most=batch_id + 1).first()[0]

            # A transaction changes alerts of its own hour and of the next; those need the hour before, too.
            hour = F.floor(F.unix_micros("ts") / HOUR)
            touched = rows.select("account_id", hour.alias("hour")).distinct()
            hours = lambda *steps: touched.select("account_id", F.explode(F.array(*[F.col("hour") + s for s in steps])).alias("hour")).distinct()
            around = F.array(*[F.date_add("day", s) for s in (-1, 0, 1)])
            near_days = [r[0] for r in rows.select(F.explode(around)).distinct().collect()]
            stored = self._payments().where(F.col("day").isin(near_days) & (F.col("batch") <= batch_id)).withColumn("hour", hour)
            near = stored.join(hours(-1, 0, 1), ["account_id", "hour"], "left_semi").persist()
            try:
                before = self._bouts(near.where(F.col("batch") < batch_id))
                after = self._bouts(near).join(before.withColumnsRenamed({"first": "f", "last": "l", "n": "m"}), ["account_id", "hour"], "full")
                changed = after.where(~(F.col("first").eqNullSafe(F.col("f")) & F.col("last").eqNullSafe(F.col("l")) & F.col("n").eqNullSafe(F.col("m"))))
                changed = changed.join(hours(0, 1), ["account_id", "hour"], "left_semi")
                # The clock runs a second ahead, as a row at the watermark itself would be dropped; the row without an account moves it on.
                clock = F.lit(newest) + F.expr("interval 1 second")
                facts = changed.select("account_id", "hour", "first", "last", F.coalesce("n", F.lit(0)).alias("n"))
                tick = self.spark.createDataFrame([(None,) * 5], "account_id bigint, hour bigint, first bigint, last bigint, n bigint")
                facts.union(tick).withColumns({"version": F.lit(batch_id).cast("bigint"), "clock": clock}).coalesce(8).write.mode(
                    "overwrite"
                ).parquet(f"{self.base}/bouts/batch={batch_id}")
            finally:
                near.unpersist()
        finally:
            rows.unpersist()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                self.table.upsert(batch, ["account_id", "opened"], ["closes", "alerts", "closed"], batch_id + 1)
        finally:
            batch.unpersist()

    def run(self, txns: DataFrame, checkpoint: str) -> None:
        """Process what a stream of transactions has available; started again, it goes on from there."""
        run_available(txns.writeStream.foreachBatch(self.store), f"{checkpoint}/transactions")
        bouts = self.spark.readStream.schema(_BOUTS).parquet(f"{self.base}/bouts/batch=*").withWatermark("clock", "1 second")
        cases = apply_rule(bouts, ["account_id"], CaseRule(self.quiet))
        with rule_memory(self.spark):
            run_available(cases.writeStream.foreachBatch(self._update), f"{checkpoint}/cases")

    def cases(self) -> DataFrame:
        """The cases so far, with all transactions of the account between their start and end."""
        bounds = self.table.read().where("alerts > 0")
        date = lambda c: F.date_from_unix_date(F.floor(F.col(c) / (24 * HOUR)).cast("int"))
        by_day = bounds.select("account_id", "opened", "closes", F.explode(F.sequence(date("opened"), date("closes"))).alias("day"))
        at = F.unix_micros("ts")
        inside = by_day.join(self._payments(), ["account_id", "day"]).where((at >= F.col("opened")) & (at < F.col("closes")))
        totals = inside.dropDuplicates(["account_id", "opened", "txn_id"]).groupBy("account_id", "opened").agg(
            F.count("*").alias("txns"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount")
        )
        return bounds.join(totals, ["account_id", "opened"]).select(
            "account_id", F.timestamp_micros("opened").alias("opened"), F.timestamp_micros("closes").alias("closes"),
            "alerts", "txns", "amount", "closed",
        )
