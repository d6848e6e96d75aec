"""Streaming jobs, and the batch jobs built on user functions.

Each ``*_job`` function takes a streaming DataFrame plus output and checkpoint
folders, runs the stream until the available input is processed, and can be
started again on the same checkpoint to resume.  The named functions at the end
wire a job to the tables of a folder (each table streamed as arriving files),
write under the session's checkpoint folder, and return the job's output table.

Exactly-once output comes from three mechanisms: the file sink's commit log
(append jobs), ``foreachBatch`` writes keyed by batch id that a replay overwrites
with identical content, and absolute (never incremental) values in upserts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeworks.functions.eventtime import event_timestamp
from edgeworks.functions.javatext import java_double_string
from edgeworks.operators import ingest, topic, transactions, words
from edgeworks.operators.udf import parse_lines_with_setup
from edgeworks.schemas import TRAFFIC_HASH, TRAFFIC_STORE, TRANSACTIONS, schema_of
from edgeworks.session import work_dir
from edgeworks.sinks.console import print_rows
from edgeworks.sinks.store import GroupedTable, VersionedTable, versioned_upsert
from edgeworks.sources.tables import balanced, read_table, stream_table
from edgeworks.sources.topic import stream_topic_export
from edgeworks.streaming.batch_state import TRAFFIC_STATE, latest_per_domain, running_with_state, running_with_totals
from edgeworks.streaming.fraud_cases import FraudCases
from edgeworks.streaming.runner import append_to_files, run_available
from edgeworks.streaming.seen_offsets import SeenOffsets
from edgeworks.streaming.trending import TrendingWords
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, TimestampType

ACCESS_TOPIC = "edge-access"
WORDS_TOPIC = "edge-words"
TRAFFIC_HASH_NAME = "domain-traffic"

OUTCOME_COLUMNS = ["seq", "source_file", "value", "time", "domain", "traffic", "reason"]


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --------------------------------------------------------------------------- ingest

_OUTCOMES = schema_of(
    ("seq", LongType()),
    ("source_file", StringType()),
    ("value", StringType()),
    ("time", LongType()),
    ("domain", StringType()),
    ("traffic", DoubleType()),
    ("reason", StringType()),
    ("batch", LongType()),
    ("outcome", StringType()),
)


def write_outcomes(parsed: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's parsed lines, accepted and quarantined, in one pass."""
    parsed.select(*OUTCOME_COLUMNS, ingest.outcome(F.col("reason")).alias("outcome")).write.mode(
        "overwrite"
    ).partitionBy("outcome").parquet(f"{out_dir}/batch={batch_id}")


def read_outcomes(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted records and quarantined lines written by :func:`ingest_job`."""
    written = _read_or_empty(spark, out_dir, _OUTCOMES)
    accepted = written.where(F.col("outcome") == "accepted").select("seq", "time", "domain", "traffic")
    rejected = written.where(F.col("outcome") == "rejected").select("seq", "source_file", "value", "reason")
    return accepted, rejected


def ingest_job(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Stream access-log lines into a typed table plus a quarantine of rejected lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_outcomes(ingest.parse_access_lines(balanced(batch)), out_dir, batch_id)

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


# ------------------------------------------------------------- running records

def running_word_count_job(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """One row per word occurrence with the word's count so far, in a folder for each micro-batch."""
    state = GroupedTable(lines.sparkSession, f"{checkpoint}/totals", schema_of(("word", StringType()), *_TOTALS), ["word"])

    def write(batch: DataFrame, batch_id: int) -> None:
        found = words.tokenize(balanced(batch)).persist()
        try:
            order = ["line_id", "pos"]
            running = running_with_totals(found, state, batch_id, "word", order, words.LINE_BUCKET_WIDTH)
            counted = running.select("line_id", "pos", "word", F.col("n").alias("count"))
            counted.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        finally:
            found.unpersist()

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def keyed_sequence_job(txns: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Every arriving transaction with its number and the running amount of its account."""
    schema = schema_of(("account_id", LongType()), *_TOTALS)
    state = GroupedTable(txns.sparkSession, f"{checkpoint}/totals", schema, ["account_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = balanced(batch).select("account_id", "txn_id", "amount").persist()
        try:
            width = transactions.TXN_BUCKET_WIDTH
            running = running_with_totals(rows, state, batch_id, "account_id", ["txn_id"], width, "amount")
            numbered = running.select("account_id", "n", "txn_id", "amount", F.col("total").alias("running_amount"))
            numbered.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        finally:
            rows.unpersist()

    run_available(txns.writeStream.foreachBatch(write), checkpoint)


_TOTALS = [("n", LongType()), ("total", DoubleType())]
_COUNTED_WORDS = schema_of(
    ("line_id", LongType()), ("pos", IntegerType()), ("word", StringType()), ("count", LongType()), ("batch", LongType())
)
_SEQUENCE = schema_of(
    ("account_id", LongType()), ("n", LongType()), ("txn_id", LongType()), ("amount", DoubleType()),
    ("running_amount", DoubleType()), ("batch", LongType()),
)


# ------------------------------------------------------------------ results tables

def totals_table_job(totals: DataFrame, table: VersionedTable | GroupedTable, keys: list[str], values: list[str], checkpoint: str) -> None:
    """Keep a results table current from a streaming aggregation in update mode."""
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(versioned_upsert(table, keys, values)), checkpoint
    )


def domain_totals_stream(records: DataFrame) -> DataFrame:
    return records.groupBy("domain").agg(F.sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ store upserts

def accumulate_totals(previous: DataFrame, records: DataFrame) -> DataFrame:
    """Per-domain state after adding ``records``: rows of touched domains only."""
    batch = records.groupBy("domain").agg(
        F.sum("traffic").alias("_sum"),
        F.min_by("time", "seq").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )
    joined = batch.join(previous, on="domain", how="left")
    return joined.select(
        "domain",
        F.when(F.col("total").isNull(), F.col("_sum")).otherwise(F.col("total") + F.col("_sum")).alias("total"),
        F.coalesce(F.col("first_time"), F.col("_first")).alias("first_time"),
        (F.coalesce(F.col("n"), F.lit(0)) + F.col("_n")).alias("n"),
    )


class TrafficUpsertJob:
    """Access lines to per-domain totals upserted into a store, one micro-batch at a time.

    Per batch: parse; quarantine rejected lines; compute running records on top
    of the per-domain state (printed and, optionally, written as text); advance
    the state; upsert each touched domain's absolute total into the store.  The
    batch is persisted while its outputs are written and released afterwards.

    The store is a file table under ``base`` unless ``writer`` is given: it then gets the
    updates of every batch, ``(domain, traffic)`` or for ``store_kind="hash"``
    ``(hash_name, field, value)``, and writes them to a database or key-value service, as
    :func:`~edgeworks.sinks.store.jdbc_upsert` and
    :func:`~edgeworks.sinks.store.hash_upsert_partitions` do.  A batch may come twice, with
    the same values.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        store_kind: str | None = "table",
        print_records: bool = True,
        text_sink: bool = False,
        running_sink: bool = False,
        writer: Callable[[DataFrame], None] | None = None,
    ):
        self.spark = spark
        self.base = base
        self.store_kind = store_kind
        self.print_records = print_records
        self.text_sink = text_sink
        self.running_sink = running_sink
        self.writer = writer
        schema, keys = (TRAFFIC_HASH, ["hash_name", "field"]) if store_kind == "hash" else (TRAFFIC_STORE, ["domain"])
        self.store = GroupedTable(spark, f"{base}/store", schema, keys)
        self.state = GroupedTable(spark, f"{base}/state", TRAFFIC_STATE, ["domain"])
        self.quarantine = f"{base}/quarantine"
        self.text_dir = f"{base}/text"
        self.counts_dir = f"{base}/sink_counts"
        self.running_dir = f"{base}/running"

    def seed_store(self, content: DataFrame) -> None:
        self.store.seed(content)

    def _updates(self, totals: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
        if self.store_kind == "table":
            return totals.select("domain", F.col("total").alias("traffic")), ["domain"], ["traffic"]
        rows = totals.select(
            F.lit(TRAFFIC_HASH_NAME).alias("hash_name"),
            F.col("domain").alias("field"),
            java_double_string("total").alias("value"),
        )
        return rows, ["hash_name", "field"], ["value"]

    def process(self, parsed: DataFrame, batch_id: int, rejected: DataFrame) -> None:
        parsed = parsed.persist()
        try:
            rejected.write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
            records = ingest.accepted_records(parsed)
            previous = self.state.read(at_most=batch_id, near=records)
            if self.print_records or self.text_sink or self.running_sink:
                running = running_with_state(records, previous).persist()
                try:
                    counts = []
                    if self.print_records:
                        print_rows(running)
                    if self.running_sink:
                        running.select("seq", "time", "domain", "traffic").write.mode("overwrite").parquet(
                            f"{self.running_dir}/batch={batch_id}"
                        )
                    if self.text_sink:
                        from edgeworks.operators.traffic import access_log_text

                        access_log_text(running).select("line").write.mode("overwrite").text(
                            f"{self.text_dir}/batch={batch_id}"
                        )
                    totals = latest_per_domain(running)
                    self._upsert(totals, batch_id)
                    if self.text_sink:
                        written = self.spark.read.text(f"{self.text_dir}/batch={batch_id}").count()
                        held = lambda table: table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
                        counts = [("text", written), ("store", held(self.state.read(batch_id + 1)) - held(self.state.read(batch_id)))]
                    if counts:
                        self.spark.createDataFrame(counts, "sink string, rows long").write.mode("overwrite").parquet(
                            f"{self.counts_dir}/batch={batch_id}"
                        )
                finally:
                    running.unpersist()
            else:
                self._upsert(accumulate_totals(previous, records), batch_id)
        finally:
            parsed.unpersist()

    def _upsert(self, totals: DataFrame, batch_id: int) -> None:
        totals = totals.persist()
        try:
            self.state.upsert(totals, ["domain"], ["total", "first_time", "n"], batch_id + 1)
            if self.store_kind is None:
                return
            updates, keys, values = self._updates(totals)
            if self.writer:
                self.writer(updates)
                return
            self.store.upsert(updates, keys, values, batch_id + 1)
        finally:
            totals.unpersist()

    def run_lines(self, lines: DataFrame, checkpoint: str) -> None:
        """Run over a stream of raw access lines (``seq, source_file, value``)."""

        def write(batch: DataFrame, batch_id: int) -> None:
            if batch.isEmpty():
                return
            parsed = ingest.parse_access_lines(balanced(batch))
            self.process(parsed, batch_id, ingest.rejected_lines(parsed))

        run_available(lines.writeStream.foreachBatch(write), checkpoint)

    def run_topic(self, records: DataFrame, checkpoint: str) -> None:
        """Run over topic records, each of which counts once; undecodable and rejected ones are quarantined."""
        seen = SeenOffsets(self.spark, f"{checkpoint}/seen")

        def write(batch: DataFrame, batch_id: int) -> None:
            batch = balanced(batch).persist()
            try:
                if not batch.isEmpty():
                    write_records(seen.first_deliveries(batch, batch_id), batch_id)
            finally:
                batch.unpersist()

        def write_records(batch: DataFrame, batch_id: int) -> None:
            decoded = topic.decode_values(batch).withColumn("payload", F.col("value"))
            parsed = ingest.parse_access_lines(
                decoded.withColumn("seq", F.col("offset")).withColumn("source_file", F.concat_ws(":", "topic", "partition")),
                value="line",
            )
            parsed = parsed.withColumn("reason", F.coalesce(F.col("problem"), F.col("reason")))
            rejected = parsed.where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "payload", F.col("line").alias("value"), "reason"
            )
            self.process(parsed, batch_id, rejected)

        run_available(records.writeStream.foreachBatch(write), checkpoint)

    def running_records(self) -> DataFrame:
        """Running records written by the running sink, one per accepted line."""
        schema = schema_of(
            ("seq", LongType()), ("time", LongType()), ("domain", StringType()), ("traffic", DoubleType()), ("batch", LongType())
        )
        return _read_or_empty(self.spark, self.running_dir, schema).drop("batch")

    def sink_counts(self) -> DataFrame:
        counts = _read_or_empty(self.spark, self.counts_dir, schema_of(("sink", StringType()), ("rows", LongType())))
        return counts.groupBy("sink").agg(F.sum("rows").alias("rows"))


# ------------------------------------------------------------------ topic jobs

def dedup_topic_stream(records: DataFrame) -> DataFrame:
    """Drop redelivered topic records, however late they or their first delivery arrive.

    The state store keeps the offsets seen.  There is no watermark: it would also drop first
    deliveries, as topic partitions are rarely read at the same pace.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])


def topic_ingest_job(records: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Decode and parse access lines from topic records, each record once; bad records are quarantined."""
    seen = SeenOffsets(records.sparkSession, f"{checkpoint}/seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = balanced(batch).persist()
        try:
            if not batch.isEmpty():
                write_records(seen.first_deliveries(batch, batch_id), batch_id)
        finally:
            batch.unpersist()

    def write_records(batch: DataFrame, batch_id: int) -> None:
        decoded = topic.decode_values(batch)
        parsed = ingest.parse_access_lines(decoded.withColumn("payload", F.col("value")), value="line")
        parsed = parsed.withColumn("reason", F.coalesce(F.col("problem"), F.col("reason")))
        parsed.select(
            "topic", "partition", "offset", "time", "domain", "traffic", "reason",
            F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
            F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        ).write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/batch={batch_id}")

    run_available(records.writeStream.foreachBatch(write), checkpoint)


_TOPIC_OUTCOMES = schema_of(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("time", LongType()),
    ("domain", StringType()),
    ("traffic", DoubleType()),
    ("reason", StringType()),
    ("batch", LongType()),
    ("outcome", StringType()),
)


# ------------------------------------------------------------------ transactions

def transaction_merge_job(txns: DataFrame, table_dir: str, checkpoint: str, range_width: int = 1 << 20) -> None:
    """Merge arriving transactions into a table keyed by ``txn_id``.

    Copies of a transaction are equal in every column, so replacing a known row
    leaves it unchanged: each batch writes only the ids the table does not hold
    yet (batch-local copies removed).  The table is partitioned by ``txn_range``
    (``txn_id`` div ``range_width``) and then by ``batch``; the anti-join with the
    existing rows joins on the range too, so dynamic partition pruning reads only
    the ranges the batch touches.  A replay of batch ``b`` compares with earlier
    batches only and overwrites its own ``batch=b`` partitions with the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        unique = transactions.dedup_transactions(batch).withColumn(
            "txn_range", F.floor(F.col("txn_id") / F.lit(range_width))
        )
        existing = (
            _read_or_empty(spark, table_dir, _TXN_TABLE)
            .where(F.col("batch") < batch_id)
            .select("txn_range", "txn_id")
        )
        fresh = unique.join(existing, on=["txn_range", "txn_id"], how="left_anti").withColumn(
            "batch", F.lit(batch_id).cast("bigint")
        )
        (
            fresh.hint("rebalance", "txn_range")  # few files for each range
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("txn_range", "batch")
            .parquet(table_dir)
        )

    run_available(txns.writeStream.foreachBatch(write), checkpoint)


_TXN_TABLE = StructType(
    TRANSACTIONS.fields + schema_of(("txn_range", LongType()), ("batch", LongType())).fields
)


class SmallThenLargeJob:
    """Small-then-large payment alerts on a stream whose payments arrive out of order.

    A payment waits until the newest time seen is ``lateness_seconds`` past it.  Then all payments
    up to there are known and are compared in time order, so the alerts are those of the batch
    operator.  A payment that arrives later still can't be placed any more: it goes to
    :meth:`late_payments` and raises no alert.

    The state table holds the waiting payments and, as a predecessor for the next ones, each
    account's last compared payment until the alert window has passed.
    """

    STATE = schema_of(
        ("account_id", LongType()), ("txn_id", LongType()), ("amount", DoubleType()), ("ts", TimestampType())
    )
    CLOCK = schema_of(("closed", LongType()))
    ALERTS = schema_of(
        ("account_id", LongType()), ("small_txn_id", LongType()), ("large_txn_id", LongType()),
        ("small_amount", DoubleType()), ("large_amount", DoubleType()), ("large_ts", TimestampType()),
        ("batch", LongType()),
    )

    def __init__(self, spark: SparkSession, base: str, small_below: float = 1.0, large_above: float = 500.0,
                 within_seconds: int = 60, lateness_seconds: int = 3 * 3600):
        self.spark = spark
        self.state = VersionedTable(spark, f"{base}/state", self.STATE)
        self.clock = VersionedTable(spark, f"{base}/clock", self.CLOCK)
        self.out_dir, self.late_dir = f"{base}/alerts", f"{base}/late"
        self.rule = (small_below, large_above, within_seconds)
        self.lateness = lateness_seconds * 1_000_000

    def _closed(self, at_most: int | None = None) -> int:
        """Time in microseconds up to which payments have been compared."""
        row = self.clock.read(at_most).first()
        return row["closed"] if row else -(1 << 62)

    def _alerts(self, payments: DataFrame, closed: int) -> DataFrame:
        """Alerts whose large payment hasn't been compared before."""
        found = transactions.small_then_large(payments, *self.rule, dedup=False)
        return found.where(F.unix_micros("large_ts") >= closed)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        micros = F.unix_micros("ts")
        rows = batch.select(*self.STATE.names).persist()
        try:
            newest = rows.agg(F.max(micros)).first()[0]
            if newest is None:
                return
            before = self._closed(batch_id)
            closed = max(before, newest - self.lateness)
            rows.where(micros < before).write.mode("overwrite").parquet(f"{self.late_dir}/batch={batch_id}")
            known = self.state.read(batch_id).unionByName(rows.where(micros >= before))
            ready = known.where(micros < closed)
            self._alerts(ready, before).write.mode("overwrite").parquet(f"{self.out_dir}/batch={batch_id}")
            last = ready.where(micros >= closed - self.rule[2] * 1_000_000).groupBy("account_id").agg(
                F.max_by(F.struct("txn_id", "amount", "ts"), F.struct("ts", "txn_id")).alias("last")
            )
            kept = last.select("account_id", "last.*").unionByName(known.where(micros >= closed))
            self.state.write(kept, batch_id + 1)
            self.clock.write(self.spark.createDataFrame([(closed,)], self.CLOCK), batch_id + 1)
        finally:
            rows.unpersist()

    def run(self, txns: DataFrame, checkpoint: str) -> None:
        present = txns.where(F.col("ts").isNotNull() & F.col("amount").isNotNull())
        run_available(transactions.dedup_transactions(present).writeStream.foreachBatch(self.process), checkpoint)

    def alerts(self, ended: bool = False) -> DataFrame:
        """Alerts so far; if the stream has ``ended``, also those among the payments that still wait."""
        found = _read_or_empty(self.spark, self.out_dir, self.ALERTS).drop("batch")
        return found.unionByName(self._alerts(self.state.read(), self._closed())) if ended else found

    def late_payments(self) -> DataFrame:
        """Payments that arrived after their time had been compared."""
        return _read_or_empty(self.spark, self.late_dir, self.STATE)


# =========================================================== named jobs over a folder

def stream_access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log files ingested as a stream: typed records (rejects in the quarantine)."""
    base = work_dir(spark, "stream_access_log_ingest")
    ingest_job(stream_table(spark, folder, "access_lines"), f"{base}/out", f"{base}/checkpoint")
    return read_outcomes(spark, f"{base}/out")[0]


def stream_running_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """One running per-domain traffic record per accepted line of the stream.

    Each micro-batch's running values come from the skew-safe window on top of the
    per-domain state, which is kept as a versioned table in the checkpoint folder.
    """
    base = work_dir(spark, "stream_running_traffic")
    job = TrafficUpsertJob(spark, base, store_kind=None, print_records=False, running_sink=True)
    job.run_lines(stream_table(spark, folder, "access_lines"), f"{base}/checkpoint")
    return job.running_records()


def stream_latest_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Latest traffic total and row count per domain, kept current from the stream."""
    base = work_dir(spark, "stream_latest_traffic")
    schema = schema_of(("domain", StringType()), ("traffic", DoubleType()), ("rows", LongType()))
    table = GroupedTable(spark, f"{base}/table", schema, ["domain"])
    records = ingest.access_records(stream_table(spark, folder, "access_lines"))
    totals_table_job(domain_totals_stream(records), table, ["domain"], ["traffic", "rows"], f"{base}/checkpoint")
    return table.read()


def stream_word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept current from a stream of text lines."""
    base = work_dir(spark, "stream_word_count_totals")
    table = GroupedTable(spark, f"{base}/table", schema_of(("word", StringType()), ("count", LongType())), ["word"])
    counts = words.word_counts(words.tokenize(stream_table(spark, folder, "word_lines")))
    totals_table_job(counts, table, ["word"], ["count"], f"{base}/checkpoint")
    return table.read()


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence of the stream with the word's count so far."""
    base = work_dir(spark, "stream_running_word_count")
    running_word_count_job(stream_table(spark, folder, "word_lines"), f"{base}/out", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/out", _COUNTED_WORDS).drop("batch")


def socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count over a line stream.

    The job reads any line stream (:func:`edgeworks.sources.lines.line_stream`,
    including a network socket); here it streams the text-line table's files,
    which, unlike a socket, can be replayed after a failure.
    """
    base = work_dir(spark, "socket_word_count")
    running_word_count_job(stream_table(spark, folder, "word_lines"), f"{base}/out", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/out", _COUNTED_WORDS).select("word", "count")


def domain_traffic_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream access logs, print running records and upsert per-domain totals into the store."""
    base = work_dir(spark, "domain_traffic_store_upsert")
    job = TrafficUpsertJob(spark, base, store_kind="table", print_records=True)
    job.seed_store(read_table(spark, folder, "traffic_store"))
    job.run_lines(stream_table(spark, folder, "access_lines"), f"{base}/checkpoint")
    return job.store.read()


def domain_traffic_hash_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream access logs and keep per-domain totals as text in the key-value hash."""
    base = work_dir(spark, "domain_traffic_hash_upsert")
    job = TrafficUpsertJob(spark, base, store_kind="hash", print_records=False)
    job.seed_store(read_table(spark, folder, "traffic_hash"))
    job.run_lines(stream_table(spark, folder, "access_lines"), f"{base}/checkpoint")
    return job.store.read()


def fan_out_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Running records sent to a text folder and to the store upsert; records per sink."""
    base = work_dir(spark, "fan_out_sinks")
    job = TrafficUpsertJob(spark, base, store_kind="table", print_records=False, text_sink=True)
    job.seed_store(read_table(spark, folder, "traffic_store"))
    job.run_lines(stream_table(spark, folder, "access_lines"), f"{base}/checkpoint")
    return job.sink_counts()


def transaction_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert (the account id) per arriving transaction, appended exactly once."""
    base = work_dir(spark, "transaction_alerts")
    append_to_files(transactions.alerts(stream_table(spark, folder, "transactions")), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_keyed_transaction_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, every arriving transaction numbered with a running amount, state per account.

    The account's count and running amount are kept in the checkpoint folder and survive
    restarts; each micro-batch's rows of an account are taken in ``txn_id`` order.
    """
    base = work_dir(spark, "stream_keyed_transaction_sequence")
    keyed_sequence_job(stream_table(spark, folder, "transactions"), f"{base}/out", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/out", _SEQUENCE).drop("batch")


def transaction_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving transactions merged into a table keyed by transaction id."""
    base = work_dir(spark, "transaction_table_merge")
    transaction_merge_job(stream_table(spark, folder, "transactions"), f"{base}/table", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/table", _TXN_TABLE).drop("txn_range", "batch")


def stream_small_then_large_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Small-then-large payment alerts from a transaction stream with expiring per-account state."""
    base = work_dir(spark, "stream_small_then_large_alerts")
    job = SmallThenLargeJob(spark, base)
    job.run(stream_table(spark, folder, "transactions"), f"{base}/checkpoint")
    return job.alerts(ended=True)


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud alerts of a live transaction stream as cases: one for each account and bout, closed after a quiet day."""
    base = work_dir(spark, "fraud_cases")
    job = FraudCases(spark, base)
    job.run(stream_table(spark, folder, "transactions"), f"{base}/checkpoint")
    return job.cases()


def stream_traffic_hourly_watermark(spark: SparkSession, folder: str, lateness: str = "2 hours") -> DataFrame:
    """Hourly traffic per domain; a window closes once event time passes its end plus ``lateness``.

    Lines arriving after their window closed are dropped; windows still open when
    the input ends are not emitted.
    """
    base = work_dir(spark, "stream_traffic_hourly_watermark")
    records = ingest.access_records(stream_table(spark, folder, "access_lines"))
    timed = records.withColumn("event_ts", event_timestamp("time")).where(F.col("event_ts").isNotNull())
    hourly = (
        timed.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 hour").alias("w"), "domain")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("traffic").alias("traffic"))
        .select(F.col("w.start").alias("window_start"), "domain", "rows", "traffic")
    )
    append_to_files(hourly, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def kafka_access_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines from the topic: copies dropped, decoded and parsed (bad records quarantined)."""
    base = work_dir(spark, "kafka_access_ingest")
    records = stream_topic_export(spark, folder).where(F.col("topic") == ACCESS_TOPIC)
    topic_ingest_job(records, f"{base}/out", f"{base}/checkpoint")
    written = _read_or_empty(spark, f"{base}/out", _TOPIC_OUTCOMES)
    return written.where(F.col("outcome") == "accepted").select(
        F.col("partition").cast("int").alias("partition"), "offset", "time", "domain", "traffic"
    )


def kafka_domain_traffic_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Per-domain traffic totals from the topic upserted into the store."""
    base = work_dir(spark, "kafka_domain_traffic_upsert")
    job = TrafficUpsertJob(spark, base, store_kind="table", print_records=False)
    job.seed_store(read_table(spark, folder, "traffic_store"))
    records = stream_topic_export(spark, folder).where(F.col("topic") == ACCESS_TOPIC)
    job.run_topic(records, f"{base}/checkpoint")
    return job.store.read()


def kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the word topic, each record counted once."""
    base = work_dir(spark, "kafka_word_count")
    table = GroupedTable(spark, f"{base}/table", schema_of(("word", StringType()), ("count", LongType())), ["word"])
    records = dedup_topic_stream(stream_topic_export(spark, folder).where(F.col("topic") == WORDS_TOPIC))
    decoded = topic.decode_values(records).where(F.col("problem").isNull())
    counts = words.word_counts(words.tokenize(decoded, value="line", keep=[]))
    totals_table_job(counts, table, ["word"], ["count"], f"{base}/checkpoint")
    return table.read()


def topic_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the word topic that gained most against the day before, kept current from the stream."""
    base = work_dir(spark, "topic_trending_words")
    job = TrendingWords(spark, base)
    job.run(stream_topic_export(spark, folder).where(F.col("topic") == WORDS_TOPIC), f"{base}/checkpoint")
    return job.trends()


def map_with_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines parsed by a user function with per-task setup and teardown.

    Accepted and rejected lines are written in one pass; the accepted side is returned.
    """
    base = work_dir(spark, "map_with_setup")
    parsed = parse_lines_with_setup(read_table(spark, folder, "access_lines"))
    write_outcomes(parsed, f"{base}/out", 0)
    return read_outcomes(spark, f"{base}/out")[0]
