"""Batch equals stream: several micro-batches, a stop and a restart on the same checkpoint."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from edgeworks.operators import ingest, traffic, transactions, words
from edgeworks.plans import streams
from edgeworks.schemas import ACCESS_LINES, TRAFFIC_STORE, TRANSACTIONS, WORD_LINES, schema_of
from edgeworks.sinks.store import VersionedTable, upsert_rows
from conftest import bag
from pyspark.sql.types import DoubleType, LongType, StringType


def stage(table_path, landing, parts, first, last, order):
    """Write rows of a table as ``parts`` files in ``order`` (stored order when None); copy parts [first, last)."""
    table = pq.read_table(table_path)
    table = table.sort_by(order) if order else table
    n = table.num_rows
    os.makedirs(landing, exist_ok=True)
    for k in range(first, last):
        lo, hi = n * k // parts, n * (k + 1) // parts
        path = os.path.join(landing, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def stream_of(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing)


def two_phase(spark, data_dir, scratch, table, schema, order, run):
    """Run ``run(stream, base)`` over the first half of the files, then again after the rest land."""
    src = os.path.join(data_dir, "sf0.001", f"{table}.parquet")
    landing = os.path.join(scratch, "landing")
    stage(src, landing, 4, 0, 2, order)
    run(stream_of(spark, landing, schema), scratch)
    stage(src, landing, 4, 2, 4, order)
    run(stream_of(spark, landing, schema), scratch)


def rounded(rows):
    def cell(v):
        if isinstance(v, float):
            return "NaN" if v != v else round(v, 6)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture
def access(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "access_lines.parquet"))


def test_ingest_stream_equals_batch(spark, data_dir, scratch, access):
    two_phase(spark, data_dir, scratch, "access_lines", ACCESS_LINES, "seq",
              lambda s, b: streams.ingest_job(s, f"{b}/out", f"{b}/ck"))
    accepted, rejected = streams.read_outcomes(spark, f"{scratch}/out")
    parsed = ingest.parse_access_lines(access)
    assert bag(accepted) == bag(ingest.accepted_records(parsed))
    assert bag(rejected) == bag(ingest.rejected_lines(parsed))


def test_running_traffic_table_state_equals_batch(spark, data_dir, scratch, access):
    job = streams.TrafficUpsertJob(spark, f"{scratch}/job", store_kind=None, print_records=False, running_sink=True)
    two_phase(spark, data_dir, scratch, "access_lines", ACCESS_LINES, "seq", lambda s, b: job.run_lines(s, f"{b}/ck"))
    expected = traffic.running_traffic(ingest.access_records(access))
    assert rounded(job.running_records().collect()) == rounded(expected.collect())


def test_running_word_count_stream_equals_batch(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "word_lines.parquet"))
    two_phase(spark, data_dir, scratch, "word_lines", WORD_LINES, "line_id",
              lambda s, b: streams.running_word_count_job(s, f"{b}/out", f"{b}/ck"))
    got = bag(spark.read.parquet(f"{scratch}/out").drop("batch"))
    assert got == bag(words.running_word_counts(words.tokenize(lines)))


def test_latest_traffic_table_equals_totals(spark, data_dir, scratch, access):
    schema = schema_of(("domain", StringType()), ("traffic", DoubleType()), ("rows", LongType()))
    table = VersionedTable(spark, f"{scratch}/table", schema)

    def run(s, b):
        totals = streams.domain_totals_stream(ingest.access_records(s))
        streams.totals_table_job(totals, table, ["domain"], ["traffic", "rows"], f"{b}/ck")

    two_phase(spark, data_dir, scratch, "access_lines", ACCESS_LINES, "seq", run)
    expected = traffic.domain_totals(ingest.access_records(access)).select("domain", "traffic", "rows")
    assert rounded(table.read().collect()) == rounded(expected.collect())
    assert max(table.versions()) == 4  # one version per micro-batch, four batches


def test_store_upsert_stream_and_replay(spark, data_dir, scratch, access):
    seed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "traffic_store.parquet"))
    job = streams.TrafficUpsertJob(spark, f"{scratch}/job", "table", print_records=False, text_sink=True)
    job.seed_store(seed)
    two_phase(spark, data_dir, scratch, "access_lines", ACCESS_LINES, "seq",
              lambda s, b: job.run_lines(s, f"{b}/ck"))
    totals = traffic.domain_totals(ingest.access_records(access)).select("domain", "traffic")
    expected = upsert_rows(seed, totals, ["domain"], ["traffic"])
    before = rounded(job.store.read().collect())
    assert before == rounded(expected.collect())
    # Replaying the last micro-batch rewrites the same content.
    last = job.store.versions()[-1] - 1
    landing = os.path.join(scratch, "landing", "part-003.parquet")
    batch = spark.read.schema(ACCESS_LINES).parquet(landing)
    parsed = ingest.parse_access_lines(batch)
    job.process(parsed, last, ingest.rejected_lines(parsed))
    assert rounded(job.store.read().collect()) == before
    counts = dict(bag(job.sink_counts()))
    n = ingest.access_records(access).count()
    assert counts == {"text": n, "store": n}


def test_transaction_merge_and_alerts(spark, data_dir, scratch):
    txns = spark.read.parquet(os.path.join(data_dir, "sf0.001", "transactions.parquet"))

    def run(s, b):
        streams.transaction_merge_job(s, f"{b}/table", f"{b}/ck")

    two_phase(spark, data_dir, scratch, "transactions", TRANSACTIONS, "txn_id", run)
    merged = spark.read.parquet(f"{scratch}/table").drop("txn_range", "batch")
    assert bag(merged) == bag(transactions.dedup_transactions(txns))


def test_keyed_sequence_stream_equals_batch(spark, data_dir, scratch):
    txns = spark.read.parquet(os.path.join(data_dir, "sf0.001", "transactions.parquet"))
    two_phase(spark, data_dir, scratch, "transactions", TRANSACTIONS, "txn_id",
              lambda s, b: streams.keyed_sequence_job(s, f"{b}/out", f"{b}/ck"))
    got = spark.read.parquet(f"{scratch}/out").select("account_id", "txn_id", "amount", "running_amount", "n")
    exp = transactions.keyed_sequence(txns).select("account_id", "txn_id", "amount", "running_amount", "n")
    assert rounded(got.collect()) == rounded(exp.collect())


def test_store_schema_constant():
    assert [f.name for f in TRAFFIC_STORE.fields] == ["domain", "traffic"]


def test_versioned_table_keeps_recent_versions_only(spark, scratch):
    schema = schema_of(("k", StringType()), ("v", LongType()))
    table = VersionedTable(spark, f"{scratch}/t", schema, keep=2)
    for version in range(5):
        table.write(spark.createDataFrame([("a", version)], schema), version)
    assert table.versions() == [3, 4]
    assert table.read(at_most=3).collect()[0]["v"] == 3
    assert table.read().collect()[0]["v"] == 4
    # A replay of a version rewrites it without touching the others.
    table.write(spark.createDataFrame([("a", 4)], schema), 4)
    assert table.versions() == [3, 4]


def test_upsert_rows_replaces_duplicates_and_keeps_null_keys(spark):
    store = spark.createDataFrame([("a", 1.0), ("z", 9.0), ("a", 2.0), (None, 5.0)], "domain string, traffic double")
    updates = spark.createDataFrame([("a", 6.0), ("b", 17.0)], "domain string, traffic double")
    once = upsert_rows(store, updates, ["domain"], ["traffic"])
    twice = upsert_rows(once, updates, ["domain"], ["traffic"])
    expected = sorted([("a", 6.0), ("a", 6.0), ("z", 9.0), (None, 5.0), ("b", 17.0)], key=repr)
    assert bag(once) == expected and bag(twice) == expected


def test_small_then_large_stream_jobs_equal_batch(spark, data_dir, scratch):
    txns = spark.read.parquet(os.path.join(data_dir, "sf0.01", "transactions.parquet"))
    expected = rounded(transactions.small_then_large(txns).collect())
    src = os.path.join(data_dir, "sf0.01", "transactions.parquet")
    landing = os.path.join(scratch, "landing")
    order = None  # arrival order: some payments come up to three hours late
    job = streams.SmallThenLargeJob(spark, f"{scratch}/job")

    stage(src, landing, 4, 0, 2, order)
    job.run(stream_of(spark, landing, TRANSACTIONS), f"{scratch}/ck")
    stage(src, landing, 4, 2, 4, order)
    job.run(stream_of(spark, landing, TRANSACTIONS), f"{scratch}/ck")
    assert job.late_payments().count() == 0
    assert rounded(job.alerts(ended=True).collect()) == expected


def test_payments_out_of_order_raise_no_false_alert(spark, scratch):
    at = lambda s: datetime.datetime(2026, 3, 2, 12, 0, s)
    batches = [[(1, 7, at(40), 0.5)], [(2, 7, at(10), 900.0)], [(3, 7, at(50), 800.0)]]
    job = streams.SmallThenLargeJob(spark, f"{scratch}/job")
    for k, rows in enumerate(batches):
        job.process(spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double"), k)
    assert [r["large_txn_id"] for r in job.alerts(ended=True).collect()] == [3]
    strict = streams.SmallThenLargeJob(spark, f"{scratch}/strict", lateness_seconds=5)
    for k, rows in enumerate(batches):
        strict.process(spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double"), k)
    assert [r["txn_id"] for r in strict.late_payments().collect()] == [2]
    assert [r["large_txn_id"] for r in strict.alerts(ended=True).collect()] == [3]


def test_transaction_dedup_stream_equals_batch(spark, data_dir, scratch):
    txns = spark.read.parquet(os.path.join(data_dir, "sf0.001", "transactions.parquet"))
    # Arrival order: redelivered copies come after their first delivery, often in a later batch.
    order = None
    src = os.path.join(data_dir, "sf0.001", "transactions.parquet")
    landing = os.path.join(scratch, "landing")

    def run():
        stream = transactions.dedup_transactions(stream_of(spark, landing, TRANSACTIONS))
        streams.append_to_files(stream, f"{scratch}/out", f"{scratch}/ck")

    stage(src, landing, 4, 0, 2, order)
    run()
    stage(src, landing, 4, 2, 4, order)
    run()
    assert bag(spark.read.parquet(f"{scratch}/out")) == bag(transactions.dedup_transactions(txns))
