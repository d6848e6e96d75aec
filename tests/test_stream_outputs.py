"""Stream jobs without exact reference SQL, checked against brute force."""

import datetime as dt
import os

import duckdb
import pytest

from edgeworks.functions.javatext import java_double_string
from edgeworks.operators import ingest, traffic, words
from edgeworks.plans import streams
from edgeworks.plans.reference_sql import DOMAIN_TRAFFIC_TOTALS
from conftest import bag


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_hash_upsert_sets_absolute_totals(spark, folder):
    con = duckdb.connect()
    for t in ("access_lines", "traffic_hash"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    totals = {d: t for d, _, t in con.execute(DOMAIN_TRAFFIC_TOTALS).fetchall()}
    before = con.execute("SELECT hash_name, field, value FROM traffic_hash").fetchall()
    expected = {(h, f): v for h, f, v in before}
    for d, t in totals.items():
        expected[("domain-traffic", d)] = t
    got = {(r["hash_name"], r["field"]): r["value"] for r in streams.domain_traffic_hash_upsert(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        if isinstance(value, float):
            number = float(got[key])
            same = number == value or (number != number and value != value)
            assert same or abs(number - value) <= 1e-9 * max(1.0, abs(value)), key
        else:
            assert got[key] == value, key


def test_hash_values_are_java_text(spark):
    df = spark.createDataFrame([(14127085.0,), (6000.0,), (float("nan"),)], "t double")
    assert [r[0] for r in df.select(java_double_string("t")).collect()] == ["1.4127085E7", "6000.0", "NaN"]


def test_hourly_watermark_windows_equal_batch_hours(spark, folder):
    got = streams.stream_traffic_hourly_watermark(spark, folder).collect()
    records = ingest.access_records(spark.read.parquet(os.path.join(folder, "access_lines.parquet")))
    batch = {(r["window_start"], r["domain"]): (r["rows"], r["traffic"]) for r in traffic.hourly_traffic(records).collect()}
    assert got, "closed windows are emitted"
    for r in got:
        rows, total = batch[(r["window_start"], r["domain"])]
        same = r["traffic"] == total or (r["traffic"] != r["traffic"] and total != total)
        assert r["rows"] == rows and (same or abs(r["traffic"] - total) <= 1e-6 * max(1.0, abs(total)))
    newest = max(k[0] for k in batch)
    for (start, domain), _ in batch.items():
        if start + dt.timedelta(hours=1) <= newest - dt.timedelta(hours=3):
            assert any(r["window_start"] == start and r["domain"] == domain for r in got)


def test_socket_word_count_gives_running_counts(spark, folder):
    got = bag(streams.socket_word_count(spark, folder))
    lines = spark.read.parquet(os.path.join(folder, "word_lines.parquet"))
    expected = bag(words.running_word_counts(words.tokenize(lines)).select("word", "count"))
    assert got == expected


def test_console_print_returns_every_record(spark, folder):
    from edgeworks.plans import access

    got = access.console_print(spark, folder)
    lines = spark.read.parquet(os.path.join(folder, "access_lines.parquet"))
    assert bag(got) == bag(ingest.access_records(lines))
