"""Operators documented to work on streams as well as tables."""

import os

from pyspark.sql import functions as F

from edgeworks.operators import ingest, routing
from edgeworks.schemas import ACCESS_LINES
from edgeworks.streaming.runner import append_to_files
from conftest import bag


def _stream(spark, data_dir, table, schema):
    folder = os.path.join(data_dir, "sf0.001")
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def test_routing_on_a_stream_places_rows_by_route(spark, data_dir, scratch):
    rules = spark.read.parquet(os.path.join(data_dir, "sf0.001", "route_rules.parquet"))
    records = ingest.access_records(_stream(spark, data_dir, "access_lines", ACCESS_LINES))
    placed = routing.place_by_route(routing.route_records(records, rules))
    out = placed.select("seq", "route", F.spark_partition_id().alias("pid"))
    append_to_files(out, f"{scratch}/out", f"{scratch}/ck")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert rows and all(r["route"] == r["pid"] for r in rows)
    batch = routing.route_records(
        ingest.access_records(spark.read.parquet(os.path.join(data_dir, "sf0.001", "access_lines.parquet"))), rules
    )
    assert sorted((r["seq"], r["route"]) for r in rows) == sorted((r["seq"], r["route"]) for r in batch.collect())


def test_daily_table_reload_is_idempotent(spark, data_dir, scratch):
    from edgeworks.plans.access import load_daily_table

    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "access_lines.parquet"))
    first = bag(load_daily_table(spark, lines, f"{scratch}/t", f"{scratch}/q"))
    second = bag(load_daily_table(spark, lines, f"{scratch}/t", f"{scratch}/q"))
    assert first == second
    assert len(first) == ingest.access_records(lines).count()
