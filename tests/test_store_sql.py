"""Writers for outside stores, without a server: generated SQL, and a client that records its calls; text files and routes."""

import os

from pyspark.sql.functions import spark_partition_id

from edgeworks.operators import ingest
from edgeworks.operators.ranking import top_k_with_ties
from edgeworks.plans.access import domain_routing, labelled_text_output
from edgeworks.plans.streams import TrafficUpsertJob
from edgeworks.sinks.store import hash_upsert_partitions, upsert_statements


def test_upsert_statements_use_the_quoting_of_the_database():
    update, insert = upsert_statements("traffic", "staging", "`domain`", "`total`")
    assert update == (
        "UPDATE traffic SET `total` = (SELECT s.`total` FROM staging s WHERE s.`domain` = traffic.`domain`) "
        "WHERE `domain` IN (SELECT `domain` FROM staging)"
    )
    assert insert.startswith("INSERT INTO traffic (`domain`, `total`)") and '"' not in update + insert


def test_hash_writer_sends_every_row_in_groups(spark, scratch):
    class Client:
        """Writes what a key-value client would be told to a file."""

        def pipeline(self):
            return self

        def hset(self, *row):
            with open(f"{scratch}/calls", "a") as file:
                file.write("|".join(row) + "\n")

        def execute(self):
            with open(f"{scratch}/groups", "a") as file:
                file.write("x")

    rows = [("h", f"d{i}", f"{i}.0") for i in range(5)]
    batch = spark.createDataFrame(rows, "hash_name string, field string, value string").coalesce(1)
    hash_upsert_partitions(batch, Client, pipeline_size=2)
    assert open(f"{scratch}/calls").read().split() == ["|".join(r) for r in rows]
    assert open(f"{scratch}/groups").read() == "xxx"


def test_traffic_job_hands_absolute_totals_to_a_writer(spark, scratch):
    got = []
    write = lambda updates: got.append(sorted(map(tuple, updates.collect())))
    job = TrafficUpsertJob(spark, f"{scratch}/job", store_kind="hash", print_records=False, writer=write)
    for number, value in enumerate(["1,a,2", "2,a,3"]):
        lines = spark.createDataFrame([(number, "f", value)], "seq long, source_file string, value string")
        parsed = ingest.parse_access_lines(lines)
        job.process(parsed, number, ingest.rejected_lines(parsed))
    assert got == [[("domain-traffic", "a", "2.0")], [("domain-traffic", "a", "5.0")]]
    assert not job.store.versions()


def test_labelled_lines_in_one_file(spark, data_dir, scratch):
    text = labelled_text_output(spark, f"{data_dir}/sf0.001", one_file=True, out=f"{scratch}/text")
    assert len([name for name in os.listdir(f"{scratch}/text") if name.startswith("part-")]) == 1
    assert spark.read.text(f"{scratch}/text", lineSep="\n").count() == text.count()


def test_busy_routes_have_several_partitions(spark, data_dir):
    share = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 3, 1)
    rows = domain_routing(spark, f"{data_dir}/sf0.001").select("route", spark_partition_id().alias("part")).distinct().collect()
    assert all(r["part"] // share == r["route"] for r in rows)
    assert len([r for r in rows if r["route"] == 2]) == share


def test_top_values_with_fractions_keep_their_rows(spark):
    rows = spark.range(3000).selectExpr("id % 7 as k", "id * 0.1D as v").repartition(13)
    totals = rows.groupBy("k").agg({"v": "sum"}).withColumnRenamed("sum(v)", "v")
    assert top_k_with_ties(totals, "v", 7).count() == 7
