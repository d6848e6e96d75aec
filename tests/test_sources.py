import lzma
import os

from pyspark.sql import functions as F

from edgeworks.operators import basic, ingest, traffic
from edgeworks.sources import custom, generated
from edgeworks.sources.lines import line_stream, read_text_lines
from edgeworks.streaming.runner import run_available
from conftest import bag


def test_range_double_and_threshold(spark):
    values = basic.number_range(spark, 1, 10, 3)
    assert values.rdd.getNumPartitions() == 3
    assert [r["value"] for r in basic.keep_above(values, "value", 5).orderBy("value").collect()] == [6, 7, 8, 9, 10]
    three = spark.createDataFrame([(1,), (2,), (3,)], "value int")
    assert [r["value"] for r in basic.double_values(three).collect()] == [2, 4, 6]


def test_text_scan_keeps_file_order(spark, scratch):
    path = os.path.join(scratch, "word.data")
    with open(path, "w") as f:
        f.write("flink,flink,hello,world,flink\n" * 2 + "flink,flink,hello,world,flink")
    lines = read_text_lines(spark, path)
    rows = lines.orderBy("seq").collect()
    assert len(rows) == 3 and all(r["value"] == "flink,flink,hello,world,flink" for r in rows)
    assert rows[0]["source_file"].endswith("word.data")


def test_line_stream_from_files(spark, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.log"), "w") as f:
        f.write("202512120010,cn.tim,2000\n202512120010,cn.xx,5000\n")
    stream = line_stream(spark, "files", path=landing)
    records = ingest.access_records(stream.withColumn("seq", F.lit(0).cast("bigint")))
    out = os.path.join(scratch, "out")
    run_available(records.writeStream.format("parquet").option("path", out), os.path.join(scratch, "ck"))
    assert bag(spark.read.parquet(out).select("domain", "traffic")) == [("cn.tim", 2000.0), ("cn.xx", 5000.0)]


def _archive(folder, name, data):
    with lzma.open(f"{folder}/.{name}", "wb") as file:
        file.write(data)
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def test_line_archives_batch_and_stream(spark, scratch):
    custom.register(spark)
    folder = os.path.join(scratch, "archives")
    os.mkdir(folder)
    _archive(folder, "m.xz", "1,a,2\r\n\nédge".encode() + b"\xff\n")  # made-up lines, one with a bad byte
    _archive(folder, "z.xz", b"")
    first = [("m.xz", 0, "1,a,2\r"), ("m.xz", 1, ""), ("m.xz", 2, "édge\ufffd")]
    assert sorted(map(tuple, spark.read.format("line_archives").load(folder).collect())) == first

    def run():
        stream = spark.readStream.format("line_archives").load(folder)
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").start(f"{scratch}/out")
        query.processAllAvailable()
        return query

    query = run()
    _archive(folder, "a.xz", b"early name\n")  # sorts before those already read
    query.processAllAvailable()
    query.stop()
    assert not query.isActive
    _archive(folder, "n.xz", b"after a stop\n")
    run().stop()
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    assert got == sorted([*first, ("a.xz", 0, "early name"), ("n.xz", 0, "after a stop")])


def test_synthetic_log_is_seeded_and_in_range(spark):
    a = generated.synthetic_access_log(spark, 500, seed=7, partitions=4)
    b = generated.synthetic_access_log(spark, 500, seed=7, partitions=2)
    assert bag(a) == bag(b)
    stats = a.agg(F.min("traffic"), F.max("traffic"), F.countDistinct("domain"), F.min("time")).first()
    assert 1000 <= stats[0] and stats[1] < 1001 and stats[2] == 3 and stats[3] == 1234567


def test_unnest_restores_records(spark):
    recs = ingest.access_records(
        spark.createDataFrame([(0, "f", "1,a,2"), (1, "f", "3,b,4")], "seq long, source_file string, value string")
    )
    keyed = traffic.keyed_records(recs)
    assert bag(basic.unnest_records(keyed).drop("partition_id")) == bag(recs.drop("seq"))


def test_exclude_literal_keeps_null_and_variants(spark):
    df = spark.createDataFrame([("pk",), ("PK",), ("pk1",), (None,), (" pk",)], "value string")
    assert sorted(map(repr, (r["value"] for r in basic.exclude_literal(df, "pk").collect()))) == sorted(
        map(repr, ["PK", "pk1", None, " pk"])
    )


def test_socket_line_stream_is_declared_without_connecting(spark):
    # Declaring the reader opens no connection; a listening server is only needed on start.
    stream = line_stream(spark, "socket", host="localhost", port=9999)
    assert stream.isStreaming
    assert [f.name for f in stream.schema.fields] == ["value", "timestamp"]
