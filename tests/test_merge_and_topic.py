from pyspark.sql import functions as F

from edgeworks.operators import merge, students
from conftest import bag


def test_co_map(spark):
    left = spark.createDataFrame([("x",)], "value string")
    right = spark.createDataFrame([(1, "Ada", 20), (2, None, None)], "id long, name string, age int")
    got = bag(
        merge.co_map(
            left,
            right,
            lambda df: df.select(F.concat("value", F.lit("-CoMap")).alias("value")),
            lambda df: df.select(F.col("name").alias("value")),
        )
    )
    assert got == sorted([("x-CoMap",), ("Ada",), (None,)], key=repr)


def test_co_flat_map(spark):
    left = spark.createDataFrame([("a b c",), ("d e f",)], "value string")
    right = spark.createDataFrame([("1,2,3",), ("4,5,6",), ("1,,2,,",), (",",)], "value string")
    got = sorted(v for (v,) in bag(merge.co_flat_map(left, right)))
    assert got == sorted(list("abcdef123456") + ["1", "", "2"])


def test_self_union_and_zero_nulls(spark):
    df = spark.createDataFrame([(1, "Ada", None), (2, None, 30)], "id long, name string, age int")
    got = bag(merge.self_union(students.zero_null_numbers(df)))
    assert got == [(1, "Ada", 0), (1, "Ada", 0), (2, None, 30), (2, None, 30)]
    text = bag(students.student_text(students.zero_null_numbers(df)))
    assert text == [(1, "Student{name='Ada', id=1, age=0}"), (2, "Student{name='null', id=2, age=30}")]


def _records(spark):
    # Made-up topic records: a copy, a tombstone and bytes that are not UTF-8.
    rows = [
        (None, b"1,a,2", "edge-access", 0, 0, None, 0),
        (None, b"1,a,2", "edge-access", 0, 0, None, 0),
        (None, None, "edge-access", 0, 1, None, 0),
        (None, b"\xff\xfe", "edge-access", 1, 5, None, 0),
        (None, "café,x".encode(), "edge-words", 0, 0, None, 0),
    ]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
