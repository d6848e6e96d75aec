import os
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle

from edgeworks.operators.udf import TaskFunction, map_with_setup, parse_lines_with_setup, parse_long
from conftest import bag
from edgeworks.operators import ingest


# Ship this module's classes to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Recorder(TaskFunction):
    """Writes a marker file on every setup and teardown so the test can count them."""

    def __init__(self, folder, fail=False):
        self.folder = folder
        self.fail = fail

    def open(self, partition_id, attempt):
        self.tag = f"{partition_id}-{attempt}"
        open(os.path.join(self.folder, f"open-{self.tag}"), "w").close()

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        if self.fail:
            raise ValueError("failing on purpose")
        return batch

    def close(self):
        open(os.path.join(self.folder, f"close-{self.tag}"), "w").close()


def test_setup_and_teardown_once_per_task(spark, scratch):
    df = spark.range(0, 1000, 1, 4).selectExpr("id AS value")
    assert map_with_setup(df, Recorder(scratch), "value long").count() == 1000
    names = sorted(os.listdir(scratch))
    assert len([n for n in names if n.startswith("open-")]) == 4
    assert sorted(n[5:] for n in names if n.startswith("open-")) == sorted(n[6:] for n in names if n.startswith("close-"))


def test_teardown_runs_when_the_task_fails(spark, scratch):
    df = spark.range(0, 10, 1, 1).selectExpr("id AS value")
    with pytest.raises(Exception):
        map_with_setup(df, Recorder(scratch, fail=True), "value long").collect()
    names = os.listdir(scratch)
    opened = {n[5:] for n in names if n.startswith("open-")}
    closed = {n[6:] for n in names if n.startswith("close-")}
    assert opened and opened == closed


def test_python_parser_equals_column_parser(spark):
    values = ["1,x,2,extra", "1, x , 2", "1,,2", "1,x", "", "1 ,x,2", "1,x,abc", "+7,x,1e3", "1,x,NaN", " 5,y,2.5f\r"]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(values)], "seq long, source_file string, value string")
    got = parse_lines_with_setup(df)
    expected = ingest.parse_access_lines(df)
    assert bag(ingest.accepted_records(got)) == bag(ingest.accepted_records(expected))
    assert bag(ingest.rejected_lines(got)) == bag(ingest.rejected_lines(expected))


def test_long_numbers_are_read_or_rejected(spark):
    limits = {"-9223372036854775808": -(2**63), "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "-0": 0}
    assert {text: parse_long(text) for text in limits} == limits
    rows = [(1, "f", "9" * 5000 + ",a,1"), (2, "f", "-" + "0" * 5000 + "7,a,1")]
    got = parse_lines_with_setup(spark.createDataFrame(rows, "seq long, source_file string, value string"))
    assert sorted((r["seq"], r["time"], r["reason"]) for r in got.collect()) == [(1, None, "bad_time"), (2, -7, None)]
