"""Gaps in hourly log files."""

import datetime as dt

from edgeworks.operators.delivery import delivery_report

DAYS = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]


def test_gaps_of_every_server_and_day(spark):
    files = [
        ("a/access-2026030200.log", None), ("a/access-2026030200.log", "bad_time"), ("a/access-2026030223.log.1", None),
        ("b/access-2026030205.log", "too_few_fields"), ("b/access-2026030301.log", None),
        ("a/access-2026030224.log", None), ("a/access-2026023001.log", None), ("/access-2026030201.log", None),
        ("a/b/access-2026030201.log", None), ("a/access-2026030201.log.2", None), ("a/access-2026030201.log\n", None), (None, None),
    ]
    got = delivery_report(spark.createDataFrame(files, "source_file string, reason string")).collect()
    assert sorted(map(tuple, got)) == [
        ("a", DAYS[0], [5], 3, 1), ("a", DAYS[1], [1], 0, 0), ("b", DAYS[0], [0, 23], 1, 1), ("b", DAYS[1], [], 1, 0),
    ]


def test_no_lines_give_no_report(spark):
    assert delivery_report(spark.createDataFrame([], "source_file string, reason string")).count() == 0
