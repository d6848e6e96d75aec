"""The word index: its rows, and that a lookup reads only its part of the stored table."""

import math

import pytest

from edgeworks.operators import search


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """An index of 40 files in which "common" is everywhere."""
    rows = [(i, f"file-{i % 40}", f"common,Common, w{i % 97} ,w{i % 13},,") for i in range(2000)] + [(5000, "empty", None), (5001, "empty", ", ,")]
    path = str(tmp_path_factory.mktemp("index") / "index")
    lines = spark.createDataFrame(rows, "line_id long, source_file string, value string").repartition(4)
    search.write_index(search.word_index(lines), path, parts=16)
    return path


def test_rows_of_a_word(spark, stored):
    rows = search.look_up(spark, stored, ["w96"], parts=16).collect()
    lines = {r["source_file"]: r["lines"] for r in rows}
    assert sorted(x for own in lines.values() for x in own) == list(range(96, 2000, 97))
    assert all(r["count"] == len(r["lines"]) and r["files"] == len(rows) for r in rows)
    assert all(r["weight"] == pytest.approx(r["count"] * math.log(41 / len(rows))) for r in rows)
    common = search.look_up(spark, stored, ["common"], parts=16).collect()
    assert [(r["count"], len(r["lines"])) for r in common] == [(100, 50)] * 40


def files_read(df):
    """How many files a query without a shuffle has read."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value()


def test_a_lookup_reads_only_its_part(spark, stored):
    every = files_read(spark.read.parquet(stored))
    found = search.look_up(spark, stored, ["w5"], parts=16)
    assert every >= 8 and files_read(found) <= every / 8
    assert "EqualTo(word,w5)" in found._jdf.queryExecution().toString()  # skips the other words' stretches of the file


def test_files_that_words_tell_most_about(spark, stored):
    best = search.best_files(spark, stored, ["w90", "common"], k=3, parts=16).collect()
    assert [r["rank"] for r in best][:1] == [1] and all(r["words"] == 2 for r in best)
    weight = {r["source_file"]: r["weight"] for r in search.look_up(spark, stored, ["w90", "common"], parts=16).groupBy("source_file").agg({"weight": "sum"}).toDF("source_file", "weight").collect()}
    assert sorted(weight.values(), reverse=True)[: len(best)] == [r["weight"] for r in sorted(best, key=lambda r: r["rank"])]


def test_an_empty_table_has_no_words(spark):
    assert search.word_index(spark.createDataFrame([], "line_id long, source_file string, value string")).count() == 0
