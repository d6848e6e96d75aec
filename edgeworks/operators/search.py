"""A search index over text files: where each word occurs, and how telling it is for the file.

The index is a table with one row for each word and file.  It is stored by parts of the vocabulary and sorted
inside, so looking up a word reads one part, and of its files only the stretches that may hold the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.functions.plan import compute_once
from edgeworks.operators.ranking import top_k_with_ties
from edgeworks.operators.words import tokenize

INDEX = "word string, source_file string, count bigint, lines array<bigint>, files bigint, weight double, part int"


def word_index(lines: DataFrame) -> DataFrame:
    """``word, source_file, count, lines, files, weight`` of ``line_id, source_file, value``.

    ``weight`` is the count times the logarithm of all files per file with the word, so a word that is in every
    file weighs nothing.  A common word's rows are grouped by file, so they spread over many tasks.
    """
    total = lines.select("source_file").distinct().count()
    found = tokenize(lines, keep=["line_id", "source_file"]).groupBy("word", "source_file", "line_id").agg(F.count(F.lit(1)).alias("n"))
    found = found.groupBy("word", "source_file").agg(F.sum("n").alias("count"), F.array_sort(F.collect_list("line_id")).alias("lines"))
    files = found.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") * F.log(F.lit(float(total)) / F.col("files"))
    return found.join(files, "word").select("word", "source_file", "count", "lines", "files", weight.alias("weight"))


def _part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def write_index(index: DataFrame, path: str, parts: int = 64) -> None:
    """Store an index in ``parts`` parts.  Large parts, such as one with a very common word, are written by several tasks."""
    rows = compute_once(index, {"part": _part(F.col("word"), parts)}).hint("rebalance", "part")
    rows.sortWithinPartitions("part", "word", "source_file").write.partitionBy("part").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path).drop("part")


def look_up(spark: SparkSession, path: str, words: list[str], parts: int = 64) -> DataFrame:
    """The index rows of ``words``; only their parts of the stored index are read.  ``parts`` is as it was written."""
    wanted = [F.lit(w) for w in words]
    rows = spark.read.schema(INDEX).parquet(path)
    return rows.where(F.col("part").isin([_part(w, parts) for w in wanted]) & F.col("word").isin(words)).drop("part")


def best_files(spark: SparkSession, path: str, words: list[str], k: int = 10, parts: int = 64) -> DataFrame:
    """``rank, source_file, weight, words``: the ``k`` files that ``words`` tell most about, ties at the cut kept."""
    found = look_up(spark, path, words, parts).groupBy("source_file")
    scored = found.agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("words"))
    return top_k_with_ties(scored, "weight", k).select("rank", "source_file", "weight", "words")
