"""Batch jobs over text lines (``word_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeworks.operators import basic, search, words
from edgeworks.session import work_dir
from edgeworks.sources.tables import read_table


def _words(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(read_table(spark, folder, "word_lines"))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised words of every line with their 1-based position."""
    return _words(spark, folder)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return words.word_counts(_words(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words, ties at the cut kept."""
    return words.top_words(_words(spark, folder), 20)


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence with the word's count so far in line order."""
    return words.running_word_counts(_words(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words above 0.5% of all words, estimated from one pass with bounded summaries."""
    return words.heavy_hitters(_words(spark, folder), support=0.005, error=0.0001)


def exclude_literal_lines(spark: SparkSession, folder: str, literal: str = "pk") -> DataFrame:
    """Lines whose value is not exactly ``literal`` (case counts, nothing trimmed, null kept)."""
    lines = read_table(spark, folder, "word_lines")
    return basic.exclude_literal(lines, literal).select("line_id", "value")


def word_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored search index over the text files: where each word occurs and how telling it is."""
    path = f"{work_dir(spark, 'word_search_index')}/index"
    search.write_index(search.word_index(read_table(spark, folder, "word_lines")), path)
    return search.read_index(spark, path)
