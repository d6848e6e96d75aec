"""Word operators over comma-separated text lines.

A line is split on commas only; each piece is lower-cased (locale-independent
Unicode full mapping) and stripped of characters up to U+0020 at both ends.
Empty results are dropped; inner spaces, U+00A0 and punctuation stay, so a
phrase is one word.  ``pos`` is the 1-based position of the piece in the split,
counted before empties are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.functions.javatext import java_lower, java_trim
from edgeworks.operators.ranking import top_k_with_ties
from edgeworks.operators.running import Running, running_by_key

# Lines per range of line_id that one running-count task handles for one word (about
# ten words a line, so a word holding a third of all words gives ~14M rows per task).
LINE_BUCKET_WIDTH = 1 << 22


def tokenize(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per kept word: ``*keep, pos, word``."""
    keep = ["line_id"] if keep is None else keep
    exploded = lines.select(*keep, F.posexplode(F.split(F.col(value), ",", -1)).alias("_i", "_piece"))
    words = exploded.select(
        *keep,
        (F.col("_i") + 1).cast("int").alias("pos"),
        java_trim(java_lower(F.col("_piece"))).alias("word"),
    )
    return words.where(F.col("word") != "")


def word_counts(words: DataFrame) -> DataFrame:
    """``word, count`` over a table of words; partial aggregation absorbs hot words."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(words: DataFrame, k: int = 20) -> DataFrame:
    """``rank, word, count`` for the ``k`` most frequent words, ties at the cut kept."""
    return top_k_with_ties(word_counts(words), "count", k).select("rank", "word", "count")


def running_word_counts(words: DataFrame, bucket_width: int = LINE_BUCKET_WIDTH) -> DataFrame:
    """Each word occurrence with the word's count so far in ``(line_id, pos)`` order."""
    out = running_by_key(
        words,
        keys=["word"],
        order=["line_id", "pos"],
        measures=[Running("count", "count")],
        bucket_width=bucket_width,
    )
    return out.select("line_id", "pos", "word", F.col("count").cast("bigint").alias("count"))


def word_count_text(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines, the tuple layout word counts are printed in."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line"))


def heavy_hitters(words: DataFrame, support: float = 0.005, error: float = 0.0001) -> DataFrame:
    """``word, count``: words above ``support`` of all words, from one pass over the data.

    Spark's mergeable frequent-items sketch keeps ``1 / error`` words; its estimates are exact while
    there are fewer different words, and otherwise off by a few times ``error`` of all words.
    """
    top = F.expr(f"approx_top_k(word, {int(1 / support) + 50}, {int(1 / error)})").alias("top")
    found = words.agg(top, F.count("word").alias("total"))
    each = found.select("total", F.explode("top").alias("one"))
    return each.where(F.col("one.count") >= (support - error) * F.col("total")).select(
        F.col("one.item").alias("word"), F.col("one.count").cast("double").alias("count")
    )
