"""Two-input operators: unions and per-side maps onto one output type.

Connecting two inputs is not a join: each side is transformed on its own and the
outputs are merged as a bag, with no key, shared state or order between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.functions.javatext import java_split


def self_union(df: DataFrame) -> DataFrame:
    """Every row twice: a bag union of a table with itself."""
    return df.unionByName(df)


def co_map(left: DataFrame, right: DataFrame, left_fn, right_fn) -> DataFrame:
    """Apply ``left_fn`` to one side and ``right_fn`` to the other, then merge.

    Each function maps a DataFrame to the shared output schema; one row out per row in.
    """
    return left_fn(left).unionByName(right_fn(right))


def co_flat_map(left: DataFrame, right: DataFrame, left_sep: str = " ", right_sep: str = ",") -> DataFrame:
    """Split left lines on ``left_sep`` and right lines on ``right_sep`` as Java's
    ``String.split`` does, one row per piece, and merge both sides."""

    def pieces(df: DataFrame, sep: str) -> DataFrame:
        return df.select(F.explode(java_split(F.col("value"), sep)).alias("value"))

    return pieces(left, left_sep).unionByName(pieces(right, right_sep))


def tagged_union(**sides: DataFrame) -> DataFrame:
    """Merge line inputs into one ``origin, value`` stream; ``origin`` names the side."""
    out = None
    for origin, df in sides.items():
        tagged = df.select(F.lit(origin).alias("origin"), F.col("value").cast("string").alias("value"))
        out = tagged if out is None else out.unionByName(tagged)
    return out
