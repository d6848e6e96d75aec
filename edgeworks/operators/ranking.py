"""Top-k with ties, without a global single-partition window.

``rank = 1 + number of rows with a strictly larger value``; rows with rank at
most ``k`` are kept, so ties at the cut are all kept.  The k-th largest value is
found with a distributed top-k (``orderBy().limit(k)`` plans as a per-partition
take-ordered followed by a merge of at most ``k`` rows per partition).  Only the
rows at or above that value survive, and they hold at most ``k`` distinct values,
so the ranking window runs over a table proven to have at most ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeworks.session import checkpoint_root


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose value ranks within the top ``k`` (descending), with ``rank``.

    Null values are ignored.  The caller removes NaN where it must not rank
    (Spark orders NaN above every number).
    """
    checkpoint_root(df.sparkSession)
    # Sums of doubles depend on the order of adding, so the values compared below are computed once.
    ranked = df.where(F.col(value).isNotNull()).checkpoint()
    cut = ranked.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("_cut"))
    top = ranked.where(F.col(value) >= cut.scalar())
    # At most k distinct values can lie at or above the k-th largest one.
    per_value = top.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        F.col(value).alias("_v"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(larger), F.lit(0))).cast("int").alias(rank_col),
    )
    return top.join(F.broadcast(ranks), top[value] == ranks["_v"], "inner").drop("_v")
