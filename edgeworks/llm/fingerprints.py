"""Document fingerprints (SimHash) and the search for similar ones, in DataFrame expressions only.

Every word of a text votes with the 64 bits of its hash, for a set bit and against a clear
one.  Its weight grows with its length, as short words stand in almost every text.  A bit of the
fingerprint is set where the votes for it prevail, so texts with many words in common have
fingerprints that differ in few bits.

*Search.*  The 64 bits are dealt to ``RADIUS + 2`` blocks.  Two fingerprints that differ in
``RADIUS`` bits at most agree on at least two whole blocks.  There is a table for every pair of
blocks, keyed by their bits, so each similar fingerprint shares a key with the query in some
table and none is missed.  A pair found in several tables is kept in the first.

Null and empty texts have fingerprint 0.  Rows without ``doc_id`` come after all others.
Repeated rows keep a fingerprint each.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeworks.session import checkpoint_root

BITS = 64
RADIUS = 3
#: Rows in a range of neighbouring ids, and most ranges.
RANGE_ROWS, MOST_RANGES = 128, 20_000

#: Two counters in one long: votes for bit i and for bit i + 32.
_PAIR = (1 << 32) + 1


def _weight(word: Column) -> Column:
    """Square of the length beyond four characters, from 1 to 100."""
    longer = F.least(F.greatest(F.length(word) - 4, F.lit(1)), F.lit(10))
    return F.when(word == "", 0).otherwise(longer * longer).cast("long")


def simhash(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys``, which tell rows apart, and ``fingerprint`` (long) of column ``text``."""
    words = rows.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")).alias("word"))
    votes = words.select(*keys, F.xxhash64("word").alias("hash"), _weight(F.col("word")).alias("weight"))
    sums = [
        F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"v{i}") for i in range(BITS // 2)
    ]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("all"), *sums)
    low = (1 << 32) - 1
    bits = [(F.col(f"v{i}").bitwiseAND(F.lit(low)), i) for i in range(BITS // 2)]
    bits += [(F.shiftrightunsigned(f"v{i}", 32), i + 32) for i in range(BITS // 2)]
    value = F.lit(0).cast("long")
    for votes_for, i in bits:
        value = value.bitwiseOR(F.when(votes_for * 2 > F.col("all"), F.lit((1 << i) - (1 << 64 if i == 63 else 0))).otherwise(0))
    return counted.select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def _id_ranges(documents: DataFrame) -> DataFrame:
    """``documents`` with ``place`` (its id, or the largest number) and ``range``, ordered alike.

    The first row of every range is also the last, as ``guest``, of the range before; the very
    first closes the last range.  So each row's successor is in its own range.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = documents.select("doc_id", text, F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"))
    rows = rows.withColumn("at", F.col("place").cast("double"))
    ranges = max(1, min(MOST_RANGES, rows.count() // RANGE_ROWS))
    limits = rows.approxQuantile("at", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    splits = [-float("inf"), *sorted(set(limits)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))
    firsts = rows.groupBy("range").agg(F.min("place").alias("place"))
    order = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy()))
    hosts = F.broadcast(firsts.select("place", before.alias("host")))  # a row for each range
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    both = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, visit))
    return rows.join(hosts, "place", "left").select("doc_id", "text", "place", F.inline(both))


def compare_with_edit(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike both are, and the next text.

    The edited text has its last half replaced by as much of the start of the next document, by
    ascending ``doc_id``; the first follows the last.
    """
    order = Window.partitionBy("range").orderBy("guest", "place", "text")
    size = F.col("n_chars")
    rows = _id_ranges(documents).select(
        "range",
        "guest",
        "doc_id",
        "text",
        F.length("text").alias("n_chars"),
        F.lead("text").over(order).alias("next"),
        F.row_number().over(order).alias("row"),
    )
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next", F.lit(1), half))
    rows = rows.select("range", "row", "guest", "doc_id", "n_chars", "text", edited.alias("edited"))
    forms = F.array(
        F.struct(F.lit(0).alias("form"), F.col("text").alias("body"), F.lit("").alias("sha256")),
        F.struct(F.lit(1).alias("form"), F.col("edited").alias("body"), F.sha2("edited", 256).alias("sha256")),
    )
    keys = ["range", "row", "guest", "doc_id", "n_chars"]
    found = simhash(rows.select(*keys, F.inline(forms)), [*keys, "form", "sha256"], "body")
    of_form = lambda k, column: F.max(F.when(F.col("form") == k, F.col(column)))
    merged = found.groupBy(*keys).agg(
        of_form(0, "fingerprint").alias("fingerprint"),
        of_form(1, "fingerprint").alias("edited_fingerprint"),
        of_form(1, "sha256").alias("edited_sha256"),
    )
    following = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("row"))
    return merged.withColumn("next_fingerprint", following).filter(~F.col("guest")).select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def _blocks(radius: int) -> list[int]:
    """Masks that deal the bits to ``radius + 2`` blocks."""
    n = radius + 2
    return [sum(1 << i for i in range(BITS) if i * n // BITS == k) for k in range(n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def similar_fingerprints(queries: DataFrame, found: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``query``, ``fingerprint`` that differ in ``radius`` bits at most, each once.

    Both inputs have distinct values in ``fingerprint``.
    """
    masks = [_signed(a | b) for a, b in combinations(_blocks(radius), 2)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])
        return df.select(F.col("fingerprint").alias(name), F.posexplode(keys).alias("table", "key"))

    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    left, right = tables(queries, "query"), tables(found, "fingerprint")
    matched = left.join(right, ["table", "key"])
    return matched.filter((F.bit_count(differ) <= radius) & (first == F.col("table"))).select("query", "fingerprint")


def count_similar(fingerprints: DataFrame, queries: Column, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` and ``n_similar``, the rows within the radius, itself included, for the rows that ``queries`` selects."""
    checkpoint_root(fingerprints.sparkSession)
    sizes = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n"), F.max(queries.cast("int")).alias("asks"))
    sizes = sizes.checkpoint()
    pairs = similar_fingerprints(sizes.filter("asks = 1"), sizes, radius)
    counted = pairs.join(sizes, "fingerprint").groupBy("query").agg(F.sum("n").alias("n_similar"))
    return counted.withColumnRenamed("query", "fingerprint")
