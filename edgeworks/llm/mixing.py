"""Mix sources to target weights by repeating and thinning their documents.

Sources share the corpus size by weight.  No source may be repeated more than ``MAX_REPEATS``
times, so a target stops there and the rest is shared again among the others.  A source's
rate is its target divided by its size: every document is emitted floor(rate) times, and once
more if a hash of its id falls below the fraction.  The hash has a seed for each source, the
one of ``SEEDS`` whose total comes closest to the target, so that few large documents don't
push a source off its target.  The same input always gives the same mix.

Size is the number of words; null texts have size 0.  Rows with a null source form a source of
their own, the last.  Repeated rows are treated alike.  A source without words is not emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeworks.session import checkpoint_root

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 32
#: Most sources whose table is sent to every task (about 50 bytes each); more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words) of every row."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``.  Works on one row for each source.

    With sources ordered by how soon they reach their limit, a source is limited if its share
    of what the earlier ones leave exceeds it; the others divide the rest by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    table = total.withColumn("weight", F.element_at(weights, (rank % len(WEIGHTS) + 1).cast("int")))
    table = table.withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    later = soonest.rowsBetween(0, Window.unboundedFollowing)
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    table = table.withColumn("unit", left / F.sum("weight").over(later))
    table = table.withColumn("limited", F.col("limit") <= F.col("unit") * F.col("weight"))
    shared = F.min(F.when(~F.col("limited"), F.struct(F.col("limit") / F.col("weight"), "unit"))).over(everything)
    target = F.when(F.col("limited"), F.col("limit")).otherwise(shared["unit"] * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def _extra(doc_id: Column, seed: Column | int, fraction: Column) -> Column:
    """Whether a document's hash, as a number from 0 to 1, is below ``fraction``."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / float(1 << 53) < fraction


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and ``seed`` for every source."""
    targets = source_targets(sizes)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = sized_for_join(targets.withColumn("rate", rate).checkpoint())
    fraction = F.col("rate") - F.floor("rate")
    joined = sizes.join(rates.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    extra = [
        F.sum(F.when(_extra(F.col("doc_id"), k, fraction), F.col("size")).otherwise(0)).alias(f"x{k}")
        for k in range(SEEDS)
    ]
    taken = joined.groupBy("source", "source_size", "target", "rate").agg(*extra)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = [F.struct(F.abs(F.col(f"x{k}") - wanted).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)]
    return taken.select("source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed"))


def sized_for_join(sources: DataFrame) -> DataFrame:
    """Mark a checkpointed table of sources for broadcast if it has few enough rows."""
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return F.broadcast(sources) if few else sources


def copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    """How often a document is emitted."""
    return (F.floor(rate) + _extra(doc_id, seed, rate - F.floor(rate)).cast("int")).cast("int")


def mixed_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes, of every row."""
    checkpoint_root(documents.sparkSession)
    sizes = document_sizes(documents).checkpoint()
    plan = sized_for_join(mixing_plan(sizes).checkpoint()).withColumnRenamed("source", "s")
    taken = F.col("size") * copies(F.col("doc_id"), F.col("rate"), F.col("seed"))
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("s")))
    return joined.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it."""
    checkpoint_root(documents.sparkSession)
    plan = sized_for_join(mixing_plan(document_sizes(documents).checkpoint()).checkpoint())
    plan = plan.select(F.struct("*").alias("plan"))
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(plan, F.col("document.source").eqNullSafe(F.col("plan.source")))
    times = copies(F.col("document.doc_id"), F.col("plan.rate"), F.col("plan.seed"))
    return joined.select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")
