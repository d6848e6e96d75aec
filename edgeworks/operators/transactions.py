"""Card-transaction operators: de-duplication, alerts, per-account statistics.

Transactions may be redelivered as exact copies (same ``txn_id``, all columns
equal), so statistics that count a transaction once de-duplicate first.  Per
account orderings use the skew-safe running helper, because one account may hold
a large share of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeworks.operators.running import Running, running_by_key

# Width, in txn_id units, of one range of an account's transactions per task.
TXN_BUCKET_WIDTH = 1 << 24
# Width, in seconds of event time, of one range of an account's transactions per task;
# a hot account spreads over its ranges, so a range holds minutes, not days.
TS_BUCKET_SECONDS = 15 * 60
# Transactions that one task orders, on average, where a job sorts them several times over.
TASK_ROWS = 100_000


def task_count(txns: DataFrame) -> int:
    """Number of tasks to deal ``txns`` to, so that the memory of one doesn't grow with the table."""
    return max(txns.sparkSession.sparkContext.defaultParallelism, math.ceil(txns.count() / TASK_ROWS))


def dedup_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``.  Copies are equal in every column, so any copy will do.

    Uses ``dropDuplicates(['txn_id'])``: a hash aggregate with partial
    aggregation, and on a stream a keyed state that drops copies arriving later.
    """
    return txns.dropDuplicates(["txn_id"])


def alerts(txns: DataFrame) -> DataFrame:
    """One alert per incoming transaction, carrying its account id as ``id``.

    No state or shuffle: copies and rows with null amount or time each give an alert.
    """
    return txns.select(F.col("account_id").alias("id"))


def account_summary(txns: DataFrame) -> DataFrame:
    """Per account: transactions, total, extremes, refunds and event-time range."""
    unique = dedup_transactions(txns)
    return unique.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("refunds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def minute_spend(txns: DataFrame) -> DataFrame:
    """Count and sum of transactions per account per aligned one-minute event-time window."""
    # Copies are equal in every column, so filtering before de-duplication is the same
    # and lets the filter reach the scan.
    unique = dedup_transactions(txns.where(F.col("ts").isNotNull()))
    return (
        unique.groupBy("account_id", F.window("ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"))
        .select("account_id", F.col("w.start").alias("window_start"), "txns", "amount")
    )


def daily_spend(txns: DataFrame) -> DataFrame:
    """Per account and UTC day: transactions, total amount and refunds (copies counted once).

    Rows with a null time are left out; ``amount`` is null when every amount of the day is.
    The day is counted from the epoch, so it does not depend on the session time zone.
    """
    unique = dedup_transactions(txns.where(F.col("ts").isNotNull()))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / F.lit(86400)).cast("int"))
    return unique.groupBy("account_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("amount"),
        F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("refunds"),
    )


def keyed_sequence(txns: DataFrame, bucket_width: int = TXN_BUCKET_WIDTH) -> DataFrame:
    """Per account, number every row in ``txn_id`` order and keep a running amount.

    Copies of a ``txn_id`` are interchangeable, so their relative order does not
    change the result.  ``running_amount`` is 0 while every amount so far is null.
    """
    out = running_by_key(
        txns,
        keys=["account_id"],
        order=["txn_id"],
        measures=[Running("n", "count"), Running("running_amount", "sum", "amount", default=0.0)],
        bucket_width=bucket_width,
    )
    return out.select(
        "account_id", F.col("n").cast("bigint").alias("n"), "txn_id", "amount", "running_amount"
    )


def small_then_large(
    txns: DataFrame,
    small_below: float = 1.0,
    large_above: float = 500.0,
    within_seconds: int = 60,
    bucket_seconds: int = TS_BUCKET_SECONDS,
    dedup: bool = True,
) -> DataFrame:
    """Alert when a payment under ``small_below`` is directly followed on the same
    account, less than ``within_seconds`` later, by one over ``large_above``.

    Rows are ordered per account by ``(ts, txn_id)`` after de-duplication; rows
    with null time or amount are left out.  The previous row of each row is found
    inside ranges of event time (``bucket_seconds``) with ``lag``; the first row of
    a range takes the last row of the account's previous non-empty range, which a
    window over the small per-range summary supplies.  A hot account therefore
    spreads over its time ranges.

    Pass ``dedup=False`` for input that already holds one row per transaction.
    """
    # Copies are equal in every column, so the null filter may come first and reach the scan.
    present = txns.where(F.col("ts").isNotNull() & F.col("amount").isNotNull())
    rows = (
        (dedup_transactions(present) if dedup else present)
        .withColumn("_micros", F.unix_micros("ts"))
        .withColumn("_rng", F.floor(F.col("_micros") / F.lit(bucket_seconds * 1_000_000)))
    )
    order = F.struct("_micros", "txn_id")
    last_in_range = rows.groupBy("account_id", "_rng").agg(
        F.max_by(F.struct("txn_id", "amount", "_micros"), order).alias("_last")
    )
    prev_range = Window.partitionBy("account_id").orderBy("_rng")
    carried = last_in_range.select(
        "account_id", "_rng", F.lag("_last").over(prev_range).alias("_carry")
    )
    inside = Window.partitionBy("account_id", "_rng").orderBy("_micros", "txn_id")
    prev = F.struct("txn_id", "amount", "_micros")
    with_prev = rows.join(carried, on=["account_id", "_rng"], how="inner").withColumn(
        "_prev", F.coalesce(F.lag(prev).over(inside), F.col("_carry"))
    )
    hit = (
        F.col("_prev").isNotNull()
        & (F.col("_prev.amount") < F.lit(small_below))
        & (F.col("amount") > F.lit(large_above))
        & (F.col("_micros") - F.col("_prev._micros") < F.lit(within_seconds * 1_000_000))
    )
    return with_prev.where(hit).select(
        "account_id",
        F.col("_prev.txn_id").alias("small_txn_id"),
        F.col("txn_id").alias("large_txn_id"),
        F.col("_prev.amount").alias("small_amount"),
        F.col("amount").alias("large_amount"),
        F.col("ts").alias("large_ts"),
    )


def risk_features(txns: DataFrame, bucket_seconds: int = TS_BUCKET_SECONDS) -> DataFrame:
    """Every transaction with what its account did before it: pace, small payments and amounts.

    Earlier transactions are those of the account with a smaller time, or the same time and a smaller
    ``txn_id``.  Copies count once and rows with a null time are left out.

    An account's rows are dealt by time range (``bucket_seconds``, a whole part of a day and a minute or
    more), so a hot account spreads over many tasks.  What a row needs from before its range comes from two
    places.  A small summary of ranges gives the totals of whole ranges.  For windows that begin inside a range, every
    transaction is also sent to the ranges in which it leaves the last minute and the last day.
    There, each row adds up those that leave after it.  So amounts are only ever added, never subtracted.
    """
    minute, day, width = 60_000_000, 86_400_000_000, bucket_seconds * 1_000_000
    if day % width or width < minute:
        raise ValueError("bucket_seconds must divide a day and be 60 or more")
    txns = txns.where(F.col("ts").isNotNull())
    at, ranges = F.unix_micros("ts"), day // width
    moments = F.array(*[F.struct(F.lit(k).alias("kind"), (at + shift).alias("at")) for k, shift in enumerate((minute, day, 0))])
    rows = txns.select("txn_id", "account_id", "ts", "amount", F.inline(moments))
    rows = rows.withColumn("range", F.floor(F.col("at") / width)).repartition(task_count(txns), "account_id", "range")
    # Copies of a transaction meet here, so this needs no shuffle of its own.
    rows = rows.dropDuplicates(["account_id", "range", "kind", "txn_id"])
    left_minute, left_day, here = (F.col("kind") == k for k in range(3))

    own = rows.where(here).groupBy("account_id", "range").agg(
        F.count("*").alias("n"), F.sum("amount").alias("total"), F.count("amount").alias("amounts"), F.max("at").alias("last")
    )
    by_range = Window.partitionBy("account_id").orderBy("range")
    ever, within_day = by_range.rowsBetween(Window.unboundedPreceding, -1), by_range.rangeBetween(1 - ranges, -1)
    before = own.select(
        "account_id", "range",
        F.sum("n").over(within_day).alias("day_n"), F.sum("total").over(within_day).alias("day_total"),
        F.sum("total").over(ever).alias("ever_total"), F.sum("amounts").over(ever).alias("ever_amounts"),
        F.max("last").over(ever).alias("ever_last"),
    )

    in_range = Window.partitionBy("account_id", "range")
    earlier = in_range.orderBy("at", "kind", "txn_id").rowsBetween(Window.unboundedPreceding, -1)
    later = in_range.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    small = F.col("amount") < 1
    # Those that entered and left the last minute in this range, and those that entered before it.
    entered_here = F.floor((F.col("at") - minute) / width) == F.col("range")
    gone, crossing = left_minute & entered_here, left_minute & ~entered_here

    def count(condition, window):
        return F.count(F.when(condition, 1)).over(window)

    def total(condition, window):
        return F.sum(F.when(condition, F.col("amount"))).over(window)

    def plus(*parts):
        return sum((F.coalesce(p, F.lit(0.0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0.0)))

    seen = rows.select(
        "txn_id", "account_id", "ts", "amount", "kind", "range", "at",
        count(here, earlier).alias("here_n"), total(here, earlier).alias("here_total"),
        count(here & F.col("amount").isNotNull(), earlier).alias("here_amounts"),
        F.max(F.when(here, F.col("at"))).over(earlier).alias("here_last"),
        (count(here, earlier) - count(gone, earlier) + count(crossing, later)).alias("txns_1m"),
        (count(here & small, earlier) - count(gone & small, earlier) + count(crossing & small, later)).alias("small_1m"),
        count(left_day, later).alias("old_n"), total(left_day, later).alias("old_total"),
    ).where(here)
    amounts = F.coalesce("ever_amounts", F.lit(0)) + F.col("here_amounts")
    return seen.join(before, ["account_id", "range"]).select(
        "txn_id", "account_id", "ts", "amount",
        ((F.col("at") - F.coalesce("here_last", "ever_last")) / 1e6).alias("seconds_since_last"),
        "txns_1m", "small_1m",
        (F.col("here_n") + F.coalesce("day_n", F.lit(0)) + F.col("old_n")).alias("txns_1d"),
        plus(F.col("old_total"), F.col("day_total"), F.col("here_total")).alias("amount_1d"),
        F.when(amounts > 0, plus(F.col("ever_total"), F.col("here_total")) / amounts).alias("mean_before"),
    )
