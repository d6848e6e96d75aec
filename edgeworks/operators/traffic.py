"""Per-domain traffic reports over parsed access records.

Inputs are the accepted records of :mod:`edgeworks.operators.ingest`
(``seq, time, domain, traffic`` and optionally ``source_file``).  Domains are
compared exactly: case, spaces and Unicode count, and the empty domain is a
group of its own.  Every grouping here is a hash aggregate with map-side partial
aggregation, so a hot domain costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeworks.functions.eventtime import event_day, event_hour, event_timestamp
from edgeworks.functions.javatext import java_double_string, java_lower
from edgeworks.functions.plan import compute_once
from edgeworks.operators.ranking import top_k_with_ties
from edgeworks.operators.running import Running, running_by_key

# Rows per range of seq that one running-window task handles for one domain: a domain
# holding a third of all rows still gives about 5.6M rows per task, while the
# per-(domain, range) summary stays a small fraction of the input for the long tail.
SEQ_BUCKET_WIDTH = 1 << 24


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def domain_totals(records: DataFrame) -> DataFrame:
    """``domain, rows, traffic``: accepted lines and summed traffic per domain."""
    return records.groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("traffic").alias("traffic")
    )


def heavy_traffic(records: DataFrame, threshold: float = 4000.0) -> DataFrame:
    """Records with traffic strictly above ``threshold``; NaN never passes.

    Spark orders NaN above every number, so the NaN test is explicit.
    """
    return records.where((F.col("traffic") > F.lit(threshold)) & ~F.isnan("traffic"))


def running_traffic(records: DataFrame, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """For each record, its domain's traffic so far in ``seq`` order.

    ``traffic`` becomes the running sum and ``time`` the time of the domain's
    first record, as a keyed running sum over a whole record does.
    """
    out = running_by_key(
        records,
        keys=["domain"],
        order=["seq"],
        measures=[
            Running("_running", "sum", "traffic"),
            Running("_first_time", "first", "time"),
        ],
        bucket_width=bucket_width,
    )
    return out.select(
        "seq",
        F.col("_first_time").alias("time"),
        "domain",
        F.col("_running").alias("traffic"),
    )


def traffic_share(records: DataFrame) -> DataFrame:
    """``domain, traffic, share`` over records with finite traffic."""
    finite = records.where(_finite(F.col("traffic")))
    totals = finite.groupBy("domain").agg(F.sum("traffic").alias("traffic"))
    # The denominator is summed from the per-domain totals, so its subquery reuses
    # the totals' exchange instead of reading and parsing the input again.
    overall = totals.agg(F.sum("traffic").alias("_all"))
    return totals.select("domain", "traffic", (F.col("traffic") / overall.scalar()).alias("share"))


def top_domains(records: DataFrame, k: int = 10) -> DataFrame:
    """``rank, domain, traffic`` for the ``k`` domains with most traffic; NaN totals left out."""
    totals = domain_totals(records).where(~F.isnan("traffic")).select("domain", "traffic")
    return top_k_with_ties(totals, "traffic", k).select("rank", "domain", "traffic")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_ts`` (UTC instant of ``time``) and drop rows whose time is not a valid one."""
    return compute_once(records, {"event_ts": event_timestamp("time")}).where(F.col("event_ts").isNotNull())


def daily_rollup(records: DataFrame) -> DataFrame:
    """Traffic per (day, domain), a subtotal per day (domain null) and a grand total."""
    dated = compute_once(records, {"day": event_day("time")}).where(F.col("day").isNotNull())
    return dated.rollup("day", "domain").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("traffic").alias("traffic")
    )


def hourly_traffic(records: DataFrame) -> DataFrame:
    """``window_start, domain, rows, traffic`` per UTC event hour and domain."""
    hourly = compute_once(records, {"window_start": event_hour("time")}).where(F.col("window_start").isNotNull())
    return hourly.groupBy("window_start", "domain").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("traffic").alias("traffic")
    )


def peak_hours(records: DataFrame) -> DataFrame:
    """``domain, window_start, traffic, rows``: each domain's busiest UTC hour by traffic.

    Hours whose total is NaN are left out; among equal totals the earliest hour wins.
    """
    hourly = hourly_traffic(records).where(~F.isnan("traffic"))
    best = F.struct(F.col("traffic"), (-F.unix_micros("window_start")).alias("_earlier"), "window_start", "rows")
    peak = hourly.groupBy("domain").agg(F.max(best).alias("_p"))
    return peak.select(
        "domain",
        F.col("_p.window_start").alias("window_start"),
        F.col("_p.traffic").alias("traffic"),
        F.col("_p.rows").alias("rows"),
    )


def first_last_seen(records: DataFrame) -> DataFrame:
    """``domain, first_seen, last_seen, rows`` by event time."""
    timed = with_event_time(records)
    return timed.groupBy("domain").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )


def case_variants(records: DataFrame) -> DataFrame:
    """Domains written in several spellings that differ only in letter case."""
    folded = records.withColumn("folded", java_lower("domain"))
    # Distinct (folded, spelling) pairs first: a partial aggregate that keeps a hot
    # domain to one row per task before the per-group count.
    spellings = folded.groupBy("folded", "domain").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        spellings.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def distinct_domains_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, domains``: a HyperLogLog++ estimate of distinct domains per event day.

    ``rsd`` is the relative standard deviation; 0.01 keeps every day within a few
    percent of the exact count while each task keeps a fixed-size sketch.
    """
    dated = compute_once(records, {"day": event_day("time")}).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(F.approx_count_distinct("domain", rsd).cast("double").alias("domains"))


def traffic_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``domain, n, p50, p95, p99`` with mergeable quantile sketches (rank error 1/accuracy)."""
    finite = records.where(_finite(F.col("traffic")))
    q = F.percentile_approx("traffic", [0.5, 0.95, 0.99], accuracy)
    return finite.groupBy("domain").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "domain",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """``seq, key, record``: each record paired with its domain, the record kept whole."""
    return records.select(
        "seq",
        F.col("domain").alias("key"),
        F.struct("time", "domain", "traffic").alias("record"),
    )


def access_log_text(records: DataFrame, label: str | None = None) -> DataFrame:
    """``seq, line``: ``AccessLog{time=T, domain='D', traffic=X}``, optionally ``label> `` first."""
    text = F.concat(
        F.lit("AccessLog{time="),
        F.col("time").cast("string"),
        F.lit(", domain='"),
        F.col("domain"),
        F.lit("', traffic="),
        java_double_string("traffic"),
        F.lit("}"),
    )
    if label is not None:
        text = F.concat(F.lit(f"{label}> "), text)
    return records.select("seq", text.alias("line"))


def late_lines(lines: DataFrame, allowance_minutes: int = 10, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Lines more than the allowance behind the newest time already seen in their file.

    Input: ``seq, source_file, time``.  Rows whose time is not a valid date-time are
    left out.  Output: ``seq, source_file, time, lag_minutes``.
    """
    epoch = F.unix_seconds(event_timestamp("time"))
    timed = compute_once(lines.select("seq", "source_file", "time"), {"_valid": epoch.isNotNull()}).where("_valid")
    timed = timed.drop("_valid")
    run = running_by_key(
        timed,
        keys=["source_file"],
        order=["seq"],
        measures=[Running("_newest", "max", epoch)],
        bucket_width=bucket_width,
        include_current=False,
    )
    behind = F.col("_newest") - epoch
    return run.where(behind > allowance_minutes * 60).select(
        "seq", "source_file", "time", (behind / 60).cast("bigint").alias("lag_minutes")
    )


def partition_profile(records: DataFrame, n: int = 8) -> DataFrame:
    """Re-split records round-robin into ``n`` parts and count the rows of each part."""
    parts = records.repartition(n).select(F.spark_partition_id().alias("part_id"))
    return parts.groupBy("part_id").agg(F.count(F.lit(1)).alias("rows"))


def reconcile_store(store: DataFrame, records: DataFrame) -> DataFrame:
    """Stored per-domain totals against totals recomputed from the log.

    One row per stored row with a domain (duplicates kept), plus one per logged
    domain with no stored row.  ``status`` is ``match``, ``differs``,
    ``not_in_log`` or ``missing_in_store``; a null or NaN on either side differs.
    """
    totals = records.groupBy("domain").agg(F.sum("traffic").alias("recomputed"))
    stored = store.where(F.col("domain").isNotNull()).select("domain", F.col("traffic").alias("stored"))
    left = stored.join(totals, on="domain", how="left")
    equal = (
        F.col("stored").isNotNull()
        & F.col("recomputed").isNotNull()
        & ~F.isnan("stored")
        & ~F.isnan("recomputed")
        & (F.col("stored") == F.col("recomputed"))
    )
    status = (
        F.when(F.col("recomputed").isNull(), F.lit("not_in_log"))
        .when(equal, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    known = left.select("domain", "stored", "recomputed", status.alias("status"))
    missing = totals.join(stored.select("domain").distinct(), on="domain", how="left_anti").select(
        "domain", F.lit(None).cast("double").alias("stored"), "recomputed", F.lit("missing_in_store").alias("status")
    )
    return known.unionByName(missing)


def route_summary(routed: DataFrame) -> DataFrame:
    """``route, rows, traffic, domains`` over routed records."""
    per_domain = routed.groupBy("route", "domain").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("traffic").alias("_traffic")
    )
    return per_domain.groupBy("route").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_traffic").alias("traffic"),
        F.count(F.lit(1)).alias("domains"),
    )


def busy_periods(records: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """``domain, session_start, session_end, rows, traffic``: stretches of event time without a longer pause.

    Times are whole minutes, so each domain's rows are first totalled by minute.  The window that
    finds the pauses then sees one row for each minute at most, however hot a domain is.
    Records whose time is no valid date-time are left out.
    """
    timed = records.withColumn("_at", event_timestamp("time")).where(F.col("_at").isNotNull())
    minutes = timed.groupBy("domain", "_at").agg(F.count(F.lit(1)).alias("_n"), F.sum("traffic").alias("_t"))
    in_order = Window.partitionBy("domain").orderBy("_at")
    pause = F.unix_seconds("_at") - F.unix_seconds(F.lag("_at").over(in_order))
    starts = minutes.withColumn("_new", F.coalesce(pause > gap_minutes * 60, F.lit(True)).cast("int"))
    periods = starts.withColumn("_period", F.sum("_new").over(in_order))
    return periods.groupBy("domain", "_period").agg(
        F.min("_at").alias("session_start"),
        F.max("_at").alias("session_end"),
        F.sum("_n").alias("rows"),
        F.sum("_t").alias("traffic"),
    ).drop("_period")


def anomalies(records: DataFrame, factor: float = 10.0) -> DataFrame:
    """``domain, window_start, traffic, usual, spread, kind``: hours in which a domain's traffic was far from usual.

    ``usual`` is the median of the domain's hourly traffic over all hours in which any domain has a line, 0 where it has
    none itself; ``spread`` is the median distance from it.  Hours further away than ``factor`` spreads are reported.
    Domains whose usual traffic is not above 0 are left out.

    A median above 0 needs traffic in half of the hours.  So rare domains, which are most, drop out after the
    grouping by hour, and what is left is at most twice as large once silent hours are filled in.
    """
    hourly = hourly_traffic(records.where(_finite(F.col("traffic"))))
    hours = hourly.agg(F.collect_set("window_start")).scalar()
    own = hourly.groupBy("domain").agg(
        F.collect_list(F.struct("window_start", "traffic")).alias("own"), F.count(F.when(F.col("traffic") > 0, 1)).alias("busy")
    )
    often = own.withColumn("hours", hours).where(2 * F.col("busy") >= F.size("hours"))
    silent = F.transform(F.array_except("hours", "own.window_start"), lambda h: F.struct(h.alias("window_start"), F.lit(0.0).alias("traffic")))
    usual = compute_once(often.select("domain", F.concat("own", silent).alias("hourly")), {"usual": _median(F.col("hourly.traffic"))}).where("usual > 0")
    spread = compute_once(usual, {"spread": _median(F.transform("hourly.traffic", lambda t: F.abs(t - F.col("usual"))))})
    away, rounding = F.abs(F.col("traffic") - F.col("usual")), 1e-9 * F.greatest(F.abs("traffic"), "usual")
    rows = spread.select("domain", "usual", "spread", F.inline("hourly")).where(away > factor * F.col("spread") + rounding)
    kind = F.when(F.col("traffic") > F.col("usual"), "surge").otherwise("drop")
    return rows.select("domain", "window_start", "traffic", "usual", "spread", kind.alias("kind"))


def _median(numbers: Column) -> Column:
    """Exact median of an array; the mean of the middle two if their number is even."""
    ordered, last = F.array_sort(numbers), F.size(numbers) - 1
    middle = lambda at: F.get(ordered, F.floor(at).cast("int"))
    return (middle(last / 2) + middle((last + 1) / 2)) / 2


def burst_billing(records: DataFrame, free_percent: int = 5) -> DataFrame:
    """``domain, month, traffic, peak, billed``: monthly traffic billed by the level that bursts may exceed for free.

    A UTC month is cut into five-minute intervals; ``billed`` is the largest interval once the largest
    ``free_percent`` of all intervals are left out.  Intervals without lines count as 0 but are never made: it is enough to know
    how many there are.
    """
    timed = compute_once(records.where(_finite(F.col("traffic"))), {"at": event_timestamp("time"), "day": event_day("time")})
    slot = F.floor(F.unix_seconds("at") / 300).alias("slot")
    slots = timed.where("at is not null").groupBy("domain", F.trunc("day", "month").alias("month"), slot).agg(F.sum("traffic").alias("traffic"))
    months = slots.groupBy("domain", "month").agg(F.sum("traffic").alias("total"), F.sort_array(F.collect_list("traffic"), asc=False).alias("levels"))
    intervals = F.dayofmonth(F.last_day("month")) * 288
    free, silent = F.floor(intervals * free_percent / 100).cast("int"), intervals - F.size("levels")
    above = F.size(F.filter("levels", lambda t: t > 0))
    billed = F.when(free < above, F.get("levels", free)).when(free < above + silent, 0.0).otherwise(F.get("levels", free - silent))
    peak = F.when(silent > 0, F.greatest(F.get("levels", F.lit(0)), F.lit(0.0))).otherwise(F.get("levels", F.lit(0)))
    return months.select("domain", "month", F.col("total").alias("traffic"), peak.alias("peak"), billed.alias("billed"))
