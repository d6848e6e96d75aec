"""Batch jobs over the raw access log (``access_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.operators import delivery, ingest, routing, traffic
from edgeworks.session import work_dir
from edgeworks.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def _records(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return ingest.access_records(_lines(spark, folder), keep)


def run_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once and write both outcomes in the same pass.

    Accepted records land in ``out_dir/outcome=accepted`` and rejected lines with
    their reason in the quarantine ``out_dir/outcome=rejected``; the two are read
    back with partition pruning.  ``out_dir`` must not exist yet, so a run never
    replaces or mixes with earlier output.
    """
    parsed = ingest.parse_access_lines(lines)
    outcomes = parsed.select(
        "seq", "source_file", "value", "time", "domain", "traffic", "reason",
        ingest.outcome(F.col("reason")).alias("outcome"),
    )
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    written = spark.read.schema(outcomes.schema).parquet(out_dir)
    accepted = written.where(F.col("outcome") == "accepted").select("seq", "time", "domain", "traffic")
    rejected = written.where(F.col("outcome") == "rejected").select("seq", "source_file", "value", "reason")
    return accepted, rejected


def access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed access records of every line that follows the log format (rejects quarantined)."""
    accepted, _ = run_ingest(spark, _lines(spark, folder), work_dir(spark, "access_log_ingest"))
    return accepted


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that break the log format, unchanged, with the first failed check as ``reason``."""
    _, rejected = run_ingest(spark, _lines(spark, folder), work_dir(spark, "access_log_rejects"))
    return rejected


def domain_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines and total traffic per exact domain."""
    return traffic.domain_totals(_records(spark, folder))


def heavy_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose traffic is strictly above 4000 (NaN dropped)."""
    return traffic.heavy_traffic(_records(spark, folder))


def running_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with its domain's running traffic total in arrival order."""
    return traffic.running_traffic(_records(spark, folder))


def domain_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each domain's share of all finite traffic."""
    return traffic.traffic_share(_records(spark, folder))


def top_domains_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The ten domains with most traffic, ties at the cut kept."""
    return traffic.top_domains(_records(spark, folder), 10)


def daily_domain_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per day and domain with day subtotals and a grand total."""
    return traffic.daily_rollup(_records(spark, folder))


def traffic_per_domain_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and rows per domain per UTC event hour."""
    return traffic.hourly_traffic(_records(spark, folder))


def domain_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each domain's busiest UTC hour by traffic, with that hour's traffic and rows."""
    return traffic.peak_hours(_records(spark, folder))


def first_last_seen_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    """First and last event time and row count per domain."""
    return traffic.first_last_seen(_records(spark, folder))


def domain_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Domains logged under several spellings that differ only in letter case."""
    return traffic.case_variants(_records(spark, folder))


def approx_distinct_domains_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct domains per event day."""
    return traffic.distinct_domains_per_day(_records(spark, folder))


def approx_traffic_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the median, 95th and 99th traffic percentile per domain."""
    return traffic.traffic_percentiles(_records(spark, folder))


def keyed_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record paired with its domain as key, the record nested whole."""
    return traffic.keyed_records(_records(spark, folder))


def late_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines more than ten minutes behind the newest time already seen in their file."""
    return traffic.late_lines(_records(spark, folder, keep=["seq", "source_file"]), 10)


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per part after re-splitting the records into 8 parts."""
    return traffic.partition_profile(_records(spark, folder), 8)


def domain_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with its route, placed in the output partitions that belong to that route.

    Every route has an equal share of the session's shuffle partitions, so that a busy route
    isn't left to one task: ``partition id div share`` is the route.  The routed records are also
    written split by route under the checkpoint folder.
    """
    routed = routing.route_records(_records(spark, folder), read_table(spark, folder, "route_rules"))
    routing.write_by_route(routed, work_dir(spark, "domain_routing"))
    share = int(spark.conf.get("spark.sql.shuffle.partitions")) // routing.ROUTES
    return routing.place_by_route(routed, spread=max(share, 1))


def route_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, traffic and distinct domains per route."""
    routed = routing.route_records(_records(spark, folder), read_table(spark, folder, "route_rules"))
    return traffic.route_summary(routed)


def labelled_text_output(
    spark: SparkSession, folder: str, label: str = "access", one_file: bool = False, out: str | None = None
) -> DataFrame:
    """Records as ``label> AccessLog{...}`` text lines, written as text files to a new folder.

    ``out`` defaults to a folder of the run's own.  With ``one_file`` a single task writes all lines
    to one file, which only suits outputs that one disk and one task can take.
    """
    text = traffic.access_log_text(_records(spark, folder), label)
    lines = text.select("line")
    if one_file:
        lines = lines.repartition(1)  # unlike coalesce, leaves parsing to many tasks
    lines.write.mode("errorifexists").text(out or work_dir(spark, "labelled_text_output"))
    return text


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-domain totals compared with totals recomputed from the log."""
    return traffic.reconcile_store(read_table(spark, folder, "traffic_store"), _records(spark, folder))


def duplicate_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that occur more than once, with their number of copies and first seq."""
    lines = _lines(spark, folder)
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
        .where(F.col("copies") >= 2)
    )


def dedup_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw line: the first arrival, with its source file."""
    lines = _lines(spark, folder)
    first = lines.groupBy("value").agg(F.min(F.struct("seq", "source_file")).alias("_first"))
    return first.select(F.col("_first.seq").alias("seq"), F.col("_first.source_file").alias("source_file"), "value")


def console_print(spark: SparkSession, folder: str) -> DataFrame:
    """Print every parsed record to the standard output of the task that holds it."""
    from edgeworks.sinks.console import print_rows

    records = _records(spark, folder)
    print_rows(records)
    return records


def load_daily_table(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Load parsed records into a table split by UTC event day.

    Rejected lines go to the quarantine folder.  The table is written with dynamic
    partition overwrite, so loading the same input again replaces the days it
    touches instead of appending a second copy.  Records whose time is not a valid
    date-time land in the null-day partition.  The job owns both folders: a re-load
    replaces the quarantine and the days it loads, and nothing else.
    """
    from edgeworks.functions.eventtime import event_day

    parsed = ingest.parse_access_lines(lines)
    ingest.rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_dir)
    records = ingest.accepted_records(parsed).withColumn("day", event_day("time"))
    (
        # One task or a few for each day, so the number of files doesn't grow with tasks times days.
        records.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_dir)
    )
    return spark.read.schema(records.schema).parquet(table_dir).select("seq", "time", "domain", "traffic", "day")


def access_log_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records loaded into a day-partitioned table, read back."""
    base = work_dir(spark, "access_log_daily_table")
    return load_daily_table(spark, _lines(spark, folder), f"{base}/table", f"{base}/quarantine")


def redelivered_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log files delivered a second time under a ``.1`` suffix, and how much they repeat.

    One row per original file name that has a re-delivery: ``original_rows`` and
    ``redelivered_rows`` count the lines of each copy, and ``repeated_rows`` the
    lines of the re-delivery whose exact text also occurs in the original.  Traffic
    totals that read both copies count these lines twice.
    """
    lines = _lines(spark, folder)
    base = F.regexp_replace("source_file", r"\.1$", "")
    tagged = lines.select(base.alias("file"), F.col("source_file").endswith(".1").alias("again"), "value")
    originals = tagged.where(~F.col("again")).select("file", "value")
    again = tagged.where(F.col("again")).select("file", "value")
    repeated = again.join(originals.distinct(), on=["file", "value"], how="left_semi")
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("file").agg(F.count(F.lit(1)).alias(name))

    return (
        counts(again, "redelivered_rows")
        .join(counts(originals, "original_rows"), on="file", how="left")
        .join(counts(repeated, "repeated_rows"), on="file", how="left")
        .select(
            F.col("file").alias("source_file"),
            F.coalesce("original_rows", F.lit(0)).alias("original_rows"),
            "redelivered_rows",
            F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
        )
    )


def clean_domain_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-domain totals that count every distinct raw line once (its first arrival).

    Re-sent lines are exact copies under a new ``seq``; keeping the first arrival of
    each distinct line before parsing keeps them from inflating the totals.
    """
    return traffic.domain_totals(ingest.access_records(dedup_access_lines(spark, folder)))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a domain's traffic was far from its usual level: attacks, surges and outages."""
    return traffic.anomalies(_records(spark, folder))


def domain_burst_billing(spark: SparkSession, folder: str) -> DataFrame:
    """What each domain pays for per month by the 95th-percentile method; re-sent lines count once."""
    return traffic.burst_billing(ingest.access_records(dedup_access_lines(spark, folder)))


def domain_hourly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each domain's busy periods: stretches of event time without a pause of more than an hour."""
    return traffic.busy_periods(_records(spark, folder))


def edge_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per edge server and day: hourly log files that are missing, and how many lines came damaged."""
    return delivery.delivery_report(ingest.parse_access_lines(_lines(spark, folder)))
