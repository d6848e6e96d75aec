"""Routing records to numbered outputs by their domain.

Routes come from a rules table (``domain, route``) matched exactly; every other
domain goes to a default route.  :func:`place_by_route` then puts each row into
the output partition whose number is its route, as a custom partitioner does.
Routes must lie in ``0..n-1``: Spark would silently wrap a larger id, so a bad
rule is rejected up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROUTE = 2
ROUTES = 3


def check_rules(rules: DataFrame, routes: int = ROUTES) -> DataFrame:
    """Fail the job if a rule names a route outside ``0..routes-1``."""
    bad = (F.col("route") < 0) | (F.col("route") >= routes)
    return rules.withColumn(
        "route",
        F.when(bad, F.raise_error(F.concat(F.lit("route out of range for domain "), F.col("domain"))))
        .otherwise(F.col("route"))
        .cast("int"),
    )


def route_records(records: DataFrame, rules: DataFrame, default: int = DEFAULT_ROUTE, routes: int = ROUTES) -> DataFrame:
    """Add ``route`` to every record: the rule of its exact domain, else ``default``.

    The rules table is joined as it is; Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    checked = check_rules(rules.select("domain", "route"), routes).withColumnRenamed("domain", "_rule_domain")
    joined = records.join(checked, records["domain"] == checked["_rule_domain"], "left")
    return joined.withColumn("route", F.coalesce(F.col("route"), F.lit(default)).cast("int")).drop("_rule_domain")


def place_by_route(routed: DataFrame, routes: int = ROUTES, spread: int = 1) -> DataFrame:
    """Put every row into the partition numbered by its route.

    With ``spread > 1`` route ``r`` owns partitions ``r*spread .. r*spread+spread-1``
    and rows are dealt over them by a hash of the whole row, so a busy route is
    written by several tasks; ``partition_id // spread`` is then the route.
    """
    if spread <= 1:
        return routed.repartitionById(routes, F.col("route"))
    slot = F.pmod(F.hash(*[F.col(c) for c in routed.columns]), F.lit(spread))
    return routed.repartitionById(routes * spread, F.col("route") * spread + slot)


def write_by_route(routed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records split into one folder per route (``route=0``, ``route=1``, ...).

    ``partitionBy`` splits the files inside each writing task, so no shuffle is needed.
    """
    routed.write.mode(mode).partitionBy("route").parquet(path)
