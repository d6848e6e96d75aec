import datetime as dt

from edgeworks.operators import ingest, routing, traffic
from conftest import bag
from test_ingest import lines_df


def records(spark, values):
    return ingest.access_records(lines_df(spark, values), keep=["seq", "source_file"])


def test_heavy_traffic_boundary(spark):
    got = bag(traffic.heavy_traffic(records(spark, ["1,a,4000", "1,a,4000.5", "1,a,NaN", "1,a,Infinity"])).select("traffic"))
    assert got == [(4000.5,), (float("inf"),)]


def test_totals_keep_exact_domains(spark):
    got = dict((d, (r, t)) for d, r, t in bag(traffic.domain_totals(records(spark, ["1,a,1", "1,A,2", "1,,3", "1,a ,4", "1,a,5"]))))
    assert got == {"a": (2, 6.0), "A": (1, 2.0), "": (1, 3.0), "a ": (1, 4.0)}


def test_totals_nan_propagates(spark):
    got = dict((d, t) for d, _, t in bag(traffic.domain_totals(records(spark, ["1,a,1", "1,a,NaN"]))))
    assert got["a"] == "NaN"


def test_share_sums_to_one_and_skips_non_finite(spark):
    got = bag(traffic.traffic_share(records(spark, ["1,a,1", "1,b,3", "1,b,NaN", "1,c,-Infinity"])))
    assert got == [("a", 1.0, 0.25), ("b", 3.0, 0.75)]


def test_top_domains_ties_and_nan(spark):
    vals = ["1,a,10", "1,b,9", "1,c,9", "1,d,8", "1,e,NaN"]
    assert bag(traffic.top_domains(records(spark, vals), 2)) == [(1, "a", 10.0), (2, "b", 9.0), (2, "c", 9.0)]


def test_rollup_and_event_times(spark):
    vals = ["202603020105,a,1", "202603020159,b,2", "202603030000,a,4", "1234567,a,8", "202602300000,a,16"]
    got = bag(traffic.daily_rollup(records(spark, vals)))
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert sorted(got, key=repr) == sorted(
        [(d1, "a", 1, 1.0), (d1, "b", 1, 2.0), (d2, "a", 1, 4.0), (d1, None, 2, 3.0), (d2, None, 1, 4.0), (None, None, 3, 7.0)],
        key=repr,
    )
    hourly = bag(traffic.hourly_traffic(records(spark, vals)).selectExpr("cast(window_start as string)", "domain", "rows"))
    assert ("2026-03-02 01:00:00", "a", 1) in hourly and len(hourly) == 3


def test_late_lines_brute_force(spark):
    vals, rows = [], []
    for i in range(120):
        minute = (i * 7) % 60
        f = f"f{i % 3}"
        vals.append(f"2026030201{minute:02d},d,1")
        rows.append((i, f, minute))
    df = ingest.access_records(
        spark.createDataFrame([(i, f, v) for (i, f, _), v in zip(rows, vals)], "seq long, source_file string, value string"),
        keep=["seq", "source_file"],
    )
    got = bag(traffic.late_lines(df, 10, bucket_width=9).select("seq", "lag_minutes"))
    expected, newest = [], {}
    for i, f, m in rows:
        if f in newest and newest[f] - m > 10:
            expected.append((i, newest[f] - m))
        newest[f] = max(newest.get(f, m), m)
    assert got == sorted(expected, key=repr)


def test_case_variants(spark):
    got = bag(traffic.case_variants(records(spark, ["1,Ab.com,1", "1,ab.com,1", "1,AB.COM,1", "1,x.com,1", "1,ab.com.,1"])))
    assert got == [("ab.com", 3, 3)]


def test_reconcile_statuses(spark):
    store = spark.createDataFrame(
        [("a", 3.0), ("a", 4.0), ("z", 1.0), (None, 5.0), ("n", None)], "domain string, traffic double"
    )
    got = bag(traffic.reconcile_store(store, records(spark, ["1,a,3", "1,b,2", "1,n,1"])))
    assert sorted(got, key=repr) == sorted(
        [("a", 3.0, 3.0, "match"), ("a", 4.0, 3.0, "differs"), ("z", 1.0, None, "not_in_log"),
         ("n", None, 1.0, "differs"), ("b", None, 2.0, "missing_in_store")],
        key=repr,
    )


def test_routes_and_partition_placement(spark):
    rules = spark.createDataFrame([("cn.tim", 0), ("tim.com", 1)], "domain string, route int")
    recs = records(spark, ["1,tim.com,1", "1,com.tim,1", "1,cn.tim,1", "1,,1", "1,TIM.COM,1"])
    routed = routing.route_records(recs, rules)
    assert bag(routed.select("domain", "route")) == sorted(
        [("tim.com", 1), ("com.tim", 2), ("cn.tim", 0), ("", 2), ("TIM.COM", 2)], key=repr
    )
    from pyspark.sql import functions as F

    placed = routing.place_by_route(routed).select("route", F.spark_partition_id().alias("pid"))
    assert all(r == p for r, p in placed.collect())
    spread = routing.place_by_route(routed, spread=4).select("route", (F.spark_partition_id() / 4).cast("int").alias("r"))
    assert all(a == b for a, b in spread.collect())


def test_partition_profile_counts(spark):
    recs = records(spark, [f"1,d{i},1" for i in range(50)])
    got = bag(traffic.partition_profile(recs, 5))
    assert sum(r for _, r in got) == 50 and all(0 <= p < 5 for p, _ in got)


def test_percentiles_rank_error(spark):
    vals = [f"1,a,{v}" for v in range(1, 1001)]
    (_, n, p50, p95, p99), = bag(traffic.traffic_percentiles(records(spark, vals)))
    assert n == 1000 and abs(p50 - 500) <= 10 and abs(p95 - 950) <= 10 and abs(p99 - 990) <= 10


def test_busy_periods_break_after_more_than_an_hour(spark):
    times = {"a": [202603021200, 202603021300, 202603021300, 202603021401, 202603022359, 202603030010], "": [202603021200, 1234567]}
    rows = [(i, t, d, float(i)) for i, (d, t) in enumerate((d, t) for d, ts in times.items() for t in ts)]
    records = spark.createDataFrame(rows, "seq long, time long, domain string, traffic double").repartition(3)
    got = traffic.busy_periods(records).selectExpr(
        "domain", "date_format(session_start, 'ddHHmm')", "date_format(session_end, 'ddHHmm')", "rows", "traffic"
    )
    assert sorted(map(tuple, got.collect())) == [
        ("", "021200", "021200", 1, 6.0),
        ("a", "021200", "021300", 3, 3.0),
        ("a", "021401", "021401", 1, 3.0),
        ("a", "022359", "030010", 2, 9.0),
    ]
