"""Jobs without exact reference SQL, checked against brute force within their error bounds."""

import math
import os
from collections import defaultdict

import duckdb
import pytest

from edgeworks.plans import access, words
from edgeworks.plans.reference_sql import ACCEPTED_ACCESS_RECORDS, WORD_COUNT


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_lines", "word_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def _accepted(folder):
    return _duck(folder, ACCEPTED_ACCESS_RECORDS)


def test_distinct_domains_per_day_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for seq, time, domain, traffic in _accepted(folder):
        if 101010000 <= time <= 999912312359:
            s = f"{time:012d}"
            try:
                import datetime as dt

                day = dt.datetime.strptime(s, "%Y%m%d%H%M").date()
            except ValueError:
                continue
            exact[day].add(domain)
    got = {r["day"]: r["domains"] for r in access.approx_distinct_domains_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, doms in exact.items():
        assert abs(got[day] - len(doms)) <= 0.05 * len(doms)


def test_percentiles_rank_within_one_percent(spark, folder):
    values = defaultdict(list)
    for _, _, domain, traffic in _accepted(folder):
        if not (math.isnan(traffic) or math.isinf(traffic)):
            values[domain].append(traffic)
    got = {r["domain"]: r for r in access.approx_traffic_percentiles(spark, folder).collect()}
    assert set(got) == set(values)
    for domain, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[domain]
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            # Some rank held by the value lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (domain, name)


def test_heavy_hitters_against_exact_counts(spark, folder):
    exact = dict(_duck(folder, WORD_COUNT))
    n = sum(exact.values())
    got = {r["word"]: r["count"] for r in words.approx_top_words(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got, w
        if c < 0.004 * n:
            assert w not in got, w
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * n


def test_case_variants_against_python_lowercase(spark, folder):
    groups = defaultdict(lambda: [set(), 0])
    for _, _, domain, _ in _accepted(folder):
        g = groups[domain.lower()]
        g[0].add(domain)
        g[1] += 1
    expected = sorted((k, len(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2)
    got = sorted(tuple(r) for r in access.domain_case_variants(spark, folder).collect())
    assert got == expected


def _java_double(d):
    """Double.toString for the values the log holds (shortest digits, Java layout)."""
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1, d) < 0 else "0.0"
    if 1e-3 <= abs(d) < 1e7:
        r = repr(d)
        return r if "." in r and "e" not in r else f"{d:.1f}"
    digits = repr(d).replace("-", "").replace(".", "").lstrip("0").split("e")[0].rstrip("0") or "0"
    sign = "-" if d < 0 else ""
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{int(math.floor(math.log10(abs(d))))}"


def test_labelled_text_matches_java_rendering(spark, folder):
    expected = {
        seq: f"access> AccessLog{{time={time}, domain='{domain}', traffic={_java_double(traffic)}}}"
        for seq, time, domain, traffic in _accepted(folder)
    }
    got = {r["seq"]: r["line"] for r in access.labelled_text_output(spark, folder).collect()}
    assert got == expected


def test_partition_profile_laws(spark, folder):
    rows = access.partition_profile(spark, folder).collect()
    assert all(0 <= r["part_id"] < 8 for r in rows)
    assert sum(r["rows"] for r in rows) == len(_accepted(folder))

