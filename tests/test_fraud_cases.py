"""Fraud cases and rules run for each key of a stream: the same rows however the input arrives."""

import datetime as dt
import random

from conftest import bag
from edgeworks.streaming.fraud_cases import HOUR, CaseRule, FraudCases
from edgeworks.streaming.keyed_rules import Decision, KeyedRule, apply_rule
from edgeworks.streaming.runner import append_to_files

SCHEMA = "txn_id long, account_id long, ts timestamp, amount double"
START = dt.datetime(2026, 3, 2, 22, tzinfo=dt.timezone.utc)
QUIET = dt.timedelta(hours=2)


def transactions(seed):
    """Made-up payments: pairs of a small and a large one, some with a third between them, one busy account, copies and nulls."""
    rng, rows = random.Random(seed), []
    for _ in range(60):
        account, at = rng.choice([1, 1, 2, 3]), START + dt.timedelta(seconds=rng.randrange(0, 40 * 3600, 30))
        amounts = rng.choice([[0.5, 600.0], [0.5, 700.0], [0.5, None, 600.0], [0.5, 20.0, 600.0], [30.0]])
        rows += [(account, at + dt.timedelta(seconds=15 * i), a) for i, a in enumerate(amounts)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    alert = next(r[2] for r in rows if r[3] == 600.0)
    rows += [(9000, 4, alert, 0.1), (9001, 4, alert + dt.timedelta(seconds=9), 501.0), (9002, 4, alert + dt.timedelta(seconds=9) + QUIET, 7.0)]
    return rows + rows[::7] + [(9100, 1, None, 600.0)]


def expected(rows):
    known = sorted({r for r in rows if r[2]}, key=lambda r: (r[2], r[0]))
    newest, cases = known[-1][2], []
    for account in {r[1] for r in known}:
        own = [r for r in known if r[1] == account]
        priced = [r for r in own if r[3] is not None]
        alerts = [b[2] for a, b in zip(priced, priced[1:]) if a[3] < 1 and b[3] > 500 and b[2] - a[2] < dt.timedelta(minutes=1)]
        bouts = []
        for at in alerts:
            if bouts and at - bouts[-1][-1] < QUIET:
                bouts[-1].append(at)
            else:
                bouts.append([at])
        for bout in bouts:
            closes = bout[-1] + QUIET
            inside = [r for r in own if bout[0] <= r[2] < closes]
            cases.append((account, bout[0], closes, len(bout), len(inside), round(sum(r[3] or 0 for r in inside), 2), newest >= closes))
    return sorted(cases)


def found(job):
    utc = lambda t: t.astimezone(dt.timezone.utc)
    return sorted((r[0], utc(r[1]), utc(r[2]), r[3], r[4], round(r[5], 2), r[6]) for r in job.cases().collect())


def test_cases_do_not_depend_on_arrival_order_or_restarts(spark, scratch):
    rows = transactions(3)
    random.Random(8).shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if part != 1:  # the second run finds two new files and takes them one by one
            job = FraudCases(spark, f"{scratch}/job", int(QUIET.total_seconds()))
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
            job.run(stream, f"{scratch}/checkpoint")
            arrived = [r for p in range(part + 1) for r in rows[p::3]]
            assert found(job) == expected(arrived)
    assert len({r[6] for r in found(job)}) == 2 or all(r[6] for r in found(job))


def test_cases_need_no_state_store_setting(spark, scratch):
    store, default = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(store)
    rows = transactions(5)[:40]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    spark.conf.set(store, default)
    try:
        job = FraudCases(spark, f"{scratch}/job", int(QUIET.total_seconds()))
        job.run(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in"), f"{scratch}/checkpoint")
        assert spark.conf.get(store) == default
    finally:
        spark.conf.set(store, before)
    assert found(job) == expected(rows) != []


def test_a_case_rule_joins_moves_and_takes_back_cases():
    rule = CaseRule(2 * HOUR)
    fact = lambda hour, first, last, n, version: {"hour": hour, "first": first, "last": last, "n": n, "version": version}
    one = rule.on_rows((7,), None, iter([fact(0, 5, 9, 2, 0), fact(3, 3 * HOUR, 3 * HOUR, 1, 0)]), 0)
    assert one.rows == [(7, 5, 9 + 2 * HOUR, 2, False), (7, 3 * HOUR, 5 * HOUR, 1, False)]
    assert one.wake == (9 + 2 * HOUR) // 1000
    joined = rule.on_rows((7,), one.memory, iter([fact(1, 2 * HOUR - 1, 2 * HOUR - 1, 1, 1)]), 0)
    assert joined.rows == [(7, 5, 5 * HOUR, 4, False), (7, 3 * HOUR, 5 * HOUR, 0, True)]
    stale = rule.on_rows((7,), joined.memory, iter([fact(1, None, None, 0, 0)]), 0)
    assert stale.rows == []
    closed = rule.on_timer((7,), joined.memory, 5 * HOUR // 1000)
    assert closed.rows == [(7, 5, 5 * HOUR, 4, True)] and closed.wake is None


def silence():
    # Made inside a function, the class travels to the tasks as a whole, as they can't import this file.
    class Silence(KeyedRule):
        """Reports how many events a key had once it has been silent for a minute, and then forgets it."""

        memory = "newest bigint, events bigint"
        output = "key string, last bigint, events bigint"

        def on_rows(self, key, memory, rows, now):
            times = [int(r["at"].timestamp() * 1000) for r in rows]
            newest, events = memory or (0, 0)
            newest = max(newest, *times)
            return Decision([], (newest, events + len(times)), newest + 60_000)

        def on_timer(self, key, memory, now):
            return Decision([(key[0], *memory)], None)

    return Silence()


def test_a_timer_wakes_silent_keys_after_any_split_and_restart(spark, scratch):
    second = lambda s: START + dt.timedelta(seconds=s)
    events = [("a", second(0)), ("b", second(5)), ("a", second(30)), ("c", second(31)), ("b", second(50)), ("c", second(200))]
    results = []
    for name, cuts in (("whole", [6]), ("split", [2, 3, 6])):
        begin = 0
        for end in cuts:
            folder = f"{scratch}/{name}"
            spark.createDataFrame(events[begin:end], "key string, at timestamp").coalesce(1).write.mode("append").parquet(f"{folder}/in")
            stream = spark.readStream.schema("key string, at timestamp").parquet(f"{folder}/in").withWatermark("at", "1 minute")
            append_to_files(apply_rule(stream, ["key"], silence()), f"{folder}/out", f"{folder}/checkpoint")
            begin = end
        results.append(bag(spark.read.parquet(f"{folder}/out")))
    ms = lambda s: int(second(s).timestamp() * 1000)
    assert results[0] == results[1] == [("a", ms(30), 2), ("b", ms(50), 2)]
