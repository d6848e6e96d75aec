"""What an account did before each transaction, against a comparison of all its transactions."""

import datetime as dt
import random

import pytest

from edgeworks.operators import transactions as transactions_module
from edgeworks.operators.transactions import risk_features

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DAY = 86_400_000_000


def transactions(seed, n):
    """Made-up transactions: one account holds a third of them, many fall on the same instant or exactly a minute or a day apart."""
    rng, rows = random.Random(seed), []
    steps = [0, 1, 59_999_999, 60_000_000, 60_000_001, 900_000_000, DAY - 1, DAY, DAY + 1]
    for i in range(n):
        account = 1 if i % 3 == 0 else rng.randint(2, 12)
        micros = rng.choice(steps) + rng.choice(steps) + rng.choice([0, 0, rng.randint(0, 3 * DAY)])
        amount = rng.choice([None, 0.0, 0.99, 1.0, -5.25, 500.01, round(rng.uniform(0, 90), 2)])
        rows.append((i * 7 % 1000, account, None if i % 50 == 9 else START + dt.timedelta(microseconds=micros), amount))
    return rows + rows[: n // 5]


def expected(rows):
    known = sorted({r for r in rows if r[2]}, key=lambda r: (r[2], r[0]))
    out = {}
    for at, (txn, account, ts, amount) in enumerate(known):
        before = [r for r in known[:at] if r[1] == account]
        age = lambda r: (ts - r[2]) / dt.timedelta(microseconds=1)
        minute, day = [r for r in before if age(r) < 60e6], [r for r in before if age(r) < DAY]
        amounts = [r[3] for r in before if r[3] is not None]
        out[txn] = (
            account, amount, age(before[-1]) / 1e6 if before else None, len(minute), sum(r[3] is not None and r[3] < 1 for r in minute),
            len(day), pytest.approx(sum(r[3] or 0 for r in day)), pytest.approx(sum(amounts) / len(amounts)) if amounts else None,
        )
    return out


@pytest.mark.parametrize("bucket_seconds", [60, 900, 86400])
def test_features_equal_a_comparison_of_all_rows(spark, bucket_seconds):
    rows = transactions(4, 400)
    table = spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double").repartition(5)
    got = {r[0]: (r[1], *r[3:]) for r in risk_features(table, bucket_seconds).collect()}
    assert got == expected(rows)


def test_later_transactions_change_nothing(spark):
    rows = sorted((r for r in transactions(5, 200) if r[2]), key=lambda r: (r[2], r[0]))
    schema = "txn_id long, account_id long, ts timestamp, amount double"
    first = {r["txn_id"]: r for r in risk_features(spark.createDataFrame(rows[:120], schema)).collect()}
    both = {r["txn_id"]: r for r in risk_features(spark.createDataFrame(rows, schema)).collect()}
    assert all(both[i] == r for i, r in first.items())


def test_ranges_must_fit_a_day(spark):
    with pytest.raises(ValueError):
        risk_features(spark.createDataFrame([], "txn_id long, account_id long, ts timestamp, amount double"), 7000)


def test_a_hot_account_is_spread_over_tasks(spark):
    spread = [(i, 1, START + dt.timedelta(minutes=i), 1.0) for i in range(2000)]
    table = spark.createDataFrame(spread, "txn_id long, account_id long, ts timestamp, amount double")
    shuffled = [line for line in risk_features(table)._jdf.queryExecution().toString().splitlines() if "RepartitionByExpression" in line]
    assert shuffled and all("account_id" in line and "range" in line for line in shuffled)


def test_tasks_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(transactions_module, "TASK_ROWS", 50)
    table = spark.createDataFrame(transactions(6, 1000), "txn_id long, account_id long, ts timestamp, amount double")
    tasks = -(-table.where("ts is not null").count() // 50)
    dealt = [line for line in risk_features(table)._jdf.queryExecution().toString().splitlines() if "RepartitionByExpression" in line]
    assert tasks > 20 and dealt and all(line.endswith(f"], {tasks}") for line in dealt)
