"""The learned risk of a large payment: its labels against all rows, and scores that rest on the past alone."""

import datetime as dt
import random

import pytest

from edgeworks.operators import transactions as transactions_module
from edgeworks.operators.risk_model import ranking_quality, risky
from edgeworks.plans.transactions import fraud_risk_model

SCHEMA = "txn_id long, account_id long, ts timestamp, amount double"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def transactions(seed, days=3, n=900):
    """Made-up payments; every small one is followed by a large one within a minute, the others mostly aren't."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        account, at = rng.choice([1, 1, *range(2, 30)]), START + dt.timedelta(seconds=rng.randrange(days * 86400 - 60))
        amount = 0.5 if rng.random() < 0.1 else rng.choice([None, 20.0, rng.uniform(1, 90)])
        rows.append((account, at, amount))
        if amount == 0.5 or rng.random() < 0.01:
            rows.append((account, at + dt.timedelta(seconds=rng.choice([1, 30, 59])), 600.0))
    rows = [(i, *r) for i, r in enumerate(rows)]
    return rows + rows[::9] + [(99_999, 1, None, 1.0)]


@pytest.mark.parametrize("bucket_seconds", [60, 900])
def test_labels_equal_a_comparison_of_all_rows(spark, bucket_seconds):
    rows = transactions(1)
    known = sorted({r for r in rows if r[2]}, key=lambda r: (r[1], r[2], r[0]))
    expected = {
        a[0]: a[1] == b[1] and (b[3] or 0) > 500 and b[2] - a[2] < dt.timedelta(minutes=1) for a, b in zip(known, known[1:] + [(0, 0, START, 0)])
    }
    found = risky(spark.createDataFrame(rows, SCHEMA).repartition(3), bucket_seconds=bucket_seconds).collect()
    assert len(found) == len(expected) and {r[0]: r[1] for r in found} == expected


def test_tasks_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(transactions_module, "TASK_ROWS", 50)
    table = spark.createDataFrame(transactions(1), SCHEMA)
    tasks = -(-table.where("ts is not null").count() // 50)
    dealt = [line for line in risky(table)._jdf.queryExecution().toString().splitlines() if "RepartitionByExpression" in line]
    assert tasks > 20 and dealt and all(line.endswith(f"], {tasks}") for line in dealt)


def test_scores_rank_risky_transactions_first_and_ignore_later_ones(spark, scratch):
    rows = transactions(2)
    noon = START + dt.timedelta(days=2, hours=12)
    for name, part in (("all", rows), ("morning", [r for r in rows if r[2] and r[2] < noon])):
        spark.createDataFrame(part, SCHEMA).write.parquet(f"{scratch}/{name}/transactions.parquet")
    whole, morning = (fraud_risk_model(spark, f"{scratch}/{name}") for name in ("all", "morning"))
    assert ranking_quality(whole) > 0.9
    scores = {r["txn_id"]: r["score"] for r in whole.collect()}
    assert len(scores) == len({r[0] for r in rows if r[2] and r[2] >= START + dt.timedelta(days=2)})
    early = {r["txn_id"]: r["score"] for r in morning.collect()}
    assert early and early == pytest.approx({i: scores[i] for i in early})


def test_without_earlier_risk_all_scores_are_zero(spark, scratch):
    spark.createDataFrame([(1, 1, START, 5.0), (1, 1, START, 5.0), (2, 1, START, 600.0)], SCHEMA).write.parquet(f"{scratch}/transactions.parquet")
    assert sorted((r["txn_id"], r["score"], r["risky"]) for r in fraud_risk_model(spark, scratch).collect()) == [(1, 0.0, True), (2, 0.0, False)]
