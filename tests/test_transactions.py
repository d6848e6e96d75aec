import datetime as dt

from edgeworks.operators import transactions as txn
from conftest import bag

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def txns(spark, rows):
    return spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double")


def sample(spark):
    rows = [
        (1, 7, T0, 0.5),
        (2, 7, T0 + dt.timedelta(seconds=30), 600.0),
        (2, 7, T0 + dt.timedelta(seconds=30), 600.0),
        (3, 7, T0 + dt.timedelta(seconds=200), 0.99),
        (4, 7, T0 + dt.timedelta(seconds=260), 501.0),
        (5, 8, T0, 1.0),
        (6, 8, T0 + dt.timedelta(seconds=10), 900.0),
        (7, 8, None, 0.1),
        (8, 8, T0 + dt.timedelta(seconds=20), None),
        (9, 9, T0 + dt.timedelta(seconds=5), -3.0),
    ]
    return txns(spark, rows)


def test_dedup_and_alerts(spark):
    df = sample(spark)
    assert txn.dedup_transactions(df).count() == 9
    assert sorted(r["id"] for r in txn.alerts(df).collect()) == [7, 7, 7, 7, 7, 8, 8, 8, 8, 9]


def test_small_then_large(spark):
    got = bag(txn.small_then_large(sample(spark)).select("account_id", "small_txn_id", "large_txn_id"))
    assert got == [(7, 1, 2)]


def test_small_then_large_across_time_ranges(spark):
    rows = [(i, 1, T0 + dt.timedelta(seconds=20 * i), 0.5 if i % 2 == 0 else 700.0) for i in range(60)]
    got = bag(txn.small_then_large(txns(spark, rows), bucket_seconds=90).select("small_txn_id", "large_txn_id"))
    assert got == sorted([(i, i + 1) for i in range(0, 59, 2)], key=repr)


def test_summary_and_minutes(spark):
    summary = {r["account_id"]: r for r in txn.account_summary(sample(spark)).collect()}
    s7 = summary[7]
    assert (s7["txns"], s7["total"], s7["refunds"]) == (4, 0.5 + 600 + 0.99 + 501, 0)
    assert summary[9]["refunds"] == 1
    minutes = bag(txn.minute_spend(sample(spark)).where("account_id = 8").select("txns", "amount"))
    assert minutes == [(3, 901.0)]


def test_keyed_sequence_brute_force(spark):
    base = [(2 * i + 1, (i * 5) % 3, T0, None if i % 7 == 0 else float(i)) for i in range(80)]
    rows = base + base[::5]
    got = bag(txn.keyed_sequence(txns(spark, rows), bucket_width=5))
    expected = []
    for acct in {r[1] for r in rows}:
        mine = sorted([r for r in rows if r[1] == acct], key=lambda r: r[0])
        total = 0.0
        for n, r in enumerate(mine, 1):
            total += r[3] or 0.0
            expected.append((acct, n, r[0], r[3], total))
    assert got == sorted(expected, key=repr)
