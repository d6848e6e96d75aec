"""Topic records over several micro-batches: redeliveries, late records, replays and restarts."""

import datetime as dt
import random
from collections import Counter

import pytest

from edgeworks.schemas import TOPIC_RECORDS
from edgeworks.streaming.trending import TrendingWords

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def record(offset, day=0, value="a", partition=0):
    return (None, value if isinstance(value, bytes | None) else value.encode(), "edge-words", partition, offset, START + dt.timedelta(days=day), 0)


def table(spark, records):
    names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    order = [names.index(f.name) for f in TOPIC_RECORDS.fields]
    return spark.createDataFrame([tuple(r[i] for i in order) for r in records], TOPIC_RECORDS)


def plain_trends(records, top):
    days = Counter()
    for r in {(r[3], r[4]): r for r in records}.values():
        days.update((r[5].date(), w) for w in (r[1] or b"").decode(errors="ignore").lower().split(",") if w and r[1] != b"\xff")
    first, out = min(d for d, _ in days), []
    gains = {(d, w): n - days.get((d - dt.timedelta(days=1), w), 0) for (d, w), n in days.items() if d > first}
    for (d, w), gain in gains.items():
        rank = 1 + sum(g > gain for (e, _), g in gains.items() if e == d)
        if gain > 0 and rank <= top:
            out.append((d, rank, w, days[d, w], gain))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_trends_do_not_depend_on_arrival(spark, scratch, seed):
    rng = random.Random(seed)
    texts = lambda: ",".join(rng.choices(["a", "B", "cc", "d", "e", "f", "g"], k=rng.randint(0, 6)))
    records = [record(i, rng.choice([0, 1, 2, 2, 4]), rng.choice([texts(), texts(), None, b"\xff"])) for i in range(60)]
    records += rng.sample(records, 10)
    rng.shuffle(records)
    for batch_id in range(3):
        job = TrendingWords(spark, scratch, top=2)
        batch = table(spark, records[batch_id * 24 : (batch_id + 1) * 24])
        job.process(batch, batch_id)
        if batch_id == 1:
            job.process(batch, batch_id)
    assert sorted(map(tuple, job.trends().collect())) == plain_trends(records, 2)
