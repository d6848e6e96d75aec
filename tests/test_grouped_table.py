"""A results table that rewrites only the groups of keys that a batch touches."""

import os
import random

import pytest

from edgeworks.sinks.store import GroupedTable
from conftest import bag

SCHEMA = "k string, v long"


def rows(spark, values):
    return spark.createDataFrame(sorted(values.items(), key=repr), SCHEMA)


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{path}/rows") for f in names if f.endswith(".parquet")}


def table(spark, path, **options):
    return GroupedTable(spark, path, rows(spark, {"a": 1}).schema, ["k"], groups=32, **options)


def test_a_batch_of_ten_keys_rewrites_ten_groups_at_most(spark, scratch):
    kept = table(spark, scratch)
    content = {f"key {i}": i for i in range(2000)}
    kept.seed(rows(spark, content))
    before = files(scratch)
    changed = {f"key {i}": -i for i in range(0, 900, 100)} | {"new": 7}
    kept.upsert(rows(spark, changed), ["k"], ["v"], 1)
    after = files(scratch)
    assert len(before) == 32 and len(set(after) - set(before)) <= 10
    assert all(after[f] == before[f] for f in before)
    assert bag(kept.read()) == bag(rows(spark, content | changed))
    assert bag(kept.read(at_most=0)) == bag(rows(spark, content))
    near = kept.read(near=rows(spark, {"new": 0})).collect()
    assert ("new", 7) in near and len(near) < 200


def test_replays_and_restarts_give_the_same_table(spark, scratch):
    rng, content, kept = random.Random(2), {None: 5, "z": 1}, table(spark, scratch)
    kept.seed(rows(spark, content))
    for version in range(1, 8):
        changed = {rng.choice("abcdefgz"): version * 10 + i for i in range(3)}
        for _ in range(rng.randint(1, 2)):  # some batches come twice
            kept.upsert(rows(spark, changed), ["k"], ["v"], version)
        content |= changed
        if version % 3 == 0:  # a new process knows only what is stored
            kept = table(spark, scratch)
            kept.seed(rows(spark, {"unused": 0}))
    assert bag(kept.read()) == bag(rows(spark, content))


def test_replaced_groups_are_removed_and_listed_ones_stay(spark, scratch):
    kept = table(spark, scratch, keep=2)
    kept.seed(rows(spark, {"still": 1, "moving": 0}))
    for version in range(1, 7):
        kept.upsert(rows(spark, {"moving": version}), ["k"], ["v"], version)
    assert bag(kept.read()) == [("moving", 6), ("still", 1)]
    assert bag(kept.read(at_most=5)) == [("moving", 5), ("still", 1)]
    assert len(files(scratch)) == 3


def test_an_empty_table_and_an_empty_batch(spark, scratch):
    kept = table(spark, scratch)
    assert kept.read().count() == 0
    kept.seed(rows(spark, {"a": 1}).limit(0))
    kept.upsert(rows(spark, {"a": 1}).limit(0), ["k"], ["v"], 1)
    assert kept.read().count() == 0
    kept.upsert(rows(spark, {"a": 1}), ["k"], ["v"], 2)
    assert bag(kept.read()) == [("a", 1)]
