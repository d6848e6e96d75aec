"""Delivery to outside stores, without a server: sessions that keep their rows in files, and recorded connections."""

import json
import os

import duckdb
import pytest

from edgeworks.plans.delivery import Target, TrafficDelivery
from edgeworks.schemas import ACCESS_LINES
from edgeworks.sinks.external import HashFields, SqlTable, deliver


def files_store(folder, broken=False):
    """A made-up store: one file for each key, and a log of opened and closed sessions."""

    class Files:
        def __call__(self):
            self.log("opened")
            return self

        def log(self, word):
            with open(f"{self.folder}.log", "a") as file:
                file.write(f"{word}\n")

        def put(self, rows):
            if self.broken:
                raise ConnectionError("the store can't be reached")
            os.makedirs(self.folder, exist_ok=True)
            for key, value in rows:
                with open(f"{self.folder}/{key}", "w") as file:
                    json.dump(value, file)

        def entries(self, keys):
            return [(k, json.load(open(f"{self.folder}/{k}"))) for k in keys if os.path.exists(f"{self.folder}/{k}")]

        def close(self):
            self.log("closed")

    store = Files()
    store.folder, store.broken = folder, broken
    return store


def sessions(folder):
    words = open(f"{folder}.log").read().split()
    return words.count("opened"), words.count("closed")


def land(spark, folder, name, values):
    rows = [(int(name) * 100 + i, "edge-0001/access-2026030200.log", v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ACCESS_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_totals_reach_both_stores_once(spark, scratch):
    table, fields = files_store(f"{scratch}/table"), files_store(f"{scratch}/hash")
    table.put([("a", 5.0), ("other", 1.0)])

    def run():
        job = TrafficDelivery(spark, f"{scratch}/job", [Target("table", table), Target("hash", fields, text=True)])
        job.run(spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in"), f"{scratch}/ck")
        return job

    land(spark, f"{scratch}/in", "1", ["1,a,2", "1,b,20000000", "broken", "1,n,NaN"])
    run()
    land(spark, f"{scratch}/in", "2", ["2,a,3", "2,c,1"])
    job = run()
    expected = [
        ("hash", "a", 1, True, 5.0), ("hash", "b", 1, True, 2e7), ("hash", "c", 1, True, 1.0), ("hash", "n", 1, True, "NaN"),
        ("table", "a", 1, False, 5.0), ("table", "b", 1, True, 2e7), ("table", "c", 1, True, 1.0), ("table", "n", 1, True, "NaN"),
    ]
    report = lambda: sorted((*r[:4], "NaN" if r[4] != r[4] else r[4]) for r in job.report().collect())
    assert report() == expected
    job._send(spark.createDataFrame([("a", 5.0), ("c", 1.0)], "domain string, traffic double"))  # a batch that comes again
    assert report() == expected
    assert fields.entries(["b"]) == [("b", "2.0E7")] and table.entries(["other"]) == [("other", 1.0)]
    assert spark.read.parquet(f"{scratch}/job/quarantine").count() == 1
    opened, closed = sessions(table.folder)
    assert opened == closed > 0


def test_a_store_that_fails_fails_the_job_and_is_closed(spark, scratch):
    rows = spark.createDataFrame([("a", 1.0)], "domain string, traffic double")
    with pytest.raises(Exception, match="can't be reached"):
        deliver(rows, files_store(f"{scratch}/t", broken=True))
    opened, closed = sessions(f"{scratch}/t")
    assert opened == closed > 0

    def refuse():
        raise ConnectionError("no route to the store")

    with pytest.raises(Exception, match="no route"):
        deliver(rows, refuse)
    deliver(rows.limit(0), refuse)  # nothing to send needs no connection


def test_a_database_session_updates_all_rows_of_a_key():
    """The statements run in the SQL library that the other tests use for reference."""
    connection = duckdb.connect()
    connection.execute("CREATE TABLE traffic AS SELECT * FROM (VALUES ('a', 1.0::DOUBLE), ('a', 2.0), (NULL, 3.0), ('A', 4.0)) t(domain, total)")

    class Standard:
        """Begins transactions by itself, as Python's database connections do."""

        def cursor(self):
            self.rollback()
            connection.begin()
            return self

        def rollback(self):
            try:
                connection.rollback()
            except duckdb.TransactionException:  # none has begun
                pass

        def close(self):
            pass

        commit, execute, executemany = connection.commit, connection.execute, connection.executemany
        fetchall = connection.fetchall

    session = SqlTable(Standard, "traffic", "domain", "total")()
    for _ in range(2):
        session.put([("a", 9.0), ("it's", 1.5)])
    assert sorted(session.entries(["a", "it's", "x"])) == [("a", 9.0), ("a", 9.0), ("it's", 1.5)]
    with pytest.raises(Exception):
        session.put([("new", 1.0), ("bad", "no number")])
    assert session.entries(["new"]) == []
    session.close()
    assert connection.execute("SELECT count(*) FROM traffic").fetchone() == (5,)


def test_a_hash_session_leaves_other_hashes_alone():
    class Client:
        """Made up: keeps hashes in a dict, and hands values back as bytes."""

        hashes, open = {"other": {"a": "1"}}, True

        def hset(self, name, mapping):
            self.hashes.setdefault(name, {}).update(mapping)

        def hmget(self, name, keys):
            return [v and v.encode() for v in map(self.hashes.get(name, {}).get, keys)]

        def close(self):
            self.open = False

    client = Client()
    session = HashFields(lambda: client, "domain-traffic")()
    session.put([("a", "5.0")])
    assert session.entries(["a", "b"]) == [("a", "5.0")] and client.hashes["other"] == {"a": "1"}
    session.close()
    assert not client.open
