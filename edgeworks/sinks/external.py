"""Delivering keyed values to stores outside Spark, over connections that the caller supplies.

A *session* is one open connection.  It has three methods:

* ``put(rows)`` sets the value of every ``(key, value)``: all entries with the key get the value, and a key without
  any gets an entry.  It may be called again with the same rows.
* ``entries(keys)`` returns ``(key, value)`` of all entries with one of the keys.
* ``close()`` ends the session.

Tasks open their own sessions, so rows never pass through one process.  A session is closed whatever
happens, and an error in it fails the job.  :class:`SqlTable` and :class:`HashFields` make sessions of
database connections (Python's DB-API) and of key-value clients.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows sent at once.
ROWS = 500


def _groups(rows: Iterable, size: int) -> Iterator[list]:
    rows = iter(rows)
    while group := list(islice(rows, size)):
        yield group


def deliver(updates: DataFrame, connect: Callable[[], object], rows: int = ROWS) -> None:
    """Put ``updates`` (key, value) into the store behind ``connect``; every key must occur once."""

    def send(part) -> None:
        groups = _groups(part, rows)
        if first := next(groups, None):  # a task without rows needs no connection
            with closing(connect()) as session:
                session.put([tuple(r) for r in first])
                for group in groups:
                    session.put([tuple(r) for r in group])

    updates.foreachPartition(send)


def held(keys: DataFrame, connect: Callable[[], object], rows: int = ROWS) -> DataFrame:
    """What the store holds for the first column of ``keys``: ``key``, ``entries`` and ``value`` (text) of one of them."""
    name = keys.columns[0]

    def ask(batches):
        import pandas as pd

        with closing(connect()) as session:
            for batch in batches:
                for group in _groups(batch[name].tolist(), rows):
                    found: dict = {k: [] for k in group}
                    for key, value in session.entries(group):
                        found[key].append(value)
                    texts = [None if not v or v[0] is None else str(v[0]) for v in found.values()]
                    yield pd.DataFrame({"key": list(found), "entries": [len(v) for v in found.values()], "value": texts})

    return keys.select(name).mapInPandas(ask, "key string, entries long, value string")


class SqlTable:
    """Sessions on a database table with a key and a value column; ``connect`` opens a DB-API connection.

    ``mark`` is the driver's sign for a parameter.  Each group of rows is one transaction.
    """

    def __init__(self, connect: Callable[[], object], table: str, key: str, value: str, mark: str = "?"):
        self.connect, self.table, self.key, self.value, self.mark = connect, table, key, value, mark

    def __call__(self) -> SqlTable:
        session = SqlTable(self.connect, self.table, self.key, self.value, self.mark)
        session.connection = self.connect()
        return session

    def put(self, rows: list[tuple]) -> None:
        cursor = self.connection.cursor()
        try:
            known = {key for key, _ in self._find(cursor, [key for key, _ in rows])}
            changed, added = [(v, k) for k, v in rows if k in known], [(k, v) for k, v in rows if k not in known]
            if changed:
                cursor.executemany(f"UPDATE {self.table} SET {self.value} = {self.mark} WHERE {self.key} = {self.mark}", changed)
            if added:
                cursor.executemany(f"INSERT INTO {self.table} ({self.key}, {self.value}) VALUES ({self.mark}, {self.mark})", added)
            self.connection.commit()
        except BaseException:
            self.connection.rollback()
            raise
        finally:
            cursor.close()

    def entries(self, keys: list[str]) -> list[tuple]:
        with closing(self.connection.cursor()) as cursor:
            return self._find(cursor, keys)

    def _find(self, cursor, keys: list[str]) -> list[tuple]:
        marks = ", ".join([self.mark] * len(keys))
        cursor.execute(f"SELECT {self.key}, {self.value} FROM {self.table} WHERE {self.key} IN ({marks})", keys)
        return [tuple(r) for r in cursor.fetchall()]

    def close(self) -> None:
        self.connection.close()


class HashFields:
    """Sessions on one hash of a key-value store; ``connect`` opens a client with ``hset``, ``hmget`` and ``close``."""

    def __init__(self, connect: Callable[[], object], name: str):
        self.connect, self.name = connect, name

    def __call__(self) -> HashFields:
        session = HashFields(self.connect, self.name)
        session.client = self.connect()
        return session

    def put(self, rows: list[tuple]) -> None:
        self.client.hset(self.name, mapping=dict(rows))

    def entries(self, keys: list[str]) -> list[tuple]:
        values = self.client.hmget(self.name, keys)
        text = lambda v: v.decode() if isinstance(v, bytes) else v
        return [(k, text(v)) for k, v in zip(keys, values) if v is not None]

    def close(self) -> None:
        self.client.close()


def first_look(updates: DataFrame, known: DataFrame, connect: Callable[[], object]) -> DataFrame:
    """``key`` and ``entries`` before the first delivery, for keys of ``updates`` that ``known`` lacks."""
    key = updates.columns[0]
    new = updates.select(F.col(key).alias("key")).join(known.select("key"), "key", "left_anti")
    return held(new, connect).select("key", "entries")
