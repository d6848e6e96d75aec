"""User code for each key of a stream, with its own memory and a timer.

A rule is plain Python without Spark calls, see :class:`KeyedRule`.  Spark keeps the memory of every key in its state store, so a
restart from the checkpoint goes on where it stopped, and wakes a rule when event time gets there, even if its key stays silent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_STORE = "spark.sql.streaming.stateStore.providerClass"


class Decision(NamedTuple):
    """What a rule returns: rows to emit, what to remember (None forgets the key) and when to be woken, if at all."""

    rows: Iterable[tuple]
    memory: tuple | None
    wake: int | None = None


class KeyedRule(ABC):
    """``memory`` and ``output`` name the columns of what is remembered and emitted.  Times are milliseconds of event time.

    A rule has one timer: each decision replaces it.  ``now`` is the stream's watermark.
    """

    memory: str
    output: str

    @abstractmethod
    def on_rows(self, key: tuple, memory: tuple | None, rows: Iterator[Row], now: int) -> Decision:
        """New rows of a key, in no certain order."""

    def on_timer(self, key: tuple, memory: tuple, now: int) -> Decision:
        """The time asked for has come.  Unless a rule says otherwise, its key is forgotten."""
        return Decision([], None)


class _Runner(StatefulProcessor):
    def __init__(self, rule: KeyedRule, columns: list[str]):
        self.rule, self.columns = rule, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.memory = handle.getValueState("memory", self.rule.memory)

    def _apply(self, decision: Decision) -> Iterator[Row]:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if decision.memory is None:
            self.memory.clear()
        else:
            self.memory.update(decision.memory)
            if decision.wake is not None:
                self.handle.registerTimer(decision.wake)
        return iter([Row(*self.columns)(*row) for row in decision.rows])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._apply(self.rule.on_rows(key, self.memory.get(), rows, timerValues.getCurrentWatermarkInMs()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        memory = self.memory.get()
        if memory is None:
            return iter([])
        return self._apply(self.rule.on_timer(key, memory, timerValues.getCurrentWatermarkInMs()))


@contextmanager
def rule_memory(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session says.

    Spark's default state store holds one table for each stream, but the memory and the timer of a rule need several.
    """
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)


def apply_rule(stream: DataFrame, keys: list[str], rule: KeyedRule) -> DataFrame:
    """Rows that ``rule`` emits for the keys of ``stream``, which needs a watermark.

    All rows of a key in a micro-batch pass through one task, so sum up busy keys before.  Rows at or before the
    watermark are dropped.  Start the stream inside :func:`rule_memory`.
    """
    output = stream.sparkSession.createDataFrame([], rule.output).schema
    return stream.groupBy(*keys).transformWithState(_Runner(rule, output.names), output, "Append", "EventTime")
