"""User functions with per-task setup and teardown, applied with ``mapInPandas``.

A :class:`TaskFunction` opens a resource once per task before the first batch
(a connection, a model, a lookup table), maps each Arrow batch, and closes the
resource after the last batch, also when the task fails.  The task's partition
id and attempt number are available to ``open``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from edgeworks.functions.javatext import JAVA_DOUBLE_PATTERN, JAVA_LONG_PATTERN, JAVA_TRIM_CHARS


class TaskFunction:
    """Base class: override :meth:`open`, :meth:`map` and :meth:`close`."""

    def open(self, partition_id: int, attempt: int) -> None:
        pass

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def map_with_setup(df: DataFrame, fn: TaskFunction, schema: str) -> DataFrame:
    """Apply ``fn`` to every batch of every task, with setup and teardown once per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        fn.open(ctx.partitionId() if ctx else 0, ctx.attemptNumber() if ctx else 0)
        try:
            for batch in batches:
                yield fn.map(batch)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


PARSED_LINE_SCHEMA = (
    "seq long, source_file string, value string, time long, domain string, traffic double, traffic_nan boolean, "
    "reason string"
)


def parse_long(text: str) -> int | None:
    """The value of signed decimal digits, or None if it doesn't fit 64 bits.  Python itself refuses very long numbers."""
    digits = text.lstrip("+-").lstrip("0") or "0"
    if len(digits) > 19:
        return None
    value = -int(digits) if text[0] == "-" else int(digits)
    return value if -(2**63) <= value < 2**63 else None


class AccessLineParser(TaskFunction):
    """Parses ``time,domain,traffic`` lines by the log-format rule in pandas.

    Setup compiles the field patterns once per task.  Each output row keeps the
    raw line and carries ``reason`` (null when accepted), so accepted and
    rejected lines leave in one pass.  Arrow carries a pandas NaN as null, so a
    NaN traffic travels as ``traffic_nan`` and :func:`parse_lines_with_setup`
    restores it.
    """

    def open(self, partition_id: int, attempt: int) -> None:
        self.long_re = re.compile(JAVA_LONG_PATTERN)
        self.double_re = re.compile(JAVA_DOUBLE_PATTERN)

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        value = batch["value"]
        trimmed = value.str.strip(JAVA_TRIM_CHARS)
        stripped = trimmed.str.rstrip(",")
        pieces = stripped.str.split(",", regex=False)
        n = pieces.str.len().where(~((stripped == "") & (trimmed != "")), 0)
        p1 = pieces.str.get(0)
        p2 = pieces.str.get(1)
        p3 = pieces.str.get(2).str.strip(JAVA_TRIM_CHARS)

        time_ok = p1.str.fullmatch(self.long_re.pattern.strip("^$")).fillna(False).astype(bool)
        parsed_times = [parse_long(v) if ok else None for v, ok in zip(p1, time_ok)]
        times = pd.Series(
            parsed_times, index=batch.index, dtype="Int64"
        )
        traffic_ok = p3.str.fullmatch(self.double_re.pattern.strip("^$")).fillna(False).astype(bool)
        traffic = pd.Series(np.nan, index=batch.index, dtype="float64")
        ok_idx = np.flatnonzero(traffic_ok.to_numpy())
        if len(ok_idx):
            traffic.iloc[ok_idx] = p3.iloc[ok_idx].str.rstrip("fFdD").map(float).to_numpy()

        reason = pd.Series(None, index=batch.index, dtype="object")
        reason[(value.isna()) | (n.fillna(0) < 3)] = "too_few_fields"
        reason[reason.isna() & times.isna()] = "bad_time"
        reason[reason.isna() & ~traffic_ok] = "bad_traffic"
        accepted = reason.isna()
        return pd.DataFrame(
            {
                "seq": batch["seq"],
                "source_file": batch["source_file"],
                "value": value,
                "time": times.where(accepted),
                "domain": p2.where(accepted),
                "traffic": traffic.where(accepted),
                "traffic_nan": (accepted & traffic.isna()).to_numpy(),
                "reason": reason,
            }
        )


def parse_lines_with_setup(lines: DataFrame) -> DataFrame:
    """Access lines parsed by :class:`AccessLineParser` (per-task setup), NaN traffic restored."""
    from pyspark.sql import functions as F

    parsed = map_with_setup(lines, AccessLineParser(), PARSED_LINE_SCHEMA)
    traffic = F.when(F.col("traffic_nan"), F.lit(float("nan"))).otherwise(F.col("traffic"))
    return parsed.withColumn("traffic", traffic).drop("traffic_nan")
