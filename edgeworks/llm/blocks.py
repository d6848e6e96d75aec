"""Comparing all rows of a group with each other, however large the group.

Rows of a group that is larger than a task should hold are dealt into chunks, and every pair of chunks
meets in a block of its own.  So any two rows of a group meet exactly once, no task holds more
than two chunks, and no pairs are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_in_blocks(rows: DataFrame, member: str, size: Column | int) -> DataFrame:
    """``rows`` dealt by their group, the column ``block``, and sorted by it in each partition.

    Adds ``chunk`` and the two chunks that meet, ``low`` and ``high``.  Where these differ, only rows of
    different chunks are to be compared.  ``size`` is the number of rows of a chunk, ``member``
    a column that tells the rows of a group apart.  Rows without a group are left out.
    """
    size = F.lit(size) if isinstance(size, int) else size
    large = rows.groupBy("block").agg(F.count("*").alias("n"), F.min(size).alias("most")).filter("n > most")
    large = large.select("block", F.ceil(F.col("n") / F.col("most")).cast("int").alias("chunks"))
    dealt = rows.filter("block is not null").join(large, "block", "left")
    dealt = dealt.withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64(member, F.lit(7)), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    # A fixed number of partitions: comparing takes far longer than the size of the rows suggests.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.drop("chunks", "other").repartition(partitions, "block", "low", "high")
    return dealt.sortWithinPartitions("block", "low", "high")


def whole_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, as many as fill ``rows``, each with the number of every row's block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            table = pa.Table.from_batches(held)
            starts = _starts(table)
            if len(starts) > 1:
                yield from _cut(table.slice(0, int(starts[-1])), rows)
                held = table.slice(int(starts[-1])).to_batches()
    if held:
        yield from _cut(pa.Table.from_batches(held), rows)


def _starts(table: pa.Table) -> np.ndarray:
    """First row of every block."""
    if not table.num_rows:
        return np.zeros(0, dtype=np.int64)
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for name in ("block", "low", "high"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _cut(table: pa.Table, rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    starts = _starts(table)
    if not len(starts):
        return
    first = np.flatnonzero(np.diff(starts // rows, prepend=-1))
    limits = [*starts[first].tolist(), table.num_rows]
    numbers = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
    for low, high in zip(limits, limits[1:]):
        yield table.slice(low, high - low), numbers[low:high]
