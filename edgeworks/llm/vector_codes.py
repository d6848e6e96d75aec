"""Short codes for vectors: product quantisation with codebooks trained where the members live.

Components become integers (``floor(256 * x)``) and vectors are cut into equal parts.  Every part
position has a codebook, and a vector's code names the nearest entry of each.

*Training.*  Parts live in partitions dealt by (position, entry, salt): the owners of an entry.  The
salt spreads an entry that holds many parts over several owners.  In each round the owners sum their
resident members, which gives the entry's new value, and then look for members that are now
nearer to another entry.  Only those take part in the next shuffle; the others stay where they are.
Members travel packed, many to a row.  The driver sees the codebooks only, whose size doesn't depend
on the number of vectors.

All arithmetic is on integers below 2**53, so results don't depend on the order of rows.

Vectors that are null or hold a null or non-finite component have no code and are left out.  A vector
that is shorter than the longest counts as filled up with zeros, and a component beyond +-4096 as 4096.
Repeated rows each get their row.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from edgeworks.llm.vectors import longest, matrix, usable
from edgeworks.session import checkpoint_root

LIMIT = 1 << 20
#: Owners of one entry; an entry that holds a third of all parts spreads over as many tasks.
SALTS = 64
#: Most bytes of members in one row.
PACK_BYTES = 4096
#: Vectors compared with the codebooks at once.
ROWS = 4096

_PACKED = "part int, entry int, salt int, members binary"


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` is an entry's integer components."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        """Components of the vectors it was trained for."""
        return self.entries.shape[0] * self.entries.shape[2]

    def text(self) -> str:
        """All components by part, entry and position, in decimal, joined by commas."""
        return ",".join(map(str, self.entries.astype(np.int64).ravel().tolist()))


def integer_parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Rows of an Arrow column as integers (held as doubles), cut into ``parts``."""
    whole = np.clip(np.floor(matrix(column, width) * 256), -LIMIT, LIMIT)
    return whole.reshape(len(whole), parts, width // parts)


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the first of equally near ones, and the squared distance."""
    distance = (members**2).sum(1)[:, None] - 2 * (members @ entries.T) + (entries**2).sum(1)
    best = distance.argmin(1)
    return best, distance[np.arange(len(best)), best]


def _packed(part: int, entries: np.ndarray, members: np.ndarray, salt: int) -> Iterator[tuple]:
    """Rows that hold the members of each entry."""
    order = np.argsort(entries, kind="stable")
    members, entries = members[order].astype("<i4"), entries[order]
    most = max(1, PACK_BYTES // (4 * members.shape[1]))
    for low, high in _runs(entries):
        for at in range(low, high, most):
            yield part, int(entries[low]), salt, members[at : min(at + most, high)].tobytes()


def _runs(sorted_values: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(sorted_values)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(sorted_values)])) if len(sorted_values) else []


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _members(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Part, entry, salt and members of every packed row."""
    for part, entry, salt, data in zip(*(batch.column(i).to_pylist() for i in range(4))):
        yield part, entry, salt, np.frombuffer(data, "<i4").reshape(-1, width).astype(np.float64)


def place_members(vectors: DataFrame, codebooks: Codebooks, vector: str) -> DataFrame:
    """The parts of all vectors, moved to the owners of their nearest entry."""
    entries, width = codebooks.entries, codebooks.width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            for at in range(0, batch.num_rows, ROWS):
                found = integer_parts(batch.column(0).slice(at, ROWS), len(entries), width)
                rows = []
                for part, known in enumerate(entries):
                    members = found[:, part]
                    rows += _packed(part, nearest(members, known)[0], members, (task + number) % SALTS)
                yield _batch(rows, ["part", "entry", "salt", "members"], [pa.int32()] * 3 + [pa.binary()])

    return vectors.select(vector).mapInArrow(run, _PACKED).repartition("part", "entry", "salt")


def update_entries(residents: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Every entry replaced by the mean of its resident members, rounded down; one without members stays."""
    parts, size, width = codebooks.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts, size, width), dtype=np.int64), np.zeros((parts, size), dtype=np.int64)
        for batch in batches:
            for part, entry, _, members in _members(batch, width):
                totals[part, entry] += members.sum(0).astype(np.int64)
                counts[part, entry] += len(members)
        part, entry = np.nonzero(counts)
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        rows = zip(*(x.tolist() for x in (part.repeat(width), entry.repeat(width), np.tile(np.arange(width), len(part)))),
                   totals[part, entry].ravel().tolist(), counts[part, entry].repeat(width).tolist())
        yield _batch(list(rows), ["part", "entry", "place", "total", "n"], kinds)

    sums = residents.mapInArrow(run, "part int, entry int, place int, total long, n long")
    means = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    entries = codebooks.entries.copy()
    for row in means.collect():  # one row for each component of the codebooks at most
        entries[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return Codebooks(entries)


def migrate(residents: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Members that are nearer to another entry now go to its owners; all others stay in their partitions."""
    entries, width = codebooks.entries, codebooks.entries.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, entry, salt, members in _members(batch, width):
                now = nearest(members, entries[part])[0]
                rows += [(*x, int(x[1]) != entry) for x in _packed(part, now, members, salt)]
            yield _batch(rows, ["part", "entry", "salt", "members", "moves"], [pa.int32()] * 3 + [pa.binary(), pa.bool_()])

    judged = residents.mapInArrow(run, f"{_PACKED}, moves boolean").checkpoint()
    moving = judged.filter("moves").drop("moves").repartition("part", "entry", "salt")
    return judged.filter("not moves").drop("moves").union(moving)


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks of ``parts`` positions, which start as the parts of the vectors with the smallest keys."""
    checkpoint_root(vectors.sparkSession)
    kept = vectors.select(key, vector).filter(usable(vector))
    width = -(-longest(kept, vector) // parts) * parts
    first = [r[0] for r in kept.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).collect()]
    column = pa.array(first, pa.list_(pa.float64()))
    books = Codebooks(integer_parts(column, parts, width).transpose(1, 0, 2).copy())
    if not width:
        return books
    residents = None
    for _ in range(rounds):
        residents = place_members(kept, books, vector).checkpoint() if residents is None else migrate(residents, books)
        books = update_entries(residents, books)
    return books


def encode(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """The usable rows with ``code``, one byte for each part, and ``error``, the squared distance to its entries.

    The columns of ``vectors`` stay, but for earlier ones with these two names.
    """
    entries, width = codebooks.entries, codebooks.width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(vector)
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                found = integer_parts(rows.column(place), len(entries), width)
                codes, error = np.zeros((len(found), len(entries)), dtype=np.uint8), np.zeros(len(found))
                for part, known in enumerate(entries if width else []):
                    codes[:, part], distance = nearest(found[:, part], known)
                    error += distance
                extra = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *extra], names=[*rows.schema.names, "code", "error"])

    rows = vectors.drop("code", "error").filter(usable(vector))
    schema = StructType([*rows.schema.fields, StructField("code", BinaryType()), StructField("error", LongType())])
    return rows.mapInArrow(run, schema)
