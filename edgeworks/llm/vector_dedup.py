"""Near copies among vectors: all pairs with a high cosine, and the groups that they form.

*Codes.*  A random rotation spreads a vector evenly over its components, so their signs alone, one bit
each, say much about it.  Stored beside the bits is a correction factor, the cosine between the vector and
its bits.  The inner product of one vector's bits with another rotated vector, divided by that factor, is an
unbiased estimate of their cosine, and how far it may be off is known (RaBitQ, Gao and Long 2024).

*Which vectors meet.*  For several rotations, vectors are sorted by their bits, and each is compared with those
that stand close to it.  The number of rotations follows from the number of vectors, so that pairs at
the limit stand close in one of them with probability ``1 - MISSED``.  Pairs whose upper
confidence bound reaches the limit are candidates.  Only a link to the first vector of each
cluster of candidates is written, never all pairs.

*Exact check.*  The vectors of every group of candidates are compared in double precision, in blocks of bounded
size.  As the whole group is compared, links that no rotation brought together are found as well.

Equal vectors count once in all this; their number is added to the links at the end.  A vector that is null,
zero, or holds a null or non-finite component has no links.  A vector shorter than the longest counts as filled up
with zeros.  Repeated rows link with each other.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.llm.blocks import deal_in_blocks, whole_blocks
from edgeworks.llm.simhash_dedup import components
from edgeworks.llm.vectors import longest, matrix, usable
from edgeworks.session import checkpoint_root

#: Neighbours in sorted order that a vector is compared with.
WINDOW = 512
#: Share of pairs at the limit that no rotation brings together.
MISSED = 1e-4
#: Standard deviations between an estimate and its confidence bound.
SURE = 4.0
#: Rotations sorted in one job, which bounds the disk that their rows take.
AT_ONCE = 8
#: Vectors of a group compared exactly at once.
BLOCK = 1024


def directions(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as doubles of length one; zero vectors stay zero."""
    rows = matrix(column, width)
    rows = rows / np.maximum(np.abs(rows).max(1, initial=0), 1e-300)[:, None]  # so that squares neither vanish nor overflow
    return rows / np.maximum(np.sqrt((rows**2).sum(1)), 1e-300)[:, None]


def rotation(number: int, width: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng([number, width]).standard_normal((width, width)))[0]


def rotations_needed(vectors: int, cosine: float) -> int:
    """How many sorted orders bring together all but ``MISSED`` of the pairs at ``cosine``."""
    same_bit = 1 - math.acos(cosine) / math.pi
    together = same_bit ** max(0.0, math.log2(max(vectors, 1) / WINDOW) + 1)
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - together))) if together < 1 else 1


def coded(vectors: DataFrame, numbers: range, width: int) -> DataFrame:
    """For each rotation: its number, the sign bits, the correction factor and the rotated vector in bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = [rotation(number, width) for number in numbers]
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                plain = directions(rows.column(1), width)
                for number, turn in zip(numbers, turns):
                    turned = plain @ turn
                    bits = np.packbits(turned > 0, axis=1)
                    steps = np.abs(turned).max(1) / 127
                    small = np.rint(turned / steps[:, None]).astype(np.int8)
                    factors = np.abs(turned).sum(1) / math.sqrt(width)
                    columns = [
                        rows.column(0), pa.array(np.full(len(plain), number, np.int32)), pa.array([b.tobytes() for b in bits], pa.binary()),
                        pa.array(factors), pa.array(steps), pa.array([s.tobytes() for s in small], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["node", "turn", "bits", "factor", "step", "small"])

    return vectors.mapInArrow(run, "node long, turn int, bits binary, factor double, step double, small binary")


def upper_bounds(bits: np.ndarray, factors: np.ndarray, turned: np.ndarray, cosine: float) -> np.ndarray:
    """Upper confidence bounds of the cosines between coded vectors (rows) and rotated vectors (columns).

    The spread is that of pairs at ``cosine``, the ones to be told from pairs below it.
    """
    width = turned.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(width))
    factors = factors[:, None].astype(np.float32)
    spread = np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2) / max(width - 1, 1))
    return (signs @ turned.T + SURE * spread) / factors


def candidate_links(rows: DataFrame, width: int, cosine: float) -> DataFrame:
    """``a`` and ``b``: members of clusters of candidates, linked to the first of their cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                part = batch.slice(at, WINDOW)
                both = pa.Table.from_batches([part] if before is None else [before, part])
                node, turn = both["node"].to_numpy(), both["turn"].to_numpy()
                bits = np.frombuffer(b"".join(both["bits"].to_pylist()), np.uint8).reshape(len(node), -1)
                small = np.frombuffer(b"".join(both["small"].to_pylist()), np.int8).reshape(len(node), -1)
                turned = small * both["step"].to_numpy()[:, None].astype(np.float32)
                new = len(node) - part.num_rows
                near = upper_bounds(bits, both["factor"].to_numpy(), turned[new:], cosine) >= cosine
                near &= turn[:, None] == turn[new:]
                near[np.arange(new, len(node)), np.arange(part.num_rows)] = False
                i, j = np.nonzero(near)
                first = cluster(len(node), i, j + new)
                member = np.flatnonzero(first != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays([pa.array(node[first[member]]), pa.array(node[member])], names=["a", "b"])
                before = part

    return rows.mapInArrow(run, "a long, b long").distinct()


def cluster(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest number that each of 0 to ``n - 1`` reaches by the links ``i`` - ``j``."""
    label = np.arange(n)
    while len(i):
        lower = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, lower)
        np.minimum.at(new, j, lower)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def candidate_groups(vectors: DataFrame, count: int, width: int, cosine: float) -> DataFrame:
    """``node`` and ``block``, the group of candidates that it belongs to, for nodes that have any candidate."""
    needed, found = rotations_needed(count, cosine), None
    for low in range(0, needed, AT_ONCE):
        rows = coded(vectors, range(low, min(low + AT_ONCE, needed)), width)
        dealt = rows.repartitionByRange("turn", "bits", "node").sortWithinPartitions("turn", "bits", "node")
        links = candidate_links(dealt, width, cosine).checkpoint()
        found = links if found is None else found.union(links)
    return components(found).withColumnRenamed("label", "block")


def exact_links(groups: DataFrame, width: int, cosine: float) -> DataFrame:
    """For each node of a block: ``links``, the copies of all near nodes, and ``first``, a node that they reach.

    ``groups`` has ``block``, ``node``, ``copies`` and ``vector``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, blocks in whole_blocks(batches, BLOCK):
            node, copies, chunk = (tile[c].to_numpy() for c in ("node", "copies", "chunk"))
            apart = tile["low"].to_numpy() != tile["high"].to_numpy()
            plain = directions(tile["vector"], width)
            near = plain @ plain.T >= cosine
            near &= (blocks[:, None] == blocks) & (~apart[:, None] | (chunk[:, None] != chunk))
            np.fill_diagonal(near, False)
            first = cluster(len(node), *np.nonzero(near))
            columns = [pa.array(node), pa.array(near @ copies), pa.array(node[first])]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "links", "first"])

    return deal_in_blocks(groups, "node", BLOCK).mapInArrow(run, "node long, links long, first long")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every row.

    ``n_links`` counts the other rows whose vectors have ``cosine`` or more with the row's.  ``component_id``
    is the smallest key that links reach from the row, its own included.
    """
    checkpoint_root(vectors.sparkSession)
    # Equal vectors share two independent hashes, so that different ones don't meet by chance.
    finite = usable(vector) & F.exists(vector, lambda x: x != 0)
    same = F.when(finite, F.struct(F.xxhash64(vector), F.hash(vector)))
    rows = vectors.select(F.col(key).alias("id"), same.alias("same"), F.col(vector).alias("vector"))
    kept = rows.filter("same is not null")
    nodes = kept.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    width, count = longest(nodes, "vector"), nodes.count()
    found = nodes.select("same", "node", "id", "copies")
    if count > 1:
        groups = candidate_groups(nodes.select("node", "vector"), count, width, cosine)
        checked = exact_links(groups.join(nodes.select("node", "copies", "vector"), "node"), width, cosine).checkpoint()
        labels = components(checked.filter("first != node").select(F.col("first").alias("a"), F.col("node").alias("b")))
        linked = checked.groupBy("node").agg(F.sum("links").alias("links"))
        found = found.join(linked, "node", "left").join(labels, "node", "left")
    else:
        found = found.withColumns({"links": F.lit(0), "label": F.lit(None).cast("long")})
    found = found.withColumn("label", F.coalesce("label", "node")).checkpoint()
    smallest = found.groupBy("label").agg(F.min("id").alias("component_id"))
    named = found.join(smallest, "label").select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.drop("vector").join(named, "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("same").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
