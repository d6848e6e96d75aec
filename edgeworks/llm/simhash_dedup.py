"""Near-duplicate groups by SimHash, found with covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its word shingles.
Fingerprints link when they differ in at most ``max_bits`` bits.

*Finding links.*  Every bit position gets a vector of ``max_bits + 1`` bits.  Each non-zero
vector v gives a table whose key keeps the positions with an odd overlap with v.  Any
``max_bits`` positions leave some v orthogonal to all their vectors, so a pair within the
radius agrees on that table's whole key: no pair is missed (covering codes, Pagh 2016).

*Checking links without writing pairs.*  Fingerprints that share a key can only differ in the
positions the key leaves out.  Each one is joined to *hubs*: all values reached by
changing ``ceil(max_bits / 2)`` of those positions at most.  Two fingerprints share a hub
if and only if they are within the radius (for an even radius), so a group of any size costs
each member a constant number of rows.

Groups are the connected components of the links, by repeated label spreading with pointer
jumping; every pass is checkpointed in the shared folder.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeworks.llm.textbatch import TextBatch, map_texts
from edgeworks.session import checkpoint_root

SEED = 42
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in more than half of the hashes."""
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_texts(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash fingerprints (as signed 64-bit integers) of an Arrow column; no words give zero."""
    batch = TextBatch(texts)
    lowered = _LOWER[batch.data].tobytes()
    words = [lowered[a:b] for a, b in zip(batch.starts.tolist(), batch.ends.tolist())]
    first = batch.first.tolist()
    out = np.zeros(batch.size, dtype=np.uint64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if b > a:
            runs = zip(*(words[a + k : b] for k in range(shingle))) if b - a >= shingle else [words[a:b]]
            hashes = np.array([digest(x, SEED) for x in map(join, runs)], dtype=np.uint64)
            out[i] = majority_bits(hashes)
    return out.view(np.int64)


def fingerprints(documents: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (all long) of every row.  A null text has no words."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array(fingerprint_texts(batch.column(2), shingle))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["doc_id", "text_hash", "fingerprint"])

    rows = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text)
    return map_texts(rows, "doc_id long, text_hash long, fingerprint long", run, text)


def covering_masks(max_bits: int) -> list[int]:
    """Masks over 64 bits such that any ``max_bits`` positions lie outside at least one of them."""
    kinds = (1 << (max_bits + 1)) - 1
    return [
        sum(1 << i for i in range(64) if bin((i % kinds + 1) & v).count("1") % 2)
        for v in range(1, kinds + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _hubs(mask: int, max_bits: int) -> Column:
    """The fingerprint with up to half of ``max_bits`` of the bits outside ``mask`` changed."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    changes = [sum(c) for k in range((max_bits + 1) // 2 + 1) for c in combinations(free, k)]
    return F.transform(F.lit([_signed(x) for x in changes]), lambda x: F.col("fingerprint").bitwiseXOR(x))


def links(found: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints: ``a`` is the smallest member of a hub, ``b`` another.

    The links of a hub connect all its members, so components are those of all pairs within
    the radius, while their number grows with the fingerprints and not with the pairs.
    """
    if max_bits % 2:
        raise ValueError("hubs are exact for an even radius only")
    masks = covering_masks(max_bits)
    keyed = found.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("table", "key"),
    )
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    near = keyed.join(shared, ["table", "key"], "left_semi")
    hubs = F.coalesce(*[F.when(F.col("table") == i, _hubs(m, max_bits)) for i, m in enumerate(masks)])
    member = near.select("fingerprint", F.explode(hubs).alias("hub")).distinct()
    groups = member.groupBy("hub").agg(F.collect_set("fingerprint").alias("members")).filter(F.size("members") > 1)
    pairs = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    return pairs.filter("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that its links reach.  ``edges`` has ``a`` and ``b``.

    Each pass gives a node the smallest label among itself and its neighbours, then the label
    of that label, which doubles the distance covered.  It ends when no label changes.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        around = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node"))
        lower = around.agg(F.min("label").alias("near")).join(labels, "node")
        lower = lower.select("node", F.col("label").alias("old"), F.least("near", "label").alias("label"))
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = lower.join(jump, "label", "left")
        step = step.select("node", "old", F.least("label", "next").alias("label")).checkpoint()
        labels = step.select("node", "label")
        if step.filter("label < old").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links reach from the row.  Repeated rows
    share fingerprint and group.  A row without ``doc_id`` is grouped like any other, but never
    names a group unless none of its members has an id (then ``component_id`` is null).
    """
    checkpoint_root(documents.sparkSession)
    found = fingerprints(documents, shingle).drop("text_hash").checkpoint()
    firsts = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = components(links(firsts.select("fingerprint"), max_bits))
    grouped = firsts.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``documents`` without near copies: of every group, the row with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so rows of different groups all stay, even if they
    share a ``doc_id``.  A row without ``doc_id`` comes after those with one.
    """
    checkpoint_root(documents.sparkSession)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = fingerprints(documents, shingle).groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    labels = components(links(firsts.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = firsts.join(labels, "fingerprint", "left").groupBy(F.coalesce("label", "fingerprint"))
    kept = grouped.agg(F.min("first").alias("first"))
    # Hashes are never null, so rows without doc_id join as well.
    hashes = lambda doc_id, text: [F.xxhash64(doc_id).alias("id_hash"), text.alias("text_hash")]
    kept = kept.select(*hashes(F.col("first.doc_id"), F.col("first.text_hash")))
    rows = documents.select(F.struct(*documents.columns).alias("row"), *hashes(F.col("doc_id").cast("long"), F.xxhash64("text")))
    same = Window.partitionBy("id_hash", "text_hash").orderBy(F.xxhash64("row"))
    rest = rows.join(kept, ["id_hash", "text_hash"], "left_semi").withColumn("n", F.row_number().over(same))
    return rest.filter("n = 1").select("row.*")
