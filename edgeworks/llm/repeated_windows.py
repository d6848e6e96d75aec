"""Remove passages that occur earlier in the corpus, whatever documents they stand in.

A window is ``WINDOW`` consecutive words of one document.  Every word in a window whose word
sequence also starts earlier (smaller ``doc_id``, or earlier in the same document) goes.

Only a small part of all windows repeats, so a count-min sketch finds the candidates first:

1. Every window is represented by an *anchor*, the run of ``ANCHOR`` words in it with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly share
   one, so there are several times fewer anchors than windows.
2. Each task counts its anchors in a count-min sketch and sends the counters that aren't zero;
   their sums are the sketch of the whole corpus.  It never counts too low, so an anchor
   estimated to occur once does occur once, and its windows don't repeat.
3. The other windows are grouped exactly, by a 96-bit hash, and the first document of each is
   found.  That document keeps the window, once; all others lose it.

The sketch has ``depth`` rows of ``width`` counters.  Tasks need one bit for each ("once at
most" or "repeated"), so its size in memory is ``depth * width / 8`` bytes at any corpus
size.  ``width`` follows the corpus up to ``MAX_WIDTH``; beyond that more windows pass to
step 3, which costs time but changes no result.

Null and empty texts have no words.  A row without ``doc_id`` comes after all others.  Rows
with the same ``doc_id`` are not earlier than each other: repeated rows stay equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.llm.textbatch import TextBatch, covered_words, map_texts, slices, whole_windows, window_hashes
from edgeworks.session import checkpoint_root

WINDOW, ANCHOR = 20, 10
DEPTH = 2
#: Counters in a row of the sketch, at most: 2 rows of 2^30 bits are 256 MB in every process.
MAX_WIDTH = 1 << 30
#: Counters whose sums are packed together.
SHARD = 1 << 19
#: Low bits of an anchor that hold its position; the rest is its hash.
PLACE_BITS = 28


def anchors(batch: TextBatch, hashes: np.ndarray) -> np.ndarray:
    """For every window, hash and position of the anchor with the smallest hash in it."""
    runs = window_hashes(hashes, ANCHOR)
    place = np.uint64((1 << PLACE_BITS) - 1)
    low, size = runs & ~place | np.arange(len(runs), dtype=np.uint64) & place, 1
    need = WINDOW - ANCHOR + 1
    while size * 2 <= need:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    rest = need - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def cells(anchor: np.ndarray, row: int, width: int) -> np.ndarray:
    """Counter of every anchor in one row of the sketch."""
    mixed = (anchor >> np.uint64(PLACE_BITS)) * np.uint64(0x9E3779B97F4A7C15 + 2 * row * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(7 * row)) % np.uint64(width)


def _window_anchors(batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the anchor of every window, and which windows lie in one text."""
    hashes = batch.word_hashes()
    if len(hashes) < WINDOW:
        return hashes, np.zeros(0, np.uint64), np.zeros(0, bool)
    return hashes, anchors(batch, hashes), whole_windows(batch, WINDOW)


def repeated_counters(documents: DataFrame, width: int, depth: int = DEPTH) -> np.ndarray:
    """The merged sketch as packed bits: whether a counter reached 2.  ``depth * width / 8`` bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            batch = TextBatch(part.column(0))
            _, anchor, whole = _window_anchors(batch)
            anchor = anchor[whole]
            new = np.ones(len(anchor), dtype=bool)  # neighbouring windows share an anchor, which counts once
            new[1:] = anchor[1:] != anchor[:-1]
            once = np.concatenate([cells(anchor[new], r, width) + np.uint64(r * width) for r in range(depth)])
            place, number = np.unique(once, return_counts=True)
            columns = [pa.array(place.astype(np.int64)), pa.array(np.minimum(number, 2).astype(np.int8))]
            yield pa.RecordBatch.from_arrays(columns, names=["counter", "n"])

    sketch = documents.select("text").mapInArrow(count, "counter long, n byte")
    repeated = sketch.groupBy("counter").agg(F.sum("n").alias("n")).filter("n > 1").select("counter")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(SHARD, dtype=bool)
        for batch in batches:
            shard, at = (c.to_numpy() for c in batch.columns)
            for k in np.unique(shard):
                bits[:] = False
                bits[at[shard == k]] = True
                columns = [pa.array([k], pa.int64()), pa.array([np.packbits(bits).tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "bits"])

    by_shard = repeated.select(F.expr(f"counter div {SHARD}").alias("shard"), F.expr(f"counter % {SHARD}").alias("at"))
    packed = by_shard.repartition("shard").sortWithinPartitions("shard").mapInArrow(pack, "shard long, bits binary")
    merged = np.zeros((-(-depth * width // SHARD), SHARD // 8), dtype=np.uint8)
    for row in packed.toLocalIterator():
        merged[row["shard"]] |= np.frombuffer(row["bits"], dtype=np.uint8)
    return merged.reshape(-1)


def sketch_width(documents: DataFrame) -> int:
    """About ten counters for each anchor of the corpus, within the limits."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MAX_WIDTH, max(SHARD, 1 << (size // 8).bit_length()))


def candidates(batch: TextBatch, bits: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, 64-bit hash and 32-bit hash of every window whose anchor may repeat."""
    hashes, anchor, whole = _window_anchors(batch)
    width = len(bits) * 8 // depth
    maybe = whole.copy()
    for r in range(depth):
        counter = cells(anchor, r, width) + np.uint64(r * width)
        maybe &= (bits[counter >> np.uint64(3)] >> (7 - (counter & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    at = np.flatnonzero(maybe)
    if not len(at):
        return at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    check = window_hashes(batch.word_hashes(seed=1), WINDOW)[at] >> np.uint64(32)
    return at, window_hashes(hashes, WINDOW)[at], check


def _first_in_text(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the windows, in order, are the first with their hash in their text."""
    order = np.lexsort([keys, texts])
    texts, keys = texts[order], keys[order]
    first = np.ones(len(order), dtype=bool)
    first[order[1:]] = (texts[1:] != texts[:-1]) | (keys[1:] != keys[:-1])
    return first


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by spaces, of every row."""
    checkpoint_root(documents.sparkSession)
    last = F.lit((1 << 63) - 1)
    rows = documents.select(F.coalesce("doc_id", last).alias("owner"), "doc_id", "text")
    width = sketch_width(rows)
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_counters(rows, width))

    def emit(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBatch(batch.column(1))
        at, key, check = candidates(texts, sketch.value)
        text = texts.text_of_word[at] if len(at) else at
        once = _first_in_text(text, key)
        owners = batch.column(0).to_numpy()[text[once]]
        columns = [pa.array(owners), pa.array(key[once].view(np.int64)), pa.array(check[once].astype(np.uint32).view(np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=["owner", "key", "check"])

    windows = map_texts(rows.select("owner", "text"), "owner long, key long, check int", emit)
    firsts = windows.groupBy("key", "check").agg(F.min("owner").alias("owner"))
    owned = firsts.groupBy("owner").agg(F.collect_list("key").alias("own"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBatch(batch.column(1))
        at, key, _ = candidates(texts, sketch.value)
        text = texts.text_of_word[at] if len(at) else at
        own = batch.column(2)
        lengths = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        mine = own.flatten().to_numpy().view(np.uint64)
        keeps = _first_in_text(text, key) & _belongs(text, key, np.repeat(np.arange(len(lengths)), lengths), mine)
        flagged = np.zeros(len(texts.starts), dtype=bool)
        flagged[at[~keeps]] = True
        flagged = flagged[: max(len(flagged) - WINDOW + 1, 0)]
        gone = covered_words(flagged, WINDOW, len(texts.starts))
        data, first = texts.data.tobytes(), texts.first
        kept = []
        for a, b in zip(first.tolist(), first[1:].tolist()):
            stay = ~gone[a:b]
            limits = zip(texts.starts[a:b][stay].tolist(), texts.ends[a:b][stay].tolist())
            kept.append(b" ".join([data[x:y] for x, y in limits]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        columns = [batch.column(0), pa.array(np.diff(first)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    joined = rows.join(owned, "owner", "left").select("doc_id", "text", "own")
    return map_texts(joined, "doc_id long, n_words long, n_removed long, text string", cut)


def _belongs(text: np.ndarray, key: np.ndarray, own_text: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Whether a window's hash is among those that its text owns."""
    mark = lambda t, k: k ^ ((t.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    return np.isin(mark(text, key), mark(own_text, own))
