"""Words of a column of texts as numpy arrays, for code that runs inside Arrow tasks.

A word is a run of bytes other than space and the ASCII controls tab to carriage
return.  Texts are UTF-8, where those six bytes never occur inside another character,
so splitting bytes equals splitting characters.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20

IS_SEPARATOR = np.zeros(256, dtype=bool)
IS_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


class TextBatch:
    """The texts of one Arrow column as one byte array with the limits of every text and word."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        n = len(column)
        _, offsets, data = column.buffers()
        limits = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
        low, high = int(limits[0]), int(limits[-1])
        padded = np.zeros(high - low + 8, dtype=np.uint8)
        if high > low:
            padded[:-8] = np.frombuffer(data, dtype=np.uint8)[low:high]
        self.padded, self.data = padded, padded[:-8]
        self.limits = limits - low
        self.size = n

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = ~IS_SEPARATOR[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = self.limits[1:] > self.limits[:-1]
        heads, tails = self.limits[:-1][filled], self.limits[1:][filled] - 1
        begins[heads] = inside[heads]
        ends[tails] = inside[tails]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.limits)

    @property
    def starts(self) -> np.ndarray:
        """First byte of every word."""
        return self._words[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after every word."""
        return self._words[1]

    @property
    def first(self) -> np.ndarray:
        """Index of every text's first word; one more entry closes the last text."""
        return self._words[2]

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.first))

    def word_hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word's bytes, the same in every task; seeds 0 and 1 give independent hashes."""
        eight = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=self.padded, strides=(1,))
        left = self.ends - self.starts
        out = _mix(left.astype(np.uint64) + _ODD[2 + seed])
        at, active = self.starts, np.arange(len(left))
        while len(active):
            short = np.minimum(left, 8).astype(np.uint64)
            loaded = eight[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short))
            out[active] = _mix((out[active] ^ loaded) * _ODD[0] + _ODD[1])
            more = left > 8
            at, left, active = at[more] + 8, left[more] - 8, active[more]
        return out

    def text_bytes(self, i: int) -> memoryview:
        return self.data[self.limits[i] : self.limits[i + 1]].data


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * _ODD[3]
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values, in order; entry i covers i to i + width - 1.

    Runs are put together from runs of half the length, so the cost grows with log(width).
    """
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    run, size, done, covered = hashes, 1, None, 0
    while True:
        if width & size:
            if done is None:
                done = run
            else:
                n = min(len(done), len(run) - covered)
                done = _mix(done[:n] * _ODD[0] + run[covered : covered + n] * _ODD[1] + np.uint64(size))
            covered += size
        if covered == width:
            return done[: len(hashes) - width + 1]
        run = _mix(run[:-size] * _ODD[1] + run[size:] * _ODD[2] + np.uint64(size))
        size *= 2


def whole_windows(batch: TextBatch, width: int) -> np.ndarray:
    """For every window of ``width`` words, whether it lies in one text."""
    texts = batch.text_of_word
    return texts[: len(texts) - width + 1] == texts[width - 1 :] if len(texts) >= width else np.zeros(0, bool)


def covered_words(flagged: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """The words that lie in a flagged window."""
    steps = np.zeros(n_words + 1, dtype=np.int32)
    steps[: len(flagged)] += flagged
    steps[width : width + len(flagged)] -= flagged
    return np.cumsum(steps[:-1]) > 0


def sums_by_text(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each limit to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[limits])


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory doesn't follow row length."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        groups = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def map_texts(df: DataFrame, schema, function: Callable[[pa.RecordBatch], pa.RecordBatch], text: str = "text") -> DataFrame:
    """Apply ``function`` to slices of ``df`` with bounded text size; ``schema`` describes its result."""

    def run(batches):
        for part in slices(batches, text):
            yield function(part)

    return df.mapInArrow(run, schema)
