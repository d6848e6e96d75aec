"""Token ids of a corpus in compressed binary files, and back.

Documents are ordered by ``doc_id`` and dealt to files by ranges of it.  A row of a file holds a
*segment*: some whole documents, their lengths, and their ids as blocks of
:mod:`edgeworks.llm.token_coder`.  Every document ends with ``END_ID``.  Spark writes and reads
the files, so a lost task is repeated and a store needs no local path.

A null text counts as empty: its only id is ``END_ID``.  Rows without ``doc_id`` come last.  Repeated
rows are all kept, next to each other.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from edgeworks.llm.bpe import WIDE_SPACES
from edgeworks.llm.textbatch import IS_SEPARATOR, TextBatch, slices
from edgeworks.llm.token_coder import BLOCK, LANES, decode_ids, encode_ids

END_ID = 2
#: Text bytes encoded at once: remembered pieces are looked up once for each such part.
TEXT_BYTES = 6 << 20
#: Ids after which a segment is closed; a document is never split.
SEGMENT_IDS = BLOCK * LANES
#: Pieces an encoder remembers before it forgets those that came up once.
CACHED_PIECES = 400_000
_IS_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_IS_SIGN = np.array([0x20 < b < 0x7F for b in range(256)]) & ~_IS_LETTER
#: White space beyond ASCII as UTF-8 bytes, by their number.
_WIDE_SPACES = {n: [int.from_bytes(c.encode()) for c in WIDE_SPACES if len(c.encode()) == n] for n in (2, 3)}
#: A word with one space before it and no other white space.  The split pattern never joins it to another one.
_PLAIN_WORD = rf"^ [^\s\x0b{WIDE_SPACES}]+$"

#: Bytes of words joined to one text; its encoding takes far more room than the text until it is read.
_JOINED_BYTES = 1 << 16

_SEGMENT = pa.schema(
    [
        ("file", pa.int32()),
        ("segment", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.binary()),
    ]
)


class Encoder:
    """A byte-level BPE tokenizer that encodes every distinct piece of a batch once and remembers it.

    Pieces are what the tokenizer's split pattern never joins: see :func:`piece_starts`.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
        self._tokenizer = Tokenizer.from_str(definition)
        self._names = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)  # bytes of every id, each written as a character
        self._widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self._met_again = np.zeros(0, dtype=bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``END_ID``, and how many each text has."""
        batch = TextBatch(texts)
        cuts = piece_starts(batch, self._names)
        limits = pa.py_buffer(np.append(cuts, len(batch.data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts), [None, limits, pa.py_buffer(batch.data)])
        distinct = pieces.dictionary_encode()
        ids = self._ids_of(distinct.dictionary).take(distinct.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(ids) + 1] // 4
        flat = np.frombuffer(data, "<u4")[: ends[-1]] if ends[-1] else np.zeros(0, "<u4")
        at = ends[np.searchsorted(cuts, batch.limits)]
        return np.insert(flat, at[1:], END_ID), np.diff(at) + 1

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        places = pc.index_in(pieces, value_set=self._pieces)
        unknown = places.is_null().to_numpy(zero_copy_only=False)
        at = places.fill_null(0).to_numpy().copy()
        self._met_again[at[~unknown]] = True
        at[unknown] = len(self._pieces) + np.arange(np.count_nonzero(unknown))
        new = pieces.filter(pa.array(unknown))
        self._pieces = pa.concat_arrays([self._pieces, new])
        self._ids = pa.concat_arrays([self._ids, self._encoded(new)])
        self._met_again = np.append(self._met_again, np.zeros(len(new), dtype=bool))
        found = self._ids.take(pa.array(at))
        if len(self._pieces) > CACHED_PIECES:
            self._forget()
        return found

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        """The ids of every piece; plain words are joined, as a text costs more than its words."""
        plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(zero_copy_only=False)
        for name in self._names:
            plain = plain & ~pc.match_substring(pieces, name.decode()).to_numpy(zero_copy_only=False)
        words, others = pieces.filter(pa.array(plain)), pieces.filter(pa.array(~plain))
        parts = [pa.array([], pa.large_binary())]
        data, limits = memoryview(words.buffers()[2] or b""), np.append(0, np.cumsum(pc.binary_length(words)))
        cuts = np.unique(np.append(np.searchsorted(limits, np.arange(0, limits[-1], _JOINED_BYTES)), len(words)))
        for a, b in zip(cuts, cuts[1:]):
            own = limits[a : b + 1]
            ids = np.array(self._encode([str(data[own[0] : own[-1]], "utf-8")])[0].ids, dtype="<u4")
            ends = np.searchsorted(np.cumsum(self._widths[ids]), own - own[0]) + 1
            ends[0] = 0
            parts.append(pa.Array.from_buffers(pa.large_binary(), len(own) - 1, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]))
        for a in range(0, len(others), 4096):  # an encoding takes about a kilobyte until it is read
            found = self._encode(others[a : a + 4096].to_pylist())
            parts.append(pa.array([array("I", x.ids).tobytes() for x in found], pa.large_binary()))
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))

    def _encode(self, texts: list[str]) -> list[Encoding]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _forget(self) -> None:
        """Keep only pieces met again since the last time, or none if these alone fill half the room."""
        kept = self._met_again & (np.count_nonzero(self._met_again) <= CACHED_PIECES // 2)
        self._pieces, self._ids = (x.filter(pa.array(kept)) for x in (self._pieces, self._ids))
        self._met_again = np.zeros(len(self._pieces), dtype=bool)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a definition, which the tasks of a Python process share one after the other."""
    return Encoder(definition)


def piece_starts(batch: TextBatch, names: list[bytes]) -> np.ndarray:
    """First byte of every piece.

    Pieces start with a text, with white space after another character, and with an ASCII sign or
    digit after an ASCII letter.  ``names`` are tokens with a name of their own, which stay whole.
    """
    space = IS_SEPARATOR[batch.data]
    leads = np.flatnonzero(batch.data >= 0xC2)
    lead, second, third = (batch.padded[leads + k].astype(np.int32) for k in range(3))
    for width, code in ((2, lead << 8 | second), (3, lead << 16 | second << 8 | third)):
        found = leads[np.isin(code, _WIDE_SPACES[width])]
        for k in range(width):
            space[found + k] = True
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[1:] |= _IS_LETTER[batch.data[:-1]] & _IS_SIGN[batch.data[1:]]
    data = batch.data.tobytes()
    for name in names:
        at = data.find(name)
        while at >= 0:
            begins[at + 1 : at + len(name)] = False
            at = data.find(name, at + 1)
    begins[batch.limits[:-1][np.diff(batch.limits) > 0]] = True
    return np.flatnonzero(begins)


def write_token_files(documents: DataFrame, path: str, definition: str) -> None:
    """Encode ``documents`` by a tokenizer definition (JSON) and write the files to ``path``."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    order = F.col("doc_id").asc_nulls_last()
    ordered = documents.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, file, segment = encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, lengths, parts, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            row = {"file": file, "segment": segment, "doc_ids": doc_ids, "lengths": lengths}
            pa.default_memory_pool().release_unused()  # the coder needs its own room
            return pa.RecordBatch.from_pylist([row | {"blocks": encode_ids(np.concatenate(parts))}], _SEGMENT)

        for batch in slices(batches, "text", TEXT_BYTES):
            ids, counts = tokens.encode(batch.column(1))
            doc_ids += batch.column(0).to_pylist()
            lengths += counts.tolist()
            parts.append(ids)
            size += len(ids)
            if size >= SEGMENT_IDS:
                yield close()
                doc_ids, lengths, parts, size, segment = [], [], [], 0, segment + 1
        if parts:
            yield close()

    schema = "file int, segment int, doc_ids array<long>, lengths array<long>, blocks binary"
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document in all files) and ``ids`` (32-bit little-endian) of every document.

    Starts come from the lengths alone: one sum for each file, then one for each segment.
    """
    segments = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = segments.select("file", "segment", size.alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = sizes.groupBy("file").agg(F.sum("size").alias("size"))
    files = files.select("file", before(Window.orderBy("file")).alias("file_start"))
    inside = sizes.select("file", "segment", before(Window.partitionBy("file").orderBy("segment")).alias("inside"))
    starts = inside.join(files, "file").select("file", "segment", (F.col("file_start") + F.col("inside")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["blocks"])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(begins + row["start"]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    joined = segments.join(starts, ["file", "segment"]).select("doc_ids", "lengths", "blocks", "start")
    return joined.mapInArrow(run, "doc_id long, start long, ids binary")
