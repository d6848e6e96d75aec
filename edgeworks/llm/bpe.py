"""Byte-level BPE: whole texts to token ids and back, long texts in parallel chunks.

A text is first cut into pieces that the vocabulary's split pattern never joins: a run of
white space with the run of other characters after it.  Every match of the pattern lies in one
piece, and matching from the start of a piece doesn't depend on what precedes it, so the ids of
a text are those of its pieces, one after the other.

A long text becomes overlapping chunks that different tasks encode.  A chunk may start inside a
piece, so its first cuts can be wrong; from the first cut that it shares with the chunk
before, both agree.  There they are stitched.  If two chunks share no cut, because one run
of characters fills the overlap, the text is encoded in one go.

Decoding concatenates the tokens' bytes.  A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.llm.textbatch import map_texts

#: Split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters in a chunk and how far it reaches into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10

#: White space with the characters after it: what the split pattern never crosses.
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = "\t-\r\x20" + WIDE_SPACES  # Unicode's White_Space
LONG_SPACE = re.compile(f"[{SPACE}]{{4096,}}")
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class Vocabulary:
    """A rank file's tokens; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self._tokens[rank] = token

    def encode(self, text: str) -> bytes:
        ids, low = [], 0
        # The split pattern fails on very long runs of white space.  It would take all of a run but the last
        # character, which may go with what follows, so that much is encoded without it.
        for run in LONG_SPACE.finditer(text):
            high = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[low : run.start()])
            ids += self._encoding._encode_single_piece(text[run.start() : high])
            low = high
        return np.array(ids + self._encoding.encode_ordinary(text[low:]), dtype="<u4").tobytes()

    def encode_pieces(self, text: str) -> tuple[list[str], list[bytes]]:
        """The pieces of a text and the ids of each."""
        pieces = PIECE.findall(text)
        return pieces, [self.encode(p) for p in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_LOADED: dict[bytes, Vocabulary] = {}


def vocabulary(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once in a task."""
    if ranks not in _LOADED:
        _LOADED[ranks] = Vocabulary(ranks)
    return _LOADED[ranks]


def cut_chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Chunks that start every ``size`` characters and reach ``overlap`` into the next."""
    for at in range(0, max(len(text), 1), size):
        yield text[at : at + size + overlap]


def stitch(chunks: list[tuple[str, list[str], list[bytes]]], size: int = CHUNK) -> bytes | None:
    """Ids of a text from its chunks (text, pieces, ids of each piece); None if two chunks share no cut."""
    out, low = [], 0
    cuts = [k * size + np.cumsum([0, *map(len, pieces[:-1])]) for k, (_, pieces, _) in enumerate(chunks)]
    for k, (_, _, ids) in enumerate(chunks):
        high = None
        if k + 1 < len(chunks):
            shared = np.intersect1d(cuts[k][cuts[k] >= (k + 1) * size], cuts[k + 1])
            if not len(shared):
                return None
            high = int(shared[0])
        stop = len(ids) if high is None else int(np.searchsorted(cuts[k], high))
        out += ids[int(np.searchsorted(cuts[k], low)) : stop]
        low = high
    return b"".join(out)


def _digests(ids: bytes, decoded: bytes) -> tuple[int, str, str]:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def round_trip_digests(documents: DataFrame, ranks: bytes, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of the ids and of the decoded bytes, for every row.

    Texts of one chunk are finished where they are read.  Longer ones are cut into chunks that
    are dealt over all tasks and meet again by a row key, as rows may repeat a ``doc_id``.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def finish(doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        decode = vocabulary(shared.value).decode
        found = [_digests(x, decode(x)) for x in ids]
        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))]
        return pa.RecordBatch.from_arrays([doc_ids, *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = vocabulary(shared.value).encode
        return finish(batch.column(0), [encode(x or "") for x in batch.column(1).to_pylist()])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                for k, chunk in enumerate(cut_chunks(text, size, overlap)):
                    yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "key": key, "k": k, "chunk": chunk}], chunk_schema)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(shared.value).encode_pieces
        for batch in batches:
            for row in batch.to_pylist():
                pieces, ids = encode(row["chunk"])
                row |= {"lengths": [len(p) for p in pieces], "counts": [len(x) for x in ids], "ids": b"".join(ids)}
                yield pa.RecordBatch.from_pylist([row], encoded_schema)

    def join_chunks(table: pa.Table) -> pa.Table:
        parts = []
        for row in sorted(table.to_pylist(), key=lambda r: r["k"]):
            at = np.cumsum([0, *row["counts"]]).tolist()
            cut = np.cumsum([0, *row["lengths"]]).tolist()
            pieces = [row["chunk"][a:b] for a, b in zip(cut, cut[1:])]
            parts.append((row["chunk"], pieces, [row["ids"][a:b] for a, b in zip(at, at[1:])]))
        ids = stitch(parts, size)
        if ids is None:
            text = "".join(chunk[:size] for chunk, _, _ in parts)
            ids = vocabulary(shared.value).encode(text)
        return pa.Table.from_batches([finish(table.column("doc_id").combine_chunks().slice(0, 1), [ids])])

    fields = [("doc_id", pa.int64()), ("key", pa.int64()), ("k", pa.int32()), ("chunk", pa.string())]
    chunk_schema = pa.schema(fields)
    encoded_schema = pa.schema(
        [*fields, ("lengths", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("ids", pa.binary())]
    )
    long = F.length("text") > size + overlap
    short = map_texts(rows.filter(~F.coalesce(long, F.lit(False))), schema, whole)
    keyed = rows.filter(long).withColumn("key", F.monotonically_increasing_id())
    spread = keyed.mapInArrow(chunks, "doc_id long, key long, k int, chunk string").repartition(F.col("key"), F.col("k"))
    encoded = spread.mapInArrow(
        encode_chunks,
        "doc_id long, key long, k int, chunk string, lengths array<int>, counts array<int>, ids binary",
    )
    return short.unionByName(encoded.groupBy("key").applyInArrow(join_chunks, schema))
