"""Compression of token ids: an adaptive context-mixing range coder over independent blocks.

Three models predict the next id, and each gets a share of the code range:

* order 0 knows how often every id comes up in the whole sequence.  Its table is written in front of the blocks,
  with frequencies rounded to a few levels.  A sequence too short to be worth a table goes by a falling curve.
* order 1 names the id that last followed the id before, order 2 the one that last followed
  the two ids before.  A context's share grows while its guesses come true and starts afresh when
  one doesn't; where both name the same id, their shares add up.

A sequence is cut into blocks of one size, ``BLOCK`` ids at most; the last id is repeated to fill the last block.
Orders 1 and 2 start afresh in every block, and every block has a CRC-32 of its own, so a damaged block is noticed and
costs no other.  As blocks are independent, about ``LANES`` of them are coded side by side with numpy, one id of each at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK, LANES = 2048, 1024
#: Steps of all lanes that are prepared at a time.
_STRIP = 64

#: Bits of the sum of order 0's frequencies, and of the sum of the shares.
_TOTAL_BITS, _SHARE_BITS = np.uint64(19), np.uint64(16)
#: Levels of frequencies: 0, 1, 2, 3, 4, 6, 8, 12, 16 and so on.
_LEVELS = np.array([0, 1, *(step << k for k in range(31) for step in (2, 3))], dtype=np.int64)
#: Frequencies without a table: about as 1 / (id + 60), as vocabularies built by merges have them.
_CURVE = (1 << 24) // (np.arange(1 << 16) + 60)
#: Contexts that order 1 and order 2 tell apart in a block.
_CONTEXTS = 2048
_TOP_BITS = np.uint32(33 - _CONTEXTS.bit_length())
_MIX = np.array([0x9E3779B1, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)
#: Shares of order 1 and 2 beside order 0's 1, by how often the context's id came up in a row (3: or oftener).
_SHARES = (np.array([0, 0.1, 0.5, 1.5]), np.array([0, 0.5, 2.0, 6.0]))

#: A code range is renewed by a word when it falls below _LEAST.
_FULL, _LEAST, _WORD = np.uint64((1 << 64) - 1), np.uint64(1 << 32), np.uint64(32)
_HEADER = np.dtype([("ids", "<u4"), ("table", "<u4"), ("crc32", "<u4")])
_BLOCK_HEADER = np.dtype([("crc32", "<u4"), ("words", "<u4")])


def _share_limits() -> tuple[np.ndarray, np.ndarray]:
    """Where the shares of order 0, 2 and 1 begin, and how long they are: a column for each state of :class:`_Guesses`."""
    trust2, trust1, agreed = np.unravel_index(np.arange(32), (4, 4, 2))
    one, two = _SHARES[0][trust1], _SHARES[1][trust2]
    moved = one * (agreed & (trust2 > 0))
    ends = np.cumsum([np.ones(32), two + moved, one - moved], axis=0) / (1 + one + two)
    limits = np.concatenate([np.zeros((1, 32)), ends * (1 << int(_SHARE_BITS))]).astype(np.uint64)
    return limits[:3].copy(), np.diff(limits, axis=0)


_BEGINS, _SIZES = _share_limits()


class _Frequencies:
    """Order 0: the first place and the size of every id, about in proportion to its weight."""

    def __init__(self, weights: np.ndarray):
        total = 1 << int(_TOTAL_BITS)
        sizes = np.maximum(weights * (total - np.count_nonzero(weights)) // weights.sum(), weights > 0)
        sizes += sizes * (total - sizes.sum()) // sizes.sum()
        self.sizes = sizes.astype(np.uint64)
        self.firsts = (np.cumsum(sizes) - sizes).astype(np.uint64)

    def cost(self, counts: np.ndarray) -> float:
        """Bytes that ids with these counts take."""
        seen = np.flatnonzero(counts)
        return counts[seen] @ (int(_TOTAL_BITS) - np.log2(self.sizes[seen])) / 8

    def ids(self) -> np.ndarray:
        """The id at every place."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.uint16), self.sizes.astype(np.int64))


def _contexts(ids: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of order 2 and 1 after ``ids``, which followed ``before``."""
    return (ids * _MIX[1] + before * _MIX[2]) >> _TOP_BITS, (ids * _MIX[0]) >> _TOP_BITS


class _Guesses:
    """Orders 2 and 1 of every block: the id that last followed a context, and above 16 bits how often in a row."""

    def __init__(self, lanes: int):
        self.table = np.zeros(2 * lanes * _CONTEXTS, dtype=np.uint32)
        self.width = 2 * lanes  # blocks share their frequent contexts, so these lie side by side
        self.base = np.arange(2 * lanes).reshape(2, lanes)

    def swap(self, at: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        """Take in the next ids, where ``found`` stood in the table."""
        once = np.uint32(1 << 16)
        self.table[at] = np.where(found.astype(np.uint16) == ids, found, ids) + once


def _states(found: np.ndarray, named: np.ndarray) -> np.ndarray:
    """Number of the shares that hold for entries of order 2 and 1 and the ids they name."""
    trust = np.minimum(found >> np.uint32(16), np.uint32(3))
    return trust[0] * np.uint32(8) + trust[1] * np.uint32(2) + (named[0] == named[1])


def _encode_lanes(blocks: np.ndarray, order0: _Frequencies) -> list[np.ndarray]:
    """Code words of blocks of one size, one block in each row."""
    lanes, size = blocks.shape
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, _FULL)
    words, count = np.zeros((size // 3 + 2 * _STRIP, lanes), dtype=np.uint32), np.zeros(lanes, dtype=np.int64)
    guesses, columns = _Guesses(lanes), np.arange(lanes)
    last = np.zeros((2, lanes), dtype=np.uint32)

    def carry(row: np.ndarray, lane: np.ndarray) -> None:
        while len(row):
            words[row, lane] += np.uint32(1)
            over = words[row, lane] == 0
            row, lane = row[over] - 1, lane[over]

    for start in range(0, size, _STRIP):
        if count.max() + 2 * _STRIP > len(words):  # an id takes one word at most
            words = np.concatenate([words, np.zeros((size // 3 + 2 * _STRIP, lanes), dtype=np.uint32)])
        strip = blocks[:, start : start + _STRIP].copy().T.astype(np.uint32, order="C")
        past = np.concatenate([last, strip])
        last = past[-2:]
        at = np.stack(_contexts(past[1:-1], past[:-2]), axis=1) * guesses.width + guesses.base
        found = np.empty(at.shape, dtype=np.uint32)
        for here, entries, ids in zip(at, found, strip):
            guesses.table.take(here, out=entries, mode="clip")
            guesses.swap(here, entries, ids)
        found = found.transpose(1, 0, 2)
        named = found.astype(np.uint16)
        states = _states(found, named)
        right = (named == strip) & (found > 0xFFFF)
        share = np.where(right[0], 1, np.where(right[1], 2, 0))
        place, guessed = share * 32 + states, share > 0
        firsts, sizes = order0.firsts.take(strip), order0.sizes.take(strip)
        firsts[guessed], sizes[guessed] = 0, 1
        bits = np.where(guessed, np.uint64(0), _TOTAL_BITS)
        lows, added, full = np.empty_like(firsts), np.empty_like(firsts), np.empty(firsts.shape, dtype=bool)
        steps = zip(_BEGINS.take(place), _SIZES.take(place), bits, firsts, sizes, lows, added, full)
        for begin, part, bit, first, own, sums, more, short in steps:
            unit = span >> _SHARE_BITS
            inner = (unit * part) >> bit
            np.add(unit * begin, inner * first, out=more)
            np.add(low, more, out=sums)
            span = inner * own
            np.less(span, _LEAST, out=short)
            shift = short * _WORD
            span <<= shift
            low = sums << shift
        row = np.cumsum(full, axis=0) + count
        step, lane = np.nonzero(full)
        words[row[step, lane] - 1, lane] = lows[step, lane] >> _WORD
        step, lane = np.nonzero(lows < added)
        carry(row[step, lane] - full[step, lane] - 1, lane)
        count = row[-1]
    end = low + (_LEAST - np.uint64(1))  # its upper word alone, with zeros behind it, lies in the last range
    words[count, columns] = end >> _WORD
    over = np.flatnonzero(end < low)
    carry(count[over] - 1, over)
    plain = np.ascontiguousarray(words[: count.max() + 1].T).astype("<u4", copy=False)
    return [row[: n + 1] for row, n in zip(plain, count)]


def _decode_lanes(words: list[np.ndarray], size: int, order0: _Frequencies, id_at: np.ndarray) -> np.ndarray:
    """Ids of blocks of ``size`` ids from their code words."""
    lanes, zeros = len(words), np.zeros(2, dtype="<u4")
    stream = np.concatenate([part for own in words for part in (own, zeros)]).astype(np.uint64)
    at = np.cumsum([0, *(len(own) + 2 for own in words)])[:-1]
    code, span = stream[at] << _WORD | stream[at + 1], np.full(lanes, _FULL)
    at += 2
    out, guesses = np.zeros((size + 2, lanes), dtype=np.uint32), _Guesses(lanes)
    here = np.empty((2, lanes), dtype=np.int64)
    for i in range(2, size + 2):
        here[0], here[1] = _contexts(out[i - 1], out[i - 2])
        here *= guesses.width
        here += guesses.base
        found = guesses.table.take(here, mode="clip")
        named = found.astype(np.uint16)
        state = _states(found, named).astype(np.int64)
        unit = span >> _SHARE_BITS
        limit = unit * _SIZES[0].take(state, mode="clip")
        inner = limit >> _TOTAL_BITS
        ids = id_at.take((code // inner).view(np.int64), mode="clip")
        which = np.flatnonzero(code >= limit)
        own, unit, state = code[which], unit[which], state[which]
        span = inner * order0.sizes.take(ids, mode="clip")
        code -= inner * order0.firsts.take(ids, mode="clip")
        order1 = own >= unit * _BEGINS[2].take(state)
        share = (order1 + 1) * 32 + state
        code[which] = own - unit * _BEGINS.take(share)
        span[which] = unit * _SIZES.take(share)
        ids[which] = named[order1.view(np.int8), which]
        out[i] = ids
        guesses.swap(here, found, out[i])
        which = np.flatnonzero(span < _LEAST)
        place = at[which]
        code[which] = code[which] << _WORD | stream.take(place, mode="clip")
        span[which] <<= _WORD
        at[which] = place + 1
    return out[2:].T


def _passes(blocks: int) -> list[np.ndarray]:
    """Blocks to code side by side: about ``LANES``."""
    return np.array_split(np.arange(blocks), max(1, round(blocks / LANES)))


def _layout(n: int) -> tuple[int, int]:
    """Number of blocks for ``n`` ids, and their size."""
    blocks = -(-n // BLOCK)
    return blocks, -(-n // blocks)


def encode_ids(ids: np.ndarray) -> bytes:
    """A sequence of ids below 65536 as a header with order 0's table, the blocks' headers and the blocks."""
    ids = np.asarray(ids)
    if not len(ids):
        return b""
    blocks, size = _layout(len(ids))
    counts = np.bincount(ids, minlength=1 << 16)
    levels = np.searchsorted(_LEVELS, counts).astype(np.uint8)
    table, order0, curve = zlib.compress(levels), _Frequencies(_LEVELS[levels]), _Frequencies(_CURVE)
    if curve.cost(counts) < len(table) + order0.cost(counts):
        table, order0 = b"", curve
    rows = np.append(ids.astype("<u2"), np.full(blocks * size - len(ids), ids[-1], dtype="<u2")).reshape(blocks, size)
    words = [own for part in _passes(blocks) for own in _encode_lanes(rows[part], order0)]
    headers = np.array([(zlib.crc32(row), len(own)) for row, own in zip(rows, words)], dtype=_BLOCK_HEADER)
    front = table + headers.tobytes()
    return b"".join([np.array((len(ids), len(table), zlib.crc32(front, len(ids))), dtype=_HEADER).tobytes(), front, *words])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of :func:`encode_ids`; raises ``ValueError`` for a header or block that is damaged."""
    if not data:
        return np.zeros(0, "<u4")
    n, table, crc32 = np.frombuffer(data, _HEADER, 1)[0].tolist()
    blocks, size = _layout(max(n, 1))
    at = _HEADER.itemsize + table
    end = at + blocks * _BLOCK_HEADER.itemsize
    if zlib.crc32(data[_HEADER.itemsize : end], n) != crc32:
        raise ValueError("the header is damaged")
    headers = np.frombuffer(data, _BLOCK_HEADER, blocks, at)
    levels = np.frombuffer(zlib.decompress(data[_HEADER.itemsize : at]), np.uint8) if table else None
    order0 = _Frequencies(_LEVELS[levels] if table else _CURVE)
    words = np.split(np.frombuffer(data, "<u4", int(headers["words"].sum()), end), np.cumsum(headers["words"])[:-1])
    id_at, out = order0.ids(), np.empty((blocks, size), dtype="<u2")
    for part in _passes(blocks):
        with np.errstate(divide="ignore"):  # the code range of a damaged block may vanish
            out[part] = _decode_lanes([words[k] for k in part], size, order0, id_at)
    for k, row in enumerate(out):
        if zlib.crc32(row) != headers["crc32"][k]:
            raise ValueError(f"block {k} is damaged")
    return out.reshape(-1)[:n].astype("<u4")
