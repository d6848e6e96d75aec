"""Spelling variants: words that one inserted, deleted or replaced character tells apart.

*Which words meet.*  One edit leaves either the first or the last half of a word as it was.  So words
are grouped by (length, first half) and (length, last half), once with their own length and once as
the shorter partner of words that are a character longer.

*Comparing.*  The words of a group are padded matrices of code points, one aligned left and one aligned
right.  Block pairs of them are compared position by position, which gives the length of the common prefix
and of the common suffix of every two words.  Two words are near if both lengths together
reach the longer word's length minus one.  Groups of any size are cut into blocks, and tasks return what a word
has found, not pairs.

A null or empty text has no words.  Repeated rows count as often as they occur.  Of equally frequent
near words the first in code-point order is the form.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.llm.blocks import deal_in_blocks, whole_blocks
from edgeworks.llm.textbatch import slices
from edgeworks.session import checkpoint_root

#: Runs of letters, after A-Z are lower-cased.
LETTERS = re.compile("[a-zÀ-ÿ]+")
_OTHER = re.compile("[^a-zÀ-ÿ]")
#: Characters of a text searched at once.
PIECE = 1 << 20
#: Different words that a task counts before it passes them on.
HELD = 200_000
#: Words compared at once, and most code points in the matrix of a block.
TILE, CELLS = 256, 1 << 24


def letter_runs(text: str) -> Counter:
    """How often each run of letters occurs in a text, A-Z lower-cased."""
    lowered, found, at = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), Counter(), 0
    while at < len(lowered):
        end = _OTHER.search(lowered, at + PIECE)
        until = end.start() if end else len(lowered)
        found.update(LETTERS.findall(lowered, at, until))
        at = until
    return found


def slip_of_pen(doc_id: str, word: str, one_in: int = 97) -> str:
    """The word, in one of ``one_in`` cases without one of its characters; the same for every run of a document."""
    h = zlib.crc32(f"{doc_id}:{word}".encode())
    return word[: h % len(word)] + word[h % len(word) + 1 :] if h % one_in == 0 else word


def word_counts(
    documents: DataFrame, shortest: int = 5, least: int = 3, change: Callable[[str, str], str] | None = None, text: str = "text"
) -> DataFrame:
    """``word`` and ``n`` of all words with ``shortest`` characters and ``least`` occurrences.

    ``change`` gets a document's id (as text, null as none) and a word, and returns the word to count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in slices(batches, text):
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in letter_runs(value or "").items():
                    if len(word) >= shortest:
                        total[change(doc_id or "", word) if change else word] += n
            if len(total) > HELD:
                yield counted(total)
                total.clear()
        yield counted(total)

    def counted(total: Counter) -> pa.RecordBatch:
        kept = [w for w in total if len(w) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([total[w] for w in kept], pa.int64())], names=["word", "n"])

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), text)
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _halves(words: DataFrame) -> DataFrame:
    """Every word once for each half it may share with a word of ``length`` or one less."""
    length, half = F.col("length"), F.floor(F.col("length") / 2).cast("int")
    each = words.withColumn("length", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)))
    each = each.withColumn("ending", F.explode(F.array(F.lit(False), F.lit(True))))
    shared = F.when(F.col("ending"), F.expr("right(word, cast(length - length div 2 as int))")).otherwise(F.substring("word", F.lit(1), half))
    return each.withColumn("block", F.xxhash64(length, "ending", shared))


def code_points(words: list[str], width: int, right: bool, pad: int) -> np.ndarray:
    """The words as rows of a matrix, aligned left or right and filled up with ``pad``."""
    sizes = np.array([len(w) for w in words])
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kind = np.uint8 if not len(flat) or flat.max() < 256 else np.uint32
    out = np.full((len(words), width), pad, dtype=kind)
    place = np.arange(width)
    out[place >= width - sizes[:, None] if right else place < sizes[:, None]] = flat
    return out[:, ::-1] if right else out


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first positions every row of ``a`` shares with every row of ``b``."""
    kind = np.uint8 if a.shape[1] < 128 else np.uint32  # so that the sum of two lengths fits
    found, alive = np.zeros((len(a), len(b)), dtype=kind), np.ones((len(a), len(b)), dtype=bool)
    for x, y in zip(a.T, b.T):
        alive &= x[:, None] == y
        if not alive.any():
            break
        found += alive
    return found


def near_in_tile(tile: pa.Table, blocks: np.ndarray) -> pa.RecordBatch:
    """``word``, number of near words, and the most frequent of them, for words of whole blocks."""
    words = tile["word"].to_pylist()
    n, length = tile["n"].to_numpy(), tile["length"].to_numpy()
    ending, chunk = tile["ending"].to_numpy(), tile["chunk"].to_numpy()
    apart = (tile["low"].to_numpy() != tile["high"].to_numpy())
    sizes, width = np.array([len(w) for w in words]), max(map(len, words))
    # The two sides are filled up differently, so that padding never counts as common.
    left, right = code_points(words, width, False, 0), code_points(words, width, True, 0)
    left_b, right_b = code_points(words, width, False, 1), code_points(words, width, True, 1)
    order = np.empty(len(words), dtype=np.int64)
    order[sorted(range(len(words)), key=lambda i: (-n[i], words[i]))] = np.arange(len(words))
    by_order, out = np.argsort(order), []
    for at in range(0, len(words), TILE):
        some = slice(at, at + TILE)
        prefix = common_length(left[some], left_b)
        i, j = np.nonzero(prefix + common_length(right[some], right_b) >= (length[some, None] - 1))
        ends_shared = prefix[i, j] < length[at + i] // 2
        i += at
        near = (i != j) & (blocks[i] == blocks[j]) & ((sizes[i] == length[i]) | (sizes[j] == length[i]))
        near &= ends_shared == ending[i]  # words that share the first half meet there only
        near &= ~apart[i] | (chunk[i] != chunk[j])
        i, j = i[near], j[near]
        if not len(i):
            continue
        first = np.flatnonzero(np.diff(i, prepend=-1))
        best, counts = by_order[np.minimum.reduceat(order[j], first)], np.diff(np.append(first, len(i)))
        out += [(words[a], c, words[b], int(n[b])) for a, c, b in zip(i[first].tolist(), counts.tolist(), best.tolist())]
    columns = list(zip(*out)) or [()] * 4
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n_near", "best", "best_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and ``best`` with ``best_n``, the most frequent near word, of words that have any.

    ``words`` has different words in ``word`` and their frequency in ``n``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, blocks in whole_blocks(batches, TILE):
            yield near_in_tile(tile, blocks)

    size = F.greatest(F.lit(1), F.least(F.lit(4 * TILE), F.floor(F.lit(CELLS) / F.col("length")))).cast("int")
    dealt = deal_in_blocks(_halves(words.select("word", "n")), "word", size)
    found = dealt.mapInArrow(run, "word string, n_near long, best string, best_n long")
    best = F.min_by(F.struct("best", "best_n"), F.struct(-F.col("best_n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form``; ``forms`` has no circles and no null forms.

    Each pass follows the way of the word reached so far, which doubles the steps taken.
    """
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        found = step.select("word", "root")
        if step.filter("next is not null").isEmpty():
            return found


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word of ``words`` (``word``, ``n``).

    A word's form is its most frequent near word, if that occurs ``times`` as often or more.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
    ).checkpoint()
    last = roots(found.filter("form is not null"))
    return found.join(last, "word", "left").withColumn("root", F.coalesce("root", "word"))
