"""Quality rules whose cutoffs are chosen on labelled documents with a guaranteed error bound.

Every document gets counts (:func:`quality_counts`) and from them a severity: how far the
worst of a few ratios lies above the level named in ``RATIOS``.  Documents are split into
strata by length.  For each stratum, :func:`risk_controlled_cutoffs` walks from the largest
severity downwards and keeps a cutoff only while the exact (Clopper-Pearson) upper bound on
the share of good documents above it stays within ``max_false_rejection``.  The walk stops
at the first failure, so one test level covers all cutoffs of a stratum, and the level is
divided by the number of strata (Bonferroni): with probability ``1 - error`` no stratum
loses more good texts than allowed.  Among the proven cutoffs the one that separates
the labels best is used; a stratum with too few labels to prove anything rejects nothing.

Null and empty texts have no words and fail the base rule.  Labels that are null or belong
to no document are ignored.  Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from edgeworks.llm.textbatch import (
    IS_SEPARATOR,
    TextBatch,
    covered_words,
    map_texts,
    sums_by_text,
    whole_windows,
    window_hashes,
)

#: Base rule: fewest words, and the largest percentage of words in repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

#: Ratios that make up the severity: the count, what it is divided by, and the level that counts as 1.
RATIOS = {
    "n_symbols": ("n_words", 0.1),
    "n_shouts": ("n_words", 0.1),
    "n_capitals": ("word_chars", 0.3),
    "n_echoes": ("n_words", 0.1),
    "n_repeat_words": ("n_words", 0.2),
    "n_dup_lines": ("n_lines", 0.2),
}

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouts",
    "n_capitals",
    "n_echoes",
]

#: Severities are compared in steps of 1/STEPS and capped at TOP, which bounds the calibration table.
STEPS, TOP = 20, 10

_IS_SYMBOL, _IS_SHOUT, _IS_CAPITAL, _IS_CHARACTER = (np.zeros(256, dtype=bool) for _ in range(4))
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_SHOUT[list(b"!")] = True
_IS_CAPITAL[ord("A") : ord("Z") + 1] = True
_IS_CHARACTER[:] = ~IS_SEPARATOR
_IS_CHARACTER[0x80:0xC0] = False  # later bytes of a UTF-8 character


def count_quality(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text of an Arrow column."""
    batch = TextBatch(texts)
    by_byte = {"n_symbols": _IS_SYMBOL, "n_shouts": _IS_SHOUT, "n_capitals": _IS_CAPITAL, "word_chars": _IS_CHARACTER}
    counts = {name: sums_by_text(table[batch.data], batch.limits) for name, table in by_byte.items()}
    counts["n_words"] = np.diff(batch.first)
    hashes, texts = batch.word_hashes(), batch.text_of_word
    echoes = np.zeros(len(hashes), dtype=bool)
    echoes[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    counts["n_echoes"] = sums_by_text(echoes, batch.first)
    counts["n_repeat_words"] = sums_by_text(_repeated_words(batch, hashes), batch.first)
    counts["n_lines"], counts["n_dup_lines"] = np.zeros(batch.size, np.int64), np.zeros(batch.size, np.int64)
    for i in range(batch.size):
        lines = [x for x in bytes(batch.text_bytes(i)).split(b"\n") if x.strip(b"\x20\t\n\v\f\r")]
        counts["n_lines"][i], counts["n_dup_lines"][i] = len(lines), len(lines) - len(set(lines))
    return counts


def _repeated_words(batch: TextBatch, hashes: np.ndarray) -> np.ndarray:
    """Words in a window of ``REPEAT_WINDOW`` words that its own text holds twice or more."""
    keys = window_hashes(hashes, REPEAT_WINDOW)
    inside = whole_windows(batch, REPEAT_WINDOW)
    texts = batch.text_of_word[: len(keys)].astype(np.uint64)
    keys = keys ^ ((texts + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys[inside])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    flagged = np.zeros(len(keys), dtype=bool)
    if len(repeated):
        at = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        flagged = inside & (repeated[at] == keys)
    return covered_words(flagged, REPEAT_WINDOW, len(batch.starts))


def quality_counts(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document and its ``COUNTS``."""
    source = documents.select(*keep, F.col(text).alias("__text"))
    counted = [StructField(c, LongType()) for c in COUNTS]

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = count_quality(batch.column(len(keep)))
        columns = [*batch.columns[: len(keep)], *(pa.array(counts[c], pa.int64()) for c in COUNTS)]
        return pa.RecordBatch.from_arrays(columns, names=[*keep, *COUNTS])

    return map_texts(source, StructType([*source.schema.fields[:-1], *counted]), count, "__text")


def base_failed() -> Column:
    """Too short, or too many words in repeated windows."""
    n = F.col("n_words")
    return (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n)


def stratum() -> Column:
    """Length class of a document: documents of very different length have different ratios."""
    n = F.col("n_words")
    return F.when(n < 150, "short").when(n < 600, "medium").otherwise("long")


def severity() -> Column:
    """Steps of ``1 / STEPS`` by which the worst ratio reaches its level, ``TOP * STEPS`` at most."""
    ratios = [F.col(count) / F.greatest(F.col(per), F.lit(1)) / level for count, (per, level) in RATIOS.items()]
    return F.least(F.floor(F.greatest(*ratios) * STEPS), F.lit(TOP * STEPS)).cast("int")


def binomial_upper(failures: int, trials: int, level: float) -> float:
    """Exact upper confidence bound of a rate: the rate at which so few failures have probability ``level``."""
    if failures >= trials:
        return 1.0
    log_ways = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in range(failures + 1)]
    low, high = failures / trials, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        if rate <= 0 or rate >= 1:
            break
        logs = [w + k * math.log(rate) + (trials - k) * math.log1p(-rate) for k, w in enumerate(log_ways)]
        top = max(logs)
        tail = math.exp(top) * sum(math.exp(x - top) for x in logs)
        low, high = (rate, high) if tail > level else (low, rate)
    return high


def risk_controlled_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05
) -> dict[str, int]:
    """For every stratum, the lowest severity to reject.

    ``labelled`` has the ``COUNTS``, ``good`` (1 or 0) and ``text_hash``.  The bound holds for independent trials, so
    copies of a text count once for each label.  All of it is counted by Spark; the driver gets one row for
    each stratum, severity step and label.
    """
    table = (
        labelled.filter(~base_failed() & F.col("good").isNotNull())
        .dropDuplicates(["text_hash", "good"])
        .groupBy(stratum().alias("stratum"), severity().alias("severity"))
        .agg(F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("all"))
        .collect()
    )
    strata = sorted({r["stratum"] for r in table})
    cutoffs = {}
    for name in strata:
        good, bad = np.zeros(TOP * STEPS + 1, int), np.zeros(TOP * STEPS + 1, int)
        for r in table:
            if r["stratum"] == name:
                good[r["severity"]] += r["good"]
                bad[r["severity"]] += r["all"] - r["good"]
        above_good, above_bad = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
        best = 0.0
        for cut in range(TOP * STEPS, 0, -1):
            if binomial_upper(int(above_good[cut]), int(good.sum()), error / len(strata)) > max_false_rejection:
                break
            # A lost good document weighs as much as many bad ones caught.
            gain = above_bad[cut] / max(bad.sum(), 1) - 20 * above_good[cut] / max(good.sum(), 1)
            if gain > best:
                best, cutoffs[name] = gain, cut
    return cutoffs


def rejected(cutoffs: dict[str, int]) -> Column:
    """Whether a document reaches the cutoff of its stratum."""
    return F.coalesce(
        *[F.when(stratum() == name, severity() >= cut) for name, cut in cutoffs.items()], F.lit(False)
    )


def keeps(cutoffs: dict[str, int]) -> Column:
    """Whether a document passes the base rule and stays below its cutoff."""
    return ~base_failed() & ~rejected(cutoffs)


def good_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of the labelled documents with ``good`` from ``labels.quality``."""
    marks = labels.select("doc_id", F.col("quality").alias("good")).filter("good is not null")
    return counts_by_text(documents).join(marks, "doc_id")


def counts_by_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``COUNTS`` and ``text_hash``, which copies of a text share."""
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return quality_counts(hashed, ["doc_id", "text_hash"])


def keep_good(documents: DataFrame, cutoffs: dict[str, int]) -> DataFrame:
    """The rows of ``documents`` that pass; their columns, whatever their names, stay as they are."""
    rows = documents.select(F.struct("*").alias("document"))
    return quality_counts(rows, ["document"], "document.text").filter(keeps(cutoffs)).select("document.*")
