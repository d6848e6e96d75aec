"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its character runs (``NGRAMS`` bytes long, hashed
into ``BUCKETS`` rows); a linear layer turns the average into one score for each language.
Training is stochastic gradient descent in numpy over a bounded sample of labelled documents:
``SAMPLE_ROWS`` different texts at most for each language, chosen by a hash, each
represented by ``SAMPLE_RUNS`` runs drawn evenly from its whole length.

For prediction the linear layer is folded into the embeddings, which leaves one row of language
scores for each bucket; a text of any length is read once.  A temperature fitted on a part of
the sample that training doesn't see turns scores into probabilities, and the same part gives
the probability below which a prediction is marked as not ``confident``.

A null text, or one without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.llm.textbatch import TextBatch, map_texts

NGRAMS = (2, 3, 4)
BUCKETS = 1 << 14
DIMENSIONS = 16
SAMPLE_ROWS = 2000
SAMPLE_RUNS = 384
EPOCHS, LEAST_STEPS = 4, 1500
BATCH = 16
RATE = 4.0
#: Share of the sample that calibrates, and of its right predictions that must stay confident.
CALIBRATION = 5
KEPT_RIGHT = 0.995

UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def run_buckets(padded: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the ``size`` bytes from every position of lower-cased text that ends in 8 spare bytes."""
    loaded = np.ndarray((len(padded) - 8,), dtype="<u4", buffer=padded, strides=(1,))
    value = loaded & np.uint32((1 << 8 * size) - 1)
    salt = np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)
    return (value * np.uint32(0x9E3779B1) + salt) >> np.uint32(33 - BUCKETS.bit_length())


@dataclass
class LanguageModel:
    """Scores by bucket and language, with what calibration found."""

    languages: list[str]
    scores: np.ndarray
    temperature: float
    least_confident: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row for each text with a probability for each language."""
        batch = TextBatch(texts)
        padded = _LOWER[batch.padded]
        starts, ends = batch.limits[:-1], batch.limits[1:]
        totals, counts = np.zeros((batch.size, len(self.languages))), np.zeros(batch.size)
        for size in NGRAMS:
            buckets = run_buckets(padded, size)
            stops = np.maximum(ends - size + 1, starts)
            counts += stops - starts
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.scores[k][buckets], dtype=np.float64)])
                totals[:, k] += sums[stops] - sums[starts]
        return _softmax(totals / np.maximum(counts, 1)[:, None] / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sample_runs(documents: DataFrame) -> DataFrame:
    """``lang`` and ``runs`` (buckets as bytes) of the different texts to learn from.

    Every language gives the ``SAMPLE_ROWS`` texts with the smallest hashes.  They are found among
    the hashes alone, so that only chosen texts are moved, and copies of a text count once.
    """
    position = F.xxhash64("text")
    usable = documents.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", position.alias("position"))
    # About one and a half times the rows needed pass a limit by the number of texts; the exact limit is their last hash.
    counts = usable.groupBy("lang").agg(F.approx_count_distinct("position").alias("n"))
    share = F.least(F.lit(1.0), F.lit(1.5 * SAMPLE_ROWS + 50) / F.col("n"))
    near = F.shiftrightunsigned("position", 11) / float(1 << 53) < F.col("share")
    hashes = usable.join(F.broadcast(counts.select("lang", share.alias("share"))), "lang").filter(near).select("lang", "position")
    order = F.shiftrightunsigned("position", 1)
    smallest = hashes.distinct().groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "position"))).alias("all"))
    wanted = smallest.select("lang", F.explode(F.slice("all", 1, SAMPLE_ROWS)["position"]).alias("position"))
    chosen = usable.join(F.broadcast(wanted), ["lang", "position"]).select("lang", "text").distinct()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBatch(batch.column(1))
        padded = _LOWER[texts.padded]
        by_size = [run_buckets(padded, size).astype("<u2") for size in NGRAMS]
        rows = []
        for a, b in zip(texts.limits.tolist(), texts.limits[1:].tolist()):
            at = np.linspace(a, max(a, b - max(NGRAMS)), SAMPLE_RUNS // len(NGRAMS)).astype(np.int64)
            rows.append(np.concatenate([x[at] for x in by_size]).tobytes())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "runs"])

    return map_texts(chosen, "lang string, runs binary", run)


def train(languages: np.ndarray, runs: np.ndarray, seed: int = 7) -> LanguageModel:
    """Fit a model to ``runs``, a row of buckets for each document.  The same rows give the same model."""
    order = np.lexsort([*runs[:, ::16].T, languages])  # row order from Spark may change
    languages, runs = languages[order], runs[order].astype(np.int64)
    names = sorted(set(languages.tolist()))
    truth = np.searchsorted(names, languages)
    random = np.random.default_rng(seed)
    mixed = random.permutation(len(runs))
    held, fit = mixed[: len(runs) // CALIBRATION], mixed[len(runs) // CALIBRATION :]
    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(names)), dtype=np.float32)
    steps = max(LEAST_STEPS, EPOCHS * -(-len(fit) // BATCH))
    for step in range(steps):
        at = step * BATCH % len(fit)
        rows = fit[at : at + BATCH]
        rate = RATE * (1 - step / steps)
        average = table[runs[rows]].mean(axis=1)
        error = _softmax(average @ layer)
        error[np.arange(len(rows)), truth[rows]] -= 1
        back = error @ layer.T * (rate / runs.shape[1])
        layer -= rate / len(rows) * average.T @ error
        np.subtract.at(table, runs[rows].ravel(), np.repeat(back, runs.shape[1], axis=0).astype(np.float32))
    scores = table @ layer
    return _calibrated(names, scores, runs[held] if len(held) else runs, truth[held] if len(held) else truth)


def _calibrated(names: list[str], scores: np.ndarray, runs: np.ndarray, truth: np.ndarray) -> LanguageModel:
    raw = scores[runs].mean(axis=1)
    at = np.arange(len(truth))
    losses = {t: -np.log(_softmax(raw / t)[at, truth] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    temperature = min(losses, key=losses.get)
    found = _softmax(raw / temperature)
    right = found.max(axis=1)[found.argmax(axis=1) == truth]
    least = float(np.quantile(right, 1 - KEPT_RIGHT)) if len(right) else 0.0
    return LanguageModel(names, np.ascontiguousarray(scores.T), float(temperature), least)


def learn(documents: DataFrame) -> LanguageModel:
    """Train on ``text`` and ``lang`` of ``documents``.  Only the bounded sample reaches the driver."""
    rows = sample_runs(documents).toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((0, BUCKETS)), 1.0, 1.0)
    return train(rows["lang"].to_numpy(dtype=str), np.stack([np.frombuffer(x, dtype="<u2") for x in rows["runs"]]))


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (its probability) and ``confident`` for every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lettered = np.array([any(map(str.isalpha, x or "")) for x in batch.column(1).to_pylist()], dtype=bool)
        names, scores = np.full(len(lettered), UNDETERMINED, dtype=object), np.zeros(len(lettered))
        if model.languages:
            found = model.probabilities(batch.column(1))
            names[lettered] = np.array(model.languages, dtype=object)[found.argmax(axis=1)[lettered]]
            scores[lettered] = found.max(axis=1)[lettered]
        columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(lettered & (scores >= model.least_confident))]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "confident"])

    schema = "doc_id long, lang_pred string, score double, confident boolean"
    return map_texts(documents.select("doc_id", "text"), schema, run)
