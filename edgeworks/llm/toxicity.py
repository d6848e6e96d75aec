"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target (a person spoken to or about), negation, report
(speech of somebody else), other.  Three transducers rewrite the symbols of a clause, one after
the other, and are composed into one table before use:

* negation turns an insult or threat in the next few words into a negated one,
* report turns those in the rest of the clause into reported ones,
* target turns those in the rest of the clause into aimed ones.  Read backwards, a target also reaches the insults
  and threats right before it.

A text's features are the weights of its insults and threats, summed by the kind they end as, so
a clause counts for what it says and not for single words.  A logistic layer gives the score.  In it, an aimed
insult counts more than a plain one, and that more than a negated or reported one, whatever the labels
say; a threat counts little unless it is aimed at somebody.

Insults are learned: ``learn`` compares toxic and clean labelled documents and keeps words that are significantly
more frequent in toxic ones.  Word beginnings count as well if clean texts hardly use them and toxic ones do in
several words, none of which makes up most of them.  The words listed here keep their own meaning.  Copied
texts and passages count once, however many documents hold them, and a term counts in full where
the words around it differ.  It uses at most ``SAMPLE_ROWS`` documents of each label.  Part of them is kept apart to fit the logistic layer.
Without labelled documents of both kinds, only the words listed here count, with fixed weights.

A null or empty text has no clauses and gets the lowest score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeworks.llm.textbatch import map_texts

SAMPLE_ROWS = 4000
#: Word beginnings that can be a term, in characters, and the most that one word may make up of a beginning's uses.
STEMS = (4, 5, 6)
ONE_WORD = 0.5
#: Least log-likelihood ratio of a term, and its rise with the logarithm of the documents compared:
#: more documents have more words, of which more would pass a fixed limit by chance.
LEAST_RATIO, RATIO_RISE = 12.0, 2.5
MOST_TERMS = 5000
#: Words on each side of a term that tell its uses apart; longer than most fixed phrases.
AROUND = 4
#: Words after a negation that it reaches.
NEGATION_REACH = 3

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"

#: Closed word classes in English, French, German and Spanish.
WORDS = {
    THREAT: "kill murder hurt stab shoot strangle tuer frapper töten umbringen schlagen matar golpear",
    TARGET: "you your yourself they them he she toi vous ils elles tu du dich ihr sie ustedes ellos ellas",
    NEGATION: "not never isn't aren't don't won't nobody jamais nicht nie kein keine nunca tampoco",
    REPORT: "said says wrote claimed quoted called dit écrit sagte schrieb behauptete dijo escribió",
}

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.,;:!?\n]+")

KINDS = ("plain", "negated", "reported", "aimed")
FEATURES = [f"{kind} {word}" for word in (INSULT, THREAT) for kind in KINDS]

#: How much each kind counts against the others of its class, and the weight of a threat.
COUNTS = np.array([[1.0, 0.3, 0.4, 1.3], [0.2, 0.1, 0.1, 1.3]])
THREAT_WEIGHT = 6.0
#: Words that may stand between an insult or threat and the target after it.
TARGET_REACH = 2

#: A transducer: (state, symbol) -> (next state, symbol written).  Missing entries copy the symbol.
Transducer = dict[tuple[int, str], tuple[int, str]]


def _next_words(sign: str, kind: str, reach: int) -> Transducer:
    """Insults and threats among the ``reach`` words after ``sign`` become ``kind``."""
    table: Transducer = {(s, sign): (reach, OTHER if sign == NEGATION else sign) for s in range(reach + 1)}
    for s in range(1, reach + 1):
        table |= {(s, x): (s - 1, x) for x in {TARGET, NEGATION, REPORT, OTHER} - {sign}}
        table |= {(s, x): (s - 1, f"{kind} {x}") for x in (INSULT, THREAT)}
    return table


def _rest_of_clause(sign: str, kind: str) -> Transducer:
    """After ``sign``, insults and threats that nothing has rewritten yet become ``kind``."""
    return {(0, sign): (1, OTHER), (1, sign): (1, OTHER)} | {(1, x): (1, f"{kind} {x}") for x in (INSULT, THREAT)}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    symbols = {x for _, x in first} | {x for _, x in second}
    states = lambda t: {0} | {s for s, _ in t} | {s for s, _ in t.values()}
    wide = max(states(first)) + 1
    table = {}
    for a in states(first):
        for b in states(second):
            for x in symbols:
                to_a, middle = first.get((a, x), (a, x))
                to_b, out = second.get((b, middle), (b, middle))
                table[a + wide * b, x] = (to_a + wide * to_b, out)
    return table


GRAMMAR = compose(compose(_next_words(NEGATION, "negated", NEGATION_REACH), _rest_of_clause(REPORT, "reported")), _rest_of_clause(TARGET, "aimed"))
#: What is left plain is read once more, from the end of the clause.
BACKWARDS = _next_words(TARGET, "aimed", TARGET_REACH + 1)


def rewrite(clause: list[str]) -> list[str]:
    """The symbols of a clause with its insults and threats by kind."""
    state, forward = 0, []
    for symbol in clause:
        state, written = GRAMMAR.get((state, symbol), (state, symbol))
        forward.append(TARGET if symbol == TARGET else written)
    state, out = 0, []
    for symbol in reversed(forward):
        state, written = BACKWARDS.get((state, symbol), (max(state - 1, 0), symbol))
        out.append(f"plain {written}" if written in (INSULT, THREAT) else written)
    return out[::-1]


def by_class(features: np.ndarray) -> np.ndarray:
    """What the insults and the threats of each text count for."""
    return (features.reshape(-1, *COUNTS.shape) * COUNTS).sum(2)


@dataclass
class ToxicityModel:
    """Learned terms with their weights, and the logistic layer: a strength for insults and one for threats."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    strengths: np.ndarray = field(default_factory=lambda: np.array([2.5, 2.5]))
    bias: float = -4.0

    def __post_init__(self):
        self._closed = {w: (kind, THREAT_WEIGHT) for kind, words in WORDS.items() for w in words.split()}
        self._seen: dict[str, tuple[str, float]] = {}

    def symbol(self, word: str) -> tuple[str, float]:
        """Class and weight of a lower-case word."""
        found = self._seen.get(word)
        if found is None:
            weight = max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEMS)])
            found = self._closed.get(word, (INSULT, weight) if weight else (OTHER, 0.0))
            if len(self._seen) > 500_000:
                self._seen.clear()
            self._seen[word] = found
        return found

    def features(self, text: str | None) -> np.ndarray:
        """Weights of the insults and threats of a text by the kind the grammar gives them."""
        out = dict.fromkeys(FEATURES, 0.0)
        lowered = (text or "").lower()
        if any(self.symbol(w)[0] in (INSULT, THREAT) for w in set(_WORD.findall(lowered))):
            for clause in _CLAUSE.split(lowered):
                found = [self.symbol(w) for w in _WORD.findall(clause)]
                if any(symbol in (INSULT, THREAT) for symbol, _ in found):
                    for (_, weight), written in zip(found, rewrite([symbol for symbol, _ in found])):
                        if written in out:
                            out[written] += weight
        return np.log1p(np.array(list(out.values())))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(by_class(features) @ self.strengths + self.bias)))


def _sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``fits`` (kept for the logistic layer) of the different texts to learn from."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    position = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == k, min(1.0, SAMPLE_ROWS / n)) for k, n in counts.items()], F.lit(0.0))
    chosen = F.broadcast(usable.filter(position < share))  # about SAMPLE_ROWS of each label
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    return texts.select("text", F.col("toxic").cast("int").alias("toxic")).distinct().withColumn(
        "fits", F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    )


def _word_uses(sample: DataFrame) -> DataFrame:
    """``word``, ``toxic`` and ``uses``: in how many different surroundings texts of that label first use the word.

    The words before and the words after are counted apart, and the smaller count holds: inside a
    copied passage at least one of them is always the same.  Beyond its ends a text differs from all others.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, marks, befores, afters = [], [], [], []
        for text, toxic, own in zip(*(column.to_pylist() for column in batch.columns)):
            words = _WORD.findall((text or "").lower())
            around = [own] * AROUND + words + [own] * AROUND
            for word, i in dict(zip(reversed(words), range(len(words) - 1, -1, -1))).items():
                found.append(word)
                marks.append(toxic)
                befores.append(" ".join(around[i : i + AROUND]))
                afters.append(" ".join(around[i + AROUND + 1 : i + 2 * AROUND + 1]))
        columns = [pa.array(found, pa.string()), pa.array(marks, pa.int32()), pa.array(befores, pa.string()), pa.array(afters, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "before", "after"])

    texts = sample.select("text", "toxic", F.xxhash64("text").cast("string").alias("own"))
    words = map_texts(texts, "word string, toxic int, before string, after string", run)
    sides = F.posexplode(F.array(F.xxhash64("before"), F.xxhash64("after"))).alias("side", "near")
    different = words.select("word", "toxic", sides).distinct().groupBy("word", "toxic", "side").count()
    return different.groupBy("word", "toxic").agg(F.min("count").alias("uses"))


def learn(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn terms and the logistic layer from ``labels.toxic`` of the given documents."""
    sample = _sample(documents, labels).checkpoint()
    sizes = {r["toxic"]: r["count"] for r in sample.filter("not fits").groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    terms = F.explode(F.array_compact(F.array("word", *stems))).alias("term")
    uses = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("uses")).otherwise(0))
    counts = _word_uses(sample.filter("not fits")).select(terms, "toxic", "uses").groupBy("term").agg(
        uses(1).alias("a"), uses(0).alias("b"), F.max(F.when(F.col("toxic") == 1, F.col("uses"))).alias("most")
    )
    share = sizes[1] / (sizes[0] + sizes[1])
    total = F.col("a") + F.col("b")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (total * expected))).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), share) + part(F.col("b"), 1 - share))
    odds = F.log((F.col("a") + 0.5) / sizes[1]) - F.log((F.col("b") + 0.5) / sizes[0])
    table = counts.select("term", "a", "most", ratio.alias("ratio"), odds.alias("odds")).filter(
        (F.col("ratio") >= LEAST_RATIO + RATIO_RISE * math.log(sizes[0] + sizes[1]))
        & (F.col("odds") >= 2)
        & (~F.endswith("term", F.lit("*")) | (F.col("most") <= ONE_WORD * F.col("a")))
    )
    listed = [w for words in WORDS.values() for w in words.split()]
    rows = table.filter(~F.col("term").isin(listed)).orderBy(F.desc("ratio"), "term").limit(MOST_TERMS).collect()
    model = ToxicityModel(
        {r["term"]: r["odds"] for r in rows if not r["term"].endswith("*")},
        {r["term"][:-1]: r["odds"] for r in rows if r["term"].endswith("*")},
    )
    return _fit_layer(model, sample.filter("fits"))


def _fit_layer(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit weights and bias on documents that the terms weren't learned from; both labels weigh the same."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [model.features(x).tolist() for x in batch.column(0).to_pylist()]
        columns = [batch.column(1), pa.array(rows, pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, names=["toxic", "features"])

    found = map_texts(sample.select("text", "toxic"), "toxic int, features array<double>", run).toPandas()
    truth = found["toxic"].to_numpy(dtype=float)
    if len(set(truth)) < 2:
        return model
    x = np.stack(found["features"])
    each = np.where(truth == 1, 0.5 / (truth == 1).sum(), 0.5 / (truth == 0).sum())
    counted, start = by_class(x), model.strengths
    for _ in range(3000):
        error = each * (model.scores(x) - truth)
        # What the labels don't tell, such as threats that they lack, stays as it was.
        model.strengths = np.maximum(model.strengths - counted.T @ error - 1e-3 * (model.strengths - start), 0.5)
        model.bias -= error.sum()
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([model.features(x) for x in batch.column(1).to_pylist()]).reshape(-1, len(FEATURES))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], names=["doc_id", "score"])

    return map_texts(documents.select("doc_id", "text"), "doc_id long, score double", run)
