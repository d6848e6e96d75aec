"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest
from corpus_tables import documents
from edgeworks.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    out = []
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(((-counts[x], x) for x in near[w]), default=None) for w in counts}
    form = {w: best[w][1] if best[w] and -best[w][0] >= 2 * counts[w] else None for w in counts}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, counts[w], len(near[w]), form[w], counts[form[w]] if form[w] else None, root))
    return sorted(out, key=str)


def some_words(seed, n):
    rng, found = random.Random(seed), set()
    while len(found) < n:
        word = "".join(rng.choice("abé") for _ in range(rng.randint(1, 9)))
        found |= {word, word + "a", word[1:] or "b", "ж" + word[1:]}
    return {w: rng.choice([3, 3, 6, 7, 20, 50, 200]) for w in found}


@pytest.mark.parametrize("tile, cells", [(512, 1 << 24), (8, 64)])
def test_variants_equal_all_pairs(spark, monkeypatch, tile, cells):
    monkeypatch.setattr(spelling, "TILE", tile)  # small blocks split the groups
    monkeypatch.setattr(spelling, "CELLS", cells)
    counts = some_words(1, 300) | {"x" * 5000: 9, "x" * 5001: 3, "x" * 4999 + "y": 4}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.variants(table).select("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, got.collect()), key=str) == plain_variants(counts)


def test_words_are_counted_over_whole_texts(documents, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 50)  # texts are searched in pieces
    rng = random.Random(3)
    pool = ["Straße", "straßE", "naïve", "ÀÉÎÕÜ", "àéîõü", "plainly", "PLAINLY", "abcd", "tiny", "don't", "x" * 400, "İstanbul"]
    rows = [(i, " ,.1".join(rng.choices(pool, k=rng.randint(0, 60)))) for i in range(40)] + [(50, None), (51, ""), (None, "plainly " * 4)]
    rows += [(7, rows[7][1])]
    expected = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            expected[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 97 == 0 else word] += 1
    found = spelling.word_counts(documents(rows), change=spelling.slip_of_pen)
    assert {r["word"]: r["n"] for r in found.collect()} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_no_documents_have_no_variants(documents):
    assert spelling.variants(spelling.word_counts(documents([(1, "a")]).limit(0))).count() == 0
