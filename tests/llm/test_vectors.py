"""Vector codes and vector near-duplicates against plain versions, on small tables with odd rows."""

import math

import numpy as np
import pytest
from edgeworks.llm import vector_codes, vector_dedup

VECTOR = "vec_id long, embedding array<float>, label int, code string, node string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Make a table of (vec_id, vector) pairs; ``code`` and ``node`` only clash by name."""
    return lambda rows: spark.createDataFrame([(i, v, i and i % 3, "own", "own") for i, v in rows], VECTOR)


def random_vectors(seed, n, width=32):
    return np.random.default_rng(seed).standard_normal((n, width)).astype(np.float32)


def odd_rows(width=32):
    nan, inf = float("nan"), float("inf")
    return [(9001, None), (9002, [nan] * width), (9003, [1.0] * (width - 1) + [None]), (9004, [inf] + [0.0] * (width - 1))]


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds on whole lists of integers."""
    cut = lambda v: [[math.floor(256 * float(x)) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)]
    whole = {i: cut(v) for i, v in rows}
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda p, v: min((far(v, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        chosen = [[(pick(p, v[p])[1], v[p]) for v in whole.values()] for p in range(parts)]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v for e, v in chosen[p] if e == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [pick(p, v[p]) for p in range(parts)] for i, v in whole.items()}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("rounds", [1, 3])
def test_codes_equal_plain_rounds(vectors, rounds):
    rows = [(i * 2, v.tolist()) for i, v in enumerate(random_vectors(1, 300, 16))]
    rows += [(1000 + i, rows[3][1]) for i in range(120)]  # one vector holds a third of all rows
    table = vectors(rows + odd_rows(16)).repartition(3)
    books = vector_codes.train(table, parts=4, entries=8, rounds=rounds)
    plain, expected = plain_codes(rows, 4, 8, rounds)
    assert books.entries.tolist() == plain
    got = vector_codes.encode(table, books)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in got.collect()} == expected
    assert got.columns == ["vec_id", "embedding", "label", "node", "code", "error"]


def test_members_end_with_their_nearest_entry(vectors):
    table = vectors([(i, v.tolist()) for i, v in enumerate(random_vectors(2, 200, 16))])
    start, later = (vector_codes.train(table, parts=2, entries=4, rounds=n) for n in (0, 1))
    residents = vector_codes.place_members(table, start, "embedding").checkpoint()
    held = lambda df: [(r["part"], r["entry"], m) for r in df.collect() for m in np.frombuffer(r["members"], "<i4").reshape(-1, 8).tolist()]
    before, after = held(residents), held(vector_codes.migrate(residents, later))
    assert sorted((p, m) for p, _, m in before) == sorted((p, m) for p, _, m in after)
    assert sorted(before) != sorted(after)
    for books, members in ((start, before), (later, after)):
        assert all(vector_codes.nearest(np.array([m], float), books.entries[p])[0][0] == e for p, e, m in members)


def test_codes_of_few_equal_and_no_vectors(vectors):
    empty = vectors([(1, [1.0] * 16)]).limit(0)
    books = vector_codes.train(empty)
    assert books.text() == "" and vector_codes.encode(empty, books).count() == 0
    same = vectors([(5, [0.5] * 16), (5, [0.5] * 16), (None, [0.5] * 16), (7, [1e30] * 16)])
    got = vector_codes.encode(same, vector_codes.train(same, parts=4)).collect()
    assert [(r["vec_id"], r["error"]) for r in got] == [(5, 0), (5, 0), (None, 0), (7, 0)]


def plain_links(rows, cosine):
    """Links of every row and the smallest id it reaches, from all pairs."""
    ids, whole = [i for i, _ in rows], np.array([v for _, v in rows], dtype=np.float64)
    whole /= np.maximum(np.linalg.norm(whole, axis=1), 1e-300)[:, None]
    near = whole @ whole.T >= cosine
    np.fill_diagonal(near, False)
    group = np.array(ids)
    while True:
        lower = np.minimum(group, np.where(near, group, max(ids)).min(1))
        if (lower == group).all():
            return sorted(zip(ids, near.sum(1).tolist(), group.tolist()))
        group = lower


def copies(seed, base, n, noise):
    """Copies of a vector, each a little off."""
    rng = np.random.default_rng(seed)
    return [(base + noise * np.linalg.norm(base) * x / np.linalg.norm(x)).tolist() for x in rng.standard_normal((n, len(base)))]


@pytest.mark.parametrize("block", [1024, 16])
def test_near_vectors_equal_all_pairs(vectors, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)  # small blocks split the groups
    plain = random_vectors(3, 400).astype(np.float64)
    found = [v.tolist() for v in plain]
    for k, (n, noise) in enumerate([(1, 0.1), (1, 0.3), (60, 0.15), (40, 0.25), (30, 0.0)]):
        found += copies(k, plain[k], n, noise)
    found += [(v * 1e18).tolist() for v in plain[:2]] + [(-plain[3]).tolist()]
    rows = [(3 * i, [float(np.float32(x)) for x in v]) for i, v in enumerate(found)]
    odd = odd_rows() + [(9005, [0.0] * 32)]
    got = vector_dedup.near_vectors(vectors(rows + odd).repartition(3))
    assert sorted(map(tuple, got.collect())) == sorted(plain_links(rows, 0.95) + [(i, 0, i) for i, _ in odd])


def test_near_vectors_of_tables_with_one_row_or_none(vectors):
    assert vector_dedup.near_vectors(vectors([(1, [1.0] * 8)]).limit(0)).count() == 0
    assert [tuple(r) for r in vector_dedup.near_vectors(vectors([(4, [1.0] * 8), (4, [1.0] * 8)])).collect()] == [(4, 1, 4)] * 2


def test_estimates_are_unbiased_and_bounded():
    width, cosine = 64, 0.95
    rng = np.random.default_rng(5)
    a = rng.standard_normal((4000, width))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b = rng.standard_normal((4000, width))
    b -= (a * b).sum(1)[:, None] * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1)[:, None]
    bits, factors = np.packbits(a > 0, axis=1), np.abs(a).sum(1) / math.sqrt(width)
    bounds = np.array([vector_dedup.upper_bounds(bits[i : i + 1], factors[i : i + 1], b[i : i + 1], cosine)[0, 0] for i in range(4000)])
    spread = vector_dedup.SURE * np.sqrt((1 - factors**2) * (1 - cosine**2) / (width - 1)) / factors
    assert abs((bounds - spread).mean() - cosine) < 0.002
    assert (bounds >= cosine).mean() > 0.999
