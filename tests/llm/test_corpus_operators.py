"""Operators that compare documents, against brute force on small tables with odd rows."""

import hashlib
import random
import re

import xxhash
from corpus_tables import documents
from edgeworks.llm import fingerprints, mixing, repeated_windows, simhash_dedup

WORD = re.compile("[^\x20\x09-\x0D]+")


def passages(seed, n):
    rng = random.Random(seed)
    shared = [" ".join(f"w{rng.randint(0, 500)}" for _ in range(30)) for _ in range(4)]
    rows = []
    for i in range(n):
        own = " ".join(f"w{rng.randint(0, 500)}" for _ in range(rng.randint(0, 60)))
        rows.append((i * 3, f"{own}\n{rng.choice(shared)}  {own[: len(own) // 2]}" if i % 3 else own))
    return rows + [(n * 3, None), (n * 3 + 1, ""), (n * 3 + 2, "a b c " * 30), (n * 3 + 3, rows[1][1]), (n * 3 + 4, "z " * 50)]


def test_repeated_windows_equal_brute_force(documents):
    rows = passages(1, 60)
    first, expected = {}, []
    for i, x in rows:
        found = WORD.findall(x or "")
        for a in range(len(found) - 19):
            first.setdefault(tuple(found[a : a + 20]), (i, a))
    for i, x in rows:
        found, gone = WORD.findall(x or ""), set()
        for a in range(len(found) - 19):
            if first[tuple(found[a : a + 20])] < (i, a):
                gone.update(range(a, a + 20))
        expected.append((i, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)))
    assert sorted(map(tuple, repeated_windows.remove_repeats(documents(rows)).collect())) == sorted(expected)


def test_repeated_windows_of_an_empty_table(documents):
    assert repeated_windows.remove_repeats(documents([(1, "a")]).limit(0)).count() == 0


def brute_votes(text):
    votes, total = [0] * 64, 0
    for word in filter(None, re.split("[\x20\x09-\x0D]+", text)):
        weight, bits = min(max(len(word) - 4, 1), 10) ** 2, xxhash.xxh64_intdigest(word.encode(), 42)
        total += weight
        votes = [v + weight * (bits >> b & 1) for b, v in enumerate(votes)]
    return sum(1 << b for b, v in enumerate(votes) if 2 * v > total)


def test_fingerprints_and_likeness_equal_brute_force(documents):
    rows = passages(5, 300) + [(2000, "é中🙂 " * 9), (2001, "q"), (2002, "long " * 20_000)]
    rows.sort()
    texts = [x or "" for _, x in rows]
    alike = lambda a, b: 1 - bin(a ^ b).count("1") / 64
    expected = {}
    for k, (i, _) in enumerate(rows):
        text, following = texts[k], texts[(k + 1) % len(rows)]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, other, after = map(brute_votes, (text, edited, following))
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected[i] = (len(text), digest, own, other, alike(own, other), alike(own, after))
    found = fingerprints.compare_with_edit(documents(rows).repartition(3)).collect()
    unsigned = lambda x: x % (1 << 64)
    got = {
        r["doc_id"]: (
            r["n_chars"], r["edited_sha256"], unsigned(r["fingerprint"]), unsigned(r["edited_fingerprint"]), r["near_edited"], r["near_next"],
        )
        for r in found
    }
    assert len(found) == len(rows) and got == expected


def brute_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(lowered)
    runs = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(documents):
    rng = random.Random(7)
    rows = passages(2, 40)
    base = " ".join(f"v{i}" for i in range(400)).split()
    for k in range(30):  # a chain of small edits
        base[rng.randrange(400)] = f"e{k}"
        rows.append((1000 + k, " ".join(base)))
    prints = {i: brute_fingerprint(x) for i, x in rows}
    parent = {i: i for i in prints}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= 2:
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash_dedup.near_duplicates(documents(rows)).collect()}
    assert got == {i: (prints[i], top(i)) for i in prints}
    kept = simhash_dedup.keep_one_of_each(documents(rows + [rows[0], (None, "x")]))
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in kept.collect()) == sorted({top(i) for i in prints} | {-1})


def test_different_documents_with_the_same_id_stay(documents):
    one, two, three = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, one), (1, two), (2, one), (2, three), (2, three), (None, two), (None, "of its own")]
    kept = simhash_dedup.keep_one_of_each(documents(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "of its own"), (1, one), (1, two), (2, three)]


def test_masks_cover_every_pair_of_bits():
    masks = simhash_dedup.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_edited_texts_and_similar_fingerprints(documents):
    rows = passages(3, 300)
    found = fingerprints.compare_with_edit(documents(rows)).cache()
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(rows)
    for (i, x), (_, y) in zip(rows, rows[1:] + rows[:1]):
        x, y = x or "", y or ""
        half = len(x) // 2
        assert got[i]["edited_sha256"] == hashlib.sha256((x[: len(x) - half] + y[:half]).encode()).hexdigest()
        assert got[i]["n_chars"] == len(x)
    prints = [r["fingerprint"] % (1 << 64) for r in got.values()]
    counts = fingerprints.count_similar(found, found["doc_id"] % 20 == 0)
    for row in counts.collect():
        asked = row["fingerprint"] % (1 << 64)
        assert row["n_similar"] == sum(bin(asked ^ p).count("1") <= 3 for p in prints)
    assert fingerprints.compare_with_edit(documents([(5, "ab cd")])).first()["near_next"] == 1.0
    assert fingerprints.compare_with_edit(documents([(5, "x")]).limit(0)).count() == 0


def test_mix_meets_targets_and_limits(documents):
    rng = random.Random(9)
    names = ["a", "b", "c", None]
    size = {"a": 40, "b": 4, "c": 200, None: 300}
    rows = [(i, "w " * (rng.randint(1, 2) * size[names[i % 4]] // 4)) for i in range(800)] + [(801, None)]
    docs = documents(rows, source=lambda i: names[i % 4])
    found = mixing.mixed_sizes(docs).collect()
    total, target, taken, sizes = sum(r["size"] for r in found), {}, {}, {}
    for r in found:
        name = names[r["doc_id"] % 4]
        target[name], sizes[name] = r["target"], r["source_size"]
        taken[name] = taken.get(name, 0) + r["taken"]
        assert r["taken"] <= 3 * r["size"]
    # Weights 5, 2, 1 and 5 again; "a" and "b" are small and stop at three times their size.
    assert target["a"] == 3 * sizes["a"] and target["b"] == 3 * sizes["b"]
    assert abs(sum(target.values()) - total) < 1e-6 * total and abs(target[None] - 5 * target["c"]) < 1
    assert all(abs(taken[n] - target[n]) <= 0.02 * target[n] for n in names)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"] or "")) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0
