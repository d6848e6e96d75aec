"""Columns that the corpus queries derive from their operators, against a plain computation."""

import hashlib
import re
import zlib

import pytest
from corpus_tables import corpus

from edgeworks.llm import queries

PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def texts(spark, corpus):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()}


def test_secret_counts_and_digest(spark, corpus, texts):
    found = {r["doc_id"]: r for r in queries.secret_spans(spark, corpus).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
            hits = [m for m in re.finditer(pattern, text) if len(m[group]) >= least]
            assert found[i][f"n_{kind}"] == len(hits)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in hits]
        plain = [x for *_, x in sorted(spans)]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert set(plain) <= set(found[i]["spans"].split(",")) | {""}


def test_held_out_documents_follow_the_id(spark, corpus, texts):
    found = queries.languages(spark, corpus).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}


def test_fingerprints_are_sixteen_hex_digits(spark, corpus, texts):
    found = queries.near_duplicate_groups(spark, corpus).collect()
    assert len(found) == len(texts) and all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in found)
