"""Repeated passages against a table of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revpulse.llm import repeated_passages


def expected(texts, length=400):
    """doc_id -> (bytes, removed, spans, digest of the rest)."""
    raw = {d: (t or "").encode() for d, t in texts.items()}
    seen = Counter(hash(b[i:i + length]) for b in raw.values() for i in range(len(b) - length + 1))
    for d, b in raw.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[hash(b[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield d, (len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest())


def check(spark, texts):
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest())
           for r in repeated_passages.without_repeats(frame).collect()}
    assert got == dict(expected(texts))
    return got


def test_small_table(spark, texts):
    chosen = {d: t for d, t in texts.items() if len(t or "") < 6000}
    assert any(removed for _, removed, _, _ in check(spark, chosen).values())


@pytest.mark.parametrize("crowd", [1, 6, 1000])
def test_made_up_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    # Made-up texts: passages near the limit in differing surroundings, periodic texts, a passage
    # twice in one text, exact copies, and empty ones.
    rng = random.Random(5)
    def noise(n):
        return "".join(rng.choice("abé ") for _ in range(n))
    passages = [noise(n) for n in (330, 345, 360, 500, 900, 395)]
    texts = {d: noise(rng.randrange(60)) + rng.choice(passages) + noise(rng.randrange(500)) for d in range(80)}
    texts |= {100: passages[3] + "x" + passages[3], 101: "=" * 700, 102: "=" * 399, 103: "Der " * 300, 104: "Der " * 120, 105: None, 106: "", 107: texts[1],
              108: passages[4][:450] + "q" + passages[4][451:]}
    check(spark, texts)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(max_size=60).map(lambda b: bytes(x % 2 for x in b)), max_size=12))
def test_deep_shallow_order(strings):
    assert [strings[i] for i in repeated_passages.deep_shallow(strings)] == sorted(strings)


def test_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
