"""Secret spans against a plain statement of the known patterns, and entropy by definition."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revpulse.llm import jobs, secrets

RULES = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
         ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]+"), 0, 32)]


def base_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, rule, group, least) in enumerate(RULES)
             for m in rule.finditer(text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_known_patterns_in_whole_table(spark, sample_dir, texts):
    for r in jobs.document_secrets(spark, sample_dir).collect():
        expected = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(expected)
        assert set(expected) <= set(r.spans.split(","))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "=", ":", " ", "secret", "api_key", "AKIA", "ABCD1234", "0123456789abcdef", "é", '"', "a.b", "\n", "K"]), max_size=14))
def test_known_patterns_in_made_up_texts(parts):
    text = "".join(parts)
    found = [f"{k}:{a}:{b}" for k, a, b in secrets.find_secrets(text) if not k.startswith("entropy")]
    assert found == base_spans(text)


@settings(max_examples=100, deadline=None)
@given(st.text("ab1Z", min_size=20, max_size=60))
def test_incremental_entropy_is_the_definition(text):
    def entropy(w):
        return -sum(n / len(w) * math.log2(n / len(w)) for n in Counter(w).values())
    expected = max(entropy(text[i:i + 20]) for i in range(len(text) - 19))
    assert abs(secrets.window_entropy(text) - expected) < 1e-9


def test_random_strings_are_found_and_allowed_ones_left():
    # Made-up key material and harmless look-alikes.
    random_key = "q8Zr4LmX2vTb9KdW7nYc3"
    assert [s[0] for s in secrets.find_secrets(f"é {random_key} end")] == ["entropy_text"]
    assert secrets.find_secrets(f"é {random_key} end")[0][1:] == (2, 2 + len(random_key))
    for text in ("well-known-and-often-joined-words", "=" * 50, "xy" * 30, "2024-01-01-2024-12-31", "123e4567-e89b-12d3-a456-426614174000",
                 "Donaudampfschifffahrtsgesellschaft", "", None):
        assert secrets.find_secrets(text) == []


def test_letters_and_digits_alone_decide_nothing():
    # Made-up keys without a digit, one of them at the end of a path, and harmless names and paths.
    for text in ("kQzXvBnMwErTyUiOpAsD", "com/files/shared/among/all/readers/kQzXvBnMwErTyUiOpAsD"):
        assert secrets.find_secrets(text) == [("entropy_text", 0, len(text))]
    for text in ("com/en/articles/2024/how-to-bake-bread", "CompatibleCuratorCacheBridge", "getElementsByTagNameFromXMLDocument",
                 "shop/buy-iPhone-covers_2025/black", "MAX_RETRY_COUNT_FOR_DOWNLOADS"):
        assert secrets.find_secrets(text) == []


def test_masking(spark):
    rows = spark.createDataFrame([("é token=abcdefgh1 x AKIAABCDEFGH1234",), ("plain",), (None,), ("",)], "text string")
    out = rows.select("text", secrets.secret_spans("text").alias("s")).select(secrets.mask_spans(F.col("text"), F.col("s")).alias("m"))
    assert [r.m for r in out.collect()] == ["é [secret] x [secret]", "plain", None, ""]


def test_offsets_in_a_long_text_count_characters():
    key = "kQ7zXvB2nMwE9rTyU4iO"  # made up for the test
    text = f"é {key} 한 " * 20_000
    spans = [s for s in secrets.find_secrets(text) if s[0] == "entropy_text"]
    assert len(spans) == 20_000 and all(text[a:b] == key for _, a, b in spans)
