"""Groups of near-copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from revpulse.llm import near_duplicates


def word_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(texts, n, percent=80):
    """doc_id -> (set size, smallest document reached), by comparing all pairs that share a shingle."""
    sets = {d: word_set(t, n) for d, t in texts.items()}
    root, holders, seen = {d: d for d in texts}, {}, set()

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for d in sorted(texts):
        for s in sets[d]:
            holders.setdefault(s, []).append(d)
    for same in holders.values():
        for i, a in enumerate(same):
            for b in same[:i]:
                if (a, b) not in seen and find(a) != find(b):
                    seen.add((a, b))
                    both = len(sets[a] & sets[b])
                    if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        x, y = sorted((find(a), find(b)))
                        root[y] = x
    return {d: (len(sets[d]), find(d)) for d in texts}


def check(spark, texts, n):
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.near_duplicates(frame, words=n).collect()
    want = groups(texts, n)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    return want


def test_small_table(spark, texts):
    want = check(spark, texts, 4)
    assert any(d != root for d, (_, root) in want.items())


def test_made_up_copies(spark, monkeypatch):
    # Made-up texts: a large group of copies with a few changed words each, chains, exact copies,
    # short texts, and texts without words; blocks are kept small so that the group is split.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(90)]
    texts = {}
    for d in range(120):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(90)] = f"x{rng.randrange(10**6)}"
        texts[1000 - d] = " ".join(words)
    texts |= {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one\ntwo", 6: "one two three", 7: texts[900].upper(), 8: "é one", 9: "É one"}
    check(spark, texts, 5)


def test_made_up_clusters_in_one_family(spark, monkeypatch):
    # Made-up texts: every third word run is common to all, so bands may join clusters that are
    # no near-copies; a chain of texts links documents that blocks and hubs do not bring together.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    monkeypatch.setattr(near_duplicates, "BAND_ROWS", 1)
    rng = random.Random(5)
    chain = [f"c{i}" for i in range(300)]
    texts = {rng.randrange(10**9): " ".join(chain[6 * k:6 * k + 100]) for k in range(33)}
    for cluster in range(6):
        words = [f"c{i}" for i in range(60)] + [f"k{cluster}_{i}" for i in range(60)]
        for copy in range(7):
            texts[rng.randrange(10**9)] = " ".join(words + [f"e{copy}"])
    want = check(spark, texts, 5)
    assert len({root for _, root in want.values()}) == 7


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
