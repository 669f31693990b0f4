"""Contamination against a word-by-word comparison."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from revpulse.llm import contamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    patterns = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            patterns.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    sizes = {len(p) for p in patterns}
    for doc, text in texts.items():
        w, hit, ids = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := patterns.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    ids |= found
        yield doc, (len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w))


def test_whole_table(spark, sample_dir, texts):
    items = spark.read.parquet(f"{sample_dir}/benchmark.parquet").select("item_id", "text").collect()
    got = {r.doc_id: r for r in jobs.contaminated_documents(spark, sample_dir).collect()}
    hits = 0
    for doc, (n, n_hit, ids, verdict) in expected(texts, items):
        r = got.pop(doc)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, n_hit, len(ids), verdict)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
        hits += verdict
    assert not got and hits


def test_odd_rows_and_several_blocks(spark):
    # Made-up items: repeated ids and texts, short ones, null and wordless ones.
    items = [(1, "Ä tiny item"), (2, "ä TINY, item!"), (2, "other words"), (3, None), (None, "plain"), (4, "..."), (5, "words")]
    docs = {1: "so: Ä tiny\n item. Other-words", 2: None, 3: "", 4: "plain text", 5: "ä tiny item " * 3 + "x " * 500}
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    want = dict(expected(docs, [i for i in items if i[0] is not None]))
    for block_bytes in (10**6, 8):
        hits = contamination.contamination(F.col("text"), bench, block_bytes)
        for r in frame.select("doc_id", "text", hits.alias("h")).withColumn("c", contamination.is_contaminated(F.col("h"))).collect():
            assert (r.h.n_words, r.h.n_hit, r.h["items"], r.c) == want[r.doc_id], (block_bytes, r)
            if r.doc_id == 1:
                assert [r.text[s.start:s.end] for s in r.h.spans] == ["Ä tiny\n item. Other-words"]
    empty = bench.limit(0)
    assert frame.select(contamination.contamination(F.col("text"), empty).alias("h")).where("h.n_hit > 0").count() == 0


def test_repeated_words_in_any_division(monkeypatch):
    # Made-up texts of few different words, so that windows overlap and repeat in every way.
    monkeypatch.setattr(contamination, "PART_WORDS", 16)
    rng = random.Random(5)
    hits = 0
    for _ in range(150):
        common = [rng.choice("aabé") for _ in range(60)]

        def text():
            start = rng.randrange(50)
            return " ".join(common[start:start + rng.randrange(30)] + [rng.choice("abc") for _ in range(rng.randrange(12))])

        items = [(str(i), text()) for i in range(4)]
        docs = {i: text() for i in range(5)}
        want = [w[:3] for _, w in expected(docs, items)]
        parts = tuple((i, p) for i, t in items for p in contamination.parts(t))
        batches = [pa.array(list(docs.values())[:2]), pa.array(list(docs.values())[2:])]
        for found in (contamination.scan(iter(batches), parts), contamination.scan_in_passes(iter(batches), [parts[:2], parts[2:]])):
            assert [(h["n_words"], h["n_hit"], h["items"]) for b in found for h in b.to_pylist()] == want
        hits += sum(bool(w[1]) for w in want)
    assert hits > 100


def test_large_benchmark_fits_a_worker(monkeypatch):
    # Invented words; a tenth of a megabyte stands for a full block.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(5000)]
    block = tuple((str(i), " ".join(rng.choices(words, k=80))) for i in range(200))
    tracemalloc.start()
    known = contamination.Passages(block)
    taken = tracemalloc.get_traced_memory()[0] + known.machine.get_stats()["total_size"]
    tracemalloc.stop()
    assert taken / sum(len(t) for _, t in block) * contamination.BLOCK_BYTES < 500e6

    built = []
    monkeypatch.setattr(contamination, "Passages", lambda b: built.append(b) or known)
    batches = [pa.array([block[i][1]]) for i in range(5)]
    list(contamination.scan_in_passes(iter(batches), [block[:100], block[100:]]))
    assert built == [block[:100], block[100:]]
