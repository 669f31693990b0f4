"""Links between two tokenizers against a plain count of every pair."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revpulse.llm import byte_pairs, jobs, token_links

# Made-up odd texts: control tokens as text, the mark that stands for a space, bytes without a piece, and copies.
ODD = [None, "", " ", "a▁b", "<|endoftext|> </s><0x41>", "internationalisation antidisestablishmentarianism", "ünïcödé 𝒳 한국어 \x00\x01", "same text", "same text",
       "  a   b\n\n\tc", "é" * 300, "=" * 2000 + " -" * 50]


def plain_links(texts):
    """Per text what the operator returns, by counting in plain Python."""
    a = Tokenizer.from_file(jobs.default_tokenizer())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=jobs.default_piece_model())
    byte_of = {s: i for i, s in enumerate(byte_pairs.byte_symbols())}
    bytes_a = {i: bytes(byte_of.get(c, 0) for c in t) for t, i in a.get_vocab().items()}
    bytes_b = {i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())}
    groups_of, totals = [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and any(b"".join(of[i] for i in side) != (" " + text).encode() for of, side in zip((bytes_a, bytes_b), ids)):
            ids = [], []
        ends = []
        for of, side in zip((bytes_a, bytes_b), ids):
            at, places = 0, []
            for i in side:
                at += len(of[i])
                places.append(at)
            ends.append(places)
        groups, cuts = defaultdict(lambda: ([], [])), sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            k = 0
            for i, end in zip(ids[side], ends[side]):
                while cuts[k] < end:
                    k += 1
                groups[k][side].append(i)
        groups_of.append((ids, [groups[k] for k in sorted(groups)]))
        totals.update({pair for g in groups.values() for pair in product(*g)})
    best = defaultdict(int)
    for (i, _), n in totals.items():
        best[i] = max(best[i], n)
    for ids, groups in groups_of:
        links = [pair for g in groups for pair in product(*g)]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (len(ids[0]), len(ids[1]), len(groups), len(links), sum(totals[p] == best[p[0]] for p in links), sum(totals[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_odd_texts_in_small_shards(spark, monkeypatch):
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, slot int").repartition(3)
    paths = jobs.default_tokenizer(), jobs.default_piece_model()
    _, found = token_links.token_links(documents, *paths)
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in found.collect()}
    assert got == dict(enumerate(plain_links(ODD)))
    pairs, nothing = token_links.token_links(documents.limit(0), *paths)
    assert pairs.count() == nothing.count() == 0


def test_links_held_in_parts_are_equal(monkeypatch):
    known = token_links.Tokenizers(byte_pairs.read_definition(None, jobs.default_tokenizer()), token_links.read_model(jobs.default_piece_model()))
    ids = token_links.pa.array(range(len(ODD)))
    whole = token_links.link_shard(ids, ODD, known)
    monkeypatch.setattr(token_links, "HELD_LINKS", 7)
    assert token_links.link_shard(ids, ODD, known).column("documents").equals(whole.column("documents"))


def test_a_task_reads_few_shards_at_once(spark, monkeypatch):
    folders, stage = [], token_links.Workspace.stage

    def remember(work, *args):
        folders.append(work.path)
        return stage(work, *args)

    monkeypatch.setattr(token_links.Workspace, "stage", remember)
    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # a shard for each document
    try:
        token_links.token_links(spark.range(20).selectExpr("id AS doc_id", "'some text' AS text").coalesce(1), jobs.default_tokenizer(), jobs.default_piece_model())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    file, = Path(folders[0].removeprefix("file:"), "0").glob("*.parquet")
    shards = pq.ParquetFile(file).metadata
    assert shards.num_rows == 20
    assert max(shards.row_group(i).num_rows for i in range(shards.num_row_groups)) <= token_links.SHARDS_AT_ONCE


def test_whole_table(spark, sample_dir, texts):
    ids = sorted(texts)
    want = dict(zip(ids, plain_links([texts[i] for i in ids])))
    assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in jobs.linked_tokens(spark, sample_dir).collect()} == want
