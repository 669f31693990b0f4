"""BPE against the public tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from revpulse.llm import byte_pairs, jobs

# Made-up odd texts: special-token strings, rare white space, long words, mixed scripts.
ODD = ["", None, " ", "a<|endoftext|> b<|endoftext|>", "x\u0085y \x1c z", "　 a  b\n\n c", "=" * 900, "ab" * 700,
       "'S it's we'll", "é" * 70 + "𝒳1½", "<|endof", "​﻿ x"]


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_ids_equal_the_library_and_texts_come_back(spark):
    path = jobs.default_tokenizer()
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    out = rows.withColumn("ids", byte_pairs.encode_column(spark, rows.text, path))
    out = out.withColumn("back", byte_pairs.decode_column(spark, out.ids, path))
    out = out.withColumn("trip", byte_pairs.round_trip_column(spark, out.text, path)).collect()
    for r in out:
        assert bytes(r.ids) == packed(library.encode(r.text or "", add_special_tokens=False).ids), r.text
        assert r.back == (r.text or "")
        assert tuple(r.trip) == (r.ids, r.back)


def test_results_of_a_large_batch_come_in_slices():
    path = jobs.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        known = byte_pairs.Vocabulary(file.read())
    texts = [*ODD, *["some words " * 15_000] * 8, *ODD]
    slices = list(known.round_trips(pa.array(texts)))
    assert len(slices) > 2
    assert all(sum(len(r["decoded"]) for r in part.to_pylist()) <= byte_pairs.SLICE_CHARS for part in slices)
    rows = [r for part in slices for r in part.to_pylist()]
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert [r["ids"] for r in rows] == known.encode([t or "" for t in texts])


def test_digests_of_whole_table(spark, sample_dir, texts):
    library = Tokenizer.from_file(jobs.default_tokenizer())
    for r in jobs.token_digests(spark, sample_dir).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed(ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    for column in (byte_pairs.encode_column, byte_pairs.round_trip_column):
        assert rows.select(column(spark, rows.text, jobs.default_tokenizer())).collect() == []
