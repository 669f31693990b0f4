"""SentencePiece ids, offsets and round trips against the public library."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from revpulse.llm import jobs, pieces
from revpulse.llm.byte_pairs import SLICE_CHARS

# Made-up odd texts: control tokens as text, rare white space, the space mark itself, long and composed characters.
ODD = ["", None, " ", "  a  b ", "<s> </s> <unk><0x41>", "x\u0085y \x1c\x00z", "　 a  b\n\n c\r\n", "a▁▁b", "ab" * 7000, "é" * 70 + "𝒳1½ 😀",
       "ﬁ ① ｶﾞ가 Å é ㌀ 가각 ﷺ", "​﻿ x"]


def offsets(library, text):
    return [p.end for p in library.encode(text, return_type="proto").pieces]


def test_ids_and_offsets_equal_the_library(spark):
    path = jobs.default_piece_model()
    library = SentencePieceProcessor(model_file=path)
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    out = rows.withColumn("found", pieces.encode_column(spark, rows.text, path))
    out = out.withColumn("back", pieces.decode_column(spark, out.found.ids, path))
    for r in out.withColumn("trip", pieces.round_trip_column(spark, out.text, path)).collect():
        text = r.text or ""
        assert list(r.found.ids) == library.encode(text), text
        assert list(r.found.ends) == offsets(library, text), text
        assert r.back == library.decode(library.encode(text))
        assert tuple(r.trip) == (*r.found, r.back)


def test_results_of_a_large_batch_come_in_slices():
    model = pieces.read_model(jobs.default_piece_model())
    texts = [*ODD, *["some words " * 15_000] * 8, *ODD]
    slices = list(pieces.round_trips(pieces.Pieces(model), pieces.library(model), pa.array(texts)))
    assert len(slices) > 2
    assert all(sum(len(r["decoded"]) for r in part.to_pylist()) <= SLICE_CHARS for part in slices)
    rows = [r for part in slices for r in part.to_pylist()]
    expected = [pieces.library(model).encode(t or "") for t in texts]
    assert [r["ids"] for r in rows] == expected
    assert [r["decoded"] for r in rows] == [pieces.library(model).decode(ids) for ids in expected]


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_character_maps_are_followed(rule):
    with open(jobs.default_piece_model(), "rb") as file:
        model = ModelProto.FromString(file.read())
    rules = SentencePieceNormalizer(rule_name=rule)
    model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    library, own = SentencePieceProcessor(model_proto=model.SerializeToString()), pieces.Pieces(model.SerializeToString())
    assert len(own.replaced) > 1000
    texts = [t for t in ODD if t]
    for text, ids, ends in zip(texts, *own.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert ends.tolist() == offsets(library, text), text


def test_digests_of_whole_table(spark, sample_dir, texts):
    library = SentencePieceProcessor(model_file=jobs.default_piece_model())
    rows = jobs.piece_digests(spark, sample_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = library.encode(text)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert r.covered_bytes == len(text.encode())


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(pieces.encode_column(spark, rows.text, jobs.default_piece_model())).count() == 0
