"""The whole pipeline over the small corpus."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from revpulse.llm.jobs import default_tokenizer


def test_stages_keep_clean_documents_and_change_the_rest(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sample_dir}/labels.parquet").collect()}
    library, kept = Tokenizer.from_file(default_tokenizer()), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sample_dir).persist()
        kept.append(docs.count())
        if name == "quality classifier":
            left = {r.doc_id for r in docs.select("doc_id").collect()}
            assert sum((d in left) == (q == 1) for d, q in labels.items()) > 0.97 * len(labels)
        if name == "secret scan":
            texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
            assert any("[secret]" in t for t, _ in texts.values()) and all(len(t) == n for t, n in texts.values())
    assert 1000 > kept[0] > kept[1] > kept[2] == kept[3] == kept[4] > 600
    for r in docs.collect():
        assert r.round_trip and np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode(texts[r.doc_id][0], add_special_tokens=False).ids


def test_run_and_empty_corpus(spark, sample_dir):
    empty = spark.read.parquet(f"{sample_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, sample_dir)
    assert empty.count() == 0


def test_columns_of_any_name_are_kept(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").where("doc_id % 7 = 0")
    names = ["quality_of_document", "hits", "spans", "row", "host", "a.b"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        clashing = docs.select("*", *[docs.doc_id.alias(n) for n in names])
        out = stage(spark, clashing, sample_dir)
        assert out.columns == clashing.columns
        assert all(r[n] == r.doc_id for r in out.collect() for n in names)
