"""Quality and toxicity on labels that the models did not see."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from revpulse.llm import jobs, quality, toxicity


def test_quality_on_unseen_labels(spark, sample_dir):
    documents, labels = spark.read.parquet(f"{sample_dir}/documents.parquet"), spark.read.parquet(f"{sample_dir}/labels.parquet")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    scored = quality.with_quality(documents, labels.where(half), F.col("source"), F.col("lang"))
    right = scored.join(labels.where(~half), "doc_id").select(((F.col("quality_of_document.posterior") >= 0.5) == (F.col("quality") == 1)).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97
    assert scored.columns == [*documents.columns, "quality_of_document"] and scored.count() == documents.count()


def test_sparse_sites_follow_the_level_above(spark):
    # Made-up evidence: a good host, a bad host, and hosts with one document each.
    rows = [("good", "p", 3.0)] * 300 + [("bad", "p", -3.0)] * 300 + [("good", "new", -3.0), ("alone", "p", 3.0)]
    shares = {(r.host, r.path): r.share for r in quality.path_shares(spark.createDataFrame(rows, "host string, path string, evidence double"), 0.0).collect()}
    assert shares["good", "p"] > 0.9 and shares["bad", "p"] < 0.1
    assert shares["good", "new"] > 0.5 > shares["bad", "p"] and 0.3 < shares["alone", "p"] < shares["good", "p"]


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "h", "p"), (3, "some words", "h", None)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = quality.with_quality(docs, labels, F.col("host"), F.col("path")).collect()
    assert len(scored) == 3 and all(0 < r.quality_of_document.posterior < 1 for r in scored)
    assert quality.with_quality(docs.limit(0), labels, F.col("host"), F.col("path")).count() == 0


def test_toxicity_learns_words_and_their_misspellings(spark):
    # Made-up texts: harmless syllables, with a made-up insult in every other text.
    def text(i):
        words = [f"{'bcdfg'[i % 5]}{'aeiou'[k % 5]}{'lmnrt'[(i + k) % 5]}o" for k in range(40)]
        return " ".join([*words[:20], "zwackelkopf" if i % 10 < 7 else "zwackelnase", *words[20:]] if i % 2 else words)
    documents = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    new = spark.createDataFrame([(1, "so ein zwakelkopf bist du"), (2, "so ein netter tag heute"), (3, ""), (4, None)], "doc_id long, text string")
    s = {r.doc_id: r.s for r in new.select("doc_id", toxicity.toxicity(F.col("text"), documents, labels).alias("s")).collect()}
    assert s[1] > 0.7 > 0.5 > s[2] and s[3] == s[4] == 0.5


def test_toxicity_without_labels(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert documents.select(toxicity.toxicity(F.col("text"), documents, labels).alias("s")).agg(F.max("s")).first()[0] < 0.01


def test_toxicity_table(spark, sample_dir):
    rows = jobs.document_toxicity(spark, sample_dir).collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert 0.2 < sum(r.held_out for r in rows) / len(rows) < 0.5


def test_samples_are_bounded_and_take_long_texts(spark):
    documents = spark.createDataFrame([(1, "a" * 50_000)] * 300 + [(i, f"text {i}") for i in range(2, 40)] + [(90, None), (91, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 1)] * 300 + [(i, i % 2, i % 2) for i in range(2, 92)], "doc_id long, quality int, toxic int")
    texts, toxic = toxicity.labelled_sample(documents, labels, per_class=10)
    assert len(texts) == len(set(texts)) == 20 and toxic.sum() == 10
    texts, toxic = toxicity.labelled_sample(documents, labels)
    assert len(texts) == 39 and "a" * toxicity.SAMPLE_CHARS in texts


def test_held_out_labels_change_no_score(spark, sample_dir, tmp_path):
    scores = []
    for kept in ("toxic", "1 - toxic"):
        root = tmp_path / kept.replace(" ", "")
        spark.read.parquet(f"{sample_dir}/documents.parquet").write.parquet(f"{root}/documents.parquet")
        held_out = "crc32(cast(doc_id as string)) % 3 = 1"
        spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr("doc_id", "quality", f"cast(if({held_out}, {kept}, toxic) as int) AS toxic").write.parquet(f"{root}/labels.parquet")
        rows = jobs.document_toxicity(spark, str(root)).collect()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
        scores.append({r.doc_id: r.score for r in rows})
    assert scores[0] == scores[1]
