"""Ready-to-run corpus jobs: ``job(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``benchmark``, ``labels``, ``pages``, ``conversations`` and
``embeddings`` as Parquet tables. Each job reads whole tables and returns one row per document,
page, conversation or vector, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm import (byte_pairs, chat, contamination, filter_audit, near_duplicates, pieces, quality, repeated_passages, secrets, similar_vectors,
                          token_links, toxicity, warc)
from revpulse.llm.staging import Workspace


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation, its turns and learnt text as digests, read back from the formatted text."""
    out, turns = F.col("formatted"), F.col("turns")
    learnt = chat.learnt_text(out.segments)
    frame = chat.turns_of(conversations).select("conv_id", chat.formatted(turns).alias("formatted"))
    frame = frame.select("conv_id", chat.read_back(out.text).alias("turns"), learnt.alias("learnt"), F.length(out.text).cast("bigint").alias("formatted_chars"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return frame.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its own evidence of quality, the share of good documents on its source's
    pages in its language, and the posterior with the verdict."""
    found = F.col("quality_of_document")
    scored = quality.with_quality(_table(spark, root, "documents").select("doc_id", "text", "source", "lang"),
                                  _table(spark, root, "labels"), F.col("source"), F.col("lang"))
    return scored.select("doc_id", "source", "lang", found.evidence.alias("evidence"), found.share.alias("site_share"),
                         found.posterior.alias("posterior"), (found.posterior >= quality.KEEP_AT).alias("kept"))


def learnable(doc_id: Column) -> Column:
    """Whether a document's labels may be learnt from; a third of all is held out to measure on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the probability that it is toxic, learnt from labels that are not held out."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    score = toxicity.toxicity(F.col("text"), documents, labels.where(learnable(F.col("doc_id"))))
    return documents.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words inside benchmark passages, the items found, and the verdict."""
    hits = F.col("hits")
    found = contamination.contamination(F.col("text"), _table(spark, root, "benchmark"))
    return _table(spark, root, "documents").select("doc_id", found.alias("hits")).select(
        "doc_id", hits.n_words.alias("n_words"), hits.n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(hits).alias("contaminated"))


def token_digests(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document, the number and digest of its BPE token ids and the digest of the text
    that they decode to."""
    path = tokenizer_path or default_tokenizer()
    encoded = _table(spark, root, "documents").select("doc_id", byte_pairs.round_trip_column(spark, F.col("text"), path).alias("trip"))
    return encoded.select(
        "doc_id", F.expr("octet_length(trip.ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"), F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"))


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many known secret patterns it holds and where all secrets lie."""
    spans = F.col("found")
    known = ("assign", "access", "hex")
    kinds = F.transform(spans, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in known]
    return _table(spark, root, "documents").select("doc_id", secrets.secret_spans("text").alias("found")).select(
        "doc_id", *counts,
        F.sha2(_span_text(F.filter(spans, lambda s: s.kind.isin(*known))).cast("binary"), 256).alias("base_sha256"),
        _span_text(spans).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and read the archives back: per page, its payload's size
    and digest, the type of its record, and the page that a revisit refers to."""
    work = Workspace(spark, "archives")
    records = warc.read_archives(warc.write_archives(_table(spark, root, "pages").select("page_id", "url", "html"), f"{work.path}/warc", work))

    def page(identifier: str) -> Column:
        return F.regexp_extract(identifier, "<urn:page:(-?[0-9]+)>", 1).cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, how many others of its label are nearly equal to it, and its group."""
    return similar_vectors.similar_vectors(_table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the group of texts that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=4, percent=80)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats a passage found elsewhere, and a digest of the rest."""
    return repeated_passages.without_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five corpus filters remove per source, in every order, alone and after the others."""
    return filter_audit.filter_interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))


def piece_digests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per document, the number and digest of its SentencePiece ids, the bytes of the text that its
    pieces cover, and the digest of the text that they decode to."""
    path = model_path or default_piece_model()
    found = _table(spark, root, "documents").select("doc_id", pieces.round_trip_column(spark, F.col("text"), path).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"),
                        F.coalesce(F.try_element_at("found.ends", F.lit(-1)), F.lit(0)).cast("long").alias("covered_bytes"))


def linked_tokens(spark: SparkSession, root: str, byte_pair_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Per document, how its byte-level BPE tokens and its SentencePiece tokens match, and how usual
    their links are in the whole corpus."""
    return token_links.token_links(_table(spark, root, "documents"), byte_pair_path or default_tokenizer(), piece_path or default_piece_model())[1]
