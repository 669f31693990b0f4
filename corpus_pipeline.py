"""The training-corpus pipeline: from raw documents to token ids, one stage after another.

``STAGES`` lists (name, function). Each function takes the session, the documents that the stage
before kept, and the folder of the other tables; each result is written before the next stage
reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm import byte_pairs, contamination, near_duplicates, quality, secrets
from revpulse.llm.jobs import default_tokenizer
from revpulse.llm.staging import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely bad than good, by their text and their source."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    scored = quality.with_quality(rows, spark.read.parquet(f"{root}/labels.parquet"), F.col("source"), F.col("lang"))
    return scored.where(F.col("quality_of_document.posterior") >= quality.KEEP_AT).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop every near-copy but the one with the smallest id."""
    copies = near_duplicates.near_duplicates(docs.select("doc_id", "text")).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of the benchmark."""
    hits = contamination.contamination(F.col("text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    found = docs.select(F.struct("*").alias("row"), hits.alias("hits"))
    return found.where(~contamination.is_contaminated(F.col("hits"))).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in texts by a mask; the documents stay, with their new lengths."""
    found = docs.select(F.struct("*").alias("row"), secrets.secret_spans("text").alias("spans"))
    text = secrets.mask_spans(F.col("row.text"), F.col("spans"))
    length = F.when(F.size("spans") > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    new = {"text": text, "n_chars": length}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers, after a
    check that they decode to the text."""
    trip = byte_pairs.round_trip_column(spark, F.col("text"), default_tokenizer())
    same = F.col("trip.decoded") == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "source", "lang", "text", trip.alias("trip")).select(
        "doc_id", "source", "lang", F.expr("octet_length(trip.ids) div 4").alias("n_tokens"), "trip.ids", same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each written to the shared checkpoint folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = work.stage(stage(spark, docs, root))
    return docs
