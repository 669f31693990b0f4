"""Document quality from the text itself and from the site that it comes from.

A linear classifier over text statistics gives each document's evidence as log odds. Sites tell
more: a page of a host whose pages are mostly good is likely good itself. The share of good
documents is estimated for all documents, for each host and for each path of a host, every
level shrunk towards the one above (empirical Bayes): a level's estimate counts the level above
as so many extra documents, and that number follows from how much the levels below really
differ. A document's posterior joins its own evidence with its path's share.

Null and empty texts have the statistics of no words. A missing host or path counts as one of
its own, the empty name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.llm.staging import Workspace

#: Labelled documents that the classifier is fitted on at most, chosen by hash, and the characters read of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 5000, 20_000
#: Documents with a smaller posterior are rejected.
KEEP_AT = 0.5
#: A level never counts as fewer or more extra documents than these.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1e6
STATISTICS = ("letters", "capitals", "digits", "spaces", "stops", "shouts", "bars", "symbols", "non-ASCII", "lines",
              "distinct words", "repeated neighbours", "word length", "length")
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b".,;:'\"()-", b"!?", b"|",
           b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256)), b"\n"]
CLASS_OF = np.zeros((256, len(CLASSES)))
for column, members in enumerate(CLASSES):
    CLASS_OF[np.frombuffer(members, dtype=np.uint8), column] = 1


def statistics(text: str) -> np.ndarray:
    """Shares of character classes, variety of words, and mean lengths."""
    raw = text.encode()
    words = raw.split()
    shares = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ CLASS_OF / max(len(raw), 1)
    n = max(len(words), 1)
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    return np.concatenate([np.sqrt(shares), [len(set(words)) / n**0.9, again, np.log1p(len(raw) / n), np.log1p(len(raw))]])


def passages(documents: DataFrame, chosen: DataFrame, characters: int) -> DataFrame:
    """``chosen``, a bounded number of rows with distinct ids, each with the text of its document; of
    a text longer than ``characters``, a passage at a place given by the id. Documents that repeat an
    id give one text."""
    room = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    passage = F.substring("text", (F.pmod(F.xxhash64("doc_id"), room) + 1).cast("int"), F.lit(characters))
    one = documents.select("doc_id", passage.alias("text")).join(F.broadcast(chosen), "doc_id")
    return one.groupBy(*chosen.columns).agg(F.min("text").alias("text"))


def fit_evidence(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Centre, scale and weights of the statistics, and the log odds of good among the labels.
    Without labels of both kinds every document's evidence is 0."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = passages(documents, chosen, SAMPLE_CHARS).collect()
    good = np.array([r.quality for r in rows], dtype=float)
    width = len(STATISTICS)
    if len(set(good.tolist())) < 2:
        return np.zeros(width), np.ones(width), np.zeros(width + 1), 0.0
    x = np.stack([statistics(r.text or "") for r in rows])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    weights, prior = np.zeros(width + 1), np.full(width + 1, 0.5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + np.diag(prior), x.T @ (p - good) + prior * weights)
    return centre, scale, weights, float(np.log(good.mean() / (1 - good.mean())))


def evidence_scorer(model: Broadcast):
    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centre, scale, weights, base = model.value
        for texts in batches:
            x = np.array([statistics(t.as_py() or "") for t in texts]).reshape(-1, len(centre))
            yield pa.array(np.clip((x - centre) / scale @ weights[:-1] + weights[-1] - base, -12, 12), pa.float64())

    return evidence


def extra_documents(shares: DataFrame) -> float:
    """How many documents the level above counts as, by moments. ``shares`` has a row for each
    group: its documents ``n``, the good among them ``good``, and its parent's share ``above``."""
    r = shares.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("above") * (1 - F.col("above"))).alias("spread"),
                   F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("above")) ** 2).alias("between"),
                   F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    if not r.n or r.spread <= 0:
        return LEAST_WEIGHT
    within = r.spread / r.n
    # The squared distances hold a share of sampling noise for each group; the rest is real.
    real = max(r.between - r.groups * within, 0.0) / max(r.n - r.squares / r.n, 1.0)
    return float(np.clip(within / real - 1 if real > 0 else MOST_WEIGHT, LEAST_WEIGHT, MOST_WEIGHT))


def path_shares(evidence: DataFrame, base: float) -> DataFrame:
    """The shrunken share of good documents for each (host, path) of ``evidence``, which has a row
    for each document: host, path and its own log odds. Documents are summed by path first."""
    chance = 1 / (1 + F.exp(-(F.col("evidence") + base)))
    work = Workspace(evidence.sparkSession, "quality")
    paths = work.stage(evidence.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good")))
    hosts = work.stage(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = hosts.withColumn("above", F.lit(float(total)))
    weight = extra_documents(hosts)
    share = (F.col("good") + weight * F.col("above")) / (F.col("n") + weight)
    paths = paths.join(hosts.select("host", share.alias("above")), "host")
    weight = extra_documents(paths)
    return work.stage(paths.select("host", "path", ((F.col("good") + weight * F.col("above")) / (F.col("n") + weight)).alias("share")))


def with_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """The documents, all columns kept, with a struct ``quality_of_document``, which replaces a column
    of that name: the document's own
    ``evidence``, its path's ``share`` of good documents and the ``posterior`` chance."""
    spark = documents.sparkSession
    model = fit_evidence(documents, labels)
    score = evidence_scorer(spark.sparkContext.broadcast(model))
    name = {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))}
    shares = path_shares(documents.select(*[c.alias(n) for n, c in name.items()], score("text").alias("evidence")), model[3])
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "quality_of_document"]).alias("document"), *[c.alias(n) for n, c in name.items()], score("text").alias("evidence"))
    odds = F.col("evidence") + F.log(F.col("share") / (1 - F.col("share")))
    return keyed.join(shares, ["host", "path"]).select(
        "document.*", F.struct("evidence", "share", (1 / (1 + F.exp(-odds))).alias("posterior")).alias("quality_of_document"))
