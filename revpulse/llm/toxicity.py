"""Toxicity scores from averaged subword embeddings.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling that was
never seen shares most of its vector with the known word. A passage's vector is the mean over
its words, and a linear softmax reads it. Embeddings and softmax are trained together with
numpy on a bounded sample of labelled documents. A document is judged by its worst passage: a
few hostile words must not drown in a long text. A last step maps that passage's margin to a
probability, fitted on labelled documents that the embeddings were not trained on.

Null and empty texts get the share of toxic documents among the calibration rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.llm.quality import passages

BUCKETS, DIMENSIONS = 1 << 17, 4
NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 3
#: Labelled documents of each class that are learnt from at most, and the characters read of each.
SAMPLE_PER_CLASS, SAMPLE_CHARS = 2000, 10_000
#: Words in fewer sample documents are passed over in training: they would be learnt by heart.
LEAST_DOCUMENTS = 4
STEPS, RATE = 50, 0.08
REMEMBERED_WORDS = 150_000
#: Letters, digits and non-ASCII bytes make words; the rest separates them.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(WORD_BYTES).split()


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in a row, with the word that each belongs to. Words count
    with a mark at either end; n-grams are taken over bytes."""
    raw = np.frombuffer(b"".join(b"<%s>" % w for w in words), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    grams, owners = [], []
    for n in NGRAMS:
        if len(raw) < n:
            continue
        code = np.zeros(len(raw) - n + 1, dtype=np.uint64)
        for k in range(n):
            code = code * np.uint64(0x9E3779B97F4A7C15 | 1) + raw[k:len(raw) - n + 1 + k] + np.uint64(n)
        same = owner[:len(code)] == owner[n - 1:]
        grams.append(((code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 17))[same].astype(np.int64))
        owners.append(owner[:len(code)][same])
    return np.concatenate(grams), np.concatenate(owners)


def sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of ``values`` for each of ``n`` owners."""
    return np.stack([np.bincount(owner, v, n) for v in values.T], axis=1)


def means(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return sums(values, owner, n) / np.maximum(np.bincount(owner, minlength=n), 1)[:, None]


class Passages:
    """Documents cut into passages, as arrays: passage -> words -> n-grams."""

    def __init__(self, texts: list[str]):
        known: dict[bytes, int] = {}
        word, passage, self.document, n = [], [], [], 0
        for d, text in enumerate(texts):
            ids = [known.setdefault(w, len(known)) for w in split_words(text)]
            for i in range(0, len(ids), PASSAGE_WORDS):
                part = ids[i:i + PASSAGE_WORDS]
                word += part
                passage += [n] * len(part)
                self.document.append(d)
                n += 1
        word, passage = np.array(word, dtype=np.int64), np.array(passage, dtype=np.int64)
        self.n, self.document = n, np.array(self.document, dtype=np.int64)
        self.size = np.maximum(np.bincount(passage, minlength=n), 1)
        pairs = np.unique(word * len(texts) + self.document[passage])
        common = np.bincount(pairs // len(texts), minlength=len(known)) >= LEAST_DOCUMENTS
        self.n_words = int(common.sum())
        self.word, self.passage = (np.cumsum(common) - 1)[word[common[word]]], passage[common[word]]
        self.gram, self.gram_word = subwords([w for w, c in zip(known, common.tolist()) if c])


def train(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Weight of every n-gram bucket for the toxic class: its embedding times the softmax.

    A toxic document says only that some passage is toxic, so after a start on all passages
    each such document is represented by the passages that look worst so far."""
    p = Passages(texts)
    rng = np.random.default_rng(7)
    table = rng.normal(0, 1e-3, (BUCKETS, DIMENSIONS))
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    truth = toxic[p.document].astype(int)
    grams_in = np.maximum(np.bincount(p.gram_word, minlength=p.n_words), 1)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (table, softmax, bias)]
    weight = np.ones(p.n)
    for step in range(1, STEPS + 1):
        word_vectors = means(table[p.gram], p.gram_word, p.n_words)
        vectors = sums(word_vectors[p.word], p.passage, p.n) / p.size[:, None]
        logits = vectors @ softmax + bias
        logits -= logits.max(axis=1, keepdims=True)
        chance = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        if step >= STEPS // 4 and step % 5 == 0:
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, p.document, chance[:, 1])
            hard = chance[:, 1] >= 0.8 * worst[p.document]
            weight = np.where(truth == 1, hard, 0.1 + hard)
        share = np.where(truth == 1, weight / max(weight[truth == 1].sum(), 1), weight / max(weight[truth == 0].sum(), 1))
        error = (chance - np.eye(2)[truth]) * share[:, None]
        to_vectors = error @ softmax.T / p.size[:, None]
        to_words = sums(to_vectors[p.passage], p.word, p.n_words) / grams_in[:, None]
        to_table = sums(to_words[p.gram_word], p.gram, BUCKETS)
        for x, (first, second), slope in zip((table, softmax, bias), moments, (to_table, vectors.T @ error, error.sum(axis=0))):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            x -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return (table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)


class Scorer:
    """Margins of documents' worst passages, with a memory of word weights."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.known = weights, {}

    def margins(self, texts: list[str]) -> list[float | None]:
        """None for texts without words."""
        split = [split_words(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh: set[bytes] = set()
        for words in split:
            fresh.update(words)
        new = list(fresh.difference(self.known))
        if new:
            gram, owner = subwords(new)
            self.known.update(zip(new, means(self.weights[gram][:, None], owner, len(new))[:, 0].tolist()))
        out: list[float | None] = []
        for words in split:
            if not words:
                out.append(None)
                continue
            total = np.cumsum(np.fromiter(map(self.known.__getitem__, words), dtype=float, count=len(words)))
            size = min(PASSAGE_WORDS, len(words))
            sums = total[size - 1:].copy()
            sums[1:] -= total[:-size]
            out.append(float(sums.max()) / size)
        return out


def calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from margin to probability, by Newton steps with
    a weak prior that keeps the slope finite and not negative."""
    slope, shift = 0.0, 0.0
    centre, scale = margins.mean(), margins.std() or 1.0
    x = (margins - centre) / scale
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        v = p * (1 - p) + 1e-6
        gradient = np.array([((p - toxic) * x).sum() + 0.1 * slope, (p - toxic).sum() + 0.01 * shift])
        curve = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum() + 0.01]])
        change = np.linalg.solve(curve, gradient)
        slope, shift = slope - np.clip(change[0], -2, 2), shift - np.clip(change[1], -2, 2)
    slope = max(slope, 0.0)
    return float(slope / scale), float(shift - slope * centre / scale)


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``per_class`` documents for either value of ``toxic``. The ids
    are chosen by hash before any text is read. Of a longer text, a passage at a place given by its
    id is taken. Repeated rows give one text; a document is toxic if any of its labels says so."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(
        documents.where("text != ''").select("doc_id"), "doc_id", "left_semi")
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    rows = passages(documents, chosen[0].unionByName(chosen[1]), SAMPLE_CHARS).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text for r in rows], np.array([r.toxic for r in rows], dtype=int)


def fit(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float, float]:
    """Bucket weights, slope, intercept, and the score of texts without words. A quarter of the
    sample is kept for the calibration. Without labels of both kinds, all scores are the share
    of toxic labels."""
    texts, toxic = labelled_sample(documents, labels)
    apart = np.random.default_rng(3).permutation(len(texts)) % 4 == 0
    n_toxic, n = labels.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic").isin(0, 1))).first()
    base = n_toxic / n if n else 0.0
    if min((toxic[apart] == 1).sum(), (toxic[apart] == 0).sum(), (toxic[~apart] == 1).sum(), (toxic[~apart] == 0).sum()) == 0:
        return np.zeros(BUCKETS, dtype=np.float32), 0.0, float(np.log((base + 1e-6) / (1 - base + 1e-6))), base
    weights = train([t for t, a in zip(texts, apart) if not a], toxic[~apart])
    margins = Scorer(weights).margins([t for t, a in zip(texts, apart) if a])
    seen = np.array([m is not None for m in margins])
    slope, shift = calibrate(np.array([m for m in margins if m is not None]), toxic[apart][seen])
    # The sample holds more toxic documents than the labels do.
    shift += np.log((base + 1e-6) / (1 - base + 1e-6)) - np.log((toxic == 1).sum() / (toxic == 0).sum())
    return weights, slope, float(shift), base


def scorer(model: Broadcast):
    held: list[Scorer] = []

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, slope, shift, base = model.value
        if not held:
            held.append(Scorer(weights))
        for texts in batches:
            out: list[float] = []
            for i in range(0, len(texts), 500):
                margins = held[0].margins([t.as_py() or "" for t in texts[i:i + 500]])
                out += [base if m is None else float(1 / (1 + np.exp(-np.clip(slope * m + shift, -30, 30)))) for m in margins]
            yield pa.array(out, pa.float64())

    return score


def toxicity(text: Column, documents: DataFrame, labels: DataFrame) -> Column:
    """Column of the probability that a text is toxic, learnt from ``labels`` of ``documents``."""
    return scorer(documents.sparkSession.sparkContext.broadcast(fit(documents, labels)))(text)
