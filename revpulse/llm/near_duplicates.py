"""Near-copies among documents by the words they share.

A document's set holds its distinct shingles of ``SHINGLE_WORDS`` words. Min-max hashing gives the
signature: under each of ``PERMUTATIONS`` permutations both the smallest and the largest value are
kept, which halves the hashing. Signatures are cut into bands; documents that agree in a band are
candidates. With 32 bands of 4 values, two documents that share four fifths of their shingles are
missed once in some twenty million pairs.

Documents with equal words are one class from the start, and only one of them is compared.
Candidates that hang together form a family, which is compared on the whole sets, in blocks of
bounded size. Each block is compared within itself and with a few hubs, documents that visit all
blocks of their family, so near-copies mostly find together at once, at a cost that grows with the
family and not with its square. Links inside a group that already hangs together can change nothing;
only documents outside their family's largest group are then compared with all others. What leaves
a block is at most one link for each document, not the pairs.

Null texts and texts without words have an empty set and link with nothing. A text with fewer
words than a shingle has its whole word sequence as its one shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.llm.graph import components
from revpulse.llm.similar_vectors import settle
from revpulse.llm.staging import Workspace

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
PERMUTATIONS, BAND_ROWS = 64, 4
#: Documents and shingles in one block of a family.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000
#: Documents of a family that are compared with all of its blocks.
HUBS = 8
#: Shingles hashed under all permutations at a time, and shared ones counted at a time.
HASH_STEP, COUNT_STEP = 4096, 4096
SKETCH = "doc_id long, same binary, n_shingles long, bands array<long>"

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
RANDOM = np.random.default_rng(20)
BYTE_CODES = RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
FACTORS = RANDOM.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = RANDOM.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


#: Powers that a worker keeps for the next text; longer texts compute their own.
KEPT_POWERS = 1 << 18


def all_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


@lru_cache(maxsize=2)
def kept_powers(base: int) -> np.ndarray:
    return all_powers(base, KEPT_POWERS)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return kept_powers(base)[:n] if n <= KEPT_POWERS else all_powers(base, n)


def word_codes(raw: bytes) -> np.ndarray:
    """A 64-bit code for each word of lower-case text, in order."""
    data = np.frombuffer(raw, dtype=np.uint8)
    blank = np.concatenate(([True], (data == 32) | ((data >= 9) & (data <= 13)), [True]))
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    total = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))))
    return mixed((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles' codes, sorted."""
    codes = word_codes((text or "").encode().translate(LOWER))
    if not len(codes):
        return codes
    n = min(words, len(codes))
    out = np.full(len(codes) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + codes[k:len(codes) - n + 1 + k]
    return np.unique(mixed(out))


def bands(codes: np.ndarray) -> np.ndarray:
    """Band keys of a non-empty set's min-max signature."""
    low, high = np.full(PERMUTATIONS, 2**64 - 1, dtype=np.uint64), np.zeros(PERMUTATIONS, dtype=np.uint64)
    for i in range(0, len(codes), HASH_STEP):
        values = codes[i:i + HASH_STEP] * FACTORS[:, None] + SHIFTS[:, None]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    rows = np.concatenate([low, high]).reshape(BAND_ROWS, -1)
    keys = np.arange(rows.shape[1], dtype=np.uint64)
    for row in rows:
        keys = mixed(keys * np.uint64(BASE) + row)
    return keys.view(np.int64)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """Per document: a digest of its words, the size of its set, and its band keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, sizes, keys = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                codes = shingles(text, words)
                sizes.append(len(codes))
                same.append(hashlib.blake2b(b" ".join(text.encode().translate(LOWER).split()), digest_size=16).digest() if len(codes) else None)
                keys.append(bands(codes) if len(codes) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(same, pa.binary()), pa.array(sizes, pa.int64()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "same", "n_shingles", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = count > 1
    token, owner = (np.cumsum(common) - 1)[token[common[token]]], owner[common[token]]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(common.sum()), COUNT_STEP):
        a, b = np.searchsorted(token, [start, start + COUNT_STEP])
        holds = np.zeros((len(sets), COUNT_STEP), dtype=np.float32)
        holds[owner[a:b], token[a:b] - start] = 1
        out += holds @ holds.T
    return out


def linker(words: int, percent: int):
    """Links within one pair of a family's blocks, as (document, smallest document it reaches)."""
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets = [shingles(t.as_py(), words) for t in table["text"]]
        sizes, right = np.array([len(s) for s in sets]), table["right"].to_numpy()
        both = shared(sets)
        close = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        if right.any():
            close &= right[:, None] != right[None, :]
        i, j = np.nonzero(np.triu(close, 1))
        root = np.arange(len(sets))
        settle([(i, j)], root)
        ids, moved = table["doc_id"].to_numpy(), np.flatnonzero(root != np.arange(len(sets)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return link


def blocks_for(documents: Column, n_shingles: Column) -> Column:
    return F.ceil(F.greatest(documents / BLOCK_DOCUMENTS, n_shingles / BLOCK_SHINGLES)).cast("int")


def place(families: DataFrame, work: Workspace) -> DataFrame:
    """Deal the documents of each family to blocks, and choose its hubs. What is known of a family
    is stored before the join, so that a large family is not tied to the task that summed it."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))
    hubs = F.array(*[F.min(F.when(bucket == k, F.col("doc_id"))) for k in range(HUBS)])
    sizes = work.stage(families.groupBy("family").agg(blocks_for(F.count(F.lit(1)), F.sum("n_shingles")).alias("parts"), F.array_compact(hubs).alias("hubs")))
    return families.join(sizes, "family").select(
        "doc_id", "family", "n_shingles", "parts", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"),
        F.array_contains("hubs", F.col("doc_id")).alias("hub"))


def outsiders(placed: DataFrame, reached: DataFrame, work: Workspace) -> DataFrame:
    """The documents of families in which some stay outside the largest group, each with the block
    pairs that it belongs to: every pair of blocks of which one holds outsiders."""
    split = work.stage(placed.where("parts > 1").join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "family", "n_shingles", "parts", "part", F.coalesce("component", "doc_id").alias("component")))
    groups = split.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    order = F.struct("n", "component")
    outside = groups.groupBy("family").agg(F.max_by("component", order).alias("largest"), (F.sum("n") - F.max("n")).alias("n"),
                                           (F.sum("s") - F.max_by("s", order)).alias("s")).where("n > 0")
    outside = work.stage(outside.select("family", "largest", blocks_for(F.col("n"), F.col("s")).alias("outer")))
    apart, outer = F.col("component") != F.col("largest"), F.col("outer")
    own = F.when(apart, F.pmod(F.xxhash64("doc_id"), outer).cast("int")).otherwise(outer + F.col("part"))
    others = F.sequence(F.lit(0), F.when(apart, outer + F.col("parts")).otherwise(outer) - 1)
    return split.join(outside, "family").select("doc_id", others.alias("others"), own.alias("own"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """For each (doc_id, text) row: the size of its set, the smallest doc_id that links lead to,
    and whether it is that document. Documents link when they share ``percent`` of all shingles
    that either holds."""
    work = Workspace(documents.sparkSession, "near")
    sketch = work.stage(sketches(documents, words))
    classes = work.stage(sketch.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    leaders = work.stage(keys.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    families = components(keys.join(leaders, "band").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")), work)
    families = work.stage(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).join(classes.select("doc_id", "n_shingles"), "doc_id"))
    placed = work.stage(place(families, work))
    # Families grow with the corpus, so the join is planned as a shuffle at every size.
    texts = work.stage(documents.select(F.col("doc_id").cast("long"), "text").join(placed.select("doc_id", "family", "parts", "part", "hub").hint("merge"), "doc_id"))

    def links(tiles: DataFrame) -> DataFrame:
        return work.stage(tiles.groupBy("family", "part1", "part2").applyInArrow(linker(words, percent), "a long, b long"))

    visited = F.when(F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    reached = work.stage(components(links(texts.select("doc_id", "text", "family", F.explode(visited).alias("part1")).select(
        "*", F.col("part1").alias("part2"), F.lit(False).alias("right"))), work))
    apart = work.stage(outsiders(placed, reached, work))
    if not apart.isEmpty():
        own, other = F.col("own"), F.col("other")
        tiles = texts.select("doc_id", "text", "family").join(apart.hint("merge"), "doc_id").select("doc_id", "text", "family", "own", F.explode("others").alias("other"))
        late = links(tiles.select("doc_id", "text", "family", F.least(own, other).alias("part1"), F.greatest(own, other).alias("part2"), (own > other).alias("right")))
        reached = components(late.unionByName(reached.select(F.col("node").alias("a"), F.col("component").alias("b"))), work)
    result = work.stage(classes.select("same", "doc_id").join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                        .select("same", F.coalesce("component", "doc_id").alias("component")))
    out = sketch.select("doc_id", "same", "n_shingles").join(result, "same", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
