"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers encode a document with a space in front. Where tokens of both end at the same byte,
the text is cut; within such a group, every token of the first is linked with every token of the
second. How many documents link two ids says how well they correspond.

A worker keeps the tokens of a shard of documents in Arrow tables: lists are flattened beside the
index of their document, token lengths are summed up within each document, and a hash join on
(document, end) finds the cuts. Another join, on the group, gives the links, which are grouped by
document and pair of ids. The shard's document counts per pair are partial sums that Spark merges;
each shard then gets the totals of its own pairs back.

Documents have no tokens (and zeros) if their text is null or empty, or if one tokenizer doesn't
give their bytes back, as for a text with the mark that stands for a space. Strings of special
tokens are plain text. Rows that repeat a doc_id count as documents of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revpulse.llm.byte_pairs import WORDS, Vocabulary, read_definition
from revpulse.llm.pieces import SPACE, Pieces, library, lists, read_model
from revpulse.llm.shards import bounded_slices, one_row, with_found
from revpulse.llm.staging import Workspace

#: Bytes of text in one shard, and links that are held at a time before they are grouped.
SHARD_BYTES, HELD_LINKS = 2_000_000, 4_000_000
#: Shards that a task reads at once; each has some MB of links.
SHARDS_AT_ONCE = 8
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("n_links", pa.int64()), ("groups_sha256", pa.string())])
SHARD = ("documents array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>>, "
         "starts array<int>, slots array<int>, links array<bigint>, a array<int>, b array<int>, n array<bigint>")


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and the ids as text for digests."""

    def __init__(self, definition: str, model: bytes):
        words = Vocabulary(definition)
        if (np.diff(words.merged) <= 0).any():
            raise ValueError("token ids must follow the order of merges")
        special = {int(np.frombuffer(i, "<u4")[0]) for i in words.special.values()}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, special_tokens={}, mergeable_ranks={b: i for i, b in enumerate(words.token_bytes) if i not in special})
        known = Pieces(model)
        self.b = library(model)
        self.bytes_of = [words.token_bytes, [b.replace(SPACE, b" ") for b in known.piece_bytes]]
        self.lengths = [pa.array([len(b) for b in of], pa.int64()) for of in self.bytes_of]
        # Each id as text, followed by a comma or, at the end of its part of a group, by another sign.
        signs = [f"{i}{sign}" for of, end in zip(self.bytes_of, "|;") for i in range(len(of)) for sign in (",", end)]
        self.signs, self.first_sign = pa.array(signs), (0, 2 * len(self.bytes_of[0]))

    def encode(self, texts: list[str | None]) -> list[pa.ListArray]:
        """Token ids of each text by both tokenizers; none where either doesn't give the bytes back."""
        texts = [t or "" for t in texts]
        encoded = [[self.a.encode_ordinary(" " + t) if t else [] for t in texts], self.b.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            raw = (" " + text).encode()
            if any(b"".join(map(of.__getitem__, ids[i])) != raw for of, ids in zip(self.bytes_of, encoded)):
                encoded[0][i] = encoded[1][i] = []
        return [lists([np.array(ids, dtype=np.int32) for ids in of]) for of in encoded]


@lru_cache(maxsize=1)
def tokenizers(definition: str, model: bytes) -> Tokenizers:
    return Tokenizers(definition, model)


def token_table(tokens: pa.ListArray, lengths: pa.Array) -> pa.Table:
    """One row per token: its document's index, its id, and the byte of the document where it ends."""
    document, ids = pc.list_parent_indices(tokens), pc.list_flatten(tokens)
    ends = pc.cumulative_sum(lengths.take(ids))
    before = pa.array(np.concatenate(([0], ends.to_numpy()))[tokens.offsets.to_numpy()])
    return pa.table({"document": document, "id": ids, "end": pc.subtract(ends, before.take(document))})


def place(table: pa.Table) -> np.ndarray:
    """(document, end) as one number that sorts alike."""
    return table["document"].to_numpy() << 40 | table["end"].to_numpy()


def linked_ids(groups: list[np.ndarray], ids: list[pa.ChunkedArray], document_of: np.ndarray) -> pa.Table:
    """(document, a, b, links): how often each document links two ids. Equal ids of a group are
    counted before they are joined, and links are grouped whenever many are held."""
    a, b = (pa.table({"group": g, name: i}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
            for g, i, name in zip(groups, ids, "ab"))
    partners = np.bincount(b["group"].to_numpy(), minlength=len(document_of))[a["group"].to_numpy()]
    turn = np.cumsum(partners) // HELD_LINKS
    parts = []
    for k in np.unique(turn):
        links = a.filter(pa.array(turn == k)).join(b, "group", join_type="inner", use_threads=False)
        parts.append(pa.table({"document": document_of[links["group"].to_numpy()], "a": links["a"], "b": links["b"], "links": pc.multiply(links["n_a"], links["n_b"])})
                     .group_by(["document", "a", "b"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["document", "a", "b", "links"]))
    if len(parts) == 1:
        return parts[0]
    empty = pa.table({c: pa.array([], t) for c, t in (("document", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64()))})
    return pa.concat_tables([empty, *parts]).group_by(["document", "a", "b"]).aggregate([("links", "sum")]).rename_columns(["document", "a", "b", "links"])


def group_digests(groups: list[np.ndarray], tokens: list[pa.ListArray], known: Tokenizers) -> list[str]:
    """Per document, the digest of its groups written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    n_groups = max((int(g[-1]) + 1 for g in groups if len(g)), default=0)
    upto = [np.cumsum(np.bincount(g, minlength=n_groups)) for g in groups]
    ahead = [np.concatenate(([0], upto[1][:-1])) if n_groups else upto[1], upto[0]]  # tokens of the other side before a group's
    signs = np.empty(len(groups[0]) + len(groups[1]), dtype=np.int64)
    for g, of, first, other in zip(groups, tokens, known.first_sign, ahead):
        last = np.append(g[1:] != g[:-1], True)[:len(g)]
        signs[np.arange(len(g)) + other[g]] = first + 2 * of.values.to_numpy() + last
    text = known.signs.take(pa.array(signs))
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32) if len(signs) else np.zeros(1, np.int32)
    edges = offsets[tokens[0].offsets.to_numpy() + tokens[1].offsets.to_numpy()]
    return [hashlib.sha256(memoryview(data)[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def link_shard(doc_ids: pa.Array, texts: list[str | None], known: Tokenizers) -> pa.RecordBatch:
    """A shard: its documents, the links of each as rows of slots and counts, and for each slot the
    pair of ids with the number of the shard's documents that link it."""
    tokens = known.encode(texts)
    tables = [token_table(t, lengths) for t, lengths in zip(tokens, known.lengths)]
    keys = ["document", "end"]
    cuts = np.sort(place(tables[0].select(keys).join(tables[1].select(keys), keys, join_type="inner", use_threads=False)))
    groups = [np.searchsorted(cuts, place(t)) for t in tables]
    document_of = cuts >> 40
    links = linked_ids(groups, [t["id"] for t in tables], document_of).sort_by("document")
    pairs = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by([("a", "ascending"), ("b", "ascending")])
    pair, every = (t["a"].to_numpy().astype(np.int64) << 32 | t["b"].to_numpy() for t in (links, pairs))
    starts = np.searchsorted(links["document"].to_numpy(), np.arange(len(texts) + 1))
    total = np.concatenate(([0], np.cumsum(links["links"].to_numpy())))[starts]
    counts = [np.diff(t.offsets.to_numpy()).astype(np.int64) for t in tokens]
    n_groups = np.bincount(document_of, minlength=len(texts))
    documents = pa.StructArray.from_arrays([doc_ids.cast(pa.int64()), *map(pa.array, (*counts, n_groups, np.diff(total))),
                                            pa.array(group_digests(groups, tokens, known), pa.string())], fields=list(DOCUMENT))
    return one_row({"documents": documents, "starts": pa.array(starts, pa.int32()), "slots": pa.array(np.searchsorted(every, pair), pa.int32()),
                    "links": links["links"].combine_chunks(), "a": pairs["a"].combine_chunks(), "b": pairs["b"].combine_chunks(), "n": pairs["count_all"].combine_chunks()})


def weigh_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, its links weighed by the corpus-wide counts of their pairs."""
    for batch in batches:
        for documents, starts, slots, links, found in zip(*(batch[c] for c in ("documents", "starts", "slots", "links", "found"))):
            at, slots, links = (c.values.to_numpy() for c in (starts, slots, links))
            counts = np.zeros((2, len(slots)), dtype=np.int64)
            if found.is_valid:
                slot, n, best = (found.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                table = np.zeros((2, len(slot)), dtype=np.int64)
                table[:, slot] = best, n
                counts = table[:, slots] * links
            sums = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(counts, axis=1)), axis=1)[:, at]
            yield pa.RecordBatch.from_arrays([documents.values, *(pa.array(np.diff(s)) for s in sums)], ["document", "n_best", "count_sum"])


def token_links(documents: DataFrame, byte_pair_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Two tables: per pair of ids (a, b), in how many documents ``n`` it is linked and whether it is
    the ``best`` for a, ties included; and per document, its tokens, groups and links, how many links
    are best ones, and the sum of their counts."""
    spark = documents.sparkSession
    work = Workspace(spark, "links")
    files = spark.sparkContext.broadcast((read_definition(spark, byte_pair_path), read_model(piece_path)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(*files.value)
        for batch in batches:
            for part in bounded_slices(batch, "text", SHARD_BYTES):
                yield link_shard(part["doc_id"], part["text"].to_pylist(), known)

    shards = work.stage(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, SHARD)
                        .withColumn("shard", F.monotonically_increasing_id()), SHARDS_AT_ONCE)
    entries = shards.select("shard", F.posexplode(F.arrays_zip("a", "b", "n")).alias("slot", "pair")).select("shard", "slot", "pair.*")
    counts = entries.groupBy("a", "b").agg(F.sum("n").alias("n"))
    pairs = work.stage(counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a"))))  # an id has at most a vocabulary of partners
    found = with_found(shards.drop("a", "b", "n"), entries.drop("n"), pairs, ["a", "b"], ["n", "best"])
    weighed = found.select("documents", "starts", "slots", "links", "found").mapInArrow(
        weigh_links, f"document {shards.schema['documents'].dataType.elementType.simpleString()}, n_best long, count_sum long")
    return pairs, weighed.select("document.*", "n_best", "count_sum")
