"""Removal of passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else. To bring
equal strings together without sorting every suffix of the corpus, each string is filed under
its anchor: the ``ANCHOR_BYTES`` within it that have the smallest code. Neighbouring strings share
an anchor, so a document has one piece of text for some hundred of them, and only pieces whose
anchor occurs twice are looked at further.

Pieces with one anchor are compared as suffixes that start at the anchor. They are sorted the
deep-shallow way: multikey quicksort orders them by a few words beyond what they all share, and a
blind trie, which stores only where suffixes part, orders groups that agree for longer. In this
order, the suffixes that share at least d bytes stand together; among them, the longest common
text before the anchor tells which strings are repeated.

Where very many different pieces share an anchor, as around a common line, they are first split
by their strings' distance from it and dealt by all that such strings share, until no group is
large.

Equal pieces are sorted once. Null texts are empty; texts shorter than ``LENGTH`` stay whole. Rows
that share a doc_id must have equal texts, since passages are found by id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.llm.near_duplicates import BASE, BYTE_CODES, INVERSE, mixed, powers
from revpulse.llm.staging import Workspace

LENGTH, ANCHOR_BYTES = 400, 100
#: Bytes that multikey quicksort looks at before blind tries take over, and bytes in one word.
SHALLOW_BYTES, WORD_BYTES = 32, 8
#: Distinct pieces that may share an anchor before they are dealt anew, and into how many parts at most.
CROWD, PARTS = 1000, 7
PIECE = "anchor long, first long, above int, copies long, digest binary, piece binary"


def anchors(raw: bytes) -> tuple[np.ndarray, ...]:
    """For each anchor: its code, its offset, and the first and last string filed under it."""
    n = len(raw) - LENGTH + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    data = np.frombuffer(raw, dtype=np.uint8)
    total = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))))
    codes = mixed((total[ANCHOR_BYTES:] - total[:-ANCHOR_BYTES]) * powers(INVERSE, len(total))[:-ANCHOR_BYTES])
    # The offset in the low bits makes the leftmost of equal codes the smallest.
    low = (codes >> np.uint64(32) << np.uint64(32)) | np.arange(len(codes), dtype=np.uint64)
    span, width = LENGTH - ANCHOR_BYTES + 1, 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    at = (np.minimum(low[:n], low[span - width:span - width + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return codes[at[first]].view(np.int64), at[first], first, np.append(first[1:], n) - 1


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return (n * 8 - (int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length()) // 8


class BlindTrie:
    """Sorts strings that agree for long: inner nodes hold only the depth at which strings part.

    A string first follows the branches without being compared; one comparison with the leaf
    that it reaches then gives the true depth at which it leaves the trie."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def add(self, i: int) -> None:
        text, node, path = self.strings[i], self.root, []
        if node is None:
            self.root = [i]
            return
        while isinstance(node, tuple):
            depth, branches = node
            path.append(node)
            key = text[depth] if depth < len(text) else -1
            node = branches.get(key) or branches[min(branches)]
        other = self.strings[node[0]]
        depth = common(text, other)
        if depth == len(text) == len(other):
            node.append(i)
            return
        key, other_key = (s[depth] if depth < len(s) else -1 for s in (text, other))
        above = [p for p in path if p[0] < depth]
        if len(above) < len(path) and path[len(above)][0] == depth:
            path[len(above)][1][key] = [i]
            return
        below = path[len(above)] if len(above) < len(path) else node
        new = (depth, {key: [i], other_key: below})
        if above:
            up, branches = above[-1]
            branches[text[up] if up < len(text) else -1] = new
        else:
            self.root = new

    def ordered(self) -> Iterator[int]:
        waiting = [self.root] if self.root is not None else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting += [node[1][k] for k in sorted(node[1], reverse=True)]
            else:
                yield from node


def deep_shallow(strings: list[bytes], start: int = 0) -> list[int]:
    """The order of strings that agree in their first ``start`` bytes."""
    out, waiting = [], [(list(range(len(strings))), start)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            out += group
        elif depth >= start + SHALLOW_BYTES:
            trie = BlindTrie(strings)
            for i in group:
                trie.add(i)
            out += trie.ordered()
        else:
            words = {i: (strings[i][depth:depth + WORD_BYTES], min(len(strings[i]), depth + WORD_BYTES)) for i in group}
            pivot = words[group[len(group) // 2]]
            less, more = [i for i in group if words[i] < pivot], [i for i in group if words[i] > pivot]
            waiting += [(more, depth), ([i for i in group if words[i] == pivot], depth + WORD_BYTES), (less, depth)]
    return out


def repeated_starts(pieces: list[tuple[bytes, int, int]]) -> list[list[tuple[int, int]]]:
    """For each distinct piece of one anchor, given as (text, bytes before the anchor, number of
    copies): the ranges of distances before the anchor at which repeated strings start."""
    right = [text[above:] for text, above, _ in pieces]
    left = [text[:above][::-1] for text, above, _ in pieces]
    found = [[(max(0, LENGTH - len(r)), len(b))] if copies > 1 else [] for r, b, (_, _, copies) in zip(right, left, pieces)]
    if len(pieces) < 2:
        return found
    order = deep_shallow(right, ANCHOR_BYTES)
    by_left = deep_shallow(left)
    place = {i: k for k, i in enumerate(by_left)}
    shared = [common(right[i], right[j]) for i, j in zip(order, order[1:])]

    def settle(places: list[int], depth: int) -> None:
        """The pieces at ``places`` in the left order share ``depth`` bytes from the anchor on."""
        near = [common(left[by_left[a]], left[by_left[b]]) for a, b in zip(places, places[1:])]
        for k, at in enumerate(places):
            reach = max(near[k - 1] if k else -1, near[k] if k < len(near) else -1)
            if LENGTH - depth <= reach:
                found[by_left[at]].append((max(0, LENGTH - depth), reach))

    # Suffixes that share d bytes stand together, within those that share fewer.
    groups: list[tuple[int, list[int]]] = []
    for k, i in enumerate(order):
        depth, members = shared[k] if k < len(shared) else -1, [place[i]]
        while groups and groups[-1][0] > depth:
            d, earlier = groups.pop()
            members = sorted(earlier + members)
            settle(members, d)
        if groups and groups[-1][0] == depth:
            groups[-1] = (depth, groups[-1][1] + members)
        elif depth >= 0:
            groups.append((depth, members))
    return found


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the given anchors of each text."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for doc, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["anchors"].to_pylist()):
                raw = text.as_py().encode()
                for a in found:
                    yield doc, a["anchor"], a["first"], a["at"] - a["first"], 1, raw[a["first"]:a["last"] + LENGTH]
    return piece_batches(rows(), pa.int64())


def split_pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Smaller pieces, with the strings whose start lies ``width`` neighbouring distances before the
    anchor. All that these strings surely share is the new anchor, so equal strings stay together."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                piece, above = row["piece"], row["above"]
                nearest = above - (len(piece) - LENGTH)
                for near in range(nearest // width * width, above + 1, width):
                    far = min(near + width - 1, LENGTH - ANCHOR_BYTES)
                    shared = near.to_bytes(2) + piece[above - near:above + LENGTH - far]
                    anchor = int.from_bytes(hashlib.blake2b(shared, digest_size=8).digest(), signed=True)
                    first, last = above - min(far, above), above - max(near, nearest)
                    yield row["digest"], anchor, first, above - first, row["copies"], piece[first:last + LENGTH]
    return piece_batches(rows(), pa.binary())


def piece_batches(rows: Iterator[tuple], owner: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Batches of (owner, anchor, first, above, copies, piece) rows. A task sends a piece's bytes once."""
    schema = pa.schema([("owner", owner), ("anchor", pa.int64()), ("first", pa.int64()), ("above", pa.int32()), ("copies", pa.int64()),
                        ("digest", pa.binary()), ("piece", pa.binary())])
    sent: set[bytes] = set()
    while some := list(islice(rows, 20_000)):
        *columns, pieces = zip(*some)
        digests = [hashlib.blake2b(piece + above.to_bytes(4), digest_size=16).digest() for piece, above in zip(pieces, columns[3])]
        new = []
        for digest, piece in zip(digests, pieces):
            new.append(None if digest in sent else piece)
            sent.add(digest)
        if len(sent) > 1_000_000:
            sent.clear()
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((*columns, digests, new), schema)], schema=schema)


def sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of the distinct pieces, which arrive in order of their anchors."""
    anchor, held = None, []

    def result(digests: list[bytes], found: list) -> pa.RecordBatch:
        rows = [(d, above - far, above - near) for d, (above, ranges) in zip(digests, found) for near, far in ranges]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["digest", "low", "high"])

    def settled(rows: list[dict]) -> tuple[list[bytes], list]:
        ranges = repeated_starts([(r["piece"], r["above"], r["copies"]) for r in rows])
        return [r["digest"] for r in rows], [(r["above"], x) for r, x in zip(rows, ranges)]

    for batch in batches:
        digests, found = [], []
        for row in batch.to_pylist():
            if row["anchor"] != anchor and held:
                a, b = settled(held)
                digests, found, held = digests + a, found + b, []
            anchor = row["anchor"]
            held.append(row)
        yield result(digests, found)
    if held:
        yield result(*settled(held))


@F.arrow_udf(T.StructType().add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def without(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """The text without all strings that begin in the given ranges."""
    out = []
    for text, ranges in zip(texts, starts):
        raw, at, kept, spans, last = (text.as_py() or "").encode(), 0, [], 0, -1
        for r in sorted((r["from"], r["upto"] + LENGTH) for r in ranges.as_py() or ()):
            if r[0] > last:
                kept.append(raw[at:r[0]])
                spans += 1
            at = last = max(last, r[1])
        kept = b"".join([*kept, raw[at:]])
        out.append({"n_removed": len(raw) - len(kept), "n_spans": spans, "kept": kept})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, found = [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            found.append(anchors((text.as_py() or "").encode()))
            docs.append(np.full(len(found[-1][0]), doc))
        columns = [np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in (docs, *(zip(*found) if found else [()] * 4))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "anchor", "at", "first", "last"])


def repeated_ranges(work: Workspace, pieces: DataFrame, width: int = LENGTH - ANCHOR_BYTES + 1) -> DataFrame:
    """For each distinct piece: the ranges (``low`` to ``high``) at which repeated strings start.
    The strings of a piece start at up to ``width`` distances from its anchor."""
    def distinct(some: DataFrame) -> DataFrame:
        return some.groupBy("anchor", "digest").agg(F.first("above").alias("above"), F.first("piece", True).alias("piece"), F.sum("copies").alias("copies"))

    def ranges(some: DataFrame) -> DataFrame:
        return work.stage(distinct(some).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_pieces, "digest binary, low long, high long"))

    if width == 1:  # an anchor now stands for one string
        return ranges(pieces)
    crowded = work.stage(pieces.select("anchor", "digest").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("anchor"))
    if crowded.isEmpty():
        return ranges(pieces)
    finer = -(-width // PARTS)
    split = work.stage(distinct(pieces.join(crowded, "anchor", "left_semi")).mapInArrow(partial(split_pieces, width=finer), f"owner binary, {PIECE}"))
    found = split.select("owner", "digest", "first").join(repeated_ranges(work, split, finer), "digest").select(
        F.col("owner").alias("digest"), (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))
    return ranges(pieces.join(crowded, "anchor", "left_anti")).unionByName(found)


def without_repeats(documents: DataFrame) -> DataFrame:
    """For each (doc_id, text) row: the bytes and spans removed, and ``kept``, the bytes that stay
    (a cut may fall within a character)."""
    work = Workspace(documents.sparkSession, "passages")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = work.stage(texts.mapInArrow(find_anchors, "doc_id long, anchor long, at long, first long, last long"))
    twice = work.stage(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    wanted = found.join(twice, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "first", "last")).alias("anchors"))
    pieces = work.stage(texts.join(wanted.hint("merge"), "doc_id").mapInArrow(cut_pieces, f"owner long, {PIECE}"))
    work.drop(found)
    ranges = repeated_ranges(work, pieces)
    starts = pieces.select(F.col("owner").alias("doc_id"), "digest", "first").join(ranges, "digest").groupBy("doc_id").agg(F.collect_set(
        F.struct((F.col("first") + F.col("low")).alias("from"), (F.col("first") + F.col("high")).alias("upto"))).alias("starts"))
    cut = without("text", "starts")
    return texts.join(starts.hint("merge"), "doc_id", "left").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut.alias("c")).select(
        "doc_id", "n_bytes", "c.*")
