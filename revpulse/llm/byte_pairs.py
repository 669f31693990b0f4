"""Byte-level BPE encoding and decoding of text columns.

The vocabulary comes from a ``tokenizers`` JSON file. Text is cut at special tokens and then
into words by the usual byte-level pattern; each distinct word is encoded once per worker.
A word's parts and the merge ranks of its adjacent parts lie in contiguous arrays: the
smallest rank is found by a scan, that boundary is deleted and the ranks beside it are looked
up anew. Words of equal length go through these steps together, as rows of one array.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of the longest word that goes through the arrays; longer ones use a heap, whose cost
#: does not grow with the square of the length.
SHORT_WORD = 48
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000
#: Characters of text handled at a time within an Arrow batch.
SLICE_CHARS = 500_000
NO_MERGE = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on in order of their value."""
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Merge ranks and token bytes of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, byte_of = spec["model"]["vocab"], {s: b for b, s in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.first = np.array([vocab[s] for s in byte_symbols()], dtype=np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self.special = {t: np.uint32(i).astype("<u4").tobytes() for t, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def merge_rows(self, parts: np.ndarray) -> list[bytes]:
        """Encode words of one length; ``parts`` has a row of single-byte tokens for each."""
        n, width = parts.shape
        out, rows, place = [b""] * n, np.arange(n), np.arange(width)
        ranks = np.full((n, width), NO_MERGE, dtype=np.int32)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            least = ranks[every, at]
            done = least == NO_MERGE
            if done.any():
                packed = parts[done].astype("<u4")
                for row, ids in zip(rows[done].tolist(), packed):
                    out[row] = ids.tobytes()
                rows, parts, ranks, at, least = rows[~done], parts[~done], ranks[~done], at[~done], least[~done]
                every = np.arange(len(rows))
                if not len(rows):
                    break
            # Delete the boundary after `at`: what lies behind moves one place to the left.
            width -= 1
            source = place[:width] + (place[:width] > at[:, None])
            parts, ranks = np.take_along_axis(parts, source, 1), np.take_along_axis(ranks, source, 1)
            parts[every, at] = self.merged[least]
            ranks[:, -1] = NO_MERGE
            right = at < width - 1
            ranks[every[right], at[right]] = self.ranks(parts[every[right], at[right]], parts[every[right], at[right] + 1])
            left = at > 0
            ranks[every[left], at[left] - 1] = self.ranks(parts[every[left], at[left] - 1], parts[every[left], at[left]])
        return out

    @property
    def pair_rank(self) -> dict[int, int]:
        if not hasattr(self, "_pair_rank"):
            self._pair_rank = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        return self._pair_rank

    def merge_long(self, word: bytes) -> bytes:
        """Encode one long word: neighbours are linked and the next merge comes from a heap."""
        rank, merged = self.pair_rank, self.merged
        parts = self.first[np.frombuffer(word, dtype=np.uint8)].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank.get(parts[i] << 32 | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = int(merged[r]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (r := rank.get(parts[x] << 32 | parts[y])) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return np.array([p for p in parts if p >= 0], dtype="<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words that are not remembered yet."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            by_length.setdefault(len(raw), []).append((word, raw))
        for length, same in by_length.items():
            if length > SHORT_WORD:
                self.known.update((word, self.merge_long(raw)) for word, raw in same)
            else:
                parts = self.first[np.frombuffer(b"".join(raw for _, raw in same), dtype=np.uint8)].reshape(-1, length)
                self.known.update(zip((word for word, _ in same), self.merge_rows(parts)))

    def encode_words(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts that hold no special token, each cut into words by the pattern."""
        split = [self.words.findall(t) for t in texts]
        fresh: set[str] = set()
        for words in split:
            fresh.update(words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn(fresh.difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        cut = [self.cut.split(t) if self.cut else [t] for t in texts]
        plain = iter(self.encode_words([part for parts in cut for part in parts[::2]]))
        return [b"".join(next(plain) if k % 2 == 0 else self.special[part] for k, part in enumerate(parts)) for parts in cut]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))

    def round_trips(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Ids of each text and the text that they decode to, in arrays of a slice of ``texts`` each."""
        for part in text_slices(texts):
            packed = self.encode(part)
            decoded = pa.array([self.decode(ids).decode("utf-8", "replace") for ids in packed], pa.string())
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), decoded], ["ids", "decoded"])


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def text_slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts of a batch in order, in lists of bounded size (or one longer text); null is empty."""
    held, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, read on the driver: a vocabulary of a few MB."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Token ids of a text column as ``binary``: little-endian unsigned 32-bit integers, the
    layout of packed token files. Null and empty texts give no ids. Special-token strings in a
    text become their ids."""
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_path))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(definition.value)
        for texts in batches:
            yield pa.array([ids for part in text_slices(texts) for ids in known.encode(part)], pa.binary())

    return encode(text)


def decode_column(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Text of packed token ids; bytes that are not UTF-8 become U+FFFD. Null gives empty text."""
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(definition.value)
        for packed in batches:
            yield pa.array([known.decode(ids.as_py() or b"").decode("utf-8", "replace") for ids in packed], pa.string())

    return decode(ids)


def round_trip_column(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """``ids`` as from ``encode_column`` and ``decoded``, the text that they decode to, as a struct.

    One Python worker does both, so a task holds one vocabulary; the two columns apart need two
    workers. Results leave the worker slice by slice, so it never holds those of a whole batch."""
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_path))

    @F.arrow_udf("ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(definition.value)
        for texts in batches:
            yield from known.round_trips(texts)

    return encode_and_decode(text)
