"""Benchmark passages inside training documents.

Both sides are normalised alike: A-Z become lower case and only words of digits, letters and
non-ASCII characters count. Every window of ``WINDOW_WORDS`` consecutive words of an item is a
passage (an item with fewer words is one passage).

An automaton of all windows would hold each word of an item 13 times. Instead each item is cut into
pieces of ``PIECE_WORDS`` words, short enough that every window holds a whole one. The pieces form an
Aho-Corasick automaton, which reads each document once, and the windows around a piece that it
finds are looked up by their digests. Word numbers of the hits lead back to character offsets
in the original text.

Documents and items without words, or with null text, match nothing; items without an id are
left out. Items that share a text or an id all count.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
PIECE_WORDS = (WINDOW_WORDS + 1) // 2
#: A document is contaminated if at least one word in this many lies in an item's window.
ONE_WORD_IN = 20
#: Bytes of item texts in one automaton; with its digests it takes 70 to 80 bytes for each, some 300 MB
#: in all. A larger benchmark is scanned for in several blocks, and no worker holds two automatons.
BLOCK_BYTES = 4_000_000
#: Longer items are divided into parts of so many words, which overlap so that no window is lost.
PART_WORDS = 20_000
HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
HITS_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

#: Upper-case letters to lower case, digits, lower-case letters and non-ASCII bytes kept, others blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

Block = tuple[tuple[str, str], ...]
Runs = list[tuple[int, int]]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


class Passages:
    """The passages of one block of items."""

    def __init__(self, block: Block):
        self.owners: dict[bytes, list[str]] = {}
        self.machine = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item, text in block:
            words = words_of(text)
            if not words:
                continue
            for i in range(max(1, len(words) - WINDOW_WORDS + 1)):
                ids = self.owners.setdefault(digest(words[i:i + WINDOW_WORDS]), [])
                if not ids or ids[-1] != item:
                    ids.append(item)
            size = PIECE_WORDS if len(words) >= WINDOW_WORDS else len(words)
            for i in range(0, len(words) - size + 1, size):
                # One character for each byte, so that offsets count bytes.
                self.machine.add_word((b" %s " % b" ".join(words[i:i + size])).decode("latin-1"), size)
        self.machine.make_automaton()

    def find(self, words: list[bytes]) -> tuple[set[str], Runs]:
        """Items with a passage among the words, and the runs of words that lie in passages."""
        found = list(self.machine.iter((b" %s " % b" ".join(words)).decode("latin-1"))) if words and self.owners else []
        if not found:
            return set(), []
        # Where each word starts in the scanned text, and where one after the last would.
        scanned = np.cumsum([1, *(len(w) + 1 for w in words)])
        places = set()
        for (_, size), end in zip(found, np.searchsorted(scanned, [end + 1 for end, _ in found]).tolist()):
            places.add((end - size, end))
            if size == PIECE_WORDS:
                first, last = max(0, end - WINDOW_WORDS), min(end - size, len(words) - WINDOW_WORDS)
                places.update((i, i + WINDOW_WORDS) for i in range(first, last + 1))
        items, runs = set(), []
        for start, end in places:
            if ids := self.owners.get(digest(words[start:end])):
                items.update(ids)
                runs.append((start, end))
        return items, merged(runs)


_held: dict[Block, Passages] = {}


def passages(block: Block) -> Passages:
    """The block's passages, kept for the worker's next tasks until another block takes their place."""
    if block not in _held:
        _held.clear()
        _held[block] = Passages(block)
    return _held[block]


def merged(ranges: Runs) -> Runs:
    out: Runs = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def described(text: str | None, n_words: int, items: set[str], runs: Runs) -> dict:
    """One document's hits, with its runs of words as character spans."""
    spans = []
    if runs:
        raw = text.encode()
        # Folding keeps the original's offsets.
        letters = np.concatenate(([False], np.frombuffer(raw.translate(FOLD), dtype=np.uint8) != 32, [False]))
        starts, ends = np.flatnonzero(~letters[:-1] & letters[1:]), np.flatnonzero(letters[:-1] & ~letters[1:])
        characters = np.cumsum(np.append(0, (np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80))
        spans = [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in runs]
    return {"n_words": n_words, "n_hit": sum(b - a for a, b in runs), "items": sorted(items), "spans": spans}


def scan(batches: Iterable[pa.Array], block: Block) -> Iterator[pa.Array]:
    """Hits of all texts for a benchmark of one block."""
    known = passages(block)
    for texts in batches:
        words = ((t, words_of(t)) for t in texts.to_pylist())
        yield pa.array([described(t, len(w), *known.find(w)) for t, w in words], HITS_ARROW)


def scan_in_passes(batches: Iterator[pa.Array], blocks: Iterable[Block]) -> Iterator[pa.Array]:
    """Hits of all texts for a benchmark of several blocks. The texts are kept in a temporary file
    and read once for each block, so that each automaton is built once and only one is held."""
    first = next(batches, None)
    if first is None:
        return
    with tempfile.NamedTemporaryFile() as file:
        with pa.OSFile(file.name, "wb") as sink, pa.ipc.new_stream(sink, pa.schema([("text", first.type)])) as out:
            out.write_batch(pa.record_batch([first], ["text"]))
            del first
            for texts in batches:
                out.write_batch(pa.record_batch([texts], ["text"]))

        def stored() -> Iterator[list[str | None]]:
            with pa.OSFile(file.name, "rb") as source, pa.ipc.open_stream(source) as batches:
                for batch in batches:
                    yield batch.column(0).to_pylist()

        hits: dict[int, tuple[set[str], Runs]] = {}
        for block in blocks:
            known = passages(block)
            for row, text in enumerate(t for texts in stored() for t in texts):
                items, runs = known.find(words_of(text))
                if runs:
                    before = hits.get(row, (set(), []))
                    hits[row] = before[0] | items, merged(before[1] + runs)
            del known
        row = 0
        for texts in stored():
            yield pa.array([described(t, len(words_of(t)), *hits.get(i, (set(), []))) for i, t in enumerate(texts, row)], HITS_ARROW)
            row += len(texts)


def parts(text: str) -> Iterator[str]:
    """The text, or overlapping parts of its words if it is long."""
    words = words_of(text) if len(text) > PART_WORDS else []
    if len(words) <= PART_WORDS:
        yield text
        return
    for i in range(0, len(words) - WINDOW_WORDS + 1, PART_WORDS - WINDOW_WORDS + 1):
        yield b" ".join(words[i:i + PART_WORDS]).decode()


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """(id, text) pairs in blocks of bounded size, read one partition at a time."""
    held, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if item is None or not text:
            continue
        for part in parts(text):
            n = len(part.encode())
            if held and size + n > block_bytes:
                yield tuple(held)
                held, size = [], 0
            held.append((item, part))
            size += n
    yield tuple(held)


def scanner(blocks: list[Broadcast]):
    """Column function: the hits of each text."""
    @F.arrow_udf(HITS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if len(blocks) == 1:
            yield from scan(batches, blocks[0].value)
        else:
            yield from scan_in_passes(batches, (b.value for b in blocks))

    return find


def contamination(text: Column, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Column:
    """Column of a document's words, hit words, the items found and the hit character spans."""
    context = benchmark.sparkSession.sparkContext
    return scanner([context.broadcast(block) for block in item_blocks(benchmark, block_bytes)])(text)


def is_contaminated(hits: Column) -> Column:
    return (hits.n_hit > 0) & (hits.n_hit * ONE_WORD_IN >= hits.n_words)
