"""Finding credentials in text: known patterns, and random-looking strings by their entropy.

A candidate for the entropy test is a run of at least ``MIN_CANDIDATE`` characters of one
alphabet (hexadecimal, or letters, digits and ``+/_-``). A window slides over it; the counts of
its characters are updated by the one that enters and the one that leaves, and so is the sum
that gives the Shannon entropy. A candidate whose entropy reaches the alphabet's threshold in
some window is reported whole, unless it is harmless: words and plain numbers joined by dashes or
slashes, repeated characters, or a UUID. Letters that change case as often as random ones are no
words; a random string in one case cannot be told from a long word and is left. Known patterns
are always reported.

Null and empty texts hold no secret. Offsets count characters; ends are exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_text")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_LENGTH, ASSIGN_LENGTH = 32, 8

MIN_CANDIDATE, WINDOW = 20, 20
#: Bits per character that a window must reach; 20 random characters have about 3.4 (hex) and 4.1.
ENTROPY_BITS = {"entropy_hex": 3.0, "entropy_text": 3.7}
#: Candidates that are no secrets: one character or pair repeated, and UUIDs.
ALLOWED = re.compile(r"(..?)\1+.?|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
SEPARATORS = re.compile(r"[-_/+]+")
#: Words written together, as in XMLHttpRequest. In names of three or more they have so many letters on
#: average; random letters have about two.
WORD, WORD_LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 4
SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))

IN_CANDIDATE = np.zeros(256, dtype=bool)
IN_CANDIDATE[np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", dtype=np.uint8)] = True
HEX_RUN = re.compile(r"[0-9a-fA-F]+")


def window_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any window of the text."""
    counts: dict[str, int] = {}
    total, best = 0.0, 0.0  # total: sum of n * log2(n) over the window's characters
    weigh = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += weigh[n + 1] - weigh[n]
        counts[char] = n + 1
        if i >= window:
            old = text[i - window]
            n = counts[old]
            total += weigh[n - 1] - weigh[n]
            counts[old] = n - 1
        if i >= window - 1:
            best = max(best, math.log2(window) - total / window)
    return best


def is_worded(part: str) -> bool:
    """Whether a part without separators is a plain number, a word, or a name made of words."""
    if not part.isalpha():
        return not part or part.isdigit()
    n_words = len(WORD.findall(part))
    return n_words <= 2 or len(part) >= WORD_LETTERS * n_words


def is_harmless(run: str) -> bool:
    return bool(ALLOWED.fullmatch(run)) or all(map(is_worded, SEPARATORS.split(run)))


def long_runs(raw: bytes, least: int = MIN_CANDIDATE) -> list[tuple[int, int]]:
    """Byte ranges of runs of at least ``least`` candidate characters."""
    inside = IN_CANDIDATE[np.frombuffer(raw, dtype=np.uint8)]
    breaks = np.flatnonzero(~inside)
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(raw))
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans in order of start, then kind as listed in ``KINDS``."""
    if not text:
        return []
    found, folded = [], text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    raw, done, at = text.encode(), 0, 0
    for start, end in long_runs(raw):
        run = raw[start:end].decode()
        at += len(raw[done:start].decode())  # characters before the run
        done = start
        found += [("hex", at + m.start(), at + m.end()) for m in re.finditer(r"[0-9a-f]{%d,}" % HEX_LENGTH, run)]
        kind = "entropy_hex" if HEX_RUN.fullmatch(run) else "entropy_text"
        if not is_harmless(run) and window_entropy(run) >= ENTROPY_BITS[kind]:
            found.append((kind, at, at + len(run)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS)
def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function: the spans of ``find_secrets`` for each text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for texts in batches:
        yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py())] for t in texts], kind)


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``. Spans must be
    sorted by start. Null and span-free texts stay as they are."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("kept"))

    def keep(state: Column, span: Column) -> Column:
        before = F.when(span.start >= state.at, F.array(text.substr((state.at + 1).cast("int"), (span.start - state.at).cast("int")), F.lit(mask)))
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.concat(state.kept, F.coalesce(before, F.array().cast("array<string>"))).alias("kept"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state.kept, ""), text.substr((state.at + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, keep, finish)).otherwise(text)
