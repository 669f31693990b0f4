"""SentencePiece encoding that keeps track of where each piece lies in the original text.

The model's compiled character map is read into a table of prefixes. Normalising replaces the
longest known prefix at each place, puts a mark for each space and one in front, and records for
every byte of the result the source byte where its character begins. The pieces of the normalised
text are then projected through this record: each covers the source bytes from the end of the
piece before it to its own end. When one character becomes several byte pieces, the last one
covers it and the others nothing.

Null and empty texts have no pieces. Ids equal those of the ``sentencepiece`` library without
begin, end and sampling; a test compares both, offsets included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from revpulse.llm.byte_pairs import text_slices

SPACE = "▁".encode()
ENCODED = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("ends", T.ArrayType(T.IntegerType()))
ROUND_TRIP = T.StructType([*ENCODED.fields, T.StructField("decoded", T.StringType())])


def prefixes(compiled: bytes) -> dict[str, bytes]:
    """The replacements in a compiled character map: a double-array trie, preceded by its size in
    bytes, whose leaves are offsets into the null-ended texts behind it."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4:4 + size], dtype="<u4").astype(np.int64), compiled[4 + size:]
    steps = np.where(units >> 9 & 1, units >> 10 << 8, units >> 10)
    found, waiting, keys = {}, [(int(steps[0]), b"")], np.arange(1, 256)
    while waiting:
        node, prefix = waiting.pop()
        at = node ^ keys
        inside = at < len(units)
        for key in keys[inside][units[at[inside]] & 0x800000FF == keys[inside]].tolist():
            child, longer = node ^ key, prefix + bytes([key])
            below = child ^ int(steps[child])
            if units[child] >> 8 & 1:
                start = int(units[below]) & 0x7FFFFFFF
                found[longer.decode()] = texts[start:texts.index(b"\0", start)]
            waiting.append((below, longer))
    return found


class Pieces:
    """A SentencePiece model with its normaliser taken apart."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        spec, piece = proto.normalizer_spec, ModelProto.SentencePiece
        if spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not proto.trainer_spec.byte_fallback \
                or proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == piece.USER_DEFINED for p in proto.pieces):
            raise ValueError("the model must keep white space, put a space in front, fall back to bytes and define no pieces of its own")
        self.replaced = prefixes(spec.precompiled_charsmap)
        self.longest = max(map(len, self.replaced), default=0)
        self.begins = re.compile("[" + "".join(map(re.escape, sorted({p[0] for p in self.replaced}))) + "]") if self.replaced else None
        self.piece_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == piece.BYTE else p.piece.encode() for p in proto.pieces]
        self.lengths = np.array([len(b) for b in self.piece_bytes], dtype=np.int64)
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
        self.encoder = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte where that
        character begins."""
        raw = text.encode()
        data = np.frombuffer(raw, dtype=np.uint8)
        source = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, np.arange(len(data), dtype=np.int32), 0))
        if self.begins:
            parts, sources, done, last, at = [], [], 0, 0, 0  # done and at count bytes, last characters
            for match in self.begins.finditer(text):
                i = match.start()
                if i < last:
                    continue
                prefix = next((text[i:i + n] for n in range(self.longest, 0, -1) if text[i:i + n] in self.replaced), None)
                if prefix is None:
                    continue
                at += len(text[last:i].encode())
                new = self.replaced[prefix]
                parts += [raw[done:at], new]
                sources += [source[done:at], np.full(len(new), at, dtype=np.int32)]
                last = i + len(prefix)
                done = at = at + len(prefix.encode())
            raw, size = b"".join([*parts, raw[done:]]), len(raw)
            source, data = np.concatenate([*sources, source[done:]]), np.frombuffer(raw, dtype=np.uint8)
        else:
            size = len(raw)
        width = np.where(data == ord(" "), len(SPACE), 1)
        return SPACE + raw.replace(b" ", SPACE), np.concatenate((np.zeros(len(SPACE), np.int32), np.repeat(source, width), [size]))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per text, the ids of its pieces and the source byte where each ends."""
        aligned = [self.normalised(t) if t else (b"", np.zeros(1, np.int32)) for t in texts]
        ids = [np.array(i, dtype=np.int32) for i in self.encoder.encode([t.decode() for t, _ in aligned], num_threads=1)]
        return ids, [source[np.cumsum(self.lengths[i])].astype(np.int32) for i, (_, source) in zip(ids, aligned)]


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


@lru_cache(maxsize=1)
def library(model: bytes) -> SentencePieceProcessor:
    """The model as the library reads it, which is all that decoding needs."""
    return SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """The model file, read on the driver: a vocabulary of less than a MB."""
    with open(path, "rb") as file:
        return file.read()


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def packed(ids: list[np.ndarray], ends: list[np.ndarray], *more: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([lists(ids), lists(ends), *more], ROUND_TRIP.names[:2 + len(more)])


def round_trips(known: Pieces, decoder: SentencePieceProcessor, texts: pa.Array) -> Iterator[pa.StructArray]:
    """Ids and ends of each text's pieces and the text that the ids decode to, in arrays of a slice
    of ``texts`` each."""
    for part in text_slices(texts):
        ids, ends = known.encode(part)
        yield packed(ids, ends, pa.array([decoder.decode(i.tolist()) for i in ids], pa.string()))


def encode_column(spark: SparkSession, text: Column, model_path: str) -> Column:
    """A struct of two arrays for each text: ``ids``, and ``ends``, the byte of the UTF-8 text at
    which each piece ends."""
    model = spark.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pieces(model.value)
        for texts in batches:
            yield from (packed(*known.encode(part)) for part in text_slices(texts))

    return encode(text)


def decode_column(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text of each array of ids; null gives empty text."""
    model = spark.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = library(model.value)
        for rows in batches:
            yield pa.array([decoder.decode(row.as_py()) if row.is_valid else "" for row in rows], pa.string())

    return decode(ids)


def round_trip_column(spark: SparkSession, text: Column, model_path: str) -> Column:
    """``ids`` and ``ends`` as from ``encode_column`` and ``decoded``, the text that the ids decode to.

    One Python worker does both, so ids need not come back to it to be decoded. Results leave the
    worker slice by slice, so it never holds those of a whole batch."""
    model = spark.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf(ROUND_TRIP)
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, decoder = pieces(model.value), library(model.value)
        for texts in batches:
            yield from round_trips(known, decoder, texts)

    return encode_and_decode(text)
