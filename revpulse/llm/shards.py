"""Bounded pieces of a corpus ("shards") that look values up in a table of the whole corpus.

A shard is one row for some documents. It numbers its distinct entries (words, pairs of tokens)
itself, so an entry reaches the shuffle once per shard, however many documents use it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have at most ``size`` bytes together, or one longer text each."""
    start = held = 0
    for i, text in enumerate(batch[column]):
        length = text.as_buffer().size if text.is_valid else 0
        if i > start and held + length > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += length
    if start < len(batch):
        yield batch.slice(start)


def one_row(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch of one row that holds each array as a list."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(lists, list(columns))


def with_found(shards: DataFrame, entries: DataFrame, table: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Shards with ``found``: for each of their entries (shard, slot, keys), the slot and the values
    that ``table`` has for the keys. A key that every shard uses has one row per shard."""
    found = entries.join(table, list(keys)).groupBy("shard").agg(F.collect_list(F.struct("slot", *values)).alias("found"))
    return shards.join(found, "shard", "left")
