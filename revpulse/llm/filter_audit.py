"""How corpus filters interact: what each removes, alone and after the others, in every order.

Words are counted in a sparse document-term matrix. One dictionary numbers the words of the whole
corpus: by their hashes, with numbers of their own for words whose hashes clash. Shards of documents
are stored in compressed sparse rows (CSR) over these numbers. Row sums are a text's words, nonzero
entries its distinct ones.

Five filters are judged once per document and become one bit each:

* A: fewer than ``LEAST_WORDS`` words
* B: distinct words are less than ``LEAST_DISTINCT`` % of all
* C: capitals A-Z are more than ``MOST_CAPITALS`` % of the characters
* D: holds one of ``SYMBOLS``
* E: the same text has a smaller doc_id somewhere in the table

Documents are then counted per source and combination of bits, which is all that the orders need.
Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
Null texts are empty; empty texts fail A and not B. Rows that repeat a doc_id count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.shards import bounded_slices, one_row
from revpulse.llm.staging import Workspace

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 50, 65, 5, b"#$%&*|"
#: Bytes of text in one shard, and words that a worker remembers before it starts afresh.
SHARD_BYTES, REMEMBERED_WORDS = 4_000_000, 500_000
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("source", pa.string()), ("shouts", pa.bool_()), ("symbols", pa.bool_()), ("digest", pa.binary())])
DOCUMENT_TYPE = "struct<doc_id:bigint,source:string,shouts:boolean,symbols:boolean,digest:binary>"
MATRIX = f"documents array<{DOCUMENT_TYPE}>, starts array<int>, terms array<bigint>, counts array<int>"


def marks(raw: bytes) -> tuple[bool, bool, bytes]:
    """Whether filters C and D reject a text, and its digest. Bytes tell, as no part of a longer
    character looks like a capital or symbol."""
    of = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    characters = len(raw) - of[0x80:0xC0].sum()
    return 100 * of[ord("A"):ord("Z") + 1].sum() > MOST_CAPITALS * characters, of[list(SYMBOLS)].any(), hashlib.sha256(raw).digest()


def word_number(word: bytes) -> int:
    """A word's number unless the dictionary says otherwise: 63 bits of its hash."""
    return xxhash.xxh3_64_intdigest(word) >> 1


class Numbers(dict):
    """Numbers of the words seen so far, starting from those that the dictionary lists."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = word_number(word)
        return number


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a task, each once as long as it is remembered."""
    def rows(numbers: Numbers) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(numbers.values()), pa.int64()), pa.array(list(numbers), pa.binary())], ["number", "word"])

    numbers = Numbers()
    for batch in batches:
        for text in batch["text"]:
            for word in set(text.as_buffer().to_pybytes().split() if text.is_valid else ()):
                numbers[word]
            if len(numbers) > REMEMBERED_WORDS:
                yield rows(numbers)
                numbers = Numbers()
    yield rows(numbers)


def clashing_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that share a number with another one; rows arrive in order of number and word."""
    last = pa.RecordBatch.from_pydict({"number": pa.array([], pa.int64()), "word": pa.array([], pa.binary())})
    for batch in batches:
        rows = pa.Table.from_batches([last, batch.select(["number", "word"])]).combine_chunks()
        same = pc.and_(pc.equal(rows["number"][1:], rows["number"][:-1]), pc.not_equal(rows["word"][1:], rows["word"][:-1])).to_numpy()
        yield from rows.select(["word"]).take(np.union1d(np.flatnonzero(same), np.flatnonzero(same) + 1)).to_batches()
        last = rows[-1:].combine_chunks().to_batches()[0] if len(rows) else last


def listed_numbers(documents: DataFrame) -> dict[bytes, int]:
    """The part of the corpus's dictionary that hashes don't give: words whose hashes clash get
    negative numbers. Of ten thousand million words, some ten do."""
    words = documents.select("text").mapInArrow(distinct_words, "number long, word binary")
    clashing = words.repartition("number").sortWithinPartitions("number", "word").mapInArrow(clashing_words, "word binary").distinct()
    return {bytes(word): -1 - i for i, word in enumerate(sorted(r.word for r in clashing.collect()))}


def count_words(batches: Iterator[pa.RecordBatch], listed: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """A CSR shard for each bounded slice of documents."""
    numbers = Numbers(listed)
    for batch in batches:
        for part in bounded_slices(batch, "text", SHARD_BYTES):
            starts, terms, counts, known = [0], [], [], []
            for text in part["text"]:
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = raw.split()
                used, n = np.unique(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), return_counts=True)
                terms.append(used)
                counts.append(n.astype(np.int32))
                starts.append(starts[-1] + len(used))
                known.append(marks(raw))
            if len(numbers) > REMEMBERED_WORDS + len(listed):
                numbers = Numbers(listed)
            documents = pa.StructArray.from_arrays([part["doc_id"], part["source"], *map(pa.array, zip(*known))], fields=list(DOCUMENT))
            yield one_row({"documents": documents, "starts": pa.array(starts, pa.int32()), "terms": pa.array(np.concatenate(terms)),
                           "counts": pa.array(np.concatenate(counts))})


def document_terms(documents: DataFrame) -> DataFrame:
    """The document-term matrix of ``documents`` (doc_id, source, text) in CSR shards: row i of a
    shard belongs to ``documents[i]`` and has the entries from ``starts[i]`` up to ``starts[i + 1]``
    of ``terms`` (word numbers) and ``counts``."""
    listed = documents.sparkSession.sparkContext.broadcast(listed_numbers(documents))
    return documents.select("doc_id", "source", "text").mapInArrow(lambda batches: count_words(batches, listed.value), MATRIX)


def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of the matrix, its row sum and its number of nonzero entries."""
    for batch in batches:
        for documents, starts, counts in zip(batch["documents"], batch["starts"], batch["counts"]):
            at = starts.values.to_numpy()
            total = np.concatenate(([0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)))
            yield pa.RecordBatch.from_arrays([documents.values, pa.array(total[at[1:]] - total[at[:-1]]), pa.array(np.diff(at).astype(np.int64))],
                                             ["document", "n_words", "n_distinct"])


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, source, failed) for each row of ``documents``: ``failed`` has bit i set if the
    document fails the filter with letter i of ``FILTERS``."""
    work = Workspace(documents.sparkSession, "audit")
    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"), "text")
    rows = work.stage(document_terms(known).mapInArrow(sum_rows, f"document {DOCUMENT_TYPE}, n_words long, n_distinct long")
                      .select("document.*", "n_words", "n_distinct"))
    # The first of equal texts is looked up by digest and id, so many copies are not one key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    failures = [F.col("n_words") < LEAST_WORDS, 100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words"),
                F.col("shouts"), F.col("symbols"), F.col("first").isNull()]
    failed = sum((F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(failures)), F.lit(0))
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "source", failed.alias("failed"))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the filters and step: documents kept after the step, removed by it,
    failing its filter but removed earlier (``redundant``), failing no other filter
    (``unique_fails``), and removed though labelled good, or as toxic. ``shapley`` is what the
    step's filter removes, summed over all orders. Labels are 1 if any row of a doc_id says so."""
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    groups = (failed_filters(documents).join(labels, "doc_id", "left").groupBy(F.col("source").alias("part"), "failed")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = groups.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(letters: F.Column) -> F.Column:
        return sum((F.when(letters.contains(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))

    own = bits(F.substring("filter_order", F.col("step"), F.lit(1)))
    before = bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))
    failed, n = F.col("failed"), F.col("n")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    removed = fails & ~gone

    def total(condition: F.Column, value: F.Column, name: str) -> F.Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long").alias(name)

    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = (n * F.lit(len(orders)) / F.bit_count("failed")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, n, "kept"), total(removed, n, "removed"), total(fails & gone, n, "redundant"), total(failed == own, n, "unique_fails"),
        total(removed, F.col("good"), "good_lost"), total(removed, F.col("toxic"), "toxic_lost"), total(fails, share, "shapley"))
