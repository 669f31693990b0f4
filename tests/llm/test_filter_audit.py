"""Filter interactions against reference SQL, on the sample tables and on odd rows."""

from __future__ import annotations

import os
from importlib import resources

import duckdb
import pytest

from revpulse.llm import filter_audit, jobs

SQL = resources.files("revpulse.llm").joinpath("filter_interactions.sql").read_text()
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def by_sql(documents, labels):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return sorted(con.execute(f"SELECT {', '.join(COLUMNS)} FROM ({SQL})").fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet").toArrow() for t in ("documents", "labels"))
    got = sorted(tuple(r) for r in jobs.audited_filters(spark, root).select(COLUMNS).collect())
    assert got == by_sql(documents, labels)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    # Made-up texts: limits met exactly, words that only some white space divides, copies, nulls.
    texts = [None, "", " \t", long, long, long + "\u0085x y", " ".join(["a", "b"] * 30), "AB" + "c" * 38, "ABC" + "c" * 37, "$", long + " |", "É" * 60,
             " ".join([*map(str, range(65)), *["0"] * 35]), " ".join([*map(str, range(64)), *["0"] * 36])]
    rows = [(i, t, "web" if i % 3 else None, "clash") for i, t in enumerate(texts)] + [(3, long, "web", "repeated row")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, failed string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(10)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(documents.coalesce(1), labels).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == by_sql(documents.toArrow(), labels.toArrow())
    assert filter_audit.filter_interactions(documents.limit(0), labels).count() == 0


@pytest.mark.parametrize("weak", [False, True])
def test_words_have_one_number_each(spark, monkeypatch, weak):
    texts = {1: "b a b", 2: None, 3: "c b", 4: "a"}
    if weak:
        batches = [filter_audit.pa.RecordBatch.from_pydict({"text": list(texts.values())})]
        monkeypatch.setattr(filter_audit, "word_number", len)
        (words,) = filter_audit.distinct_words(batches)
        clashing = [w for b in filter_audit.clashing_words([words.sort_by([("number", "ascending"), ("word", "ascending")])]) for w in b["word"].to_pylist()]
        assert clashing == [b"a", b"b", b"c"]
        rows = filter_audit.pa.RecordBatch.from_pydict({"doc_id": list(texts), "source": [""] * 4, "text": list(texts.values())})
        matrix = [s for b in filter_audit.count_words([rows], {w: -1 - i for i, w in enumerate(clashing)}) for s in b.to_pylist()]
    else:
        documents = spark.createDataFrame([(i, t, "") for i, t in texts.items()], "doc_id long, text string, source string").repartition(3)
        matrix = [r.asDict(True) for r in filter_audit.document_terms(documents).collect()]
    entries = {}
    for shard in matrix:
        for i, document in enumerate(shard["documents"]):
            row = slice(shard["starts"][i], shard["starts"][i + 1])
            entries[document["doc_id"]] = dict(zip(shard["terms"][row], shard["counts"][row]))
    (a,), counts = entries[4], {i: sorted(row.values()) for i, row in entries.items()}
    assert counts == {1: [1, 2], 2: [], 3: [1, 1], 4: [1]}
    assert entries[1][a] == 1 and a not in entries[3] and len(set(entries[1]) & set(entries[3])) == 1
