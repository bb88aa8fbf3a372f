"""Differences between sources: the whole result against SQL, and runs that leave a full memory."""

from __future__ import annotations

import os
import time
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from fernlake.llm import divergence, queries

SCHEMA = "text string, lang string, source string, rank int"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_differences_match_their_statement(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{tables}/documents.parquet'")
    expected = con.execute(queries.SOURCE_DIFFERENCES_SQL).fetchall()
    found = queries.source_differences(spark, tables).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_runs_of_a_full_memory_merge_into_the_same_frequencies(monkeypatch):
    texts = ["b a A-b", "c", "a é", "", "B c c"] * 3
    batch = pa.record_batch({"lang": ["x"] * 15, "source": ["s", "t", "t"] * 5, "text": [t.encode() for t in texts]})

    def frequencies():
        runs = sorted(tuple(r.values()) for b in divergence.index_blocks([batch]) for r in b.to_pylist())
        # Batches of two rows cut most terms in the middle.
        batches = [pa.RecordBatch.from_pylist([dict(zip(divergence.RUN.names, r)) for r in runs[at:at + 2]],
                                              schema=divergence.RUN) for at in range(0, len(runs), 2)]
        return len(runs), [r for b in divergence.merge_runs(6)(batches) for r in b.to_pylist()]

    in_one, expected = frequencies()
    monkeypatch.setattr(divergence, "RUN_POSTINGS", 2)
    in_several, found = frequencies()
    assert in_several > in_one and found == expected
    assert {(r["term"], r["total"]) for r in found} == {("a", 9), ("b", 9), ("c", 9)}
    assert sum(r["first"] for r in found) == 3


def test_sources_without_terms_and_empty_tables(spark):
    rows = [("same words", "x", "a", 1), ("same words", "x", "b", 1), (None, "x", None, 1), ("17 + 4", "y", "a", 1),
            (None, "y", "b", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = divergence.source_divergence(spark, docs, "text", "lang", "source", least_documents=2).collect()
    values = {(r["lang"], r["source"], r["item"]): r["value"] for r in found if r["part"] == "pair"}
    assert len(values) == 6 + 2
    assert values["x", "a", "b"] == 0 and values["y", "a", "b"] == 0
    assert divergence.source_divergence(spark, docs.limit(0), "text", "lang", "source").count() == 0


def test_terms_are_indexed_faster_than_words_are_counted_one_by_one():
    # Made-up words, most of them rare.
    words = np.char.add("w", np.random.default_rng(5).zipf(1.3, 1_500_000).clip(0, 10**9).astype(str))
    words = np.char.translate(words, str.maketrans("0123456789", "abcdefghij"))
    texts = [" ".join(part).encode() for part in np.split(words, 5_000)]
    batch = pa.record_batch({"lang": ["x"] * 5_000, "source": ["s", "t"] * 2_500, "text": texts})
    start = time.process_time()
    postings = sum(b.num_rows for b in divergence.index_blocks([batch]))
    indexed = time.process_time() - start
    terms, documents = {"s": Counter(), "t": Counter()}, {"s": Counter(), "t": Counter()}
    for source, text in zip(["s", "t"] * 2_500, texts):
        terms[source].update(text.split())
        documents[source].update(set(text.split()))
    assert postings == sum(map(len, terms.values()))
    assert indexed < time.process_time() - start - indexed
