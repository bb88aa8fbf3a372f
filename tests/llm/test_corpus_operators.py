"""Operators that compare texts or vectors with each other, against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fernlake.llm import nearest, repeats, simhash


def expected_left(rows, length):
    place = {None: repeats.NO_KEY}
    first = {}
    for key, text in sorted(rows, key=lambda r: place.get(r[0], r[0])):
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            first.setdefault(data[s:s + length], place.get(key, key))
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < place.get(key, key):
                gone[s:s + length] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(int)) == 1))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((key, len(data), int(gone.sum()), spans, kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes, large_runs", [(2_000, 20_000), (2_000, 40), (1 << 23, 20_000)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, block_bytes, large_runs):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "LARGE_RUNS", large_runs)
    rng = random.Random(4)
    passages = ["".join(rng.choices("abc é", k=rng.randrange(30, 120))) for _ in range(12)]
    rows = [(rng.randrange(60), "".join(rng.choice([rng.choice(passages), "".join(rng.choices("xyz", k=20))])
                                        for _ in range(rng.randrange(6)))) for _ in range(120)]
    rows += [(None, passages[0]), (None, passages[0]), (3, None), (5, ""), (70, "ab" * 400), (71, "ab" * 300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r[:4]) + (bytes(r[4]),) for r in repeats.remove_repeats(df, "doc_id", "text", 50).collect()), key=repr)
    assert got == expected_left(rows, 50)
    assert repeats.remove_repeats(df.where("false"), "doc_id", "text").count() == 0


def test_windows_of_a_common_phrase_are_spread():
    """A phrase shorter than a window stands in differing surroundings; the texts are made up."""
    rng = random.Random(6)
    around = ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(800)]
    texts = [a + "Licensed to the public by " + b for a, b in zip(around[::2], around[1::2])]
    table = pa.table({"place": range(len(texts)), "tie": range(len(texts)), "text": texts})
    block = repeats.Block(table, 50, buckets=16)
    large = block.runs > 100
    _, _, seen = block.distinct_runs(large)
    windows = block.large_windows(seen, large)
    shares = [len(n) / len(windows.distinct) for n in windows.by_bucket().values()]
    assert large.any() and not seen and len(shares) == 16 and max(shares) < 0.1


def brute_components(prints, max_bits):
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= max_bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_fingerprint_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    monkeypatch.setattr(simhash, "LEAF", 20)
    rng = random.Random(6)
    prints = [rng.getrandbits(63) for _ in range(300)]
    for _ in range(300):  # chains and dense groups of near fingerprints
        prints.append(rng.choice(prints[-200:]) ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(1, 5))))
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r[0]: r[1] for r in simhash.near_duplicate_groups(spark, df, 3).collect()}
    assert [roots.get(p, p) for p in prints] == [prints[r] for r in brute_components(prints, 3)]


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(4, text), (9, text.upper()), (2, text + " more"), (7, None), (5, ""), (5, ""), (None, "alone here")]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, component_id int")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(spark, df, "doc_id", "text").collect()}
    assert got == {(4, 2), (9, 2), (2, 2), (7, 5), (5, 5), (None, None)}
    kept = simhash.one_per_group(spark, df, "doc_id", "text")
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == [2, 5, None]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 32))
    vectors = centres[rng.integers(0, 40, 1500)] + 0.3 * rng.normal(size=(1500, 32))
    vectors[100:120] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [None] * 32), (5200, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(spark, df, "vec_id", "embedding", df.where("vec_id % 50 = 0")).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -near))[:5].tolist()) & set(by_query[q]))
    assert hits >= 0.9 * 5 * 30 and set(by_query) == set(range(0, 1500, 50))
    assert by_query[100] == [101, 102, 103, 104, 105]
    few = nearest.nearest_neighbours(spark, df.where("vec_id < 3"), "vec_id", "embedding", df.where("vec_id = 0"))
    assert few.count() == 2
    assert nearest.nearest_neighbours(spark, df.where("false"), "vec_id", "embedding", df).count() == 0


def test_pipeline_stages_keep_columns(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema == docs.schema, name
    assert 0.7 * before < corpus_pipeline.run(spark, tables).count() < before


def test_copies_of_a_vector_leave_room_for_others(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.01])] * 50 + [(k, [1.0, k / 10]) for k in range(2, 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = nearest.nearest_neighbours(spark, df, "vec_id", "embedding", df.where("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [
        (n, n) for n in range(1, 6)]


def test_anchors_of_many_blocks_are_looked_up_at_once():
    # Every anchor stands in two blocks, so each block's anchors must be found among all of them.
    blocks, own = 3_000, 200
    anchors = np.random.default_rng(2).integers(0, 2**63, blocks * own // 2, np.uint64)
    parts = [np.sort(p) for p in np.split(np.concatenate([anchors, anchors[::-1]]), blocks)]
    parts[0] = np.append(parts[0], np.uint64(2**64 - 1))
    bucket = pa.table({"block": range(blocks), "bucket": [0] * blocks, "anchors": [p.tobytes() for p in parts],
                       "counted": [b""] * blocks})
    start = time.process_time()
    found = repeats.find_repeated(bucket)["repeated"].to_pylist()
    assert time.process_time() - start < 5
    assert np.unpackbits(np.frombuffer(found[0], np.uint8), count=own + 1).tolist() == [1] * own + [0]
    assert all(np.unpackbits(np.frombuffer(f, np.uint8), count=own).all() for f in found[1:])
