"""Operators on small rows built here, including odd ones (nulls, repeats, ties).

All names, ids, emails and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fernlake.functions.text import excerpt
from fernlake.operators import catalog as cat
from fernlake.operators import  lineage
from fernlake.operators.ranking import bucket_rank, sorted_rank
from fernlake.session import new_work_dir
from fernlake.sinks.store import insert_ignore


def _hmac(salt, v):
    return hmac.new(salt.encode(), v.strip().lower().encode(), hashlib.sha256).hexdigest()


def test_excerpt_cuts_by_code_point_and_collapses_space(spark):
    df = spark.createDataFrame([("  a \n\t b  ",), ("x" * 200,), ("😀" * 201,), (None,)],
                               "t string")
    got = [r[0] for r in df.select(excerpt(F.col("t"), 200)).collect()]
    assert got == ["a b", "x" * 200, "😀" * 200 + "…", None]


def test_parse_tags_shapes(spark):
    df = spark.createDataFrame(
        [('["a", 3, null, "b"]',), ("lux, ro ,, ",), ('{"a": 1}',), (None,), ("[]",), ("7",)],
        "tags string")
    got = [r[0] for r in df.select(cat.parse_tags(F.col("tags"))).collect()]
    assert got == [["a", "b"], ["lux", "ro"], [], [], [], []]


def _brute_levels(nodes, edges, centre):
    """Longest simple path down, shortest path up, by enumerating paths."""
    adj = {n: [t for s, t in edges if s == n] for n in nodes}
    down = {}

    def walk(n, seen):
        for t in adj[n]:
            if t not in seen:
                down[t] = max(down.get(t, 0), len(seen))
                walk(t, seen | {t})
    walk(centre, {centre})
    up, frontier, d = {}, {centre}, 0
    while frontier:
        d += 1
        frontier = {s for s, t in edges if t in frontier and s not in up and s != centre}
        for s in frontier:
            up[s] = d

    def cyclic(n):
        stack, seen = [n], set()
        while stack:
            x = stack.pop()
            for t in adj[x]:
                if t == n:
                    return True
                if t not in seen:
                    seen.add(t)
                    stack.append(t)
        return False
    out = {}
    for n in nodes:
        lvl = 0 if n == centre else down.get(n, -up[n] if n in up else 0)
        out[n] = (lvl, cyclic(n))
    return out


def test_lineage_levels_match_brute_force(spark):
    nodes = ["c", "a", "b", "d", "e", "x"]
    edges = [("c", "a"), ("a", "b"), ("c", "b"), ("b", "c"), ("d", "c"), ("e", "d"),
             ("a", "ghost")]
    node_rows = [("c", "node", n, None, None, "ok") for n in nodes]
    edge_rows = [("c", "edge", f"{s}->{t}", s, t, "ok") for s, t in edges]
    df = spark.createDataFrame(node_rows + edge_rows,
                               "dataset_id string, element string, element_id string, "
                               "source string, target string, status string")
    got = {r["node_id"]: (r["level"], r["in_cycle"])
           for r in lineage.lineage_levels(df).collect()}
    known = [(s, t) for s, t in edges if t in nodes]
    assert got == _brute_levels(nodes, known, "c")


def test_levels_of_random_graphs_match_brute_force():
    chance = random.Random(5)
    for size in range(1, 8):
        for _ in range(60):
            nodes = [f"n{i}" for i in range(size)]
            edges = {(chance.choice(nodes), chance.choice(nodes)) for _ in range(chance.randrange(2 * size + 1))}
            assert lineage.graph_levels("n0", set(nodes), edges) == _brute_levels(nodes, edges, "n0")


def test_levels_of_a_dense_graph_without_cycles_take_no_path_enumeration():
    nodes = [f"n{i:03}" for i in range(45)]
    levels = lineage.graph_levels("n000", set(nodes), {(a, b) for a in nodes for b in nodes if a < b})
    assert levels == {n: (i, False) for i, n in enumerate(nodes)}


def test_impact_crosses_graphs_and_cycles(spark):
    graphs = {"a": "a>b a>a b>ghost", "b": "b>c c>a", "c": "c>d", "e": ""}
    data = []
    for dataset, text in graphs.items():
        edges = [e.split(">") for e in text.split()]
        data += [(dataset, "node", n, None, None, "ok") for n in {dataset, *sum(edges, [])} - {"ghost"}]
        data += [(dataset, "edge", None, s, t, "ok") for s, t in edges]
    rows = spark.createDataFrame(data, "dataset_id string, element string, element_id string, "
                                       "source string, target string, status string")
    catalog = spark.createDataFrame([(d,) for d in graphs], "id string")
    assert {tuple(r) for r in lineage.lineage_impact(rows, catalog).collect()} == {
        ("a", "b", 1, True), ("a", "c", 2, True), ("a", "d", 3, False), ("b", "c", 1, True), ("b", "a", 2, True),
        ("b", "d", 2, False), ("c", "a", 1, True), ("c", "d", 1, False), ("c", "b", 2, True)}


def test_normalize_lineage_forms(spark):
    rows = [("d1", '{"upstream": ["u1", {"datasetId": "u2"}, {"id": "u3"}], "process": ["p"],'
                   ' "downstream": [{"dataset_id": "w1"}, "u1"]}'),
            ("d2", '{"version": 1, "nodes": [{"id": "d2"}, {"id": "x"}, {"id": "x", "kind": "dup"}],'
                   ' "edges": [{"id": "d2->x", "source": "d2", "target": "x"}]}'),
            ("d3", '{"version": 1, "nodes": [{"id": "other"}], "edges": []}'),
            ("d4", "{broken"), ("d5", "[1, 2]"), ("d6", None), ("d7", '{"something": 1}')]
    df = spark.createDataFrame(rows, "id string, lineage_json string")
    out = lineage.normalize_lineage(df).collect()
    status = {r["dataset_id"]: r["status"] for r in out}
    assert status == {"d1": "ok", "d2": "ok", "d3": "fallback", "d4": "fallback",
                      "d5": "error", "d6": "fallback", "d7": "fallback"}
    d1 = {(r["element"], r["element_id"]): r for r in out if r["dataset_id"] == "d1"}
    assert d1[("node", "u1")]["role"] == "upstream"
    assert {k[1] for k in d1 if k[0] == "edge"} == {"u1->d1", "u2->d1", "u3->d1", "d1->w1",
                                                    "d1->u1"}
    assert d1[("edge", "u2->d1")]["label"] == "p"
    d2 = [r for r in out if r["dataset_id"] == "d2" and r["element_id"] == "x"]
    assert len(d2) == 1 and d2[0]["role"] is None


def test_bucket_rank_equals_global_rank(spark):
    rows = [(f"2025-06-{d:02d}T{h:02d}:00:00Z", str(i)) for i, (d, h) in
            enumerate(itertools.product(range(1, 6), (1, 5, 5, 23)))] + [(None, "x")]
    df = spark.createDataFrame(rows, "created_at string, id string")
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    want = {r["id"]: r["r"] for r in df.withColumn(
        "r", F.row_number().over(Window.orderBy(*order))).collect()}
    got = {r["id"]: r["rank"] for r in bucket_rank(
        df, order, F.substring("created_at", 1, 10), descending=True).collect()}
    assert got == want


def test_sorted_rank_equals_global_rank_with_a_hot_value(spark):
    # Half of the rows share one value of the first sort key.
    rows = [(0 if i % 2 else i % 7, f"2025-06-{1 + i % 28:02d}", f"p{i:04d}") for i in range(600)]
    rows += [(None, None, "nulls"), (3, None, "p-none")]
    df = spark.createDataFrame(rows, "upvotes int, created_at string, id string").repartition(7)
    order = [F.col("upvotes").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
             F.col("id").asc()]
    want = {r["id"]: r["r"] for r in df.withColumn(
        "r", F.row_number().over(Window.orderBy(*order))).collect()}
    got = {r["id"]: r["rank"] for r in sorted_rank(df, order).collect()}
    assert got == want


def test_insert_ignore_is_idempotent(spark):
    path = new_work_dir(spark, "test-insert")
    batch = spark.createDataFrame([("a", dt.date(2025, 6, 1), 1), ("a", dt.date(2025, 6, 1), 2),
                                   ("b", dt.date(2025, 6, 2), 3)],
                                  "k string, base_date date, v int")
    first = insert_ignore(spark, path, batch, ["k"], order=[F.col("v").asc()])
    assert sorted((r["k"], r["v"]) for r in first.collect()) == [("a", 1), ("b", 3)]
    again = insert_ignore(spark, path, batch, ["k"], order=[F.col("v").asc()])
    assert again.count() == 0
    assert spark.read.parquet(path).count() == 2


def test_merge_patch_policies(spark):
    target = spark.createDataFrame(
        [("d1", "name", "lin", "purp", "2025-01-01")],
        "id string, name string, lineage_json string, purpose string, created_at string")
    patch = spark.createDataFrame(
        [("d1", None, True, None, True, None, True, "2030-01-01", True),
         ("d2", "new", True, None, False, "p2", True, "2030-01-01", True)],
        "id string, name string, name__set boolean, lineage_json string, "
        "lineage_json__set boolean, purpose string, purpose__set boolean, created_at string, "
        "created_at__set boolean")
    got = {r["id"]: r for r in cat.merge_patch(target, patch, "id").collect()}
    assert got["d1"]["name"] is None
    assert got["d1"]["lineage_json"] == "lin"
    assert got["d1"]["purpose"] is None
    assert got["d1"]["created_at"] == "2025-01-01"
    assert got["d2"]["name"] == "new" and got["d2"]["created_at"] == "2030-01-01"


def test_upsert_columns_rejects_repeated_keys(spark):
    target = spark.createDataFrame([("d", "a", "old"), ("d", "b", "keep")],
                                   "dataset_id string, column_name string, description string")
    batch = spark.createDataFrame([("d", "a", "new"), ("d", "c", "add")], target.schema)
    table, counts = cat.upsert_columns(target, batch)
    assert sorted(tuple(r) for r in table.collect()) == [("d", "a", "new"), ("d", "b", "keep"),
                                                        ("d", "c", "add")]
    c = counts.first()
    assert (c["rejected"], c["updated"], c["inserted"]) == (False, 1, 1)
    bad = batch.unionByName(batch.limit(1))
    table, counts = cat.upsert_columns(target, bad)
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in target.collect())
    assert counts.first()["rejected"]
