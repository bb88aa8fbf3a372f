"""Lineage documents and nested listings."""

from __future__ import annotations

import json

from fernlake.operators import catalog, lineage
from fernlake.sources.tables import read_table


def test_lineage_documents_hold_every_node_and_edge_in_order(spark, odd_dir):
    normal = lineage.normalize_lineage(read_table(spark, odd_dir, "catalog_datasets"))
    expected = {}
    for r in normal.where("status IN ('ok', 'fallback')").collect():
        nodes, edges = expected.setdefault(r["dataset_id"], ([], []))
        if r["element"] == "node":
            nodes.append({"id": r["element_id"], "label": r["label"], "kind": r["role"]})
        elif r["element"] == "edge":
            edges.append({"id": r["element_id"], "source": r["source"], "target": r["target"], "label": r["label"]})
    place = {"center": 0, "upstream": 1, "downstream": 2}
    got = lineage.assemble_lineage(normal).collect()
    assert {r["dataset_id"] for r in got} == set(expected)
    for r in got:
        nodes, edges = expected[r["dataset_id"]]
        document = json.loads(r["document"])
        order = [(place.get(n.get("kind"), 3), n["id"]) for n in document["nodes"]]
        assert order == sorted(order) and (r["node_count"], r["edge_count"]) == (len(nodes), len(edges))
        assert [e["id"] for e in document["edges"]] == sorted(e["id"] for e in edges)
        for kind, rows in (("nodes", nodes), ("edges", edges)):
            filled = [{k: v for k, v in row.items() if v is not None} for row in rows]
            assert sorted(document[kind], key=repr) == sorted(filled, key=repr)


def test_listing_children_are_nested_in_display_order(spark):
    listings = spark.createDataFrame([("a", "first"), ("b", "without children")], "id string, title string")
    child = "listing_id string, display_order int, title string, id string, url string"
    needs = spark.createDataFrame([("a", 2, "x", "n1", "u"), ("a", 1, "z", "n2", None), ("a", 1, "y", "n3", "v"),
                                   ("gone", 1, "w", "n4", "u")], child)
    nested = {r["id"]: r for r in catalog.nest_children(listings, needs, needs.where("false")).collect()}
    assert [n["id"] for n in nested["a"]["needs"]] == ["n3", "n2", "n1"]
    assert nested["a"]["resources"] == nested["b"]["needs"] == [] and set(nested) == {"a", "b"}
