"""Dataset lineage as graphs of node and edge rows.

A dataset's lineage is stored as JSON in one of two forms: the old list
form ``{upstream, process, downstream}`` whose items are ids or objects
naming an id, or the graph form ``{version, nodes, edges}``.  Both are
normalised to node and edge rows keyed by dataset.  Levels and cycles are
found within each dataset's graph, impact over the joined graph of them all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LEVEL = 50

ROLE_ORDER = {"center": 0, "upstream": 1, "downstream": 2}

OUTPUT_COLUMNS = ("dataset_id", "element", "element_id", "role", "source", "target", "label",
                  "status")


def _item_id(x: Column) -> Column:
    """An old-form item's id: the text itself, or ``datasetId``, ``id``, ``dataset_id``."""
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string")).otherwise(
        F.coalesce(F.try_variant_get(x, "$.datasetId", "string"),
                   F.try_variant_get(x, "$.id", "string"),
                   F.try_variant_get(x, "$.dataset_id", "string")))


def _classified(datasets: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("lineage_json"))
    kind = F.schema_of_variant(F.col("_v"))
    is_obj = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    nodes = F.try_variant_get(F.col("_v"), "$.nodes", "array<variant>")
    has_old = (F.try_variant_get(F.col("_v"), "$.upstream", "variant").isNotNull()
               | F.try_variant_get(F.col("_v"), "$.process", "variant").isNotNull()
               | F.try_variant_get(F.col("_v"), "$.downstream", "variant").isNotNull())
    form = (F.when(F.col("_v").isNull() | (kind == "VOID"), F.lit("fallback"))
            .when(~is_obj, F.lit("error"))
            .when(F.try_variant_get(F.col("_v"), "$.nodes", "variant").isNotNull(),
                  F.when(nodes.isNotNull(), F.lit("graph")).otherwise(F.lit("fallback")))
            .when(has_old, F.lit("old"))
            .otherwise(F.lit("fallback")))
    return (datasets.select(F.col("id").alias("dataset_id"), v.alias("_v"))
            .withColumn("_form", form))


def _node(dataset_id: Column, node_id: Column, role: Column, label: Column,
          order: Column) -> list[Column]:
    return [dataset_id.alias("dataset_id"), F.lit("node").alias("element"),
            node_id.alias("element_id"), role.alias("role"),
            F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("target"),
            label.alias("label"), order.alias("_order")]


def _edge(dataset_id: Column, edge_id: Column, source: Column, target: Column, label: Column,
          order: Column) -> list[Column]:
    return [dataset_id.alias("dataset_id"), F.lit("edge").alias("element"),
            edge_id.alias("element_id"), F.lit(None).cast("string").alias("role"),
            source.alias("source"), target.alias("target"), label.alias("label"),
            order.alias("_order")]


def _first_per_key(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("dataset_id", "element", "element_id").orderBy("_order")
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def normalize_lineage(datasets: DataFrame) -> DataFrame:
    """Node and edge rows of every dataset's lineage, with a per-dataset status.

    Status ``ok`` for a usable old-form or graph-form lineage; ``fallback``
    (one centre node) for null or unparseable JSON, an object of neither
    form, or a graph without the centre; ``error`` (a single status row,
    no nodes) for JSON that is not an object.  A repeated node or edge id
    keeps its first occurrence.
    """
    c = _classified(datasets)
    ds = F.col("dataset_id")

    # Old form: the centre, then upstream and downstream items in order.
    old = c.where(F.col("_form") == "old").select(
        "dataset_id",
        F.try_variant_get(F.col("_v"), "$.upstream", "array<variant>").alias("_up"),
        F.try_variant_get(F.col("_v"), "$.downstream", "array<variant>").alias("_down"),
        F.try_variant_get(F.col("_v"), "$.process[0]", "string").alias("_process"))
    ups = old.select("dataset_id", "_process", F.posexplode("_up").alias("_pos", "_x")).select(
        "dataset_id", "_process", "_pos", _item_id(F.col("_x")).alias("_id")).where(
        F.col("_id").isNotNull())
    downs = old.select("dataset_id", "_process",
                       F.posexplode("_down").alias("_pos", "_x")).select(
        "dataset_id", "_process", "_pos", _item_id(F.col("_x")).alias("_id")).where(
        F.col("_id").isNotNull())
    old_nodes = (old.select(*_node(ds, ds, F.lit("center"), ds, F.lit(0)))
                 .unionByName(ups.select(*_node(ds, F.col("_id"), F.lit("upstream"), F.col("_id"),
                                                1000 + F.col("_pos"))))
                 .unionByName(downs.select(*_node(ds, F.col("_id"), F.lit("downstream"),
                                                  F.col("_id"), 1_000_000 + F.col("_pos")))))
    old_edges = (ups.select(*_edge(ds, F.concat(F.col("_id"), F.lit("->"), ds), F.col("_id"), ds,
                                   F.col("_process"), F.col("_pos")))
                 .unionByName(downs.select(*_edge(ds, F.concat(ds, F.lit("->"), F.col("_id")), ds,
                                                  F.col("_id"), F.col("_process"),
                                                  1_000_000 + F.col("_pos")))))

    # Graph form: nodes and edges pass through.
    graph = c.where(F.col("_form") == "graph")
    g_nodes = graph.select(
        "dataset_id",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.nodes", "array<variant>"))
        .alias("_pos", "_x"))
    g_nodes = g_nodes.select(*_node(
        ds, F.try_variant_get(F.col("_x"), "$.id", "string"),
        F.try_variant_get(F.col("_x"), "$.kind", "string"),
        F.try_variant_get(F.col("_x"), "$.label", "string"), F.col("_pos"))).where(
        F.col("element_id").isNotNull())
    g_edges = graph.select(
        "dataset_id",
        F.posexplode_outer(F.try_variant_get(F.col("_v"), "$.edges", "array<variant>"))
        .alias("_pos", "_x")).where(F.col("_x").isNotNull())
    src = F.try_variant_get(F.col("_x"), "$.source", "string")
    tgt = F.try_variant_get(F.col("_x"), "$.target", "string")
    g_edges = g_edges.select(*_edge(
        ds, F.coalesce(F.try_variant_get(F.col("_x"), "$.id", "string"),
                       F.concat(src, F.lit("->"), tgt)),
        src, tgt, F.try_variant_get(F.col("_x"), "$.label", "string"), F.col("_pos"))).where(
        F.col("element_id").isNotNull())
    with_centre = (g_nodes.where(F.col("element_id") == F.col("dataset_id"))
                   .select("dataset_id").distinct())
    g_rows = (g_nodes.unionByName(g_edges)
              .join(with_centre, "dataset_id", "left_semi"))

    rows = _first_per_key(old_nodes.unionByName(old_edges).unionByName(g_rows)).withColumn(
        "status", F.lit("ok"))

    placed = rows.select("dataset_id").distinct()
    fallback = (c.where(F.col("_form") != "error").join(placed, "dataset_id", "left_anti")
                .select(*_node(ds, ds, F.lit("center"), ds, F.lit(0)))
                .withColumn("status", F.lit("fallback")))
    error = c.where(F.col("_form") == "error").select(
        ds, F.lit("status").alias("element"), ds.alias("element_id"),
        *[F.lit(None).cast("string").alias(n) for n in ("role", "source", "target", "label")],
        F.lit(0).alias("_order"), F.lit("error").alias("status"))
    return rows.unionByName(fallback).unionByName(error).select(*OUTPUT_COLUMNS)


def assemble_lineage(normalized: DataFrame) -> DataFrame:
    """One JSON graph document per dataset: nodes centre, upstream, downstream, others."""
    rows = normalized.where(F.col("status").isin("ok", "fallback"))
    role_rank = F.coalesce(*[F.when(F.col("role") == r, F.lit(i)) for r, i in ROLE_ORDER.items()],
                           F.lit(len(ROLE_ORDER)))
    nodes = (rows.where(F.col("element") == "node")
             .groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct(
                 role_rank.alias("_g"), F.col("element_id").alias("id"),
                 F.col("label").alias("label"), F.col("role").alias("kind")))).alias("_nodes")))
    edges = (rows.where(F.col("element") == "edge")
             .groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct(
                 F.col("element_id").alias("id"), "source", "target", "label"))).alias("_edges")))
    j = nodes.join(edges, "dataset_id", "left")
    node_list = F.transform("_nodes", lambda n: F.struct(n["id"].alias("id"),
                                                         n["label"].alias("label"),
                                                         n["kind"].alias("kind")))
    edge_list = F.coalesce(F.col("_edges"), F.array().cast(
        "array<struct<id:string,source:string,target:string,label:string>>"))
    doc = F.to_json(F.struct(F.lit(1).alias("version"), node_list.alias("nodes"),
                             edge_list.alias("edges")))
    return j.select("dataset_id", F.size("_nodes").cast("bigint").alias("node_count"),
                    F.size(edge_list).cast("bigint").alias("edge_count"),
                    doc.alias("document"))


def check_graph(datasets: DataFrame) -> DataFrame:
    """Repeated node ids, repeated edge ids and dangling edges of stored graph-form lineage."""
    c = _classified(datasets).where(F.col("_form") == "graph")
    nodes = c.select("dataset_id", F.explode(
        F.try_variant_get(F.col("_v"), "$.nodes", "array<variant>")).alias("_x")).select(
        "dataset_id", F.try_variant_get(F.col("_x"), "$.id", "string").alias("node_id"))
    edges = c.select("dataset_id", F.explode(
        F.try_variant_get(F.col("_v"), "$.edges", "array<variant>")).alias("_x")).select(
        "dataset_id", F.try_variant_get(F.col("_x"), "$.id", "string").alias("edge_id"),
        F.try_variant_get(F.col("_x"), "$.source", "string").alias("source"),
        F.try_variant_get(F.col("_x"), "$.target", "string").alias("target"))
    dup_nodes = (nodes.groupBy("dataset_id", "node_id").count().where(F.col("count") > 1)
                 .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("dup_nodes")))
    dup_edges = (edges.where(F.col("edge_id").isNotNull()).groupBy("dataset_id", "edge_id")
                 .count().where(F.col("count") > 1)
                 .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("dup_edges")))
    ids = nodes.where(F.col("node_id").isNotNull()).select(
        "dataset_id", F.col("node_id").alias("_n")).distinct()
    e = (edges.withColumn("_e", F.monotonically_increasing_id())
         .join(ids.withColumnRenamed("_n", "source").withColumn("_s", F.lit(True)),
               ["dataset_id", "source"], "left")
         .join(ids.withColumnRenamed("_n", "target").withColumn("_t", F.lit(True)),
               ["dataset_id", "target"], "left"))
    dangling = (e.where(F.col("_s").isNull() | F.col("_t").isNull())
                .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("dangling_edges")))
    out = (c.select("dataset_id").join(dup_nodes, "dataset_id", "left")
           .join(dup_edges, "dataset_id", "left").join(dangling, "dataset_id", "left"))
    cnt = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
           for n in ("dup_nodes", "dup_edges", "dangling_edges")]
    out = out.select("dataset_id", *cnt)
    return out.withColumn("valid", (F.col("dup_nodes") == 0) & (F.col("dup_edges") == 0)
                          & (F.col("dangling_edges") == 0))


def _known_edges(rows: DataFrame) -> DataFrame:
    """Edges between nodes of the dataset graph that holds them."""
    nodes = rows.where(F.col("element") == "node").select("dataset_id", F.col("element_id").alias("node_id"))
    return (rows.where(F.col("element") == "edge").select("dataset_id", "source", "target")
            .join(nodes.withColumnRenamed("node_id", "source"), ["dataset_id", "source"], "left_semi")
            .join(nodes.withColumnRenamed("node_id", "target"), ["dataset_id", "target"], "left_semi"))


def _distances(start: str, steps: dict[str, set[str]], within: set[str]) -> dict[str, int]:
    """Fewest steps from ``start`` to every node that can be reached ``within`` a set."""
    found, frontier = {start: 0}, [start]
    while frontier:
        frontier = [m for n in frontier for m in steps[n] & within
                    if m not in found and found.setdefault(m, found[n] + 1)]
    return found


def strong_components(after: dict[str, set[str]], before: dict[str, set[str]]) -> list[set[str]]:
    """Sets of nodes that reach each other, each behind all those that lead to it.

    Nodes without a predecessor are trimmed off one by one.  What stays is
    split around any of its nodes: those that lead to it, those that also
    follow it (its component), the unrelated ones and those that only follow.
    """
    out, todo = [], [(set(after), False)]
    while todo:
        part, done = todo.pop()
        if done:
            out.append(part)
            continue
        free = [n for n in part if part.isdisjoint(before[n])]
        while free:
            node = free.pop()
            part.remove(node)
            out.append({node})
            free += [n for n in after[node] & part if part.isdisjoint(before[n])]
        if part:
            pivot = next(iter(part))
            behind, ahead = (set(_distances(pivot, steps, part)) for steps in (after, before))
            todo += [(behind - ahead, False), (part - behind - ahead, False), (behind & ahead, True),
                     (ahead - behind, False)]
    return out


def graph_levels(centre: str, nodes: set[str], edges: set[tuple[str, str]]) -> dict[str, tuple[int, bool]]:
    """Level of every node, and whether it lies on a cycle; see :func:`lineage_levels`."""
    after, before = ({n: set() for n in nodes} for _ in range(2))
    for source, target in edges:
        after[source].add(target)
        before[target].add(source)
    up = _distances(centre, before, nodes) if centre in nodes else {}
    longest, cyclic = ({centre: 0} if centre in nodes else {}), set()
    for component in strong_components(after, before):
        if len(component) > 1 or any(n in after[n] for n in component):
            cyclic |= component
        # Only within a cycle can a path meet itself, so only there are its nodes remembered.
        paths = {(n, frozenset([n])): longest[n] for n in component & longest.keys()} if len(component) > 1 else {}
        while paths:
            longer = {}
            for (node, seen), length in paths.items():
                longest[node] = max(longest.get(node, 0), length)
                for n in after[node] & component - seen if length < MAX_LEVEL else ():
                    key = n, seen | {n}
                    longer[key] = max(longer.get(key, 0), length + 1)
            paths = longer
        for node in component & longest.keys():
            for n in after[node] - component:
                longest[n] = max(longest.get(n, 0), longest[node] + 1)
    return {n: (min(longest[n], MAX_LEVEL) if n in longest else -up.get(n, 0), n in cyclic) for n in nodes}


def lineage_levels(normalized: DataFrame) -> DataFrame:
    """Level and cycle flag of every node of each usable lineage graph.

    Downstream level: the most edges on a path from the centre that
    repeats no node (at most ``MAX_LEVEL``).  Upstream level: minus the
    fewest edges from the node to the centre.  Downstream wins when a node
    is reachable both ways; the centre and unreachable nodes are 0.  A node
    is in a cycle when a walk from it returns to it.  Edges to unknown
    nodes are ignored.

    A graph comes from one stored document, so one task holds it whole and
    all graphs are walked in a single shuffle.
    """
    def levels(graph: pa.Table) -> pa.Table:
        rows = graph.to_pylist()
        dataset = rows[0]["dataset_id"]
        nodes = {r["element_id"] for r in rows if r["element"] == "node"}
        edges = {(r["source"], r["target"]) for r in rows if r["element"] == "edge"}
        found = graph_levels(dataset, nodes, {e for e in edges if nodes.issuperset(e)})
        return pa.table({"dataset_id": [dataset] * len(found), "node_id": list(found),
                         "level": pa.array([level for level, _ in found.values()], pa.int32()),
                         "in_cycle": pa.array([cyclic for _, cyclic in found.values()], pa.bool_())})

    return (normalized.where(F.col("status").isin("ok", "fallback"))
            .select("dataset_id", "element", "element_id", "source", "target").groupBy("dataset_id")
            .applyInArrow(levels, "dataset_id string, node_id string, level int, in_cycle boolean"))


def lineage_impact(normalized: DataFrame, datasets: DataFrame,
                   checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Everything downstream of each dataset in the joined lineage graph of all datasets.

    Graphs are joined where they name the same node.  All datasets advance
    one edge per join, and only over nodes new to them, so the work is that
    of the result.  ``distance`` is the fewest edges; a dataset never
    affects itself.  ``checkpoint`` cuts the plan after each step.
    """
    cut = checkpoint or (lambda df: df)
    edges = cut(_known_edges(normalized).where("source <> target").select("source", "target").distinct())
    catalog = datasets.select(F.col("id").alias("dataset_id")).distinct()
    frontier = catalog.withColumn("affected_id", F.col("dataset_id"))
    reached = []
    for distance in count(1):
        step = (frontier.join(edges, frontier["affected_id"] == edges["source"])
                .select("dataset_id", F.col("target").alias("affected_id")).distinct()
                .where(F.col("affected_id") != F.col("dataset_id")))
        if reached:
            step = step.join(reduce(DataFrame.unionByName, reached), ["dataset_id", "affected_id"], "left_anti")
        frontier = cut(step)
        if reached and frontier.isEmpty():
            break
        reached.append(frontier.withColumn("distance", F.lit(distance)))
    found = reduce(DataFrame.unionByName, reached)
    known = catalog.select(F.col("dataset_id").alias("affected_id"), F.lit(True).alias("in_catalog"))
    return found.join(known, "affected_id", "left").select(
        "dataset_id", "affected_id", "distance", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
