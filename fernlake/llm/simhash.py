"""Near-duplicate texts by SimHash fingerprints and vantage-point partitioning.

A fingerprint has 64 bits; texts link if theirs differ in few.  Distinct
fingerprints are dealt to shards by their distance to vantage points: at each
level one side takes the near ones, the other the far ones.  By the triangle
inequality two linked fingerprints differ little in that distance, so those
just inside the boundary go to both sides and every linked pair meets in some
shard.  A shard finds its connected groups; the groups of all shards are then
joined into components with DataFrame operations.

Copies share a fingerprint and collapse before any comparison, so a group of
copies of any size costs one fingerprint.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fernlake.llm.common import key_and_text, map_batches, stored

SEED = 42
#: Aimed-at number of fingerprints in a shard, and in a leaf of the tree inside a shard.
SHARD, LEAF = 1 << 16, 1 << 11
#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a whole text, as an unsigned number.

    A-Z are lower-cased, words are separated by ASCII white space, repeated
    shingles count each time, and a shorter text is one shingle.  A text
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        part = hashes[at:at + AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    return np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)


def levels(count: int, aim: int) -> int:
    """Levels that bring parts down to ``aim``; a side keeps about 65 percent of the part above."""
    return max(0, math.ceil(math.log(max(count, 1) / aim) / -math.log(0.65)))


def vantage_points(sample: np.ndarray, depth: int) -> list[tuple[np.uint64, int]]:
    """One vantage point and its median distance per level, from a sample of fingerprints."""
    chosen = sample[np.linspace(0, len(sample) - 1, depth).astype(int)]
    return [(p, int(np.median(np.bitwise_count(sample ^ p)))) for p in chosen]


def shards_of(prints: np.ndarray, points: list[tuple[np.uint64, int]],
              max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (shard, row): every shard that each fingerprint has to be in."""
    shard, row = np.zeros(len(prints), np.int64), np.arange(len(prints))
    for point, middle in points:
        distance = np.bitwise_count(prints[row] ^ point).astype(int)
        near, far = distance <= middle, distance > middle - max_bits
        shard = np.concatenate([2 * shard[near], 2 * shard[far] + 1])
        row = np.concatenate([row[near], row[far]])
    return shard, row


def linked_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs (fingerprint, smaller one of its group) that connect all linked fingerprints of a set.

    Large sets are searched leaf by leaf; groups that go through several
    leaves keep the fingerprints they share.
    """
    prints = np.sort(prints)
    depth = levels(len(prints), LEAF)
    if not depth:
        return _leaf_groups(prints, max_bits)
    sample = prints[np.random.default_rng(0).permutation(len(prints))[:10_000]]
    leaf, row = shards_of(prints, vantage_points(sample, depth), max_bits)
    order = np.argsort(leaf, kind="stable")
    cuts = np.flatnonzero(np.diff(leaf[order])) + 1
    found = [_leaf_groups(np.sort(prints[row[part]]), max_bits) for part in np.split(order, cuts)]
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _leaf_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """As :func:`linked_groups` for a few sorted fingerprints.

    Each is compared only with those not reached yet, so a dense group is
    used up quickly.
    """
    root = prints.copy()
    left = np.arange(len(prints))
    while len(left):
        start, left = left[0], left[1:]
        front = [start]
        while front and len(left):
            near = np.bitwise_count(prints[left] ^ prints[front.pop()]) <= max_bits
            if near.any():
                reached = left[near]
                root[reached] = prints[start]
                front.extend(reached.tolist())
                left = left[~near]
    return np.stack([prints, root])[:, prints != root]


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of ``edges (a, b)``: every node but the smallest with that smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are attached to the smallest node around it.  Only
    minima are gathered per node, so a hub with many neighbours is no burden.
    """
    def attach(pairs: DataFrame, to_larger: bool) -> DataFrame:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
            if to_larger else pairs
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = around.join(least, "a")
        if to_larger:
            out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return out.where("a != b").distinct()

    def mark(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = stored(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = mark(pairs)
    while before[0]:
        pairs = stored(spark, attach(attach(pairs, True), False), "links")
        after = mark(pairs)
        if after == before:
            break
        before = after
    return pairs


def near_duplicate_groups(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Groups of linked fingerprints.

    ``prints`` has a long column ``fingerprint``.  Returns ``(fingerprint,
    root)`` for the fingerprints that are linked to a smaller one, directly
    or through others; all others are their own root.
    """
    distinct = prints.select("fingerprint").distinct()
    distinct = stored(spark, distinct, "fingerprints")
    count = distinct.count()
    depth = levels(count, SHARD)
    points = []
    if depth:
        place = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) / float(1 << 30)
        sample = distinct.where(place < 20_000 / count).orderBy(F.xxhash64("fingerprint")).collect()
        points = vantage_points(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth)

    def deal():
        def apply(batch: pa.RecordBatch) -> dict:
            own = batch.column(0).to_numpy()
            shard, row = shards_of(own.view(np.uint64), points, max_bits)
            return {"shard": shard, "fingerprint": own[row]}
        return apply

    def link(table: pa.Table) -> pa.Table:
        a, b = linked_groups(table.column("fingerprint").to_numpy().view(np.uint64), max_bits).view(np.int64)
        return pa.table({"a": a, "b": b})

    links = (map_batches(distinct, "shard long, fingerprint long", deal)
             .groupBy("shard").applyInArrow(link, "a long, b long"))
    return components(spark, links).toDF("fingerprint", "root")


def near_duplicates(spark: SparkSession, df: DataFrame, key: str, text: str, shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate component of every whole text.

    Returns ``(key, fingerprint, component_id)``, one row per input row:
    the fingerprint as 16 hexadecimal digits, and the smallest key of all rows
    reachable over links of at most ``max_bits`` differing bits, itself
    included.  Null and empty texts have fingerprint zero and are linked like
    any other.  Null keys are never the smallest unless a component has no
    other.
    """
    def hashed():
        def apply(batch: pa.RecordBatch) -> dict:
            return {"key": batch.column("key"),
                    "fingerprint": fingerprints(batch.column("text").to_pylist(), shingle_words)}
        return apply

    rows = key_and_text(df, key, text)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long"
    prints = stored(spark, map_batches(rows, schema, hashed), "fingerprints")
    groups = near_duplicate_groups(spark, prints, max_bits)
    smallest = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    rooted = smallest.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def one_per_group(spark: SparkSession, df: DataFrame, key: str, text: str, shingle_words: int = 3,
                  max_bits: int = 3) -> DataFrame:
    """``df`` with one row of each near-duplicate component: that with the smallest key.

    All columns stay as they are.  Of rows with equal keys one is kept, by a
    hash of its text; rows with null keys come last.
    """
    at, own, group = df.columns.index(text), "near_duplicate_fingerprint", "near_duplicate_group"
    schema = StructType([*df.schema.fields]).add(own, LongType())

    def add(batches):
        for batch in batches:
            prints = fingerprints(batch.column(at).to_pylist(), shingle_words)
            yield batch.append_column(own, pa.array(prints))

    marked = stored(spark, df.mapInArrow(add, schema), "marked-texts")
    groups = near_duplicate_groups(spark, marked.select(F.col(own).alias("fingerprint")), max_bits)
    root = "near_duplicate_root"
    grouped = marked.join(groups.toDF(own, root), own, "left").withColumn(group, F.coalesce(root, own))
    first = Window.partitionBy(group).orderBy(F.col(key).asc_nulls_last(), F.xxhash64(text))
    return (grouped.withColumn("near_duplicate_rank", F.row_number().over(first))
            .where("near_duplicate_rank = 1").select(*(marked[c] for c in df.columns)))
