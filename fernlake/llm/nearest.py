"""Approximate nearest neighbours with multi-index hashing.

A rotation learned from a sample turns each vector into a binary code in
which near vectors differ in few bits.  Codes are cut into substrings, each
with an index of its own.  If two codes differ in at most ``r`` bits, some
substring differs in at most its share of ``r`` (the pigeonhole principle),
so looking up the near values of every substring retrieves every code within
the radius.  Those vectors are then ranked by their exact cosine.

The table is dealt into parts of bounded size, each with an index of its own
that is built once.  Spark sends every query to every part, where queries
stream past the index; each part returns its own best few, and a final ranking
merges them.  Queries for which the radius held too few vectors are searched
again without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fernlake.llm.common import stored

#: Vectors that teach the rotation and the radius, chosen by a hash of their content.
SAMPLE = 10_000
#: Vector components that are indexed together (64 MB), and the fewest vectors worth an index of their own.
PART_VALUES, PART_ROWS = 1 << 23, 2000
#: Share of true neighbours in the sample that the radius has to hold.
HELD = 0.98
PART_BITS = 8
DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class CodeModel:
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Binary codes as bytes, one row per vector; each byte is an indexed substring."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, neighbours: int, rounds: int = 30) -> CodeModel:
    """Learn the rotation (iterative quantisation of principal axes) and the radius."""
    vectors = unit(sample)
    mean, size = vectors.mean(axis=0), vectors.shape[1]
    axes = np.linalg.eigh(np.cov(vectors.T).reshape(size, size))[1][:, ::-1]
    projected = (vectors - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    model = CodeModel(mean, axes @ turn, 0)
    codes = model.codes(vectors)
    queries = np.arange(0, len(vectors), max(1, len(vectors) // 500))
    near = vectors[queries] @ vectors.T
    near[np.arange(len(queries)), queries] = -np.inf
    best = np.argsort(-near, axis=1)[:, :min(neighbours, len(vectors) - 1)]
    apart = np.bitwise_count(codes[queries][:, None] ^ codes[best]).sum(axis=2)
    model.radius = int(np.quantile(apart, HELD)) if apart.size else size
    return model


class CodeIndex:
    """The substring tables of one block of vectors."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, model: CodeModel | None):
        self.keys, self.vectors, self.units, self.model = keys, vectors, unit(vectors), model
        if model:
            self.codes = model.codes(self.units)
            self.order = np.argsort(self.codes, axis=0, kind="stable")
            self.sizes = [np.bincount(c, minlength=256) for c in self.codes.T]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most the radius."""
        parts = len(code)
        share, rest = divmod(self.model.radius, parts)
        found = np.zeros(len(self.keys), bool)
        for part in range(parts):
            # The first rest + 1 substrings carry the full share, the others one bit less.
            near = DISTANCE[code[part]] <= (share if part <= rest else share - 1)
            found[self.order[:, part][np.repeat(near, self.sizes[part])]] = True
        rows = np.flatnonzero(found)
        apart = np.bitwise_count(self.codes[rows] ^ code).sum(axis=1)
        return rows[apart <= self.model.radius]

    def search(self, key: int, query: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and cosines of the nearest vectors found, nearest first, equal ones by key."""
        own = unit(query[None])[0]
        rows = (self.within_radius(self.model.codes(own[None])[0]) if self.model
                else np.arange(len(self.keys)))
        rows = rows[self.keys[rows] != key]
        rough, limit = self.units[rows] @ own, neighbours
        while True:
            near = rows
            if len(rows) > limit:
                near = rows[rough >= np.partition(rough, -limit)[-limit] - 1e-9]
            chosen = self.vectors[near]
            exact = (chosen * query).sum(axis=1) / (
                np.sqrt((chosen * chosen).sum(axis=1)) * np.sqrt((query * query).sum()))
            order = np.lexsort((self.keys[near], -exact))
            keys = self.keys[near][order]
            first = np.sort(np.unique(keys, return_index=True)[1])[:neighbours]
            if len(first) == neighbours or len(near) == len(rows):
                return keys[first], exact[order][first]
            limit *= 8  # Rows of one key took the places of others.


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``(key, vector)`` that can take part: a key, and finite components that are not all zero."""
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("key").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _search(rows: DataFrame, queries: DataFrame, model: CodeModel | None, size: int, neighbours: int,
            parts: int) -> DataFrame:
    """The best of every part of ``rows`` for each query."""
    # Copies of one row are spread by the task that reads them, so no part gets them all.
    part = F.pmod(F.xxhash64("key", "vector", F.spark_partition_id()), F.lit(parts)).cast("int")
    dealt = rows.select(part.alias("part"), F.lit(False).alias("asked"), "key", "vector")
    everywhere = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                                F.lit(True).alias("asked"), "key", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = [], None
        for batch in batches:
            # The vectors of the part come first, then the queries.
            vectors = batch.num_rows - batch.column("asked").true_count
            if vectors:
                held.append(batch.slice(0, vectors))
            if vectors == batch.num_rows:
                continue
            if index is None:
                if not held:
                    return
                index = CodeIndex(np.concatenate([h.column("key").to_numpy() for h in held]),
                                  np.concatenate([_matrix(h.column("vector"), size) for h in held]), model)
                held = []
            asked = batch.slice(vectors)
            keys = asked.column("key").to_numpy()
            found = [index.search(k, q, neighbours) for k, q in zip(keys, _matrix(asked.column("vector"), size))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(keys, [len(f[0]) for f in found])),
                 pa.array(np.concatenate([f[0] for f in found])),
                 pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])

    return (dealt.unionByName(everywhere).repartitionById(parts, "part").sortWithinPartitions("asked")
            .mapInArrow(run, "query_id long, vec_id long, score double"))


def nearest_neighbours(spark: SparkSession, df: DataFrame, key: str, vector: str, queries: DataFrame,
                       neighbours: int = 5) -> DataFrame:
    """The nearest rows of ``df`` for every row of ``queries`` (same columns), by cosine.

    Returns ``(query_id, rank, vec_id, score)``; a row is never its own
    neighbour.  Equal scores go to the smaller key.  Vectors that are null,
    zero or hold null or non-finite components take no part, nor do those of
    another length than most.  A repeated key is searched once per row and
    its rows count as one neighbour, the nearest.  An empty table gives no
    rows.
    """
    rows = usable(df, key, vector)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["n"]
    rows = rows.where(F.size("vector") == size)
    asked = usable(queries, key, vector).where(F.size("vector") == size).dropDuplicates(["key"])
    place = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(place < SAMPLE / lengths["count"]).select("vector").limit(2 * SAMPLE).collect()
    model = learn_codes(np.array([r[0] for r in sample]), neighbours) if len(sample) > 100 else None

    tasks = min(spark.sparkContext.defaultParallelism, lengths["count"] // PART_ROWS)
    parts = max(1, tasks, -(-lengths["count"] * size // PART_VALUES))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(queries: DataFrame, with_model: CodeModel | None) -> DataFrame:
        once = (_search(rows, queries, with_model, size, neighbours, parts)
                .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
        return (once.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours)
                .select("query_id", "rank", "vec_id", "score"))

    if model is None:
        return best(asked, None)
    first = stored(spark, best(asked, model), "neighbours")
    full = first.where(F.col("rank") == neighbours).select(F.col("query_id").alias("key"))
    short = asked.join(full, "key", "left_anti")
    if short.isEmpty():
        return first
    return first.join(full.withColumnRenamed("key", "query_id"), "query_id", "left_semi").select(
        first.columns).union(best(short, None))
