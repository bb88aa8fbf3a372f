"""Shards of nearly equal size by histogram sort.

Rows are ordered by a hash of their text, then of their key, so equal texts
are neighbours and every stretch of the order is a mixture of the corpus.
The boundaries between shards are searched for, not sampled: Spark counts the
exact bytes below candidate boundaries over all partitions, and the stretches
that hold a boundary are probed again one byte of the order deeper, until
every boundary meets the tolerance.  Only then do the rows move, once.

A boundary cuts a group of equal texts only if the group outweighs the
tolerance.  Shards are split further into parts of bounded rows and bytes, so
no task orders a whole shard or a whole group of copies.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fernlake.llm.common import stored

#: Bytes of the order that the first count looks at, and all that there are.
FIRST_PROBE, ORDER_BYTES = 2, 24
#: Rows that one task orders, about.
PART_ROWS = 1 << 20


@dataclass
class Boundary:
    """A place in the order, searched for by the share of the corpus below it."""

    below: float
    tolerance: float
    #: Whether a shard begins here; else only a part does.
    shard: bool
    #: Stretch of the order that holds it, and the bytes and rows before that stretch.
    stretch: bytes = b""
    size: int = 0
    rows: int = 0
    #: First possible place in the order at or after the boundary.
    start: bytes | None = None


def after(stretch: bytes) -> bytes:
    """The first place in the order behind a stretch."""
    following = int.from_bytes(stretch) + 1
    return following.to_bytes(len(stretch)) if following >> 8 * len(stretch) == 0 else b"\xff" * (ORDER_BYTES + 1)


def refine(boundaries: list[Boundary], counts: pd.DataFrame, size: int, rows: int) -> None:
    """Moves each open boundary into one of the counted stretches, or settles it at the nearer end of that."""
    counts = counts.sort_values("stretch")
    parents = dict(list(counts.groupby(counts["stretch"].str[:len(boundaries[0].stretch)])))
    for b in boundaries:
        inner = parents[b.stretch]
        sizes = np.concatenate([[0], np.cumsum(inner["size"])]) + b.size
        before = np.concatenate([[0], np.cumsum(inner["rows"])]) + b.rows
        # Shards are equal in bytes; parts must also bound the rows, which may be many and short.
        share = sizes / size if b.shard else (sizes / size + before / rows) / 2
        at = min(int(np.searchsorted(share, b.below, "right")) - 1, len(inner) - 1)
        stretch, end = inner["stretch"].iat[at], int(share[at + 1] - b.below < b.below - share[at])
        b.stretch, b.size, b.rows = stretch, int(sizes[at]), int(before[at])
        if abs(share[at + end] - b.below) <= b.tolerance or inner["rows"].iat[at] == 1:
            b.start = after(stretch) if end else stretch
            b.size, b.rows = int(sizes[at + end]), int(before[at + end])


def find_boundaries(ordered: DataFrame, shards: int, tolerance: float, part_rows: int) -> list[Boundary]:
    """Boundaries of all shards and parts, in order, by repeated exact counts."""
    size, rows = ordered.agg(F.sum("_size"), F.count("*")).first()
    parts = -(-rows // part_rows)
    boundaries = [Boundary(i / shards, tolerance / shards, True) for i in range(1, shards)]
    boundaries += [Boundary(i / parts, 0.25 / parts, False) for i in range(1, parts)]
    depth, open_ = FIRST_PROBE, boundaries if rows else []
    while open_:
        within = {b.stretch for b in open_}
        probed = ordered
        if depth > FIRST_PROBE:
            probed = ordered.where(F.substring("_order", 1, depth - 1).isin([bytearray(s) for s in within]))
        counts = (probed.groupBy(F.substring("_order", 1, depth).alias("stretch"))
                  .agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).toPandas())
        counts["stretch"] = counts["stretch"].map(bytes)
        refine(open_, counts, size, rows)
        open_ = [b for b in open_ if b.start is None]
        depth += 1
    return sorted((b for b in boundaries if b.start is not None), key=lambda b: (b.start, b.shard))


def deal_by_size(spark: SparkSession, df: DataFrame, key: str, text_hash: str, size: str, shards: int,
                 tolerance: float = 0.01, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of ``df`` with a ``shard`` from 0 and a ``slot``, their place in the shard.

    The summed ``size`` of each shard differs from an equal share by at most
    twice ``tolerance`` of it, or by one row where a single row weighs more.
    ``text_hash`` is a 64-bit hash of the text; equal ones stay together as
    far as that allows.  Slots run from 0 without gaps.

    Null keys and hashes are dealt like others, and repeated rows are told
    apart, so any of them may fill several shards.  With fewer rows than
    shards some shards stay empty; an empty table has no rows.  The rows are
    written once to the shared folder, so ``df`` should hold only what the
    shards need.  Its columns must not be called ``shard`` or ``slot``.
    """
    digits = [F.lpad(F.hex(c), 16, "0") for c in (F.coalesce(text_hash, F.lit(0)), F.xxhash64(key),
                                                 F.monotonically_increasing_id())]
    ordered = stored(spark, df.select("*", F.col(size).alias("_size"), F.unhex(F.concat(*digits)).alias("_order")),
                     "shard-order")
    starts, places = [], [(0, 0, 0)]
    for b in find_boundaries(ordered, shards, tolerance, part_rows):
        _, shard, shard_rows = places[-1]
        starts.append(b.start)
        places.append((b.rows, shard + 1, b.rows) if b.shard else (b.rows, shard, shard_rows))
    table = pd.DataFrame({"part": range(len(places)), "shard": [p[1] for p in places],
                          "first": [p[0] - p[2] for p in places]})

    @F.pandas_udf("part int, shard int, first long")
    def place(order: pd.Series) -> pd.DataFrame:
        return table.iloc[[bisect_right(starts, o) for o in order]]

    in_part = F.row_number().over(Window.partitionBy("_place.part").orderBy("_order"))
    return (ordered.withColumn("_place", place("_order"))
            .select(*df.columns, F.col("_place.shard").alias("shard"),
                    (F.col("_place.first") + in_part - 1).alias("slot")))
