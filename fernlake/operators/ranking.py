"""Ranks over a whole ordered result without moving it into one task.

``Window.orderBy`` with no partition puts every row in one task.  Three
shapes avoid that:

* :func:`ranked_top` for a bounded head (top-k, one page): Spark plans the
  sort as a distributed top-k and only those rows are ranked.
* :func:`sorted_rank` for a whole result: a range-partitioned sort with
  per-slice offsets, whatever the key distribution.
* :func:`bucket_rank` for a whole result whose buckets are known to stay
  small: rows are ranked inside buckets whose order agrees with the sort
  order, and each bucket's offset is the running count of the buckets
  before it, computed over one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fernlake.session import checkpoint_root


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank",
               offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of ``df`` in ``order`` with their 1-based rank.

    ``order`` must be total (end with a unique key) for the rank to be
    repeatable.
    """
    top = df.orderBy(*order).limit(offset + k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_col) > offset)


def bucket_rank(df: DataFrame, order: list[Column], bucket: Column, descending: bool,
                rank_col: str = "rank") -> DataFrame:
    """1-based rank of every row of ``df`` in ``order``.

    ``bucket`` must be monotone in ``order``: ascending buckets for an
    ascending first sort key, descending ones (``descending=True``) for a
    descending key; rows with a null bucket must sort last.
    """
    b = df.withColumn("_bucket", bucket)
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    b = b.withColumn("_within", within)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col("_bucket").desc_nulls_last() if descending else F.col(
        "_bucket").asc_nulls_last()
    before = (Window.orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per bucket: the caller picks buckets of bounded number (days).
    offsets = offsets.select(F.col("_bucket").alias("_ob"), "_offset")
    return (b.join(F.broadcast(offsets), F.col("_bucket").eqNullSafe(F.col("_ob")))
            .withColumn(rank_col, (F.col("_offset") + F.col("_within")).cast("int"))
            .drop("_bucket", "_ob", "_within", "_offset"))


def sorted_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                group: str | None = None) -> DataFrame:
    """1-based rank of every row of ``df`` in ``order``, with no hot window group.

    With ``group``, ranks start anew for each of that column's few values.

    Spark sorts the rows by range partitioning (sampled bounds), so each
    task holds one contiguous slice of the order whatever the key
    distribution.  Each row's rank is its position inside its slice plus
    the number of rows in the slices before it; the offsets have one row
    per slice, a size bounded by the partition count.  The numbered rows
    are checkpointed to the shared folder so both uses see the same slices.
    ``order`` must be total (end with a unique key).
    """
    checkpoint_root(df.sparkSession)
    numbered = (df.orderBy(*([group] if group else []), *order)
                .withColumn("_slice", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    within = F.col("_pos") - F.shiftleft(F.col("_slice").cast("bigint"), 33)
    ranked = (numbered.join(F.broadcast(offsets), "_slice")
              .withColumn(rank_col, (F.col("_offset") + within + 1).cast("int"))
              .drop("_slice", "_pos", "_offset"))
    if group is None:
        return ranked
    before_group = ranked.groupBy(group).agg((F.min(rank_col) - 1).alias("_before"))
    return ranked.join(before_group, group).withColumn(rank_col, F.col(rank_col) - F.col("_before")).drop("_before")
