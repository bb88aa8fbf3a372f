"""First-wins deduplication.

Spark rows have no order, so "first" is always an explicit ordering.  The
plan is one hash shuffle on the key followed by a per-key ranking; Spark
limits each key group to its first row before and after the shuffle
(window group limit), so a key with many copies does not hold them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                count_col: str | None = None) -> DataFrame:
    """Keep the first row per ``key`` by ``order``; optionally count copies per key."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(*order)
    ranked = df.withColumn("_first_rank", F.row_number().over(w))
    if count_col:
        ranked = ranked.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return ranked.where(F.col("_first_rank") == 1).drop("_first_rank")
