"""Shards of equal size: balance, gapless slots, hot groups and odd rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fernlake.llm import queries, shards


def deal(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "id long, text string, part string")
    docs = docs.select("id", "part", F.xxhash64("text").alias("hash"),
                       (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    return shards.deal_by_size(spark, docs, "id", "hash", "size", **settings).toPandas()


def check(found: pd.DataFrame, rows: int) -> pd.Series:
    assert len(found) == rows
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    return found.groupby("shard")["size"].sum()


def test_documents_fill_shards_evenly(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = queries.document_shards(spark, tables).toPandas()
    sizes = check(found, spark.read.parquet(f"{tables}/documents.parquet").count())
    assert len(sizes) == 16 and sizes.max() < 1.02 * sizes.min()
    texts = found.groupby("text_crc32")["shard"].nunique()
    assert (texts > 1).sum() < 15


@pytest.mark.parametrize("copies", ["", "one text that a third of all rows hold", None])
def test_a_hot_text_is_cut_where_balance_needs_it(spark, copies):
    rows = [(i, copies if i % 3 == 0 else f"text {i} " * (i % 40), "x") for i in range(6000)]
    found = deal(spark, rows, shards=8, part_rows=500)
    sizes = check(found, 6000)
    assert len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()


def test_repeated_rows_null_keys_and_few_rows(spark):
    same = deal(spark, [(7, "the same row", "x")] * 900, shards=4)
    assert set(check(same, 900)) == {225 * 13}
    few = deal(spark, [(None, None, None), (1, "", "x"), (2, "long " * 50, "x")], shards=16)
    check(few, 3)
    assert few["shard"].between(0, 15).all()
    assert len(deal(spark, [], shards=16)) == 0


def test_the_place_of_a_row_does_not_depend_on_the_layout(spark):
    rows = [(i, f"text {i}", "x") for i in range(500)]
    one, other = (deal(spark, r, shards=4).set_index("id").sort_index() for r in (rows, rows[::-1]))
    pd.testing.assert_frame_equal(one[["shard", "slot"]], other[["shard", "slot"]])
