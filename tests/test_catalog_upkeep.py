"""Column profiles, deletions with dependents, restored archives and replicated records."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fernlake.operators import deletion
from fernlake.operators.profile import column_profile as profile_of
from fernlake.plans import catalog, chat, forum
from fernlake.session import new_work_dir
from landed_sql import duck_for


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_column_profile_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck_for(folder)
    profiled = catalog.column_profile(spark, folder).collect()
    assert {r["table_name"] for r in profiled} == set(catalog.PROFILED_TABLES)
    for r in profiled:
        column = f'"{r["column_name"]}"'
        rows, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) "
            f"FROM {r['table_name']}").fetchone()
        assert (r["rows"], r["nulls"]) == (rows, nulls)
        assert abs(r["distinct_values"] - distinct) <= 0.05 * distinct, r


def test_column_profile_of_blanks_nested_and_empty(spark):
    rows = spark.createDataFrame(
        [("", [None, "a"], None), ("　 ", ["a", None], None), ("x", ["a", None], None),
         (None, None, None)], "t string, a array<string>, n int")
    got = {r["column_name"]: tuple(r)[2:] for r in profile_of(rows, "made_up").collect()}
    assert got == {"t": (4, 1, 2, 3.0), "a": (4, 1, 0, 2.0), "n": (4, 4, 0, 0.0)}
    assert [tuple(r)[2:] for r in profile_of(rows.limit(0), "made_up").collect()] == [(0, 0, 0, 0.0)] * 3


def test_comments_go_with_their_post_to_any_depth(spark):
    chain = [("c0", "gone", None)] + [(f"c{i}", "other", f"c{i - 1}") for i in range(1, 70)]
    circle = [("r1", "other", "r2"), ("r2", "other", "r1"), ("r3", "other", "r2")]
    kept = [("k1", "other", None), ("k2", "other", "k1"), ("k3", "other", "nowhere")]
    comments = spark.createDataFrame(chain + circle + kept,
                                     "id string, post_id string, parent_comment_id string")
    posts = spark.createDataFrame([("gone",)], "id string")
    new_work_dir(spark, "deletion-test")
    gone = deletion.deleted_comments(comments, posts, lambda df: df.checkpoint(eager=True))
    assert {r["id"] for r in gone.collect()} == {f"c{i}" for i in range(70)}


def test_restored_archive_keeps_odd_channel_names(spark, odd_dir):
    # Channel names and message text are made up for this test.
    names = ["", " 공지 ", "a/b=c%", "General", "general", "#x"]
    raw = chat.messages_table(spark, odd_dir).limit(1)
    raw = raw.withColumn("channel_name", F.explode(F.array(*map(F.lit, names))))
    raw = raw.withColumns({"id": F.concat(F.lit("1844674407370955"), F.hash("channel_name")),
                           "content": F.lit("two\nlines \r\n 🙂 ")})
    archive, store = new_work_dir(spark, "raw"), new_work_dir(spark, "restored")
    written = chat.archive_raw_messages_to(spark, raw, archive)
    assert {r["channel_name"] for r in written.collect()} == set(names)
    expected = sorted(chat.chat.flatten_messages(raw).collect())
    for _ in range(2):
        assert sorted(chat.restore_messages(spark, archive, store).collect()) == expected


def test_search_can_be_narrowed_to_a_domain(spark, small_dir):
    datasets, columns, terms = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in (
        "catalog_datasets", "catalog_columns", "glossary_terms")]
    everything = catalog.cat.search_text(datasets, terms, "ro").collect()
    github = catalog.cat.search_text(datasets, terms, "ro", domain="github").collect()
    assert {r["id"] for r in github} == {r["id"] for r in everything if r["domain"] == "github"}
    totals = {r["group_name"]: r["total"] for r in catalog.cat.search_all(
        datasets, columns, terms, "ro", domain="github").collect()}
    assert totals["datasets"] + totals["glossary"] == len(github)
    assert not any(r["total"] for r in catalog.cat.search_all(
        datasets, columns, terms, "ro", domain="nowhere").collect())


def test_a_listing_is_found_by_any_of_its_tags(spark):
    # Names and tags are made up for this test.
    datasets = spark.createDataFrame(
        [("github.a", "github", '["x", "y", "x"]'), ("discord.b", "discord", "y, z"), ("else.c", "else", None)],
        "id string, domain string, tags string")
    listings = datasets.select(F.col("id").alias("dataset_id"), "domain", F.col("id").alias("title"))
    labelled = catalog.cat.with_labels(listings, datasets)

    def found(**facets):
        return {r["dataset_id"] for r in catalog.cat.facet_filter(labelled, facets=facets).collect()}

    assert found(tags="y") == {"github.a", "discord.b"} and found(tags="z") == {"discord.b"}
    assert found(tags="y", domain="github") == {"github.a"} and found(tags="Y") == set()
    assert found(business_needs="Member health review") == {"else.c"}
    assert catalog.cat.listings_by_label(labelled).count() == 7


def test_a_preview_without_rows_has_a_reason(spark, small_dir):
    folder = new_work_dir(spark, "preview")
    spark.read.parquet(f"{small_dir}/forum_posts.parquet").limit(0).write.parquet(
        f"{folder}/forum_posts.parquet")
    assert catalog.preview_or_reason(spark, folder, "forum_posts", "created_at") == (None, "empty table")
    assert catalog.preview_or_reason(spark, folder, "absent", "created_at") == (None, "no stored table")
    rows, reason = catalog.preview_or_reason(spark, small_dir, "forum_posts", "created_at")
    assert reason is None and rows.count() > 0


def test_latest_discussions_come_first(spark, small_dir):
    feed = forum.discussion_feed(spark, small_dir, latest=True).orderBy("position").collect()
    expected = duck_for(small_dir).execute(
        "SELECT id FROM forum_posts ORDER BY TRY_CAST(created_at AS TIMESTAMPTZ) DESC NULLS LAST, id")
    assert [r["id"] for r in feed] == [r[0] for r in expected.fetchall()]
