"""Loads that run again, on the same or on no input, lose and repeat nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fernlake.operators import lineage
from fernlake.plans import adhoc, chat
from fernlake.session import new_work_dir, prepare
from fernlake.sinks.store import insert_ignore, stored_near, write_lines
from fernlake.sources.events import stage_envelopes
from fernlake.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archived_lines_stay(spark):
    out = new_work_dir(spark, "test-lines")
    first = spark.createDataFrame([("a", "x"), ("b", "y")], "value string, day string")
    assert rows(write_lines(spark, first, out, ["day"])) == [("x", 1), ("y", 1)]
    assert rows(write_lines(spark, first.where("day = 'x'"), out, ["day"])) == [("x", 1)]
    assert rows(spark.read.text(out).select("value")) == [("a",), ("a",), ("b",)]


def test_a_copy_of_another_day_is_ignored(spark):
    path = new_work_dir(spark, "test-store")
    first = spark.createDataFrame([("1", "2025-06-01")], "id string, base_date string")
    again = spark.createDataFrame([("1", "2025-06-02"), ("2", "2025-06-02")], first.schema)
    insert_ignore(spark, path, first, ["id"])
    assert rows(insert_ignore(spark, path, again, ["id"])) == [("2", "2025-06-02")]


def test_second_chat_load_adds_nothing(spark, small_dir):
    store = new_work_dir(spark, "test-chat")
    raw, marks = read_table(spark, small_dir, "chat_messages"), read_table(spark, small_dir, "chat_marks")
    chat.load_chat_batches(spark, store, raw, marks)
    before = rows(spark.read.parquet(f"{store}/marks"))
    again = chat.load_chat_batches(spark, store, raw, marks)
    assert again.agg(F.sum("inserted")).first()[0] == 0
    assert rows(spark.read.parquet(f"{store}/marks")) == before


@pytest.mark.parametrize("step", ["insert_ignore", "replace_partitions"])
def test_a_stopped_chat_load_is_made_good(spark, small_dir, monkeypatch, step):
    raw, marks = read_table(spark, small_dir, "chat_messages"), read_table(spark, small_dir, "chat_marks")
    finished = getattr(chat, step)

    def stopped(*args, **kwargs):
        finished(*args, **kwargs)
        raise InterruptedError

    def result(store, report):
        archived = spark.read.text(f"{store}/raw").groupBy("batch_date").count()
        checks = spark.read.parquet(f"{store}/batch_checks")
        return rows(report), rows(archived), rows(checks), rows(spark.read.parquet(f"{store}/marks"))

    whole, store = (new_work_dir(spark, f"test-{name}") for name in ("undisturbed", "interrupted"))
    expected = result(whole, chat.load_chat_batches(spark, whole, raw, marks))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chat, step, stopped)
        chat.load_chat_batches(spark, store, raw, marks)
    assert result(store, chat.load_chat_batches(spark, store, raw, marks)) == expected


def test_a_small_load_reads_only_keys_near_its_own(spark, capsys):
    path = new_work_dir(spark, "test-key-range")
    keys = spark.range(1000).select(F.format_string("%06d", "id").alias("id"), F.lit("2025-06-01").alias("base_date"))
    insert_ignore(spark, path, keys, ["id"])
    batch = keys.where("id >= '000998'").unionByName(keys.limit(1).withColumn("id", F.lit("001000")))
    assert rows(insert_ignore(spark, path, batch, ["id"])) == [("001000", "2025-06-01")]
    stored = stored_near(spark.read.parquet(path), batch, ["id"])
    stored.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(id,000998)" in plan and "LessThanOrEqual(id,001000)" in plan


def test_repeated_json_keys_are_valid(spark, small_dir):
    prepare(spark)
    events = read_table(spark, small_dir, "gh_events").where("payload like '{%'").limit(50)
    doubled = events.withColumn("payload", F.lit('{"a": 1, "a": 2}'))
    assert stage_envelopes(doubled).where("reject_reason = 'bad_json'").count() == 0


def test_payloads_too_large_to_parse_are_still_objects(spark, small_dir):
    prepare(spark)
    # Made-up payloads of 130 MB each: an object, two objects, an object that is cut off, and an array.
    texts = {"whole": ('{"a": "', '"}'), "two": ('{"a": "', '"}, {}'), "cut": ('{"a": "', '"'), "array": ('["', '"]')}
    event = read_table(spark, small_dir, "gh_events").where("payload like '{%'").limit(1)
    for name, (before, after) in texts.items():
        payload = F.concat(F.lit(before), F.repeat(F.lit("x"), 130_000_000), F.lit(after))
        found = stage_envelopes(event.withColumn("payload", payload)).select("reject_reason").first()
        assert found[0] == (None if name == "whole" else "bad_json"), name


def test_statement_may_end_in_a_comment(spark):
    found, record = adhoc.run_statement(spark, "SELECT 1 AS n -- one", "someone")
    assert record["status"] == "ok" and found[0]["n"] == 1


def test_long_lineage_chain_keeps_its_levels(spark):
    nodes = ["c", *(f"u{i}" for i in range(1, 56))]
    data = [("c", "node", n, None, None, "ok") for n in nodes]
    data += [("c", "edge", None, b, a, "ok") for a, b in zip(nodes, nodes[1:])]
    graph = spark.createDataFrame(data, "dataset_id string, element string, element_id string, "
                                        "source string, target string, status string")
    levels = lineage.lineage_levels(graph)
    assert levels.where("node_id = 'u55'").first()["level"] == -55
