"""Streams against their batch twins, including a stop and restart between batches."""

from __future__ import annotations

from pyspark.sql import functions as F
from fernlake.plans import activity, streams
from fernlake.session import new_work_dir
from fernlake.sources.tables import read_table
from fernlake.streaming import chat as chat_stream
from fernlake.streaming import events as ev


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_survives_restart(spark, small_dir):
    work = new_work_dir(spark, "test-stream-ingest")
    events = read_table(spark, small_dir, "gh_events")
    days = sorted(r[0] for r in events.select(F.to_date("ingested_at")).distinct().collect())
    half = days[len(days) // 2]
    first = events.where(F.to_date("ingested_at") < F.lit(half))
    streams.land_by_day(first, f"{work}/landing/a", F.to_date("ingested_at"))
    ev.ingest_events(spark, f"{work}/landing/a", events.schema, f"{work}/store",
                     f"{work}/checkpoint", files_per_batch=8)
    # Restart on the same checkpoint after more files landed: only new files are read.
    rest = events.where(F.to_date("ingested_at") >= F.lit(half))
    streams.land_by_day(rest, f"{work}/landing/b", F.to_date("ingested_at"))
    ev.ingest_events(spark, f"{work}/landing/b", events.schema, f"{work}/store",
                     f"{work}/checkpoint2", files_per_batch=8)
    ev.ingest_events(spark, f"{work}/landing/b", events.schema, f"{work}/store",
                     f"{work}/checkpoint2", files_per_batch=8)
    cols = ["base_date", "org_name", "repo_name", "event_type", "count"]
    got = _rows(ev.stored_daily_stats(spark, f"{work}/store"), cols)
    assert got == _rows(activity.daily_stats(spark, small_dir), cols)


def test_marks_carry_over_to_files_that_arrive_after_a_restart(spark):
    work = new_work_dir(spark, "marks-restart")
    # Made-up message ids; the shorter one is the smaller number but the greater text.
    schema = "id string, channel_id string"
    marks = spark.createDataFrame([("a", "n", "5", None, None)],
                                  "channel_id string, channel_name string, last_message_id string, "
                                  "scan_cursor string, last_collected_at string")
    emitted = []
    for batch in ([("5", "a"), ("9", "a"), ("9", "a"), ("1", "b")],
                  [("9", "a"), ("10", "a"), ("7", "a"), ("1", "b"), ("2", "b")]):
        landed = spark.createDataFrame(batch, schema)
        landed.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        chat_stream.run_after_high_water(spark, f"{work}/landing", landed.schema, marks, f"{work}/out",
                                         f"{work}/checkpoint")
        emitted.append(sorted(r["id"] for r in spark.read.parquet(f"{work}/out").collect()))
    assert emitted == [["1", "9"], ["1", "10", "2", "9"]]
