"""Streaming jobs replayed over the landed tables.

Each job lands the table as one Parquet file per day (of ingestion, or of
collection for chat) in a fresh landing folder, runs the stream until the
folder is drained, and returns what the sink holds.  Progress and state
live in checkpoint folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.plans.activity import DUCK_VALID_EVENTS
from fernlake.session import new_work_dir
from fernlake.sources.tables import read_table
from fernlake.streaming import chat as chat_stream
from fernlake.streaming import events as ev


def land_by_day(df: DataFrame, folder: str, day: F.Column) -> None:
    """Write ``df`` as one landing file per day, the way a collector drops its batches."""
    (df.withColumn("_day", day).repartition("_day").write.mode("overwrite")
     .partitionBy("_day").parquet(folder))


def _landed_events(spark: SparkSession, root: str, work: str):
    events = read_table(spark, root, "gh_events")
    land_by_day(events, f"{work}/landing", F.to_date("ingested_at"))
    return events.schema, f"{work}/landing"


def stream_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup after streaming every landed event batch into a store."""
    work = new_work_dir(spark, "stream-ingest")
    schema, landing = _landed_events(spark, root, work)
    ev.ingest_events(spark, landing, schema, f"{work}/store", f"{work}/checkpoint")
    stats = ev.stored_daily_stats(spark, f"{work}/store")
    return stats.select("base_date", "org_name", "repo_name", "event_type", "count")


def stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid events per UTC hour of creation from the stream read in one batch."""
    work = new_work_dir(spark, "stream-hourly")
    schema, landing = _landed_events(spark, root, work)
    ev.hourly_counts(spark, landing, schema, f"{work}/counts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/counts").select("window_start", "window_end", "events")


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event id once, from the stream of landed event batches."""
    work = new_work_dir(spark, "stream-dedup")
    schema, landing = _landed_events(spark, root, work)
    ev.dedup_events(spark, landing, schema, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("id", "type")


def stream_after_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Messages above their channel's mark, from the whole message table read as one batch."""
    work = new_work_dir(spark, "stream-marks")
    messages = read_table(spark, root, "chat_messages")
    land_by_day(messages, f"{work}/landing", F.col("batch_date"))
    chat_stream.run_after_high_water(spark, f"{work}/landing", messages.schema,
                                     read_table(spark, root, "chat_marks"), f"{work}/out",
                                     f"{work}/checkpoint")
    # An id collected under two channels is kept once, under the lower channel id.
    return (spark.read.parquet(f"{work}/out").groupBy("id")
            .agg(F.min("channel_id").alias("channel_id")))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables stating the final result of the
# streams read in one batch.

STREAM_AFTER_HIGH_WATER_SQL = """
WITH marks AS (
  SELECT channel_id, coalesce(TRY_CAST(last_message_id AS DECIMAL(20,0)), 0) AS mark
  FROM chat_marks)
SELECT id, min(m.channel_id) AS channel_id
FROM chat_messages m LEFT JOIN marks k USING (channel_id)
WHERE CAST(id AS DECIMAL(20,0)) > coalesce(k.mark, 0)
GROUP BY id
"""

STREAM_HOURLY_COUNTS_SQL = DUCK_VALID_EVENTS + """
SELECT date_trunc('hour', timezone('UTC', ts_utc)) AS window_start,
       date_trunc('hour', timezone('UTC', ts_utc)) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT id) AS events
FROM valid WHERE id <> '' GROUP BY 1, 2
"""

STREAM_DEDUP_EVENTS_SQL = """
SELECT id FROM gh_events WHERE id IS NOT NULL AND id <> '' GROUP BY id
"""
