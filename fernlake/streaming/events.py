"""Structured Streaming forms of the event jobs.

Events arrive as Parquet files in a landing folder.  Each stream keeps its
progress in a checkpoint folder, so a restart continues with the files not
yet processed.  Sinks are idempotent where a micro-batch may be replayed:
the typed tables insert only keys not yet stored, and the hourly counts
replace whole windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fernlake.plans import loads
from fernlake.sinks.store import read_store, replace_partitions
from fernlake.sources.events import stage_envelopes


def read_landing(spark: SparkSession, landing: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``landing`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def ingest_events(spark: SparkSession, landing: str, schema: StructType, store: str,
                  checkpoint: str, files_per_batch: int | None = None) -> None:
    """Load every landed batch into ``store`` as the daily load does, until drained.

    Each micro-batch is validated, scoped, flattened and appended to the
    typed tables ignoring stored keys; the daily rollup is refreshed for the
    dates it touched.  A replayed batch inserts nothing new.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        loads.load_events(batch.sparkSession, store, batch)

    stream = read_landing(spark, landing, schema, files_per_batch)
    _run(stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))


def stored_daily_stats(spark: SparkSession, store: str) -> DataFrame | None:
    return read_store(spark, f"{store}/daily_stats")


def hourly_counts(spark: SparkSession, landing: str, schema: StructType, out: str,
                  checkpoint: str, delay: str = "10 minutes",
                  files_per_batch: int | None = None) -> None:
    """Valid events per UTC hour of creation, one per id, with a lateness allowance.

    A row whose creation time is more than ``delay`` before the latest
    creation time seen in an earlier batch is dropped.  Each batch's updated
    windows replace their rows in ``out`` (partitioned by window start), so
    the table always holds the current count of every hour.
    """
    events = stage_envelopes(read_landing(spark, landing, schema, files_per_batch))
    valid = (events.where(F.col("valid") & (F.col("id") != ""))
             .select("id", F.col("created_ts").alias("ts")))
    counts = (valid.withWatermark("ts", delay)
              .dropDuplicatesWithinWatermark(["id"])
              .groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "events"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn("part", F.date_format("window_start",
                                                                  "yyyyMMddHH")),
                           out, ["part"])

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint))


def dedup_events(spark: SparkSession, landing: str, schema: StructType, out: str,
                 checkpoint: str, horizon: str = "7 days",
                 files_per_batch: int | None = None) -> None:
    """Append each event id once to ``out``, within a deduplication horizon on ingestion time."""
    events = read_landing(spark, landing, schema, files_per_batch)
    firsts = (events.where(F.col("id").isNotNull() & (F.col("id") != ""))
              .withWatermark("ingested_at", horizon)
              .dropDuplicatesWithinWatermark(["id"])
              .select("id", "type"))
    _run(firsts.writeStream.outputMode("append").format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint))
