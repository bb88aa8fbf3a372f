"""Per-channel marks over a stream of chat messages.

A message is emitted when its id is above its channel's mark; the mark then
rises to the largest id seen.  Every micro-batch reads the marks that the
one before it left and writes its own version of them, and its output goes
to a folder of its own.  A batch that runs again after a failure therefore
replaces its own output and marks, and a restart never emits an id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fernlake.functions.ids import numeric_id
from fernlake.operators.chat import after_high_water


def raised_marks(messages: DataFrame, marks: DataFrame) -> DataFrame:
    """The mark table after ``messages``; a channel without a mark gets one."""
    seen = messages.groupBy("channel_id").agg(F.max(numeric_id(F.col("id"))).alias("_seen"))
    return (marks.join(seen, "channel_id", "full")
            .withColumn("last_message_id", F.greatest(numeric_id(F.col("last_message_id")), "_seen")
                        .cast("string"))
            .drop("_seen"))


def run_after_high_water(spark: SparkSession, landing: str, schema: StructType,
                         marks: DataFrame, out: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Append messages above the running marks to ``out`` until the landing folder is drained.

    ``out`` has one ``batch_id`` folder per micro-batch.  ``marks`` are the
    stored marks that the first batch starts from; later versions lie beside
    ``checkpoint``.
    """
    versions = f"{checkpoint.rstrip('/')}-marks"

    def collect_batch(messages: DataFrame, batch_id: int) -> None:
        narrow = messages.select("id", "channel_id")
        before = (marks if batch_id == 0
                  else messages.sparkSession.read.parquet(f"{versions}/{batch_id - 1}"))
        (after_high_water(narrow, before).select("id", "channel_id")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        raised_marks(narrow, before).write.mode("overwrite").parquet(f"{versions}/{batch_id}")

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(landing).writeStream.foreachBatch(collect_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
