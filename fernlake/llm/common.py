"""Helpers shared by the operators on texts and vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fernlake.session import new_work_dir


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a re-read of the file, not
    the work behind it, and several uses share one computation.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, schema: str,
                batch_fn: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Apply a function to Arrow batches of ``df``.

    ``batch_fn`` is called once per task and returns the function that turns
    a batch into a dictionary of result columns, so models are set up once.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = batch_fn()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(apply(batch), arrow_schema)

    return df.mapInArrow(run, schema)


def key_and_text(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(F.col(key).alias("key"), F.col(text).alias("text"))


def bounded_sample(df: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, chosen by a hash of the key.

    The choice depends on the key alone, so a retried task or another layout
    of the input gives the same sample.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value),
                       F.lit(min(1.0, rows_per_label / size))).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(place < share)
