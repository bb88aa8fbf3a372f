"""Writing stores on plain Parquet folders.

A store table is a folder of Parquet files, usually partitioned by a date
column.  Three write modes cover the load jobs:

* :func:`insert_ignore` appends only rows whose key is not stored yet; a
  repeated key inside the batch keeps its first row.  The anti join reads
  only the key columns of the stored rows, and only near the batch's keys.
* :func:`replace_partitions` overwrites exactly the partitions present in
  the batch (dynamic overwrite); other partitions stay.
* :func:`replace_partition_static` clears one named partition even when the
  batch is empty, as a daily full extract requires.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.operators.dedup import dedup_first


def rebalanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` laid out for a write partitioned by ``columns``.

    The rebalance shuffle groups each output partition's rows into few
    tasks, so a folder gets few files; adaptive execution splits a hot
    partition value (a busy day or channel) across several tasks and merges
    small ones, so one value never lands in a single task.
    """
    return df.hint("rebalance", *columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


def read_store(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        return reader.schema(schema).parquet(path)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        # A table whose loads so far appended no rows holds no data file yet.
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


LOAD_ID = "load_id"


def stored_near(stored: DataFrame, batch: DataFrame, key: Sequence[str],
                key_range: tuple | None = None) -> DataFrame:
    """Stored keys that lie between the least and the greatest first key of ``batch``."""
    least, greatest = key_range or batch.agg(F.min(key[0]), F.max(key[0])).first()
    return stored.where(F.col(key[0]).between(F.lit(least), F.lit(greatest))).select(*key)


def insert_ignore(spark: SparkSession, path: str, batch: DataFrame, key: Sequence[str],
                  order: Sequence[Column] | None = None,
                  partition_by: Sequence[str] = ("base_date",),
                  batch_unique: bool = False, key_range: tuple | None = None,
                  load_id: str | None = None) -> DataFrame:
    """Append rows of ``batch`` whose key is not stored yet; return the appended rows.

    A repeated key inside the batch keeps its first row by ``order`` (any
    row when no order is given); ``batch_unique`` skips that step for a
    batch already unique on the key.  Each load writes under its own
    ``load_id`` partition below the table's partitions, in one atomic job,
    so the rows a load added are read back by partition pruning and the
    batch is never recomputed to count them.

    Only stored keys between the batch's least and greatest first key are
    read: Parquet keeps the bounds of every file and row group, so a small
    load of new events, whose ids grow with time, skips almost the whole
    store.  ``key_range`` gives these bounds where the caller knows them.

    A stored key counts in every partition, so a copy that comes back under
    another partition value (a message collected again on a later day, an
    event dated to another day) is ignored too.

    A caller that repeats an interrupted load passes the ``load_id`` of the
    first attempt: rows which that attempt appended stay and count as
    appended by this load.
    """
    key = list(key)
    partition_by = list(partition_by)
    if batch_unique:
        firsts = batch
    elif order is None:
        firsts = batch.dropDuplicates(key)
    else:
        firsts = dedup_first(batch, key, order)
    stored = read_store(spark, path)
    fresh = firsts
    if stored is not None:
        fresh = firsts.join(stored_near(stored, batch, key, key_range), key, "left_anti")
    load_id = load_id or _new_load_id()
    (rebalanced(fresh.withColumn(LOAD_ID, F.lit(load_id)), partition_by).write.mode("append")
     .partitionBy(*partition_by, LOAD_ID).parquet(path))
    return (spark.read.schema(_with_load_id(fresh.schema)).parquet(path)
            .where(F.col(LOAD_ID) == load_id).drop(LOAD_ID))


def _with_load_id(schema):
    from pyspark.sql.types import StringType, StructField, StructType
    return StructType(list(schema.fields) + [StructField(LOAD_ID, StringType())])


def read_table_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """A store table without its load bookkeeping column."""
    df = read_store(spark, path)
    if df is None:
        return None
    return df.drop(LOAD_ID) if LOAD_ID in df.columns else df


def write_lines(spark: SparkSession, lines: DataFrame, out: str,
                partition_by: Sequence[str], load_id: str | None = None,
                many_folders: bool = False) -> DataFrame:
    """Add ``value`` as gzip text lines per partition; return lines written per partition.

    Each call writes files under its own ``load_id`` folder below the
    partition, so earlier lines stay whatever the session's overwrite mode.
    With the ``load_id`` of an interrupted load, its lines are replaced.
    Rows are rebalanced on the partition columns first so each output folder
    is written by few tasks.  ``many_folders`` says that they are many and
    small: then creating them takes the time, not their bytes, by which
    adaptive execution would leave them all to one task, so they are dealt
    evenly to a fixed number of tasks.  The counts are read back from the written
    files, with the partition columns typed as text, never inferred.
    """
    partition_by = list(partition_by)
    mode = "overwrite" if load_id else "append"
    load_id = load_id or _new_load_id()
    lines = lines.select("value", *partition_by)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ((lines.repartition(tasks, *partition_by) if many_folders else rebalanced(lines, partition_by))
     .withColumn(LOAD_ID, F.lit(load_id))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, LOAD_ID)
     .option("compression", "gzip").text(out))
    schema = "value string, " + ", ".join(f"`{c}` string" for c in [*partition_by, LOAD_ID])
    return (spark.read.schema(schema).text(out).where(F.col(LOAD_ID) == load_id).groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("lines")))


def write_named_files(spark: SparkSession, lines: DataFrame, out: str,
                      compression: str = "none") -> None:
    """Write ``value`` lines as exactly one file per ``name`` in the folder ``out``.

    For layouts whose readers expect fixed file names; a file is as large as
    its lines.  Files of the same name are replaced.
    """
    work = f"{out}/_writing-{_new_load_id()}"
    (lines.select("name", "value").repartition("name").write.partitionBy("name")
     .option("compression", compression).option("maxRecordsPerFile", 0).text(work))
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path
    fs = fs_path(work).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(fs_path(work)):
        if folder.isDirectory():
            target = fs_path(f"{out}/{unquote(folder.getPath().getName().split('=', 1)[1])}")
            part = next(f for f in fs.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-"))
            fs.delete(target, False)
            fs.rename(part.getPath(), target)
    fs.delete(fs_path(work), True)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; an empty ``df`` changes nothing."""
    (rebalanced(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_partition_static(spark: SparkSession, df: DataFrame, path: str, column: str,
                             value: str) -> None:
    """Replace partition ``column=value`` with ``df``, clearing it when ``df`` is empty."""
    target = f"{path}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(target)


def _new_load_id() -> str:
    import uuid
    return uuid.uuid4().hex[:12]
