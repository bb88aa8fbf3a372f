"""Reading the landed tables.

Each landed table is one Parquet dataset ``{root}/{name}.parquet``.  Reads
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fernlake.session import prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root``."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))
