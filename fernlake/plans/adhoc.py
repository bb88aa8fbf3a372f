"""Ad-hoc read-only SQL over the landed tables, capped and logged.

A statement runs as a subquery of ``SELECT * FROM (...) LIMIT n + 1``, so
only a query can run (a DDL or DML statement does not parse there) and at
most ``n + 1`` rows ever reach the driver; the extra row only tells whether
the result was cut.  The tables are visible as temporary views under their
own names.  Every run, successful or not, appends one row to a query log.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampType)

from fernlake.session import new_work_dir
from fernlake.sources.tables import read_table

MAX_ROWS = 100

LOG_SCHEMA = StructType([
    StructField("user", StringType()), StructField("statement", StringType()),
    StructField("status", StringType()), StructField("row_count", LongType()),
    StructField("truncated", BooleanType()), StructField("error", StringType()),
    StructField("elapsed_ms", LongType()), StructField("ran_at", TimestampType()),
])

# Tables an ad-hoc statement may read.
QUERYABLE = ("gh_events", "chat_messages", "chat_marks", "chat_profile_fetches",
             "member_profiles", "page_views", "forum_posts", "forum_comments", "forum_votes",
             "catalog_datasets", "catalog_columns", "glossary_terms")

# Questions a user of the platform asks; the last two show the error and cap paths.
SAMPLE_STATEMENTS = (
    "SELECT type, count(*) AS events FROM gh_events GROUP BY type ORDER BY events DESC, type",
    "SELECT channel_name, count(DISTINCT id) AS messages FROM chat_messages "
    "GROUP BY channel_name ORDER BY messages DESC, channel_name",
    "WITH created AS (SELECT repo.name AS repo, min(created_at) AS at FROM gh_events "
    "WHERE type = 'CreateEvent' GROUP BY repo.name) "
    "SELECT c.repo, count(e.id) AS later_events FROM created c JOIN gh_events e "
    "ON e.repo.name = c.repo AND e.created_at > c.at GROUP BY c.repo ORDER BY later_events DESC, c.repo",
    "SELECT domain, count(*) AS datasets FROM catalog_datasets GROUP BY domain ORDER BY domain",
    "DROP TABLE gh_events",
    "SELECT id FROM gh_events ORDER BY id",
)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_statement(spark: SparkSession, statement: str, user: str,
                  max_rows: int = MAX_ROWS) -> tuple[list, dict]:
    """Run one statement; return (at most ``max_rows`` rows, log record)."""
    # The line break below ends a comment in the statement's last line.
    text = statement.strip().rstrip(";")
    started = time.time()
    record = {"user": user, "statement": statement, "ran_at": dt.datetime.now(dt.timezone.utc)}
    try:
        rows = spark.sql(f"SELECT * FROM ({text}\n) LIMIT {max_rows + 1}").collect()
        record.update(status="ok", row_count=min(len(rows), max_rows),
                      truncated=len(rows) > max_rows, error=None)
        rows = rows[:max_rows]
    except Exception as err:  # every failure is logged, then reported to the caller
        record.update(status="error", row_count=0, truncated=False,
                      error=f"{type(err).__name__}: {_first_line(str(err))[:500]}")
        rows = []
    record["elapsed_ms"] = int((time.time() - started) * 1000)
    return rows, record


def _first_line(text: str) -> str:
    return next((line.strip() for line in text.splitlines() if line.strip()), "")


def run_sql_batch(spark: SparkSession, tables: Mapping[str, DataFrame],
                  statements: Iterable[str], user: str, log_path: str,
                  max_rows: int = MAX_ROWS) -> DataFrame:
    """Run statements over ``tables`` and append their log records to ``log_path``."""
    register_views(spark, tables)
    records = [run_statement(spark, s, user, max_rows)[1] for s in statements]
    spark.createDataFrame([tuple(r[f.name] for f in LOG_SCHEMA.fields) for r in records],
                          LOG_SCHEMA).write.mode("append").parquet(log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def run_sql(spark: SparkSession, root: str) -> DataFrame:
    """The query log after running the sample statements over the landed tables."""
    tables = {n: read_table(spark, root, n) for n in QUERYABLE}
    log = new_work_dir(spark, "query-log")
    return run_sql_batch(spark, tables, SAMPLE_STATEMENTS, "analyst", log).select(
        "statement", "status", "row_count", "truncated", "error")
