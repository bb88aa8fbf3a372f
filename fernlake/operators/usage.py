"""Platform usage against hosting quotas, per day and month to date.

The usage log has one row per recorded amount:
``ts timestamp, service_group string, metric string, action string,
resource string, amount bigint``.  ``metric`` is ``requests``,
``rows_read``, ``rows_written``, ``storage_bytes`` or ``operations``;
``action`` names the storage operation for ``operations``; ``resource``
names the database or bucket a ``storage_bytes`` snapshot measures.

Each quota below is checked for every day of the log: daily quotas sum the
day's amounts, monthly quotas sum the month up to and including the day,
and storage quotas read the day's snapshots (the largest snapshot per
resource, then the sum over resources or the largest one).  A quota is
exceeded when ``current / limit >= threshold``; a day with any exceeded
quota is reported ``WARN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Free-tier quotas: (group, service, metric, window, aggregate, limit, unit).
QUOTAS = [
    ("Workers", "daily requests", "requests", "day", "sum", 100_000, "count"),
    ("D1", "daily rows read", "rows_read", "day", "sum", 5_000_000, "count"),
    ("D1", "daily rows written", "rows_written", "day", "sum", 100_000, "count"),
    ("D1", "database storage", "storage_bytes", "day", "sum_of_resources", 5_000_000_000, "bytes"),
    ("R2", "object storage", "storage_bytes", "day", "max_of_resources", 10_000_000_000, "bytes"),
    ("R2", "monthly write operations", "class_a", "month", "sum", 1_000_000, "count"),
    ("R2", "monthly read operations", "class_b", "month", "sum", 10_000_000, "count"),
]

# Storage operations billed as class B (reads); every other operation is class A.
CLASS_B_ACTIONS = ("GetObject", "HeadObject", "HeadBucket", "GetBucketLocation")

THRESHOLD = 0.8

USAGE_SCHEMA = ("ts timestamp, service_group string, metric string, action string, "
                "resource string, amount bigint")


def _metric_key() -> F.Column:
    """The quota metric a log row counts towards."""
    ops = F.when(F.col("action").isin(*CLASS_B_ACTIONS), F.lit("class_b")).otherwise(
        F.lit("class_a"))
    return F.when(F.col("metric") == "operations", ops).otherwise(F.col("metric"))


def usage_rollup(usage: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per day of the log and quota: current, limit, rate, exceeded and day status."""
    log = usage.where(F.col("ts").isNotNull()).select(
        F.to_date("ts").alias("day"), "service_group", _metric_key().alias("quota_metric"),
        F.coalesce(F.col("resource"), F.lit("")).alias("resource"),
        F.coalesce(F.col("amount"), F.lit(0)).alias("amount"))

    # Flows: per day sums, with a month-to-date running sum (one short series per month).
    flows = (log.where(F.col("quota_metric") != "storage_bytes")
             .groupBy("day", "service_group", "quota_metric")
             .agg(F.sum("amount").alias("day_total")))
    month = Window.partitionBy("service_group", "quota_metric", F.trunc("day", "month")) \
        .orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flows = flows.withColumn("month_total", F.sum("day_total").over(month))

    # Storage: the largest snapshot of each resource that day, summed or maxed over resources.
    per_resource = (log.where(F.col("quota_metric") == "storage_bytes")
                    .groupBy("day", "service_group", "resource")
                    .agg(F.max("amount").alias("size")))
    storage = (per_resource.groupBy("day", "service_group")
               .agg(F.sum("size").alias("sum_of_resources"),
                    F.max("size").alias("max_of_resources"))
               .withColumn("quota_metric", F.lit("storage_bytes")))

    quotas = F.array(*[F.struct(F.lit(g).alias("service_group"), F.lit(s).alias("service"),
                                F.lit(m).alias("quota_metric"), F.lit(w).alias("window"),
                                F.lit(a).alias("aggregate"), F.lit(lim).cast("bigint").alias("limit"),
                                F.lit(u).alias("unit"))
                       for g, s, m, w, a, lim, u in QUOTAS])
    # Every day of the log meets every quota, so quotas without usage report zero.
    grid = (log.select("day").distinct().select("day", F.explode(quotas).alias("q"))
            .select("day", "q.*"))
    keys = ["day", "service_group", "quota_metric"]
    joined = (grid.join(flows, keys, "left")
              .join(storage.select(*keys, "sum_of_resources", "max_of_resources"), keys, "left"))
    current = (F.when(F.col("aggregate") == "sum_of_resources", F.col("sum_of_resources"))
               .when(F.col("aggregate") == "max_of_resources", F.col("max_of_resources"))
               .when(F.col("window") == "month", F.col("month_total"))
               .otherwise(F.col("day_total")))
    month_days = Window.partitionBy("service_group", "quota_metric", F.trunc("day", "month")) \
        .orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A month-to-date quota on a day without usage carries the month's total so far.
    carried = F.when(F.col("window") == "month",
                     F.max(F.coalesce(current, F.lit(0))).over(month_days))
    rated = (joined.withColumn("current", F.coalesce(carried, current, F.lit(0)).cast("bigint"))
             .withColumn("usage_rate", F.col("current") / F.col("limit"))
             .withColumn("exceeded", F.col("usage_rate") >= F.lit(threshold)))
    day_status = F.when(F.max(F.col("exceeded").cast("int")).over(Window.partitionBy("day")) == 1,
                        F.lit("WARN")).otherwise(F.lit("OK"))
    return rated.select("day", "service_group", "service", "window", "unit", "current", "limit",
                        "usage_rate", "exceeded", day_status.alias("day_status"))


def usage_report(rollup: DataFrame, day) -> DataFrame:
    """The quotas of one day, as checked on that day."""
    return rollup.where(F.col("day") == F.lit(day).cast("date"))
