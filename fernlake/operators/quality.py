"""Data-quality rules over the typed activity tables.

The rules read the common columns of all fourteen typed tables, produced
in one pass by :func:`fernlake.operators.flatten.common_rows`, and share
that scan.  Each rule yields one row per ``base_date``:
``rule_id, severity, passed, checked_rows, failed_rows, samples``.

Counts and samples come from the same aggregates, so the typed rows are read
once.  Samples are bounded, and a busy date never gathers all of its failures
in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fernlake.operators.activity import STATS_KEY

RULE_COLUMNS = ["base_date", "rule_id", "severity", "passed", "checked_rows", "failed_rows",
                "samples"]
SAMPLE_LIMIT = 5

TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _empty(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


def _some(sample: Column) -> Column:
    """Up to ``SAMPLE_LIMIT`` of a group's texts: the least of each hash class, so a group is never gathered."""
    least = [F.min(F.when(F.pmod(F.xxhash64(sample), F.lit(SAMPLE_LIMIT)) == i, sample)) for i in range(SAMPLE_LIMIT)]
    return F.array_sort(F.array_compact(F.array(*least)))


def _verdicts(counted: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per date and rule from rows that stand for ``checked`` rows each.

    Column ``_i`` names a sample where the ``i``-th rule failed, else it is
    null; ``failed`` rows count for it.
    """
    per_rule = counted.select("base_date", "checked", "failed", F.explode(F.array(*[
        F.struct(F.lit(rule_id).alias("rule_id"), F.lit(severity).alias("severity"), F.col(f"_{i}").alias("sample"))
        for i, (rule_id, severity) in enumerate(rules)])).alias("rule"))
    failed = F.coalesce(F.sum(F.when(F.col("rule.sample").isNotNull(), F.col("failed"))), F.lit(0))
    return (per_rule.groupBy("base_date", F.col("rule.rule_id").alias("rule_id"),
                             F.col("rule.severity").alias("severity"))
            .agg(F.sum("checked").alias("checked_rows"), failed.alias("failed_rows"),
                 _some(F.col("rule.sample")).alias("samples"))
            .withColumn("passed", F.col("failed_rows") == 0).select(*RULE_COLUMNS))


def _row_rules(rows: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Rules that judge each row on its own, all in one pass.

    Rows are counted per date and failing sample, so those that pass shrink
    to one row per date in every task, and the busiest date is spread out.
    """
    sample = F.concat_ws(":", F.col("table_name"), F.coalesce(F.col("event_id"), F.lit("")))
    counted = (rows.select("base_date", *[F.when(failed, sample).alias(f"_{i}")
                                          for i, (_, _, failed) in enumerate(rules)])
               .groupBy("base_date", *[f"_{i}" for i in range(len(rules))])
               .agg(F.count(F.lit(1)).alias("checked")).withColumn("failed", F.col("checked")))
    return _verdicts(counted, [(rule_id, severity) for rule_id, severity, _ in rules])


def _required() -> tuple[str, str, Column]:
    return "DQ001", "ERROR", (_empty(F.col("event_id")) | _empty(F.col("user_login"))
                              | _empty(F.col("repo_name")) | _empty(F.col("ts_kst")))


def _dates() -> tuple[str, str, Column]:
    return "DQ003", "WARN", F.coalesce(F.substring(F.col("ts_kst"), 1, 10)
                                       != F.date_format(F.col("base_date"), "yyyy-MM-dd"), F.lit(True))


def _scope(orgs: Iterable[str]) -> tuple[str, str, Column]:
    orgs = list(orgs)
    org = F.col("organization")
    repo_listed = F.lit(False)
    for o in orgs:
        repo_listed = repo_listed | F.lower(F.col("repo_name")).startswith(o.lower() + "/")
    return "DQ005", "WARN", F.coalesce(org.isNotNull() & (org != "") & ~org.isin(orgs) & ~repo_listed, F.lit(False))


def check_required(rows: DataFrame) -> DataFrame:
    """DQ001 (ERROR): event_id, user_login, repo_name or ts_kst null or empty."""
    return _row_rules(rows, [_required()])


def check_dates(rows: DataFrame) -> DataFrame:
    """DQ003 (WARN): the local timestamp text does not fall on the partition date."""
    return _row_rules(rows, [_dates()])


def check_scope(rows: DataFrame, orgs: Iterable[str]) -> DataFrame:
    """DQ005 (WARN): an unlisted organisation whose repository is outside every listed one."""
    return _row_rules(rows, [_scope(orgs)])


def check_duplicates(rows: DataFrame) -> DataFrame:
    """DQ002 (ERROR): keys stored more than once; each repeated key counts once."""
    key = ["base_date", "table_name", "event_id", "sub_key"]
    sample = F.concat_ws(":", F.col("table_name"), F.coalesce(F.col("event_id"), F.lit("")),
                         F.coalesce(F.col("sub_key"), F.lit("")))
    counted = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("checked"))
               .select("base_date", "checked", F.lit(1).alias("failed"), F.when(F.col("checked") > 1, sample).alias("_0")))
    return _verdicts(counted, [("DQ002", "ERROR")])


def reconcile_daily_stats(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys whose stored count differs from the recomputed one: missing, extra or mismatch."""
    s = stored.select(*STATS_KEY, F.col("count").alias("stored_count"))
    r = recomputed.select(*STATS_KEY, F.col("count").alias("recomputed_count"))
    joined = s.join(r, STATS_KEY, "full_outer")
    kind = (F.when(F.col("stored_count").isNull(), F.lit("missing"))
            .when(F.col("recomputed_count").isNull(), F.lit("extra"))
            .when(F.col("stored_count") != F.col("recomputed_count"), F.lit("mismatch")))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(*STATS_KEY, "kind", "stored_count", "recomputed_count"))


def reconcile_rule(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """DQ006 (ERROR) per date: checked = both sides' group counts, failed = differing keys."""
    sides = stored.select("base_date").unionAll(recomputed.select("base_date")).select(
        "base_date", F.lit(1).alias("checked"), F.lit(0).alias("failed"), F.lit(None).cast("string").alias("_0"))
    differing = reconcile_daily_stats(stored, recomputed).select(
        "base_date", F.lit(0).alias("checked"), F.lit(1).alias("failed"),
        F.concat_ws("|", "kind", "org_name", "repo_name", "event_type").alias("_0"))
    return _verdicts(sides.unionByName(differing), [("DQ006", "ERROR")])


def quality_rules(rows: DataFrame, orgs: Iterable[str], stored: DataFrame,
                  recomputed: DataFrame) -> DataFrame:
    """All rule rows per date (the report's side table)."""
    return (_row_rules(rows, [_required(), _dates(), _scope(orgs)]).unionByName(check_duplicates(rows))
            .unionByName(reconcile_rule(stored, recomputed)))


def quality_report(rows: DataFrame, rules: DataFrame, dates: DataFrame) -> DataFrame:
    """One verdict per date: fail only on a failed ERROR rule; empty dates pass as NO_DATA.

    ``dates`` lists the dates to report (one ``base_date`` column), which
    may include dates without rows.
    """
    totals = rows.groupBy("base_date").agg(F.count(F.lit(1)).alias("total_rows"))
    verdict = (rules.groupBy("base_date")
               .agg(F.count_if(~F.col("passed")).alias("failed_rules"),
                    F.count_if(~F.col("passed") & (F.col("severity") == "ERROR"))
                    .alias("error_rules")))
    all_dates = dates.select("base_date").unionByName(totals.select("base_date")).distinct()
    joined = (all_dates.join(totals, "base_date", "left").join(verdict, "base_date", "left")
              .na.fill(0, ["total_rows", "failed_rules", "error_rules"]))
    no_data = F.col("total_rows") == 0
    return joined.select(
        "base_date",
        (no_data | (F.col("error_rules") == 0)).alias("passed"),
        F.when(no_data, F.lit(0)).otherwise(F.col("failed_rules")).cast("bigint").alias("failed_rules"),
        F.when(no_data, F.lit(0)).otherwise(F.col("error_rules")).cast("bigint").alias("error_rules"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.when(no_data, F.lit("NO_DATA")).alias("reason"))


def validate_rows(rows: DataFrame) -> DataFrame:
    """Rejected typed rows with the first failed rule; valid rows give none."""
    reason = (F.when(_empty(F.col("event_id")), F.lit("empty_event_id"))
              .when(_empty(F.col("user_login")), F.lit("empty_user_login"))
              .when(_empty(F.col("repo_name")), F.lit("empty_repo_name"))
              .when(~F.coalesce(F.col("ts_kst").rlike(TS_PATTERN), F.lit(False)),
                    F.lit("bad_ts_kst"))
              .when(~F.coalesce(F.date_format("base_date", "yyyy-MM-dd").rlike(DATE_PATTERN),
                                F.lit(False)), F.lit("bad_base_date")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("table_name", "event_id", "sub_key", "reason"))


def row_is_valid(rows: DataFrame) -> Column:
    return ~(_empty(F.col("event_id")) | _empty(F.col("user_login")) | _empty(F.col("repo_name")))


def json_size(df: DataFrame) -> Column:
    """UTF-8 bytes of a row's compact JSON object, nulls included."""
    return F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                    {"ignoreNullFields": "false"}))


def oversized(table_name: str, rows: DataFrame, sub_key: str | None,
              max_bytes: int) -> DataFrame:
    """Rows of one typed table whose JSON form exceeds ``max_bytes``."""
    sized = rows.withColumn("_size", json_size(rows))
    return sized.where(F.col("_size") > max_bytes).select(
        F.lit(table_name).alias("table_name"), "event_id",
        (F.col(sub_key) if sub_key else F.lit(None).cast("string")).alias("sub_key"),
        F.col("_size").cast("bigint").alias("size_bytes"))


def may_be_oversized(max_bytes: int) -> Column:
    """Cheap pre-filter on envelopes: could any typed row of the event exceed the limit?

    A typed row holds envelope fields and payload fields; re-encoding a
    payload value can at most double it (quotes of nested JSON text get
    escaped), so events under this bound are skipped without serialising.
    """
    size = (2 * F.coalesce(F.octet_length("payload_text"), F.lit(0))
            + F.coalesce(F.octet_length("id"), F.lit(0))
            + F.coalesce(F.octet_length("repo_name"), F.lit(0))
            + F.coalesce(F.octet_length("org_login"), F.lit(0))
            + F.coalesce(F.octet_length("actor_login"), F.lit(0))
            + F.coalesce(F.octet_length("source"), F.lit(0)) + F.lit(8192))
    return size > max_bytes
