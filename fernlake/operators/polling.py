"""Polled event feeds and the enrichment key ledger.

An organisation's polled feed is shallow (a few pages), so when it is deep
the per-repository feeds of that organisation are polled too.  The merge
keeps the organisation feed's copy of an event seen in both.  The
enrichment ledger records the storage keys already fetched, so a rerun
fetches only what is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fernlake.operators.activity import filter_time_window
from fernlake.operators.dedup import dedup_first
from fernlake.sources.events import stage_envelopes

DEEP_FEED = 300

ORG_FEED = 0
REPO_FEED = 1


def merge_polled_feeds(org_feed: DataFrame, repo_feed: DataFrame, start: dt.datetime | str,
                       end: dt.datetime | str, threshold: int = DEEP_FEED,
                       backfill: bool = False) -> DataFrame:
    """Merge per-repository feeds into deep organisation feeds, organisation copy first.

    Both feeds carry ``poll_org``, the organisation that was polled.  An
    organisation's repository events are added when its feed holds at
    least ``threshold`` events (counted before the time window), or always
    on ``backfill``.  Then the window ``[start, end)`` applies, each id
    keeps its first copy (organisation feed first, then feed order) and
    envelopes are validated; the result keeps valid events with ``feed``.
    """
    depth = org_feed.groupBy("poll_org").agg(F.count(F.lit(1)).alias("_depth"))
    deep = depth if backfill else depth.where(F.col("_depth") >= threshold)
    added = repo_feed.join(deep.select("poll_org"), "poll_org", "left_semi")
    merged = (org_feed.withColumn("feed", F.lit(ORG_FEED))
              .unionByName(added.withColumn("feed", F.lit(REPO_FEED))))
    windowed = filter_time_window(merged.withColumn("_created_raw", F.col("created_at")),
                                  start, end)
    windowed = windowed.withColumn("created_at", F.col("_created_raw")).drop("_created_raw")
    firsts = dedup_first(windowed.where(F.coalesce(F.col("id"), F.lit("")) != ""), ["id"],
                         [F.col("feed").asc(), F.col("ingested_at").asc()])
    staged = stage_envelopes(firsts, keep=["poll_org", "feed"])
    return staged.where(F.col("valid")).select(
        "id", "type", "repo_name", "org_login", "created_ts", "poll_org", "feed")


def pending_targets(targets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Targets whose storage key is not in the ledger; targets without a key are kept."""
    known = ledger.select(F.col("object_key")).distinct()
    return targets.join(known, "object_key", "left_anti")


def rebuild_ledger(known: DataFrame, stored: DataFrame) -> DataFrame:
    """The ledger as known keys together with the keys found in the document store."""
    return known.select("object_key").unionByName(stored.select("object_key")).distinct()
