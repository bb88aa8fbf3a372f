"""Enrichment outcomes, document compaction and the usage rollup on rows built here.

All keys, logins, texts and amounts below are made up for the tests; the
odd rows (retried lookups, bad bodies, null repositories, empty lists) are
deliberate.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fernlake.operators import enrichment as en
from fernlake.operators import usage as us
from fernlake.plans.enrichment import run_enrichment, stored_documents
from fernlake.session import new_work_dir

TARGETS = "category string, repo_name string, identifier string, object_key string, valid_repo boolean"
T0 = dt.datetime(2025, 6, 20, 1, 0)


def _targets(spark):
    rows = [
        ("commits", "o/r", "a1", "enriched/commits/o/r/a1.json", True),
        ("commits", "o/r", "a2", "enriched/commits/o/r/a2.json", True),
        ("commits", "bad", "a3", None, False),
        ("pr-files", "o/r", "7", "enriched/pr-files/o/r/7.json", True),
        ("issue-comments", "o/r", "8", "enriched/issue-comments/o/r/8.json", True),
        ("pr-reviews", "o/r", "9", "enriched/pr-reviews/o/r/9.json", True),
        ("users", None, "someone", "enriched/users/someone.json", True),
        ("users", None, "ghost", "enriched/users/ghost.json", True),
        ("wiki", "o/r", "Home", "enriched/wiki/o/r/Home.json", True),
        ("commits", "o/r", "a4", "enriched/commits/o/r/a4.json", True),
    ]
    return spark.createDataFrame(rows, TARGETS)


def _responses(spark):
    commit = {"sha": "a1", "commit": {"message": "fix", "author": {"name": "N", "email": "e@x",
                                                                   "date": "2025-06-01T00:00:00Z"},
                                      "committer": {"name": "N", "date": "2025-06-01T00:00:00Z"}},
              "stats": {"additions": 1, "deletions": 2, "total": 3},
              "files": [{"filename": "a.py", "status": "modified", "additions": 1, "deletions": 2,
                         "changes": 3, "patch": "@@", "blob_url": "dropped"}],
              "parents": [{"sha": "p0", "url": "dropped"}], "url": "dropped"}
    rows = [
        ("enriched/commits/o/r/a1.json", 429, T0, None),
        ("enriched/commits/o/r/a1.json", 200, T0 + dt.timedelta(minutes=5), json.dumps(commit)),
        ("enriched/commits/o/r/a2.json", 200, T0, "{not json"),
        ("enriched/pr-files/o/r/7.json", 404, T0, '{"message": "Not Found"}'),
        ("enriched/issue-comments/o/r/8.json", 200, T0, "[]"),
        ("enriched/pr-reviews/o/r/9.json", 503, T0, None),
        ("enriched/users/someone.json", 200, T0,
         json.dumps({"login": "someone", "id": 5, "type": "User", "node_id": "dropped"})),
        ("enriched/users/ghost.json", 403, T0, None),
        ("enriched/commits/o/r/a4.json", 200, T0, json.dumps({"sha": "a4"})),
    ]
    return spark.createDataFrame(rows, en.RESPONSE_SCHEMA)


def test_classify_outcomes(spark):
    ledger = spark.createDataFrame([("enriched/commits/o/r/a4.json",)], "object_key string")
    out = {r["object_key"] or r["identifier"]: (r["status"], r["reason"])
           for r in en.classify(_targets(spark), _responses(spark), ledger).collect()}
    assert out == {
        "enriched/commits/o/r/a1.json": ("completed", "ok"),
        "enriched/commits/o/r/a2.json": ("failed", "malformed_body"),
        "a3": ("failed", "malformed_repo"),
        "enriched/pr-files/o/r/7.json": ("skipped", "http_404"),
        "enriched/issue-comments/o/r/8.json": ("completed", "ok"),
        "enriched/pr-reviews/o/r/9.json": ("failed", "http_503"),
        "enriched/users/someone.json": ("completed", "ok"),
        "enriched/users/ghost.json": ("skipped", "http_403"),
        "enriched/wiki/o/r/Home.json": ("failed", "no_response"),
        "enriched/commits/o/r/a4.json": ("skipped", "already_stored"),
    }
    prog = {r["category"]: (r["total"], r["completed"], r["skipped"], r["failed"])
            for r in en.progress(en.classify(_targets(spark), _responses(spark), ledger)).collect()}
    assert prog["commits"] == (4, 1, 1, 2)


def test_run_twice_stores_each_document_once(spark):
    store = new_work_dir(spark, "enrichment-test")
    first = run_enrichment(spark, store, _targets(spark), _responses(spark))
    assert first.where(F.col("status") == "completed").count() == 4
    second = run_enrichment(spark, store, _targets(spark), _responses(spark))
    statuses = {r["object_key"]: r["status"] for r in second.collect() if r["object_key"]}
    assert statuses["enriched/commits/o/r/a1.json"] == "skipped"
    assert statuses["enriched/commits/o/r/a2.json"] == "failed"
    docs = stored_documents(spark, store)
    assert docs.count() == 4 and docs.select("object_key").distinct().count() == 4


def test_compaction_keeps_named_fields_only(spark):
    docs = _responses(spark).where(F.col("http_status") == 200).join(
        _targets(spark).select("object_key", "category"), "object_key")
    got = {r["object_key"]: r["compact"] for r in en.compact_documents(docs).collect()}
    commit = json.loads(got["enriched/commits/o/r/a1.json"])
    assert commit["files"] == [{"filename": "a.py", "status": "modified", "additions": 1,
                                "deletions": 2, "changes": 3, "patch": "@@"}]
    assert commit["parents"] == ["p0"] and "url" not in commit
    assert commit["author"] == {"name": "N", "email": "e@x", "date": "2025-06-01T00:00:00Z"}
    user = json.loads(got["enriched/users/someone.json"])
    assert "node_id" not in user and user["login"] == "someone" and len(user) == 16
    assert json.loads(got["enriched/issue-comments/o/r/8.json"]) == []
    assert json.loads(got["enriched/commits/o/r/a4.json"])["files"] == []


def test_fetch_details_runs_the_fetcher_in_tasks(spark):
    def fetcher(key, category, repo, ident):
        if category == "wiki":
            return None, None
        return (200, json.dumps({"k": key})) if ident != "ghost" else (404, None)

    got = {r["object_key"]: r["http_status"]
           for r in en.fetch_details(_targets(spark), fetcher, 3).collect()}
    assert None not in got and len(got) == 9
    assert got["enriched/users/ghost.json"] == 404
    assert got["enriched/wiki/o/r/Home.json"] is None


def _log(spark, rows):
    return spark.createDataFrame(rows, us.USAGE_SCHEMA)


def test_usage_rollup_windows_and_threshold(spark):
    d1, d2, d3 = (dt.datetime(2025, 6, 30, 10), dt.datetime(2025, 7, 1, 10),
                  dt.datetime(2025, 7, 2, 10))
    rows = [
        (d1, "Workers", "requests", None, None, 80_000),      # exactly 80 percent: exceeded
        (d1, "R2", "operations", "PutObject", None, 700_000),
        (d2, "R2", "operations", "PutObject", None, 50_000),   # a new month starts over
        (d2, "R2", "operations", "GetObject", None, 7),
        (d3, "R2", "operations", "HeadObject", None, 3),
        (d2, "D1", "storage_bytes", None, "db1", 1_000),
        (d2, "D1", "storage_bytes", None, "db1", 3_000),
        (d2, "D1", "storage_bytes", None, "db2", 500),
        (d2, "R2", "storage_bytes", None, "b1", 10),
        (d2, "R2", "storage_bytes", None, "b2", 40),
        (None, "D1", "rows_written", None, None, 10**9),       # no time: not counted
        (d3, "D1", "rows_written", None, None, None),
    ]
    out = {(str(r["day"]), r["service_group"], r["service"]): r
           for r in us.usage_rollup(_log(spark, rows)).collect()}
    assert len(out) == 3 * len(us.QUOTAS)
    req = out[("2025-06-30", "Workers", "daily requests")]
    assert req["current"] == 80_000 and req["exceeded"] and req["day_status"] == "WARN"
    assert out[("2025-06-30", "R2", "monthly write operations")]["current"] == 700_000
    assert not out[("2025-06-30", "R2", "monthly write operations")]["exceeded"]
    assert out[("2025-07-01", "R2", "monthly write operations")]["current"] == 50_000
    assert out[("2025-07-02", "R2", "monthly write operations")]["current"] == 50_000
    assert out[("2025-07-02", "R2", "monthly read operations")]["current"] == 10
    assert out[("2025-07-01", "D1", "database storage")]["current"] == 3_500
    assert out[("2025-07-01", "R2", "object storage")]["current"] == 40
    assert out[("2025-07-02", "D1", "daily rows written")]["current"] == 0
    assert out[("2025-07-01", "Workers", "daily requests")]["day_status"] == "OK"
