"""Detail documents for enrichment targets: fetch, classify, store and compact.

A target (see :func:`fernlake.operators.activity.enrichment_targets`) names
one detail document by ``object_key``.  Fetching returns responses
``object_key, http_status, fetched_at, body``; :func:`classify` turns them
into one outcome per target:

* ``skipped``: the key is already in the ledger, or the lookup answered
  with a client error other than 429 (the document does not exist or is
  not visible);
* ``failed``: a malformed repository name, no response (a timeout), a 429
  or 5xx answer, or a 200 answer whose body is not JSON;
* ``completed``: a 200 answer with a JSON body, which is stored.

A target may have been looked up several times; its newest response
counts.  Compaction keeps the fields that downstream analysis reads; each
document is reduced in its own row, so the work is a projection with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fernlake.operators.dedup import dedup_first

RESPONSE_SCHEMA = "object_key string, http_status int, fetched_at timestamp, body string"

OUTCOMES = ("completed", "skipped", "failed")


def latest_responses(responses: DataFrame) -> DataFrame:
    """The newest response per key (a retried lookup keeps its last answer)."""
    return dedup_first(responses.where(F.col("object_key").isNotNull()), ["object_key"],
                       [F.col("fetched_at").desc_nulls_last(), F.col("http_status").asc()])


def classify(targets: DataFrame, responses: DataFrame, ledger: DataFrame | None = None
             ) -> DataFrame:
    """One outcome row per target: ``status`` and ``reason``, with the body when completed.

    ``ledger`` holds the ``object_key`` of documents already stored; those
    targets are skipped without looking at a response.
    """
    t = targets.select("category", "repo_name", "identifier", "object_key", "valid_repo")
    if ledger is not None:
        known = ledger.select("object_key").distinct().withColumn("_known", F.lit(True))
        t = t.join(known, "object_key", "left")
    else:
        t = t.withColumn("_known", F.lit(None).cast("boolean"))
    r = latest_responses(responses).select("object_key", "http_status", "fetched_at", "body")
    joined = t.join(r, "object_key", "left")
    code = F.col("http_status")
    json_ok = F.try_parse_json(F.col("body")).isNotNull()
    reason = (F.when(F.coalesce(F.col("_known"), F.lit(False)), F.lit("already_stored"))
              .when(~F.col("valid_repo"), F.lit("malformed_repo"))
              .when(code.isNull(), F.lit("no_response"))
              .when((code == 200) & json_ok, F.lit("ok"))
              .when(code == 200, F.lit("malformed_body"))
              .otherwise(F.concat(F.lit("http_"), code.cast("string"))))
    status = (F.when(reason.isin("already_stored"), F.lit("skipped"))
              .when(reason == "ok", F.lit("completed"))
              .when((code >= 400) & (code < 500) & (code != 429), F.lit("skipped"))
              .otherwise(F.lit("failed")))
    return joined.select(
        "category", "repo_name", "identifier", "object_key", status.alias("status"),
        reason.alias("reason"), "http_status", "fetched_at",
        F.when(reason == "ok", F.col("body")).alias("body"))


def progress(outcomes: DataFrame) -> DataFrame:
    """Totals per category: targets, completed, skipped and failed."""
    return (outcomes.groupBy("category")
            .agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(F.col("status") == s).alias(s) for s in OUTCOMES]))


def fetch_details(targets: DataFrame, fetcher: Callable[[str, str, str | None, str], tuple],
                  partitions: int | None = None) -> DataFrame:
    """Look each target up with ``fetcher`` inside the tasks; return responses.

    ``fetcher(object_key, category, repo_name, identifier)`` returns
    ``(http_status, body)``, with ``http_status`` None for a timeout.  The
    targets are spread by key over ``partitions`` tasks, so lookups run in
    parallel and each task handles a bounded share; targets with a
    malformed repository name are not looked up.
    """
    todo = targets.where(F.col("valid_repo") & F.col("object_key").isNotNull()).select(
        "object_key", "category", "repo_name", "identifier")
    todo = todo.repartition(partitions, "object_key") if partitions else \
        todo.repartition("object_key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            answers = [fetcher(k, c, r, i) for k, c, r, i in
                       zip(b["object_key"], b["category"], b["repo_name"], b["identifier"])]
            yield pd.DataFrame({
                "object_key": b["object_key"],
                "http_status": pd.array([a[0] for a in answers], dtype="Int32"),
                "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                "body": [a[1] for a in answers],
            })

    return todo.mapInPandas(run, RESPONSE_SCHEMA)


# ---------------------------------------------------------------- compaction

_USER_LOGIN = "struct<login:string>"
_FILE = ("struct<filename:string,status:string,additions:bigint,deletions:bigint,"
         "changes:bigint,patch:string>")

# Raw document shapes read by the compaction, narrowed to the kept fields.
COMMIT_SCHEMA = (
    "struct<sha:string,commit:struct<message:string,author:struct<name:string,email:string,"
    "date:string>,committer:struct<name:string,date:string>>,stats:struct<additions:bigint,"
    f"deletions:bigint,total:bigint>,files:array<{_FILE}>,parents:array<struct<sha:string>>,"
    "diff:string>")
PR_FILES_SCHEMA = (
    f"struct<pull_request:struct<title:string,body:string,state:string,user:{_USER_LOGIN},"
    f"created_at:string,merged_at:string,closed_at:string>,files:array<{_FILE}>,diff:string>")
COMMENTS_SCHEMA = (
    f"array<struct<id:bigint,user:{_USER_LOGIN},body:string,created_at:string,"
    "updated_at:string,author_association:string>>")
REVIEWS_SCHEMA = (
    f"array<struct<id:bigint,user:{_USER_LOGIN},state:string,body:string,submitted_at:string,"
    "author_association:string>>")
USER_SCHEMA = (
    "struct<login:string,id:bigint,type:string,name:string,company:string,blog:string,"
    "location:string,email:string,bio:string,twitter_username:string,public_repos:bigint,"
    "public_gists:bigint,followers:bigint,following:bigint,created_at:string,updated_at:string>")


def _file_fields(f):
    return F.struct(f["filename"].alias("filename"), f["status"].alias("status"),
                    f["additions"].alias("additions"), f["deletions"].alias("deletions"),
                    f["changes"].alias("changes"), f["patch"].alias("patch"))


def _files(files):
    return F.coalesce(F.transform(files, _file_fields), F.array().cast(f"array<{_FILE}>"))


def compact_commit(body):
    d = F.from_json(body, COMMIT_SCHEMA)
    c = d["commit"]
    return F.struct(
        d["sha"].alias("sha"), c["message"].alias("message"),
        F.struct(c["author"]["name"].alias("name"), c["author"]["email"].alias("email"),
                 c["author"]["date"].alias("date")).alias("author"),
        F.struct(c["committer"]["name"].alias("name"),
                 c["committer"]["date"].alias("date")).alias("committer"),
        d["stats"].alias("stats"), _files(d["files"]).alias("files"),
        F.coalesce(F.transform(d["parents"], lambda p: p["sha"]),
                   F.array().cast("array<string>")).alias("parents"),
        d["diff"].alias("diff"))


def compact_pr_files(body):
    d = F.from_json(body, PR_FILES_SCHEMA)
    pr = d["pull_request"]
    return F.struct(
        pr["title"].alias("title"), pr["body"].alias("body"), pr["state"].alias("state"),
        pr["user"]["login"].alias("author"), pr["created_at"].alias("created_at"),
        pr["merged_at"].alias("merged_at"), pr["closed_at"].alias("closed_at"),
        _files(d["files"]).alias("files"), d["diff"].alias("diff"))


def compact_comments(body):
    return F.transform(F.from_json(body, COMMENTS_SCHEMA), lambda c: F.struct(
        c["id"].alias("id"), c["user"]["login"].alias("user"), c["body"].alias("body"),
        c["created_at"].alias("created_at"), c["updated_at"].alias("updated_at"),
        c["author_association"].alias("author_association")))


def compact_reviews(body):
    return F.transform(F.from_json(body, REVIEWS_SCHEMA), lambda r: F.struct(
        r["id"].alias("id"), r["user"]["login"].alias("user"), r["state"].alias("state"),
        r["body"].alias("body"), r["submitted_at"].alias("submitted_at"),
        r["author_association"].alias("author_association")))


def compact_user(body):
    return F.from_json(body, USER_SCHEMA)


# Category of a stored document -> its compaction.
COMPACTORS = {
    "commits": compact_commit,
    "pr-files": compact_pr_files,
    "issue-comments": compact_comments,
    "pr-reviews": compact_reviews,
    "users": compact_user,
}


def compact_documents(docs: DataFrame) -> DataFrame:
    """Compact JSON per stored document: ``category, object_key, compact``.

    ``docs`` holds ``category, object_key, body``.  Categories without a
    compaction (wiki pages are Markdown) keep their body as it is.
    Each row is reduced on its own, so the job is one projection.
    """
    compact = F.col("body")
    for category, fn in COMPACTORS.items():
        compact = F.when(F.col("category") == category,
                         F.to_json(fn(F.col("body")), {"ignoreNullFields": "false"})
                         ).otherwise(compact)
    return docs.select("category", "object_key", compact.alias("compact"))
