"""Typed activity tables: one flattener per event type.

Every flattener takes staged valid envelopes (see
:func:`fernlake.sources.events.valid_events`), keeps its own type and emits
the seven common columns around its own fields.  Payload fields come from
the VARIANT parsed once at staging, read with a narrow struct schema per
type (``try_variant_get``), so a field of the wrong JSON type becomes null
instead of failing the job.

Push and wiki events explode into one row per commit or page.  Sentinel
keys mark pushes without commits (``__empty__#0``), commits without a sha
(``__no_commit__#i``), wiki events without pages and pages without a name.
Within one event a repeated key keeps its first position, so the typed
table key stays unique; this runs on the array itself, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fernlake.functions.times import LOCAL_OFFSET, local_date, local_text, parse_instant

# Event type -> typed table, the closed set of routed types.
EVENT_TABLES = {
    "PushEvent": "push_events",
    "PullRequestEvent": "pull_request_events",
    "IssuesEvent": "issues_events",
    "IssueCommentEvent": "issue_comment_events",
    "WatchEvent": "watch_events",
    "ForkEvent": "fork_events",
    "CreateEvent": "create_events",
    "DeleteEvent": "delete_events",
    "PullRequestReviewEvent": "pull_request_review_events",
    "PullRequestReviewCommentEvent": "pull_request_review_comment_events",
    "MemberEvent": "member_events",
    "GollumEvent": "gollum_events",
    "ReleaseEvent": "release_events",
    "PublicEvent": "public_events",
}
TABLE_TYPES = {table: etype for etype, table in EVENT_TABLES.items()}
TABLE_NAMES = list(EVENT_TABLES.values())

# Tables whose key has a second part next to event_id.
SUB_KEYS = {"push_events": "commit_sha", "gollum_events": "page_name"}

HEAD = ["event_id", "repo_name", "organization", "user_login"]
TAIL = ["ts_kst", "base_date", "source"]
COMMON = HEAD + TAIL

_USER = "struct<login:string,id:bigint>"
PAYLOAD_SCHEMAS = {
    "PushEvent": (
        "struct<ref:string,head:string,before:string,commits:array<struct<sha:string,"
        "message:string,author:struct<name:string,email:string>,distinct:boolean,url:string>>>"),
    "PullRequestEvent": (
        "struct<action:string,number:bigint,pull_request:struct<title:string,html_url:string,"
        f"state:string,draft:boolean,body:string,user:{_USER},head:struct<ref:string,sha:string>,"
        "base:struct<ref:string,sha:string>,commits:bigint,additions:bigint,deletions:bigint,"
        "changed_files:bigint,comments:bigint,review_comments:bigint,merged:boolean,"
        "merge_commit_sha:string>>"),
    "IssuesEvent": (
        "struct<action:string,issue:struct<number:bigint,title:string,body:string,state:string,"
        f"html_url:string,user:{_USER}>>"),
    "IssueCommentEvent": (
        "struct<action:string,issue:struct<number:bigint,title:string,state:string,"
        f"html_url:string,user:{_USER}>,comment:struct<id:bigint,html_url:string,body:string,"
        f"user:{_USER}>>"),
    "ForkEvent": (
        "struct<forkee:struct<id:bigint,full_name:string,html_url:string,"
        f"owner:{_USER},description:string,private:boolean,default_branch:string>>"),
    "CreateEvent": (
        "struct<ref:string,ref_type:string,master_branch:string,description:string,"
        "pusher_type:string>"),
    "DeleteEvent": "struct<ref:string,ref_type:string,pusher_type:string>",
    "PullRequestReviewEvent": (
        f"struct<action:string,review:struct<state:string,user:{_USER},body:string,"
        "html_url:string,commit_id:string,submitted_at:string>,pull_request:struct<"
        f"number:bigint,title:string,html_url:string,user:{_USER}>>"),
    "PullRequestReviewCommentEvent": (
        "struct<action:string,comment:struct<id:bigint,html_url:string,body:string,"
        "diff_hunk:string,path:string,commit_id:string,pull_request_review_id:bigint,"
        f"user:{_USER}>,pull_request:struct<number:bigint,title:string,html_url:string,"
        "state:string>>"),
    "MemberEvent": "struct<action:string,member:struct<login:string,id:bigint,html_url:string>>",
    "GollumEvent": (
        "struct<pages:array<struct<page_name:string,title:string,summary:string,"
        "action:string,sha:string,html_url:string>>>"),
    "ReleaseEvent": (
        "struct<action:string,release:struct<tag_name:string,name:string,prerelease:boolean,"
        "html_url:string,author:struct<login:string>>>"),
}


def payload(event_type: str) -> Column:
    """The payload of ``event_type`` read from the VARIANT with its narrow schema."""
    return F.try_variant_get(F.col("payload_v"), "$", PAYLOAD_SCHEMAS[event_type])


def common_columns(offset: str = LOCAL_OFFSET) -> dict[str, Column]:
    ts = F.col("created_ts")
    return {
        "event_id": F.col("id"),
        "repo_name": F.col("repo_name"),
        "organization": F.col("org_login"),
        "user_login": F.col("actor_login"),
        "ts_kst": local_text(ts, offset),
        "base_date": local_date(ts, offset),
        "source": F.col("source"),
    }


def _flag(value: Column) -> Column:
    """1 when true, 0 when false or missing."""
    return F.coalesce(value.cast("int"), F.lit(0))


def _tri(value: Column) -> Column:
    """1 when true, 0 when false, null when missing."""
    return value.cast("int")


def _is(value: Column, literal: str) -> Column:
    return _flag(value == literal)


def _first_by_key(items: Column, key_of) -> Column:
    """Array of ``struct(pos, key, item)`` keeping the first position of each key.

    The array is built once, as the argument of a lambda, and only events that
    do repeat a key fold over their items, carrying the keys seen so far.
    """
    tagged = F.transform(items, lambda x, i: F.struct(
        i.alias("pos"), key_of(x, i).alias("key"), x.alias("item")))

    def firsts(ts: Column) -> Column:
        init = F.struct(F.array().cast("array<string>").alias("keys"), F.slice(ts, 1, 0).alias("items"))
        return F.aggregate(
            ts, init,
            lambda acc, t: F.when(F.array_contains(acc["keys"], t["key"]), acc).otherwise(
                F.struct(F.array_append(acc["keys"], t["key"]).alias("keys"),
                         F.array_append(acc["items"], t).alias("items"))),
            lambda acc: acc["items"])

    return F.transform(F.array(tagged), lambda ts: F.when(
        F.size(F.array_distinct(ts["key"])) == F.size(ts), ts).otherwise(firsts(ts)))[0]


def _commit_key(sha: Column, i: Column) -> Column:
    return F.when(F.coalesce(sha, F.lit("")) == "", F.concat(F.lit("__no_commit__#"), i.cast("string"))).otherwise(sha)


def _page_key(name: Column, i: Column) -> Column:
    return F.when(F.coalesce(name, F.lit("")) == "", F.concat(F.lit("__no_page__#"), i.cast("string"))).otherwise(name)


def push_commits(p: Column) -> Column:
    """Commits with their row key; a push without commits gives no items."""
    return _first_by_key(p["commits"], lambda c, i: _commit_key(c["sha"], i))


def wiki_pages(p: Column) -> Column:
    """Pages with their row key; an event without pages gives no items."""
    return _first_by_key(p["pages"], lambda pg, i: _page_key(pg["page_name"], i))


def _rows(events: DataFrame, event_type: str, fields: dict[str, Column],
          offset: str = LOCAL_OFFSET) -> DataFrame:
    common = common_columns(offset)
    cols = [common[c].alias(c) for c in HEAD]
    cols += [expr.alias(name) for name, expr in fields.items()]
    cols += [common[c].alias(c) for c in TAIL]
    return events.where(F.col("type") == event_type).select(*cols)


def _exploded(events: DataFrame, event_type: str) -> DataFrame:
    """Events of one type with ``_p`` (payload) and ``_x`` (one item or null)."""
    return (events.where(F.col("type") == event_type)
            .withColumn("_p", payload(event_type))
            .select("*", F.explode_outer(items_of(event_type, F.col("_p"))).alias("_x")))


def items_of(event_type: str, p: Column) -> Column:
    return push_commits(p) if event_type == "PushEvent" else wiki_pages(p)


def flatten_push(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = F.col("_p")
    c = F.col("_x.item")
    ref = p["ref"]
    ref_nonempty = F.when(F.coalesce(ref, F.lit("")) != "", ref)
    empty = F.col("_x").isNull()
    fields = {
        "ref_full": ref_nonempty,
        "ref_name": F.regexp_replace(ref_nonempty, "^(refs/heads/|refs/tags/)", ""),
        "is_branch_ref": _flag(ref.startswith("refs/heads/")),
        "is_tag_ref": _flag(ref.startswith("refs/tags/")),
        "head_sha": p["head"],
        "before_sha": p["before"],
        "commit_sha": F.when(empty, F.lit("__empty__#0")).otherwise(F.col("_x.key")),
        "commit_author_name": c["author"]["name"],
        "commit_author_email": c["author"]["email"],
        "commit_message": F.when(~empty, F.coalesce(F.substring(c["message"], 1, 200), F.lit(""))),
        "commit_distinct": F.when(~empty, _flag(c["distinct"])),
        "commit_url": c["url"],
    }
    return _rows(_exploded(events, "PushEvent"), "PushEvent", fields, offset)


def flatten_pull_request(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("PullRequestEvent")
    pr = p["pull_request"]
    fields = {
        "pr_action": p["action"], "pr_number": p["number"],
        "pr_title": pr["title"], "pr_html_url": pr["html_url"], "pr_state": pr["state"],
        "is_draft": _tri(pr["draft"]), "pr_body": pr["body"],
        "pr_author_login": pr["user"]["login"], "pr_author_id": pr["user"]["id"],
        "head_ref": pr["head"]["ref"], "base_ref": pr["base"]["ref"],
        "head_sha": pr["head"]["sha"], "base_sha": pr["base"]["sha"],
        "commits_count": pr["commits"], "additions": pr["additions"],
        "deletions": pr["deletions"], "changed_files": pr["changed_files"],
        "issue_comments_count": pr["comments"], "review_comments_count": pr["review_comments"],
        "is_merged": _tri(pr["merged"]), "merge_commit_sha": pr["merge_commit_sha"],
    }
    return _rows(events, "PullRequestEvent", fields, offset)


def flatten_issue(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("IssuesEvent")
    issue = p["issue"]
    fields = {
        "issue_action": p["action"], "issue_number": issue["number"],
        "issue_title": issue["title"], "issue_body": issue["body"], "issue_state": issue["state"],
        "issue_html_url": issue["html_url"], "issue_author_login": issue["user"]["login"],
        "issue_author_id": issue["user"]["id"],
    }
    return _rows(events, "IssuesEvent", fields, offset)


def flatten_issue_comment(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("IssueCommentEvent")
    issue, comment = p["issue"], p["comment"]
    fields = {
        "ic_action": p["action"], "issue_number": issue["number"],
        "issue_title": issue["title"], "issue_state": issue["state"],
        "issue_html_url": issue["html_url"], "issue_author_login": issue["user"]["login"],
        "issue_author_id": issue["user"]["id"], "comment_id": comment["id"],
        "comment_html_url": comment["html_url"], "comment_body": comment["body"],
        "commenter_login": comment["user"]["login"], "commenter_id": comment["user"]["id"],
    }
    return _rows(events, "IssueCommentEvent", fields, offset)


def flatten_watch(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    return _rows(events, "WatchEvent", {}, offset)


def flatten_public(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    return _rows(events, "PublicEvent", {}, offset)


def flatten_fork(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    f = payload("ForkEvent")["forkee"]
    fields = {
        "forkee_id": f["id"], "forkee_full_name": f["full_name"],
        "forkee_html_url": f["html_url"], "forkee_owner_login": f["owner"]["login"],
        "forkee_owner_id": f["owner"]["id"], "forkee_description": f["description"],
        "is_fork_private": _tri(f["private"]), "forkee_default_branch": f["default_branch"],
    }
    return _rows(events, "ForkEvent", fields, offset)


def flatten_create(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("CreateEvent")
    fields = {
        "created_ref_type": F.nullif(p["ref_type"], F.lit("")),
        "created_ref_name": p["ref"], "default_branch": p["master_branch"],
        "repo_description": p["description"], "pusher_type": p["pusher_type"],
        "is_repo_creation": _is(p["ref_type"], "repository"),
        "is_branch_creation": _is(p["ref_type"], "branch"),
        "is_tag_creation": _is(p["ref_type"], "tag"),
    }
    return _rows(events, "CreateEvent", fields, offset)


def flatten_delete(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("DeleteEvent")
    fields = {
        "deleted_ref_type": F.nullif(p["ref_type"], F.lit("")),
        "deleted_ref_name": p["ref"], "pusher_type": p["pusher_type"],
        "is_branch_deletion": _is(p["ref_type"], "branch"),
        "is_tag_deletion": _is(p["ref_type"], "tag"),
    }
    return _rows(events, "DeleteEvent", fields, offset)


def flatten_review(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("PullRequestReviewEvent")
    review, pr = p["review"], p["pull_request"]
    submitted = parse_instant(review["submitted_at"])
    fields = {
        "reviewer_login": review["user"]["login"], "reviewer_id": review["user"]["id"],
        "review_state": review["state"], "review_body": review["body"],
        "review_html_url": review["html_url"], "commit_sha": review["commit_id"],
        "review_submitted_at_utc": review["submitted_at"],
        "review_submitted_at_kst": F.when(submitted.isNotNull(), local_text(submitted, offset)),
        "pr_number": pr["number"], "pr_title": pr["title"], "pr_html_url": pr["html_url"],
        "pr_author_login": pr["user"]["login"],
    }
    return _rows(events, "PullRequestReviewEvent", fields, offset)


def flatten_review_comment(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("PullRequestReviewCommentEvent")
    comment, pr = p["comment"], p["pull_request"]
    fields = {
        "pr_review_comment_action": p["action"], "review_comment_id": comment["id"],
        "review_comment_html_url": comment["html_url"], "review_comment_body": comment["body"],
        "diff_hunk": comment["diff_hunk"], "file_path": comment["path"],
        "commit_id": comment["commit_id"], "review_id": comment["pull_request_review_id"],
        "commenter_login": comment["user"]["login"], "commenter_id": comment["user"]["id"],
        "pr_number": pr["number"], "pr_title": pr["title"], "pr_html_url": pr["html_url"],
        "pr_state": pr["state"],
    }
    return _rows(events, "PullRequestReviewCommentEvent", fields, offset)


def flatten_member(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("MemberEvent")
    m = p["member"]
    fields = {
        "member_login": m["login"], "member_id": m["id"], "member_html_url": m["html_url"],
        "member_action": F.nullif(p["action"], F.lit("")),
        "is_member_added": _is(p["action"], "added"),
        "is_member_removed": _is(p["action"], "removed"),
    }
    return _rows(events, "MemberEvent", fields, offset)


def flatten_wiki(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    pg = F.col("_x.item")
    action = F.nullif(pg["action"], F.lit(""))
    empty = F.col("_x").isNull()
    fields = {
        "page_name": F.when(empty, F.lit("__empty__#0")).otherwise(F.col("_x.key")),
        "page_title": pg["title"], "page_summary": pg["summary"], "page_action": action,
        "page_sha": pg["sha"], "page_html_url": pg["html_url"],
        "is_page_created": _is(pg["action"], "created"),
        "is_page_edited": _is(pg["action"], "edited"),
        "is_page_deleted": _is(pg["action"], "deleted"),
    }
    return _rows(_exploded(events, "GollumEvent"), "GollumEvent", fields, offset)


def flatten_release(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    p = payload("ReleaseEvent")
    r = p["release"]
    fields = {
        "release_action": p["action"], "tag_name": r["tag_name"], "release_name": r["name"],
        "is_prerelease": _tri(r["prerelease"]), "release_html_url": r["html_url"],
        "release_author_login": r["author"]["login"],
    }
    return _rows(events, "ReleaseEvent", fields, offset)


FLATTENERS = {
    "push_events": flatten_push,
    "pull_request_events": flatten_pull_request,
    "issues_events": flatten_issue,
    "issue_comment_events": flatten_issue_comment,
    "watch_events": flatten_watch,
    "fork_events": flatten_fork,
    "create_events": flatten_create,
    "delete_events": flatten_delete,
    "pull_request_review_events": flatten_review,
    "pull_request_review_comment_events": flatten_review_comment,
    "member_events": flatten_member,
    "gollum_events": flatten_wiki,
    "release_events": flatten_release,
    "public_events": flatten_public,
}


def route_events(events: DataFrame, offset: str = LOCAL_OFFSET) -> dict[str, DataFrame]:
    """Typed table name -> rows, for every routed type; unknown types are skipped."""
    return {table: fn(events, offset) for table, fn in FLATTENERS.items()}


def sub_keys() -> Column:
    """Row keys of an event's typed rows: its commits or pages, or one null key for other types.

    Only the fields that make the keys are read from the payload.
    """
    def keys(path: str, field: str, key_of) -> Column:
        items = F.try_variant_get(F.col("payload_v"), path, f"array<struct<{field}:string>>")
        distinct = F.array_distinct(F.transform(items, lambda x, i: key_of(x[field], i)))
        # The first of the two that is not empty.
        return F.filter(F.array(distinct, F.array(F.lit("__empty__#0"))), lambda k: F.size(k) > 0)[0]

    return (F.when(F.col("type") == "PushEvent", keys("$.commits", "sha", _commit_key))
            .when(F.col("type") == "GollumEvent", keys("$.pages", "page_name", _page_key))
            .otherwise(F.array(F.lit(None).cast("string"))))


def common_rows(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """The common columns of every typed row in one pass over the events.

    Columns: ``table_name, sub_key`` and the seven common columns.  Push and
    wiki events yield one row per commit or page (``sub_key``), other types
    one row with a null ``sub_key``.  Unknown types yield nothing.  This is
    the shared input of row validation and the quality rules, computed
    without building the fourteen tables.  Events that carry ``sub_keys``
    need no payload.
    """
    table = F.col("type")
    mapping = F.create_map(*[x for kv in EVENT_TABLES.items() for x in map(F.lit, kv)])
    keys = F.col("sub_keys") if "sub_keys" in events.columns else sub_keys()
    common = common_columns(offset)
    return (events.where(table.isin(list(EVENT_TABLES)))
            .select(mapping[table].alias("table_name"),
                    *[common[c].alias(c) for c in COMMON],
                    F.explode(keys).alias("sub_key")))
