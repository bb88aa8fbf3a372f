"""Code-activity jobs over the landed ``gh_events`` table.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; none collects table data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.functions.times import LOCAL_OFFSET
from fernlake.operators import activity as act
from fernlake.operators import flatten as fl
from fernlake.session import new_work_dir
from fernlake.sinks.store import insert_ignore
from fernlake.plans.chat import FLATTEN_MESSAGES_SQL
from fernlake.sources.events import parse_event_envelope as parse_envelopes
from fernlake.sources.events import stage_envelopes, valid_events
from fernlake.sources.tables import read_table

ORGS = act.DEFAULT_ORGS
FOCUS_ORG = "tidewater-labs"


def events_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gh_events")


def scoped_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid, in-scope events of both feeds, one per id, of the routed types."""
    return act.activity_events(act.with_payload_fields(valid_events(events_table(spark, root))),
                               orgs=ORGS, validated=True)


def flatten_input(spark: SparkSession, root: str, event_type: str) -> DataFrame:
    """Valid events of one type and any organisation, one per id, whose rows the tables accept."""
    return act.activity_events(events_table(spark, root), orgs=None, types=[event_type])


# ------------------------------------------------------------------ envelope level

def parse_event_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every landed event with its validity and the first failed rule."""
    return parse_envelopes(events_table(spark, root))


def filter_scope(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of the organisations in scope, repeats kept."""
    return (act.filter_scope(valid_events(events_table(spark, root)), ORGS)
            .select("id", "type", "org_login", "repo_name", "source", "ingested_at"))


def filter_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Events created in one polling hour, [03:00, 04:00) UTC on 2025-06-10."""
    return (act.filter_time_window(events_table(spark, root), "2025-06-10 03:00:00",
                                   "2025-06-10 04:00:00")
            .select("id", "type", "created_at", "source"))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id across both feeds, with the number of copies."""
    return act.dedup_events(events_table(spark, root))


def insert_ignore_events(spark: SparkSession, root: str) -> DataFrame:
    """Append the archive feed to an event store holding the polled feed; outcome per id.

    The store keeps one row per event id, partitioned by UTC creation day.
    The polled events are stored first; then each archive id not stored yet
    is appended once (its first copy) and every other archive id is
    ignored.  Returns one row per archive id with its outcome and the
    number of archive rows carrying it.
    """
    store = new_work_dir(spark, "event-store")
    valid = (valid_events(events_table(spark, root)).where(F.col("id") != "")
             .withColumn("day", F.to_date("created_ts")))
    # The store keeps the envelope's narrow columns; the payload stays in the landed table.
    cols = ["id", "type", "repo_name", "org_login", "created_ts", "source", "ingested_at", "day"]
    order = act.first_copy_order(cols)
    insert_ignore(spark, store, valid.where(F.col("source") == "rest_api").select(*cols), ["id"],
                  order=order, partition_by=("day",))
    batch = valid.where(F.col("source") == "gharchive")
    appended = insert_ignore(spark, store, batch.select(*cols), ["id"], order=order,
                             partition_by=("day",))
    counts = batch.groupBy("id").agg(F.count(F.lit(1)).alias("batch_rows"))
    added = appended.select("id").withColumn("_added", F.lit(True))
    return (counts.join(added, "id", "left")
            .select("id", F.when(F.col("_added"), F.lit("inserted")).otherwise(F.lit("ignored"))
                    .alias("outcome"), "batch_rows"))


# ------------------------------------------------------------------ rollups

def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per local day, organisation, repository and type."""
    return act.daily_stats(scoped_events(spark, root), LOCAL_OFFSET)


def volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day surges and drops of event volume per organisation."""
    return act.volume_anomaly(daily_stats(spark, root))


def weighted_interest(spark: SparkSession, root: str) -> DataFrame:
    """The focus organisation's repositories ranked by insider-weighted watches."""
    return act.weighted_interest(scoped_events(spark, root), FOCUS_ORG)


def internal_logins(spark: SparkSession, root: str) -> DataFrame:
    """People who count as insiders across all organisations in scope."""
    return act.internal_logins(scoped_events(spark, root))


def all_logins(spark: SparkSession, root: str) -> DataFrame:
    """Every person seen in the typed activity tables."""
    return act.all_logins(scoped_events(spark, root))


def push_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Most recent days of push activity per repository of the focus organisation."""
    return act.push_cadence(scoped_events(spark, root), FOCUS_ORG)


def top_contributors(spark: SparkSession, root: str) -> DataFrame:
    """People ranked by the commit rows they pushed."""
    return act.top_contributors(scoped_events(spark, root))


def enrichment_targets(spark: SparkSession, root: str) -> DataFrame:
    """Detail documents worth fetching, with their storage keys."""
    return act.enrichment_targets(scoped_events(spark, root))


def transform_stats(spark: SparkSession, root: str) -> DataFrame:
    """Events per type entering routing and rows per typed table."""
    events = act.activity_events(act.with_payload_fields(valid_events(events_table(spark, root))),
                                 orgs=ORGS, known_only=False, stored_only=False, validated=True)
    return act.transform_stats(events)


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly download, parse and scope counts of the archive feed."""
    staged = stage_envelopes(events_table(spark, root).where(F.col("source") == "gharchive"))
    return act.ingest_stats(staged, ORGS)


# ------------------------------------------------------------------ typed tables

def _flattened(spark: SparkSession, root: str, table: str) -> DataFrame:
    return fl.FLATTENERS[table](flatten_input(spark, root, fl.TABLE_TYPES[table]), LOCAL_OFFSET)


def flatten_push(spark, root):
    """Push events, one row per commit."""
    return _flattened(spark, root, "push_events")


def flatten_pull_request(spark, root):
    """Pull-request events, one row each."""
    return _flattened(spark, root, "pull_request_events")


def flatten_issue(spark, root):
    """Issue events, one row each."""
    return _flattened(spark, root, "issues_events")


def flatten_issue_comment(spark, root):
    """Issue-comment events, one row each."""
    return _flattened(spark, root, "issue_comment_events")


def flatten_watch(spark, root):
    """Watch (star) events, common columns only."""
    return _flattened(spark, root, "watch_events")


def flatten_fork(spark, root):
    """Fork events, one row each."""
    return _flattened(spark, root, "fork_events")


def flatten_create(spark, root):
    """Create events with one-hot ref kinds."""
    return _flattened(spark, root, "create_events")


def flatten_delete(spark, root):
    """Delete events with one-hot ref kinds."""
    return _flattened(spark, root, "delete_events")


def flatten_review(spark, root):
    """Pull-request review events with the submission time in UTC and local form."""
    return _flattened(spark, root, "pull_request_review_events")


def flatten_review_comment(spark, root):
    """Review-comment events, one row each."""
    return _flattened(spark, root, "pull_request_review_comment_events")


def flatten_member(spark, root):
    """Membership events with one-hot added and removed flags."""
    return _flattened(spark, root, "member_events")


def flatten_wiki(spark, root):
    """Wiki events, one row per touched page."""
    return _flattened(spark, root, "gollum_events")


def flatten_release(spark, root):
    """Release events, one row each."""
    return _flattened(spark, root, "release_events")


def flatten_public(spark, root):
    """Events that made a repository public, common columns only."""
    return _flattened(spark, root, "public_events")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables (registered as views under their
# names) that state the expected result of some jobs above; the tests
# compare each job with its statement.

DUCK_VALID_EVENTS = """
WITH parsed AS (
  SELECT *, TRY_CAST(created_at AS TIMESTAMPTZ) AS ts,
         CASE WHEN created_at ~ '.*(Z|[+-]\\d\\d:\\d\\d)$' THEN TRY_CAST(created_at AS TIMESTAMPTZ)
              ELSE TRY_CAST(created_at || 'Z' AS TIMESTAMPTZ) END AS ts_utc
  FROM gh_events),
valid AS (
  SELECT * FROM parsed
  WHERE id IS NOT NULL AND type IS NOT NULL
    AND actor IS NOT NULL AND actor.id IS NOT NULL AND actor.login IS NOT NULL
    AND repo IS NOT NULL AND repo.id IS NOT NULL AND repo.name IS NOT NULL
    AND NOT (org IS NOT NULL AND (org.id IS NULL OR org.login IS NULL))
    AND ts_utc IS NOT NULL
    AND (payload IS NULL OR (json_valid(payload) AND json_type(payload) = 'OBJECT')))
"""

DAILY_STATS_SQL = DUCK_VALID_EVENTS + """,
scoped AS (
  SELECT * FROM valid WHERE id <> '' AND org.login IN
    ('tidewater-labs','quarry-works','amberfield','north-kiln','lumen-study','okra-collective')),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at,
             CASE source WHEN 'gharchive' THEN 0 WHEN 'rest_api' THEN 1 ELSE 2 END) AS rn
    FROM scoped) WHERE rn = 1)
SELECT CAST(timezone('UTC', ts_utc) + INTERVAL 9 HOUR AS DATE) AS base_date,
       coalesce(org.login, '') AS org_name, repo.name AS repo_name, type AS event_type,
       count(DISTINCT id) AS count
FROM firsts
WHERE type IN ('PushEvent','PullRequestEvent','IssuesEvent','IssueCommentEvent','WatchEvent',
  'ForkEvent','CreateEvent','DeleteEvent','PullRequestReviewEvent',
  'PullRequestReviewCommentEvent','MemberEvent','GollumEvent','ReleaseEvent','PublicEvent')
  AND actor.login <> '' AND repo.name <> ''
GROUP BY 1, 2, 3, 4
"""


# ------------------------------------------------------------------ feeds

RECENT_MESSAGES = 20
RECENT_EVENTS = 30


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    """Newest rows of five feeds: chat messages, new repositories, PRs, reviews, review comments.

    Each feed is a distributed top-k over its table; the event feeds read the
    rollup's input restricted to the focus organisation.
    """
    from fernlake.functions.ids import numeric_id
    from fernlake.functions.times import parse_instant
    from fernlake.operators.chat import flatten_messages
    from fernlake.operators.ranking import ranked_top

    def feed(name: str, df: DataFrame, order: list, k: int, ts, title) -> DataFrame:
        shaped = df.withColumn("_ts", ts).withColumn("_title", title)
        return ranked_top(shaped, order, k, "rank").select(
            F.lit(name).alias("feed"), "rank", "item_id", F.col("_ts").alias("ts"),
            F.col("_title").cast("string").alias("title"))

    msgs = flatten_messages(read_table(spark, root, "chat_messages")).withColumnRenamed(
        "id", "item_id")
    msg_ts = parse_instant(F.col("created_at"))
    parts = [feed("messages", msgs, [msg_ts.desc_nulls_last(),
                                     numeric_id(F.col("item_id")).desc_nulls_last(),
                                     F.col("item_id").desc()],
                  RECENT_MESSAGES, msg_ts, F.col("content"))]

    events = scoped_events(spark, root)
    ts = parse_instant(F.col("ts_kst"))

    def typed(table: str) -> DataFrame:
        rows = fl.FLATTENERS[table](events, LOCAL_OFFSET)
        return rows.where(F.col("organization") == FOCUS_ORG).withColumnRenamed(
            "event_id", "item_id")

    newest = [ts.desc_nulls_last(), F.col("item_id").desc()]
    by_pr = [ts.desc_nulls_last(), F.col("pr_number").desc_nulls_last(), F.col("item_id").desc()]
    parts.append(feed("new_repos", typed("create_events").where(F.col("is_repo_creation") == 1),
                      newest, RECENT_EVENTS, ts, F.col("repo_name")))
    parts.append(feed("pull_requests", typed("pull_request_events"), by_pr, RECENT_EVENTS, ts,
                      F.col("pr_title")))
    parts.append(feed("reviews", typed("pull_request_review_events"), by_pr, RECENT_EVENTS, ts,
                      F.col("review_state")))
    parts.append(feed("review_comments", typed("pull_request_review_comment_events"), by_pr,
                      RECENT_EVENTS, ts, F.col("review_comment_body")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Statements over the event-level jobs.  ``rollup_input`` is the rollup's input:
# valid, in-scope events, one per id, of the routed types with a login and a repository.
DUCK_ROLLUP_INPUT = DUCK_VALID_EVENTS + """,
scoped AS (
  SELECT * FROM valid WHERE id <> '' AND org.login IN
    ('tidewater-labs','quarry-works','amberfield','north-kiln','lumen-study','okra-collective')),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at,
             CASE source WHEN 'gharchive' THEN 0 WHEN 'rest_api' THEN 1 ELSE 2 END,
             md5(coalesce(payload, '{}'))) AS rn
    FROM scoped) WHERE rn = 1),
rollup_input AS (
  SELECT * FROM firsts
  WHERE type IN ('PushEvent','PullRequestEvent','IssuesEvent','IssueCommentEvent','WatchEvent',
    'ForkEvent','CreateEvent','DeleteEvent','PullRequestReviewEvent',
    'PullRequestReviewCommentEvent','MemberEvent','GollumEvent','ReleaseEvent','PublicEvent')
    AND actor.login <> '' AND repo.name <> '')
"""

DEDUP_EVENTS_SQL = """
SELECT id, type, source, ingested_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at,
           CASE source WHEN 'gharchive' THEN 0 WHEN 'rest_api' THEN 1 ELSE 2 END) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM gh_events WHERE id <> '') WHERE rn = 1
"""

FILTER_SCOPE_SQL = DUCK_VALID_EVENTS + """
SELECT id, type, org.login AS org_login, repo.name AS repo_name, source, ingested_at
FROM valid WHERE id <> '' AND org.login IN
  ('tidewater-labs','quarry-works','amberfield','north-kiln','lumen-study','okra-collective')
"""

FILTER_TIME_WINDOW_SQL = DUCK_VALID_EVENTS + """
SELECT id, type, ts_utc AS created_at, source FROM parsed
WHERE ts_utc >= TIMESTAMPTZ '2025-06-10 03:00:00+00' AND ts_utc < TIMESTAMPTZ '2025-06-10 04:00:00+00'
"""

_DUCK_INSIDERS = """,
insiders AS (
  SELECT json_extract_string(payload, '$.member.login') AS login FROM rollup_input
    WHERE type = 'MemberEvent' AND json_extract_string(payload, '$.action') = 'added'
  UNION ALL SELECT actor.login FROM rollup_input WHERE type IN ('PushEvent', 'PullRequestEvent')
  UNION ALL SELECT json_extract_string(payload, '$.pull_request.user.login') FROM rollup_input
    WHERE type = 'PullRequestEvent'
  UNION ALL SELECT json_extract_string(payload, '$.review.user.login') FROM rollup_input
    WHERE type = 'PullRequestReviewEvent'
  UNION ALL SELECT json_extract_string(payload, '$.comment.user.login') FROM rollup_input
    WHERE type = 'PullRequestReviewCommentEvent'),
insider_set AS (SELECT DISTINCT login FROM insiders WHERE login <> '')
"""

INTERNAL_LOGINS_SQL = DUCK_ROLLUP_INPUT + _DUCK_INSIDERS + "SELECT login FROM insider_set"

ALL_LOGINS_SQL = DUCK_ROLLUP_INPUT + """,
seen AS (
  SELECT actor.login AS login FROM rollup_input WHERE type <> 'PullRequestReviewCommentEvent'
  UNION ALL SELECT json_extract_string(payload, '$.pull_request.user.login') FROM rollup_input
    WHERE type = 'PullRequestEvent'
  UNION ALL SELECT json_extract_string(payload, '$.issue.user.login') FROM rollup_input
    WHERE type IN ('IssuesEvent', 'IssueCommentEvent')
  UNION ALL SELECT json_extract_string(payload, '$.member.login') FROM rollup_input
    WHERE type = 'MemberEvent')
SELECT DISTINCT login FROM seen WHERE login <> ''
"""

WEIGHTED_INTEREST_SQL = DUCK_ROLLUP_INPUT + _DUCK_INSIDERS + """,
per_repo AS (
  SELECT repo.name AS repo_name,
         count(*) FILTER (WHERE i.login IS NOT NULL) AS inside,
         count(*) FILTER (WHERE i.login IS NULL) AS outside
  FROM rollup_input w LEFT JOIN insider_set i ON i.login = w.actor.login
  WHERE w.type = 'WatchEvent' AND w.org.login = 'tidewater-labs'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY 2 * inside + outside DESC, repo_name) AS INTEGER) AS rank,
       repo_name, inside, outside, 2 * inside + outside AS score
FROM per_repo ORDER BY rank LIMIT 30
"""

PUSH_CADENCE_SQL = DUCK_ROLLUP_INPUT + """,
per_day AS (
  SELECT CAST(timezone('UTC', ts_utc) + INTERVAL 9 HOUR AS DATE) AS base_date,
         repo.name AS repo_name, count(DISTINCT id) AS pushes
  FROM rollup_input WHERE type = 'PushEvent' AND org.login = 'tidewater-labs' GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY base_date DESC, pushes DESC, repo_name) AS INTEGER)
         AS rank, base_date, repo_name, pushes
FROM per_day ORDER BY rank LIMIT 30
"""

TOP_CONTRIBUTORS_SQL = DUCK_ROLLUP_INPUT + """,
commits AS (
  SELECT id, actor.login AS user_login,
         CAST(json_extract(payload, '$.commits') AS JSON[]) AS items
  FROM rollup_input WHERE type = 'PushEvent'),
push_rows AS (
  SELECT user_login,
         greatest(1, coalesce((
           SELECT count(DISTINCT CASE WHEN coalesce(json_extract_string(c.x, '$.sha'), '') = ''
                                      THEN '#' || CAST(c.i AS VARCHAR)
                                      ELSE json_extract_string(c.x, '$.sha') END)
           FROM (SELECT unnest(items) AS x, generate_subscripts(items, 1) AS i) c), 0)) AS n
  FROM commits),
per_user AS (SELECT user_login, sum(n) AS commits FROM push_rows GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY commits DESC, user_login) AS INTEGER) AS rank,
       user_login, CAST(commits AS BIGINT) AS commits
FROM per_user ORDER BY rank LIMIT 10
"""

# The typed tables' input: valid events of any organisation, one per id, with a login and a
# repository, and their common columns.
_DUCK_FLAT_INPUT = DUCK_VALID_EVENTS + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY ingested_at,
             CASE source WHEN 'gharchive' THEN 0 WHEN 'rest_api' THEN 1 ELSE 2 END,
             org.login NULLS LAST, md5(coalesce(payload, '{}'))) AS rn
    FROM valid WHERE id <> '') WHERE rn = 1 AND actor.login <> '' AND repo.name <> ''),
flat_input AS (
  SELECT *, id AS event_id, repo.name AS repo_name, org.login AS organization,
         actor.login AS user_login,
         strftime(timezone('UTC', ts_utc) + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S') || '+09:00'
           AS ts_kst,
         CAST(timezone('UTC', ts_utc) + INTERVAL 9 HOUR AS DATE) AS base_date
  FROM firsts)
"""


def _duck_flag(path: str) -> str:
    return (f"CASE json_extract_string(payload, '{path}') WHEN 'true' THEN 1 "
            f"WHEN 'false' THEN 0 END")


FLATTEN_WATCH_SQL = _DUCK_FLAT_INPUT + """
SELECT event_id, repo_name, organization, user_login, ts_kst, base_date, source
FROM flat_input WHERE type = 'WatchEvent'
"""

FLATTEN_ISSUE_SQL = _DUCK_FLAT_INPUT + """
SELECT event_id, repo_name, organization, user_login,
       json_extract_string(payload, '$.action') AS issue_action,
       TRY_CAST(json_extract_string(payload, '$.issue.number') AS BIGINT) AS issue_number,
       json_extract_string(payload, '$.issue.title') AS issue_title,
       json_extract_string(payload, '$.issue.body') AS issue_body,
       json_extract_string(payload, '$.issue.state') AS issue_state,
       json_extract_string(payload, '$.issue.html_url') AS issue_html_url,
       json_extract_string(payload, '$.issue.user.login') AS issue_author_login,
       TRY_CAST(json_extract_string(payload, '$.issue.user.id') AS BIGINT) AS issue_author_id,
       ts_kst, base_date, source
FROM flat_input WHERE type = 'IssuesEvent'
"""

FLATTEN_PULL_REQUEST_SQL = _DUCK_FLAT_INPUT + f"""
SELECT event_id, repo_name, organization, user_login,
       json_extract_string(payload, '$.action') AS pr_action,
       TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT) AS pr_number,
       json_extract_string(payload, '$.pull_request.title') AS pr_title,
       json_extract_string(payload, '$.pull_request.html_url') AS pr_html_url,
       json_extract_string(payload, '$.pull_request.state') AS pr_state,
       {_duck_flag('$.pull_request.draft')} AS is_draft,
       json_extract_string(payload, '$.pull_request.body') AS pr_body,
       json_extract_string(payload, '$.pull_request.user.login') AS pr_author_login,
       TRY_CAST(json_extract_string(payload, '$.pull_request.user.id') AS BIGINT) AS pr_author_id,
       json_extract_string(payload, '$.pull_request.head.ref') AS head_ref,
       json_extract_string(payload, '$.pull_request.base.ref') AS base_ref,
       json_extract_string(payload, '$.pull_request.head.sha') AS head_sha,
       json_extract_string(payload, '$.pull_request.base.sha') AS base_sha,
       TRY_CAST(json_extract_string(payload, '$.pull_request.commits') AS BIGINT) AS commits_count,
       TRY_CAST(json_extract_string(payload, '$.pull_request.additions') AS BIGINT) AS additions,
       TRY_CAST(json_extract_string(payload, '$.pull_request.deletions') AS BIGINT) AS deletions,
       TRY_CAST(json_extract_string(payload, '$.pull_request.changed_files') AS BIGINT)
         AS changed_files,
       TRY_CAST(json_extract_string(payload, '$.pull_request.comments') AS BIGINT)
         AS issue_comments_count,
       TRY_CAST(json_extract_string(payload, '$.pull_request.review_comments') AS BIGINT)
         AS review_comments_count,
       {_duck_flag('$.pull_request.merged')} AS is_merged,
       json_extract_string(payload, '$.pull_request.merge_commit_sha') AS merge_commit_sha,
       ts_kst, base_date, source
FROM flat_input WHERE type = 'PullRequestEvent'
"""


def _js(path: str) -> str:
    return f"json_extract_string(payload, '{path}')"


def _jn(path: str) -> str:
    return f"TRY_CAST({_js(path)} AS BIGINT)"


def _jis(path: str, value: str) -> str:
    return f"CASE WHEN {_js(path)} = '{value}' THEN 1 ELSE 0 END"


def _duck_typed(event_type: str, fields: list[str]) -> str:
    cols = ",\n       ".join(["event_id", "repo_name", "organization", "user_login", *fields,
                              "ts_kst", "base_date", "source"])
    return _DUCK_FLAT_INPUT + f"SELECT {cols}\nFROM flat_input WHERE type = '{event_type}'\n"


FLATTEN_PUBLIC_SQL = _duck_typed("PublicEvent", [])

FLATTEN_ISSUE_COMMENT_SQL = _duck_typed("IssueCommentEvent", [
    f"{_js('$.action')} AS ic_action", f"{_jn('$.issue.number')} AS issue_number",
    f"{_js('$.issue.title')} AS issue_title", f"{_js('$.issue.state')} AS issue_state",
    f"{_js('$.issue.html_url')} AS issue_html_url",
    f"{_js('$.issue.user.login')} AS issue_author_login",
    f"{_jn('$.issue.user.id')} AS issue_author_id", f"{_jn('$.comment.id')} AS comment_id",
    f"{_js('$.comment.html_url')} AS comment_html_url", f"{_js('$.comment.body')} AS comment_body",
    f"{_js('$.comment.user.login')} AS commenter_login",
    f"{_jn('$.comment.user.id')} AS commenter_id"])

FLATTEN_FORK_SQL = _duck_typed("ForkEvent", [
    f"{_jn('$.forkee.id')} AS forkee_id", f"{_js('$.forkee.full_name')} AS forkee_full_name",
    f"{_js('$.forkee.html_url')} AS forkee_html_url",
    f"{_js('$.forkee.owner.login')} AS forkee_owner_login",
    f"{_jn('$.forkee.owner.id')} AS forkee_owner_id",
    f"{_js('$.forkee.description')} AS forkee_description",
    f"{_duck_flag('$.forkee.private')} AS is_fork_private",
    f"{_js('$.forkee.default_branch')} AS forkee_default_branch"])

FLATTEN_CREATE_SQL = _duck_typed("CreateEvent", [
    f"NULLIF({_js('$.ref_type')}, '') AS created_ref_type", f"{_js('$.ref')} AS created_ref_name",
    f"{_js('$.master_branch')} AS default_branch", f"{_js('$.description')} AS repo_description",
    f"{_js('$.pusher_type')} AS pusher_type",
    f"{_jis('$.ref_type', 'repository')} AS is_repo_creation",
    f"{_jis('$.ref_type', 'branch')} AS is_branch_creation",
    f"{_jis('$.ref_type', 'tag')} AS is_tag_creation"])

FLATTEN_DELETE_SQL = _duck_typed("DeleteEvent", [
    f"NULLIF({_js('$.ref_type')}, '') AS deleted_ref_type", f"{_js('$.ref')} AS deleted_ref_name",
    f"{_js('$.pusher_type')} AS pusher_type",
    f"{_jis('$.ref_type', 'branch')} AS is_branch_deletion",
    f"{_jis('$.ref_type', 'tag')} AS is_tag_deletion"])

_DUCK_SUBMITTED = _js('$.review.submitted_at')
FLATTEN_REVIEW_SQL = _duck_typed("PullRequestReviewEvent", [
    f"{_js('$.review.user.login')} AS reviewer_login", f"{_jn('$.review.user.id')} AS reviewer_id",
    f"{_js('$.review.state')} AS review_state", f"{_js('$.review.body')} AS review_body",
    f"{_js('$.review.html_url')} AS review_html_url", f"{_js('$.review.commit_id')} AS commit_sha",
    f"{_DUCK_SUBMITTED} AS review_submitted_at_utc",
    f"""strftime(timezone('UTC', CASE WHEN {_DUCK_SUBMITTED} ~ '.*(Z|[+-]\\d\\d:\\d\\d)$'
         THEN TRY_CAST({_DUCK_SUBMITTED} AS TIMESTAMPTZ)
         ELSE TRY_CAST({_DUCK_SUBMITTED} || 'Z' AS TIMESTAMPTZ) END) + INTERVAL 9 HOUR,
         '%Y-%m-%dT%H:%M:%S') || '+09:00' AS review_submitted_at_kst""",
    f"{_jn('$.pull_request.number')} AS pr_number", f"{_js('$.pull_request.title')} AS pr_title",
    f"{_js('$.pull_request.html_url')} AS pr_html_url",
    f"{_js('$.pull_request.user.login')} AS pr_author_login"])

FLATTEN_REVIEW_COMMENT_SQL = _duck_typed("PullRequestReviewCommentEvent", [
    f"{_js('$.action')} AS pr_review_comment_action",
    f"{_jn('$.comment.id')} AS review_comment_id",
    f"{_js('$.comment.html_url')} AS review_comment_html_url",
    f"{_js('$.comment.body')} AS review_comment_body", f"{_js('$.comment.diff_hunk')} AS diff_hunk",
    f"{_js('$.comment.path')} AS file_path", f"{_js('$.comment.commit_id')} AS commit_id",
    f"{_jn('$.comment.pull_request_review_id')} AS review_id",
    f"{_js('$.comment.user.login')} AS commenter_login",
    f"{_jn('$.comment.user.id')} AS commenter_id", f"{_jn('$.pull_request.number')} AS pr_number",
    f"{_js('$.pull_request.title')} AS pr_title", f"{_js('$.pull_request.html_url')} AS pr_html_url",
    f"{_js('$.pull_request.state')} AS pr_state"])

FLATTEN_MEMBER_SQL = _duck_typed("MemberEvent", [
    f"{_js('$.member.login')} AS member_login", f"{_jn('$.member.id')} AS member_id",
    f"{_js('$.member.html_url')} AS member_html_url",
    f"NULLIF({_js('$.action')}, '') AS member_action",
    f"{_jis('$.action', 'added')} AS is_member_added",
    f"{_jis('$.action', 'removed')} AS is_member_removed"])

FLATTEN_RELEASE_SQL = _duck_typed("ReleaseEvent", [
    f"{_js('$.action')} AS release_action", f"{_js('$.release.tag_name')} AS tag_name",
    f"{_js('$.release.name')} AS release_name",
    f"{_duck_flag('$.release.prerelease')} AS is_prerelease",
    f"{_js('$.release.html_url')} AS release_html_url",
    f"{_js('$.release.author.login')} AS release_author_login"])

# Push events: one row per first occurrence of each commit key; a push without commits gives
# one '__empty__#0' row with null commit fields.
FLATTEN_PUSH_SQL = _DUCK_FLAT_INPUT + """,
pushes AS (
  SELECT *, TRY_CAST(json_extract(payload, '$.commits') AS JSON[]) AS items,
         NULLIF(json_extract_string(payload, '$.ref'), '') AS ref_full
  FROM flat_input WHERE type = 'PushEvent'),
items AS (
  SELECT p.event_id, u.x, u.i - 1 AS pos
  FROM pushes p, LATERAL (SELECT unnest(p.items) AS x, generate_subscripts(p.items, 1) AS i) u),
keyed AS (
  SELECT *, CASE WHEN coalesce(json_extract_string(x, '$.sha'), '') = ''
                 THEN '__no_commit__#' || CAST(pos AS VARCHAR)
                 ELSE json_extract_string(x, '$.sha') END AS commit_sha
  FROM items
  QUALIFY row_number() OVER (PARTITION BY event_id, commit_sha ORDER BY pos) = 1),
commit_rows AS (
  SELECT p.*, coalesce(k.commit_sha, '__empty__#0') AS commit_sha,
         json_extract_string(k.x, '$.author.name') AS commit_author_name,
         json_extract_string(k.x, '$.author.email') AS commit_author_email,
         CASE WHEN k.x IS NOT NULL
              THEN coalesce(left(json_extract_string(k.x, '$.message'), 200), '') END
           AS commit_message,
         CASE WHEN k.x IS NOT NULL
              THEN CASE json_extract_string(k.x, '$.distinct') WHEN 'true' THEN 1 ELSE 0 END END
           AS commit_distinct,
         json_extract_string(k.x, '$.url') AS commit_url
  FROM pushes p LEFT JOIN keyed k USING (event_id))
SELECT event_id, repo_name, organization, user_login, ref_full,
       regexp_replace(ref_full, '^(refs/heads/|refs/tags/)', '') AS ref_name,
       CASE WHEN json_extract_string(payload, '$.ref') LIKE 'refs/heads/%' THEN 1 ELSE 0 END
         AS is_branch_ref,
       CASE WHEN json_extract_string(payload, '$.ref') LIKE 'refs/tags/%' THEN 1 ELSE 0 END
         AS is_tag_ref,
       json_extract_string(payload, '$.head') AS head_sha,
       json_extract_string(payload, '$.before') AS before_sha,
       commit_sha, commit_author_name, commit_author_email, commit_message, commit_distinct,
       commit_url, ts_kst, base_date, source
FROM commit_rows
"""

# Wiki events: one row per first occurrence of each page key; no pages gives '__empty__#0'.
FLATTEN_WIKI_SQL = _DUCK_FLAT_INPUT + """,
wikis AS (
  SELECT *, TRY_CAST(json_extract(payload, '$.pages') AS JSON[]) AS items
  FROM flat_input WHERE type = 'GollumEvent'),
items AS (
  SELECT w.event_id, u.x, u.i - 1 AS pos
  FROM wikis w, LATERAL (SELECT unnest(w.items) AS x, generate_subscripts(w.items, 1) AS i) u),
keyed AS (
  SELECT *, CASE WHEN coalesce(json_extract_string(x, '$.page_name'), '') = ''
                 THEN '__no_page__#' || CAST(pos AS VARCHAR)
                 ELSE json_extract_string(x, '$.page_name') END AS page_name
  FROM items
  QUALIFY row_number() OVER (PARTITION BY event_id, page_name ORDER BY pos) = 1)
SELECT w.event_id, w.repo_name, w.organization, w.user_login,
       coalesce(k.page_name, '__empty__#0') AS page_name,
       json_extract_string(k.x, '$.title') AS page_title,
       json_extract_string(k.x, '$.summary') AS page_summary,
       NULLIF(json_extract_string(k.x, '$.action'), '') AS page_action,
       json_extract_string(k.x, '$.sha') AS page_sha,
       json_extract_string(k.x, '$.html_url') AS page_html_url,
       CASE WHEN json_extract_string(k.x, '$.action') = 'created' THEN 1 ELSE 0 END
         AS is_page_created,
       CASE WHEN json_extract_string(k.x, '$.action') = 'edited' THEN 1 ELSE 0 END
         AS is_page_edited,
       CASE WHEN json_extract_string(k.x, '$.action') = 'deleted' THEN 1 ELSE 0 END
         AS is_page_deleted,
       w.ts_kst, w.base_date, w.source
FROM wikis w LEFT JOIN keyed k USING (event_id)
"""

ENRICHMENT_TARGETS_SQL = DUCK_ROLLUP_INPUT + """,
commit_shas AS (
  SELECT r.repo.name AS repo_name, json_extract_string(u.x, '$.sha') AS identifier
  FROM rollup_input r,
       LATERAL (SELECT unnest(TRY_CAST(json_extract(r.payload, '$.commits') AS JSON[])) AS x) u
  WHERE r.type = 'PushEvent'),
pages AS (
  SELECT r.repo.name AS repo_name, json_extract_string(u.x, '$.page_name') AS identifier
  FROM rollup_input r,
       LATERAL (SELECT unnest(TRY_CAST(json_extract(r.payload, '$.pages') AS JSON[])) AS x) u
  WHERE r.type = 'GollumEvent'),
logins AS (
  SELECT actor.login AS login FROM rollup_input WHERE type <> 'PullRequestReviewCommentEvent'
  UNION ALL SELECT json_extract_string(payload, '$.pull_request.user.login') FROM rollup_input
    WHERE type = 'PullRequestEvent'
  UNION ALL SELECT json_extract_string(payload, '$.issue.user.login') FROM rollup_input
    WHERE type IN ('IssuesEvent', 'IssueCommentEvent')
  UNION ALL SELECT json_extract_string(payload, '$.member.login') FROM rollup_input
    WHERE type = 'MemberEvent'),
targets AS (
  SELECT 'commits' AS category, repo_name, identifier FROM commit_shas
  UNION ALL SELECT 'wiki', repo_name, identifier FROM pages
  UNION ALL SELECT 'pr-files', repo.name,
    CAST(TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT) AS VARCHAR)
    FROM rollup_input WHERE type = 'PullRequestEvent'
  UNION ALL SELECT 'issue-comments', repo.name,
    CAST(TRY_CAST(json_extract_string(payload, '$.issue.number') AS BIGINT) AS VARCHAR)
    FROM rollup_input WHERE type = 'IssuesEvent'
  UNION ALL SELECT 'pr-reviews', repo.name,
    CAST(TRY_CAST(json_extract_string(payload, '$.pull_request.number') AS BIGINT) AS VARCHAR)
    FROM rollup_input WHERE type = 'PullRequestReviewEvent'
  UNION ALL SELECT 'users', NULL, login FROM logins),
distinct_targets AS (
  SELECT DISTINCT category, repo_name, identifier FROM targets
  WHERE identifier IS NOT NULL AND identifier <> ''
    AND NOT starts_with(identifier, '__empty__#') AND NOT starts_with(identifier, '__no_commit__#')
    AND NOT starts_with(identifier, '__no_page__#')),
split AS (
  SELECT *, string_split(repo_name, '/') AS parts FROM distinct_targets),
checked AS (
  SELECT *, coalesce(len(parts) = 2 AND parts[1] <> '' AND parts[2] <> '', false) AS repo_ok
  FROM split)
SELECT category, repo_name, identifier,
       CASE WHEN category = 'users' THEN 'enriched/users/' || identifier || '.json'
            WHEN repo_ok THEN 'enriched/' || category || '/' || parts[1] || '/' || parts[2] || '/'
                              || identifier || '.json' END AS object_key,
       category = 'users' OR repo_ok AS valid_repo
FROM checked
"""

VOLUME_ANOMALY_SQL = DAILY_STATS_SQL.replace("SELECT CAST(timezone('UTC', ts_utc)", """,
stats AS (SELECT CAST(timezone('UTC', ts_utc)""", 1).rstrip() + """),
per_day AS (SELECT org_name, base_date, sum(count) AS count FROM stats GROUP BY 1, 2),
spine AS (
  SELECT o.org_name, CAST(d.day AS DATE) AS base_date
  FROM (SELECT DISTINCT org_name FROM per_day) o,
       (SELECT unnest(generate_series(min(base_date), max(base_date), INTERVAL 1 DAY)) AS day
        FROM per_day) d),
series AS (
  SELECT s.org_name, s.base_date, CAST(coalesce(p.count, 0) AS BIGINT) AS count
  FROM spine s LEFT JOIN per_day p USING (org_name, base_date)),
with_prev AS (
  SELECT *, CAST(coalesce(lag(count) OVER (PARTITION BY org_name ORDER BY base_date), 0)
                 AS BIGINT) AS previous
  FROM series),
rated AS (
  SELECT *, CASE WHEN previous = 0 THEN CASE WHEN count = 0 THEN 0.0 ELSE 'Infinity'::DOUBLE END
                 ELSE (count - previous) / previous::DOUBLE END AS rate
  FROM with_prev)
SELECT org_name, base_date, count, previous, rate,
       CASE WHEN rate > 1.0 AND previous > 0 THEN 'surge' WHEN rate < -0.5 THEN 'drop'
            ELSE 'normal' END AS status,
       CASE WHEN (rate > 1.0 AND previous > 0) OR rate < -0.5 THEN 'WARN' ELSE 'INFO' END AS level
FROM rated
"""

INGEST_STATS_SQL = DUCK_VALID_EVENTS + """,
reasons AS (
  SELECT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN type IS NULL THEN 'missing_type'
    WHEN actor IS NULL OR actor.id IS NULL OR actor.login IS NULL THEN 'missing_actor'
    WHEN repo IS NULL OR repo.id IS NULL OR repo.name IS NULL THEN 'missing_repo'
    WHEN org IS NOT NULL AND (org.id IS NULL OR org.login IS NULL) THEN 'bad_org'
    WHEN ts_utc IS NULL THEN 'bad_time'
    WHEN payload IS NOT NULL AND NOT coalesce(
      json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false)
      THEN 'bad_json' END AS reason
  FROM parsed WHERE source = 'gharchive'),
per_hour AS (
  SELECT date_trunc('hour', coalesce(ts_utc, ingested_at)) AS hour_start,
         count(*) FILTER (WHERE reason IS DISTINCT FROM 'bad_json') AS downloaded,
         count(*) FILTER (WHERE reason IS NULL) AS parsed,
         count(*) FILTER (WHERE reason IS NULL AND id <> '' AND org.login IN
           ('tidewater-labs','quarry-works','amberfield','north-kiln','lumen-study',
            'okra-collective')) AS filtered_in
  FROM reasons GROUP BY 1),
spine AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM per_hour)
SELECT s.hour_start, coalesce(downloaded, 0) AS downloaded, coalesce(parsed, 0) AS parsed,
       coalesce(downloaded, 0) - coalesce(parsed, 0) AS invalid,
       coalesce(filtered_in, 0) AS filtered_in, coalesce(downloaded, 0) = 0 AS failed
FROM spine s LEFT JOIN per_hour p USING (hour_start)
"""

INSERT_IGNORE_EVENTS_SQL = DUCK_VALID_EVENTS + """,
stored AS (SELECT DISTINCT id FROM valid WHERE source = 'rest_api' AND id <> ''),
batch AS (SELECT id, count(*) AS batch_rows FROM valid
          WHERE source = 'gharchive' AND id <> '' GROUP BY 1)
SELECT b.id, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'ignored' END AS outcome, b.batch_rows
FROM batch b LEFT JOIN stored s USING (id)
"""

_DUCK_REASONS = """
WITH parsed AS (
  SELECT *, CASE WHEN created_at ~ '.*(Z|[+-]\\d\\d:\\d\\d)$'
                 THEN TRY_CAST(created_at AS TIMESTAMPTZ)
                 ELSE TRY_CAST(created_at || 'Z' AS TIMESTAMPTZ) END AS ts_utc
  FROM gh_events),
reasons AS (
  SELECT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN type IS NULL THEN 'missing_type'
    WHEN actor IS NULL OR actor.id IS NULL OR actor.login IS NULL THEN 'missing_actor'
    WHEN repo IS NULL OR repo.id IS NULL OR repo.name IS NULL THEN 'missing_repo'
    WHEN org IS NOT NULL AND (org.id IS NULL OR org.login IS NULL) THEN 'bad_org'
    WHEN ts_utc IS NULL THEN 'bad_time'
    WHEN payload IS NOT NULL AND NOT coalesce(
      json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false)
      THEN 'bad_json' END AS reject_reason
  FROM parsed)
"""

PARSE_EVENT_ENVELOPE_SQL = _DUCK_REASONS + """
SELECT id, type, actor.id AS actor_id, actor.login AS actor_login, repo.id AS repo_id,
       repo.name AS repo_name, org.id AS org_id, org.login AS org_login,
       coalesce(payload, '{}') AS payload, coalesce(public, true) AS public,
       ts_utc AS created_at, source, ingested_at, reject_reason IS NULL AS valid, reject_reason
FROM reasons
"""

TRANSFORM_STATS_SQL = DUCK_VALID_EVENTS + """,
scoped AS (
  SELECT * FROM valid WHERE id <> '' AND org.login IN
    ('tidewater-labs','quarry-works','amberfield','north-kiln','lumen-study','okra-collective')),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at,
             CASE source WHEN 'gharchive' THEN 0 WHEN 'rest_api' THEN 1 ELSE 2 END,
             md5(coalesce(payload, '{}'))) AS rn
    FROM scoped) WHERE rn = 1),
sized AS (
  SELECT *, CASE type WHEN 'PushEvent' THEN '$.commits' WHEN 'GollumEvent' THEN '$.pages' END AS p,
         CASE type
           WHEN 'PushEvent' THEN 'push_events' WHEN 'PullRequestEvent' THEN 'pull_request_events'
           WHEN 'IssuesEvent' THEN 'issues_events' WHEN 'IssueCommentEvent' THEN 'issue_comment_events'
           WHEN 'WatchEvent' THEN 'watch_events' WHEN 'ForkEvent' THEN 'fork_events'
           WHEN 'CreateEvent' THEN 'create_events' WHEN 'DeleteEvent' THEN 'delete_events'
           WHEN 'PullRequestReviewEvent' THEN 'pull_request_review_events'
           WHEN 'PullRequestReviewCommentEvent' THEN 'pull_request_review_comment_events'
           WHEN 'MemberEvent' THEN 'member_events' WHEN 'GollumEvent' THEN 'gollum_events'
           WHEN 'ReleaseEvent' THEN 'release_events' WHEN 'PublicEvent' THEN 'public_events' END
           AS table_name
  FROM firsts),
counted AS (
  SELECT *, CASE WHEN table_name IS NULL THEN 0
                 WHEN p IS NULL THEN 1
                 ELSE greatest(1, coalesce((
                   SELECT count(DISTINCT CASE
                     WHEN coalesce(json_extract_string(c.x, CASE WHEN type = 'PushEvent'
                            THEN '$.sha' ELSE '$.page_name' END), '') = ''
                     THEN '#' || CAST(c.i AS VARCHAR)
                     ELSE json_extract_string(c.x, CASE WHEN type = 'PushEvent'
                            THEN '$.sha' ELSE '$.page_name' END) END)
                   FROM (SELECT unnest(TRY_CAST(json_extract(payload, p) AS JSON[])) AS x,
                                generate_subscripts(TRY_CAST(json_extract(payload, p) AS JSON[]), 1)
                                  AS i) c), 0)) END AS n
  FROM sized)
SELECT type AS event_type, table_name, count(*) AS input_events,
       CAST(sum(n) AS BIGINT) AS output_rows,
       CAST(sum(CASE WHEN actor.login = '' OR repo.name = '' THEN n ELSE 0 END) AS BIGINT)
         AS rejected
FROM counted GROUP BY 1, 2
"""

RECENT_ACTIVITY_SQL = DUCK_ROLLUP_INPUT + f""",
messages AS ({FLATTEN_MESSAGES_SQL}), creates AS ({FLATTEN_CREATE_SQL}), pulls AS ({FLATTEN_PULL_REQUEST_SQL}),
reviews AS ({FLATTEN_REVIEW_SQL}), comments AS ({FLATTEN_REVIEW_COMMENT_SQL}),
items AS (
  SELECT 'messages' AS feed, id AS item_id, TRY_CAST(created_at AS TIMESTAMPTZ) AS ts,
         TRY_CAST(id AS DECIMAL(20,0)) AS number, 20 AS most FROM messages
  UNION ALL SELECT 'new_repos', event_id, CAST(ts_kst AS TIMESTAMPTZ), 0, 30
  FROM creates WHERE is_repo_creation = 1 AND organization = '{FOCUS_ORG}'
    AND (event_id, 'CreateEvent') IN (SELECT (id, type) FROM rollup_input)
  UNION ALL SELECT 'pull_requests', event_id, CAST(ts_kst AS TIMESTAMPTZ), pr_number, 30
  FROM pulls WHERE organization = '{FOCUS_ORG}'
    AND (event_id, 'PullRequestEvent') IN (SELECT (id, type) FROM rollup_input)
  UNION ALL SELECT 'reviews', event_id, CAST(ts_kst AS TIMESTAMPTZ), pr_number, 30
  FROM reviews WHERE organization = '{FOCUS_ORG}'
    AND (event_id, 'PullRequestReviewEvent') IN (SELECT (id, type) FROM rollup_input)
  UNION ALL SELECT 'review_comments', event_id, CAST(ts_kst AS TIMESTAMPTZ), pr_number, 30
  FROM comments WHERE organization = '{FOCUS_ORG}'
    AND (event_id, 'PullRequestReviewCommentEvent') IN (SELECT (id, type) FROM rollup_input))
SELECT feed, rank, item_id, ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY feed ORDER BY ts DESC NULLS LAST, number DESC NULLS LAST,
                                    item_id DESC) AS INTEGER) AS rank FROM items)
WHERE rank <= most
"""
