"""Reports over ``gh_events`` on how people, pull requests and repositories fare over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fernlake.operators import community, journeys
from fernlake.plans.activity import (DUCK_ROLLUP_INPUT, FLATTEN_PULL_REQUEST_SQL,
                                     FLATTEN_REVIEW_COMMENT_SQL, FLATTEN_REVIEW_SQL, events_table,
                                     flatten_review_comment, scoped_events)
from fernlake.sources.events import valid_events


def interest_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Watchers per repository and how many of them contributed after their first star."""
    return journeys.interest_conversion(scoped_events(spark, root))


def pull_request_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Every pull request from opening through reviews to closing or merging."""
    return journeys.pull_request_lifecycle(valid_events(events_table(spark, root)))


def repository_activation(spark: SparkSession, root: str) -> DataFrame:
    """Every repository creation with the pushes and pull requests that followed."""
    return journeys.repository_activation(scoped_events(spark, root))


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Newcomers per organisation and week, and how many of them contribute in later weeks."""
    return community.contributor_retention(scoped_events(spark, root))


def review_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Review feedback of every file and folder of each repository."""
    return community.review_hotspots(flatten_review_comment(spark, root))


def shared_audience(spark: SparkSession, root: str) -> DataFrame:
    """The ten repositories whose stargazers overlap most with those of each repository."""
    return community.shared_audience(scoped_events(spark, root))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables stating the expected results.

INTEREST_CONVERSION_SQL = DUCK_ROLLUP_INPUT + """,
watchers AS (
  SELECT repo.name AS repo_name, actor.login AS login, min(ts_utc) AS watched
  FROM rollup_input WHERE type = 'WatchEvent' GROUP BY ALL)
SELECT repo_name, count(*) AS watchers, count(*) FILTER (later) AS converted,
       count(*) FILTER (later) / count(*) AS rate
FROM (SELECT w.*, EXISTS (
        SELECT 1 FROM rollup_input e
        WHERE e.type IN ('PushEvent', 'PullRequestEvent') AND e.repo.name = w.repo_name
          AND e.actor.login = w.login AND e.ts_utc > w.watched) AS later
      FROM watchers w)
GROUP BY repo_name
"""

PULL_REQUEST_LIFECYCLE_SQL = f"""
WITH pulls AS ({FLATTEN_PULL_REQUEST_SQL}), reviews AS ({FLATTEN_REVIEW_SQL}),
comments AS ({FLATTEN_REVIEW_COMMENT_SQL}),
steps AS (
  SELECT 'pull' AS kind, repo_name, pr_number, CAST(ts_kst AS TIMESTAMPTZ) AS moment,
         pr_action AS detail, is_merged = 1 AS merged, NULL AS reviewer FROM pulls
  UNION ALL SELECT 'review', repo_name, pr_number, CAST(ts_kst AS TIMESTAMPTZ), review_state,
         false, reviewer_login FROM reviews
  UNION ALL SELECT 'comment', repo_name, pr_number, CAST(ts_kst AS TIMESTAMPTZ), NULL, false, NULL
  FROM comments)
SELECT repo_name, pr_number,
       min(moment) FILTER (kind = 'pull' AND detail = 'opened') AS opened_at,
       min(moment) FILTER (kind = 'review') AS first_review_at,
       max(moment) FILTER (kind = 'pull' AND detail = 'closed') AS closed_at,
       coalesce(bool_or(merged), false) AS merged, count(*) FILTER (kind = 'review') AS reviews,
       count(*) FILTER (kind = 'review' AND detail = 'approved') AS approvals,
       count(DISTINCT reviewer) AS reviewers, count(*) FILTER (kind = 'comment') AS review_comments
FROM steps WHERE pr_number IS NOT NULL GROUP BY repo_name, pr_number
"""

REPOSITORY_ACTIVATION_SQL = DUCK_ROLLUP_INPUT + """,
creations AS (
  SELECT id, repo.name AS repo_name, ts_utc FROM rollup_input
  WHERE type = 'CreateEvent' AND json_extract_string(payload, '$.ref_type') = 'repository'),
steps AS (
  SELECT type, repo.name AS repo_name, ts_utc AS moment FROM rollup_input
  WHERE type IN ('PushEvent', 'PullRequestEvent'))
SELECT c.id AS event_id, c.repo_name, c.ts_utc AS created_at,
       count(*) FILTER (s.type = 'PushEvent') AS pushes,
       count(*) FILTER (s.type = 'PullRequestEvent') AS pull_requests,
       min(s.moment) FILTER (s.type = 'PushEvent') AS first_push_at,
       min(s.moment) FILTER (s.type = 'PullRequestEvent') AS first_pull_request_at,
       count(s.type) > 0 AS active
FROM creations c LEFT JOIN steps s ON s.repo_name = c.repo_name AND s.moment >= c.ts_utc
GROUP BY c.id, c.repo_name, c.ts_utc
"""

CONTRIBUTOR_RETENTION_SQL = DUCK_ROLLUP_INPUT + """,
seen AS (
  SELECT DISTINCT org.login AS org_name, actor.login AS login,
         CAST(date_trunc('week', timezone('UTC', ts_utc) + INTERVAL 9 HOUR) AS DATE) AS week
  FROM rollup_input WHERE type <> 'WatchEvent'),
joined AS (SELECT org_name, login, min(week) AS cohort_week FROM seen GROUP BY ALL),
cohorts AS (SELECT org_name, cohort_week, count(*) AS cohort_size FROM joined GROUP BY ALL),
weeks AS (SELECT DISTINCT week FROM seen),
grid AS (SELECT * FROM cohorts JOIN weeks ON week >= cohort_week)
SELECT g.org_name, g.cohort_week, CAST(datediff('day', g.cohort_week, g.week) // 7 AS INTEGER) AS week_number,
       g.cohort_size, count(s.login) AS active, count(s.login) / g.cohort_size AS rate
FROM grid g JOIN joined j USING (org_name, cohort_week)
LEFT JOIN seen s ON s.org_name = g.org_name AND s.login = j.login AND s.week = g.week
GROUP BY g.org_name, g.cohort_week, g.week, g.cohort_size
"""

REVIEW_HOTSPOTS_SQL = f"""
WITH comments AS (
  SELECT row_number() OVER () AS n, * FROM ({FLATTEN_REVIEW_COMMENT_SQL}) WHERE file_path <> ''),
places AS (
  SELECT n, 'file' AS kind, file_path AS path FROM comments
  UNION ALL SELECT n, 'folder', '' FROM comments
  UNION SELECT n, 'folder', left(file_path, i - 1)
  FROM (SELECT n, file_path, unnest(range(1, length(file_path) + 1)) AS i FROM comments)
  WHERE file_path[i] = '/')
SELECT repo_name, kind, path, count(*) AS comments, count(DISTINCT pr_number) AS pull_requests,
       count(DISTINCT commenter_login) AS commenters
FROM comments JOIN places USING (n) GROUP BY repo_name, kind, path
"""

SHARED_AUDIENCE_SQL = DUCK_ROLLUP_INPUT + """,
stars AS (SELECT DISTINCT repo.name AS repo_name, actor.login AS login FROM rollup_input
          WHERE type = 'WatchEvent'),
sizes AS (SELECT repo_name, count(*) AS people FROM stars GROUP BY ALL),
pairs AS (
  SELECT a.repo_name, b.repo_name AS other_repo, count(*) AS shared
  FROM stars a JOIN stars b ON a.login = b.login AND a.repo_name <> b.repo_name GROUP BY ALL)
SELECT * FROM (
  SELECT p.repo_name, CAST(row_number() OVER (PARTITION BY p.repo_name ORDER BY
           shared / (a.people + b.people - shared) DESC, other_repo) AS INTEGER) AS rank,
         other_repo, shared, shared / (a.people + b.people - shared) AS similarity
  FROM pairs p JOIN sizes a ON a.repo_name = p.repo_name JOIN sizes b ON b.repo_name = other_repo)
WHERE rank <= 10
"""
