"""Forum jobs over the landed ``forum_posts``, ``forum_comments`` and ``forum_votes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.operators import forum
from fernlake.operators.ranking import sorted_rank
from fernlake.session import checkpoint_root
from fernlake.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def engagement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recounted votes and comments per post and votes per comment."""
    posts, comments, votes = _tables(spark, root, "forum_posts", "forum_comments", "forum_votes")
    return forum.engagement_counts(posts, comments, votes)


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and path of every comment; each round is checkpointed to the shared folder."""
    checkpoint_root(spark)
    (comments,) = _tables(spark, root, "forum_comments")
    return forum.comment_threads(comments, checkpoint=lambda df: df.checkpoint(eager=True))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Posts linking missing datasets, comments of missing posts, missing or foreign parents."""
    posts, comments, datasets = _tables(spark, root, "forum_posts", "forum_comments",
                                        "catalog_datasets")
    return forum.check_references(posts, comments, datasets)


def discussion_feed(spark: SparkSession, root: str, latest: bool = False) -> DataFrame:
    """Every post with its dataset and upvotes, most popular or latest first."""
    posts, votes, datasets = _tables(spark, root, "forum_posts", "forum_votes", "catalog_datasets")
    rows = forum.discussion_rows(posts, votes, datasets)
    order = forum.latest_order() if latest else forum.popular_order()
    ranked = sorted_rank(rows, order, rank_col="position")
    return ranked.select("position", "id", "dataset_name", "upvotes")


def post_excerpts(spark: SparkSession, root: str) -> DataFrame:
    """A 200-character excerpt per post."""
    (posts,) = _tables(spark, root, "forum_posts")
    return forum.post_excerpts(posts, 200)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables (registered as views under their
# names) stating the expected result of the forum jobs.

_DUCK_VOTES = """
votes AS (
  SELECT target_type, target_id, count(*) AS upvotes
  FROM (SELECT DISTINCT target_type, target_id, user_email FROM forum_votes) GROUP BY ALL)
"""

ENGAGEMENT_COUNTS_SQL = "WITH " + _DUCK_VOTES + """,
per_post AS (SELECT post_id, count(*) AS comments FROM forum_comments GROUP BY post_id)
SELECT 'post' AS target_type, p.id AS target_id, coalesce(v.upvotes, 0) AS upvotes,
       coalesce(c.comments, 0) AS comments,
       (p.upvote_count IS DISTINCT FROM coalesce(v.upvotes, 0))
         OR (p.comment_count IS DISTINCT FROM coalesce(c.comments, 0)) AS stale_post
FROM forum_posts p
LEFT JOIN votes v ON v.target_type = 'post' AND v.target_id = p.id
LEFT JOIN per_post c ON c.post_id = p.id
UNION ALL
SELECT 'comment', m.id, coalesce(v.upvotes, 0), NULL, NULL
FROM forum_comments m LEFT JOIN votes v ON v.target_type = 'comment' AND v.target_id = m.id
"""

COMMENT_THREADS_SQL = """
WITH RECURSIVE c AS (
  SELECT m.id, m.post_id, p.id AS parent
  FROM forum_comments m LEFT JOIN forum_comments p
    ON p.id = m.parent_comment_id AND p.post_id = m.post_id),
t(id, post_id, root_id, depth, path) AS (
  SELECT id, post_id, id, 0, id FROM c WHERE parent IS NULL
  UNION ALL
  SELECT c.id, c.post_id, t.root_id, t.depth + 1, t.path || '/' || c.id
  FROM c JOIN t ON c.parent = t.id)
SELECT id, post_id, root_id, CAST(depth AS INTEGER) AS depth, path FROM t
"""

CHECK_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT id AS row_id, 'post_dataset' AS problem, dataset_id AS ref FROM forum_posts
  WHERE dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT id FROM catalog_datasets)
  UNION ALL
  SELECT id, 'comment_post', post_id FROM forum_comments
  WHERE post_id NOT IN (SELECT id FROM forum_posts)
  UNION ALL
  SELECT id, 'parent_missing', parent_comment_id FROM forum_comments
  WHERE parent_comment_id IS NOT NULL AND parent_comment_id NOT IN (SELECT id FROM forum_comments)
  UNION ALL
  SELECT m.id, 'parent_other_post', m.parent_comment_id FROM forum_comments m
  JOIN forum_comments p ON p.id = m.parent_comment_id AND p.post_id <> m.post_id)
"""

DISCUSSION_FEED_SQL = "WITH " + _DUCK_VOTES + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(v.upvotes, 0) DESC,
                               TRY_CAST(p.created_at AS TIMESTAMPTZ) DESC NULLS LAST, p.id)
            AS INTEGER) AS position,
       p.id, CASE WHEN p.dataset_id IS NOT NULL THEN coalesce(d.name, p.dataset_id) END
         AS dataset_name,
       coalesce(v.upvotes, 0) AS upvotes
FROM forum_posts p LEFT JOIN catalog_datasets d ON d.id = p.dataset_id
LEFT JOIN votes v ON v.target_type = 'post' AND v.target_id = p.id
"""

# Java's Unicode white space, as an RE2 class: ASCII spaces and controls, NEL, NBSP and the
# Unicode space separators, line and paragraph separators.
_DUCK_WS = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
            "\\x{202F}\\x{205F}\\x{3000}]")

POST_EXCERPTS_SQL = f"""
WITH flat AS (
  SELECT id, trim(regexp_replace(content, '{_DUCK_WS}+', ' ', 'g')) AS t FROM forum_posts),
trimmed AS (
  SELECT id, regexp_replace(regexp_replace(t, '^{_DUCK_WS}+', ''), '{_DUCK_WS}+$', '') AS t
  FROM flat)
SELECT id, CASE WHEN length(t) <= 200 THEN t ELSE left(t, 200) || '…' END AS excerpt
FROM trimmed
"""
