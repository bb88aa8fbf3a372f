"""Catalog jobs over the landed ``catalog_datasets``, ``catalog_columns`` and glossary.

The catalog tables have a fixed size at every scale (one row per dataset,
column description or term), so whole-list orderings here rank with a
single window; the growing tables are never ranked that way.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.operators import catalog as cat
from fernlake.operators import deletion
from fernlake.operators import glossary as gl
from fernlake.operators import lineage as ln
from fernlake.operators import profile
from fernlake.operators.ranking import sorted_rank
from fernlake.session import checkpoint_root, new_work_dir
from fernlake.sinks.store import path_exists
from fernlake.sources.tables import read_table, table_path

SEARCH_QUERY = "ro"


def datasets_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_datasets")


def columns_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_columns")


def terms_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "glossary_terms")


# ------------------------------------------------------------------ datasets

def parse_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's tags as a clean list of strings."""
    return datasets_table(spark, root).select("id", cat.parse_tags(F.col("tags")).alias("tags"))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Dataset rows rewritten to the current schema (embedded glossary retired)."""
    return cat.conform_schema(datasets_table(spark, root), cat.DATASET_COLUMNS)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Catalog and forum rows breaking their declared constraints."""
    return cat.check_constraints(datasets_table(spark, root), columns_table(spark, root),
                                 read_table(spark, root, "forum_posts"))


def table_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Column count, personal-data flag, row count and freshness per dataset."""
    return cat.table_manifest(datasets_table(spark, root), columns_table(spark, root), {})


# ------------------------------------------------------------------ listings

def listings(spark: SparkSession, root: str) -> DataFrame:
    return cat.derive_listings(datasets_table(spark, root))


def write_listings(spark: SparkSession, store: str, datasets: DataFrame) -> dict[str, str]:
    """Write derived listings with one default need and resource each; return the paths."""
    lst = cat.derive_listings(datasets)
    paths = {n: f"{store}/{n}" for n in ("listings", "needs", "resources")}
    lst.write.mode("overwrite").parquet(paths["listings"])
    stored = spark.read.parquet(paths["listings"])
    cat.default_needs(stored).write.mode("overwrite").parquet(paths["needs"])
    cat.default_resources(stored).write.mode("overwrite").parquet(paths["resources"])
    return paths


def derive_listings(spark: SparkSession, root: str) -> DataFrame:
    """One default listing per dataset, stored with its default need and resource."""
    paths = write_listings(spark, new_work_dir(spark, "listings"), datasets_table(spark, root))
    return spark.read.parquet(paths["listings"])


def _view(spark: SparkSession, root: str) -> DataFrame:
    return cat.listing_view(listings(spark, root), datasets_table(spark, root),
                            columns_table(spark, root))


def listing_view(spark: SparkSession, root: str) -> DataFrame:
    """Listings in display order with their personal-data flag."""
    return sorted_rank(_view(spark, root), cat.display_order(), "position").select(
        "position", "id", "dataset_id", "domain", "title", "has_pii")


def related_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first three other listings of each listing's domain."""
    return cat.related_listings(_view(spark, root), 3)


def domain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listing count and first listing per marketplace domain."""
    return cat.domain_summary(_view(spark, root))


def check_listing_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose slug disagrees with their dataset id."""
    return cat.check_listing_slugs(listings(spark, root))


def facet_filter(spark: SparkSession, root: str) -> DataFrame:
    """Engineering listings containing 'ka', by title."""
    hits = cat.facet_filter(listings(spark, root), "ka", {"category": "engineering"})
    return sorted_rank(hits, [F.col("title").asc(), F.col("id").asc()], "position").select(
        "position", "id", "title", "category")


def listings_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """For every tag and business need in use, the listings that carry it."""
    datasets = datasets_table(spark, root)
    return cat.listings_by_label(cat.with_labels(cat.derive_listings(datasets), datasets))


def listing_facets(spark: SparkSession, root: str) -> DataFrame:
    """The marketplace's filter choices with the number of listings behind each."""
    return cat.listing_facets(cat.derive_listings(datasets_table(spark, root)))


PROFILED_TABLES = ("gh_events", "chat_messages", "chat_marks", "chat_profile_fetches",
                   "member_profiles", "page_views", "forum_posts", "forum_comments", "forum_votes",
                   "catalog_datasets", "catalog_columns", "glossary_terms")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and different values of every column of the landed tables."""
    return reduce(DataFrame.unionByName,
                  [profile.column_profile(read_table(spark, root, t), t) for t in PROFILED_TABLES])


def delete_with_references(spark: SparkSession, root: str) -> DataFrame:
    """Delete the chat datasets and the posts that came from chat; outcome per row of five tables.

    The tables as they are after the deletion are written to a new store.
    """
    store = new_work_dir(spark, "after-deletion")
    datasets = datasets_table(spark, root)
    tables = deletion.delete_with_references(
        datasets, columns_table(spark, root), cat.derive_listings(datasets),
        read_table(spark, root, "forum_posts"), read_table(spark, root, "forum_comments"),
        F.col("domain") == "discord", F.col("source") == "slack",
        checkpoint=lambda df: df.checkpoint(eager=True))
    outcomes = []
    for name, rows in tables.items():
        rows.where(F.col("outcome") != deletion.DELETED).drop("outcome").write.parquet(f"{store}/{name}")
        key = (F.concat_ws("/", "dataset_id", "column_name") if name == "catalog_columns"
               else F.col("id"))
        outcomes.append(rows.select(F.lit(name).alias("table_name"), key.alias("row_id"), "outcome"))
    return reduce(DataFrame.unionByName, outcomes)


def update_listing_titles(spark: SparkSession, root: str) -> DataFrame:
    """Code-activity listings refreshed from their dataset's name and update time."""
    return cat.update_listing_titles(listings(spark, root), datasets_table(spark, root), "github")


def nest_listing_children(spark: SparkSession, root: str) -> DataFrame:
    """Each stored listing with its needs and resources as ordered arrays."""
    paths = write_listings(spark, new_work_dir(spark, "listings"), datasets_table(spark, root))
    nested = cat.nest_children(spark.read.parquet(paths["listings"]),
                               spark.read.parquet(paths["needs"]),
                               spark.read.parquet(paths["resources"]))
    return nested.select("id", "dataset_id", "needs", "resources")


# ------------------------------------------------------------------ search

def search_text(spark: SparkSession, root: str) -> DataFrame:
    """Datasets and terms containing 'ro', newest first within each kind."""
    hits = cat.search_text(datasets_table(spark, root), terms_table(spark, root), SEARCH_QUERY)
    return sorted_rank(hits, cat.newest_first("id"), group="kind").select("kind", "rank", "id", "domain")


def search_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column descriptions containing 'ro', by their dataset's update time."""
    hits = cat.search_columns(columns_table(spark, root), datasets_table(spark, root), SEARCH_QUERY)
    return sorted_rank(hits, cat.newest_first("column_name", "dataset_id")).select(
        "rank", "dataset_id", "column_name")


def search_all(spark: SparkSession, root: str) -> DataFrame:
    """Totals and top five of datasets, columns and glossary for 'ro'."""
    return cat.search_all(datasets_table(spark, root), columns_table(spark, root),
                          terms_table(spark, root), SEARCH_QUERY, 5)


def preview_or_reason(spark: SparkSession, root: str, name: str, sort_column: str, key: str = "id",
                      limit: int = 10) -> tuple[DataFrame | None, str | None]:
    """The newest rows of a landed table, or the reason why there are none."""
    landed = path_exists(spark, table_path(root, name))
    table = read_table(spark, root, name) if landed else None
    reason = cat.no_preview_reason(table)
    return (None, reason) if reason else (cat.preview(table, sort_column, key, limit), None)


def preview_table(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest forum posts with the table's row count."""
    posts = read_table(spark, root, "forum_posts")
    return cat.preview(posts, "created_at", "id", 10).select("rank", "id", "created_at", "total")


# ------------------------------------------------------------------ lineage

def normalize_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage of every dataset as node and edge rows."""
    return ln.normalize_lineage(datasets_table(spark, root))


def assemble_lineage(spark: SparkSession, root: str) -> DataFrame:
    """One ordered lineage graph document per dataset."""
    return ln.assemble_lineage(ln.normalize_lineage(datasets_table(spark, root)))


def lineage_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level and cycle flag of every lineage node."""
    return ln.lineage_levels(ln.normalize_lineage(datasets_table(spark, root)))


def lineage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Everything downstream that a change to a dataset can affect, across all lineage graphs."""
    checkpoint_root(spark)
    datasets = datasets_table(spark, root)
    return ln.lineage_impact(ln.normalize_lineage(datasets), datasets, lambda df: df.checkpoint())


def check_graph(spark: SparkSession, root: str) -> DataFrame:
    """Repeated ids and dangling edges of stored graph-form lineage."""
    return ln.check_graph(datasets_table(spark, root))


# ------------------------------------------------------------------ glossary

def explode_glossary(spark: SparkSession, root: str) -> DataFrame:
    """Stored glossary terms plus those backfilled from datasets' embedded objects."""
    return gl.explode_glossary(datasets_table(spark, root), terms_table(spark, root))


def glossary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Backfill candidates repeating another candidate or a stored term."""
    return gl.glossary_conflicts(datasets_table(spark, root), terms_table(spark, root))


def check_related_terms(spark: SparkSession, root: str) -> DataFrame:
    """Failing related-term links of every term."""
    return gl.check_related_terms(terms_table(spark, root))


def delete_glossary_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms left after deleting gt-0037 and gt-0074, links to them removed."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    return gl.delete_terms(terms_table(spark, root), ["gt-0037", "gt-0074"], now).select(
        "id", "related_terms", "touched", "updated_at")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables (registered as views under their
# names) stating the expected result of the catalog jobs; tests compare each
# job with its statement.

CONFORM_SCHEMA_SQL = """
SELECT id, domain, name, description, schema_json, lineage_json, owner, tags, purpose,
       limitations, usage_examples, created_at, updated_at FROM catalog_datasets
"""

_DUCK_LISTINGS = """
listings AS (
  SELECT 'listing-' || regexp_replace(lower(id), '[._]', '-', 'g') AS id, id AS dataset_id, domain,
         CASE WHEN starts_with(id, domain || '.') THEN substr(id, length(domain) + 2) ELSE id END
           AS slug,
         CASE domain WHEN 'github' THEN 'owner-github' WHEN 'discord' THEN 'owner-discord'
                     ELSE 'owner-members' END AS owner_id,
         name AS title, coalesce(purpose, description) AS description,
         CASE domain WHEN 'github' THEN 'engineering' WHEN 'discord' THEN 'community'
                     ELSE 'members' END AS category,
         CASE domain WHEN 'github' THEN 'daily' WHEN 'discord' THEN 'daily_or_weekly'
                     ELSE 'internal' END AS update_frequency,
         '/api/catalog/datasets/' || id AS documentation_url,
         updated_at AS last_verified_at, created_at, updated_at
  FROM catalog_datasets)
"""

_DUCK_VIEW = _DUCK_LISTINGS + """,
view AS (
  SELECT CAST(row_number() OVER (ORDER BY l.domain,
           TRY_CAST(coalesce(l.last_verified_at, d.updated_at) AS TIMESTAMPTZ) DESC NULLS LAST,
           l.title, l.id) AS INTEGER) AS position,
         l.id, l.dataset_id, l.domain, l.title,
         l.dataset_id IN (SELECT dataset_id FROM catalog_columns WHERE is_pii = 1) AS has_pii
  FROM listings l JOIN catalog_datasets d ON d.id = l.dataset_id)
"""

DERIVE_LISTINGS_SQL = "WITH " + _DUCK_LISTINGS + "SELECT * FROM listings"

LISTING_VIEW_SQL = "WITH " + _DUCK_VIEW + "SELECT * FROM view"

RELATED_LISTINGS_SQL = "WITH " + _DUCK_VIEW + """
SELECT listing_id, CAST(rank AS INTEGER) AS rank, related_id FROM (
  SELECT a.id AS listing_id, b.id AS related_id,
         row_number() OVER (PARTITION BY a.id ORDER BY b.position) AS rank
  FROM view a JOIN view b ON a.domain = b.domain AND a.id <> b.id)
WHERE rank <= 3
"""

DOMAIN_SUMMARY_SQL = "WITH " + _DUCK_VIEW + """
SELECT d.domain, count(v.id) AS listings, arg_min(v.id, v.position) AS first_listing_id
FROM (VALUES ('github'), ('discord'), ('community'), ('linkedin')) d(domain)
LEFT JOIN view v ON v.domain = d.domain GROUP BY d.domain
"""

CHECK_LISTING_SLUGS_SQL = "WITH " + _DUCK_LISTINGS + """
SELECT id, slug, CASE WHEN starts_with(dataset_id, domain || '.')
                      THEN substr(dataset_id, length(domain) + 2) ELSE dataset_id END AS expected_slug
FROM listings WHERE slug IS DISTINCT FROM expected_slug
"""

FACET_FILTER_SQL = "WITH " + _DUCK_LISTINGS + """
SELECT CAST(row_number() OVER (ORDER BY title, id) AS INTEGER) AS position, id, title, category
FROM listings
WHERE category = 'engineering'
  AND (coalesce(contains(lower(title), 'ka'), false) OR coalesce(contains(lower(description), 'ka'), false)
       OR coalesce(contains(lower(slug), 'ka'), false) OR coalesce(contains(lower(dataset_id), 'ka'), false))
"""

UPDATE_LISTING_TITLES_SQL = "WITH " + _DUCK_LISTINGS + """
SELECT l.id,
       CASE WHEN l.domain = 'github' AND d.id IS NOT NULL THEN d.name ELSE l.title END AS title,
       CASE WHEN l.domain = 'github' AND d.id IS NOT NULL THEN d.updated_at ELSE l.updated_at END
         AS updated_at,
       l.domain = 'github' AND d.id IS NOT NULL
         AND (d.name IS DISTINCT FROM l.title OR d.updated_at IS DISTINCT FROM l.updated_at)
         AS changed
FROM listings l LEFT JOIN catalog_datasets d ON d.id = l.dataset_id
"""

TABLE_MANIFEST_SQL = """
SELECT d.id AS dataset_id, d.domain, count(c.dataset_id) AS column_count, CAST(0 AS BIGINT) AS row_count,
       CAST(NULL AS VARCHAR) AS freshness, coalesce(bool_or(c.is_pii = 1), false) AS has_pii
FROM catalog_datasets d LEFT JOIN catalog_columns c ON c.dataset_id = d.id
GROUP BY d.id, d.domain
"""

_DUCK_TEXT_HITS = """
hits AS (
  SELECT 'dataset' AS kind, id, domain, updated_at FROM catalog_datasets
  WHERE lower(name) LIKE '%ro%' OR lower(description) LIKE '%ro%'
  UNION ALL
  SELECT 'term', id, domain, updated_at FROM glossary_terms
  WHERE lower(term) LIKE '%ro%' OR lower(definition) LIKE '%ro%'),
ranked AS (
  SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY
           TRY_CAST(updated_at AS TIMESTAMPTZ) DESC NULLS LAST, id) AS INTEGER) AS rank, id, domain
  FROM hits)
"""

_DUCK_COLUMN_HITS = """
col_hits AS (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(d.updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
           c.column_name, c.dataset_id) AS INTEGER) AS rank, c.dataset_id, c.column_name
  FROM (SELECT DISTINCT dataset_id, column_name FROM catalog_columns
        WHERE lower(column_name) LIKE '%ro%' OR lower(description) LIKE '%ro%') c
  JOIN catalog_datasets d ON d.id = c.dataset_id)
"""

SEARCH_TEXT_SQL = "WITH " + _DUCK_TEXT_HITS + "SELECT * FROM ranked"

SEARCH_COLUMNS_SQL = "WITH " + _DUCK_COLUMN_HITS + "SELECT * FROM col_hits"

SEARCH_ALL_SQL = "WITH " + _DUCK_TEXT_HITS + "," + _DUCK_COLUMN_HITS + """,
all_hits AS (
  SELECT CASE kind WHEN 'dataset' THEN 'datasets' ELSE 'glossary' END AS group_name, rank, id AS item
  FROM ranked
  UNION ALL SELECT 'columns', rank, dataset_id || '/' || column_name FROM col_hits),
groups AS (SELECT * FROM (VALUES ('datasets'), ('columns'), ('glossary')) g(group_name)),
totals AS (SELECT group_name, count(*) AS total FROM all_hits GROUP BY 1)
SELECT g.group_name, coalesce(t.total, 0) AS total, h.rank, h.item
FROM groups g LEFT JOIN totals t USING (group_name)
LEFT JOIN (SELECT * FROM all_hits WHERE rank <= 5) h USING (group_name)
"""

PREVIEW_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(created_at AS TIMESTAMPTZ) DESC NULLS LAST, id DESC)
            AS INTEGER) AS rank, id, created_at, (SELECT count(*) FROM forum_posts) AS total
FROM forum_posts ORDER BY rank LIMIT 10
"""

CHECK_RELATED_TERMS_SQL = """
WITH links AS (
  SELECT t.id AS term_id, t.domain, CAST(u.pos - 1 AS INTEGER) AS position, u.rid AS related_id
  FROM glossary_terms t, unnest(t.related_terms) WITH ORDINALITY AS u(rid, pos)),
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY term_id, related_id ORDER BY position) AS nth,
         g.domain AS tdomain, g.id AS tid
  FROM links l LEFT JOIN glossary_terms g ON g.id = l.related_id)
SELECT term_id, position, related_id,
       CASE WHEN nth > 1 THEN 'duplicate' WHEN related_id = term_id THEN 'self'
            WHEN tid IS NULL THEN 'unknown' WHEN tdomain <> domain THEN 'other_domain' END AS issue
FROM ranked WHERE issue IS NOT NULL
"""

_DUCK_CANDIDATES = """
cand AS (
  SELECT d.id AS dataset_id, d.domain, e.key AS term, e.value AS definition
  FROM catalog_datasets d,
       json_each(CASE WHEN json_valid(d.glossary_json) AND json_type(d.glossary_json) = 'OBJECT'
                      THEN d.glossary_json END) e)
"""

GLOSSARY_CONFLICTS_SQL = "WITH " + _DUCK_CANDIDATES + """
SELECT DISTINCT * FROM (
  SELECT dataset_id, domain, term, 'duplicate' AS reason FROM (
    SELECT *, count(*) OVER (PARTITION BY domain, term) AS n FROM cand) WHERE n > 1
  UNION ALL
  SELECT c.dataset_id, c.domain, c.term, 'existing' FROM cand c
  WHERE EXISTS (SELECT 1 FROM glossary_terms g WHERE g.domain = c.domain AND g.term = c.term))
"""

EXPLODE_GLOSSARY_SQL = "WITH " + _DUCK_CANDIDATES + """
SELECT domain, term, arg_min(definition, id) AS definition, 'stored' AS origin,
       CAST(NULL AS VARCHAR) AS dataset_id
FROM glossary_terms GROUP BY domain, term
UNION ALL
SELECT domain, term, arg_min(definition ->> '$', dataset_id), 'backfill', min(dataset_id)
FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM glossary_terms g WHERE g.domain = c.domain AND g.term = c.term)
GROUP BY domain, term
"""

CHECK_GRAPH_SQL = """
WITH g AS (
  SELECT id AS dataset_id, CAST(lineage_json AS JSON) AS j FROM catalog_datasets
  WHERE json_valid(lineage_json) AND json_type(lineage_json) = 'OBJECT'
    AND json_type(lineage_json, '$.nodes') = 'ARRAY'),
nodes AS (SELECT dataset_id, n.value ->> '$.id' AS node_id FROM g, json_each(g.j, '$.nodes') n),
edges AS (SELECT dataset_id, e.value ->> '$.id' AS edge_id, e.value ->> '$.source' AS source,
                 e.value ->> '$.target' AS target FROM g, json_each(g.j, '$.edges') e)
SELECT g.dataset_id,
  (SELECT count(*) FROM (SELECT node_id FROM nodes n WHERE n.dataset_id = g.dataset_id
                         GROUP BY node_id HAVING count(*) > 1)) AS dup_nodes,
  (SELECT count(*) FROM (SELECT edge_id FROM edges e WHERE e.dataset_id = g.dataset_id
                         AND edge_id IS NOT NULL GROUP BY edge_id HAVING count(*) > 1)) AS dup_edges,
  (SELECT count(*) FROM edges e WHERE e.dataset_id = g.dataset_id
     AND (e.source NOT IN (SELECT node_id FROM nodes n WHERE n.dataset_id = g.dataset_id
                           AND node_id IS NOT NULL)
          OR e.target NOT IN (SELECT node_id FROM nodes n WHERE n.dataset_id = g.dataset_id
                              AND node_id IS NOT NULL)
          OR e.source IS NULL OR e.target IS NULL)) AS dangling_edges
FROM g
"""

# Java's Unicode white space as an RE2 class, for trimming comma-separated tags.
_DUCK_WS = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
            "\\x{202F}\\x{205F}\\x{3000}]")

PARSE_TAGS_SQL = f"""
SELECT id,
  CASE WHEN tags IS NULL THEN []::VARCHAR[]
       WHEN NOT json_valid(tags) THEN
         list_filter(list_transform(string_split(tags, ','),
                                    lambda p: regexp_replace(p, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')),
                     lambda p: p <> '')
       WHEN json_type(CASE WHEN json_valid(tags) THEN tags END) = 'ARRAY' THEN
         list_transform(list_filter(CAST(CASE WHEN json_valid(tags) THEN tags END AS JSON[]),
                                    lambda x: json_type(x) = 'VARCHAR'),
                        lambda x: json_extract_string(x, '$'))
       ELSE []::VARCHAR[] END AS tags
FROM catalog_datasets
"""

LISTINGS_BY_TAG_SQL = "WITH " + _DUCK_LISTINGS + f""", tagged AS ({PARSE_TAGS_SQL})
SELECT DISTINCT 'tag' AS facet, unnest(t.tags) AS value, l.dataset_id, l.title
FROM listings l JOIN tagged t ON t.id = l.dataset_id
UNION ALL
SELECT 'business_need', CASE domain WHEN 'github' THEN 'GitHub operations review'
                                    WHEN 'discord' THEN 'Discord operations review'
                                    ELSE 'Member health review' END, dataset_id, title FROM listings
"""

_DUCK_ISO = "'^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$'"

CHECK_CONSTRAINTS_SQL = f"""
WITH ds AS (
  SELECT id AS row_key, unnest([
    CASE WHEN coalesce(id, '') = '' THEN 'id:not_null' END,
    CASE WHEN coalesce(domain, '') = '' THEN 'domain:not_null' END,
    CASE WHEN coalesce(name, '') = '' THEN 'name:not_null' END,
    CASE WHEN NOT coalesce(domain IN ('github', 'discord', 'community'), false)
         THEN 'domain:enum' END,
    CASE WHEN schema_json IS NOT NULL AND NOT json_valid(schema_json) THEN 'schema_json:json' END,
    CASE WHEN lineage_json IS NOT NULL AND NOT json_valid(lineage_json)
         THEN 'lineage_json:json' END,
    CASE WHEN glossary_json IS NOT NULL AND NOT json_valid(glossary_json)
         THEN 'glossary_json:json' END,
    CASE WHEN NOT coalesce(regexp_matches(created_at, {_DUCK_ISO}), false)
         THEN 'created_at:pattern' END,
    CASE WHEN NOT coalesce(regexp_matches(updated_at, {_DUCK_ISO}), false)
         THEN 'updated_at:pattern' END]) AS c
  FROM catalog_datasets),
cols AS (
  SELECT concat_ws('/', dataset_id, column_name) AS row_key, unnest([
    CASE WHEN NOT coalesce(is_pii IN (0, 1), false) THEN 'is_pii:flag' END,
    CASE WHEN examples IS NOT NULL AND NOT json_valid(examples) THEN 'examples:json' END]) AS c
  FROM catalog_columns),
posts AS (
  SELECT id AS row_key, unnest([
    CASE WHEN NOT coalesce(length(title) BETWEEN 1 AND 200, false) THEN 'title:length' END,
    CASE WHEN NOT coalesce(source IN ('web', 'slack'), false) THEN 'source:enum' END,
    CASE WHEN NOT coalesce(upvote_count >= 0, false) THEN 'upvote_count:range' END,
    CASE WHEN NOT coalesce(comment_count >= 0, false) THEN 'comment_count:range' END]) AS c
  FROM forum_posts)
SELECT DISTINCT * FROM (
  SELECT 'catalog_datasets' AS table_name, row_key, c AS "constraint" FROM ds WHERE c IS NOT NULL
  UNION ALL SELECT 'catalog_columns', row_key, c FROM cols WHERE c IS NOT NULL
  UNION ALL SELECT 'forum_posts', row_key, c FROM posts WHERE c IS NOT NULL)
"""

# Update times of changed rows are open, so only kept terms, their links and the flag are stated.
DELETE_GLOSSARY_TERMS_SQL = """
SELECT id, list_filter(related_terms, lambda x: x IS NULL OR x NOT IN ('gt-0037', 'gt-0074'))
         AS related_terms,
       coalesce(len(list_filter(related_terms, lambda x: x IN ('gt-0037', 'gt-0074'))) > 0,
                false) AS touched
FROM glossary_terms WHERE id NOT IN ('gt-0037', 'gt-0074')
"""

LISTING_FACETS_SQL = "WITH " + _DUCK_LISTINGS + """
SELECT facet, value, count(*) AS listings FROM (
  SELECT 'category' AS facet, category AS value FROM listings
  UNION ALL SELECT 'domain', domain FROM listings
  UNION ALL SELECT 'business_need',
    CASE domain WHEN 'github' THEN 'GitHub operations review'
                WHEN 'discord' THEN 'Discord operations review'
                ELSE 'Member health review' END FROM listings)
GROUP BY facet, value
"""

DELETE_WITH_REFERENCES_SQL = "WITH RECURSIVE " + _DUCK_LISTINGS + """,
gone_datasets AS (SELECT id FROM catalog_datasets WHERE domain = 'discord'),
gone_listings AS (SELECT id FROM listings WHERE dataset_id IN (FROM gone_datasets)),
gone_posts AS (SELECT id FROM forum_posts WHERE source = 'slack'),
gone_comments AS (
  SELECT id FROM forum_comments WHERE post_id IN (FROM gone_posts)
  UNION SELECT c.id FROM forum_comments c JOIN gone_comments g ON c.parent_comment_id = g.id)
SELECT 'catalog_datasets' AS table_name, id AS row_id,
       CASE WHEN id IN (FROM gone_datasets) THEN 'deleted' ELSE 'kept' END AS outcome
FROM catalog_datasets
UNION ALL SELECT 'catalog_columns', dataset_id || '/' || column_name,
       CASE WHEN dataset_id IN (FROM gone_datasets) THEN 'deleted' ELSE 'kept' END FROM catalog_columns
UNION ALL SELECT 'listings', id,
       CASE WHEN id IN (FROM gone_listings) THEN 'deleted' ELSE 'kept' END FROM listings
UNION ALL SELECT 'forum_posts', id,
       CASE WHEN id IN (FROM gone_posts) THEN 'deleted'
            WHEN dataset_id IN (FROM gone_datasets) OR listing_id IN (FROM gone_listings)
            THEN 'unlinked' ELSE 'kept' END FROM forum_posts
UNION ALL SELECT 'forum_comments', id,
       CASE WHEN id IN (FROM gone_comments) THEN 'deleted' ELSE 'kept' END FROM forum_comments
"""
