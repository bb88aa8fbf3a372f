"""Data catalog: listings, search, schema conformance, constraints and merges.

The catalog tables (datasets, column descriptions, glossary, listings) are
small dimension tables, but every operator here is a plain DataFrame plan
so it composes with the large activity tables (``table_manifest`` counts
stored tables, for example).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fernlake.functions.text import contains_folded, like_folded, strip_ws
from fernlake.functions.times import parse_instant
from fernlake.operators.ranking import ranked_top

DATASET_COLUMNS = ("id", "domain", "name", "description", "schema_json", "lineage_json",
                   "owner", "tags", "purpose", "limitations", "usage_examples", "created_at",
                   "updated_at")

# Owner, category and update frequency of a derived listing, by dataset domain.
DOMAIN_DEFAULTS = {
    "github": ("owner-github", "engineering", "daily"),
    "discord": ("owner-discord", "community", "daily_or_weekly"),
}
OTHER_DOMAIN_DEFAULTS = ("owner-members", "members", "internal")

# The business need that a listing serves by default, by dataset domain.
BUSINESS_NEEDS = {"github": "GitHub operations review", "discord": "Discord operations review"}
OTHER_BUSINESS_NEED = "Member health review"

MARKET_DOMAINS = ("github", "discord", "community", "linkedin")
DATASET_DOCS_PATH = "/api/catalog/datasets/"


# ------------------------------------------------------------------ tags and schema

def parse_tags(tags: Column) -> Column:
    """Tags as ``array<string>``: string items of a JSON array, else comma-split text.

    Numbers, nulls and other items of a JSON array are dropped (not turned
    into text); other valid JSON gives ``[]``; null gives ``[]``.
    """
    v = F.try_parse_json(tags)
    items = F.try_variant_get(v, "$", "array<variant>")
    strings = F.transform(
        F.filter(items, lambda x: F.schema_of_variant(x) == "STRING"),
        lambda x: F.variant_get(x, "$", "string"))
    parts = F.transform(F.split(tags, ","), lambda p: strip_ws(p))
    split = F.filter(parts, lambda p: p != "")
    empty = F.array().cast("array<string>")
    return (F.when(tags.isNull(), empty)
            .when(v.isNull(), split)
            .when(F.schema_of_variant(v).startswith("ARRAY"), strings)
            .otherwise(empty))


def conform_schema(df: DataFrame, columns: Sequence[str],
                   defaults: Mapping[str, object] | None = None,
                   types: Mapping[str, str] | None = None) -> DataFrame:
    """Rows in the current schema: retired columns dropped, new ones added.

    A new column takes its default from ``defaults`` or is null; values of
    kept columns are copied unchanged (cast to ``types`` when given, text
    otherwise).
    """
    defaults = defaults or {}
    types = types or {}
    have = set(df.columns)
    out = []
    for c in columns:
        t = types.get(c, "string")
        if c in have:
            out.append(F.col(c).cast(t).alias(c))
        else:
            out.append(F.lit(defaults.get(c)).cast(t).alias(c))
    return df.select(*out)


# ------------------------------------------------------------------ listings

def _slug_id(dataset_id: Column) -> Column:
    return F.regexp_replace(F.lower(dataset_id), r"[._]", "-")


def expected_slug(dataset_id: Column, domain: Column) -> Column:
    """The dataset id without its ``domain.`` prefix (the whole id without that prefix)."""
    prefix = F.concat(domain, F.lit("."))
    return F.when(F.startswith(dataset_id, prefix),
                  F.substring(dataset_id, F.length(prefix) + 1, 1 << 30)).otherwise(dataset_id)


def _by_domain(domain: Column, pos: int) -> Column:
    expr = F.lit(OTHER_DOMAIN_DEFAULTS[pos])
    for name, vals in DOMAIN_DEFAULTS.items():
        expr = F.when(domain == name, F.lit(vals[pos])).otherwise(expr)
    return expr


def derive_listings(datasets: DataFrame) -> DataFrame:
    """One default marketplace listing per dataset."""
    d = F.col("domain")
    return datasets.select(
        F.concat(F.lit("listing-"), _slug_id(F.col("id"))).alias("id"),
        F.col("id").alias("dataset_id"), "domain",
        expected_slug(F.col("id"), d).alias("slug"),
        _by_domain(d, 0).alias("owner_id"),
        F.col("name").alias("title"),
        F.coalesce(F.col("purpose"), F.col("description")).alias("description"),
        _by_domain(d, 1).alias("category"),
        _by_domain(d, 2).alias("update_frequency"),
        F.concat(F.lit(DATASET_DOCS_PATH), F.col("id")).alias("documentation_url"),
        F.col("updated_at").alias("last_verified_at"), "created_at", "updated_at")


def default_needs(listings: DataFrame) -> DataFrame:
    """One default business need per listing."""
    return listings.select(
        F.concat(F.lit("need-"), _slug_id(F.col("dataset_id"))).alias("id"),
        F.col("id").alias("listing_id"),
        F.concat(F.lit("Use cases for "), F.col("title")).alias("title"),
        F.lit("Describe how this dataset supports your work.").alias("summary"),
        F.lit(1).alias("display_order"))


def default_resources(listings: DataFrame) -> DataFrame:
    """One default API resource per listing, pointing at the dataset's documentation."""
    return listings.select(
        F.concat(F.lit("resource-detail-"), _slug_id(F.col("dataset_id"))).alias("id"),
        F.col("id").alias("listing_id"), "dataset_id",
        F.lit("api").alias("resource_type"),
        F.concat(F.lit("Dataset detail: "), F.col("title")).alias("title"),
        F.col("documentation_url").alias("url"),
        F.lit("[]").alias("related_dataset_ids"),
        F.lit(1).alias("display_order"), "created_at", "updated_at")


def listing_view(listings: DataFrame, datasets: DataFrame, columns: DataFrame) -> DataFrame:
    """Listings joined to their dataset, with a personal-data flag; ``display_order`` sorts them."""
    pii = (columns.where(F.col("is_pii") == 1).select("dataset_id").distinct()
           .withColumn("has_pii", F.lit(True)))
    ds = datasets.select(F.col("id").alias("dataset_id"), F.col("updated_at").alias("_ds_updated"))
    return (listings.join(ds, "dataset_id").join(pii, "dataset_id", "left")
            .withColumn("has_pii", F.coalesce(F.col("has_pii"), F.lit(False)))
            .withColumn("_verified", parse_instant(
                F.coalesce(F.col("last_verified_at"), F.col("_ds_updated")))))


def display_order() -> list[Column]:
    return [F.col("domain").asc(), F.col("_verified").desc_nulls_last(), F.col("title").asc(),
            F.col("id").asc()]


def related_listings(view: DataFrame, k: int = 3) -> DataFrame:
    """For each listing, the first ``k`` other listings of its domain in display order.

    Each listing is paired only with the first ``k + 1`` listings of its
    domain (itself possibly among them), never with the whole domain.
    """
    w = Window.partitionBy("domain").orderBy(*display_order())
    heads = (view.withColumn("_rpos", F.row_number().over(w)).where(F.col("_rpos") <= k + 1)
             .select("domain", F.col("id").alias("related_id"), "_rpos"))
    pairs = (view.select(F.col("id").alias("listing_id"), "domain")
             .join(heads, "domain").where(F.col("listing_id") != F.col("related_id")))
    w2 = Window.partitionBy("listing_id").orderBy("_rpos")
    return (pairs.withColumn("rank", F.row_number().over(w2).cast("int"))
            .where(F.col("rank") <= k).select("listing_id", "rank", "related_id"))


def domain_summary(view: DataFrame, domains: Sequence[str] = MARKET_DOMAINS) -> DataFrame:
    """Listing count and first listing per domain; domains without listings give 0."""
    spine = view.sparkSession.createDataFrame([(d,) for d in domains], "domain string")
    # Display order within a domain as one ascending value; listings never verified come last.
    newest = F.coalesce(-F.unix_micros("_verified"), F.lit((1 << 63) - 1))
    per = view.groupBy("domain").agg(F.count(F.lit(1)).alias("listings"), F.min_by(
        "id", F.struct(newest.alias("newest"), "title", "id")).alias("first_listing_id"))
    return (spine.join(per, "domain", "left")
            .select("domain", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                    "first_listing_id"))


def check_listing_slugs(listings: DataFrame) -> DataFrame:
    """Listings whose slug is not their dataset id without the domain prefix."""
    exp = expected_slug(F.col("dataset_id"), F.col("domain"))
    return (listings.withColumn("expected_slug", exp)
            .where(~F.col("slug").eqNullSafe(F.col("expected_slug")))
            .select("id", "slug", "expected_slug"))


def business_need(domain: Column) -> Column:
    """The business need that a listing serves by default."""
    need = F.lit(OTHER_BUSINESS_NEED)
    for name, title in BUSINESS_NEEDS.items():
        need = F.when(domain == name, F.lit(title)).otherwise(need)
    return need


def with_labels(listings: DataFrame, datasets: DataFrame) -> DataFrame:
    """Listings with the ``tags`` of their dataset, each once, and the ``business_needs`` they serve."""
    tags = datasets.select(F.col("id").alias("dataset_id"), F.array_distinct(parse_tags(F.col("tags"))).alias("tags"))
    return (listings.join(tags, "dataset_id", "left")
            .withColumns({"tags": F.coalesce("tags", F.array().cast("array<string>")),
                          "business_needs": F.array(business_need(F.col("domain")))}))


def facet_filter(listings: DataFrame, q: str | None = None,
                 facets: Mapping[str, str] | None = None) -> DataFrame:
    """Listings containing the lower-cased ``q`` in a text field and matching every facet.

    A facet is a column: one that holds a single value must equal the
    facet's, a list (see :func:`with_labels`) must contain it.
    """
    cond = F.lit(True)
    if q:
        fields = ["title", "description", "slug", "dataset_id"]
        hit = F.lit(False)
        for f in fields:
            hit = hit | contains_folded(F.col(f), q)
        cond = cond & hit
    for col, value in (facets or {}).items():
        holds_list = isinstance(listings.schema[col].dataType, ArrayType)
        cond = cond & (F.array_contains(col, F.lit(value)) if holds_list else F.col(col) == value)
    return listings.where(cond)


def listings_by_label(labelled: DataFrame) -> DataFrame:
    """For every tag and business need in use, the listings that carry it."""
    def labels(column: str, facet: str) -> Column:
        return F.transform(column, lambda value: F.struct(F.lit(facet).alias("facet"), value.alias("value")))

    return labelled.select(F.inline(F.concat(labels("tags", "tag"), labels("business_needs", "business_need"))),
                           "dataset_id", "title")


def listing_facets(listings: DataFrame) -> DataFrame:
    """Every category, domain and default business need in use, with its number of listings."""
    facets = {"category": F.col("category"), "domain": F.col("domain"),
              "business_need": business_need(F.col("domain"))}
    choices = F.array(*[F.struct(F.lit(name).alias("facet"), value.alias("value"))
                        for name, value in facets.items()])
    return (listings.select(F.inline(choices)).groupBy("facet", "value")
            .agg(F.count(F.lit(1)).alias("listings")))


def update_listing_titles(listings: DataFrame, datasets: DataFrame, domain: str,
                          updated_at: str | None = None) -> DataFrame:
    """Selected listings take their dataset's name and update time; ``changed`` flags edits."""
    ds = datasets.select(F.col("id").alias("dataset_id"), F.col("name").alias("_name"),
                         F.col("updated_at").alias("_upd"))
    j = listings.join(ds, "dataset_id", "left")
    pick = (F.col("domain") == domain) & F.col("_name").isNotNull()
    new_title = F.when(pick, F.col("_name")).otherwise(F.col("title"))
    new_upd = F.when(pick, F.lit(updated_at) if updated_at else F.col("_upd")).otherwise(
        F.col("updated_at"))
    return j.select(
        "id", new_title.alias("title"), new_upd.alias("updated_at"),
        (~(new_title.eqNullSafe(F.col("title")) & new_upd.eqNullSafe(F.col("updated_at"))))
        .alias("changed"))


def nest_children(listings: DataFrame, needs: DataFrame, resources: DataFrame) -> DataFrame:
    """Each listing with its needs and resources as arrays ordered by display order, title."""
    def nested(children: DataFrame, name: str) -> DataFrame:
        fields = [c for c in children.columns if c != "listing_id"]
        return (children.groupBy("listing_id").agg(
            F.array_sort(F.collect_list(F.struct("display_order", "title", "id", *[
                c for c in fields if c not in ("display_order", "title", "id")])))
            .alias(name)).withColumnRenamed("listing_id", "id"))
    out = (listings.join(nested(needs, "needs"), "id", "left")
           .join(nested(resources, "resources"), "id", "left"))
    for name in ("needs", "resources"):
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(out.schema[name].dataType)))
    return out


# ------------------------------------------------------------------ search

def in_domain(table: DataFrame, domain: str | None) -> DataFrame:
    """Rows of one domain, or all rows without one."""
    return table if domain is None else table.where(F.col("domain") == domain)


def newest_first(*ties: str) -> list[Column]:
    """Search hits by the time of their last update, then by the named columns."""
    return [F.col("updated").desc_nulls_last(), *(F.col(c).asc() for c in ties)]


def search_text(datasets: DataFrame, terms: DataFrame, q: str, domain: str | None = None) -> DataFrame:
    """Datasets matching on name or description and terms on term or definition."""
    def hits(table: DataFrame, kind: str, *fields: str) -> DataFrame:
        found = reduce(or_, [like_folded(F.col(f), q) for f in fields])
        return in_domain(table, domain).where(found).select(
            F.lit(kind).alias("kind"), "id", "domain", parse_instant(F.col("updated_at")).alias("updated"))

    return hits(datasets, "dataset", "name", "description").unionByName(hits(terms, "term", "term", "definition"))


def search_columns(columns: DataFrame, datasets: DataFrame, q: str,
                   domain: str | None = None) -> DataFrame:
    """Column descriptions matching on name or description, with their dataset's update time."""
    ds = in_domain(datasets, domain).select(F.col("id").alias("dataset_id"),
                                            parse_instant(F.col("updated_at")).alias("updated"))
    return (columns.where(like_folded(F.col("column_name"), q)
                          | like_folded(F.col("description"), q))
            .select("dataset_id", "column_name").distinct().join(ds, "dataset_id"))


def search_all(datasets: DataFrame, columns: DataFrame, terms: DataFrame, q: str,
               k: int = 5, domain: str | None = None) -> DataFrame:
    """Totals and the top ``k`` of datasets, columns and glossary; every group appears.

    Only the first ``k`` hits of a group are ranked, chosen before the shuffle.
    """
    group = F.when(F.col("kind") == "dataset", F.lit("datasets")).otherwise(F.lit("glossary"))
    hits = (search_text(datasets, terms, q, domain)
            .select(group.alias("group_name"), "updated", "id", F.lit("").alias("within"), F.col("id").alias("item"))
            .unionByName(search_columns(columns, datasets, q, domain).select(
                F.lit("columns").alias("group_name"), "updated", F.col("column_name").alias("id"),
                F.col("dataset_id").alias("within"), F.concat_ws("/", "dataset_id", "column_name").alias("item"))))
    totals = hits.groupBy("group_name").agg(F.count(F.lit(1)).alias("total"))
    spine = datasets.sparkSession.createDataFrame(
        [("datasets",), ("columns",), ("glossary",)], "group_name string")
    order = Window.partitionBy("group_name").orderBy(*newest_first("id", "within"))
    top = (hits.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
           .select("group_name", "rank", "item"))
    return (spine.join(totals, "group_name", "left").join(top, "group_name", "left")
            .select("group_name", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    "rank", "item"))


def preview(table: DataFrame, sort_column: str, key: str, limit: int = 10,
            max_limit: int = 100) -> DataFrame:
    """The newest rows by ``sort_column`` (as an instant), ties by ``key`` desc, with the total."""
    limit = max(1, min(limit, max_limit))
    order = [parse_instant(F.col(sort_column)).desc_nulls_last(), F.col(key).desc()]
    top = ranked_top(table, order, limit, "rank")
    total = table.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    return top.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def no_preview_reason(table: DataFrame | None) -> str | None:
    """Why a preview has no rows: no stored table is mapped to it, or the table is empty."""
    if table is None:
        return "no stored table"
    return "empty table" if table.isEmpty() else None


# ------------------------------------------------------------------ manifest

def table_manifest(datasets: DataFrame, columns: DataFrame,
                   stored: Mapping[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """Per dataset: column count, personal-data flag, and row count and freshness.

    ``stored`` maps a dataset id to its stored table and sort column; a
    dataset without a stored table has 0 rows and null freshness.
    """
    per = columns.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.bool_or(F.col("is_pii") == 1).alias("has_pii"))
    spark = datasets.sparkSession
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.max(F.col(sort).cast("string")).alias("freshness"))
             .withColumn("dataset_id", F.lit(ds_id))
             for ds_id, (df, sort) in (stored or {}).items()]
    if parts:
        facts = parts[0]
        for p in parts[1:]:
            facts = facts.unionByName(p)
    else:
        facts = spark.createDataFrame([], "row_count bigint, freshness string, dataset_id string")
    return (datasets.select(F.col("id").alias("dataset_id"), "domain")
            .join(per, "dataset_id", "left").join(facts, "dataset_id", "left")
            .select("dataset_id", "domain",
                    F.coalesce("column_count", F.lit(0)).cast("bigint").alias("column_count"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    "freshness",
                    F.coalesce("has_pii", F.lit(False)).alias("has_pii")))


# ------------------------------------------------------------------ constraints

def _violations(df: DataFrame, table: str, row_key: Column,
                checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per (row, failed check); each check is (name, condition that holds)."""
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return (df.select(row_key.alias("row_key"), F.explode(failed).alias("constraint"))
            .select(F.lit(table).alias("table_name"), "row_key", "constraint"))


ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _json_or_null(c: str) -> Column:
    return F.col(c).isNull() | F.try_parse_json(F.col(c)).isNotNull()


def check_constraints(datasets: DataFrame, columns: DataFrame, posts: DataFrame,
                      domains: Sequence[str] = ("github", "discord", "community")) -> DataFrame:
    """Rows of catalog tables breaking their declared constraints, one per broken rule."""
    ds_checks = [
        ("id:not_null", _filled("id")),
        ("domain:not_null", _filled("domain")),
        ("name:not_null", _filled("name")),
        ("domain:enum", F.col("domain").isin(*domains)),
        ("schema_json:json", _json_or_null("schema_json")),
        ("lineage_json:json", _json_or_null("lineage_json")),
        ("created_at:pattern", F.col("created_at").rlike(ISO_PATTERN)),
        ("updated_at:pattern", F.col("updated_at").rlike(ISO_PATTERN)),
    ]
    if "glossary_json" in datasets.columns:
        ds_checks.insert(6, ("glossary_json:json", _json_or_null("glossary_json")))
    col_checks = [
        ("is_pii:flag", F.col("is_pii").isin(0, 1)),
        ("examples:json", _json_or_null("examples")),
    ]
    post_checks = [
        ("title:length", F.char_length("title").between(1, 200)),
        ("source:enum", F.col("source").isin("web", "slack")),
        ("upvote_count:range", F.col("upvote_count") >= 0),
        ("comment_count:range", F.col("comment_count") >= 0),
    ]
    return (_violations(datasets, "catalog_datasets", F.col("id"), ds_checks)
            .unionByName(_violations(columns, "catalog_columns",
                                     F.concat_ws("/", "dataset_id", "column_name"), col_checks))
            .unionByName(_violations(posts, "forum_posts", F.col("id"), post_checks))
            .distinct())


# ------------------------------------------------------------------ merges

OVERWRITE = "overwrite"
KEEP_WHEN_NULL = "keep_when_null"
CLEAR_ON_NULL = "clear_on_null"
INSERT_ONLY = "insert_only"

# How a partial dataset update treats each column (others are overwritten).
DATASET_PATCH_POLICY = {
    "lineage_json": KEEP_WHEN_NULL,
    "purpose": CLEAR_ON_NULL,
    "limitations": CLEAR_ON_NULL,
    "usage_examples": CLEAR_ON_NULL,
    "created_at": INSERT_ONLY,
}


def merge_patch(target: DataFrame, patch: DataFrame, key: str,
                policy: Mapping[str, str] = DATASET_PATCH_POLICY) -> DataFrame:
    """Apply partial updates column by column.

    ``patch`` holds, per column ``c`` it may touch, the value ``c`` and a
    presence flag ``c__set`` (true when the update names the column, even
    with an explicit null).  Per policy: overwrite takes the value of the
    patch row, null or not named included; keep-when-null takes it unless it
    is null; clear-on-null takes it whenever it is named, so an explicit null
    clears; insert-only is set only for a new row.  Keys only in the patch are inserted; keys only in the target stay.
    """
    cols = [c for c in target.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn(
        "_t_row", F.lit(True))
    p_cols = [c for c in cols if c in patch.columns]
    p = patch.select(key, *[F.col(c).alias(f"_p_{c}") for c in p_cols],
                     *[F.coalesce(F.col(f"{c}__set"), F.lit(False)).alias(f"_s_{c}")
                       if f"{c}__set" in patch.columns
                       else F.col(c).isNotNull().alias(f"_s_{c}") for c in p_cols],
                     F.lit(True).alias("_p_row"))
    j = t.join(p, key, "full")
    new_row = F.col("_t_row").isNull()
    out = [F.col(key)]
    for c in cols:
        stored = F.col(f"_t_{c}")
        if c not in p_cols:
            out.append(stored.alias(c))
            continue
        val, present = F.col(f"_p_{c}"), F.coalesce(F.col(f"_s_{c}"), F.lit(False))
        rule = policy.get(c, OVERWRITE)
        if rule == INSERT_ONLY:
            expr = F.when(new_row, val).otherwise(stored)
        elif rule == CLEAR_ON_NULL:
            expr = F.when(present, val).otherwise(stored)
        elif rule == OVERWRITE:
            expr = F.when(F.col("_p_row"), val).otherwise(stored)
        else:
            expr = F.when(present & val.isNotNull(), val).otherwise(stored)
        out.append(expr.alias(c))
    return j.select(*out)


def upsert_columns(target: DataFrame, batch: DataFrame,
                   key: Sequence[str] = ("dataset_id", "column_name")) -> tuple[DataFrame, DataFrame]:
    """Upsert column descriptions; return (new table, counts).

    A batch repeating a key is rejected as a whole: the table is unchanged
    and the counts row says so.  Every matched key counts as updated, even
    when its values are equal; unlisted rows stay.
    """
    key = list(key)
    one = F.lit(1).alias("_k")
    repeats = (batch.groupBy(*key).count().where(F.col("count") > 1)
               .agg(F.count(F.lit(1)).alias("repeated_keys")).select("*", one))
    matched = (batch.join(target.select(*key).distinct(), key, "left_semi")
               .agg(F.count(F.lit(1)).alias("updated")).select("*", one))
    offered = batch.agg(F.count(F.lit(1)).alias("batch_rows")).select("*", one)
    counts = repeats.join(matched, "_k").join(offered, "_k").select(
        "_k",
        (F.col("repeated_keys") > 0).alias("rejected"),
        F.when(F.col("repeated_keys") > 0, F.lit(0)).otherwise(F.col("updated"))
        .cast("bigint").alias("updated"),
        F.when(F.col("repeated_keys") > 0, F.lit(0))
        .otherwise(F.col("batch_rows") - F.col("updated")).cast("bigint").alias("inserted"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"))
    verdict = F.broadcast(counts.select("_k", "rejected"))
    applied = (target.join(batch.select(*key), key, "left_anti")
               .unionByName(batch.select(*target.columns)))
    table = (applied.select("*", one).join(verdict.where(~F.col("rejected")), "_k", "left_semi")
             .unionByName(target.select("*", one)
                          .join(verdict.where(F.col("rejected")), "_k", "left_semi"))
             .drop("_k"))
    return table, counts.drop("_k")
