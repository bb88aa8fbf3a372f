"""Code-activity operators: scope, deduplication, daily rollups and reports.

All operators read staged envelopes (see :mod:`fernlake.sources.events`)
and stay on Spark's native expressions.  Where a report needs only a few
fields of several typed tables (logins, targets, commit counts), it reads
them straight from the events in one pass instead of building and joining
the typed tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fernlake.functions.keys import object_key
from fernlake.functions.times import LOCAL_OFFSET, local_date, parse_instant
from fernlake.operators.dedup import dedup_first
from fernlake.operators.flatten import (
    EVENT_TABLES, TABLE_TYPES, payload, push_commits, wiki_pages,
)
from fernlake.session import checkpoint_root
from fernlake.sources.events import source_rank, valid_events

# Organisations in scope of the default deployment.
DEFAULT_ORGS = ("tidewater-labs", "quarry-works", "amberfield", "north-kiln", "lumen-study",
                "okra-collective")

STATS_KEY = ["base_date", "org_name", "repo_name", "event_type"]


# ---------------------------------------------------------------- filters

def scope_condition(orgs: Iterable[str], exclude_repos: Iterable[str] = (),
                    types: Iterable[str] = ()) -> Column:
    """Non-empty id, org exactly in ``orgs``, repo not excluded, type listed (empty = all)."""
    cond = (F.coalesce(F.col("id"), F.lit("")) != "") & F.col("org_login").isin(list(orgs))
    exclude_repos = list(exclude_repos)
    if exclude_repos:
        cond = cond & ~F.col("repo_name").isin(exclude_repos)
    types = list(types)
    if types:
        cond = cond & F.col("type").isin(types)
    return F.coalesce(cond, F.lit(False))


def filter_scope(events: DataFrame, orgs: Iterable[str] = DEFAULT_ORGS,
                 exclude_repos: Iterable[str] = (), types: Iterable[str] = ()) -> DataFrame:
    """Events of the organisations in scope; repeated rows stay repeated."""
    return events.where(scope_condition(orgs, exclude_repos, types))


def filter_time_window(events: DataFrame, start: dt.datetime | str,
                       end: dt.datetime | str) -> DataFrame:
    """Events with ``start <= created_at < end``; unparseable times are dropped."""
    ts = parse_instant(F.col("created_at"))
    start_ts = F.lit(str(start)).cast("timestamp")
    end_ts = F.lit(str(end)).cast("timestamp")
    return (events.withColumn("created_at", ts)
            .where(F.col("created_at").isNotNull() & (F.col("created_at") >= start_ts)
                   & (F.col("created_at") < end_ts)))


def first_copy_order(columns: Sequence[str] = ()) -> list[Column]:
    """Earliest ingestion first; on a tie the archive feed before the polled one.

    Copies still tied should be equal; when they are not, the copy that
    carries its organisation is kept, then the lowest payload digest when the
    rows carry one, so the choice does not depend on task order.
    """
    order = [F.col("ingested_at").asc(), source_rank(F.col("source")).asc(),
             F.col("org_login").asc_nulls_last()]
    if "payload_digest" in columns:
        order.append(F.col("payload_digest").asc())
    return order


def one_per_id(events: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Drop empty ids and keep the first copy of each event, or of each ``key``.

    Ties are broken by a digest taken before the shuffle, so the payload
    itself is shuffled only if a later step reads it.
    """
    named = events.where(F.coalesce(F.col("id"), F.lit("")) != "")
    if "payload_text" in events.columns:
        named = named.withColumn("payload_digest", F.md5("payload_text"))
    return dedup_first(named, key, first_copy_order(named.columns)).drop("payload_digest")


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per distinct non-empty id: the first copy and the number of copies.

    A hash aggregate on ``id`` with a partial aggregation before the shuffle,
    so repeated copies collapse map-side.
    """
    first = F.min_by(F.struct("type", "source", "ingested_at"),
                     F.struct(F.col("ingested_at"), source_rank(F.col("source"))))
    return (raw.where(F.coalesce(F.col("id"), F.lit("")) != "")
            .groupBy("id").agg(first.alias("w"), F.count(F.lit(1)).alias("copies"))
            .select("id", "w.type", "w.source", "w.ingested_at", "copies"))


def activity_events(raw: DataFrame, orgs: Iterable[str] | None = DEFAULT_ORGS,
                    sources: Sequence[str] | None = None, known_only: bool = True,
                    stored_only: bool = True, validated: bool = False,
                    types: Sequence[str] = ()) -> DataFrame:
    """Valid events, optionally in scope, one per id.

    ``validated`` says ``raw`` already holds :func:`valid_events` output.
    ``types`` keeps only events of these types, before copies are dropped.

    ``known_only`` keeps the fourteen routed types; ``stored_only`` drops
    events whose typed rows would be rejected (empty actor login or
    repository name), which is what the typed tables end up holding.
    """
    ev = raw if validated else valid_events(raw)
    if sources is not None:
        ev = ev.where(F.col("source").isin(list(sources)))
    if types:
        ev = ev.where(F.col("type").isin(list(types)))
    if orgs is not None:
        ev = filter_scope(ev, orgs)
    ev = one_per_id(ev)
    if known_only:
        ev = ev.where(F.col("type").isin(list(EVENT_TABLES)))
    if stored_only:
        ev = ev.where((F.col("actor_login") != "") & (F.col("repo_name") != ""))
    return ev


# ---------------------------------------------------------------- payload fields

def _logins_of(event_type: str, insiders: bool) -> list[Column]:
    """Logins an event contributes to the insider set or to the full login set."""
    actor = F.col("actor_login")
    if insiders:
        if event_type == "MemberEvent":
            p = payload("MemberEvent")
            return [F.when(p["action"] == "added", p["member"]["login"])]
        if event_type == "PushEvent":
            return [actor]
        if event_type == "PullRequestEvent":
            return [actor, payload("PullRequestEvent")["pull_request"]["user"]["login"]]
        if event_type == "PullRequestReviewEvent":
            return [payload("PullRequestReviewEvent")["review"]["user"]["login"]]
        if event_type == "PullRequestReviewCommentEvent":
            return [payload("PullRequestReviewCommentEvent")["comment"]["user"]["login"]]
        return []
    logins = [] if event_type == "PullRequestReviewCommentEvent" else [actor]
    if event_type == "PullRequestEvent":
        logins.append(payload("PullRequestEvent")["pull_request"]["user"]["login"])
    elif event_type == "IssuesEvent":
        logins.append(payload("IssuesEvent")["issue"]["user"]["login"])
    elif event_type == "IssueCommentEvent":
        logins.append(payload("IssueCommentEvent")["issue"]["user"]["login"])
    elif event_type == "MemberEvent":
        logins.append(payload("MemberEvent")["member"]["login"])
    return logins


def _login_array(insiders: bool) -> Column:
    expr = F.array().cast("array<string>")
    for etype in EVENT_TABLES:
        logins = _logins_of(etype, insiders)
        if logins:
            expr = F.when(F.col("type") == etype, F.array(*logins)).otherwise(expr)
    return expr


def _typed_rows() -> Column:
    """Rows an event yields in its typed table: one per distinct commit or page key, at least one."""
    def per_item(items: Column) -> Column:
        return F.greatest(F.coalesce(F.size(items), F.lit(0)), F.lit(1))

    return (F.when(F.col("type") == "PushEvent", per_item(push_commits(payload("PushEvent"))))
            .when(F.col("type") == "GollumEvent", per_item(wiki_pages(payload("GollumEvent"))))
            .when(F.col("type").isin(list(EVENT_TABLES)), F.lit(1)).otherwise(F.lit(0)))


def _fetch_targets() -> Column:
    """Detail documents an event points to: its own targets and the people it names."""
    repo = F.col("repo_name")

    def target(category: str, repo_col: Column, ident: Column) -> Column:
        return F.struct(F.lit(category).alias("category"), repo_col.alias("repo_name"),
                        ident.cast("string").alias("identifier"))

    commits = F.transform(push_commits(payload("PushEvent")),
                          lambda t: target("commits", repo, t["key"]))
    pages = F.transform(wiki_pages(payload("GollumEvent")),
                        lambda t: target("wiki", repo, t["key"]))
    null_repo = F.lit(None).cast("string")
    users = F.transform(_login_array(insiders=False),
                        lambda login: target("users", null_repo, login))
    own = (F.when(F.col("type") == "PushEvent", commits)
           .when(F.col("type") == "GollumEvent", pages)
           .when(F.col("type") == "PullRequestEvent", F.array(
               target("pr-files", repo, payload("PullRequestEvent")["number"])))
           .when(F.col("type") == "IssuesEvent", F.array(
               target("issue-comments", repo, payload("IssuesEvent")["issue"]["number"])))
           .when(F.col("type") == "PullRequestReviewEvent", F.array(
               target("pr-reviews", repo,
                      payload("PullRequestReviewEvent")["pull_request"]["number"])))
           .otherwise(F.array().cast(
               "array<struct<category:string,repo_name:string,identifier:string>>")))
    return F.concat(own, users)


def _creates_repository() -> Column:
    return (F.col("type") == "CreateEvent") & (payload("CreateEvent")["ref_type"] == "repository")


PAYLOAD_FIELDS = {
    "insider_logins": lambda: _login_array(insiders=True),
    "seen_logins": lambda: _login_array(insiders=False),
    "typed_rows": _typed_rows,
    "fetch_targets": _fetch_targets,
    "creates_repository": _creates_repository,
}


def with_payload_fields(events: DataFrame) -> DataFrame:
    """Valid events with what the reports below read from payloads, as columns.

    Added before copies are dropped, these narrow columns go through the
    shuffle in place of the payload; a report's plan keeps only its own.
    """
    return events.select("*", *[field().alias(name) for name, field in PAYLOAD_FIELDS.items()])


def payload_field(events: DataFrame, name: str) -> Column:
    """One of ``PAYLOAD_FIELDS``: its column where ``events`` have it, else read from the payload."""
    return F.col(name) if name in events.columns else PAYLOAD_FIELDS[name]()


# ---------------------------------------------------------------- rollups

def daily_stats(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Distinct events per local day, organisation, repository and type.

    ``events`` holds one row per event (see :func:`activity_events`), so a
    plain count is the distinct count; an exploded event counts once
    because explosion has not happened yet.  Partial aggregation keeps a
    hot repository cheap: each map task ships one row per key.
    """
    return (events
            .select(local_date(F.col("created_ts"), offset).alias("base_date"),
                    F.coalesce(F.col("org_login"), F.lit("")).alias("org_name"),
                    "repo_name", F.col("type").alias("event_type"))
            .groupBy(*STATS_KEY).agg(F.count(F.lit(1)).alias("count")))


def daily_stats_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The same rollup over stored typed tables: distinct event ids per key."""
    parts = [df.select("base_date", F.coalesce(F.col("organization"), F.lit("")).alias("org_name"),
                       "repo_name", F.lit(TABLE_TYPES[name]).alias("event_type"), "event_id")
             for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(*STATS_KEY).agg(F.count_distinct("event_id").alias("count"))


def volume_anomaly(stats: DataFrame, surge: float = 1.0, drop: float = -0.5) -> DataFrame:
    """Day-over-day change of event volume per organisation.

    The series is zero-filled on a date spine from the first to the last
    date of ``stats``.  ``rate`` is +Infinity when yesterday was 0 and today
    is not, and 0.0 when both are 0; a zero baseline is never a surge.
    """
    per_day = stats.groupBy("org_name", "base_date").agg(F.sum("count").alias("count"))
    # Stored once in the shared folder: one narrow row for each organisation and day, read for both uses.
    checkpoint_root(stats.sparkSession)
    per_day = per_day.checkpoint(eager=True)
    bounds = per_day.agg(F.sequence(F.min("base_date"), F.max("base_date")).alias("days"))
    spine = (per_day.select("org_name").distinct().crossJoin(F.broadcast(bounds))
             .select("org_name", F.explode("days").alias("base_date")))
    series = (spine.join(per_day, ["org_name", "base_date"], "left")
              .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))
    w = Window.partitionBy("org_name").orderBy("base_date")
    prev = F.coalesce(F.lag("count").over(w), F.lit(0)).cast("bigint")
    series = series.withColumn("previous", prev)
    rate = (F.when(F.col("previous") == 0,
                   F.when(F.col("count") == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
            .otherwise((F.col("count") - F.col("previous")) / F.col("previous")))
    status = (F.when((F.col("rate") > surge) & (F.col("previous") > 0), F.lit("surge"))
              .when(F.col("rate") < drop, F.lit("drop")).otherwise(F.lit("normal")))
    return (series.withColumn("rate", rate.cast("double"))
            .withColumn("status", status)
            .withColumn("level", F.when(F.col("status") == "normal", F.lit("INFO"))
                        .otherwise(F.lit("WARN")))
            .select("org_name", "base_date", "count", "previous", "rate", "status", "level"))


# ---------------------------------------------------------------- people

def logins(events: DataFrame, insiders: bool) -> DataFrame:
    """Distinct non-empty logins named by the typed rows of ``events``."""
    field = "insider_logins" if insiders else "seen_logins"
    return (events.select(F.explode(payload_field(events, field)).alias("login"))
            .where(F.col("login").isNotNull() & (F.col("login") != ""))
            .distinct())


def internal_logins(events: DataFrame) -> DataFrame:
    """Insiders: added members, pushers, PR actors and authors, reviewers, review commenters."""
    return logins(events, insiders=True)


def all_logins(events: DataFrame) -> DataFrame:
    """Everyone seen in the typed tables, for user-profile enrichment."""
    return logins(events, insiders=False)


def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with ``rank`` from 1 (planned as a top-k, no full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def weighted_interest(events: DataFrame, org: str, k: int = 30) -> DataFrame:
    """Repositories of ``org`` ranked by watches, insiders weighing twice outsiders.

    The insider set grows with the data, so it is joined, not broadcast by
    hand; adaptive execution turns the join into a broadcast only when the
    measured set is small.
    """
    insiders = internal_logins(events).select(F.col("login").alias("user_login"),
                                              F.lit(True).alias("insider"))
    watches = events.where((F.col("type") == "WatchEvent") & (F.col("org_login") == org)).select(
        "repo_name", F.col("actor_login").alias("user_login"))
    per_repo = (watches.join(insiders, "user_login", "left")
                .groupBy("repo_name")
                .agg(F.count_if(F.col("insider").isNotNull()).alias("inside"),
                     F.count_if(F.col("insider").isNull()).alias("outside"))
                .withColumn("score", 2 * F.col("inside") + F.col("outside")))
    ranked = _ranked(per_repo, [F.col("score").desc(), F.col("repo_name").asc()], k)
    return ranked.select("rank", "repo_name", "inside", "outside", "score")


def push_cadence(events: DataFrame, org: str, k: int = 30,
                 offset: str = LOCAL_OFFSET) -> DataFrame:
    """Distinct pushes per local day and repository of ``org``, newest days first."""
    per_day = (events.where((F.col("type") == "PushEvent") & (F.col("org_login") == org))
               .select(local_date(F.col("created_ts"), offset).alias("base_date"), "repo_name", "id")
               .groupBy("base_date", "repo_name").agg(F.count_distinct("id").alias("pushes")))
    order = [F.col("base_date").desc(), F.col("pushes").desc(), F.col("repo_name").asc()]
    return _ranked(per_day, order, k).select("rank", "base_date", "repo_name", "pushes")


def top_contributors(events: DataFrame, k: int = 10) -> DataFrame:
    """People ranked by commit rows pushed (sentinel rows count, pushes do not)."""
    per_user = (events.where(F.col("type") == "PushEvent")
                .select(F.col("actor_login").alias("user_login"),
                        payload_field(events, "typed_rows").alias("n"))
                .groupBy("user_login").agg(F.sum("n").cast("bigint").alias("commits")))
    order = [F.col("commits").desc(), F.col("user_login").asc()]
    return _ranked(per_user, order, k).select("rank", "user_login", "commits")


# ---------------------------------------------------------------- enrichment

def _sentinel(key: Column) -> Column:
    return key.startswith("__empty__#") | key.startswith("__no_commit__#") | \
        key.startswith("__no_page__#")


def enrichment_targets(events: DataFrame) -> DataFrame:
    """Distinct detail documents worth fetching, with their storage keys.

    One pass over the events: each event contributes its target identifiers
    (commit shas, PR and issue numbers, wiki pages) and its logins; the
    union is made distinct once.
    """
    items = events.select(F.explode(payload_field(events, "fetch_targets")).alias("t")).select("t.*")
    items = items.where(F.col("identifier").isNotNull() & (F.col("identifier") != "")
                        & ~_sentinel(F.col("identifier"))).distinct()
    valid = F.when(F.col("category") == "users", F.lit(True)).otherwise(
        object_key(F.col("category"), F.col("repo_name"), F.col("identifier")).isNotNull())
    return items.select("category", "repo_name", "identifier",
                        object_key(F.col("category"), F.col("repo_name"),
                                   F.col("identifier")).alias("object_key"),
                        valid.alias("valid_repo"))


# ---------------------------------------------------------------- load statistics

def transform_stats(events: DataFrame) -> DataFrame:
    """Events per type entering routing, rows per typed table, skipped and rejected rows.

    ``events`` is one row per event of any type; unknown types have no table.
    """
    mapping = F.create_map(*[x for kv in EVENT_TABLES.items() for x in map(F.lit, kv)])
    rows = payload_field(events, "typed_rows")
    rejected = F.when((F.coalesce(F.col("actor_login"), F.lit("")) == "")
                      | (F.coalesce(F.col("repo_name"), F.lit("")) == ""), rows).otherwise(0)
    return (events.select("type", rows.alias("rows"), rejected.alias("rej"))
            .groupBy(F.col("type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("input_events"),
                 F.sum("rows").cast("bigint").alias("output_rows"),
                 F.sum("rej").cast("bigint").alias("rejected"))
            .select("event_type", mapping[F.col("event_type")].alias("table_name"),
                    "input_events", "output_rows", "rejected"))


def ingest_stats(staged: DataFrame, orgs: Iterable[str] = DEFAULT_ORGS) -> DataFrame:
    """Per UTC hour of the archive feed: downloaded, parsed, invalid and in-scope counts.

    ``staged`` are staged envelopes (valid or not).  Rows whose payload is
    not a JSON object count nowhere.  Hours from the first to the last seen
    are all reported; an hour with nothing downloaded is failed.
    """
    hour = F.date_trunc("hour", F.coalesce(F.col("created_ts"), F.col("ingested_at")))
    counted = F.coalesce(F.col("reject_reason") != "bad_json", F.lit(True))
    per_hour = (staged.select(hour.alias("hour_start"), counted.alias("counted"),
                              F.col("valid"), scope_condition(orgs).alias("in_scope"))
                .groupBy("hour_start")
                .agg(F.count_if(F.col("counted")).alias("downloaded"),
                     F.count_if(F.col("valid")).alias("parsed"),
                     F.count_if(F.col("valid") & F.col("in_scope")).alias("filtered_in")))
    # Hours are few: one row holds all their counts, and the hours between the first and the last come from it.
    counts = F.struct("downloaded", "parsed", "filtered_in")
    filled = (per_hour.agg(F.map_from_entries(F.collect_list(F.struct("hour_start", counts))).alias("by_hour"),
                           F.sequence(F.min("hour_start"), F.max("hour_start"), F.expr("INTERVAL 1 HOUR")).alias("hours"))
              .select("by_hour", F.explode("hours").alias("hour_start"))
              .select("hour_start", F.try_element_at("by_hour", "hour_start").alias("counts"))
              .select("hour_start", "counts.*").na.fill(0))
    return filled.select("hour_start", "downloaded", "parsed",
                         (F.col("downloaded") - F.col("parsed")).alias("invalid"),
                         "filtered_in", (F.col("downloaded") == 0).alias("failed"))
