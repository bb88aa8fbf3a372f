"""What followed: watchers who contributed, pull requests to their end, new repositories in use.

Every report reduces events to a few narrow columns first and aggregates
them per person, pull request or day before the final grouping, so a busy
repository is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fernlake.operators.activity import one_per_id, payload_field
from fernlake.operators.flatten import payload

PULL_REQUEST_TYPES = ("PullRequestEvent", "PullRequestReviewEvent", "PullRequestReviewCommentEvent")


def interest_conversion(events: DataFrame) -> DataFrame:
    """Per repository: people who starred it, and those who contributed there afterwards.

    A watcher is converted when their last push or pull request in the
    repository is later than their first star of it.
    """
    watch = F.col("type") == "WatchEvent"
    contribution = F.col("type").isin("PushEvent", "PullRequestEvent")
    people = (events.where(watch | contribution).groupBy("repo_name", "actor_login")
              .agg(F.min(F.when(watch, F.col("created_ts"))).alias("watched"),
                   F.max(F.when(contribution, F.col("created_ts"))).alias("contributed"))
              .where(F.col("watched").isNotNull()))
    return (people.groupBy("repo_name")
            .agg(F.count(F.lit(1)).alias("watchers"),
                 F.count_if(F.col("contributed") > F.col("watched")).alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("watchers")))


def _by_type(fields: dict[str, Column]) -> Column:
    """The value of the field that belongs to the row's event type."""
    return F.coalesce(*[F.when(F.col("type") == name, field) for name, field in fields.items()])


def pull_request_lifecycle(valid: DataFrame) -> DataFrame:
    """One row per pull request: opened, first reviewed, closed, and the feedback it got.

    ``valid`` are valid events with their payload, copies included.  Payload
    fields are read before copies are dropped, one event per type and id.
    """
    opened, review, comment = [payload(name) for name in PULL_REQUEST_TYPES]
    narrow = valid.where(F.col("type").isin(*PULL_REQUEST_TYPES)).withColumns({
        "pr_number": _by_type({"PullRequestEvent": opened["number"],
                               "PullRequestReviewEvent": review["pull_request"]["number"],
                               "PullRequestReviewCommentEvent": comment["pull_request"]["number"]}),
        "action": _by_type({"PullRequestEvent": opened["action"]}),
        "merged": _by_type({"PullRequestEvent": opened["pull_request"]["merged"]}),
        "state": _by_type({"PullRequestReviewEvent": review["review"]["state"]}),
        "reviewer": _by_type({"PullRequestReviewEvent": review["review"]["user"]["login"]})})
    events = one_per_id(narrow, key=("type", "id")).where(
        (F.col("actor_login") != "") & (F.col("repo_name") != "") & F.col("pr_number").isNotNull())
    is_review = F.col("type") == "PullRequestReviewEvent"
    at = F.col("created_ts")
    per_reviewer = events.groupBy("repo_name", "pr_number", "reviewer").agg(
        F.min(F.when(F.col("action") == "opened", at)).alias("opened_at"),
        F.min(F.when(is_review, at)).alias("first_review_at"),
        F.max(F.when(F.col("action") == "closed", at)).alias("closed_at"),
        F.coalesce(F.bool_or("merged"), F.lit(False)).alias("merged"),
        F.count_if(is_review).alias("reviews"),
        F.count_if(F.col("state") == "approved").alias("approvals"),
        F.count_if(F.col("type") == "PullRequestReviewCommentEvent").alias("review_comments"))
    return per_reviewer.groupBy("repo_name", "pr_number").agg(
        F.min("opened_at").alias("opened_at"), F.min("first_review_at").alias("first_review_at"),
        F.max("closed_at").alias("closed_at"), F.bool_or("merged").alias("merged"),
        F.sum("reviews").alias("reviews"), F.sum("approvals").alias("approvals"),
        F.count("reviewer").alias("reviewers"), F.sum("review_comments").alias("review_comments"))


def repository_activation(events: DataFrame) -> DataFrame:
    """Per repository creation: the pushes and pull requests at that time or later.

    Follow-ups of the creation's own day are counted in a window per
    repository and day, those of later days from daily totals, so no task
    holds all events of a busy repository.
    """
    push, pull = F.col("type") == "PushEvent", F.col("type") == "PullRequestEvent"
    totals = {"pushes": F.count_if(push), "pull_requests": F.count_if(pull),
              "first_push_at": F.min(F.when(push, F.col("created_ts"))),
              "first_pull_request_at": F.min(F.when(pull, F.col("created_ts")))}
    creation = F.coalesce(payload_field(events, "creates_repository"), F.lit(False))
    steps = (events.where(push | pull | creation)
             .select("id", "repo_name", "type", "created_ts", creation.alias("creation"),
                     F.to_date("created_ts").alias("day")))
    onwards = (Window.partitionBy("repo_name", "day").orderBy(F.col("created_ts").desc())
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = steps.select("*", *[total.over(onwards).alias(name) for name, total in totals.items()])
    later_days = (Window.partitionBy("repo_name").orderBy(F.col("day").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    daily = steps.groupBy("repo_name", "day").agg(*[t.alias(name) for name, t in totals.items()])
    later = daily.select(
        "repo_name", "day",
        *[F.sum(c).over(later_days).alias(f"later_{c}") for c in ("pushes", "pull_requests")],
        *[F.min(c).over(later_days).alias(f"later_{c}")
          for c in ("first_push_at", "first_pull_request_at")])
    joined = same_day.where("creation").join(later, ["repo_name", "day"])
    counts = [(F.col(c) + F.coalesce(f"later_{c}", F.lit(0))).alias(c)
              for c in ("pushes", "pull_requests")]
    firsts = [F.least(c, f"later_{c}").alias(c) for c in ("first_push_at", "first_pull_request_at")]
    return joined.select(F.col("id").alias("event_id"), "repo_name",
                         F.col("created_ts").alias("created_at"), *counts, *firsts).withColumn(
        "active", F.col("pushes") + F.col("pull_requests") > 0)
