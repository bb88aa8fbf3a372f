"""Who stays, what draws feedback, and which projects share an audience.

The reports reduce events to distinct people, weeks or files first, so a busy
organisation or repository reaches the final grouping as few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fernlake.functions.times import LOCAL_OFFSET, local_date


def contributor_retention(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Per organisation and week of first contribution, the people active in each week since.

    Stars are no contribution.  Weeks begin on Monday, by the local date.  Every
    cohort has a row for each later week with any contribution anywhere, also
    when none of its people came back.
    """
    week = F.date_trunc("week", local_date(F.col("created_ts"), offset)).cast("date")
    seen = (events.where(F.col("type") != "WatchEvent")
            .select(F.coalesce("org_login", F.lit("")).alias("org_name"), "actor_login", week.alias("week"))
            .distinct())
    first_week = F.min("week").over(Window.partitionBy("org_name", "actor_login"))
    active = (seen.withColumn("cohort_week", first_week).groupBy("org_name", "cohort_week", "week")
              .agg(F.count(F.lit(1)).alias("active")))
    cohorts = active.where(F.col("week") == F.col("cohort_week")).select(
        "org_name", "cohort_week", F.col("active").alias("cohort_size"))
    # One row: the weeks of the calendar that hold contributions.
    calendar = active.agg(F.collect_set("week").alias("weeks"))
    grid = cohorts.join(F.broadcast(calendar)).select(
        "org_name", "cohort_week", "cohort_size",
        F.explode(F.filter("weeks", lambda w: w >= F.col("cohort_week"))).alias("week"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["org_name", "cohort_week", "week"], "left").select(
        "org_name", "cohort_week",
        F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        "cohort_size", count.alias("active"), (count / F.col("cohort_size")).alias("rate"))


def folders_of(path: Column) -> Column:
    """Every folder above a file, the repository itself (``''``) included, each once."""
    parts = F.split(path, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda depth: F.array_join(F.slice(parts, F.lit(1), depth), "/"))
    return F.array_distinct(above)


def review_hotspots(comments: DataFrame) -> DataFrame:
    """Review comments, pull requests and commenters of every file and folder.

    ``comments`` holds one row per review comment; those without a path are left
    out.  Equal comments are counted before paths are spread over their folders.
    """
    counted = (comments.where(F.col("file_path") != "")
               .groupBy("repo_name", "file_path", "pr_number", "commenter_login")
               .agg(F.count(F.lit(1)).alias("comments")))

    def place(kind: str, path: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), path.alias("path"))

    places = F.concat(F.array(place("file", F.col("file_path"))),
                      F.transform(folders_of(F.col("file_path")), lambda folder: place("folder", folder)))
    return (counted.withColumn("place", F.explode(places))
            .groupBy("repo_name", "place.kind", "place.path")
            .agg(F.sum("comments").alias("comments"), F.count_distinct("pr_number").alias("pull_requests"),
                 F.count_distinct("commenter_login").alias("commenters")))


def _best(rows: DataFrame, per: str, name: str, limit: int) -> DataFrame:
    """The most similar rows of each ``per``, equal ones by ``name``, with their rank."""
    order = Window.partitionBy(per).orderBy(F.desc("similarity"), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def shared_audience(events: DataFrame, others: int = 10) -> DataFrame:
    """For each repository, the others whose stargazers overlap most with its own.

    Similarity is the share of people in both audiences among those in either.
    Repositories with the very same audience (one account starring thousands of
    projects nobody else looks at) are compared as one, then listed by name.  The
    comparison meets on people, so repositories without a common person never do.
    """
    stars = (events.where(F.col("type") == "WatchEvent").select("repo_name", "actor_login").distinct())
    digest = F.md5("actor_login")
    half = [F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)")).alias(name)
            for start, name in ((1, "left_half"), (16, "right_half"))]
    repos = stars.groupBy("repo_name").agg(F.count(F.lit(1)).alias("people"), *half)
    same = ["people", "left_half", "right_half"]
    audiences = repos.groupBy(*same).agg(F.min("repo_name").alias("audience"))
    members = repos.join(audiences, same).select("audience", "repo_name", "people")

    sized = audiences.select("audience", "people")
    fans = stars.join(sized, F.col("repo_name") == F.col("audience")).select("actor_login", "audience", "people")
    one = fans.select("actor_login", F.col("audience").alias("a"), F.col("people").alias("a_people"))
    two = fans.select("actor_login", F.col("audience").alias("b"), F.col("people").alias("b_people"))
    pairs = (one.join(two, "actor_login").where(F.col("a") < F.col("b"))
             .groupBy("a", "b", "a_people", "b_people").agg(F.count(F.lit(1)).alias("shared"))
             .withColumn("similarity", F.col("shared") / (F.col("a_people") + F.col("b_people") - F.col("shared"))))
    ways = F.explode(F.array(F.struct(F.col("a").alias("audience"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("audience"), F.col("a").alias("other"))))
    near = _best(pairs.select(ways.alias("way"), "shared", "similarity").select("way.*", "shared", "similarity"),
                 "audience", "other", others).drop("rank")
    own = sized.select("audience", F.col("audience").alias("other"), F.col("people").alias("shared"),
                       F.lit(1.0).alias("similarity"))

    # One more than asked for, since a repository may find itself among them.
    by_name = Window.partitionBy("audience").orderBy("repo_name")
    listed = (members.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= others + 1)
              .select(F.col("audience").alias("other"), F.col("repo_name").alias("other_repo")))
    choices = _best(near.unionByName(own).join(listed, "other"), "audience", "other_repo", others + 1)
    found = members.select("audience", "repo_name").join(choices.drop("rank"), "audience").where(
        F.col("repo_name") != F.col("other_repo"))
    return _best(found, "repo_name", "other_repo", others).select(
        "repo_name", "rank", "other_repo", "shared", "similarity")
