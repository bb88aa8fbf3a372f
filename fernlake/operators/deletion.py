"""Deleting catalog datasets and forum posts together with what depends on them.

Each table comes back whole with an ``outcome`` per row: ``deleted``,
``unlinked`` (an optional link was cleared) or ``kept``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED, UNLINKED, KEPT = "deleted", "unlinked", "kept"


def _outcome(deleted: Column, unlinked: Column | None = None) -> Column:
    linked = F.lit(KEPT) if unlinked is None else F.when(unlinked, UNLINKED).otherwise(F.lit(KEPT))
    return F.when(deleted, DELETED).otherwise(linked)


def _with_hit(table: DataFrame, column: str, gone: DataFrame, hit: str) -> DataFrame:
    """``table`` with ``hit`` true where ``column`` names one of the ``gone`` ids."""
    ids = gone.select(F.col("id").alias(column)).distinct().withColumn(hit, F.lit(True))
    return table.join(ids, column, "left").withColumn(hit, F.coalesce(hit, F.lit(False)))


def deleted_comments(comments: DataFrame, posts_gone: DataFrame,
                     checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Ids of comments below a deleted post or a deleted comment, to any depth.

    Every undecided comment points to an ancestor and takes over that
    ancestor's own pointer in each round, so the steps double.  Comments that
    stay undecided form a circle, or hang below one, and are kept.
    """
    rows = checkpoint(_with_hit(comments, "post_id", posts_gone, "gone").select(
        "id", F.col("parent_comment_id").alias("above"), "gone"))
    undecided, before = F.col("above").isNotNull() & ~F.col("gone"), None
    while (left := rows.where(undecided).count()) not in (0, before):
        before = left
        upper = rows.select(F.col("id").alias("above"), F.col("above").alias("_above"),
                            F.col("gone").alias("_gone"))
        moved = rows.where(undecided).join(upper, "above", "left").select(
            "id", F.col("_above").alias("above"), F.coalesce("_gone", F.lit(False)).alias("gone"))
        rows = checkpoint(rows.where(~undecided).unionByName(moved))
    return rows.where("gone").select("id")


def delete_with_references(datasets: DataFrame, columns: DataFrame, listings: DataFrame,
                           posts: DataFrame, comments: DataFrame, dataset_rule: Column,
                           post_rule: Column,
                           checkpoint: Callable[[DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The five tables after deleting the datasets and posts that the rules pick.

    A dataset takes its column descriptions and its listing with it, a post
    its comments and the answers to them.  A post that stays loses its link
    to a deleted dataset or listing.  Links that already pointed at nothing
    stay.  ``checkpoint`` cuts the lineage while comments are followed.
    """
    datasets = datasets.withColumn("outcome", _outcome(F.coalesce(dataset_rule, F.lit(False))))
    datasets_gone = datasets.where(F.col("outcome") == DELETED)
    columns = _with_hit(columns, "dataset_id", datasets_gone, "_gone").withColumn(
        "outcome", _outcome(F.col("_gone"))).drop("_gone")
    listings = _with_hit(listings, "dataset_id", datasets_gone, "_gone").withColumn(
        "outcome", _outcome(F.col("_gone"))).drop("_gone")
    posts = _with_hit(posts, "dataset_id", datasets_gone, "_dataset")
    posts = _with_hit(posts, "listing_id", listings.where(F.col("outcome") == DELETED), "_listing")
    posts = posts.withColumns({
        "outcome": _outcome(F.coalesce(post_rule, F.lit(False)), F.col("_dataset") | F.col("_listing")),
        "dataset_id": F.when(~F.col("_dataset"), F.col("dataset_id")),
        "listing_id": F.when(~F.col("_listing"), F.col("listing_id"))}).drop("_dataset", "_listing")
    gone = deleted_comments(comments, posts.where(F.col("outcome") == DELETED), checkpoint)
    comments = _with_hit(comments, "id", gone, "_gone").withColumn(
        "outcome", _outcome(F.col("_gone"))).drop("_gone")
    return {"catalog_datasets": datasets, "catalog_columns": columns, "listings": listings,
            "forum_posts": posts, "forum_comments": comments}
