"""Influence in a chat community, from who mentions and answers whom."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: Steps computed by one job, between two written copies of the scores.
STEPS = 8


def people_of(messages: DataFrame) -> DataFrame:
    """The distinct authors of messages."""
    return messages.select(F.col("author.id").alias("author_id")).where(F.col("author_id") != "").distinct()


def person_links(messages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: messages in which one person mentions or answers another.

    A message that both mentions and answers a person counts once.  Unreadable
    mentions, links to oneself and to people who never wrote are left out.
    """
    sent = messages.select("id", F.col("author.id").alias("source"), "mentions",
                           F.col("referenced_message.id").alias("answered")).where(F.col("source") != "")
    mentioned = sent.select("id", "source", F.explode("mentions").alias("item")).select(
        "id", "source", F.get_json_object("item", "$.id").alias("target"))
    authors = sent.select(F.col("id").alias("answered"), F.col("source").alias("target")).distinct()
    answers = sent.select("id", "source", "answered").join(authors, "answered").select("id", "source", "target")
    return (mentioned.unionByName(answers).where(F.col("source") != F.col("target")).distinct()
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))
            .join(people_of(messages).withColumnRenamed("author_id", "target"), "target", "left_semi"))


def influence(people: DataFrame, links: DataFrame, save: Callable[[DataFrame], DataFrame],
              tolerance: float = 0.001) -> DataFrame:
    """PageRank of ``people`` over weighted ``links``, each within ``tolerance`` of its true value.

    ``save`` writes a table to shared storage and returns it read back.

    People without links of their own pass their rank to everyone equally.  That
    only scales all ranks, so the steps leave it out and the scores are scaled to
    a sum of 1 at the end.  Scores start at 1 and only grow: each step gives every
    person 1 plus the shares of those who link to them.
    """
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = save(links.join(total, "source").select(
        F.col("source").alias("author_id"), "target",
        (F.lit(DAMPING) * F.col("weight") / F.col("total")).alias("share")))
    start = save(people.withColumn("score", F.lit(1.0)))
    scores, settled = start, False
    while not settled:
        grown = scores
        for _ in range(STEPS):
            passed = grown.join(shares, "author_id").select(
                F.col("target").alias("author_id"), (F.col("score") * F.col("share")).alias("score"))
            grown = start.unionByName(passed).groupBy("author_id").agg(F.sum("score").alias("score"))
        grown = save(grown)
        growth = grown.join(scores.withColumnRenamed("score", "earlier"), "author_id").agg(
            F.sum(F.col("score") - F.col("earlier")).alias("sum"),
            F.max(1 - F.col("earlier") / F.col("score")).alias("most"), F.max("score").alias("top")).first()
        scores, settled = grown, growth["sum"] is None or _missing(growth) <= tolerance / 2
    everything = scores.agg(F.sum("score").alias("everything"))
    linked = links.groupBy(F.col("target").alias("author_id")).agg(F.count(F.lit(1)).alias("linked_by"))
    return (scores.join(linked, "author_id", "left").join(F.broadcast(everything))
            .select("author_id", F.coalesce("linked_by", F.lit(0)).alias("linked_by"),
                    (F.col("score") / F.col("everything")).alias("influence")))


def _missing(growth) -> float:
    """An upper bound of the share that any score still lacks, from the growth of the last job.

    All scores together lose at least a fixed part of their growth from job to
    job, and no score is below 1.  A score's relative growth also shrinks by at
    least one part in the highest score.  The smaller of both bounds holds.
    """
    left = DAMPING ** STEPS
    return min(growth["sum"] * left / (1 - left), growth["most"] * growth["top"])
