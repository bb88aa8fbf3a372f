"""Glossary terms: backfill from dataset objects, conflicts, link checks and deletion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fernlake.operators.dedup import dedup_first


def candidates(datasets: DataFrame) -> DataFrame:
    """One candidate term per entry of each dataset's term-to-definition JSON object.

    Null or unparseable JSON, or JSON that is not an object, gives none.
    """
    entries = F.from_json(F.col("glossary_json"), "map<string,string>")
    return (datasets.select(F.col("id").alias("dataset_id"), "domain", entries.alias("_m"))
            .select("dataset_id", "domain", F.explode("_m").alias("term", "definition")))


def explode_glossary(datasets: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored terms plus backfilled candidates; stored pairs and the lowest dataset id win."""
    stored = dedup_first(terms, ["domain", "term"], [F.col("id").asc()]).select(
        "domain", "term", "definition", F.lit("stored").alias("origin"),
        F.lit(None).cast("string").alias("dataset_id"))
    fresh = (candidates(datasets)
             .join(terms.select("domain", "term"), ["domain", "term"], "left_anti"))
    backfill = dedup_first(fresh, ["domain", "term"], [F.col("dataset_id").asc()]).select(
        "domain", "term", "definition", F.lit("backfill").alias("origin"), "dataset_id")
    return stored.unionByName(backfill)


def glossary_conflicts(datasets: DataFrame, terms: DataFrame) -> DataFrame:
    """Candidates repeating another candidate ('duplicate') or a stored term ('existing')."""
    cand = candidates(datasets).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("domain", "term")))
    dup = cand.where(F.col("_n") > 1).select("dataset_id", "domain", "term",
                                            F.lit("duplicate").alias("reason"))
    existing = (cand.join(terms.select("domain", "term").distinct(), ["domain", "term"],
                          "left_semi")
                .select("dataset_id", "domain", "term", F.lit("existing").alias("reason")))
    return dup.unionByName(existing).distinct()


def check_related_terms(terms: DataFrame) -> DataFrame:
    """Failing related-term links: duplicate, self, unknown or other_domain (first rule wins)."""
    links = terms.select(F.col("id").alias("term_id"), F.col("domain").alias("_domain"),
                         F.posexplode("related_terms").alias("position", "related_id"))
    first_pos = Window.partitionBy("term_id", "related_id").orderBy("position")
    links = links.withColumn("_first", F.row_number().over(first_pos) == 1)
    targets = terms.select(F.col("id").alias("related_id"),
                           F.col("domain").alias("_tdomain")).dropDuplicates(["related_id"])
    j = links.join(targets, "related_id", "left")
    issue = (F.when(~F.col("_first"), F.lit("duplicate"))
             .when(F.col("related_id") == F.col("term_id"), F.lit("self"))
             .when(F.col("_tdomain").isNull(), F.lit("unknown"))
             .when(F.col("_tdomain") != F.col("_domain"), F.lit("other_domain")))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("term_id", F.col("position").cast("int").alias("position"), "related_id",
                    "issue"))


def delete_terms(terms: DataFrame, ids: Sequence[str], updated_at: str) -> DataFrame:
    """Remove terms ``ids`` and every link to them; only rows whose links changed are touched.

    A touched row gets ``updated_at``; order and repeats of the other links
    are kept and a null link list stays null.
    """
    ids = list(ids)
    gone = F.array(*[F.lit(i) for i in ids])
    kept = F.filter("related_terms", lambda x: ~F.array_contains(gone, x) | x.isNull())
    rest = terms.where(~F.col("id").isin(*ids))
    touched = F.coalesce(F.size("related_terms") != F.size(kept), F.lit(False))
    return rest.select(
        "id", "domain", "term", "definition", kept.alias("related_terms"),
        touched.alias("touched"), "created_at",
        F.when(touched, F.lit(updated_at)).otherwise(F.col("updated_at")).alias("updated_at"))
