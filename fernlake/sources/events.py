"""Event envelopes: validation, reject reasons and the parsed payload.

An envelope needs ``id, type, actor.id, actor.login, repo.id, repo.name``
and a parseable ``created_at``; ``org`` is optional but must carry both id
and login when present; the payload, when present, must be a JSON object.
The payload is parsed once into a VARIANT (``payload_v``) that every typed
flattener reads, so no event is parsed twice.  An event whose payload is too
large for a VARIANT stays valid; its typed rows lack the payload's fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fernlake.functions.times import parse_instant

REJECT_REASONS = ("missing_id", "missing_type", "missing_actor", "missing_repo",
                  "bad_org", "bad_time", "bad_json")

# Rank of a feed when copies of one event tie on ingestion time: archive first.
SOURCE_RANK = {"gharchive": 0, "rest_api": 1}


def source_rank(source: Column) -> Column:
    expr = F.lit(len(SOURCE_RANK))
    for name, rank in sorted(SOURCE_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(source == name, F.lit(rank)).otherwise(expr)
    return expr


#: A VARIANT holds at most 128 MB; texts from this size on may be too large for one.
LARGE_PAYLOAD = 16 << 20


def _payload_is_object(text: Column, parsed: Column) -> Column:
    """Whether the payload is one JSON object; one too large for a VARIANT is only read through.

    A text that parses is an object when it opens with a brace; JSON allows only these four blanks before it.
    """
    opens = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    large = (F.octet_length(text) >= LARGE_PAYLOAD) & F.ltrim(text).startswith("{") & one_value
    return F.coalesce(F.when(parsed.isNotNull(), opens), large, F.lit(False))


def stage_envelopes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the envelope struct, parse time and payload, and name the first failed rule.

    Output keeps ``payload_v`` (VARIANT) and ``created_raw`` (original text)
    for later steps, next to the columns of :func:`parse_event_envelope`;
    columns named in ``keep`` pass through unchanged.
    """
    created = parse_instant(F.col("created_at"))
    payload_v = F.try_parse_json(F.col("payload"))
    bad_org = F.col("org").isNotNull() & (F.col("org.id").isNull() | F.col("org.login").isNull())
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("type").isNull(), F.lit("missing_type"))
        .when(F.col("actor").isNull() | F.col("actor.id").isNull() | F.col("actor.login").isNull(),
              F.lit("missing_actor"))
        .when(F.col("repo").isNull() | F.col("repo.id").isNull() | F.col("repo.name").isNull(),
              F.lit("missing_repo"))
        .when(bad_org, F.lit("bad_org"))
        .when(F.col("created_ts").isNull(), F.lit("bad_time"))
        .when(F.col("payload").isNotNull() & ~_payload_is_object(F.col("payload"), F.col("payload_v")),
              F.lit("bad_json"))
    )
    return (
        raw.select(
            "id", "type",
            F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("actor_login"),
            F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"),
            F.col("org.id").alias("org_id"), F.col("org.login").alias("org_login"),
            F.coalesce(F.col("payload"), F.lit("{}")).alias("payload_text"),
            F.coalesce(F.col("public"), F.lit(True)).alias("public"),
            created.alias("created_ts"), F.col("created_at").alias("created_raw"),
            "source", "ingested_at", "actor", "repo", "org", "payload",
            payload_v.alias("payload_v"), *keep,
        )
        .withColumn("reject_reason", reason)
        .withColumn("valid", F.col("reject_reason").isNull())
    )


def parse_event_envelope(raw: DataFrame) -> DataFrame:
    """One row per raw event with ``valid`` and the first failed rule as ``reject_reason``."""
    staged = stage_envelopes(raw)
    return staged.select(
        "id", "type", "actor_id", "actor_login", "repo_id", "repo_name", "org_id", "org_login",
        F.col("payload_text").alias("payload"), "public",
        F.col("created_ts").alias("created_at"), "source", "ingested_at", "valid", "reject_reason")


def reject_counts(raw: DataFrame) -> DataFrame:
    """Rejected envelopes per reason."""
    return (stage_envelopes(raw).where(~F.col("valid"))
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejects")))


def valid_events(raw: DataFrame) -> DataFrame:
    """Valid envelopes with the parsed payload, ready for routing."""
    return stage_envelopes(raw).where(F.col("valid")).drop("actor", "repo", "org", "payload")
