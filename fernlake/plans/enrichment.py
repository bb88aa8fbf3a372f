"""Enrichment run: look up pending targets, store documents and extend the key ledger.

A store folder holds ``documents`` (one row per stored document,
partitioned by category) and ``ledger`` (the stored keys).  A run
classifies every target against the ledger and the responses, appends the
completed documents and their keys idempotently, and returns one outcome
row per target.  A rerun over the same targets finds their keys in the
ledger and skips them, so nothing is fetched or stored twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.operators import enrichment as en
from fernlake.operators.polling import rebuild_ledger
from fernlake.sinks.store import insert_ignore, read_store


def run_enrichment(spark: SparkSession, store: str, targets: DataFrame, responses: DataFrame,
                   known: DataFrame | None = None) -> DataFrame:
    """Classify ``targets`` and store the completed documents; return the outcomes.

    ``known`` adds keys recorded elsewhere (an older ledger) to the keys
    found in the store's own ledger and documents.
    """
    ledger = read_store(spark, f"{store}/ledger")
    docs = read_store(spark, f"{store}/documents")
    parts = [df for df in (known, ledger, docs) if df is not None]
    keys = None
    if parts:
        keys = parts[0].select("object_key")
        for p in parts[1:]:
            keys = rebuild_ledger(keys, p)
    # The outcomes are written once and read back, so storing documents and
    # keys does not repeat the lookup join.
    run_id = uuid.uuid4().hex[:12]
    outcome_path = f"{store}/outcomes/run_id={run_id}"
    en.classify(targets, responses, keys).write.mode("overwrite").parquet(outcome_path)
    outcomes = spark.read.parquet(outcome_path)
    completed = outcomes.where(F.col("status") == "completed")
    insert_ignore(spark, f"{store}/documents",
                  completed.select("category", "object_key", "repo_name", "identifier", "body",
                                   "fetched_at"),
                  ["object_key"], partition_by=("category",), batch_unique=True)
    insert_ignore(spark, f"{store}/ledger", completed.select("object_key", "category"),
                  ["object_key"], partition_by=("category",), batch_unique=True)
    return outcomes.select("category", "repo_name", "identifier", "object_key", "status",
                           "reason", "http_status")


def stored_documents(spark: SparkSession, store: str) -> DataFrame | None:
    """The documents stored so far, without load bookkeeping."""
    docs = read_store(spark, f"{store}/documents")
    return None if docs is None else docs.drop("load_id")
