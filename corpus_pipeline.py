"""From raw documents to token ids: the filters and the encoding of a training corpus.

Each stage takes the documents that the one before it kept.  The filters
return the columns of ``documents``; the last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fernlake.llm import decontaminate, pieces, queries, secrets, simhash, toxicity
from fernlake.llm.common import stored
from fernlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, "text", queries.toxicity_model(spark, docs, tables))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    return simhash.one_per_group(spark, docs, "doc_id", "text", shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a benchmark item."""
    return decontaminate.without_benchmark(docs, "text", read_table(spark, tables, "benchmark"), "text")


def blank_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets replaced; ``n_chars`` follows the new text."""
    return secrets.redact_secrets(docs, "text", "n_chars")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return pieces.encode_texts(docs, "doc_id", "text", queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order over the landed documents, each written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
