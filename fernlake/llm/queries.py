"""The operators applied to the landed text, page and vector tables with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.llm import (alignment, decontaminate, divergence, language, nearest, pages, pieces, repeats, secrets,
                          shards, simhash, token_counts, toxicity)
from fernlake.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the row belongs to a fold, by a checksum of its key; null keys belong to none."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the three quarters of them that are not held out."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.learn_languages(spark, docs.where(~held_out), "doc_id", "text", "lang", piece_model())
    return language.predict_languages(docs, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of their decoding."""
    return pieces.encoding_digests(read_table(spark, tables, "documents"), "doc_id", "text", piece_model())


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its edit distance."""
    return decontaminate.benchmark_matches(
        read_table(spark, tables, "documents"), "doc_id", "text",
        read_table(spark, tables, "benchmark"), "item_id", "text")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(spark, read_table(spark, tables, "documents"), "doc_id", "text",
                                   shingle_words=3, max_bits=3)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.scan_secrets(read_table(spark, tables, "documents"), "doc_id", "text")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), "doc_id", "text", piece_model())


def toxicity_model(spark: SparkSession, docs: DataFrame, tables: str) -> toxicity.ToxicityModel:
    """A toxicity model learned from the labelled documents that are not held out."""
    labels = read_table(spark, tables, "labels")
    return toxicity.learn_toxicity(spark, docs, "doc_id", "text",
                                   labels.where(~in_fold("doc_id", 3, 1)), "toxic")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, tables, "documents")
    scored = toxicity.predict_toxicity(docs, "doc_id", "text", toxicity_model(spark, docs, tables))
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest.nearest_neighbours(spark, vectors, "vec_id", "embedding",
                                      vectors.where("vec_id % 50 = 0"), neighbours=5)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of every document that repeat passages of earlier ones, and a digest of what is left."""
    left = repeats.remove_repeats(read_table(spark, tables, "documents"), "doc_id", "text", length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(read_table(spark, tables, "pages"), "page_id", "url", "html")


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Distance between the sources of every language, and the words that mark each source."""
    return divergence.source_divergence(spark, read_table(spark, tables, "documents"), "text", "lang", "source")


#: What ``source_differences`` returns, as a DuckDB statement over the landed tables.
SOURCE_DIFFERENCES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
    FROM documents
), words AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), languages AS (
    SELECT lang, count(*)::HUGEINT AS terms, sum(total)::HUGEINT AS size FROM kept GROUP BY lang
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT s.lang, s.source, k.term, k.total, coalesce(c.n, 0)::HUGEINT AS n
    FROM sources s JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) c USING (lang, source, term)
), shares AS (
    SELECT c.lang, c.source, c.term, c.n,
           1 + 1000000000 * (c.n + 5) // (sum(c.n) OVER (PARTITION BY c.lang, c.source)::HUGEINT + 5 * l.terms) AS p,
           1 + 1000000000 * (c.total + 5) // (l.size + 5 * l.terms) AS q
    FROM counts c JOIN languages l USING (lang)
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
               FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL) d
        ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
), marks AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - q)::BIGINT AS value FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (FROM pairs UNION ALL FROM marks) QUALIFY part = 'pair' OR rank <= 50
"""


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return shards.deal_by_size(spark, docs, "doc_id", "text_hash", "size", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return alignment.align_tokenizers(spark, read_table(spark, tables, "documents"), "doc_id", "text",
                                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), piece_model())
