"""How the sources of a language differ in their words.

Terms are counted by single-pass in-memory indexing.  Each task counts the
postings of its documents in memory; when the memory for them is full they
leave as a run sorted by term, and counting starts afresh.  Runs are dealt to
shards by a hash of the term and merged there in term order, so a task holds
one term at a time however common it is.

Terms that enough documents hold are compared between sources by their
smoothed shares.  Two sources differ by a base amount for every term that
neither holds; the terms that one of them holds are streamed past in blocks
and correct that base.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fernlake.llm.common import stored

#: Lower-cases A-Z and turns every other ASCII character into a space; bytes of longer characters stay.
TERM_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Most postings of a run; each stems from two bytes of text at least, a letter and what parts it from the next term.
RUN_POSTINGS = 10_000_000
#: Postings that leave a task at once.
BATCH = 50_000
#: Shares are whole numbers of billionths.
SCALE = 1_000_000_000
#: Kept postings in a block of terms, and shares compared at once.
BLOCK_POSTINGS, CELLS = 1 << 16, 1 << 20

RUN = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64()),
                 ("docs", pa.int64())])
FREQUENCY = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64()),
                       ("total", pa.int64()), ("first", pa.int64())])


def sorted_run(texts: pa.Table) -> Iterator[pa.RecordBatch]:
    """All postings of a full memory in order of term, language and source."""
    lang, source = (texts[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    _, offsets, data = texts["text"].cast(pa.large_binary()).combine_chunks().buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    words = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), offsets, plain))
    found = words.flatten().dictionary_encode()
    terms = found.dictionary
    by_term, by_group = pc.sort_indices(terms).to_numpy(), np.argsort(group, kind="stable")
    rank, place = np.empty(len(terms), np.int64), np.empty(len(group), np.int64)
    rank[by_term], place[by_group] = np.arange(len(terms)), np.arange(len(group))

    # One number for each word: its term, then its text, where texts of one source stand together.
    pairs = rank[found.indices.to_numpy()] * len(group) + place[pc.list_parent_indices(words).to_numpy()]
    pairs, counts = np.unique(pairs, return_counts=True)
    term, group = by_term[pairs // max(1, len(group))], group[by_group][pairs % max(1, len(group))]
    at = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(group) != 0)])[:len(pairs)])
    docs = np.diff(np.append(at, len(pairs)))
    postings = pa.table([lang.dictionary.take(pa.array(group[at] // max(1, len(source.dictionary)))),
                         terms.take(pa.array(term[at])).cast(pa.string()),
                         source.dictionary.take(pa.array(group[at] % max(1, len(source.dictionary)))),
                         pa.array(np.add.reduceat(counts, at) if len(at) else docs), pa.array(docs)],
                        names=RUN.names).cast(RUN)
    yield from postings.filter(pc.not_equal(postings["term"], "")).to_batches(max_chunksize=BATCH)


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings ``(lang, term, source, n, docs)`` of all texts, as runs that fit in memory."""
    held, size, most = [], 0, 2 * RUN_POSTINGS
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if size > most:
                yield from sorted_run(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield from sorted_run(pa.Table.from_batches(held))


def starts(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Where sorted rows begin a new group of equal ``columns``."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for column in columns:
        values = rows[column].combine_chunks()
        new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def merge_runs(least_documents: int):
    """Merges postings that arrive in term order into the frequencies of the terms that are kept.

    Returns a row for each source that holds the term: ``n`` there, ``total``
    in the language, and ``first``, which is 1 on one of the term's rows.
    """
    key = ["lang", "term"]

    def merged(rows: pa.Table) -> pa.Table:
        """One posting for each source of a term."""
        at = starts(rows, [*key, "source"])
        sums = [pa.array(np.add.reduceat(rows[c].to_numpy(), at)) for c in ("n", "docs")]
        return pa.table([*rows.select([*key, "source"]).take(pa.array(at)).columns, *sums], schema=RUN)

    def kept(rows: pa.Table) -> pa.Table:
        """Frequencies of terms whose postings are all here."""
        if not len(rows):
            return FREQUENCY.empty_table()
        at = starts(rows, key)
        sizes = np.diff(np.append(at, len(rows)))
        total, docs = (np.repeat(np.add.reduceat(rows[c].to_numpy(), at), sizes) for c in ("n", "docs"))
        first = np.zeros(len(rows), np.int64)
        first[at] = 1
        out = pa.table([*rows.drop_columns("docs").columns, pa.array(total), pa.array(first)], schema=FREQUENCY)
        return out.filter(pa.array(docs >= least_documents))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = RUN.empty_table()
        for batch in batches:
            if batch.num_rows:
                rows = merged(pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(RUN)]))
                # The last term may go on in the next batch; one posting for each of its sources waits for it.
                last = int(starts(rows, key)[-1])
                rest = rows[last:]
                yield from kept(rows[:last]).to_batches()
        yield from kept(rest).to_batches()

    return merge


def term_frequencies(spark: SparkSession, texts: DataFrame, least_documents: int) -> DataFrame:
    """Frequencies of the terms that at least ``least_documents`` texts of their language hold."""
    runs = texts.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        index_blocks, "lang string, term string, source string, n long, docs long")
    merged = (runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
              .mapInArrow(merge_runs(least_documents),
                          "lang string, term string, source string, n long, total long, first long"))
    return stored(spark, merged, "term-frequencies")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1; decimals keep large counts exact."""
    parts = (F.lit(SCALE).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")).cast("decimal(38,0)")
    whole = (total + 5 * terms).cast("decimal(38,0)")
    return F.call_function("div", parts, whole) + 1


def pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms of each block add to the base difference of every two sources.

    A row holds a language, the base share of each of its sources, and for
    each term of a block the numbers and shares of the sources that hold it.
    """
    for batch in batches:
        for lang, base, terms in zip(*(batch.column(c).to_pylist() for c in ("lang", "bases", "terms"))):
            base = np.array(base)
            apart = np.abs(base[:, None] - base)
            added = np.zeros_like(apart)
            at_once = max(1, CELLS // len(base))
            for at in range(0, len(terms), at_once):
                part = terms[at:at + at_once]
                shares, held = np.tile(base, (len(part), 1)), np.zeros((len(part), len(base)), bool)
                row = np.repeat(np.arange(len(part)), [len(t) for t in part])
                column = np.array([s["number"] for t in part for s in t])
                shares[row, column] = [s["share"] for t in part for s in t]
                held[row, column] = True
                for a in range(len(base)):
                    own = held[:, a]
                    # A term that both hold counts once, at the first of them.
                    counts = ~held[own]
                    counts[:, a + 1:] = True
                    change = np.abs(shares[own, a, None] - shares[own]) - apart[a]
                    added[a] += (change * counts).sum(axis=0)
            a, b = np.nonzero(added)
            yield pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "added": added[a, b]})


def source_divergence(spark: SparkSession, texts: DataFrame, text: str, lang: str, source: str,
                      least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distance between all sources of each language, and the terms that mark each source.

    Returns ``(lang, source, part, item, value, rank)``.  Rows with ``part``
    ``pair`` give the summed difference of term shares to another source
    (``item``) of the language; rows with ``part`` ``term`` the terms whose
    share in the source exceeds that in the language most, at most
    ``top_terms`` of them.  Values are in billionths; the largest has rank 1,
    and equal ones follow their items.

    Nulls count as empty strings.  A source without terms is compared like
    any other; a language without kept terms has differences of 0, an empty
    table no rows.  Every two sources of a language make a row, and a task
    holds a number for each of these pairs.
    """
    texts = texts.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                           for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    found = term_frequencies(spark, texts, least_documents)

    sizes = found.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.sum("first").alias("terms"),
                                                F.count("*").alias("postings"))
    of_language = Window.partitionBy("lang")
    groups = (texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
              .fillna(0, ["size", "terms", "postings"])
              .withColumns({"lang_size": F.sum("size").over(of_language), "terms": F.sum("terms").over(of_language),
                            "postings": F.sum("postings").over(of_language),
                            "number": F.row_number().over(of_language.orderBy("source")) - 1}))
    # Without kept terms there is no share; its value then never counts.
    groups = stored(spark, groups.withColumn(
        "base", F.when(F.col("terms") > 0, share(F.lit(0), F.col("size"), F.col("terms"))).otherwise(0)), "sources")
    shares = found.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("size"), F.col("terms")))

    usual = share(F.col("total"), F.col("lang_size"), F.col("terms"))
    marks = (shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                           (F.col("share") - usual).alias("value")).where("value > 0"))

    blocks = F.ceil(F.col("postings") / BLOCK_POSTINGS)
    bases = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("number", "base")))["base"].alias("bases"))
    added = (shares.groupBy("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term")
             .agg(F.collect_list(F.struct("number", "share")).alias("held"))
             .groupBy("lang", "block").agg(F.collect_list("held").alias("terms")).join(bases, "lang")
             .select("lang", "bases", "terms")
             .mapInArrow(pair_corrections, "lang string, a long, b long, added long"))
    both_ways = added.unionByName(added.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "added"))
    added = both_ways.groupBy("lang", "a", "b").agg(F.sum("added").alias("added"))
    one, other = groups.alias("one"), groups.alias("other")
    pairs = (one.join(other, (F.col("one.lang") == F.col("other.lang")) & (F.col("one.number") != F.col("other.number")))
             .select("one.lang", "one.source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.col("one.number").alias("a"), F.col("other.number").alias("b"),
                     (F.abs(F.col("one.base") - F.col("other.base")) * F.col("one.terms")).alias("value"))
             .join(added, ["lang", "a", "b"], "left")
             .select("lang", "source", "part", "item", (F.col("value") + F.coalesce("added", F.lit(0))).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return (pairs.select("*", rank)
            .unionByName(marks.select("*", rank).where(F.col("rank") <= top_terms)))
