"""Aligns the tokens that two tokenizers give the same text.

Both tokenizers begin a new token at a single space between words, so a
text's alignment is that of its words one after the other, and each task
aligns every distinct word once.

The byte offsets at which the tokens of many words end form two sorted lists.
They are intersected by galloping: each end of the shorter list drives a
search into the longer one that starts at its word, first doubles its steps
and then halves them; all searches advance together.  Common ends cut both
token lists into groups, and the difference between the ranks of two
neighbouring ends is the range of tokens that a token overlaps.

Two tokens are linked where their bytes overlap.  How many texts link a pair
of token ids is counted over the whole corpus.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fernlake.llm.common import map_batches, stored
from fernlake.llm.pieces import MARK, SINGLE_SPACE

#: How a byte-level tokenizer splits a text before it looks for tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 32
#: A task forgets its words beyond so many of their characters.
TABLE_CHARS = 3_000_000
#: Texts whose new words are aligned together.
TOGETHER = 32
#: Most pairs whose counts are sent to every executor.
COMMON_PAIRS = 1 << 19


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of the sorted ``short`` the number of smaller values in the sorted ``long``.

    Each search goes right from its ``start``; the last value of ``long`` is no smaller than any other.
    """
    low, high, step = start.copy(), start.copy(), 1
    behind = np.flatnonzero(long[high] < short)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(long) - 1)
        step *= 2
        behind = behind[long[high[behind]] < short[behind]]
    apart = np.flatnonzero(low < high)
    while len(apart):
        middle = (low[apart] + high[apart]) // 2
        less = long[middle] < short[apart]
        low[apart[less]] = middle[less] + 1
        high[apart[~less]] = middle[~less]
        apart = apart[low[apart] < high[apart]]
    return low


def counted(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``counts`` of them."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


class Aligned(NamedTuple):
    """Alignment of a text: its groups as text and its linked pairs of ids."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


class Tokens:
    """The tokens of many words, one after the other, and the offsets at which they end."""

    def __init__(self, words: list[list[int]], sizes: np.ndarray):
        self.counts = np.array([len(w) for w in words])
        self.ids = np.fromiter(chain.from_iterable(words), np.int64, self.counts.sum())
        self.ends = np.cumsum(sizes[self.ids])
        self.word_ends = np.cumsum(self.counts)

    def overlaps(self, other: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Linked tokens of both, the links of each word, and the tokens of both that a common end closes."""
        ranks = gallop(self.ends, other.ends, np.repeat(other.word_ends - other.counts, self.counts))
        common = other.ends[ranks] == self.ends
        first = np.concatenate([[0], (ranks + common)[:-1]])
        links = ranks - first + 1
        of_word = np.diff(np.cumsum(links)[self.word_ends - 1], prepend=0)
        return np.repeat(np.arange(len(links)), links), counted(first, links), of_word, np.flatnonzero(common), ranks[common]


def byte_level_encoding(rank_file: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from a file of base64 tokens and their ids."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


class WordTable:
    """Alignments of the distinct words that a task has met."""

    def __init__(self, byte_level: tiktoken.Encoding, piece_model: bytes):
        self.first = byte_level
        self.first_bytes = [b""] * (byte_level.max_token_value + 1)
        for token in byte_level.token_byte_values():
            self.first_bytes[byte_level.encode_single_token(token)] = token
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode()
                             for i, p in enumerate(pieces)]
        self.sizes = [np.array([*map(len, own)]) for own in (self.first_bytes, self.second_bytes)]
        #: Each id as text, followed by what stands behind it within a group and at the end of its side.
        self.texts = [f"{i}{after}" for own, marks in ((self.first_bytes, ",|"), (self.second_bytes, ",;"))
                      for i in range(len(own)) for after in marks]
        self.splits = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.known: dict[str, tuple | None] = {}
        self.chars = 0

    def words(self, text: str) -> list[str]:
        if not self.splits:
            return [text]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return SINGLE_SPACE.split(text)
        return text.split(" ")

    def align(self, a: list[list[int]], b: list[list[int]]) -> Iterator[tuple]:
        """What :class:`Aligned` holds, for each word by its two encodings, which stand for the same bytes."""
        a, b = Tokens(a, self.sizes[0]), Tokens(b, self.sizes[1])
        if len(a.ids) <= len(b.ids):
            link_a, link_b, links, last_a, last_b = a.overlaps(b)
        else:
            link_b, link_a, links, last_b, last_a = b.overlaps(a)
        pairs = a.ids[link_a] * PAIR + b.ids[link_b]

        # Groups as text: the A tokens of a group, then its B tokens.
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        texts = np.empty(len(a.ids) + len(b.ids), np.int64)
        for own, last, before, offset in ((a, last_a, last_b + 1 - size_b, 0),
                                          (b, last_b, last_a + 1, 2 * len(self.first_bytes))):
            code = offset + 2 * own.ids
            code[last] += 1
            texts[np.arange(len(code)) + np.repeat(before, np.diff(last, prepend=-1))] = code
        texts = [self.texts[t] for t in texts.tolist()]
        groups = np.diff(np.searchsorted(last_a, a.word_ends), prepend=0)
        at_text = at_pair = 0
        for n_a, n_b, n_groups, n_links in zip(a.counts.tolist(), b.counts.tolist(), groups.tolist(), links.tolist()):
            yield (n_a, n_b, n_groups, "".join(texts[at_text:at_text + n_a + n_b]),
                   pairs[at_pair:at_pair + n_links].tobytes())
            at_text += n_a + n_b
            at_pair += n_links

    def add(self, words: list[str]) -> None:
        """Aligns new words; one that a tokenizer does not give back byte for byte has no alignment."""
        self.known.update(dict.fromkeys(words))
        self.chars += sum(map(len, words))
        spaced = [" " + w for w in words]
        first = [*map(self.first.encode_ordinary, spaced)]
        second = self.second.encode(words, num_threads=1)
        a_bytes, b_bytes = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        whole = [(word, a, b) for word, text, a, b in zip(words, spaced, first, second)
                 if b"".join(map(a_bytes, a)) == text.encode() == b"".join(map(b_bytes, b))]
        if whole:
            words, first, second = zip(*whole)
            self.known.update(zip(words, self.align(first, second)))

    def align_texts(self, texts: list[str]) -> Iterator[Aligned]:
        """Alignment of each whole text; empty where a tokenizer does not give the text back."""
        for at in range(0, len(texts), TOGETHER):
            if self.chars > TABLE_CHARS:
                self.known.clear()
                self.chars = 0
            cut = [self.words(text) if text else [] for text in texts[at:at + TOGETHER]]
            new = set().union(*cut) - self.known.keys()
            if new:
                self.add(list(new))
            for words in cut:
                own = [*map(self.known.__getitem__, words)]
                if not own or None in own:
                    yield Aligned(0, 0, 0, "", b"")
                else:
                    n_a, n_b, n_groups, groups, pairs = zip(*own)
                    yield Aligned(sum(n_a), sum(n_b), sum(n_groups), "".join(groups)[:-1], b"".join(pairs))


def aligned_texts(df: DataFrame, key: str, text: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """Alignment of every whole text: ``(key, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times)``.

    ``pairs`` are the linked pairs of ids, each once, and ``times`` how often
    the text links them.
    """
    byte_level, piece_model = byte_level_encoding(byte_level_file), Path(piece_file).read_bytes()

    def align_batches():
        table = WordTable(byte_level, piece_model)

        def apply(batch: pa.RecordBatch) -> dict:
            out = {c: [] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
            pairs, times = [], []
            for own in table.align_texts([t or "" for t in batch.column("text").to_pylist()]):
                linked, often = np.unique(np.frombuffer(own.pairs, np.int64), return_counts=True)
                pairs.append(linked)
                times.append(often)
                for name in ("n_a", "n_b", "n_groups"):
                    out[name].append(getattr(own, name))
                out["n_links"].append(len(own.pairs) // 8)
                out["groups_sha256"].append(hashlib.sha256(own.groups.encode()).hexdigest() if own.groups else "")
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            return {"key": batch.column("key"), **out,
                    "pairs": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs))),
                    "times": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times).astype(np.int64)))}
        return apply

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, pairs array<long>, times array<long>")
    return map_batches(rows, schema, align_batches)


def pair_counts(links: DataFrame) -> DataFrame:
    """``(pair, texts, best)``: how many texts link a pair, and whether none of its first id is linked by more.

    Vocabularies bound how many pairs share a first id.
    """
    of_first = Window.partitionBy(F.expr(f"pair div {PAIR}"))
    return (links.groupBy("pair").agg(F.count("*").alias("texts"))
            .withColumn("best", F.col("texts") == F.max("texts").over(of_first)))


def least_common(counts: DataFrame, most: int) -> int:
    """The least power of two of texts that at most ``most`` pairs reach."""
    power = F.length(F.bin("texts")) - 1
    least = 0
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            return 1 << row["power"] + 1
        least = row["power"]
    return 1 << least


def align_tokenizers(spark: SparkSession, df: DataFrame, key: str, text: str, byte_level_file: str, piece_file: str,
                     common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the byte-level tokens (A) and the pieces (B) of every whole text match.

    Returns ``(key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``, one row per input row: tokens of both kinds, groups
    between common ends, links between overlapping tokens, links whose pair
    is the most common of its A id, the summed counts of all links, and a
    digest of the groups' ids.  The count of a pair is the number of texts
    that link it.

    A text that is null or empty, or that a tokenizer does not give back byte
    for byte, has no tokens: its numbers are 0 and its digest is empty.
    Repeated rows count each time.

    The counts of the most common pairs, at most ``common_pairs``, are
    broadcast; links of rarer ones meet their counts in a shuffle, where no
    pair is frequent enough to weigh on one task.
    """
    aligned = stored(spark, aligned_texts(df, key, text, byte_level_file, piece_file)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored(spark, pair_counts(links), "pair-counts")
    least = least_common(counts, common_pairs)
    common = F.broadcast(counts.where(F.col("texts") >= least))
    counted = links.join(common, "pair")
    if least > 1:
        counted = counted.unionByName(links.join(common, "pair", "left_anti")
                                      .join(counts.where(F.col("texts") < least), "pair"))
    sums = counted.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
