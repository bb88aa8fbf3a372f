"""Finds benchmark passages in documents, allowing small edits.

An item of ``n`` characters may differ from its copy by ``error_rate * n``
edits.  Cut into one piece more than that, at least one piece survives
unedited (the pigeonhole principle), so exact piece hits, found in one pass
over the text, lead to every copy.  Around each hit, Myers' bit-parallel
algorithm computes the true edit distance.

The benchmark is the stated query set: its items go through the documents in
blocks of bounded size, so no step holds an unbounded benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fernlake.llm.common import key_and_text, map_batches

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
#: Shorter items (a word, a number) say nothing about their origin; they are searched only on demand.
SHORTEST_ITEM = 20


def folded(text: str | None) -> str:
    """Lower case with each run of white space as one space: the form that is compared."""
    return " ".join((text or "").lower().split())


def best_distance(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (Myers' bit vectors)."""
    letters = defaultdict(int)
    for i, c in enumerate(item):
        letters[c] |= 1 << i
    mask, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = mask, 0, len(item)
    best = distance
    for c in text:
        eq = letters.get(c, 0)
        cross = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | (~(cross | plus) & mask), plus & cross
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            best = min(best, distance)
        up, down = (up << 1) & mask, (down << 1) & mask
        vertical = eq | minus
        plus, minus = down | (~(vertical | up) & mask), up & vertical
    return best


class ItemIndex:
    """Pieces of one block of items, and the search of a text for the items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.texts = [t for _, t in items]
        self.budget = [int(error_rate * len(t)) for t in self.texts]
        self.pieces = ahocorasick.Automaton()
        places = defaultdict(list)
        for number, (text, budget) in enumerate(zip(self.texts, self.budget)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places[text[start:end]].append((number, end))
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Edit distance of each item (by number) that ``text`` holds within its budget."""
        hits = defaultdict(set)
        for end, where in self.pieces.iter(text):
            for number, offset in where:
                hits[number].add(end + 1 - offset)
        found = {}
        for number, starts in hits.items():
            item, budget = self.texts[number], self.budget[number]
            if item in text:
                found[number] = 0
                continue
            best, covered = budget + 1, -1
            ordered = sorted(starts)
            for i, start in enumerate(ordered):
                if start <= covered:
                    continue
                # Hits whose windows overlap are verified in one stretch of text.
                end = start
                while i + 1 < len(ordered) and ordered[i + 1] <= end + len(item):
                    i += 1
                    end = ordered[i]
                covered = end
                window = text[max(0, start - budget):end + len(item) + budget]
                best = min(best, best_distance(item, window))
            if best <= budget:
                found[number] = best
        return found


def unsearched_items(benchmark: DataFrame, key: str, text: str, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """``(key, text)`` of the items that a search leaves out because they are shorter than ``shortest`` or null."""
    size = F.length(F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " ")))
    return benchmark.where(F.coalesce(size, F.lit(0)) < F.lit(max(shortest, 1))).select(key, text)


def item_blocks(benchmark: DataFrame, key: str, text: str, shortest: int):
    """Items in blocks of at most ``BLOCK_CHARS`` characters (or one longer item)."""
    block, size = [], 0
    for number, raw in benchmark.select(key, text).toLocalIterator():
        item = folded(raw)
        if len(item) < max(shortest, 1):
            continue
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((number, item))
        size += len(item)
    if block:
        yield block


def benchmark_matches(df: DataFrame, key: str, text: str, benchmark: DataFrame, item_key: str,
                      item_text: str, error_rate: float = 0.08, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """Every benchmark item that a text holds, exactly or within the error budget.

    Returns ``(key, item_id, distance)``, one row per text row and item row
    that match; texts without a match give none.  Letter case and white space
    do not count as edits.  Null and empty texts match nothing.  Items shorter
    than ``shortest`` characters are left out; :func:`unsearched_items` names
    them, and with a ``shortest`` of 1 every item is searched.
    """
    rows = key_and_text(df, key, text)
    item_type = benchmark.schema[item_key].dataType.simpleString()
    schema = f"key {rows.schema['key'].dataType.simpleString()}, item_id {item_type}, distance int"

    def search(items):
        def start():
            index = ItemIndex(items, error_rate)

            def apply(batch: pa.RecordBatch) -> dict:
                out = {"key": [], "item_id": [], "distance": []}
                for k, t in zip(*(c.to_pylist() for c in batch.columns)):
                    for number, distance in index.search(folded(t)).items():
                        out["key"].append(k)
                        out["item_id"].append(items[number][0])
                        out["distance"].append(distance)
                return out
            return apply
        return map_batches(rows, schema, start)

    found = [search(items) for items in item_blocks(benchmark, item_key, item_text, shortest)]
    if not found:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    return reduce(DataFrame.union, found).withColumnRenamed("key", key)


def without_benchmark(df: DataFrame, text: str, benchmark: DataFrame, item_text: str,
                      error_rate: float = 0.08, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """The rows of ``df`` whose text holds no benchmark item; all columns stay as they are.

    Items shorter than ``shortest`` characters are left out, as in :func:`benchmark_matches`.
    """
    kept = df
    numbered = benchmark.select(F.lit(0).alias("number"), F.col(item_text).alias("item"))
    at = df.columns.index(text)

    for items in item_blocks(numbered, "number", "item", shortest):
        def clean(batches, items=items):
            index = ItemIndex(items, error_rate)
            for batch in batches:
                keep = [not index.search(folded(t)) for t in batch.column(at).to_pylist()]
                yield batch.filter(pa.array(keep, pa.bool_()))
        kept = kept.mapInArrow(clean, df.schema)
    return kept
