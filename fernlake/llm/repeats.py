"""Removes passages that an earlier document already holds, byte for byte.

The aim is the depth-limited suffix order: all suffixes sorted by their first
``length`` bytes, where equal groups are exactly the repeated windows.  It is
built by radix passes from the most significant digit on, and each pass sends
on only the groups that can still repeat:

1. The first digit of a window is its anchor, the smallest hash among its
   16-byte pieces.  Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a whole run of windows travels as one number.
   Anchors that occur in one document only are done.
2. Runs with a repeated anchor are sent as text, each distinct one once per
   block of documents, and their windows are sorted to full depth.
3. An anchor may stand in very many different runs, as a phrase shorter than a
   window does.  Its windows are dealt out by their own hash instead, so equal
   ones still meet but no task holds them all.

Documents are dealt into blocks of bounded size by hash, and anchors into
buckets.  Within a block repeats are settled on the spot, so however often a
passage occurs, a bucket sees it at most once per block.  Windows are compared
by a 64-bit hash within a bucket.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and aimed-at bytes behind a bucket.
BLOCK_BYTES = 8 << 20
PIECE = 16
#: Runs of one anchor that may meet in one bucket, about (1 KB each), and those of a block that go uncounted.
LARGE_RUNS, UNCOUNTED = 20_000, 16
#: Window starts that are hashed at once.
SEGMENT = 1 << 20
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
NO_KEY = np.iinfo(np.int64).max


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(31)
    x *= ODD[3]
    x ^= x >> np.uint64(29)
    return x


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on."""
    words, size = _words(data), len(data) - length + 1
    total = np.zeros(size, np.uint64)
    for number, at in enumerate([*range(0, length - 7, 8), length - 8]):
        part = words[at:at + size] * ODD[number % len(ODD)]
        total = (total ^ (part ^ (part >> np.uint64(32)))) * ODD[2]
    return _mixed(total)


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Smallest hash among the pieces of the window at every start."""
    words = _words(data)
    least = _mixed(words[:-8] * ODD[0] ^ (words[8:] * ODD[1] >> np.uint64(7)))
    wide, span = length - PIECE + 1, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = wide - span
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def windows_of(runs: bytes, sizes: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every window of the joined runs, in order."""
    if not len(sizes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    windows = sizes - length + 1
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows)
    starts += np.arange(len(starts))
    return window_hashes(np.frombuffer(runs, np.uint8), length)[starts], np.repeat(places, windows)


def packed(repeated: np.ndarray, large: np.ndarray) -> bytes:
    """Both flags of a bucket's anchors as bits; the second ones only if any is set."""
    return np.packbits(repeated).tobytes() + (np.packbits(large).tobytes() if large.any() else b"")


class Block:
    """The texts of one block in key order, and their runs of windows with one anchor."""

    def __init__(self, texts: pa.Table, length: int, buckets: int):
        self.length, self.buckets = length, buckets
        keys = texts.column("place").to_numpy()
        order = np.lexsort((texts.column("tie").to_numpy(), keys))
        self.table, self.keys = texts.take(pa.array(order)), keys[order]
        column = self.table.column("text").combine_chunks().cast(pa.large_binary())
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8)
        self.offsets = ends - ends[0]
        self._find_runs()

    def _find_runs(self) -> None:
        last = np.repeat(self.offsets[1:] - self.length, np.diff(self.offsets))
        found = [np.empty((0, 3), np.int64)]
        values = [np.empty(0, np.uint64)]
        for at in range(0, len(self.data) - self.length + 1, SEGMENT):
            part = self.data[at:at + SEGMENT + self.length - 1]
            anchor = anchors(part, self.length)
            starts = np.flatnonzero(last[at:at + len(anchor)] >= np.arange(at, at + len(anchor)))
            if not len(starts):
                continue
            anchor = anchor[starts]
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1])
                                                 | (np.diff(starts) > 1)]))
            sizes = np.diff(np.append(new, len(starts)))
            begin = starts[new] + at
            found.append(np.stack([begin, sizes, np.searchsorted(self.offsets, begin, "right") - 1], axis=1))
            values.append(anchor[new])
        self.start, self.size, self.text = np.concatenate(found).T
        self.anchor = np.concatenate(values)
        self.distinct, self.which, self.runs = np.unique(self.anchor, return_inverse=True, return_counts=True)
        self.bucket = (self.distinct * ODD[4] >> np.uint64(32)).astype(np.int64) % self.buckets

    def local(self) -> np.ndarray:
        """Which distinct anchors occur under two keys of this block."""
        own = self.keys[self.text]
        least = np.full(len(self.distinct), NO_KEY)
        most = np.full(len(self.distinct), np.iinfo(np.int64).min)
        np.minimum.at(least, self.which, own)
        np.maximum.at(most, self.which, own)
        return least < most

    def by_bucket(self):
        """Numbers of the distinct anchors of each bucket."""
        order = np.argsort(self.bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(self.bucket[order])) + 1
        return [(int(self.bucket[n[0]]), n) for n in np.split(order, cuts) if len(n)]

    def counted(self, numbers: np.ndarray) -> bytes:
        """Position and number of runs of those anchors that have more than ``UNCOUNTED``."""
        runs = self.runs[numbers]
        many = np.flatnonzero(runs > UNCOUNTED)
        return np.stack([many, runs[many]]).astype(np.int64).tobytes()

    def repeated(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Whether each distinct anchor is repeated and is large, from the answer bits of each bucket."""
        out = np.zeros((2, len(self.distinct)), bool)
        for bucket, numbers in self.by_bucket():
            bits, size = np.frombuffer(answers[bucket], np.uint8), -(-len(numbers) // 8)
            out[0, numbers] = np.unpackbits(bits[:size], count=len(numbers))
            if len(bits) > size:
                out[1, numbers] = np.unpackbits(bits[size:], count=len(numbers))
        return out[0], out[1]

    def distinct_runs(self, repeated: np.ndarray):
        """Runs with a repeated anchor, and for each the number of its first equal run.

        Texts come in key order, so the first of equal runs has the smallest key.
        """
        runs = np.flatnonzero(repeated[self.which])
        raw, seen = self.data.tobytes(), {}
        more = self.length - 1
        first = [seen.setdefault(raw[a:a + n + more], r) for r, a, n in
                 zip(runs.tolist(), self.start[runs].tolist(), self.size[runs].tolist())]
        return runs, np.array(first, np.int64), seen

    def covered(self, runs: np.ndarray, first: np.ndarray, flags: np.ndarray, flags_at: np.ndarray) -> np.ndarray:
        """Bytes covered by windows of ``runs`` that an earlier key holds.

        These are all windows of a run whose first equal run has a smaller
        key, and else those flagged; a run's flags begin at ``flags_at``.
        """
        begins = np.zeros(len(self.data), bool)
        earlier = self.keys[self.text[first]] < self.keys[self.text[runs]]
        ends = np.cumsum(self.size[runs])
        for part in np.split(np.arange(len(runs)), np.searchsorted(ends, np.arange(SEGMENT, len(self.data), SEGMENT))):
            size = self.size[runs[part]]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            known = np.repeat(earlier[part], size)
            hit = known.copy()
            hit[~known] = flags[(np.repeat(flags_at[first[part]], size) + within)[~known]]
            begins[(np.repeat(self.start[runs[part]], size) + within)[hit]] = True
        count = np.cumsum(begins)
        count[self.length:] -= count[:-self.length].copy()
        return count > 0

    def large_windows(self, seen: dict[bytes, int], large: np.ndarray) -> LargeWindows:
        """Takes the runs with a large anchor out of ``seen`` and returns their windows."""
        runs = [item for item, far in zip(seen.items(), large[self.which[members_of(seen)]].tolist()) if far]
        for run, _ in runs:
            del seen[run]
        members = np.array([r for _, r in runs], np.int64)
        hashes, places = windows_of(b"".join(run for run, _ in runs), self.size[members] + self.length - 1,
                                    self.keys[self.text[members]], self.length)
        distinct, which = np.unique(hashes, return_inverse=True)
        least = np.full(len(distinct), NO_KEY)
        np.minimum.at(least, which, places)
        bucket = (distinct * ODD[5] >> np.uint64(32)).astype(np.int64) % self.buckets
        return LargeWindows(members, which, places, distinct, least, bucket)


def members_of(seen: dict[bytes, int]) -> np.ndarray:
    """Numbers of the distinct runs, in order."""
    return np.fromiter(seen.values(), np.int64, len(seen))


@dataclass
class LargeWindows:
    """Windows of the runs ``members``, in order, and the distinct ones among them with their smallest key."""

    members: np.ndarray
    which: np.ndarray
    places: np.ndarray
    distinct: np.ndarray
    least: np.ndarray
    bucket: np.ndarray

    def by_bucket(self) -> dict[int, np.ndarray]:
        """Numbers of the distinct windows of each bucket."""
        order = np.argsort(self.bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(self.bucket[order])) + 1
        return {int(self.bucket[n[0]]): n for n in np.split(order, cuts) if len(n)}


def find_repeated(bucket: pa.Table) -> pa.Table:
    """Which anchors of each block also stand in another block, and which of them are large."""
    own = [np.frombuffer(a, np.uint64) for a in bucket.column("anchors").to_pylist()]
    # All blocks are looked up at once, so the work grows with their anchors and not with their pairs.
    _, which, blocks_with = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    by_block, runs = np.split(which, np.cumsum([len(a) for a in own])[:-1]), blocks_with * UNCOUNTED
    for numbers, counted in zip(by_block, bucket.column("counted").to_pylist()):
        at, more = np.frombuffer(counted, np.int64).reshape(2, -1)
        runs[numbers[at]] += more
    twice = blocks_with > 1
    large = twice & (runs > LARGE_RUNS)
    bits = [packed(twice[numbers], large[numbers]) for numbers in by_block]
    return bucket.drop_columns(["anchors", "counted"]).append_column("repeated", pa.array(bits, pa.binary()))


def _rows(rows: list[tuple], names: str, types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[] for _ in types]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names.split(), columns, types)})


def remove_repeats(df: DataFrame, key: str, text: str, length: int = 50) -> DataFrame:
    """What is left of every whole text after its repeated passages are removed.

    A byte goes if a window of ``length`` bytes that covers it also starts in
    a row with a smaller key.  Windows never cross texts and are judged on
    the input.  Returns ``(key, n_bytes, n_removed, n_spans, kept)``, one row
    per input row; ``kept`` is binary, as a cut may fall inside a character.
    A null text counts as empty.  Rows with equal keys do not repeat each
    other; null keys count as larger than all others.
    """
    if length < 2 * PIECE:
        raise ValueError(f"length must be at least {2 * PIECE}")
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    rows = df.select(F.pmod(F.xxhash64(key, text), F.lit(blocks)).alias("block"),
                     F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("place"),
                     F.xxhash64(text).alias("tie"), F.coalesce(text, F.lit("")).alias("text"))
    sent = "block long, bucket long, anchors binary, counted binary"

    def send_anchors(texts: pa.Table) -> pa.Table:
        block, number = Block(texts, length, blocks), texts.column("block")[0].as_py()
        return _rows([(number, b, block.distinct[n].tobytes(), block.counted(n)) for b, n in block.by_bucket()],
                     "block bucket anchors counted", [pa.int64(), pa.int64(), pa.binary(), pa.binary()])

    def answers(table: pa.Table, column: str) -> dict[int, bytes]:
        return dict(zip(table.column("bucket").to_pylist(), table.column(column).to_pylist()))

    def send_runs(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _rows([], names, types)
        block, number = Block(texts, length, blocks), texts.column("block")[0].as_py()
        repeated, large = block.local(), np.zeros(len(block.distinct), bool)
        if found.num_rows:
            elsewhere, large = block.repeated(answers(found, "repeated"))
            repeated |= elsewhere
        _, _, seen = block.distinct_runs(repeated)
        windows = block.large_windows(seen, large)
        dealt = windows.by_bucket()
        runs = defaultdict(list)
        for item, bucket in zip(seen.items(), block.bucket[block.which[members_of(seen)]].tolist()):
            runs[bucket].append(item)
        out = []
        for bucket, numbers in block.by_bucket():
            own = runs[bucket]
            places = block.keys[block.text[[r for _, r in own]]] if own else np.empty(0, np.int64)
            n = dealt.pop(bucket, none)
            out.append((number, bucket, packed(repeated[numbers], large[numbers]), places.tobytes(),
                        np.array([len(run) for run, _ in own], np.int64).tobytes(),
                        b"".join(run for run, _ in own), windows.distinct[n].tobytes(), windows.least[n].tobytes()))
        out += [(number, bucket, b"", b"", b"", b"", windows.distinct[n].tobytes(), windows.least[n].tobytes())
                for bucket, n in dealt.items()]
        return _rows(out, names, types)

    none = np.empty(0, np.int64)
    names = "block bucket repeated places sizes runs windows least"
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 6]

    def sort_windows(bucket: pa.Table) -> pa.Table:
        """Flags, in order, of the windows that also occur under a smaller key."""
        hashes, places, counts = [], [], []
        for own, sizes, runs, windows, least in zip(
                *(bucket.column(c).to_pylist() for c in ("places", "sizes", "runs", "windows", "least"))):
            found, at = windows_of(runs, np.frombuffer(sizes, np.int64), np.frombuffer(own, np.int64), length)
            hashes += [found, np.frombuffer(windows, np.uint64)]
            places += [at, np.frombuffer(least, np.int64)]
            counts.append(len(found) + len(hashes[-1]))
        covered = np.zeros(sum(counts), bool)
        if len(covered):
            hashes, places = np.concatenate(hashes), np.concatenate(places)
            order = np.argsort(hashes, kind="stable")
            new = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
            least = np.minimum.reduceat(places[order], new)
            covered[order] = np.repeat(least, np.diff(np.append(new, len(order)))) < places[order]
        bits = [np.packbits(c).tobytes() for c in np.split(covered, np.cumsum(counts)[:-1])]
        return bucket.select(["block", "bucket", "repeated"]).append_column("covered", pa.array(bits, pa.binary()))

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(texts, length, blocks)
        gone = np.zeros(len(block.data), bool)
        if found.num_rows:
            repeated, large = block.repeated(answers(found, "repeated"))
            runs, first, seen = block.distinct_runs(repeated)
            windows = block.large_windows(seen, large)
            bits = answers(found, "covered")
            members = members_of(seen)
            buckets = block.bucket[block.which[members]]
            order = np.argsort(buckets, kind="stable")
            members, buckets = members[order], buckets[order]
            # Flags of all windows of the distinct runs, one run after the other, and where those of each run begin.
            flags, before = [np.empty(0, bool)], {}
            for own in np.split(np.arange(len(members)), np.flatnonzero(np.diff(buckets)) + 1):
                if len(own):
                    bucket = int(buckets[own[0]])
                    before[bucket] = int(block.size[members[own]].sum())
                    flags.append(np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=before[bucket]).astype(bool))
            earlier = np.zeros(len(windows.distinct), bool)
            for bucket, n in windows.by_bucket().items():
                # The flags of these windows follow those of the bucket's runs.
                skip = before.get(bucket, 0)
                earlier[n] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=skip + len(n))[skip:]
            flags.append(earlier[windows.which] | (windows.least[windows.which] < windows.places))
            flags = np.concatenate(flags)
            members = np.concatenate([members, windows.members])
            flags_at = np.zeros(len(block.size), np.int64)
            flags_at[members] = np.cumsum(block.size[members]) - block.size[members]
            gone = block.covered(runs, first, flags, flags_at)
        out = {"n_bytes": np.diff(block.offsets), "n_removed": [], "n_spans": [], "kept": []}
        for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            own = gone[a:b]
            removed = int(own.sum())
            out["n_removed"].append(removed)
            out["n_spans"].append(int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if removed else 0)
            out["kept"].append((block.data[a:b][~own] if removed else block.data[a:b]).tobytes())
        return pa.table({"key": block.table.column("key"), **out})

    repeated = (rows.groupBy("block").applyInArrow(send_anchors, sent)
                .groupBy("bucket").applyInArrow(find_repeated, "block long, bucket long, repeated binary"))
    covered = (rows.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        send_runs, "block long, bucket long, repeated binary, places binary, sizes binary, runs binary, "
                   "windows binary, least binary")
        .groupBy("bucket").applyInArrow(sort_windows, "block long, bucket long, repeated binary, covered binary"))
    schema = (f"key {df.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, "
              "n_spans long, kept binary")
    return (rows.groupBy("block").cogroup(covered.groupBy("block")).applyInArrow(cut, schema)
            .withColumnRenamed("key", key))
