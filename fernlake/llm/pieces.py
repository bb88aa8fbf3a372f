"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the vocabulary goes on past a word into the white-space marker
after it, so a text can be cut at its single spaces without changing its
pieces.  Each task encodes and decodes every distinct chunk once with the
library and joins the stored results by position.  A model whose pieces do
cross spaces is applied to whole texts instead.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fernlake.llm.common import key_and_text, map_batches

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SINGLE_SPACE = re.compile("(?<=[^ ]) (?=[^ ])")
#: A task forgets its chunks beyond this many stored characters, so memory stays bounded.
TABLE_CHARS = 8_000_000
#: Texts that are cut and looked up together.
TOGETHER = 256


class ChunkTable:
    """Encodes texts; keeps the ids of each distinct chunk, and its decoding where that differs."""

    def __init__(self, model_proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.splits = not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
        self.begin, self.end = (array("I", [i]).tobytes()
                                for i in (self.model.bos_id(), self.model.eos_id()))
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        self.chars = 0

    def cut(self, text: str) -> list[str]:
        """The chunks of a text; a single space stands between two of them."""
        if not self.splits or MARK in text:
            return [text]
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return SINGLE_SPACE.split(text)
        return text.split(" ")

    def add(self, chunks: list[str]) -> None:
        ids = self.model.encode(chunks, num_threads=1)
        for chunk, own, decoded in zip(chunks, ids, self.model.decode(ids, num_threads=1),
                                       strict=True):
            self.ids[chunk] = array("I", own).tobytes()
            if decoded != chunk:
                self.decoded[chunk] = decoded
        self.chars += sum(map(len, chunks))

    def encode(self, texts: list[str]):
        """For each whole text its ids, with begin and end ids, and the text they decode to."""
        for at in range(0, len(texts), TOGETHER):
            # Ids and decodings of a chunk are looked up apart, so both stay until the texts are done.
            if self.chars > TABLE_CHARS:
                self.ids.clear()
                self.decoded.clear()
                self.chars = 0
            cut = [self.cut(t) for t in texts[at:at + TOGETHER]]
            found = [list(map(self.ids.get, chunks)) for chunks in cut]
            new = {c for chunks, ids in zip(cut, found) if None in ids
                   for c, i in zip(chunks, ids) if i is None}
            if new:
                self.add(list(new))
            for text, chunks, ids in zip(texts[at:at + TOGETHER], cut, found):
                if None in ids:
                    ids = [self.ids[c] if i is None else i for c, i in zip(chunks, ids)]
                if self.decoded and not self.decoded.keys().isdisjoint(chunks):
                    text = " ".join([self.decoded.get(c, c) for c in chunks])
                yield b"".join([self.begin, *ids, self.end]), text


def encode_texts(df: DataFrame, key: str, text: str, model_file: str) -> DataFrame:
    """Token ids of every whole text, exactly as the library encodes it without sampling.

    Returns ``(key, ids, decoded)``, one row per input row; ``ids`` begin and
    end with the model's begin and end ids, ``decoded`` is the library's
    decoding of them.  A null text counts as empty.
    """
    model_proto = Path(model_file).read_bytes()

    def encode():
        table = ChunkTable(model_proto)

        def apply(batch: pa.RecordBatch) -> dict:
            both = list(table.encode([t or "" for t in batch.column("text").to_pylist()]))
            offsets = np.cumsum([0, *(len(ids) // 4 for ids, _ in both)], dtype=np.int32)
            values = np.frombuffer(b"".join(ids for ids, _ in both), "<i4")
            return {"key": batch.column("key"),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                    "decoded": [d for _, d in both]}
        return apply

    rows = key_and_text(df, key, text)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, decoded string"
    return map_batches(rows, schema, encode).withColumnRenamed("key", key)


def encoding_digests(df: DataFrame, key: str, text: str, model_file: str) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, for comparing encodings.

    As :func:`encode_texts`, but the ids and texts stay in the tasks.  Returns
    ``(key, n_tokens, ids_sha256, decoded_sha256)``; ids are hashed as
    little-endian unsigned 32-bit integers, texts as UTF-8.
    """
    model_proto = Path(model_file).read_bytes()

    def digest():
        table = ChunkTable(model_proto)

        def apply(batch: pa.RecordBatch) -> dict:
            out = {"key": batch.column("key"), "n_tokens": [], "ids_sha256": [],
                   "decoded_sha256": []}
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for ids, decoded in table.encode(texts):
                out["n_tokens"].append(len(ids) // 4)
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            return out
        return apply

    rows = key_and_text(df, key, text)
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, "
              "ids_sha256 string, decoded_sha256 string")
    return map_batches(rows, schema, digest).withColumnRenamed("key", key)
