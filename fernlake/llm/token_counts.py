"""Token counts by dynamic programming over a trie of distinct pre-tokens.

A text's words repeat, and distinct words share their beginnings.  Each task
walks its distinct words in sorted order, which is a walk through their trie:
the best segmentation of a shared prefix is computed once and kept on a
stack while the words below it are visited.  Each word's end stores the
number of pieces of its likeliest segmentation, and a text's count is the sum
over its words.  Line breaks, tabs and further spaces between words are
pre-tokens of their own.

The unigram model is the public vocabulary itself: pieces are ranked by
frequency, and rank gives probability by Zipf's law.  A character without a
piece costs one piece per UTF-8 byte.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fernlake.llm.common import key_and_text, map_batches

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
#: A word with the space before it, further spaces, or other white space; spaces are written as marks.
PRE_TOKEN = re.compile(rf"{MARK}?[^\s{MARK}]+|{MARK}+(?={MARK}[^\s{MARK}])|{MARK}+|\s+")
#: Score of one byte of a character that has no piece.
BYTE_SCORE = -20.0
NO_PIECE = -math.inf
#: A task forgets its counts beyond this many characters of distinct words.
TABLE_CHARS = 16_000_000


def piece_scores(model_proto: bytes) -> dict[str, float]:
    """Log probability of each piece by its rank in the vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    return {p: -math.log(rank + 2.7) - total for rank, p in enumerate(pieces)}


def count_words(words: list[str], scores: dict[str, float]) -> dict[str, int]:
    """Pieces in the likeliest segmentation of each distinct word.

    Of equally likely segmentations the one with the shorter last piece wins.
    """
    # Every end of a piece is a key too, so a longer piece is only looked for while one can exist.
    ends = dict.fromkeys((p[i:] for p in scores for i in range(1, len(p))), NO_PIECE) | scores
    get = ends.get
    best, pieces = [0.0], [0]
    before, out = "", {}
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], pieces[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            char = word[end - 1]
            score = get(char)
            size = 1
            if score is None or score == NO_PIECE:
                size = len(char.encode())
                score = size * BYTE_SCORE
            top, n = best[end - 1] + score, pieces[end - 1] + size
            for start in range(end - 2, -1, -1):
                score = get(word[start:end])
                if score is None:
                    break
                if best[start] + score > top:
                    top, n = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(n)
        out[word] = pieces[-1]
        before = word
    return out


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that are segmented on their own; together they are the whole text."""
    return PRE_TOKEN.findall(MARK + text.replace(" ", MARK)) if text else []


def count_tokens(df: DataFrame, key: str, text: str, model_file: str) -> DataFrame:
    """Words and tokens of every whole text.

    Returns ``(key, n_words, n_tokens)``, one row per input row; words are
    separated by white space, which is counted in the tokens.  A null or empty
    text has none of either.
    """
    scores = piece_scores(Path(model_file).read_bytes())

    def count():
        known: dict[str, int] = {}

        def apply(batch: pa.RecordBatch) -> dict:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            parts = [pre_tokens(t) for t in texts]
            if sum(map(len, known)) > TABLE_CHARS:
                known.clear()
            new = {p for own in parts for p in own if p not in known}
            known.update(count_words(list(new), scores))
            return {"key": batch.column("key"), "n_words": [len(t.split()) for t in texts],
                    "n_tokens": [sum(map(known.__getitem__, own)) for own in parts]}
        return apply

    rows = key_and_text(df, key, text)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_tokens long"
    return map_batches(rows, schema, count).withColumnRenamed("key", key)
