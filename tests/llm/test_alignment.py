"""Aligned tokens of two tokenizers against a byte-by-byte comparison of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fernlake.llm import alignment

TEXTS = ["plain words here", " leading and  double   spaces ", "line\nbreaks\t\tand\r\n tabs", "naïve café 東京都 🙂🙂", "",
         None, "<|endoftext|> <s> </s> <unk>", "a lower one eighth block \N{LOWER ONE EIGHTH BLOCK} inside", "x" * 3000,
         "don't we'll 12345 3.14159", "\x00 control \x1b characters", " ", "plain words here", "e\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE}x"]


@pytest.fixture(scope="module")
def byte_level() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def by_bytes(texts, byte_level, piece_model):
    """For every byte the two tokens that cover it; links and groups follow from that.

    The byte-level tokens come from another library and its own file of the same vocabulary.
    """
    first, second = Tokenizer.from_file(byte_level.replace(".tiktoken", ".json")), sentencepiece.SentencePieceProcessor(model_file=piece_model)
    first.encode_special_tokens = True
    alphabet, vocabulary = byte_alphabet(), {i: t for t, i in first.get_vocab().items()}
    linked, out = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = first.encode(whole.decode(), add_special_tokens=False).ids, second.encode(text or "")
        parts_a = [bytes(alphabet[c] for c in vocabulary[i]) for i in a]
        parts_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace(alignment.MARK, " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            linked.append([])
            out.append((0, 0, 0, 0, ""))
            continue
        over_a, over_b = ([n for n, part in enumerate(parts) for _ in part] for parts in (parts_a, parts_b))
        groups, begin = [], 0
        for end in range(1, len(whole) + 1):
            if end == len(whole) or over_a[end - 1] != over_a[end] and over_b[end - 1] != over_b[end]:
                groups.append("|".join(",".join(str(ids[n]) for n in sorted(set(over[begin:end])))
                                       for ids, over in ((a, over_a), (b, over_b))))
                begin = end
        linked.append([(a[i], b[j]) for i, j in set(zip(over_a, over_b))])
        out.append((len(a), len(b), len(groups), len(linked[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for own in linked for pair in set(own))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(*numbers, sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own), digest)
            for own, (*numbers, digest) in zip(linked, out)]


@pytest.mark.parametrize("common_pairs", [1 << 19, 10])
def test_alignments_of_odd_texts(spark, byte_level, piece_model, common_pairs):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "id long, text string, pairs long")
    found = alignment.align_tokenizers(spark, docs, "id", "text", byte_level, piece_model, common_pairs)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == by_bytes(TEXTS, byte_level, piece_model)


def test_no_texts(spark, byte_level, piece_model):
    docs = spark.createDataFrame([], "id long, text string")
    assert alignment.align_tokenizers(spark, docs, "id", "text", byte_level, piece_model).count() == 0


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)), st.data())
def test_galloping_finds_the_ranks_of_bisection(short, long, data):
    short, long = np.array(sorted(short), int), np.array([*sorted(long), 301])
    ranks = np.searchsorted(long, short)
    start = np.array([data.draw(st.integers(0, int(r))) for r in ranks], int)
    assert alignment.gallop(short, long, start).tolist() == ranks.tolist()
