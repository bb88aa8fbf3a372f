"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, which a forward pass computes without listing them.  A text goes to
the language that gives its words the highest probability together.

Piece probabilities are learned by expectation maximisation on the word
counts of a bounded sample of labelled texts; the counting runs in the
tasks, and only one number per language and vocabulary piece reaches Spark's
driver.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from fernlake.llm.common import bounded_sample, key_and_text, map_batches, stored

#: Longer letter runs are scored in slices, so probabilities never underflow.
WORD = re.compile(r"[^\W\d_]{1,32}")
START = "\N{LOWER ONE EIGHTH BLOCK}"
#: Probability of a character that no piece covers; the same in every language.
UNKNOWN = 1e-8
#: A task forgets its word table beyond this size, so memory stays bounded.
TABLE_WORDS = 400_000

UNDETERMINED = "und"


class PieceTrie:
    """Finds the pieces inside many words at once.

    Transitions are one table (node, letter) -> node, so each step advances
    every word that still has a piece ahead.  Node 0 is the dead end, node 1
    the root.  Letters that only stand alone need no place in the table.
    """

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        letters = {c: i for i, c in enumerate(
            sorted({c for p in pieces if len(p) > 1 for c in p}), 1)}
        size = max((ord(c) for p in pieces for c in p), default=0) + 2
        self.letter = np.zeros(size, np.int32)
        self.alone = np.full(size, self.unknown, np.int32)
        for c, i in letters.items():
            self.letter[ord(c)] = i
        step, piece = [{}, {}], [-1, -1]
        for number, p in enumerate(pieces):
            if len(p) == 1:
                self.alone[ord(p)] = number
                continue
            node = 1
            for c in p:
                if c not in step[node]:
                    step[node][c] = len(step)
                    step.append({})
                    piece.append(-1)
                node = step[node][c]
            piece[node] = number
        self.piece = np.array(piece, np.int32)
        self.step = np.zeros((len(step), len(letters) + 1), np.int32)
        for node, out in enumerate(step):
            for c, to in out.items():
                self.step[node, letters[c]] = to

    def edges(self, words: list[str]):
        """For words of one length: (start, end, rows, piece numbers), by rising start.

        A letter without a piece of its own gives the number ``unknown``.
        """
        length = len(words[0])
        codes = np.array(words).view(np.uint32).reshape(len(words), length)
        codes = np.minimum(codes, len(self.letter) - 1).T
        letters, alone = self.letter[codes], self.alone[codes]
        for start in range(length):
            rows, node = np.arange(len(words)), np.ones(len(words), np.int32)
            yield start, start + 1, rows, alone[start]
            for end in range(start + 1, length + 1):
                node = self.step[node, letters[end - 1][rows]]
                found = self.piece[node]
                if (hit := found >= 0).any():
                    yield start, end, rows[hit], found[hit]
                alive = node > 0
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break


@dataclass
class LanguageModel:
    languages: list[str]
    trie: PieceTrie
    #: One row per piece, one column per language; the last row is the unknown letter's.
    probabilities: np.ndarray


def vocabulary(model_proto: bytes) -> set[str]:
    """Lower-case pieces of a SentencePiece vocabulary that can occur in a word."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {p for p in pieces if p == p.lower() and p.count(START) <= 1
            and (p == START or WORD.fullmatch(p.removeprefix(START)))}


def _by_length(words: list[str]) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for i, w in enumerate(words):
        groups[len(w)].append(i)
    return groups


def word_log_probabilities(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log of each word's probability in each language, summed over all segmentations."""
    out = np.empty((len(words), len(model.languages)))
    for length, members in _by_length(words).items():
        forward = np.zeros((length + 2, len(members), len(model.languages)))
        forward[0] = 1
        for start, end, rows, ids in model.trie.edges([START + words[i] for i in members]):
            forward[end, rows] += forward[start, rows] * model.probabilities[ids]
        out[members] = np.log(forward[-1])
    return out


def expected_pieces(words: list[str], counts: np.ndarray, trie: PieceTrie,
                    probabilities: np.ndarray) -> np.ndarray:
    """Expected use of each piece over all segmentations of the counted words of one language."""
    total = np.zeros(trie.unknown + 1)
    for length, members in _by_length(words).items():
        edges = list(trie.edges([START + words[i] for i in members]))
        forward, backward = np.zeros((2, length + 2, len(members)))
        forward[0] = backward[-1] = 1
        for start, end, rows, ids in edges:
            forward[end, rows] += forward[start, rows] * probabilities[ids]
        for start, end, rows, ids in reversed(edges):
            backward[start, rows] += backward[end, rows] * probabilities[ids]
        weight = counts[members] / forward[-1]
        for start, end, rows, ids in edges:
            use = forward[start, rows] * probabilities[ids] * backward[end, rows] * weight[rows]
            total += np.bincount(ids, use, len(total))
    return total[:-1]


def _with_unknown(probabilities: np.ndarray) -> np.ndarray:
    return np.concatenate([probabilities, np.full_like(probabilities[:1], UNKNOWN)])


def learn_languages(spark: SparkSession, labelled: DataFrame, key: str, text: str, language: str,
                    model_file: str, texts_per_language: int = 1000,
                    rounds: int = 3) -> LanguageModel:
    """Learn the piece probabilities of every language value that occurs.

    About ``texts_per_language`` texts of each language are used (a stated
    bound, chosen by a hash of the key).  Rows without text or language
    teach nothing.
    """
    rows = labelled.where(labelled[text].isNotNull() & labelled[language].isNotNull())
    sample = bounded_sample(rows.select(key, text, language), language, key, texts_per_language)
    known = vocabulary(Path(model_file).read_bytes())

    def count_words():
        def apply(batch: pa.RecordBatch) -> dict:
            counts = defaultdict(Counter)
            for t, lang in zip(*(c.to_pylist() for c in batch.columns)):
                counts[lang].update(WORD.findall(t.lower()))
            flat = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
            return dict(zip(("language", "word", "n"), zip(*flat) if flat else ([], [], [])))
        return apply

    partial = map_batches(sample.select(text, language), "language string, word string, n long",
                          count_words)
    words = stored(spark, partial.groupBy("language", "word").sum("n").toDF("language", "word", "n"),
                   "language-words")
    languages = sorted(r[0] for r in words.select("language").distinct().collect())

    def find_pieces():
        def apply(batch: pa.RecordBatch) -> dict:
            found = set()
            for w in batch.column("word").to_pylist():
                w = START + w
                found.update(w[i:j] for i in range(len(w)) for j in range(i + 1, len(w) + 1))
            return {"piece": sorted(found & known)}
        return apply

    trie = PieceTrie(sorted(r[0] for r in map_batches(words.select("word"), "piece string",
                                                      find_pieces).distinct().collect()))
    table = np.full((trie.unknown, len(languages)), 1 / max(trie.unknown, 1))
    for _ in range(rounds if languages else 0):
        current = _with_unknown(table)

        def expect():
            def apply(batch: pa.RecordBatch) -> dict:
                found = []
                for lang, part in batch.to_pandas().groupby("language"):
                    at = languages.index(lang)
                    use = expected_pieces(part["word"].tolist(), part["n"].to_numpy(float), trie,
                                          current[:, at])
                    used = np.flatnonzero(use)
                    found.append((np.full(len(used), at), used, use[used]))
                return dict(zip(("language", "piece", "use"), map(np.concatenate, zip(*found))))
            return apply

        sums = (map_batches(words, "language long, piece long, use double", expect)
                .groupBy("language", "piece").sum("use").collect())
        table = np.full_like(table, 0.01)
        for lang, piece, use in sums:
            table[piece, lang] += use
        table /= table.sum(axis=0)
    return LanguageModel(languages, trie, _with_unknown(table))


def predict_languages(df: DataFrame, key: str, text: str, model: LanguageModel) -> DataFrame:
    """The most likely language of every whole text.

    Returns ``(key, lang_pred, score)``, one row per input row, repeated keys
    included.  ``score`` is the language's posterior probability among the
    learned ones.  A null text, or one without a letter, gives ``und`` with
    score 0; so does every text when nothing was learned.  Equal languages go
    to the first by name.
    """
    def predict():
        rows: dict[str, int] = {}
        scores = np.empty((0, len(model.languages)))

        def apply(batch: pa.RecordBatch) -> dict:
            nonlocal scores
            if len(rows) > TABLE_WORDS:
                rows.clear()
                scores = scores[:0]
            names, sure = [], []
            found = []
            for t in batch.column("text").to_pylist():
                words = WORD.findall(t.lower()) if t and model.languages else []
                found.append(np.fromiter((rows.setdefault(w, len(rows)) for w in words), np.int64)
                             if t and model.languages and any(map(str.isalpha, t)) else None)
            new = list(rows)[len(scores):]
            if new:
                scores = np.concatenate([scores, word_log_probabilities(new, model)])
            for ids in found:
                if ids is None:
                    names.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                total = scores[ids].sum(axis=0)
                best = int(total.argmax())
                names.append(model.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            return {"key": batch.column("key"), "lang_pred": names, "score": sure}
        return apply

    rows = key_and_text(df, key, text)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double"
    return map_batches(rows, schema, predict).withColumnRenamed("key", key)
