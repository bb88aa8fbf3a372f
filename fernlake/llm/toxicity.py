"""Toxic passages by maximum-scoring segments.

Every word has a log-odds weight: how much likelier it is in toxic texts
than in others, under an informative Dirichlet prior and reduced to what the
counts support.  A word is judged by its whole form and by its first
letters, so that inflected forms of one stem help each other.  A single scan
over a text finds all its maximal segments (stretches whose summed weight no
extension or cut improves).  The best score that a harmless text of the same
length reaches by chance follows an extreme-value law, and so do the second
best and all others; the summed evidence counts beyond that, and a logistic
curve turns it into a probability.

Weights and curve are learned from a bounded sample of labelled texts.
Repeated lines of the sample count once, so copies of a text add no weight.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.llm.common import bounded_sample, key_and_text, map_batches, stored

WORD = re.compile(r"[^\W\d_]{1,64}")
#: Word forms are counted in this many hash bins, which bounds the model at any vocabulary.
BINS = 1 << 18
#: Letters of the stems that stand beside the whole word.
STEMS = (4, 5)
#: Cost of each word in a segment; it keeps the expected score of harmless text negative.
COST = 0.3
#: Standard errors by which a weight must exceed zero to count.
SURE = 2.0
#: Strength of the prior, as a share of all texts.
PRIOR_SHARE = 0.02
#: Words added to a text's length when its best score is compared with chance.
SHORT = 100
#: A repeated word is new evidence only this many words after its last use that counted.
PASSAGE = 50
#: A task forgets its word weights beyond this number of words.
TABLE_WORDS = 1_000_000


def forms(word: str) -> list[int]:
    """Hash bins of a word's whole form and stems."""
    return [crc32(b"w" + word.encode()) % BINS,
            *(crc32(b"%d" % n + word[:n].encode()) % BINS for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    #: Mean of the best segment score minus log length in harmless texts.
    chance: float = 0.0
    offset: float = 0.0
    slope: float = 0.0


def log_odds(with_form: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Weights of all bins, less one standard error; 0 where the counts do not show that a form marks toxic texts.

    ``with_form[y]`` counts the texts of label ``y`` that hold a form of each
    bin, ``texts[y]`` all its texts.  The Dirichlet prior is the bins' share
    in both labels together, worth ``PRIOR_SHARE`` of all texts.
    """
    prior = (with_form.sum(axis=0) + 0.1) * PRIOR_SHARE
    size = texts.sum() * PRIOR_SHARE
    odds = [np.log((with_form[y] + prior) / (texts[y] + size - with_form[y] - prior + 0.5))
            for y in (0, 1)]
    weight = odds[1] - odds[0]
    spread = np.sqrt(1 / (with_form[0] + prior) + 1 / (with_form[1] + prior))
    return np.where(weight > SURE * spread, weight - spread, 0.0)


class WordWeights(dict):
    """Weight of each word: that of its strongest form, less the cost."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        self[word] = value = float(self.weights[forms(word)].max()) - COST
        return value

    def scores(self, text: str | None) -> np.ndarray:
        """Scores of a text's words in order; a word repeated within one passage only costs, it is no new evidence."""
        if len(self) > TABLE_WORDS:
            self.clear()
        words = WORD.findall((text or "").lower())
        scores = np.fromiter(map(self.__getitem__, words), float, len(words))
        counted: dict[str, int] = {}
        for at in np.flatnonzero(scores > 0).tolist():
            if at - counted.get(words[at], -PASSAGE) < PASSAGE:
                scores[at] = -COST
            else:
                counted[words[at]] = at
        return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` in one left-to-right scan, in linear time.

    Each segment found so far knows the nearest earlier one that starts
    lower, the only kind that a later segment can be joined to.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high, lower = at, at + 1, sums[at], sums[at + 1], len(found) - 1
        while lower >= 0:
            if found[lower][2] >= low:
                lower = found[lower][4]
            elif found[lower][3] < high:
                start, _, low, _, before = found[lower]
                del found[lower:]
                lower = before
            else:
                break
        found.append((start, end, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def beyond_chance(segments: list[float], words: int, chance: float) -> float:
    """Largest summed score of the best segments beyond what as many reach by chance.

    Chance segments grow rarer exponentially with their score, so the bar of
    the n-th best lies lower by log n.  Many weak segments thus count
    together, also where a long text's length hides each of them.
    """
    bar = chance + np.log(words + SHORT)
    if not segments:
        return float(-bar)
    best = np.sort(segments)[::-1]
    return float(np.cumsum(best - bar + np.log(np.arange(1, len(best) + 1))).max())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a weakly regularised logistic curve (Newton's method)."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(max(0, beta[1]))


def learn_toxicity(spark: SparkSession, texts: DataFrame, key: str, text: str, labels: DataFrame,
                   label: str, texts_per_label: int = 8000) -> ToxicityModel:
    """Learn from the texts whose key ``labels`` marks 1 (toxic) or 0.

    About ``texts_per_label`` texts of each label are used (a stated bound,
    chosen by a hash of the key); the join broadcasts only their keys.  A
    quarter of them sets the curve, the rest the weights.  Other labels and
    null texts teach nothing; without both labels every text scores alike.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    marks = bounded_sample(marks.where("key is not null and label in (0, 1)").distinct(),
                           "label", "key", texts_per_label)
    sample = stored(spark, key_and_text(texts, key, text).where("text is not null")
                    .join(F.broadcast(marks), "key"), "labelled-texts")
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "key"), F.lit(4)) == 0
    for_weights = sample.where(~for_curve)

    texts = np.zeros(2)
    for y, n in for_weights.groupBy("label").count().collect():
        texts[y] = n
    # A line that several texts of a label share counts for one of them.
    lines = (for_weights.select("label", "key", F.explode(F.split("text", "\n")).alias("line"))
             .groupBy("label", "line").agg(F.min("key").alias("key"))
             .groupBy("label", "key").agg(F.collect_list("line").alias("lines")))

    def count():
        def apply(batch: pa.RecordBatch) -> dict:
            sums = Counter()
            for y, own in zip(batch.column("label").to_pylist(), batch.column("lines").to_pylist()):
                words = {w for line in own for w in WORD.findall(line.lower())}
                sums.update({(y, b) for w in words for b in forms(w)})
            return {"label": [k[0] for k in sums], "bin": [k[1] for k in sums], "n": list(sums.values())}
        return apply

    with_form = np.zeros((2, BINS))
    for y, b, n in map_batches(lines.select("label", "lines"), "label int, bin int, n long",
                               count).groupBy("label", "bin").sum("n").collect():
        with_form[y, b] = n
    if not texts.all():
        return ToxicityModel(np.zeros(BINS))
    weights = log_odds(with_form, texts)

    def measure():
        table = WordWeights(weights)

        def apply(batch: pa.RecordBatch) -> dict:
            out = {"label": batch.column("label"), "words": [], "segments": []}
            for text_ in batch.column("text").to_pylist():
                scores = table.scores(text_)
                out["words"].append(len(scores))
                out["segments"].append([s for _, _, s in maximal_segments(scores)])
            return out
        return apply

    held = map_batches(sample.where(for_curve).select("label", "text"),
                       "label int, words long, segments array<double>", measure).collect()
    if len({r["label"] for r in held}) < 2:
        return ToxicityModel(weights, 0.0, -1.0, 1.0)
    by_chance = np.array([max(r["segments"], default=0.0) - np.log(r["words"] + SHORT)
                          for r in held if not r["label"] and r["words"]] or [0.0])
    chance = float(by_chance.mean() + 2 * by_chance.std())
    points = np.array([beyond_chance(r["segments"], r["words"], chance) for r in held])
    return ToxicityModel(weights, chance, *_logistic(points, np.array([r["label"] for r in held])))


def score_texts(texts: list[str | None], table: WordWeights, model: ToxicityModel) -> np.ndarray:
    """Probability of toxicity of each whole text."""
    points = []
    for text in texts:
        scores = table.scores(text)
        points.append(beyond_chance([s for _, _, s in maximal_segments(scores)], len(scores),
                                    model.chance))
    return 1 / (1 + np.exp(-np.clip(model.offset + model.slope * np.array(points), -500, 500)))


def predict_toxicity(df: DataFrame, key: str, text: str, model: ToxicityModel,
                     threshold: float = 0.7) -> DataFrame:
    """Score of every whole text, and 1 where it reaches ``threshold``.

    Returns ``(key, score, predicted)``, one row per input row.  A null or
    empty text has no toxic passage and gets the lowest score.
    """
    def predict():
        table = WordWeights(model.weights)

        def apply(batch: pa.RecordBatch) -> dict:
            scores = score_texts(batch.column("text").to_pylist(), table, model)
            return {"key": batch.column("key"), "score": scores,
                    "predicted": (scores >= threshold).astype(np.int32)}
        return apply

    rows = key_and_text(df, key, text)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, score double, predicted int"
    return map_batches(rows, schema, predict).withColumnRenamed("key", key)


def without_toxic(df: DataFrame, text: str, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``df`` whose text scores below ``threshold``; all columns stay as they are."""
    at = df.columns.index(text)

    def keep(batches):
        table = WordWeights(model.weights)
        for batch in batches:
            scores = score_texts(batch.column(at).to_pylist(), table, model)
            yield batch.filter(pa.array(scores < threshold))

    return df.mapInArrow(keep, df.schema)
