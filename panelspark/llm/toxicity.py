"""Toxicity from positive and unlabelled text.

Confirmed toxic documents are the only labelled class; everything else is
unlabelled and may hide more of them. The classifiers minimise the
non-negative positive-unlabelled risk: the negative-class loss is estimated
as the unlabelled loss less the share that toxic text is expected to add, and
where that difference turns negative the step is reversed instead of letting
the model overfit.

Two linear models vote, one over words and one over word beginnings, which
reach inflected forms that training never showed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.linear import Rows, collect_rows, map_scores, sample_ids, sigmoid, texts_of
from panelspark.llm.words import Words, hash_spans, mix

BITS = 18
_LETTERS = np.zeros(256, bool)
_LETTERS[48:58] = _LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def toxic_views(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Document and column of every word, and of every word's beginnings (4 and 6 bytes).

    Signs around a word do not count, nor does A-Z case.
    """
    start, end = words.start.copy(), words.end.copy()
    for _ in range(4):
        end -= (end - start > 1) & ~_LETTERS[words.data[end - 1]]
        start += (end - start > 1) & ~_LETTERS[words.data[start]]
    whole, short, longer = hash_spans(words.data, start, end, np.minimum(start + 4, end), np.minimum(start + 6, end))
    column = lambda x: (x >> np.uint64(64 - BITS)).astype(np.int64)
    return [(words.doc, column(whole)), (np.tile(words.doc, 2), column(np.concatenate([short, mix(longer)])))]


def both_views(words: Words) -> Rows:
    """The columns that each document holds, the second view's after the first's."""
    key = np.unique(np.concatenate([(doc << (BITS + 1)) | column | (k << BITS) for k, (doc, column) in enumerate(toxic_views(words))]))
    doc, column = key >> (BITS + 1), (key & ((2 << BITS) - 1)).astype(np.int32)
    return np.searchsorted(doc, np.arange(len(words.first))), column, np.ones(len(column), np.float32)


@dataclass
class ToxicityModel:
    weights: np.ndarray  #: of both views
    bias: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        """Mean of the two models' probabilities; a text without words gets 0."""
        out = np.zeros(len(words.first) - 1)
        for k, (doc, column) in enumerate(toxic_views(words)):
            weighty = self.weights[k][column] != 0
            key = np.unique((doc[weighty] << BITS) | column[weighty])
            out += sigmoid(np.bincount(key >> BITS, self.weights[k][key & ((1 << BITS) - 1)], minlength=len(out)) + self.bias[k]) / 2
        return np.where(words.counts > 0, out, 0.0)


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 100, rate: float = 0.5, noise: float = 0.03) -> tuple[np.ndarray, float]:
    """Weights and bias of least non-negative positive-unlabelled logistic risk.

    ``positive`` and ``unlabelled`` list the columns present in each document,
    ``prior`` is the share of positives among the unlabelled. Without positive
    or unlabelled rows the model always scores the prior. A first fit under an
    absolute penalty picks the columns, a second one without it sets their weights.
    The penalty is ``noise`` over the root of the number of positives, as chance
    moves a column's slope more where there are few of them.
    """
    size, l1 = 1 << BITS, noise / np.sqrt(max(len(positive), 1))
    prior = min(max(prior, 1e-3), 0.5)
    w, b = np.zeros(size), float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return w.astype(np.float32), b
    used, column = np.unique(np.concatenate(positive + unlabelled), return_inverse=True)
    counts = np.array([len(x) for x in positive + unlabelled])
    doc, p = np.repeat(np.arange(len(counts)), counts), len(positive)
    w, seen, seen_b = np.zeros(len(used)), np.full(len(used), 1e-8), 1e-8
    for step in range(2 * steps):
        if step == steps:
            keep = (w != 0)[column]
            doc, column, l1 = doc[keep], column[keep], 0.0
        z = np.bincount(doc, w[column], minlength=len(counts)) + b
        up = sigmoid(z)
        # derivatives by z of the mean losses: positives as positives, positives and unlabelled as negatives
        negative = np.logaddexp(0, z[p:]).mean() - prior * np.logaddexp(0, z[:p]).mean()
        slope = np.concatenate([-prior * up[:p] / p, up[p:] / len(unlabelled)])
        if negative >= 0:
            slope[:p] += prior * (up[:p] - 1) / p
        else:
            slope = -slope
        g, gb = np.bincount(column, slope[doc], minlength=len(used)), slope.sum()
        seen, seen_b = seen + g * g, seen_b + gb * gb
        pace = rate / np.sqrt(seen)
        w -= pace * g
        w = np.sign(w) * np.maximum(np.abs(w) - pace * l1, 0)
        b -= rate / np.sqrt(seen_b) * gb
    out = np.zeros(size, np.float32)
    out[used] = w
    return out, float(b)


def fit_toxicity(labels: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], prior: float) -> ToxicityModel:
    """Both models, from rows labelled 1 (confirmed toxic) or 0 (unlabelled)."""
    views = [[c[(c >> BITS) == k] & ((1 << BITS) - 1) for c, _ in rows] for k in (0, 1)]
    fitted = [fit_nnpu([x for x, y in zip(view, labels) if y == 1], [x for x, y in zip(view, labels) if y == 0], prior) for view in views]
    return ToxicityModel(np.stack([w for w, _ in fitted]), np.array([b for _, b in fitted]))


def train_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, positives: int = 3000, unlabelled: int = 5000) -> ToxicityModel:
    """Fit on at most ``positives`` documents whose ids ``confirmed`` lists and ``unlabelled`` others of ``docs``.

    ``prior`` is the expected share of toxic documents. Null ids are left out.
    """
    chosen = sample_ids(confirmed.withColumn("label", F.lit(1)), "label", positives).unionByName(
        sample_ids(docs.select("doc_id", F.lit(0).alias("label")), "label", unlabelled))
    return fit_toxicity(*collect_rows(texts_of(docs, chosen), both_views, lower=True), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row and its toxicity ``score``; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_scores(docs, "score double", lambda words: [shared.value.score(words)], keep, lower=True)
