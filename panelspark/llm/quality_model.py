"""A text quality classifier: logistic regression on hashed word n-grams.

The model is fitted with follow-the-regularised-leader updates, which keep
most weights at exactly zero, and scores a document as one sparse dot product
over the n-grams of its whole text. Besides the words themselves, n-grams are
taken over each word's form (capitals, symbols, digits, end punctuation and
how far back the same word last stood), so that shouting, symbol noise and
stuttering are recognised in words never seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelspark.llm.linear import Rows, collect_rows, dot_rows, map_scores, sample_ids, sigmoid, sparse_rows, texts_of
from panelspark.llm.words import Words, mix

BITS = 18
_UPPER = np.zeros(256, np.int32)
_UPPER[65:91] = 1
_DIGIT = np.zeros(256, np.int32)
_DIGIT[48:58] = 1
_SIGN = np.zeros(256, np.int32)
_SIGN[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?"]] = 1


def word_forms(words: Words) -> np.ndarray:
    """A small code of each word's form, without its letters."""
    def inside(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[words.data], dtype=np.int64)])
        return sums[words.end] - sums[words.start]

    last = words.data[words.end - 1] if len(words.end) else np.zeros(0, np.uint8)
    code = np.minimum(inside(_UPPER), 2) + 3 * np.minimum(inside(_SIGN), 2) + 9 * np.minimum(inside(_DIGIT), 1) + 18 * (last == 46) + 36 * (last == 44)
    doc, back = words.doc, np.zeros(len(code), np.int64)
    for k in (4, 3, 2, 1):
        same = (words.hash[k:] == words.hash[:-k]) & (doc[k:] == doc[:-k])
        back[k:][same] = k
    return code + 72 * back


def quality_features(words: Words) -> Rows:
    """Word 1- and 2-grams and form 1- to 3-grams of each document."""
    doc, form = words.doc, mix(word_forms(words).astype(np.uint64) + np.uint64(1))
    docs, found = [doc, doc], [words.hash, form]
    for stream, salt, longest in ((words.hash, 3, 2), (form, 5, 3)):
        run = stream
        for k in range(1, longest):
            run = mix(run[:-1] * np.uint64(salt) + stream[k:]) if len(run) else run
            near = doc[:len(run)] == doc[k:] if len(run) else np.zeros(0, bool)
            docs.append(doc[:len(run)][near])
            found.append(run[near])
    return sparse_rows(len(words.first) - 1, np.concatenate(docs), np.concatenate(found), BITS, np.sqrt)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, words: Words) -> np.ndarray:
        """Probability of good quality; a text without words gets 0."""
        return np.where(words.counts > 0, sigmoid(dot_rows(quality_features(words), self.weights) + self.bias), 0.0)


def fit_ftrl(labels: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> QualityModel:
    """Follow-the-regularised-leader logistic regression over sparse rows.

    Without rows of both labels the model is constant: the share of good rows,
    or a half without any row.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rate = float(np.mean(labels)) if len(labels) else 0.5

    def leader(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at < 1 << BITS, l1, 0), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    if 0 < rate < 1:
        for _ in range(epochs):
            for y, (column, value) in zip(labels, rows):
                at, x = np.append(column, 1 << BITS), np.append(value, 1.0)
                w = leader(at)
                g = (sigmoid(w @ x) - y) * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
        w = leader(np.arange((1 << BITS) + 1))
        return QualityModel(w[:-1].astype(np.float32), float(w[-1]))
    rate = min(max(rate, 1e-3), 1 - 1e-3)
    return QualityModel(np.zeros(1 << BITS, np.float32), float(np.log(rate / (1 - rate))))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents (``labels``: doc_id, quality 0 or 1).

    Rows with a null id or label are left out; a text may be null or empty.
    """
    chosen = sample_ids(labels, "quality", sample_rows)
    return fit_ftrl(*collect_rows(texts_of(docs, chosen), quality_features))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row and its ``score``; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_scores(docs, "score double", lambda words: [shared.value.score(words)], keep)
