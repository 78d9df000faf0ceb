"""Finding toxic documents by the character n-grams of their words.

Every character n-gram has a small vector. The vectors of a passage are averaged
and a linear softmax tells toxic from harmless; vectors and softmax are trained
together. An unseen misspelling or inflection shares most n-grams with words seen
in training, so it lands near them. A document is as toxic as its worst passage:
one insult does not vanish in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.labelled import labelled_sample

#: Labelled documents of each class that a model is trained on, at most.
TRAINING_ROWS = 1_000
LENGTHS, BUCKET_BITS, SIZE = (4, 5), 18, 8
#: Bytes in a passage, and between the starts of two passages.
PASSAGE, STEP = 32, 8

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 32


def subwords(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that lie in one word (with the blanks around it), and each one's first byte."""
    data = _FOLDED[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
    blanks = np.concatenate([[0], np.cumsum(data == 32)])
    value = np.zeros(len(data), np.uint32)
    buckets, starts = [], []
    for n in range(1, max(LENGTHS) + 1):
        count = len(data) - n + 1
        if count < 1:
            break
        value = value[:count] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(1)
        if n in LENGTHS:
            at = np.flatnonzero(blanks[n - 1 : n - 1 + count] == blanks[1 : 1 + count])
            buckets.append(((value[at] ^ (value[at] >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
            starts.append(at)
    if not buckets:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(starts)


def _passages(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The mean value of each passage's n-grams."""
    cells = int(starts.max()) // STEP + 1 if len(starts) else 1
    cell, width = starts // STEP, PASSAGE // STEP
    sums = np.concatenate([[0], np.cumsum(np.bincount(cell, values, cells))])
    counts = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=cells))])
    first = np.arange(max(cells - width, 0) + 1)
    last = np.minimum(first + width, cells)
    return (sums[last] - sums[first]) / np.maximum(counts[last] - counts[first], 1)


@dataclass(frozen=True)
class SubwordModel:
    """``weights`` is each n-gram vector times the softmax's difference of classes: all that scoring needs."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        buckets, starts = subwords(text)
        return float(1 / (1 + np.exp(-np.clip(_passages(self.weights[buckets], starts).max() + self.bias, -50, 50))))


def fit_subword_model(texts: list[str | None], flags: np.ndarray, epochs: int = 40, seed: int = 0) -> SubwordModel:
    """Train n-gram vectors and softmax together, with one adaptive step per epoch.

    The first quarter of the epochs looks at whole texts, to find which n-grams
    matter; the others at each text's worst passage, which is what is scored.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (2**BUCKET_BITS, SIZE))
    softmax = rng.normal(0, 0.5, (SIZE, 2))
    bias = np.zeros(2)
    squares = [np.full(vectors.shape[0], 1e-8), np.full(softmax.shape, 1e-8), np.full(2, 1e-8)]
    parts = [subwords(t) for t in texts]
    balance = np.where(flags == 1, 0.5 / max(flags.sum(), 1), 0.5 / max((1 - flags).sum(), 1))
    for epoch in range(epochs):
        weights = vectors @ (softmax[:, 1] - softmax[:, 0])
        pull = np.zeros(len(vectors))
        slope_sum = 0.0
        for (buckets, starts), flag, share in zip(parts, flags, balance, strict=True):
            if not len(buckets):
                continue
            if epoch >= epochs // 4:
                worst = int(_passages(weights[buckets], starts).argmax()) * STEP
                buckets = buckets[(starts >= worst) & (starts < worst + PASSAGE)]
            margin = weights[buckets].mean() + bias[1] - bias[0] if len(buckets) else bias[1] - bias[0]
            slope = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - flag) * share
            slope_sum += slope
            if len(buckets):
                np.add.at(pull, buckets, slope / len(buckets))
        # The softmax's two columns get opposite gradients: only their difference matters.
        toward = vectors.T @ pull
        steps = [pull, np.stack([-toward, toward], 1), np.array([-slope_sum, slope_sum])]
        for total, step in zip(squares, steps, strict=True):
            total += step**2
        vectors -= np.outer(pull / np.sqrt(squares[0]), softmax[:, 1] - softmax[:, 0]) * 2.0
        softmax -= 0.05 * steps[1] / np.sqrt(squares[1])
        bias -= 0.2 * steps[2] / np.sqrt(squares[2])
    return SubwordModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> SubwordModel:
    """Fit to ``labels`` (``doc_id``, ``toxic``), on up to ``training_rows`` documents of each class.

    Null flags are left out. Without any labelled document every text scores 1/2.
    """
    texts, flags = labelled_sample(docs, labels, "toxic", training_rows, F.col("text"))
    return fit_subword_model(texts, flags) if texts else SubwordModel(np.zeros(2**BUCKET_BITS, np.float32), 0.0)


def toxicity_score(text: Column, model: SubwordModel) -> Column:
    """The chance (0 to 1) that a text is toxic; a null text counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype="float64"), "double")(text)
