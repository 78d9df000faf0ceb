"""Scoring the quality of documents with gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.labelled import labelled_sample

#: Labelled documents of each class that a model is trained on, at most.
TRAINING_ROWS = 8_000
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!?",
            b"#$%&*@^~+=", b"|\\/<>{}[]()_", b"'\"`;:-", bytes(range(128, 256))]
_CLASS_OF = np.zeros(256, np.uint8)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i + 1


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text, whatever its language; a null text counts as empty."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(len(data), 1)
    shares = np.bincount(_CLASS_OF[data], minlength=len(_CLASSES) + 1) / size
    words, lines = text.split(), text.split("\n")
    count = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    common = Counter(words).most_common(1)[0][1] if words else 0
    return [
        np.log1p(len(words)), *shares, lengths.mean(), lengths.std(), lengths.max(), len(set(words)) / np.sqrt(count),
        len(set(words)) / count, common / count, np.log(count / len(lines)), len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in level order: the children of node i are 2i + 1 and 2i + 2.

    A row goes right where ``row[feature] > threshold``. Leaves have no feature;
    their scores are in ``leaves``.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of class 1, one array step per level for all rows and trees."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(int(np.log2(self.leaves.shape[1]))):
            value = np.take_along_axis(rows, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        margin = self.start + self.leaves[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-margin))


def fit_boosted_trees(rows: np.ndarray, flags: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit trees to the log loss over histograms of ``BINS`` bins per column."""
    columns, inner = rows.shape[1], 2**depth - 1
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = np.stack([np.searchsorted(c, rows[:, i], side="left") for i, c in enumerate(cuts)], 1)
    offsets = np.arange(columns) * BINS
    share = np.clip(flags.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    margin = np.full(len(rows), start)
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = flags - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * columns * BINS + offsets + bins).ravel()
            shape = (width, columns, BINS)
            g = np.bincount(cell, np.repeat(slope, columns), width * columns * BINS).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(bend, columns), width * columns * BINS).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain[:, :, :-1].reshape(width, -1)
            at = best.argmax(1)
            split = best[np.arange(width), at] > 1e-6
            column, cut = at // (BINS - 1), at % (BINS - 1)
            feature[t, first : first + width] = column
            threshold[t, first : first + width] = np.where(split, cuts[column, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        leaves[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        margin += leaves[t][leaf]
    return BoostedTrees(start, feature, threshold, leaves)


def train_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit to ``labels`` (``doc_id``, ``quality``), on up to ``training_rows`` documents of each class.

    Only their statistics come to the driver. Null flags are left out. Without any
    labelled document the model gives every text the same score.
    """
    numbers = F.pandas_udf(lambda texts: pd.Series([text_statistics(t) for t in texts]), "array<double>")
    rows, flags = labelled_sample(docs, labels, "quality", training_rows, numbers("text"))
    if not rows:
        rows, flags = [text_statistics("")] * 2, np.array([0.0, 1.0])
    return fit_boosted_trees(np.array(rows), flags)


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The chance (0 to 1) that a text is of good quality; a null text counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.scores(np.array([text_statistics(t) for t in texts])))

    return F.pandas_udf(score, "double")(text)
