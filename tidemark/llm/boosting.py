"""Histogram gradient-boosted trees and isotonic calibration in numpy.

Trees are fitted on a bounded sample and applied to every document inside Arrow
functions. All trees of a model have the same depth and are stored level by level in
flat arrays, so that many rows walk down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``features`` and ``cuts``: (trees, inner nodes); ``leaves``: (trees, leaves)."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees, inner = self.features.shape
        if not trees:
            return np.full(len(x), 1 / (1 + np.exp(-self.start)))
        at, rows, tree = np.zeros((len(x), trees), np.int64), np.arange(len(x))[:, None], np.arange(trees)
        for _ in range((inner + 1).bit_length() - 1):
            at = 2 * at + 1 + (x[rows, self.features[tree, at]] > self.cuts[tree, at])
        return 1 / (1 + np.exp(-self.start - self.leaves[tree, at - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, min_rows: int = 10, l2: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss of 0/1 labels ``y``.

    Each feature is cut into at most ``bins`` ranges of about equal row counts. A level
    of a tree sums gradients by node and range and takes the split of largest gain; a
    node without one passes all rows to its left. Without rows, or with one label only,
    the model has no trees and its score is that of the smoothed label share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    none = Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if not len(y) or y.min() == y.max():
        return none
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    margin, fitted = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = y - p, p * (1 - p)
        node, features, cuts = np.zeros(len(y), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            choice = np.full(width, -1)
            feature = np.zeros(width, np.int64)
            for f, code in enumerate(codes):
                sums = [np.bincount(node * bins + code, w, width * bins).reshape(width, bins) for w in (g, h, None)]
                left = [s.cumsum(axis=1) for s in sums]
                right = [s[:, -1:] - s for s in left]
                gain = left[0] ** 2 / (left[1] + l2) + right[0] ** 2 / (right[1] + l2) - left[0][:, -1:] ** 2 / (left[1][:, -1:] + l2)
                gain[(left[2] < min_rows) | (right[2] < min_rows)] = -1
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better], choice[better], feature[better] = gain[np.arange(width), at][better], at[better], f
            for n in np.flatnonzero(choice >= 0):
                features[first + n], cuts[first + n] = feature[n], edges[feature[n]][choice[n]]
            node = 2 * node + ((choice[node] >= 0) & (codes[feature[node], np.arange(len(y))] > choice[node]))
        leaves = rate * np.bincount(node, g, inner + 1) / (np.bincount(node, h, inner + 1) + l2)
        margin += leaves[node]
        fitted.append((features, cuts, leaves))
    return Trees(start, *(np.stack(part) for part in zip(*fitted)))


@dataclass
class Steps:
    """A rising curve from scores to probabilities, linear between its points."""

    scores: np.ndarray
    values: np.ndarray

    def apply(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.values)


def fit_isotonic(scores: np.ndarray, y: np.ndarray) -> Steps:
    """The rising curve closest to the labels, by pooling neighbours that fall."""
    if not len(y):
        return Steps(np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    blocks: list[list[float]] = []
    order = np.argsort(scores, kind="stable")
    for s, label in zip(scores[order], y[order]):
        blocks.append([label, 1, s, s])
        while len(blocks) > 1 and (blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1] or blocks[-2][3] == blocks[-1][2]):
            total, n, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], high]
    ends = np.array([(b[2], b[3]) for b in blocks]).reshape(-1)
    return Steps(ends, np.repeat([b[0] / b[1] for b in blocks], 2))


def out_of_fold(x: np.ndarray, y: np.ndarray, folds: int = 4, **settings) -> np.ndarray:
    """Scores of rows from trees that did not see them."""
    scores, fold = np.zeros(len(y)), np.arange(len(y)) % folds
    for k in range(folds):
        scores[fold == k] = fit_trees(x[fold != k], y[fold != k], **settings).score(x[fold == k])
    return scores
