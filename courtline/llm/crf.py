"""Linear-chain conditional random fields over many sequences at once.

Sequences lie one behind another in flat arrays.  Each step handles the items at one position of
all sequences that are that long, so the work is in NumPy and long sequences need no padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Dense:
    """Features of the items as a matrix."""

    def __init__(self, values: np.ndarray):
        self.values, (self.items, self.width) = values, values.shape

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights

    def gather(self, slopes: np.ndarray) -> np.ndarray:
        return self.values.T @ slopes


class Sparse:
    """Features that an item has or has not: ``column[i]`` belongs to item ``row[i]``."""

    def __init__(self, row: np.ndarray, column: np.ndarray, items: int, width: int):
        self.row, self.column, self.items, self.width = row, column, items, width

    def only(self, items: np.ndarray) -> Sparse:
        """The features of the given distinct items, which get the numbers 0, 1, ..."""
        number = np.full(self.items, -1)
        number[items] = np.arange(len(items))
        here = number[self.row] >= 0
        return Sparse(number[self.row[here]], self.column[here], len(items), self.width)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.row, w[self.column], self.items) for w in np.ascontiguousarray(weights.T)], 1)

    def gather(self, slopes: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.column, s[self.row], self.width) for s in np.ascontiguousarray(slopes.T)], 1)


def by_position(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items of all sequences position by position, and where each position begins there.

    ``limits`` bounds the sequences, none of them empty.  Longer sequences come first, so those
    that reach a position are the first ones at the position before it.
    """
    size = np.diff(limits)
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), "right")
    begin = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    rank = np.empty(len(size), np.int64)
    rank[order] = np.arange(len(size))
    place = begin[np.arange(limits[-1]) - np.repeat(limits[:-1], size)] + np.repeat(rank, size)
    item = np.empty(limits[-1], np.int64)
    item[place] = np.arange(limits[-1])
    return item, begin


@dataclass
class LinearChain:
    emission: np.ndarray  # feature x label
    transition: np.ndarray  # label before x label after

    def marginals(self, scores: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each item's labels, and the expected number of each transition."""
        item, begin = by_position(limits)
        here = np.ascontiguousarray(scores[item].T)
        here = np.exp(here - here.max(0, initial=-np.inf)) + 1e-30
        move = np.exp(self.transition)
        before, after = here.copy(), np.ones_like(here)
        for t in range(len(begin) - 1):
            now = slice(begin[t], begin[t + 1])
            if t:
                before[:, now] *= move.T @ before[:, begin[t - 1] : begin[t - 1] + begin[t + 1] - begin[t]]
            before[:, now] /= before[:, now].sum(0)
        moves = np.zeros_like(move)
        for t in range(len(begin) - 2, 0, -1):
            now, last = slice(begin[t], begin[t + 1]), slice(begin[t - 1], begin[t - 1] + begin[t + 1] - begin[t])
            onward = here[:, now] * after[:, now]
            back = move @ onward
            moves += (before[:, last] / (before[:, last] * back).sum(0)) @ onward.T * move
            after[:, last] = back / back.sum(0)
        both = before * after
        out = np.empty(scores.shape)
        out[item] = (both / both.sum(0)).T
        return out, moves

    def best_labels(self, scores: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The most probable labelling of each sequence (Viterbi)."""
        item, begin = by_position(limits)
        best = np.ascontiguousarray(scores[item].T)
        origin, label = np.zeros(best.shape, np.int8), np.zeros(len(item), np.int8)
        for t in range(1, len(begin) - 1):
            now = slice(begin[t], begin[t + 1])
            ways = best[:, None, begin[t - 1] : begin[t - 1] + begin[t + 1] - begin[t]] + self.transition[:, :, None]
            origin[:, now] = ways.argmax(0)
            best[:, now] += ways.max(0)
        for t in range(len(begin) - 2, -1, -1):
            now, longer = slice(begin[t], begin[t + 1]), begin[t + 2] - begin[t + 1] if t + 2 < len(begin) else 0
            label[now] = best[:, now].argmax(0)
            if longer:
                after = np.arange(begin[t + 1], begin[t + 2])
                label[begin[t] : begin[t] + longer] = origin[label[after], after]
        out = np.empty(len(item), np.int8)
        out[item] = label
        return out


def fit(features: Dense | Sparse, item: np.ndarray, label: np.ndarray, limits: np.ndarray, labels: int, passes: int = 30, rate: float = 0.15, shrink: float = 1e-6) -> LinearChain:
    """Maximise the likelihood of labelled sequences by gradient steps of adapted size.

    Position i of the sequences has the features of ``item[i]`` and the label ``label[i]``.
    """
    model = LinearChain(np.zeros((features.width, labels)), np.zeros((labels, labels)))
    inside = np.ones(len(label), bool)
    inside[limits[:-1]] = False
    second = np.flatnonzero(inside)
    seen = np.bincount(label[second - 1] * labels + label[second], minlength=labels**2).reshape(labels, labels)
    truth = np.eye(labels)[label]
    parts = [model.emission, model.transition]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for turn in range(1, passes + 1):
        found, moves = model.marginals(features.dot(model.emission)[item], limits)
        wrong = truth - found
        slopes = np.stack([np.bincount(item, wrong[:, k], features.items) for k in range(labels)], 1)
        for p, m, s, slope in zip(parts, mean, square, (features.gather(slopes), seen - moves), strict=True):
            slope = slope / len(label) - shrink * p
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            p += rate * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-9)
    return model
