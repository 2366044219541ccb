"""Boosted trees and random forests grown from sums of histograms.

Many trees grow together, one level at a time: all rows are summed by (tree,
node, feature, bin), and the sums alone decide every split of the level.  The
sums are as large as the model, never as the data, so one Spark job for each
level is all that a large table needs.

A forest's first trees, and the upper levels of its trees, are themselves the
smaller forest with the same seed, as a boosted model's first rounds are the
shorter model.  So one fit serves all grid points that differ only in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from .blocks import Block, Held, Spread, uniform

#: L2 penalty of leaf values, and least sum of second derivatives in a leaf.
LEAF_PENALTY, LEAF_CURVATURE = 1.0, 1.0
#: Trees of a forest that grow together, and rows that walk down all trees at once.
TREES_AT_ONCE, ROWS_AT_ONCE = 100, 512
#: Most combinations of bins for which features are counted together.
JOINT_BINS = 512


@dataclass(frozen=True)
class Trees:
    """Trees as arrays of tree by node; the children of node i are 2i + 1 (x <= threshold) and 2i + 2."""

    feature: np.ndarray    # -1 at a leaf
    threshold: np.ndarray
    value: np.ndarray      # what the tree adds to the output if it ends here
    size: np.ndarray       # training weight that reached the node
    depth: int
    boosted: bool          # the output is a log-odds margin, not a probability

    def smaller(self, trees: int, depth: int | None = None) -> "Trees":
        """The model of the first ``trees`` trees, each cut at ``depth``."""
        depth = min(self.depth, depth or self.depth)
        nodes = 2 ** (depth + 1) - 1
        parts = [a[:trees, :nodes].copy() for a in (self.feature, self.threshold, self.value, self.size)]
        parts[0][:, nodes // 2:] = -1
        if not self.boosted:
            parts[2] *= len(self.feature) / len(parts[2])
        return Trees(*parts, depth, self.boosted)

    def _levels(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """The node that every row (first axis) has reached in every tree, after 0, 1, ... levels."""
        trees, nodes = self.feature.shape
        root, leaf = np.arange(trees) * nodes, self.feature < 0
        feature, threshold = np.where(leaf, 0, self.feature).ravel(), np.where(leaf, np.inf, self.threshold).ravel()
        below = (np.where(leaf, np.arange(nodes), 2 * np.arange(nodes) + 1) + root[:, None]).ravel()
        x, start = np.ascontiguousarray(x), np.arange(len(x))[:, None] * x.shape[1]
        at = np.broadcast_to(root, (len(x), trees))
        yield at - root
        for _ in range(self.depth):
            at = below.take(at) + (x.take(start + feature.take(at)) > threshold.take(at))
            yield at - root

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The node at which every row (first axis) ends in every tree."""
        for node in self._levels(x):
            pass
        return node

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """What every tree (second axis) adds to the output of every row."""
        return self.value[np.arange(len(self.feature)), self.leaves(x)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return self.probabilities(x, [(len(self.feature), self.depth)])[:, 0]

    def probabilities(self, x: np.ndarray, sizes: list[tuple[int, int]]) -> np.ndarray:
        """What the ``smaller`` model of each size (second axis) gives every row, from one walk down the trees."""
        models = [self.smaller(*size) for size in sizes]
        out = np.zeros((len(x), len(models)))
        for start in range(0, len(x), ROWS_AT_ONCE):
            for level, node in enumerate(self._levels(x[start:start + ROWS_AT_ONCE])):
                for i, model in enumerate(models):
                    if model.depth == level:
                        trees, nodes = model.value.shape
                        out[start:start + ROWS_AT_ONCE, i] = model.value.take(node[:, :trees] + np.arange(trees) * nodes).sum(1)
        return 1 / (1 + np.exp(-out)) if self.boosted else np.clip(out, 0.0, 1.0)

    def importance(self, features: int) -> np.ndarray:
        """Share of each feature in what splits gain: squared differences of child values by node size."""
        tree, node = np.nonzero(self.feature >= 0)
        left, right = self.size[tree, 2 * node + 1], self.size[tree, 2 * node + 2]
        gained = left * right / np.maximum(left + right, 1e-300) * (self.value[tree, 2 * node + 1] - self.value[tree, 2 * node + 2]) ** 2
        total = np.bincount(self.feature[tree, node], gained, features)
        return total / (total.sum() or 1.0)


def _coded(block: Block, cuts: list[np.ndarray]) -> Block:
    """The block with a row for each feature: for each value the number of the feature's cuts below it."""
    codes = np.zeros((len(cuts), len(block.y)), np.min_scalar_type(max(len(c) for c in cuts)))
    for i, c in enumerate(cuts if len(block.y) else ()):
        codes[i] = np.searchsorted(c, block.x[:, i])
    return replace(block, x=codes)


def _places(codes: np.ndarray, rows: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Node of the rows in a growing tree after ``levels`` levels."""
    nodes, leaf = np.arange(len(feature)), feature < 0
    start, cut = np.where(leaf, 0, feature) * codes.shape[1], np.where(leaf, np.iinfo("int64").max, cut)
    below = np.where(leaf, nodes, 2 * nodes + 1)
    node = np.zeros(len(rows), "int64")
    for _ in range(levels):
        node = below.take(node) + (codes.take(start.take(node) + rows) > cut.take(node))
    return node


def _joined(features: list[int], bins: list[int]) -> list[tuple[int, ...]]:
    """The features in groups whose bins have few combinations, so that rows are counted once for each group."""
    groups, combinations = [], 1
    for f in features:
        combinations *= bins[f]
        if not groups or combinations > JOINT_BINS:
            groups.append([])
            combinations = bins[f]
        groups[-1].append(f)
    return [tuple(g) for g in groups]


def _shared_sums(codes: np.ndarray, bins: list[int], width: int, rows: np.ndarray, node: np.ndarray, values: list, groups: list, joint: dict) -> list:
    """For each group of features the sums by statistic, node and combination of bins.  ``joint`` keeps the codes of combinations."""
    found = []
    for group in groups:
        if group not in joint:
            joint[group] = np.ravel_multi_index([codes[f] for f in group], [bins[f] for f in group])
        combinations = int(np.prod([bins[f] for f in group]))
        code = joint[group] if len(rows) == codes.shape[1] else joint[group].take(rows)
        cell = node * combinations + code
        found.append(np.stack([np.bincount(cell, v, width * combinations) for v in values]))
    return found


def _level_sums(block: Block, statistics, bins: list[int], trees: np.ndarray, feature, cut, level: int, chosen) -> np.ndarray:
    """Sums of the rows' statistics by tree, statistic, node of the level, candidate feature and bin.

    ``statistics(block)`` gives for a tree the rows it learns from and their
    values; ``chosen`` has the candidates of all nodes, or of each node."""
    width, first, most = 2 ** level, 2 ** level - 1, max(bins)
    codes, of = block.x, statistics(block)
    sums, joint, alike, repeats, latest = None, {}, {}, [], None
    for t, (tree, wanted) in enumerate(zip(trees, chosen)):
        sample = of(tree)
        if latest is not None and sample is latest[0] and all(map(np.array_equal, latest[2:], (feature[tree], cut[tree], wanted))):
            repeats.append((t, latest[1]))  # so far the same tree, though later splits may differ
            continue
        latest = sample, t, feature[tree], cut[tree], wanted
        rows, values = sample
        node = _places(codes, rows, feature[tree], cut[tree], level) - first
        if node.size and node.min() < 0:  # ended in a leaf above
            inside = np.flatnonzero(node >= 0)
            rows, node, values = rows[inside], node[inside], [v[inside] for v in values]
        if sums is None:
            sums = np.zeros((len(trees), len(values), width, chosen.shape[2], most))
        if len(wanted) == 1:
            groups = _joined(wanted[0].tolist(), bins)
            for g, found in zip(groups, _shared_sums(codes, bins, width, rows, node, values, groups, joint)):
                alike.setdefault((tuple(wanted[0]), g), []).append((t, found))
            continue
        for c, candidate in enumerate(wanted.T):
            cell = node * most + codes.take(candidate.take(node) * codes.shape[1] + rows)
            for s, v in enumerate(values):
                sums[t, s, :, c] = np.bincount(cell, v, width * most).reshape(width, most)
    for (wanted, group), found in alike.items():
        some = np.array([t for t, _ in found])
        table = np.stack([f for _, f in found]).reshape(len(some), -1, width, *[bins[f] for f in group])
        for axis, f in enumerate(group):
            others = tuple(3 + a for a in range(len(group)) if a != axis)
            sums[some, :, :, wanted.index(f), :bins[f]] = table.sum(others)
    for t, same in repeats:
        sums[t] = sums[same]
    return sums


def _grow(blocks: Held | Spread, statistics, gain, cuts: list[np.ndarray], depths: np.ndarray, candidates) -> tuple:
    """Split features, cut numbers and statistics of one tree for each of ``depths``.

    ``blocks`` are coded by ``cuts``.  ``candidates(level)`` gives for each tree
    the features that all its nodes, or each of them, may split on; ``gain`` is
    told the sums on both sides of every cut, and of which trees.  Gains are
    compared in single precision, so the order in which partitions are summed
    doesn't decide between equal splits.
    """
    trees, nodes = len(depths), 2 ** (int(depths.max()) + 1) - 1
    sizes = [len(c) + 1 for c in cuts]
    bins = max(sizes)
    feature, cut, totals = np.full((trees, nodes), -1), np.zeros((trees, nodes), "int64"), None
    for level in range(int(depths.max())):
        growing = np.flatnonzero(depths > level)
        chosen = candidates(level)[growing]
        sums = blocks.total(partial(_level_sums, statistics=statistics, bins=sizes, trees=growing, feature=feature.copy(),
                                    cut=cut.copy(), level=level, chosen=chosen)).transpose(0, 2, 3, 4, 1)
        left = sums.cumsum(3)
        whole = left[:, :, :1, -1:]
        if totals is None:
            totals = np.zeros((trees, nodes, sums.shape[-1]))
            totals[:, 0] = whole[:, 0, 0, 0]
        gains = gain(left, whole - left, growing).astype("float32").reshape(len(growing), 2 ** level, -1)
        best = gains.argmax(2)
        some, node = np.nonzero(np.take_along_axis(gains, best[:, :, None], 2)[:, :, 0] > 1e-7)
        candidate, at = np.divmod(best[some, node], bins)
        tree, heap = growing[some], node + 2 ** level - 1
        feature[tree, heap], cut[tree, heap] = chosen[some, node % chosen.shape[1], candidate], at
        totals[tree, 2 * heap + 1] = left[some, node, candidate, at]
        totals[tree, 2 * heap + 2] = totals[tree, heap] - left[some, node, candidate, at]
    return feature, cut, totals


def _thresholds(feature: np.ndarray, cut: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    table = np.zeros((len(cuts), max(len(c) for c in cuts) + 1))
    for i, c in enumerate(cuts):
        table[i, :len(c)] = c
    return np.where(feature >= 0, table[feature, cut], 0.0)


def _slopes(block: Block, turn: int, shares: np.ndarray) -> Callable:
    """First and second derivatives of the log loss by margin, and weights, of the rows drawn this round."""
    drawn = uniform(block.ids, np.array([turn]))[:, 0]

    def of(tree: int) -> tuple[np.ndarray, list[np.ndarray]]:
        rows = np.flatnonzero(drawn < shares[tree])
        weight, p = block.weight[rows], 1 / (1 + np.exp(-block.state[tree, rows]))
        return rows, [weight * (p - block.y[rows]), weight * p * (1 - p), weight]

    return of


def _boost_gain(left: np.ndarray, right: np.ndarray, _trees: np.ndarray) -> np.ndarray:
    def score(s: np.ndarray) -> np.ndarray:
        return s[..., 0] ** 2 / (s[..., 1] + LEAF_PENALTY)

    enough = np.minimum(left[..., 1], right[..., 1]) >= LEAF_CURVATURE
    return np.where(enough, score(left) + score(right) - score(left + right), -1.0)


def _add_round(block: Block, feature, cut, value) -> Block:
    levels, rows = value.shape[1].bit_length() - 1, np.arange(len(block.y))
    return block.holding(block.state + np.stack([
        v.take(_places(block.x, rows, f, c, levels)) for f, c, v in zip(feature, cut, value)]))


def fit_boosted(blocks: Held | Spread, points: list[dict], cuts: list[np.ndarray]) -> list[Trees]:
    """One boosted model for each of ``points`` (rate, rounds, depth, subsample), all grown together.

    Newton steps on the log loss from a margin of 0.  The points must agree in
    their number of rounds.
    """
    rounds, = {p["rounds"] for p in points}
    depths, rates, shares = (np.array([p[k] for p in points]) for k in ("depth", "rate", "subsample"))
    everything = np.broadcast_to(np.arange(len(cuts)), (len(points), 1, len(cuts)))
    blocks = blocks.derived(partial(_unboosted, cuts=cuts, width=len(points)))
    grown = []
    for turn in range(rounds):
        feature, cut, totals = _grow(
            blocks, partial(_slopes, turn=turn, shares=shares), _boost_gain, cuts, depths, lambda level: everything)
        value = -rates[:, None] * totals[..., 0] / (totals[..., 1] + LEAF_PENALTY)
        if turn < rounds - 1:
            blocks.update(partial(_add_round, feature=feature, cut=cut, value=value))
        grown.append((feature, _thresholds(feature, cut, cuts), value, totals[..., 2]))
    blocks.release()
    return [Trees(*(np.stack([g[a][i] for g in grown]) for a in range(4)), int(depths.max()), True).smaller(rounds, int(depths[i]))
            for i in range(len(points))]


def _unboosted(block: Block, cuts: list[np.ndarray], width: int) -> Block:
    return _coded(block, cuts).holding(np.zeros((width, len(block.y))))


#: How likely a row is drawn at most 0, 1, ... times when as many rows are drawn as there are.
_DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8, 9]))


def _drawn(block: Block, trees: np.ndarray) -> Callable:
    """Weight and weighted outcome of the rows in the bootstrap sample of every tree."""
    latest = {}  # trees with the same number, which have the same sample, follow each other

    def of(tree: int) -> tuple[np.ndarray, list[np.ndarray]]:
        number = trees[tree]
        if number not in latest:
            times = np.searchsorted(_DRAWN, uniform(block.ids, np.array([number + 1_000_003]))[:, 0], "right")
            rows = np.flatnonzero(times)
            weight = block.weight[rows] * times[rows]
            latest.clear()
            latest[number] = rows, [weight, weight * block.y[rows]]
        return latest[number]

    return of


def _gini_gain(left: np.ndarray, right: np.ndarray, min_split: np.ndarray, min_leaf: np.ndarray) -> np.ndarray:
    def score(s: np.ndarray) -> np.ndarray:
        return (s[..., 1] ** 2 + (s[..., 0] - s[..., 1]) ** 2) / np.maximum(s[..., 0], 1e-300)

    whole = left + right
    allowed = (whole[..., 0] >= min_split) & (np.minimum(left[..., 0], right[..., 0]) >= min_leaf)
    return np.where(allowed, score(left) + score(right) - score(whole), -1.0)


def fit_forest(blocks: Held | Spread, point: dict, cuts: list[np.ndarray], seed: int = 0) -> Trees:
    """A random forest (trees, depth, min_split, min_leaf) of Gini trees on bootstrap samples.

    Each node splits on one of sqrt(features) features drawn for it.  The least
    sizes count drawn rows by their weight.
    """
    return fit_forests(blocks, [point], cuts, seed)[0]


def fit_forests(blocks: Held | Spread, points: list[dict], cuts: list[np.ndarray], seed: int = 0) -> list[Trees]:
    """``fit_forest`` for each of ``points``, all grown together on the same samples."""
    some = max(1, int(len(cuts) ** 0.5))
    blocks = blocks.derived(partial(_coded, cuts=cuts))
    parts = [[] for _ in points]
    for first in range(0, max(p["trees"] for p in points), TREES_AT_ONCE):
        grown = [(t, i) for t in range(first, first + TREES_AT_ONCE) for i, p in enumerate(points) if t < p["trees"]]
        trees, owner = np.array(grown).T

        def candidates(level: int) -> np.ndarray:
            drawn = {t: np.random.default_rng([seed, level, t]).random((2 ** level, len(cuts))).argsort(1)[:, :some] for t in set(trees.tolist())}
            return np.stack([drawn[t] for t in trees.tolist()])

        def gain(left: np.ndarray, right: np.ndarray, growing: np.ndarray) -> np.ndarray:
            min_split, min_leaf = (np.array([p[k] for p in points], float)[owner[growing], None, None, None] for k in ("min_split", "min_leaf"))
            return _gini_gain(left, right, min_split, np.maximum(min_leaf, 1e-9))

        depths = np.array([p["depth"] for p in points])[owner]
        feature, cut, totals = _grow(blocks, partial(_drawn, trees=trees), gain, cuts, depths, candidates)
        share = totals[..., 1] / np.maximum(totals[..., 0], 1e-300)
        for i, point in enumerate(points):
            own = owner == i
            parts[i].append((feature[own], _thresholds(feature, cut, cuts)[own], share[own] / point["trees"], totals[own, :, 0]))
    blocks.release()
    deepest = max(p["depth"] for p in points)
    return [Trees(*(np.concatenate(p) for p in zip(*part)), deepest, False).smaller(point["trees"], point["depth"])
            for part, point in zip(parts, points)]
