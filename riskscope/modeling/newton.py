"""Penalised logistic regression by Newton steps on sums over all rows.

Every step sums gradient and curvature of all fits in one pass.  They are as
large as the features, so solving for the next coefficients is work for the
driver.  A fit ends when its optimality conditions hold, or raises an error.
"""

from __future__ import annotations

from functools import partial

import numpy as np

from .blocks import Block, Held, Spread

#: Largest violation of the optimality conditions per unit of weight, and most steps before giving up.
TOLERANCE, MOST_STEPS = 1e-9, 200


def _sums(block: Block, coefficients: np.ndarray) -> np.ndarray:
    """Per fit: total weight, loss, gradient and curvature, the intercept coming last."""
    fits, width = coefficients.shape
    out = np.zeros((fits, 2 + width + width * width))
    used = np.flatnonzero(block.weight)
    for start in range(0, len(used), 65_536):
        rows = used[start:start + 65_536]
        x = np.hstack([block.x[rows], np.ones((len(rows), 1))])
        y, w = block.y[rows], block.weight[rows]
        for fit, margin in enumerate((x @ coefficients.T).T):
            p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            curvature = x.T @ (x * (w * p * (1 - p))[:, None])
            out[fit] += np.concatenate([[w.sum(), w @ (np.logaddexp(0, margin) - y * margin)], x.T @ (w * (p - y)), curvature.ravel()])
    return out


def _next(b: np.ndarray, slope: np.ndarray, curvature: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The minimum of the penalised quadratic model around ``b``."""
    slope, curvature = slope + l2 * b, curvature + np.diag(l2)
    if not l1.any():
        return b - np.linalg.lstsq(curvature, slope, rcond=1e-12)[0]
    new, pull = b.copy(), slope.copy()  # pull: slope of the model at ``new``
    for _ in range(10_000):
        moved = 0.0
        for j in np.flatnonzero(np.diag(curvature) > 1e-300):
            aim = new[j] - pull[j] / curvature[j, j]
            value = np.sign(aim) * max(0.0, abs(aim) - l1[j] / curvature[j, j])
            if value != new[j]:
                moved = max(moved, abs(value - new[j]))
                pull += curvature[:, j] * (value - new[j])
                new[j] = value
        if moved < 1e-13:
            break
    return new


def fit_logistic(blocks: Held | Spread, features: int, penalties: list[tuple[float, float]]) -> np.ndarray:
    """Coefficients (intercept last) for each (l1, l2) of ``penalties``.

    Minimises the weighted sum of log losses plus l1 * sum |b| + l2 / 2 * sum b^2;
    the intercept isn't penalised.  Features that never vary get 0.
    """
    l1, l2 = (np.outer([p[i] for p in penalties], np.append(np.ones(features), 0.0)) for i in (0, 1))
    best, tried = np.zeros((len(penalties), features + 1)), np.zeros((len(penalties), features + 1))
    lowest, open_fits = np.full(len(penalties), np.inf), np.arange(len(penalties))
    for _ in range(MOST_STEPS):
        sums = blocks.total(partial(_sums, coefficients=tried[open_fits]))
        still = []
        for fit, (weight, loss, *rest) in zip(open_fits, sums):
            b = tried[fit]
            slope, curvature = np.array(rest[:features + 1]), np.array(rest[features + 1:]).reshape(features + 1, -1)
            value = loss + l1[fit] @ np.abs(b) + l2[fit] @ (b * b) / 2
            if value > lowest[fit] + 1e-11 * max(1.0, abs(value)):  # too far: halve the step
                tried[fit] = (tried[fit] + best[fit]) / 2
                still.append(fit)
                continue
            best[fit], lowest[fit] = b, value
            pull = slope + l2[fit] * b
            off = np.where(b != 0, np.abs(pull + np.sign(b) * l1[fit]), np.maximum(np.abs(pull) - l1[fit], 0))
            if off.max() > TOLERANCE * max(weight, 1.0):
                tried[fit] = _next(b, slope, curvature, l1[fit], l2[fit])
                still.append(fit)
        if not still:
            return best
        open_fits = np.array(still)
    raise RuntimeError(f"logistic fit not converged after {MOST_STEPS} steps; a stronger penalty may help")
