"""Special functions for tests and intervals on aggregated rows.

Spark has no beta, gamma or binomial quantiles, and SciPy is not assumed.
These helpers only ever see aggregated rows (one per cohort or bin), applied
through the vectorised ``pandas_udf`` wrappers at the bottom, so the work
stays inside Spark tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

def normal_two_sided_p(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _fraction(part: Callable[[int], float]) -> float:
    """1 / (1 + part(1) / (1 + part(2) / (1 + ...))).

    Evaluated from the inside out, twice as deep each time until it settles.
    """
    depth, last = 16, math.inf
    while depth < 1 << 22:
        value = 1.0
        for k in range(depth, 0, -1):
            value = 1.0 + part(k) / value
        if abs(value - last) <= 1e-15 * abs(value):
            break
        depth, last = 2 * depth, value
    return 1.0 / value


def gamma_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), by NIST DLMF 8.7.1 for small x and 8.9.2 else."""
    if x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1.0:
        return scale / x * _fraction(lambda k: (k / 2 if k % 2 == 0 else (k + 1) / 2 - a) / x)
    powers = itertools.accumulate(itertools.count(1), lambda term, k: term * x / (a + k), initial=1.0 / a)
    return 1.0 - scale * math.fsum(itertools.takewhile(lambda term: term > 1e-18 / a, powers))


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution."""
    if stat is None or dof is None or dof <= 0 or math.isnan(stat):
        return float("nan")
    return gamma_upper_regularized(dof / 2.0, stat / 2.0)


def beta_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function, by NIST DLMF 8.17.22."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - beta_regularized(b, a, 1.0 - x)  # the fraction settles fast on this side only

    def part(k: int) -> float:
        m = k // 2
        top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        return top * x / ((a + k - 1) * (a + k))

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a * _fraction(part)


def beta_quantile(q: float, a: float, b: float) -> float:
    """Quantile of Beta(a, b) by bisection on the regularized incomplete beta."""
    if q <= 0.0:
        return 0.0
    if q >= 1.0:
        return 1.0
    lo, hi = 0.0, 1.0
    for _ in range(100):
        mid = 0.5 * (lo + hi)
        if beta_regularized(a, b, mid) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-15:
            break
    return 0.5 * (lo + hi)


def binomial_cdf(k: int, n: int, p: float) -> float:
    if k < 0:
        return 0.0
    if k >= n:
        return 1.0
    if p <= 0.0:
        return 1.0
    if p >= 1.0:
        return 0.0
    return beta_regularized(n - k, k + 1, 1.0 - p)


def binomial_quantile(q: float, n: int, p: float) -> int:
    """Smallest k whose cumulative probability under Binomial(n, p) is >= q."""
    if n <= 0:
        return 0
    if p <= 0.0:
        return 0
    if p >= 1.0:
        return n
    lo, hi = -1, n  # cdf(lo) < q <= cdf(hi)
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if binomial_cdf(mid, n, p) >= q - 1e-12:
            hi = mid
        else:
            lo = mid
    return hi


@F.pandas_udf(T.DoubleType())
def binomial_rate_quantile(n: pd.Series, p: pd.Series, q: pd.Series) -> pd.Series:
    """Quantile q of Binomial(n, p) divided by n, vectorised over aggregated rows."""
    out = []
    for ni, pi, qi in zip(n, p, q):
        if pd.isna(ni) or pd.isna(pi) or ni <= 0:
            out.append(np.nan)
        else:
            out.append(binomial_quantile(float(qi), int(ni), float(pi)) / float(ni))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def beta_quantile_udf(q: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for qi, ai, bi in zip(q, a, b):
        if pd.isna(qi) or pd.isna(ai) or pd.isna(bi) or ai <= 0 or bi <= 0:
            out.append(np.nan)
        else:
            out.append(beta_quantile(float(qi), float(ai), float(bi)))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(float(s), float(d)) if not (pd.isna(s) or pd.isna(d)) else np.nan
                      for s, d in zip(stat, dof)], dtype="float64")
