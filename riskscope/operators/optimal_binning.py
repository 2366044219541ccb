"""Supervised binning that maximises information value (IV).

Spark reduces every variable to a bounded histogram of event / non-event
counts: numeric variables over at most ``max_cells`` cells whose edges are
approximate quantiles, categorical variables over their categories.  The
histograms (a few hundred rows per variable, whatever the table size) are
the only thing that reaches the driver; the fit below works on them alone.

Fit, per variable:

1. Pre-binning: best-first Gini splits over the ordered cells, each pre-bin
   holding at least ``min_prebin_size`` of the population, at most
   ``max_n_prebins`` pre-bins.  Categories are ordered by event rate first.
2. Merge: dynamic programming over contiguous groups of pre-bins finds the
   highest-IV binning in which every bin holds both classes and, optionally,
   the event rate follows a trend, adjacent bins differ significantly
   (chi-square p-value <= ``max_pvalue``) and there are at most
   ``max_n_bins`` bins.  Every constraint involves at most two adjacent bins,
   so the search over (last bin, phase, bin count) states is exact.
"""

from __future__ import annotations

import heapq
import json
import math
from dataclasses import dataclass, field

from ..functions.special import chi2_sf

TRENDS = ("ascending", "descending", "peak", "valley")


@dataclass
class VariableBins:
    """Fitted bins of one variable (small, JSON-serialisable state)."""

    variable: str
    dtype: str  # 'numerical' or 'categorical'
    splits: list[float] = field(default_factory=list)  # numeric: inner left-closed edges
    groups: list[list[str]] = field(default_factory=list)  # categorical: categories per bin
    events: list[int] = field(default_factory=list)
    non_events: list[int] = field(default_factory=list)
    missing_events: int = 0
    missing_non_events: int = 0
    trend: str | None = None

    @property
    def n_bins(self) -> int:
        return len(self.events)

    def to_dict(self) -> dict:
        return self.__dict__.copy()

    @staticmethod
    def from_dict(d: dict) -> "VariableBins":
        return VariableBins(**d)


def dumps(bins: dict[str, VariableBins]) -> str:
    return json.dumps({k: v.to_dict() for k, v in bins.items()})


def loads(text: str) -> dict[str, VariableBins]:
    return {k: VariableBins.from_dict(v) for k, v in json.loads(text).items()}


# ------------------------------------------------------------------ helpers
def _gini_impurity(e: float, n: float) -> float:
    t = e + n
    return 0.0 if t <= 0 else 2.0 * e * n / t


def gini_prebins(events: list[int], non_events: list[int], min_size: float,
                 max_prebins: int) -> list[int]:
    """Start positions (cell indices) of the pre-bins, always beginning with 0."""
    m = len(events)
    pe = [0] * (m + 1)
    pn = [0] * (m + 1)
    for i in range(m):
        pe[i + 1] = pe[i] + events[i]
        pn[i + 1] = pn[i] + non_events[i]

    def best_split(a: int, b: int):
        te, tn = pe[b] - pe[a], pn[b] - pn[a]
        parent = _gini_impurity(te, tn)
        best = None
        for c in range(a + 1, b):
            le, ln = pe[c] - pe[a], pn[c] - pn[a]
            re, rn = te - le, tn - ln
            if le + ln < min_size or re + rn < min_size:
                continue
            gain = parent - _gini_impurity(le, ln) - _gini_impurity(re, rn)
            if gain > 1e-12 and (best is None or gain > best[0]):
                best = (gain, c)
        return best

    starts = [0]
    heap: list = []
    first = best_split(0, m)
    if first:
        heapq.heappush(heap, (-first[0], 0, m, first[1]))
    leaves = 1
    while heap and leaves < max_prebins:
        _, a, b, c = heapq.heappop(heap)
        starts.append(c)
        leaves += 1
        for lo, hi in ((a, c), (c, b)):
            s = best_split(lo, hi)
            if s:
                heapq.heappush(heap, (-s[0], lo, hi, s[1]))
    return sorted(starts)


def chi2_2x2_pvalue(e1: float, n1: float, e2: float, n2: float) -> float:
    """Pearson chi-square p-value (no continuity correction) of a 2x2 table."""
    t = e1 + n1 + e2 + n2
    r1, r2, ce, cn = e1 + n1, e2 + n2, e1 + e2, n1 + n2
    if min(r1, r2, ce, cn) <= 0:
        return 1.0
    stat = 0.0
    for o, r, c in ((e1, r1, ce), (n1, r1, cn), (e2, r2, ce), (n2, r2, cn)):
        exp = r * c / t
        stat += (o - exp) ** 2 / exp
    return chi2_sf(stat, 1.0)


def _trend_ok(trend: str | None, phase: int, r1: float, r2: float) -> int | None:
    """New phase after moving from rate r1 to r2, or None if not allowed."""
    if trend is None:
        return phase
    if trend == "ascending":
        return 0 if r2 > r1 else None
    if trend == "descending":
        return 0 if r2 < r1 else None
    up, down = r2 > r1, r2 < r1
    if trend == "peak":
        if phase == 0:
            return 0 if up else (1 if down else None)
        return 1 if down else None
    if trend == "valley":
        if phase == 0:
            return 0 if down else (1 if up else None)
        return 1 if up else None
    raise ValueError(f"unknown trend {trend!r}")


def optimal_merge(events: list[int], non_events: list[int], total_events: float,
                  total_non_events: float, trend: str | None = None,
                  max_pvalue: float | None = None, max_n_bins: int | None = None
                  ) -> tuple[list[int], float] | None:
    """Highest-IV grouping of consecutive pre-bins; returns (bin start
    positions, IV) or None when no grouping meets the constraints."""
    m = len(events)
    pe = [0] * (m + 1)
    pn = [0] * (m + 1)
    for i in range(m):
        pe[i + 1] = pe[i] + events[i]
        pn[i + 1] = pn[i] + non_events[i]
    te = max(total_events, 1e-300)
    tn = max(total_non_events, 1e-300)

    def seg(i, j):
        return pe[j] - pe[i], pn[j] - pn[i]

    def iv(i, j):
        e, n = seg(i, j)
        a, b = n / tn, e / te
        return (a - b) * math.log(a / b)

    def feasible(i, j):
        e, n = seg(i, j)
        return e > 0 and n > 0

    def rate(i, j):
        e, n = seg(i, j)
        return e / (e + n)

    use_k = max_n_bins is not None
    # state: (i, j, phase, k) -> (value, parent_state)
    best: dict = {}
    frontier_by_end: dict[int, list] = {j: [] for j in range(m + 1)}
    for j in range(1, m + 1):
        if feasible(0, j):
            st = (0, j, 0, 1 if use_k else 0)
            best[st] = (iv(0, j), None)
            frontier_by_end[j].append(st)
    for j in range(1, m):
        for st in frontier_by_end[j]:
            val, _ = best[st]
            i, _, phase, k = st
            if use_k and k + 1 > max_n_bins:
                continue
            e1, n1 = seg(i, j)
            r1 = rate(i, j)
            for l in range(j + 1, m + 1):
                if not feasible(j, l):
                    continue
                nph = _trend_ok(trend, phase, r1, rate(j, l))
                if nph is None:
                    continue
                if max_pvalue is not None:
                    e2, n2 = seg(j, l)
                    if chi2_2x2_pvalue(e1, n1, e2, n2) > max_pvalue:
                        continue
                nst = (j, l, nph, k + 1 if use_k else 0)
                nv = val + iv(j, l)
                if nst not in best or nv > best[nst][0] + 1e-15:
                    if nst not in best:
                        frontier_by_end[l].append(nst)
                    best[nst] = (nv, st)
    finals = [(best[st][0], st) for st in frontier_by_end[m]]
    if not finals:
        return None
    value, st = max(finals, key=lambda x: x[0])
    starts = []
    while st is not None:
        starts.append(st[0])
        st = best[st][1]
    return sorted(starts), value


def rates_trend(events: list[int], non_events: list[int]) -> str:
    """'ascending', 'descending', 'peak', 'valley' or 'undefined' for a rate sequence."""
    rates = [e / (e + n) if e + n > 0 else 0.0 for e, n in zip(events, non_events)]
    if len(rates) < 2:
        return "undefined"
    diffs = [b - a for a, b in zip(rates, rates[1:])]
    if all(d > 0 for d in diffs):
        return "ascending"
    if all(d < 0 for d in diffs):
        return "descending"
    signs = [1 if d > 0 else (-1 if d < 0 else 0) for d in diffs]
    if 0 in signs:
        return "undefined"
    changes = sum(1 for a, b in zip(signs, signs[1:]) if a != b)
    if changes == 1:
        return "peak" if signs[0] > 0 else "valley"
    return "undefined"


@dataclass
class BinningParams:
    max_n_prebins: int = 20
    min_prebin_size: float = 0.05
    trend: str | None = None  # None, one of TRENDS, or 'auto'
    max_pvalue: float | None = None
    max_n_bins: int | None = None
    split_digits: int | None = None


def _merge_with_trend(ev, ne, te, tn, params: BinningParams):
    if params.trend != "auto":
        res = optimal_merge(ev, ne, te, tn, params.trend, params.max_pvalue, params.max_n_bins)
        return res, params.trend
    best = None
    for t in TRENDS:  # monotone first: a peak or valley must do strictly better
        res = optimal_merge(ev, ne, te, tn, t, params.max_pvalue, params.max_n_bins)
        if res is not None and (best is None or res[1] > best[0][1] + 1e-12):
            best = (res, t)
    return best if best else (None, "ascending")


def fit_variable(variable: str, dtype: str, cell_keys: list, cell_events: list[int],
                 cell_non_events: list[int], missing_events: int, missing_non_events: int,
                 params: BinningParams) -> VariableBins:
    """Fit one variable from its ordered cells.

    ``cell_keys`` are the cells' lower edges (numeric; the first is -inf) or
    their category names (categorical, already ordered by event rate).
    """
    te = sum(cell_events) + missing_events
    tn = sum(cell_non_events) + missing_non_events
    min_size = params.min_prebin_size * (te + tn)
    starts = gini_prebins(cell_events, cell_non_events, min_size, params.max_n_prebins)
    bounds = starts + [len(cell_keys)]
    pre_e = [sum(cell_events[a:b]) for a, b in zip(bounds, bounds[1:])]
    pre_n = [sum(cell_non_events[a:b]) for a, b in zip(bounds, bounds[1:])]
    res, trend = _merge_with_trend(pre_e, pre_n, te, tn, params)
    if res is None:
        # no grouping meets the constraints: relax the trend, then everything
        res = optimal_merge(pre_e, pre_n, te, tn, None, None, params.max_n_bins)
        trend = None
    merged_starts = res[0] if res else [0]
    cell_starts = [starts[s] for s in merged_starts]
    cb = cell_starts + [len(cell_keys)]
    ev = [sum(cell_events[a:b]) for a, b in zip(cb, cb[1:])]
    ne = [sum(cell_non_events[a:b]) for a, b in zip(cb, cb[1:])]
    out = VariableBins(variable=variable, dtype=dtype, events=ev, non_events=ne,
                       missing_events=int(missing_events), missing_non_events=int(missing_non_events),
                       trend=trend if trend else rates_trend(ev, ne))
    if dtype == "numerical":
        out.splits = [float(cell_keys[s]) for s in cell_starts[1:]]
    else:
        out.groups = [[str(k) for k in cell_keys[a:b]] for a, b in zip(cb, cb[1:])]
    return out


# ------------------------------------------------------------- the table
def _fmt(v: float) -> str:
    if v == float("-inf"):
        return "-inf"
    if v == float("inf"):
        return "inf"
    return format(v, ".10g")


def bin_labels(vb: VariableBins) -> list[str]:
    if vb.dtype == "numerical":
        edges = [float("-inf"), *vb.splits, float("inf")]
        return [f"[{_fmt(a)}, {_fmt(b)})" for a, b in zip(edges, edges[1:])]
    return ["[" + ", ".join(g) + "]" for g in vb.groups]


def woe_values(vb: VariableBins) -> list[float]:
    """WoE per fitted bin (0 for a bin lacking a class)."""
    te = sum(vb.events) + vb.missing_events
    tn = sum(vb.non_events) + vb.missing_non_events
    out = []
    for e, n in zip(vb.events, vb.non_events):
        a = n / tn if tn else 0.0
        b = e / te if te else 0.0
        out.append(math.log(a / b) if a > 0 and b > 0 else 0.0)
    return out


def table_rows(vb: VariableBins, with_trend: bool = False) -> list[tuple]:
    """Binning-table rows: bins 0..k-1, Special (-2), Missing (-1), Totals (-3).

    a, b are the row's shares of all non-events and events, m = (a+b)/2:
    woe = ln(a/b), iv = (a-b)*woe, js = (a ln(a/m) + b ln(b/m)) / 2; a row
    lacking a class gives 0; the totals row sums and has a null woe."""
    te = sum(vb.events) + vb.missing_events
    tn = sum(vb.non_events) + vb.missing_non_events
    total = te + tn
    labels = bin_labels(vb)
    entries = [(i, labels[i], vb.events[i], vb.non_events[i]) for i in range(vb.n_bins)]
    entries += [(-2, "Special", 0, 0), (-1, "Missing", vb.missing_events, vb.missing_non_events)]
    rows = []
    iv_sum = js_sum = 0.0
    for idx, label, e, n in entries:
        cnt = e + n
        a = n / tn if tn else 0.0
        b = e / te if te else 0.0
        if a > 0 and b > 0:
            woe = math.log(a / b)
            iv = (a - b) * woe
            m = (a + b) / 2
            js = (a * math.log(a / m) + b * math.log(b / m)) / 2
        else:
            woe = iv = js = 0.0
        iv_sum += iv
        js_sum += js
        row = (vb.variable, idx, label, int(cnt), cnt / total if total else 0.0, int(n), int(e),
               e / cnt if cnt else 0.0, woe, iv, js)
        rows.append(row + ((vb.trend,) if with_trend else ()))
    tot = (vb.variable, -3, "Totals", int(total), 1.0 if total else 0.0, int(tn), int(te),
           te / total if total else 0.0, None, iv_sum, js_sum)
    rows.append(tot + ((vb.trend,) if with_trend else ()))
    return rows


TABLE_SCHEMA = ("variable string, bin_index int, bin_label string, count long, count_share double, "
                "non_events long, events long, event_rate double, woe double, iv double, js double")
