"""Rating bands, iso-risk categories, decision recodes and policy overrides.

All are native ``when`` chains, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating grid on the probability scale: band and its inclusive upper bound.
PROBABILITY_CUTOFFS = [
    ("A1", 0.01), ("A2", 0.02), ("A3", 0.03), ("A4", 0.04),
    ("A5", 0.05), ("A6", 0.0667), ("A7", 0.0833), ("A8", 0.1),
]

# Rating grid on the score scale (10000 * (1 - p)): band and its inclusive lower bound.
SCORE_CUTOFFS = [
    ("A1", 9900), ("A2", 9800), ("A3", 9700), ("A4", 9600),
    ("A5", 9500), ("A6", 9333), ("A7", 9166), ("A8", 9000),
]

# Expected default rate of each rating band.
BAND_TARGET_RATES = [
    ("A1", 0.005), ("A2", 0.015), ("A3", 0.025), ("A4", 0.035),
    ("A5", 0.045), ("A6", 0.058), ("A7", 0.075), ("A8", 0.091),
]

RUN_OFF = "Run-off"
UWR_REJECTION = "uwr_rejection"
ACCEPTED_BANDS = [b for b, _ in PROBABILITY_CUTOFFS]

# Open intervals of the old score that map to an iso-risk band.
ISO_RISK_INTERVALS = [("A3", 8876, 9248), ("A6", 8516, 8875), ("A7", 8169, 8515)]
ISO_RISK_RUNOFF_MAX = 8169

# Decision reasons that replace the declared category.
INELIGIBILITY_REASONS = ["RejectionIneligibility", "PricingIneligibility", "BureauIneligibility"]


def _eq(col: Column, value) -> Column:
    """Null-safe equality that is false (never null) when ``col`` is null."""
    return F.coalesce(col == F.lit(value), F.lit(False))


def rating_from_probability(p: Column, null_band: str | None = RUN_OFF) -> Column:
    """First band whose upper bound holds (p <= bound); above the grid Run-off.

    A null probability gets ``null_band``; a probability outside [0, 1] is null.
    """
    expr = F.when(p.isNull(), F.lit(null_band)).when((p < 0) | (p > 1), F.lit(None))
    for band, bound in PROBABILITY_CUTOFFS:
        expr = expr.when(p <= bound, F.lit(band))
    return expr.otherwise(F.lit(RUN_OFF))


def rating_from_score(s: Column) -> Column:
    """First band whose lower bound holds (s >= bound); below or null Run-off;
    a score outside [0, 10000] is null."""
    expr = F.when(s.isNull(), F.lit(RUN_OFF)).when((s < 0) | (s > 10000), F.lit(None))
    for band, bound in SCORE_CUTOFFS:
        expr = expr.when(s >= bound, F.lit(band))
    return expr.otherwise(F.lit(RUN_OFF))


def band_target_rate(band: Column) -> Column:
    """Expected default rate of a band; null for anything outside A1..A8."""
    expr = None
    for b, rate in BAND_TARGET_RATES:
        expr = (F.when(band == b, F.lit(rate)) if expr is None
                else expr.when(band == b, F.lit(rate)))
    return expr.otherwise(F.lit(None).cast("double"))


def probability_to_score(p: Column) -> Column:
    return F.lit(10000.0) * (F.lit(1.0) - p)


def score_to_probability(s: Column) -> Column:
    return F.lit(1.0) - s / F.lit(10000.0)


def iso_risk_category(score: Column, rejection_flag: Column) -> Column:
    """Re-band an old score on the iso-risk grid; a rule rejection wins.

    Intervals are open, so scores on an interval end (and from 9248 up) fall
    through to ``problem``.
    """
    expr = F.when(_eq(rejection_flag, UWR_REJECTION), F.lit(UWR_REJECTION))
    for band, lo, hi in ISO_RISK_INTERVALS:
        expr = expr.when((score > lo) & (score < hi), F.lit(band))
    return (expr.when(score.isNull() | (score <= ISO_RISK_RUNOFF_MAX), F.lit(RUN_OFF))
            .otherwise(F.lit("problem")))


def _recode_terminal(col: Column) -> Column:
    return (F.when(_eq(col, "REJECTED"), F.lit(RUN_OFF))
            .when(_eq(col, "Uncategorized"), F.lit(UWR_REJECTION))
            .otherwise(col))


def category_detailed(reason: Column, declared: Column) -> Column:
    """The ineligibility reason when it is one of the three, else the declared band."""
    raw = F.when(reason.isin(*INELIGIBILITY_REASONS), reason).otherwise(declared)
    return _recode_terminal(raw)


def category_declared(reason: Column, declared: Column) -> Column:
    """Declared category with rejection and pricing/bureau reasons folded in."""
    raw = (F.when(_eq(reason, "RejectionIneligibility"), F.lit(UWR_REJECTION))
           .when(reason.isin("PricingIneligibility", "BureauIneligibility"), F.lit(RUN_OFF))
           .otherwise(declared))
    return _recode_terminal(raw)


def policy_overrides(category: Column, rejection_flag: Column, provider: Column,
                     lowcost_provider: str = "BP_LOWCOST",
                     lowcost_bands: tuple[str, ...] = ("A6", "A7")) -> Column:
    """Apply the replay overrides in order; each rule sees the earlier result.

    1. A8 becomes Run-off.  2. A rule rejection gives uwr_rejection.
    3. The low-cost provider's A6 / A7 become uwr_rejection.
    """
    step1 = F.when(_eq(category, "A8"), F.lit(RUN_OFF)).otherwise(category)
    step2 = F.when(_eq(rejection_flag, UWR_REJECTION), F.lit(UWR_REJECTION)).otherwise(step1)
    return (F.when(_eq(provider, lowcost_provider) & step2.isin(*lowcost_bands),
                   F.lit(UWR_REJECTION)).otherwise(step2))


def consistency_flag(score: Column) -> Column:
    """'consistent' iff the consistency score is exactly 10000 (null is inconsistent)."""
    return F.when(_eq(score, 10000), F.lit("consistent")).otherwise(F.lit("inconsistent"))
