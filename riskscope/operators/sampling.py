"""Whole-group sampling: draw a fixed share of keys and keep all their rows.

The draw orders the distinct keys by a seeded hash (ties by the key) and
takes the first ``floor(fraction * n)``.  Only the distinct keys are ranked
(exact distributed running counts, never one task for the whole key set);
the cut is a single (hash, key) boundary, so the rows of the big table are
selected by a narrow filter against that one-row boundary instead of a join
that would shuffle every row by key and put a hot key into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sampling import uniform
from ..session import cut_lineage
from .ordered import running_totals


def sampled_key_boundary(keys: DataFrame, key: str, fraction: float, seed) -> DataFrame:
    """One row (``__bu``, ``__bk``): the seeded hash and key of the last drawn
    key, or no row when nothing is drawn."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    distinct = (keys.select(key).where(F.col(key).isNotNull()).distinct()
                .withColumn("__u", uniform(seed, F.col(key))).withColumn("__one", F.lit(1)))
    # the key set is read by the ranking (three times) and the count: materialise it once
    distinct = cut_lineage(distinct)
    ranked = running_totals(distinct, [], "__u", ["__one"], tie_cols=[key])
    n = distinct.agg(F.count(F.lit(1)).alias("__n"))
    # floor(fraction * n) with a guard against 0.3 * 10 = 2.9999999999999996
    take = F.floor(F.col("__n") * F.lit(fraction) + F.lit(1e-9)).cast("long")
    cut = n.select(take.alias("__take"))
    return (ranked.crossJoin(F.broadcast(cut)).where(F.col("cum___one") == F.col("__take"))
            .select(F.col("__u").alias("__bu"), F.col(key).alias("__bk")))


def whole_group_sample(df: DataFrame, key: str, fraction: float, seed) -> DataFrame:
    """Every row of ``df`` whose ``key`` is among the drawn keys, columns
    unchanged and repeated rows kept.  A key is wholly in or wholly out, the
    number of drawn keys is exactly floor(fraction * distinct keys), each key
    is equally likely, and the draw depends only on the seed and the key set."""
    if math.isnan(fraction):
        raise ValueError("fraction is NaN")
    boundary = sampled_key_boundary(df, key, fraction, seed)
    u = uniform(seed, F.col(key))
    inside = (u < F.col("__bu")) | ((u == F.col("__bu")) & (F.col(key) <= F.col("__bk")))
    return df.crossJoin(F.broadcast(boundary)).where(inside).select(*df.columns)
