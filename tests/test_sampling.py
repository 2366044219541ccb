"""Whole-group sampling checked against a brute-force draw in Python."""

import hashlib
import math
import os

import pytest

from riskscope.operators.sampling import whole_group_sample


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 4294967296.0


def _brute(rows, fraction, seed):
    keys = sorted({r[0] for r in rows}, key=lambda k: (_u(seed, k), k))
    drawn = set(keys[:math.floor(fraction * len(keys) + 1e-9)])
    return sorted(r for r in rows if r[0] in drawn)


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.5, 1.0])
def test_matches_brute_force(spark, fraction):
    # small made-up rows: one hot key, repeated rows and a single-row key
    rows = [("hot", 1)] * 40 + [("hot", 2)] * 3 + [(f"c{i}", i) for i in range(9)] + [("c3", 3), ("solo", 7)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = sorted(tuple(r) for r in whole_group_sample(df, "k", fraction, 7).collect())
    assert got == _brute(rows, fraction, 7)
