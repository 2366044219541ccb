import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscope.operators.ordered import exact_quantiles, running_totals, value_ranks, with_next


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b"]), i, rnd.randint(0, 30) / 3.0, rnd.randint(1, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id int, k double, v int")
    got = {(r["g"], r["id"]): r["cum_v"] for r in
           running_totals(df, ["g"], "k", ["v"], tie_cols=["id"], buckets=5).collect()}
    for g in ("a", "b"):
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (r[2], r[1]))
        acc = 0
        for r in part:
            acc += r[3]
            assert got[(g, r[1])] == acc


def test_descending_running_totals(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(10)], "k double, v int")
    got = {r["k"]: r["cum_v"] for r in running_totals(df, [], "k", ["v"], descending=True, buckets=3).collect()}
    assert got[9.0] == 1 and got[0.0] == 10


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([None, float(rnd.randint(0, 50))]) for _ in range(500)]
    df = spark.createDataFrame([("x", v) for v in vals] + [("y", 1.0), ("y", 2.0), ("y", 3.0), ("y", 10.0)],
                               "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    xs = np.array([v for v in vals if v is not None])
    for p in probs:
        assert got[("x", p)] == pytest.approx(np.quantile(xs, p))
    assert [got[("y", p)] for p in (0.25, 0.5, 0.75)] == pytest.approx([1.75, 2.5, 4.75])


@pytest.mark.parametrize("rows,distinct", [(1, 1), (2, 2), (7, 7), (9_999, 9_999), (60_000, 60_000), (60_000, 11), (60_001, 2)])
def test_exact_quantiles_at_every_size(spark, rows, distinct):
    df = spark.range(0, rows, 1, 5).select((F.pmod(F.col("id") * 7919, F.lit(distinct)) / 7).alias("v"))
    xs = np.array([(i * 7919 % distinct) / 7 for i in range(rows)])
    probs = [0.0, 0.001, 0.1, 0.25, 0.2501, 0.5, 0.75, 0.9999, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles(df, [], "v", probs).collect()}
    assert [got[q] for q in probs] == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12)


def test_exact_quantiles_join_many_groups(spark, monkeypatch):
    monkeypatch.setattr("riskscope.operators.ordered.BROADCAST_GROUPS", 3)
    df = spark.range(1000).select((F.col("id") % 10).alias("g"), F.when(F.col("id") % 10 < 9, F.col("id")).alias("v"))
    got = {r["g"]: r["value"] for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {g: 495.0 + g for g in range(9)}  # the tenth group has no values


def test_value_ranks_and_next(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (5.0,), (None,)], "v double").withColumn("g", F.lit(0))
    r = {x["v"]: (x["pos"], x["below"], x["n"]) for x in value_ranks(df, ["g"], "v").collect()}
    assert r == {1.0: (1, 0, 2), 2.0: (2, 2, 1), 5.0: (3, 3, 1)}
    nxt = with_next(value_ranks(df, ["g"], "v"), ["g"], "pos", ["v"])
    assert {x["v"]: x["v_next"] for x in nxt.collect()} == {1.0: 2.0, 2.0: 5.0, 5.0: None}
