import itertools
import random

import pytest
from pyspark.sql import functions as F

from riskscope.operators import ranking
from riskscope.plans.leads import contact_economics

# y = 0, 0, 1, 1 and p = .1, .4, .4, .8
SMALL = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_auc_small_case(spark):
    df = spark.createDataFrame(SMALL, "y int, p double").withColumn("g", F.lit("all"))
    r = ranking.auc_by_group(df, ["g"], "p", "y").first()
    assert r["auc"] == pytest.approx(0.875)
    assert 2 * r["auc"] - 1 == pytest.approx(0.75)
    brier = df.agg(F.avg((F.col("p") - F.col("y")) ** 2)).first()[0]
    assert brier == pytest.approx(0.1425)


def test_auc_matches_brute_force_and_lacks_class(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randint(0, 1), rnd.randint(0, 20) / 20) for g in ("a", "b") for _ in range(150)]
    rows += [("c", 0, 0.3), ("c", 0, 0.5)]
    df = spark.createDataFrame(rows, "g string, y int, p double")
    got = {r["g"]: r["auc"] for r in ranking.auc_by_group(df, ["g"], "p", "y").collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(_brute_auc([(y, p) for gg, y, p in rows if gg == g]))
    assert got["c"] is None


def test_best_f1_small_case(spark):
    df = spark.createDataFrame(SMALL, "y int, p double")
    r = ranking.best_f1(df, [], "p", "y").first()
    assert r["threshold"] == pytest.approx(0.4)
    assert r["f1"] == pytest.approx(0.8)


def test_roc_points_are_monotone_and_end_at_one(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), rnd.randint(0, 10) / 10) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, p double").withColumn("g", F.lit(1))
    pts = sorted(ranking.roc_points(df, ["g"], "p", "y").collect(), key=lambda r: -r["threshold"])
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    for a, b in zip(pts, pts[1:]):
        assert a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"]


def test_contact_economics_small_case(spark):
    df = spark.createDataFrame(SMALL, "y int, p double")
    rows = {r["threshold_index"]: r for r in contact_economics(df, 5.0, 10.0).collect()}
    best = [r for r in rows.values() if r["best"]]
    assert len(best) == 1 and best[0]["threshold_index"] == 10
    assert best[0]["contacts"] == 3 and best[0]["net_gain"] == pytest.approx(5.0)
    for i in range(99):
        assert rows[i]["contacts"] >= rows[i + 1]["contacts"]
