"""Trees and logistic fits against plain versions, in one task and spread over partitions."""

import gc

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskscope.modeling import fitting, trees
from riskscope.modeling.blocks import Block, Held, Spread, uniform
from riskscope.modeling.fitting import Classifier, Fit, fit_all

draw = np.random.default_rng(11)
X = draw.integers(0, 5, (160, 4)).astype(float)
Y = ((X[:, 0] > 2) ^ (X[:, 1] > 1) ^ (draw.random(160) < 0.2)).astype(float)
WEIGHT = np.where(np.arange(160) % 8 == 0, 0.0, 1.0)
CUTS = [np.arange(4) + 0.5] * 4
IDS = np.arange(160).astype("uint64")


def plain_tree(rows, depth, stats, gain, value, features=lambda heap: range(4), heap=0):
    """Output of one tree for every row of X, grown by trying each split."""
    out = np.zeros(len(X))
    whole = stats[rows & True].sum(0)
    best = (1e-7, None)
    for f in features(heap) if depth else ():
        for c in CUTS[f]:
            left = stats[rows & (X[:, f] <= c)].sum(0)
            g = np.float32(gain(left, whole - left))
            if g > best[0]:
                best = (g, (f, c))
    if best[1] is None:
        out[rows] = value(whole)
        return out
    right = X[:, best[1][0]] > best[1][1]
    return plain_tree(rows & ~right, depth - 1, stats, gain, value, features, 2 * heap + 1) + \
        plain_tree(rows & right, depth - 1, stats, gain, value, features, 2 * heap + 2)


def test_boosting_matches_a_plain_version():
    margin = np.zeros(160)
    for _ in range(6):
        p = 1 / (1 + np.exp(-margin))
        stats = np.stack([WEIGHT * (p - Y), WEIGHT * p * (1 - p)], 1)

        def gain(a, b):
            return a[0] ** 2 / (a[1] + 1) + b[0] ** 2 / (b[1] + 1) - (a + b)[0] ** 2 / ((a + b)[1] + 1) if min(a[1], b[1]) >= 1 else -1

        margin = margin + plain_tree(np.ones(160, bool), 3, stats, gain, lambda s: -0.3 * s[0] / (s[1] + 1))
    points = [{"rate": 0.3, "rounds": 6, "depth": d, "subsample": s} for d, s in ((3, 1.0), (1, 1.0), (3, 0.5))]
    models = trees.fit_boosted(Held(Block(IDS, Y, WEIGHT, X)), points, CUTS)
    assert np.allclose(models[0].outputs(X).sum(1), margin)
    alone = trees.fit_boosted(Held(Block(IDS, Y, WEIGHT, X)), [points[1] | {"rounds": 4}], CUTS)[0]
    assert np.allclose(alone.probability(X), models[1].smaller(4).probability(X))
    assert not np.allclose(models[0].probability(X), models[2].probability(X))


def test_forest_matches_a_plain_version():
    point = {"trees": 12, "depth": 3, "min_split": 5, "min_leaf": 2}
    forest = trees.fit_forest(Held(Block(IDS, Y, WEIGHT, X)), point, CUTS)
    out = np.zeros(160)
    for t in range(12):
        drawn = WEIGHT * np.searchsorted(trees._DRAWN, uniform(IDS, np.array([t + 1_000_003]))[:, 0], "right")
        assert 100 < drawn.sum() < 180

        def gain(a, b):
            def pure(s):
                return (s[1] ** 2 + (s[0] - s[1]) ** 2) / s[0]
            return pure(a) + pure(b) - pure(a + b) if min(a[0], b[0]) >= 2 and a[0] + b[0] >= 5 else -1

        def features(heap, t=t):
            level = (heap + 1).bit_length() - 1
            return np.random.default_rng([0, level, t]).random((2 ** level, 4)).argsort(1)[heap + 1 - 2 ** level, :2]

        out += plain_tree(np.ones(160, bool), 3, np.stack([drawn, drawn * Y], 1), gain, lambda s: s[1] / s[0], features)
    assert np.allclose(forest.probability(X), out / 12)
    shallow = trees.fit_forest(Held(Block(IDS, Y, WEIGHT, X)), point | {"trees": 5, "depth": 1}, CUTS)
    assert np.allclose(shallow.probability(X), forest.smaller(5, 1).probability(X))
    assert forest.importance(4).sum() == pytest.approx(1) and forest.importance(4)[:2].sum() > 0.5


def test_rows_are_counted_once_for_forests_whose_trees_are_still_alike(monkeypatch):
    point = {"trees": 6, "depth": 3, "min_split": 2, "min_leaf": 1}
    walks, places = [], trees._places
    monkeypatch.setattr(trees, "_places", lambda *a: walks.append(1) or places(*a))
    alone = [trees.fit_forest(Held(Block(IDS, Y, WEIGHT, X)), p, CUTS) for p in (point, point | {"min_leaf": 30})]
    apart = len(walks)
    together = trees.fit_forests(Held(Block(IDS, Y, WEIGHT, X)), [point, point, point | {"min_leaf": 30}], CUTS)
    assert len(walks) - apart <= apart - 6  # the roots, at least, are shared
    for one, other in zip((alone[0], alone[0], alone[1]), together):
        assert np.array_equal(one.feature, other.feature) and np.allclose(one.value, other.value)


def test_features_counted_together_keep_their_own_sums(monkeypatch):
    bins = [1, 5, 3, 5, 2]  # the first feature never varies
    x = np.stack([draw.integers(0, b, 160) for b in bins], 1).astype(float)
    cuts = [np.arange(b - 1) + 0.5 for b in bins]
    points = [{"rate": 0.3, "rounds": 5, "depth": d, "subsample": 0.8} for d in (1, 3)]
    assert trees._joined([0, 1, 2, 3, 4], bins) == [(0, 1, 2, 3, 4)]
    together = trees.fit_boosted(Held(Block(IDS, Y, WEIGHT, x)), points, cuts)
    monkeypatch.setattr(trees, "JOINT_BINS", 5)
    assert trees._joined([0, 1, 2, 3, 4], bins) == [(0, 1), (2,), (3,), (4,)]
    for one, other in zip(together, trees.fit_boosted(Held(Block(IDS, Y, WEIGHT, x)), points, cuts)):
        assert np.array_equal(one.feature, other.feature) and np.allclose(one.value, other.value)
    sizes = [(2, 3), (5, 2), (5, 3)]
    for i, size in enumerate(sizes):
        assert np.allclose(together[1].probabilities(x, sizes)[:, i], together[1].smaller(*size).probability(x))


def test_spread_rows_lie_in_as_few_partitions_as_they_need(spark):
    rows = spark.range(90).selectExpr("id", "0 AS y", "1.0D AS weight", "array(0.0D) AS x").repartition(30)
    assert Spread(rows, 2)._rdd.getNumPartitions() == 2


def test_workers_dont_look_through_loaded_libraries_after_each_task(spark):
    rows = spark.range(90).selectExpr("id", "0 AS y", "1.0D AS weight", "array(0.0D) AS x")
    blocks = Spread(rows, 2)
    assert blocks.total(lambda block: np.array([float(gc.get_freeze_count() > 0)]))[0] >= 2
    blocks.release()


def test_a_lone_fit_is_dealt_to_all_cores(spark, monkeypatch):
    rows = spark.range(160).selectExpr("0 AS view", "id", "CAST(id % 2 AS int) AS y", "1.0D AS weight", "array(CAST(id % 3 AS double)) AS x")
    dealt = []
    monkeypatch.setattr(fitting, "Spread", lambda rows, partitions: dealt.append(partitions) or Spread(rows, partitions))
    fit_all(rows, [Fit(0, "forest", {"trees": 2, "depth": 1, "min_split": 2, "min_leaf": 1}, [np.arange(2) + 0.5])], block_rows=100)
    assert dealt == [max(2, min(spark.sparkContext.defaultParallelism, 6))]


@pytest.mark.parametrize("l1, l2", [(0.0, 0.1), (0.0, 50.0), (3.0, 0.0), (0.1, 0.0), (1e4, 0.0)])
def test_logistic_fits_meet_their_conditions(l1, l2):
    x = np.hstack([X, np.ones((160, 1)), X[:, :1]])  # a constant and a repeated feature
    b = fitting._fit(Held(Block(IDS, Y, WEIGHT, x)), [Fit(0, "logistic", {"l1": l1, "l2": l2}, [np.zeros(0)] * 6)])[0]
    error = WEIGHT * (1 / (1 + np.exp(-(x @ b[:-1] + b[-1]))) - Y)
    assert abs(error.sum()) < 1e-6
    for j in range(6):
        slope = error @ x[:, j] + l2 * b[j]
        assert abs(slope + l1 * np.sign(b[j])) < 1e-6 if b[j] else abs(slope) <= l1 + 1e-6
    assert l1 < 1e4 or not b[:-1].any()


def test_spread_rows_give_the_same_models(spark, tmp_path):
    rows = spark.createDataFrame([(v, int(i), int(y), float(w), x.tolist()) for v in (0, 1) for i, y, w, x in zip(IDS, Y, WEIGHT, X)],
                                 "view int, id long, y int, weight double, x array<double>").repartition(3)
    fits = [Fit(0, "boosted", {"rate": 0.3, "rounds": 3, "depth": 2, "subsample": 0.8}, CUTS),
            Fit(1, "logistic", {"l1": 0.0, "l2": 1.0}, CUTS), Fit(0, "logistic", {"l1": 1.0, "l2": 0.0}, CUTS),
            Fit(1, "forest", {"trees": 4, "depth": 2, "min_split": 2, "min_leaf": 1}, CUTS),
            Fit(0, "boosted", {"rate": 0.1, "rounds": 3, "depth": 1, "subsample": 1.0}, CUTS)]
    held, spread = fit_all(rows, fits), fit_all(rows, fits, block_rows=100)
    data = spark.createDataFrame(X.tolist(), "a double, b double, c double, d double")
    for i, (one, other) in enumerate(zip(held, spread)):
        stage = Classifier.of(one, ["a", "b", "c", "d"])
        PipelineModel([stage]).save(f"{tmp_path}/{i}")
        got = [[r["probability"] for r in PipelineModel.load(f"{tmp_path}/{i}").transform(data).collect()]]
        got.append([r["probability"] for r in Classifier.of(other, ["a", "b", "c", "d"]).transform(data).collect()])
        assert np.allclose(*got) and np.std(got[0]) > 0.01


def test_blocks_are_freed_after_a_spread_fit(spark):
    rows = spark.createDataFrame([(0, int(i), int(y), 1.0, x.tolist()) for i, y, x in zip(IDS, Y, X)],
                                 "view int, id long, y int, weight double, x array<double>")
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit_all(rows, [Fit(0, "logistic", {"l1": 0.0, "l2": 1.0}, CUTS), Fit(0, "forest", {"trees": 2, "depth": 1, "min_split": 2, "min_leaf": 1}, CUTS),
                   Fit(0, "boosted", {"rate": 0.3, "rounds": 3, "depth": 1, "subsample": 1.0}, CUTS)], block_rows=100)
    assert not set(spark.sparkContext._jsc.getPersistentRDDs()) - before


def test_each_partition_is_one_block(spark):
    rows = spark.range(90).selectExpr("id", "0 AS y", "1.0D AS weight", "array(0.0D) AS x")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        blocks = Spread(rows, 2)
        assert blocks.total(lambda block: np.array([1, len(block.y)])).tolist() == [2, 90]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    blocks.release()
