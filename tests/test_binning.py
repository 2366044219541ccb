import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from riskscope.operators import binning as bn
from riskscope.operators import optimal_binning as ob


def test_quantile_edges_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    edges = bn.fit_quantile_edges(df, ["x"])["x"]
    assert edges == pytest.approx([1.75, 2.5, 4.75])
    got = [r[0] for r in spark.createDataFrame([(2.5,), (None,), (-5.0,)], "x double")
           .select(bn.left_closed_index(F.col("x"), edges)).collect()]
    assert got == [2, -1, 0]


def test_merge_edges_drops_near_duplicates():
    assert bn.merge_edges([1.0, 1.0 + 1e-9, 2.0]) == [1.0, 2.0]


def test_frequent_values_small_case(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", "b", "c", None]], "x string")
    tops = bn.top_values(df, ["x"], 2)["x"]
    assert tops == ["a", "b"]
    got = [r[0] for r in df.select(bn.frequent_index(F.col("x"), tops)).collect()]
    assert got == [0, 0, 0, 1, 1, 2, -1]


def test_binning_table_golden_values():
    vb = ob.VariableBins("v", "numerical", splits=[0.5, 3.5], events=[13, 2, 31], non_events=[7, 7, 16])
    rows = {r[1]: r for r in ob.table_rows(vb)}
    woe, iv, js = 8, 9, 10
    assert rows[0][woe] == pytest.approx(-0.191595, abs=1e-6)
    assert rows[1][woe] == pytest.approx(1.680207, abs=1e-6)
    assert rows[2][iv] == pytest.approx(0.032889, abs=1e-6)
    assert rows[1][js] == pytest.approx(0.035760, abs=1e-6)
    assert rows[-2][iv] == rows[-1][iv] == 0.0
    assert rows[-3][woe] is None
    assert rows[-3][iv] == pytest.approx(0.361326, abs=1e-6)
    assert rows[-3][js] == pytest.approx(0.041040, abs=1e-6)


def _iv(ev, ne, te, tn):
    a, b = ne / tn, ev / te
    return (a - b) * math.log(a / b)


def _exhaustive(ev, ne, trend=None, max_p=None, max_bins=None):
    m = len(ev)
    te, tn = sum(ev), sum(ne)
    best = None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, m), r) for r in range(m)):
        b = [0, *cuts, m]
        segs = [(sum(ev[i:j]), sum(ne[i:j])) for i, j in zip(b, b[1:])]
        if any(e == 0 or n == 0 for e, n in segs):
            continue
        if max_bins and len(segs) > max_bins:
            continue
        rates = [e / (e + n) for e, n in segs]
        if trend == "ascending" and any(y <= x for x, y in zip(rates, rates[1:])):
            continue
        if max_p is not None and any(ob.chi2_2x2_pvalue(*s1, *s2) > max_p for s1, s2 in zip(segs, segs[1:])):
            continue
        val = sum(_iv(e, n, te, tn) for e, n in segs)
        if best is None or val > best + 1e-12:
            best = val
    return best


@pytest.mark.parametrize("seed", range(6))
def test_optimal_merge_equals_exhaustive_search(seed):
    rnd = random.Random(seed)
    ev = [rnd.randint(0, 30) for _ in range(8)]
    ne = [rnd.randint(1, 60) for _ in range(8)]
    for kw in ({}, {"trend": "ascending"}, {"max_p": 0.05}, {"max_bins": 3}):
        want = _exhaustive(ev, ne, **kw)
        got = ob.optimal_merge(ev, ne, sum(ev), sum(ne), kw.get("trend"), kw.get("max_p"), kw.get("max_bins"))
        if want is None:
            assert got is None
        else:
            assert got[1] == pytest.approx(want)


def test_supervised_bins_cover_rows_and_hold_both_classes(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(2000):
        x = rnd.random() * 100 if i % 13 else None
        y = int(rnd.random() < (0.05 + (x or 50) / 250))
        rows.append((x, str(i % 5) if i % 17 else None, y))
    df = spark.createDataFrame(rows, "x double, c string, y int")
    fitted = bn.fit_supervised_bins(df, ["x"], ["c"], "y", ob.BinningParams(trend="ascending"))
    vb = fitted["x"]
    assert all(e > 0 and n > 0 for e, n in zip(vb.events, vb.non_events))
    assert sum(vb.events) + sum(vb.non_events) + vb.missing_events + vb.missing_non_events == len(rows)
    rates = [e / (e + n) for e, n in zip(vb.events, vb.non_events)]
    assert rates == sorted(rates)
    # applying the bins to the rows reproduces the fitted counts
    idx = bn.bin_index_expr(vb, F.col("x"))
    counts = {r[0]: r[1] for r in df.groupBy(idx.alias("b")).count().collect()}
    for i in range(vb.n_bins):
        assert counts[i] == vb.events[i] + vb.non_events[i]
    cats = fitted["c"]
    assert sorted(c for g in cats.groups for c in g) == ["0", "1", "2", "3", "4", "Missing"]


def test_woe_stage_round_trip(spark, tmp_path):
    rnd = random.Random(2)
    rows = [(rnd.random(), int(rnd.random() < 0.3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "x double, y int")
    model = bn.WoeBinning(inputCols=["x"], labelCol="y").fit(df)
    path = str(tmp_path / "woe")
    model.write().overwrite().save(path)
    again = bn.WoeBinningModel.load(path)
    a = model.transform(df).select("x_woe").collect()
    b = again.transform(df).select("x_woe").collect()
    assert a == b


def test_cells_are_counted_within_the_tasks(spark):
    rows = [(0, None, 1.0), (1, 1.0, 2.0), (1, float("nan"), None), (0, 2.5, 0.5), (None, 1.0, 1.0)] * 20
    df = spark.createDataFrame(rows, "y int, a double, b double").coalesce(1)
    counts = bn._cell_counts(df, ["a", "b"], {"a": [1.0, 2.0], "b": []}, F.col("y").cast("double"))
    assert {tuple(r) for r in counts.collect()} == {
        (0, -1, 0.0, 20.0), (0, 1, 20.0, 0.0), (0, 2, 20.0, 20.0), (1, -1, 20.0, 0.0), (1, 0, 20.0, 40.0)}
    assert "Generate" not in counts._jdf.queryExecution().toString()  # no row for each value
