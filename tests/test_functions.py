import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskscope.functions import bands
from riskscope.functions.dates import age_band, age_years, cohort_start, parse_birth_date
from riskscope.functions.special import (beta_quantile, beta_regularized, binomial_cdf, binomial_quantile,
                                         chi2_sf, gamma_upper_regularized)


def test_rating_from_probability(spark):
    rows = [(0.01,), (0.0101,), (0.1,), (0.1001,), (1.1,), (None,), (0.0834,)]
    df = spark.createDataFrame(rows, "p double")
    got = [r[0] for r in df.select(bands.rating_from_probability(F.col("p"))).collect()]
    assert got == ["A1", "A2", "A8", "Run-off", None, "Run-off", "A8"]


def test_rating_from_score(spark):
    df = spark.createDataFrame([(9166.0,), (9900.0,), (8999.9,), (None,), (10001.0,)], "s double")
    got = [r[0] for r in df.select(bands.rating_from_score(F.col("s"))).collect()]
    assert got == ["A7", "A1", "Run-off", "Run-off", None]


def test_band_target_rate(spark):
    df = spark.createDataFrame([("A1",), ("A8",), ("Run-off",), (None,)], "b string")
    got = [r[0] for r in df.select(bands.band_target_rate(F.col("b"))).collect()]
    assert got == [0.005, 0.091, None, None]


def test_iso_risk_category(spark):
    scores = [8169.0, 8170.0, 8515.0, 8517.0, 8876.0, 8877.0, 9248.0, None]
    df = spark.createDataFrame([(s, "accepted") for s in scores] + [(8900.0, "uwr_rejection")],
                               "s double, flag string")
    got = [r[0] for r in df.select(bands.iso_risk_category(F.col("s"), F.col("flag"))).collect()]
    assert got == ["Run-off", "A7", "problem", "A6", "problem", "A3", "problem", "Run-off", "uwr_rejection"]


def test_recodes_and_overrides(spark):
    rows = [("RejectionIneligibility", "A2"), ("PricingIneligibility", "A3"), (None, "REJECTED"),
            (None, "Uncategorized"), ("free note", "A4"), (None, None)]
    df = spark.createDataFrame(rows, "reason string, declared string")
    got = df.select(bands.category_detailed(F.col("reason"), F.col("declared")),
                    bands.category_declared(F.col("reason"), F.col("declared"))).collect()
    assert [tuple(r) for r in got] == [
        ("RejectionIneligibility", "uwr_rejection"), ("PricingIneligibility", "Run-off"),
        ("Run-off", "Run-off"), ("uwr_rejection", "uwr_rejection"), ("A4", "A4"), (None, None)]
    o = spark.createDataFrame([("A8", None, None), ("A2", "uwr_rejection", None), ("A6", "accepted", "BP_LOWCOST"),
                               ("A5", None, "BP_LOWCOST")], "c string, flag string, bp string")
    got = [r[0] for r in o.select(bands.policy_overrides(F.col("c"), F.col("flag"), F.col("bp"))).collect()]
    assert got == ["Run-off", "uwr_rejection", "uwr_rejection", "A5"]


def test_birth_dates_ages_and_bands(spark):
    # typed birth dates, some malformed on purpose
    rows = [(" 1990-05-17 ",), ("17/05/1990",), ("0000-00-00",), ("2020-02-30",), ("",), ("unknown",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(parse_birth_date(F.col("s")).alias("b"))
    got = [r[0] for r in df.collect()]
    assert got[0] == got[1] == dt.datetime(1990, 5, 17)
    assert got[2:] == [None] * 5
    a = spark.createDataFrame([(dt.datetime(2021, 1, 1), dt.datetime(2020, 1, 1))], "t timestamp, b timestamp")
    assert a.select(age_years(F.col("t"), F.col("b"))).first()[0] == pytest.approx(366 / 365)
    ages = spark.createDataFrame([(17.0,), (30.0,), (44.9,), (64.99,), (65.0,), (None,)], "a double")
    assert [r[0] for r in ages.select(age_band(F.col("a"))).collect()] == [
        "[18; 30[", "[30; 45[", "[30; 45[", "[55; 65[", "[65+]", None]


def test_cohorts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 0),)], "t timestamp")
    row = df.select(cohort_start(F.col("t"), "W"), cohort_start(F.col("t"), "M"),
                    cohort_start(F.col("t"), "Q"), cohort_start(F.col("t"), "7D")).first()
    assert row[0] == dt.date(2024, 1, 1)
    assert row[1] == dt.date(2024, 1, 1)
    assert row[2] == dt.date(2024, 1, 1)
    assert (row[3] - dt.date(1970, 1, 1)).days % 7 == 0
    with pytest.raises(ValueError):
        cohort_start(F.col("t"), "fortnight")


def test_special_functions():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert beta_quantile(0.5, 2.0, 2.0) == pytest.approx(0.5, abs=1e-12)
    # smallest k with P(X <= k) >= q, checked by summing the pmf
    from math import comb
    n, p = 40, 0.3
    cdf, k = 0.0, 0
    while True:
        cdf += comb(n, k) * p ** k * (1 - p) ** (n - k)
        if cdf >= 0.975:
            break
        k += 1
    assert binomial_quantile(0.975, n, p) == k


@pytest.mark.parametrize("stat, dof, tail", [(18.307, 10, 0.05), (43.773, 30, 0.05), (10.828, 1, 0.001), (0.710723, 4, 0.95)])
def test_chi_square_table(stat, dof, tail):
    assert chi2_sf(stat, dof) == pytest.approx(tail, abs=2e-5)


def test_incomplete_beta_and_gamma_against_closed_forms():
    assert beta_regularized(2, 3, 0.5) == pytest.approx(11 / 16, abs=1e-14)
    assert beta_regularized(1, 7, 0.2) == pytest.approx(1 - 0.8 ** 7, abs=1e-14)
    assert binomial_cdf(3, 10, 0.5) == pytest.approx(0.171875, abs=1e-14)
    assert binomial_cdf(500_000, 1_000_000, 0.5) == pytest.approx(0.5004, abs=1e-5)
    for x in (0.1, 2.9, 3.1, 40.0):  # Q(3, x) is a Poisson sum
        assert gamma_upper_regularized(3, x) == pytest.approx(math.exp(-x) * (1 + x + x * x / 2), rel=1e-12)
