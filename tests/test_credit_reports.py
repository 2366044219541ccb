"""Bucket transformers, the default model and the saved score bands against plain Python versions."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskscope.functions import bands
from riskscope.operators.column_transformer import ColumnTransformer, ColumnTransformerModel
from riskscope.operators.ranking import roc_points
from riskscope.plans import binning_reports, credit_model, evaluation, feature_calibration, score_bands
from riskscope.sources.demands import load_recent_demands
from riskscope.sources.scores import load_current_probability
from riskscope.sources.tables import APPLICATION_CODES, APPLICATION_NUMERIC, read_table


def test_bucket_counts_equal_those_of_the_bins(spark, sf001, tmp_path):
    table = binning_reports.application_bucket_table(spark, sf001, str(tmp_path / "model"))
    columns = [f"num__{c}" for c in APPLICATION_NUMERIC] + [f"str__{c}" for c in APPLICATION_CODES]
    assert table.columns[:len(columns)] == columns and all(c.startswith("remainder__") for c in table.columns[len(columns):])
    got = {(r["c"], r["v"]): r["n"] for r in table.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns]))).groupBy("c", "v").agg(F.count("*").alias("n")).collect()}

    def bound(x):
        return str(x) if math.isinf(x) else f"{x:.6f}"

    want = {}
    for r in binning_reports.quantile_bin_edges(spark, sf001).collect():
        label = "-1_Missing" if r["bin_index"] < 0 else f"{r['bin_index']}_[{bound(r['lower'])}, {bound(r['upper'])}]"
        want["num__" + r["variable"], label] = r["rows"]
    for r in binning_reports.frequent_value_bins(spark, sf001).collect():
        key = "str__" + r["variable"], f"{r['bin_index']}_{r['bin_label']}"
        want[key] = want.get(key, 0) + r["rows"]
    assert got == {k: n for k, n in want.items() if n}
    later = read_table(spark, sf001, "loan_applications").limit(5)
    loaded = ColumnTransformerModel.load(str(tmp_path / "model"))
    assert loaded.transform(later).columns == table.columns
    with pytest.raises(ValueError, match="loan_amount"):
        loaded.transform(later.drop("loan_amount"))


def test_transformer_options_and_odd_columns(spark):
    df = spark.createDataFrame([(1.0, None, "a"), (None, None, None), (3.0, None, "it's")], "`a.b` double, none double, t string")
    model = ColumnTransformer(transformers={"n": ["quantile", ["none"]], "s": ["frequent", ["t"]]}, remainder="drop").fit(df)
    assert [tuple(r) for r in model.transform(df).collect()] == [("-1_Missing", "0_a"), ("-1_Missing", "-1_Missing"), ("-1_Missing", "1_it's")]
    assert ColumnTransformer(transformers={"s": ["frequent", ["t"]]}).fit(df).transform(df).columns == ["s__t", "remainder__a.b", "remainder__none"]
    as_binary = ColumnTransformer(transformers={"s": ["frequent", ["t"]]}, remainder="drop", castTo="binary").fit(df).transform(df)
    assert as_binary.dtypes == [("s__t", "binary")]


def test_default_model_meets_its_conditions(spark, sf001, tmp_path):
    credit_model.publish_default_model(spark, sf001, str(tmp_path))
    model = PipelineModel.load(str(tmp_path / "model"))
    train = model.transform(binning_reports.credit_training_population(spark, sf001))
    binning, classifier = model.stages
    woes = binning.output_cols()
    error = F.col("dn3_12") - F.col("probability")
    means = train.agg(F.count("*"), F.avg(error), *[F.avg(error * F.col(c)) for c in woes]).first()
    assert len(woes) == 12 and abs(means[1]) < 1e-5
    for slope, b in zip(means[2:], classifier.model()):
        assert slope == pytest.approx(b / means[0], abs=1e-5)
    scored = spark.read.parquet(str(tmp_path / "contracts"))
    assert scored.count() == scored.select("source", "contract_reference").distinct().count() == \
        read_table(spark, sf001, "loan_applications").count() + read_table(spark, sf001, "recent_demands").select("contract_reference").distinct().count()
    assert scored.where("probability is null or band is null").count() == 0
    quality = {r["split"]: r for r in spark.read.csv(str(tmp_path / "quality"), header=True, inferSchema=True).collect()}
    assert set(quality) == {"train", "validation"} and quality["train"]["auc"] > 0.55
    assert spark.read.csv(str(tmp_path / "coefficients"), header=True).count() == 13


def test_null_codes_take_the_woe_of_missing(spark, sf001):
    encoded = binning_reports.woe_encoded_applications(spark, sf001).where("variable = 'marital_status_code'")
    null = read_table(spark, sf001, "loan_applications").where("marital_status_code is null")
    found = encoded.join(null, "contract_reference").select("bin_index", "woe").distinct().collect()
    assert len(found) == 1 and found[0]["bin_index"] >= 0 and found[0]["woe"] != 0


def test_recalibrated_bands_are_saved_for_the_replay(spark, sf001):
    table = {r["bin_index"]: r for r in score_bands.score_band_table(spark, sf001).collect()}
    rows = score_bands.score_band_recalibration(spark, sf001).collect()
    history = [(r["p"], r["y"]) for r in score_bands.band_history(spark, sf001).collect()]
    recent = [r["predict_prob"] for r in load_recent_demands(spark, sf001).join(
        load_current_probability(spark, sf001, "V6"), "contract_reference").collect() if r["predict_prob"] is not None]
    assert {r["bin_index"] for r in rows} == set(table)
    rates = spark.createDataFrame([(r["bin_index"], r["event_rate"]) for r in rows], "i int, rate double")
    rated = {r["i"]: r["b"] for r in rates.select("i", bands.rating_from_probability(F.col("rate")).alias("b")).collect()}
    for r in rows:
        inside = [y for p, y in history if r["lower"] <= p < r["upper"]]
        assert (r["rows"], r["events"]) == (len(inside), sum(inside)) and r["event_rate"] == pytest.approx(np.mean(inside))
        assert r["recent_contracts"] == sum(r["lower"] <= p < r["upper"] for p in recent)
        assert (r["lower"], r["predicted_band"]) == (table[r["bin_index"]]["lower"], table[r["bin_index"]]["band"])
        assert r["observed_band"] == rated[r["bin_index"]] and r["changed"] == (r["observed_band"] != r["predicted_band"])
    assert score_bands.saved_bands(spark, sf001, score_bands.RECALIBRATED)[1] == rated
    replays = [{r["contract_reference"]: r["recommended_category"] for r in score_bands.daily_policy_replay(spark, sf001, version=v).collect()}
               for v in (score_bands.ORIGINAL, score_bands.RECALIBRATED)]
    assert replays[0].keys() == replays[1].keys() and any(r["changed"] for r in rows) == (replays[0] != replays[1])


def test_curve_keeps_its_first_and_last_point(spark):
    df = spark.createDataFrame([(0, p / 10, 0) for p in range(5, 10)] + [(0, 0.1, 1)], "g int, p double, y int")
    assert sorted(r["threshold"] for r in roc_points(df, ["g"], "p", "y").collect()) == [0.1, 0.5, 0.9, math.inf]


def test_bounds_count_the_groups_that_are_left(spark, sf001):
    from riskscope.functions.special import beta_quantile_udf
    rows = [r for r in feature_calibration.feature_calibration_report(spark, sf001).collect() if r["feature"] == "mortgage_amount"]
    assert 1 < len(rows) < 5  # most amounts are 0, so percentiles repeat
    c = 1 - 0.1 / len(rows)
    want = spark.createDataFrame([(r["group_label"], r["mean_predicted"] * r["rows"], float(r["rows"])) for r in rows], "g string, a double, n double") \
        .select("g", beta_quantile_udf(F.lit((1 - c) / 2), F.col("a"), F.col("n") - F.col("a") + 1).alias("low")).collect()
    assert {r["group_label"]: r["lower"] for r in rows} == pytest.approx({r["g"]: r["low"] for r in want})


def test_performance_report_needs_a_target(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="target"):
        evaluation.model_performance_report(spark, sf001, targets=[])
    evaluation.write_model_performance(spark, sf001, str(tmp_path))
    assert spark.read.csv(str(tmp_path / "calibration"), header=True).groupBy("split").count().select("count").distinct().collect()[0][0] == 10
    assert spark.read.csv(str(tmp_path / "performance"), header=True).count() == evaluation.model_performance_report(spark, sf001).count()
