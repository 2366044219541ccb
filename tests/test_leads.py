"""Lead study jobs on the sf0.01 leads, with the full model search."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskscope.modeling import lead_data as ld
from riskscope.modeling import search
from riskscope.plans import leads


@pytest.fixture(scope="module")
def lead_dir(sf001, tmp_path_factory):
    """A private copy of the lead table, so no earlier search is reused."""
    d = tmp_path_factory.mktemp("leads")
    shutil.copy(os.path.join(sf001, "leads.parquet"), d / "leads.parquet")
    return str(d)


@pytest.fixture(scope="module")
def searched(spark, lead_dir):
    return leads.lead_model_search(spark, lead_dir)


def test_splits_keep_class_shares(spark, sf001):
    split = leads.stratified_lead_split(spark, sf001).collect()
    labelled = ld.labelled_leads(spark, sf001).groupBy(ld.TARGET).count().collect()
    sizes = {r[ld.TARGET]: r["count"] for r in labelled}
    for cls, n in sizes.items():
        sampled = [r for r in split if r[ld.TARGET] == cls]
        assert abs(len(sampled) - n / 2) < 1
        test = [r for r in sampled if r["part"] == "test"]
        assert abs(len(test) - 0.2 * len(sampled)) < 1
    folds = [r["fold"] for r in leads.lead_fold_assign(spark, sf001).collect()]
    counts = [folds.count(k) for k in range(3)]
    assert max(counts) - min(counts) <= 1


def test_balanced_sample_and_standardisation(spark, sf001):
    bal = leads.balanced_lead_sample(spark, sf001).groupBy(ld.TARGET).count().collect()
    assert len({r["count"] for r in bal}) == 1
    std = leads.standardize_lead_features(spark, sf001)
    stats = std.agg(F.avg("q_opening_days").alias("m"), F.stddev_pop("q_opening_days").alias("s")).first()
    assert stats["m"] == pytest.approx(0.0, abs=1e-9)
    assert stats["s"] == pytest.approx(1.0, abs=1e-9)


def test_search_and_dependent_reports(spark, lead_dir, searched):
    assert searched.count() == 80 and searched.select("model_family", "params").distinct().count() == 80
    for r in searched.collect():
        for m in search.METRICS:
            assert 0.0 <= r[m] <= 1.0 and r[f"{m}_std"] >= 0.0
    scored = leads.lead_batch_score(spark, lead_dir).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)
    assert all(r["predicted_class"] == int(r["probability"] > 0.5) for r in scored)
    decision = sorted(leads.lead_contact_decision(spark, lead_dir).collect(), key=lambda r: r["threshold_index"])
    assert len(decision) == 100 and sum(r["best"] for r in decision) == 1
    for a, b in zip(decision, decision[1:]):
        assert a["contacts"] >= b["contacts"] and a["purchases"] >= b["purchases"]


def test_scorecard_and_attributions(spark, sf001):
    table = leads.lead_logistic_scorecard(spark, sf001).collect()
    assert table[-1]["feature"] == "intercept"
    for r in table[:-1]:
        assert 0.0 <= r["p_value"] <= 1.0
        assert (r["z"] > 0) == (r["coef"] > 0)
    att = leads.linear_attribution(spark, sf001)
    per_lead = att.groupBy("lead_id").count().select("count").distinct().collect()
    assert [r["count"] for r in per_lead] == [len(ld.FEATURES)]


def test_segment_tree_partitions_the_rows(spark, sf001):
    leaves = leads.lead_segment_tree(spark, sf001).collect()
    n_train = ld.model_split(spark, sf001).where(F.col("part") == "train").count()
    assert sum(r["rows"] for r in leaves) == n_train
    assert all(0.0 <= r["error"] <= 0.5 for r in leaves)


def test_reports_read_the_models_refitted_by_the_search(spark, lead_dir, searched, monkeypatch):
    results, _ = search.load_search(spark, lead_dir)
    train = ld.model_split(spark, lead_dir).where(F.col("part") == "train")
    families = ["forest", "boosted"]
    again = search.fit_pipelines([train], [(*leads._best(results, family), 0) for family in families])
    monkeypatch.setattr(search, "fit_all", lambda *_: pytest.fail("fitted again"))
    for family, model in zip(families, again):
        saved, new = (m.stages[-1].model() for m in (search.load_search(spark, lead_dir, family)[1], model))
        assert np.array_equal(saved.feature, new.feature) and np.allclose(saved.value, new.value)
    assert leads.lead_feature_importance(spark, lead_dir).count() == 2 * len(ld.FEATURES)
    leads._boosted_parts(spark, lead_dir)
    leads.lead_boosting_early_stop(spark, lead_dir)


def test_model_agnostic_attributions_add_up(spark, lead_dir, searched):
    att = leads.model_agnostic_attribution(spark, lead_dir, permutations=4)
    sums = att.groupBy("lead_id").agg(F.sum("attribution").alias("s"), F.count(F.lit(1)).alias("n"))
    probs = leads.lead_batch_score(spark, lead_dir).select("lead_id", "probability")
    background = leads.lead_background(spark, lead_dir)
    assert len(background) == 100
    _, model = search.load_search(spark, lead_dir)
    bg = spark.createDataFrame(background, ld.labelled_leads(spark, lead_dir).select(*ld.FEATURES).schema)
    base = leads._score(model, bg).agg(F.avg("probability_1")).first()[0]
    checked = sums.join(probs, "lead_id").collect()
    n_test = ld.model_split(spark, lead_dir).where(F.col("part") == "test").count()
    assert len(checked) == n_test
    for r in checked:
        assert r["n"] == len(ld.FEATURES)
        assert r["s"] == pytest.approx(r["probability"] - base, abs=1e-9)


def test_forest_attribution_summary(spark, lead_dir, searched):
    out = leads.forest_attribution_summary(spark, lead_dir).collect()
    assert sorted(r["rank"] for r in out) == list(range(1, len(ld.FEATURES) + 1))
    for r in out:
        assert r["mean_abs"] >= 0.0 and r["p10"] <= r["p50"] <= r["p90"]


def test_drift_importance_ranks_every_feature(spark, lead_dir, searched):
    out = leads.drift_importance(spark, lead_dir).collect()
    assert sorted(r["feature"] for r in out) == sorted(ld.FEATURES)
    assert sorted(r["rank"] for r in out) == list(range(1, len(ld.FEATURES) + 1))
    assert all(0.0 <= r["drift_importance"] <= 1.0 for r in out)
    ordered = sorted(out, key=lambda r: r["rank"])
    assert all(a["drift_importance"] >= b["drift_importance"] for a, b in zip(ordered, ordered[1:]))


def test_leaderboard_and_learning_curve(spark, lead_dir, searched):
    board = leads.lead_model_leaderboard(spark, lead_dir).collect()
    assert sorted(r["model_family"] for r in board) == ["boosted", "forest", "logistic"]
    assert all(a["auc_mean"] >= b["auc_mean"] for a, b in zip(board, board[1:]))
    curve = sorted(leads.lead_learning_curve(spark, lead_dir).collect(), key=lambda r: r["share"])
    assert [round(r["share"], 1) for r in curve] == [round(0.1 * i, 1) for i in range(1, 11)]
    assert all(a["train_rows"] < b["train_rows"] for a, b in zip(curve, curve[1:]))
    assert all(0.0 <= r["auc"] <= 1.0 and 0.0 <= r["accuracy"] <= 1.0 for r in curve)


def test_importances_and_stacked_coefficients(spark, lead_dir, searched):
    imp = leads.lead_feature_importance(spark, lead_dir).collect()
    for fam in ("forest", "boosted"):
        rows = [r for r in imp if r["model_family"] == fam]
        assert len(rows) == len(ld.FEATURES)
        assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    table = leads.stacked_scorecard(spark, lead_dir).collect()
    assert [r["feature"] for r in table][-1] == "intercept"
    assert sorted(r["feature"] for r in table[:-1]) == ["p_boosted", "p_forest", "p_logistic"]
    assert all(0.0 <= r["p_value"] <= 1.0 for r in table[:-1])


def test_reweighting_and_pseudo_labels(spark, lead_dir, searched):
    weights = leads.lead_drift_reweighting(spark, lead_dir)
    stats = weights.agg(F.avg("sample_weight").alias("m"), F.count(F.lit(1)).alias("n"),
                        F.countDistinct("lead_id").alias("k")).first()
    assert stats["m"] == pytest.approx(1.0, abs=1e-9) and stats["n"] == stats["k"]
    assert stats["n"] == ld.labelled_leads(spark, lead_dir).count()
    effect = {(r["variant"], r["measure"]): r["value"] for r in leads.lead_reweighting_effect(spark, lead_dir).collect()}
    for v in ("unweighted", "weighted"):
        assert 0.0 <= effect[(v, "validation_auc")] <= 1.0
        assert effect[(v, "prediction_ks")] >= 0.0


def test_pseudo_labels_come_from_sure_segments(spark, lead_dir):
    leaves = {r["leaf_id"]: r for r in leads.lead_segment_tree(spark, lead_dir).collect()}
    pseudo = leads.lead_pseudo_labeling(spark, lead_dir, max_error=0.5).collect()
    contacted = {r["lead_id"]: r["b_was_contacted"] for r in ld.distinct_leads(spark, lead_dir).collect()}
    assert pseudo and len({r["lead_id"] for r in pseudo}) == len(pseudo)
    for r in pseudo:
        leaf = leaves[r["leaf_id"]]
        assert contacted[r["lead_id"]] == 0 and leaf["rows"] >= 10
        assert (r[ld.TARGET], r["leaf_error"]) == (leaf["majority_class"], leaf["error"])


def test_strategies_share_one_validation_part(spark, lead_dir, searched):
    rows = leads.lead_transfer_study(spark, lead_dir).collect()
    assert [r["strategy"] for r in rows] == leads.STRATEGIES and sum(r["chosen"] for r in rows) == 1
    n = ld.model_split(spark, lead_dir).where(F.col("part") == "train").count()
    assert [r["train_rows"] for r in rows] == [n, n, n + leads.lead_pseudo_labeling(spark, lead_dir).count()]
    assert rows[0]["auc_gain"] == 0 and all(r["auc_gain"] == pytest.approx(r["auc"] - rows[0]["auc"]) for r in rows)
    chosen = max(rows, key=lambda r: r["auc"])
    assert [r["auc"] for r in rows if r["chosen"]] == [chosen["auc"]]
    test = ld.model_split(spark, lead_dir).where(F.col("part") == "test")
    p = [(r["probability"], r[ld.TARGET]) for r in leads.score_with_transfer_model(spark, lead_dir, test).collect()]
    assert np.mean([(a - y) ** 2 for a, y in p]) == pytest.approx(chosen["brier"])


def test_boosting_stops_early(spark, lead_dir, searched):
    assert leads.stopping_round([3, 2, 2, 1, 1, 1, 0], 3) == (7, 7)
    assert leads.stopping_round([3, 2, 2, 1, 1, 1, 1, 0], 3) == (4, 7)
    assert leads.stopping_round([1, 2], 3) == (1, 2)
    rows = sorted(leads.lead_boosting_early_stop(spark, lead_dir, patience=5).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    best, = (r["round"] for r in rows if r["is_best"])
    assert rows[best - 1]["log_loss"] == min(r["log_loss"] for r in rows) and len(rows) in (best + 5, 100, 200)
    trees, encoded = leads._boosted_parts(spark, lead_dir)
    y = {r["lead_id"]: r[ld.TARGET] for r in ld.labelled_leads(spark, lead_dir).collect()}
    data = encoded.collect()
    p = trees.smaller(best).probability(np.array([r["features"] for r in data]))
    assert rows[best - 1]["log_loss"] == pytest.approx(np.mean([-np.log(q if y[r["lead_id"]] else 1 - q) for q, r in zip(p, data)]))


def test_call_list_holds_the_leads_worth_a_call(spark, lead_dir, searched):
    threshold = leads.lead_contact_decision(spark, lead_dir).where("best").first()["threshold"]
    contacted = {r["lead_id"]: r["b_was_contacted"] for r in ld.distinct_leads(spark, lead_dir).collect()}
    scores = {r["lead_id"]: r["probability"] for r in leads.lead_batch_score(spark, lead_dir).collect()}
    want = sorted((i for i, p in scores.items() if p >= threshold and not contacted[i]), key=lambda i: (-scores[i], i))
    calls = sorted(leads.lead_call_list(spark, lead_dir).collect(), key=lambda r: r["call_rank"])
    assert [(r["lead_id"], r["call_rank"]) for r in calls] == [(i, n + 1) for n, i in enumerate(want)]
    assert all(r["expected_net_gain"] == pytest.approx(10 * scores[r["lead_id"]] - 5) for r in calls)
    assert leads.lead_call_list(spark, lead_dir, budget=3).count() == 3
