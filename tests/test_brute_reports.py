"""Application reports against brute-force pandas computations on sf0.01."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from riskscope.plans import  evaluation


@pytest.fixture(scope="module")
def apps(sf001):
    return pd.read_parquet(os.path.join(sf001, "loan_applications.parquet"))


@pytest.fixture(scope="module")
def scored(sf001, apps):
    s = pd.read_parquet(os.path.join(sf001, "model_scores.parquet"))
    v6 = s[s["model_version"] == "V6"].sort_values(["scored_at", "score_id"])
    cur = v6.groupby("contract_reference").tail(1)[["contract_reference", "predict_prob"]]
    return apps.merge(cur, on="contract_reference", how="inner")


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-9)


def _auc(y, p):
    ranks = pd.Series(p).rank(method="average").to_numpy()
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    if n1 == 0 or n0 == 0:
        return None
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_performance_and_confusion(spark, sf001, scored):
    perf = {(r["split"], r["indicator"]): r for r in evaluation.model_performance_report(spark, sf001).collect()}
    for ind in ("dn3_12", "dn2_6"):
        pop = scored[(scored["dataframe"] != "target_not_defined") & scored[ind].notna()
                     & scored["predict_prob"].notna()]
        for split, g in pop.groupby("dataframe"):
            r = perf[(split, ind)]
            y, p = g[ind].astype(int).to_numpy(), g["predict_prob"].to_numpy()
            assert r["rows"] == len(g) and r["events"] == int(y.sum())
            assert _close(r["auc"], _auc(y, p))
            assert _close(r["brier"], float(np.mean((p - y) ** 2)))
    conf = {(r["split"], r["true_class"], r["predicted_class"]): r["count"]
            for r in evaluation.default_confusion_matrix(spark, sf001).collect()}
    pop = scored[scored["dataframe"].isin(["train", "validation"]) & scored["dn3_12"].notna()
                 & scored["predict_prob"].notna()]
    for split, g in pop.groupby("dataframe"):
        y = g["dn3_12"].astype(int).to_numpy()
        hat = (g["predict_prob"].to_numpy() > 0.5).astype(int)
        for t in (0, 1):
            for h in (0, 1):
                assert conf[(split, t, h)] == int(((y == t) & (hat == h)).sum())


NUMERIC_FEATURES = ["main_net_monthly_income", "mortgage_amount", "loan_amount", "bureau_rating",
                    "prop_time_in_overdraft", "personal_age", "avg_credit_turnover", "avg_debit_turnover",
                    "avg_end_of_month_balance", "avg_nb_gambling_tx", "avg_nb_cash_withdrawals",
                    "avg_salary_amount", "avg_nb_direct_debits", "avg_nb_rejected_payments",
                    "avg_savings_transfers", "avg_nb_short_term_loans"]
CODES = ["verified_bank_code", "project_type_code", "marital_status_code", "verified_housing_code",
         "partner_code", "business_provider_code", "product_type"]


def test_quantile_bins(spark, sf001, apps):
    from riskscope.plans import binning_reports
    got = binning_reports.quantile_bin_edges(spark, sf001).collect()
    for c in NUMERIC_FEATURES:
        v = apps[c].dropna().astype(float)
        edges = [-math.inf]
        for e in [*[v.quantile(q) for q in (0.25, 0.5, 0.75)], math.inf]:
            if abs(e - edges[-1]) > 1e-8:
                edges.append(e)
        rows = sorted((r for r in got if r["variable"] == c), key=lambda r: r["bin_index"])
        assert rows[0]["bin_index"] == -1 and rows[0]["rows"] == int(apps[c].isna().sum())
        inner = rows[1:]
        assert len(inner) == len(edges) - 1
        for i, r in enumerate(inner):
            lo, hi = edges[i], edges[i + 1]
            assert r["bin_index"] == i and _close(r["lower"], lo) and _close(r["upper"], hi)
            assert r["rows"] == int(((v >= lo) & (v < hi)).sum())


def test_frequent_value_bins(spark, sf001, apps):
    from riskscope.plans import binning_reports
    got = binning_reports.frequent_value_bins(spark, sf001).collect()
    for c in CODES:
        counts = apps[c].dropna().value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        top = {v: i for i, (v, _) in enumerate(order[:4])}
        rows = {r["value"]: r for r in got if r["variable"] == c}
        assert sum(r["rows"] for r in rows.values()) == len(apps)
        for v, n in counts.items():
            r = rows[v]
            assert r["rows"] == n
            assert r["bin_index"] == top.get(v, 4)
            assert r["bin_label"] == (v if v in top else "Others")
        if apps[c].isna().any():
            assert rows[None]["bin_index"] == -1 and rows[None]["bin_label"] == "Missing"


def test_probability_loss(spark, sf001, apps):
    s = pd.read_parquet(os.path.join(sf001, "model_scores.parquet"))
    got = {(r["split"], r["indicator"], r["score_type"]): r for r in evaluation.probability_loss(spark, sf001).collect()}
    seen = 0
    for version in ("V5", "V6"):
        cur = (s[s["model_version"] == version].sort_values(["scored_at", "score_id"])
               .groupby("contract_reference").tail(1)[["contract_reference", "predict_prob"]])
        j = apps.merge(cur, on="contract_reference", how="left")
        for ind in ("dn3_12", "dn2_6"):
            pop = j[j["dataframe"].isin(["train", "validation"]) & j[ind].notna() & j["predict_prob"].notna()]
            for split, g in pop.groupby("dataframe"):
                y = g[ind].astype(float).to_numpy()
                p = g["predict_prob"].to_numpy()
                q = np.clip(p, 1e-15, 1 - 1e-15)
                r = got[(split, ind, version)]
                assert r["rows"] == len(g)
                assert _close(r["brier"], float(np.mean((p - y) ** 2)))
                assert _close(r["log_loss"], float(np.mean(-(y * np.log(q) + (1 - y) * np.log(1 - q)))))
                seen += 1
    assert seen == len(got)


# Rating grid used to check the bands: upper probability bounds and lower score bounds of A1..A8,
# and each band's expected default rate.
PROB_BOUNDS = [0.01, 0.02, 0.03, 0.04, 0.05, 0.0667, 0.0833, 0.1]
SCORE_BOUNDS = [9900, 9800, 9700, 9600, 9500, 9333, 9166, 9000]
RATES = [0.005, 0.015, 0.025, 0.035, 0.045, 0.058, 0.075, 0.091]


def _prob_band(p):
    if p is None or pd.isna(p):
        return "Run-off"
    if p < 0 or p > 1:
        return None
    return next((f"A{i + 1}" for i, b in enumerate(PROB_BOUNDS) if p <= b), "Run-off")


def _score_band(s):
    if s is None or pd.isna(s):
        return "Run-off"
    if s < 0 or s > 10000:
        return None
    return next((f"A{i + 1}" for i, b in enumerate(SCORE_BOUNDS) if s >= b), "Run-off")


def _birth(text):
    import datetime as dt
    if text is None:
        return None
    t = text.strip()
    for fmt, pattern in (("%Y-%m-%d", r"^\d{4}-\d{2}-\d{2}$"), ("%d/%m/%Y", r"^\d{2}/\d{2}/\d{4}$")):
        import re
        if re.match(pattern, t):
            try:
                return pd.Timestamp(dt.datetime.strptime(t, fmt))
            except ValueError:
                return None
    return None


def _band(age):
    if age is None or pd.isna(age):
        return None
    for bound, label in ((30, "[18; 30["), (45, "[30; 45["), (55, "[45; 55["), (65, "[55; 65[")):
        if age < bound:
            return label
    return "[65+]"


def _iso(s, flag):
    if flag == "uwr_rejection":
        return "uwr_rejection"
    if s is not None and not pd.isna(s):
        for band, lo, hi in (("A3", 8876, 9248), ("A6", 8516, 8875), ("A7", 8169, 8515)):
            if lo < s < hi:
                return band
    if s is None or pd.isna(s) or s <= 8169:
        return "Run-off"
    return "problem"


def _declared(reason, declared):
    terminal = {"REJECTED": "Run-off", "Uncategorized": "uwr_rejection"}
    if reason == "RejectionIneligibility":
        out = "uwr_rejection"
    elif reason in ("PricingIneligibility", "BureauIneligibility"):
        out = "Run-off"
    else:
        out = declared
    return terminal.get(out, out) if isinstance(out, str) else out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recent_demands_and_iso_risk(spark, data_root, folder):
    from riskscope.plans import replay
    d = os.path.join(data_root, folder)
    raw = pd.read_parquet(os.path.join(d, "recent_demands.parquet")).drop_duplicates()
    latest = raw.sort_values("ingested_at").groupby("contract_reference").tail(1)
    latest = latest[latest["bureau_rating"].notna()]
    got = {r["contract_reference"]: r for r in replay.iso_risk_category_assign(spark, d).collect()}
    ingest = {r["contract_reference"]: r for r in replay.recent_demands_ingest(spark, d).collect()}
    assert len(got) == len(ingest) == len(latest)
    for row in latest.itertuples():
        r, i = got[row.contract_reference], ingest[row.contract_reference]
        assert r["iso_risk_category"] == _iso(row.preapproval_score_value, row.is_rejected_by_uwrs)
        declared = _declared(row.preapproval_reason, row.score_category_declared)
        assert r["old_category"] == declared and i["category_declared"] == declared
        assert i["is_consistent"] == ("consistent" if row.normalized_consistency_score == 10000 else "inconsistent")


def _labelled(scored):
    return scored[scored["dataframe"].isin(["train", "validation"]) & scored["dn3_12"].notna()
                  & scored["predict_prob"].notna()]


def test_best_f1_threshold(spark, sf001, scored):
    got = {r["split"]: r for r in evaluation.best_f1_threshold(spark, sf001).collect()}
    for split, g in _labelled(scored).groupby("dataframe"):
        y = g["dn3_12"].astype(int).to_numpy()
        p = g["predict_prob"].to_numpy()
        best = None
        for t in sorted(set(p)):
            flag = p >= t
            tp = int((flag & (y == 1)).sum())
            prec = tp / flag.sum() if flag.sum() else 0.0
            rec = tp / (y == 1).sum()
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            if best is None or f1 > best[1] + 1e-15:
                best = (t, f1, prec, rec, int(flag.sum()), float(((flag.astype(int)) == y).mean()))
        r = got[split]
        for name, w in zip(["threshold", "f1", "precision", "recall", "flagged", "accuracy"], best):
            assert _close(r[name], w), (split, name, r[name], w)


def test_calibration_curve(spark, sf001, scored):
    got = {(r["split"], r["bin_index"]): r for r in evaluation.calibration_curve(spark, sf001).collect()}
    seen = 0
    for split, g in _labelled(scored).groupby("dataframe"):
        p = g["predict_prob"]
        edges = []
        for q in [i / 5 for i in range(6)]:
            e = p.quantile(q)
            if not edges or abs(e - edges[-1]) > 0:
                edges.append(e)
        idx = np.searchsorted(np.array(edges[1:-1]), p.to_numpy(), side="left")
        frame = pd.DataFrame({"i": idx, "p": p.to_numpy(), "y": g["dn3_12"].astype(float).to_numpy()})
        for i, b in frame.groupby("i"):
            r = got[(split, int(i))]
            assert r["rows"] == len(b)
            assert _close(r["mean_predicted"], b["p"].mean()) and _close(r["observed_rate"], b["y"].mean())
            seen += 1
    assert seen == len(got)


def test_precision_recall_curve(spark, sf001, scored):
    got = {}
    for r in evaluation.precision_recall_curve(spark, sf001).collect():
        got.setdefault(r["split"], {})[r["threshold"]] = r
    for split, g in _labelled(scored).groupby("dataframe"):
        y = g["dn3_12"].astype(int).to_numpy()
        p = g["predict_prob"].to_numpy()
        rows = got[split]
        assert len(rows) == len(set(p)) + 1
        assert rows[None]["precision"] == 1.0 and rows[None]["recall"] == 0.0
        for t in set(p):
            flag = p >= t
            tp = int((flag & (y == 1)).sum())
            assert _close(rows[t]["precision"], tp / flag.sum())
            assert _close(rows[t]["recall"], tp / (y == 1).sum())


def test_indicator_gini(spark, sf001, apps):
    s = pd.read_parquet(os.path.join(sf001, "model_scores.parquet"))
    got = {(r["split"], r["indicator"], r["score_type"]): r for r in evaluation.indicator_gini(spark, sf001).collect()}
    seen = 0
    for version in ("V5", "V6"):
        cur = (s[s["model_version"] == version].sort_values(["scored_at", "score_id"])
               .groupby("contract_reference").tail(1)[["contract_reference", "predict_score"]])
        j = apps.merge(cur, on="contract_reference", how="left")
        for ind in ("dn3_12", "dn2_6"):
            pop = j[(j["dataframe"] != "target_not_defined") & j[ind].notna() & j["predict_score"].notna()]
            for split, g in pop.groupby("dataframe"):
                y = g[ind].astype(int).to_numpy()
                auc = _auc(y, -g["predict_score"].to_numpy())
                r = got[(split, ind, version)]
                assert r["rows"] == len(g) and r["events"] == int(y.sum())
                assert _close(r["gini"], None if auc is None else 2 * auc - 1)
                seen += 1
    assert seen == len(got)


def test_classification_report(spark, sf001, scored):
    got = {(r["split"], r["label"]): r for r in evaluation.default_classification_report(spark, sf001).collect()}
    for split, g in _labelled(scored).groupby("dataframe"):
        y = g["dn3_12"].astype(int).to_numpy()
        hat = (g["predict_prob"].to_numpy() > 0.5).astype(int)
        per = {}
        for c in (0, 1):
            tp = int(((hat == c) & (y == c)).sum())
            pp, sup = int((hat == c).sum()), int((y == c).sum())
            prec = tp / pp if pp else 0.0
            rec = tp / sup if sup else 0.0
            per[c] = (prec, rec, 2 * prec * rec / (prec + rec) if prec + rec else 0.0, sup)
            r = got[(split, str(c))]
            assert r["support"] == sup
            for name, w in zip(["precision", "recall", "f1"], per[c][:3]):
                assert _close(r[name], w)
        n = len(y)
        macro, weighted = got[(split, "macro avg")], got[(split, "weighted avg")]
        for k, name in enumerate(["precision", "recall", "f1"]):
            assert _close(macro[name], (per[0][k] + per[1][k]) / 2)
            assert _close(weighted[name], (per[0][k] * per[0][3] + per[1][k] * per[1][3]) / n)
        acc = got[(split, "accuracy")]
        assert acc["support"] == n and _close(acc["f1"], float((hat == y).mean()))


def test_accuracy_by_amount(spark, sf001, scored):
    got = {(r["split"], r["label"]): r for r in evaluation.accuracy_by_amount(spark, sf001).collect()}
    for split, g in _labelled(scored).groupby("dataframe"):
        y = g["dn3_12"].astype(int).to_numpy()
        hat = (g["predict_prob"].to_numpy() > 0.5).astype(int)
        amt = g["loan_amount"].abs().to_numpy()
        shares = []
        for c in (0, 1):
            m = y == c
            if not m.any():
                continue
            total, correct = amt[m].sum(), amt[m & (hat == y)].sum()
            r = got[(split, str(c))]
            assert _close(r["amount"], total) and _close(r["correct_amount"], correct)
            shares.append(correct / total if total else 0.0)
            assert _close(r["share"], shares[-1])
        assert _close(got[(split, "macro")]["share"], sum(shares) / len(shares))
        assert _close(got[(split, "weighted")]["share"], amt[hat == y].sum() / amt.sum())


def test_band_calibration(spark, sf001, apps):
    s = pd.read_parquet(os.path.join(sf001, "model_scores.parquet"))
    parts = []
    for version in ("V5", "V6"):
        cur = (s[s["model_version"] == version].sort_values(["scored_at", "score_id"])
               .groupby("contract_reference").tail(1)[["contract_reference", "predict_prob"]])
        j = apps.merge(cur, on="contract_reference", how="left")
        for ind in ("dn3_12", "dn2_6"):
            m = j[(j["dataframe"] != "target_not_defined") & j[ind].notna() & j["predict_prob"].notna()]
            parts.append(pd.DataFrame({"indicator": ind, "score_type": version,
                                       "p": m["predict_prob"].to_numpy(), "y": m[ind].astype(float).to_numpy()}))
    melted = pd.concat(parts, ignore_index=True)
    edges = [-math.inf]
    for e in [*[melted["p"].quantile(k / 6) for k in range(1, 6)], math.inf]:
        if abs(e - edges[-1]) > 1e-8:
            edges.append(e)
    melted["sextile"] = np.searchsorted(np.array(edges[1:-1]), melted["p"].to_numpy(), side="right")
    got = {(r["sextile"], r["indicator"], r["score_type"]): r for r in evaluation.band_calibration(spark, sf001).collect()}
    want = melted.groupby(["sextile", "indicator", "score_type"]).agg(
        rows=("p", "size"), observed_rate=("y", "mean"), mean_predicted=("p", "mean"))
    assert len(got) == len(want)
    for key, w in want.iterrows():
        r = got[(int(key[0]), key[1], key[2])]
        assert r["rows"] == w["rows"]
        assert _close(r["observed_rate"], w["observed_rate"]) and _close(r["mean_predicted"], w["mean_predicted"])


def _binom_quantile(n, p, q):
    if p <= 0.0:
        return 0
    if p >= 1.0:
        return n
    total = 0.0
    for k in range(n + 1):
        total += math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                          + k * math.log(p) + (n - k) * math.log1p(-p))
        if total >= q - 1e-12:
            return k
    return n


def test_temporal_calibration(spark, sf001, apps):
    s = pd.read_parquet(os.path.join(sf001, "model_scores.parquet"))
    cur = s.sort_values(["scored_at", "score_id"]).groupby(["contract_reference", "model_version"]).tail(1)
    cur = cur[cur["predict_prob"].notna()][["contract_reference", "model_version", "predict_prob"]]
    j = apps.merge(cur, on="contract_reference", how="inner")
    dates = j["application_date"]
    dates = dates.dt.tz_convert("UTC").dt.tz_localize(None) if dates.dt.tz is not None else dates
    j["quarter"] = dates.dt.to_period("Q").dt.start_time.dt.date
    got = {(r["quarter"], r["indicator"], r["model_version"]): r
           for r in evaluation.temporal_calibration_report(spark, sf001).collect()}
    seen = 0
    for ind in ("dn3_12", "dn2_6"):
        for (quarter, version), g in j[j[ind].notna()].groupby(["quarter", "model_version"]):
            y = g[ind].astype(float)
            n, rate = len(g), y.mean()
            r = got[(quarter, ind, version)]
            assert r["rows"] == n
            assert _close(r["observed_rate"], rate) and _close(r["mean_predicted"], g["predict_prob"].mean())
            assert _close(r["lower"], _binom_quantile(n, rate, 0.025) / n)
            assert _close(r["upper"], _binom_quantile(n, rate, 0.975) / n)
            seen += 1
    assert seen == len(got)


def test_prediction_drift(spark, sf001, apps):
    from riskscope.plans import drift
    s = pd.read_parquet(os.path.join(sf001, "model_scores.parquet"))
    cur = (s[s["model_version"] == "V6"].sort_values(["scored_at", "score_id"])
           .groupby("contract_reference").tail(1)[["contract_reference", "predict_prob"]])
    val = apps[apps["dataframe"] == "validation"][["contract_reference"]].merge(cur, on="contract_reference")
    demands = pd.read_parquet(os.path.join(sf001, "recent_demands.parquet"))[["contract_reference"]].drop_duplicates()
    rec = demands.merge(cur, on="contract_reference")
    a = val["predict_prob"].dropna().to_numpy()
    b = rec["predict_prob"].dropna().to_numpy()
    grid = np.sort(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    wasserstein = float(np.sum(np.abs(fa - fb)[:-1] * np.diff(grid)))
    r = drift.prediction_drift(spark, sf001).first()
    assert r["n_1"] == len(a) and r["n_2"] == len(b)
    assert _close(r["mean_difference"], b.mean() - a.mean())
    assert _close(r["ks"], float(np.max(np.abs(fa - fb))))
    assert _close(r["wasserstein"], wasserstein)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_score_range(spark, data_root, folder):
    from riskscope.plans import replay
    d = os.path.join(data_root, folder)
    raw = pd.read_parquet(os.path.join(d, "recent_demands.parquet")).drop_duplicates()
    latest = raw.sort_values("ingested_at").groupby("contract_reference").tail(1)
    latest = latest[latest["bureau_rating"].notna()].copy()
    latest["category"] = [_declared(r, c) for r, c in zip(latest["preapproval_reason"], latest["score_category_declared"])]
    s = pd.read_parquet(os.path.join(d, "model_scores.parquet"))
    cur = (s[s["model_version"] == "V6"].sort_values(["scored_at", "score_id"])
           .groupby("contract_reference").tail(1)[["contract_reference", "predict_prob"]])
    j = latest.merge(cur, on="contract_reference", how="left")
    j = j[j["category"].notna()]
    got = {r["category_declared"]: r for r in replay.category_score_range(spark, d).collect()}
    assert len(got) == j["category"].nunique()
    for cat, g in j.groupby("category"):
        r = got[cat]
        old = g["preapproval_score_value"].dropna()
        assert r["rows"] == len(g)
        assert _close(r["min_old_score"], old.min() if len(old) else None)
        assert _close(r["max_old_score"], old.max() if len(old) else None)
        p = g["predict_prob"].dropna()
        assert _close(r["mean_new_prob"], p.mean() if len(p) else None)
