"""The calibration study and the model backtest against plain Python versions."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskscope.functions import bands
from riskscope.plans import calibration_study as study
from riskscope.plans import credit_model
from riskscope.sources.scores import load_current_probability
from riskscope.sources.tables import CONTRACT_FLAGS, LOAN_APPLICATIONS, MODEL_SCORES, read_extract, read_table

DAY = dt.datetime(2022, 5, 1, 10, 30, 0, 123456)


def write_tables(spark, folder, applications, scores, flags):
    for name, schema, rows in (("loan_applications", LOAN_APPLICATIONS, applications), ("model_scores", MODEL_SCORES, scores),
                               ("contract_flags", CONTRACT_FLAGS, flags)):
        full = [tuple(r.get(f) for f in schema.names) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def application(contract, **values):
    return {"contract_reference": contract, "application_date": DAY, "dataframe": "train"} | values


def score(number, contract, version, p, at=DAY):
    return {"score_id": number, "contract_reference": contract, "model_version": version, "predict_prob": p, "scored_at": at}


def test_extract_keeps_contracts_and_text(spark, tmp_path):
    # texts made up for the test: blanks, quotes, separators, line breaks, empty
    texts = [" a ", 'say "hi"', "x,y", "two\nlines", "r\r\nn", "", None, "\\", '"', "NULL", "#no comment"]
    apps = [application(f"C{i}", verified_bank_code=t, marital_status_code=t) for i, t in enumerate(texts)]
    apps[0] |= {"verified_housing_code": "HOME_OWNERSHIP_X", "mortgage_amount": 0.1, "declared_date_of_birth": "01/05/1992"}
    apps[1] |= {"verified_housing_code": " HOME_OWNERSHIP_X", "mortgage_amount": 0.0, "dataframe": "validation"}
    apps.append(application("other", dataframe="test"))
    later = DAY + dt.timedelta(days=1)
    scores = [score(1, "C0", "V5", 0.1), score(2, "C0", "V5", 0.2), score(2, "C0", "V5", 0.2), score(3, "C0", "V6", 0.3, later), score(4, "C0", "V6", 0.4)]
    flags = [{"contract_reference": c, "is_repeat_business": b, "flag_source": "s", "updated_at": t} for c, b, t in [
        ("C0", True, DAY), ("C0", False, later), ("C0", None, later), ("C1", False, DAY), ("C1", True, DAY), ("C2", True, DAY), ("C2", None, later)]]
    folder = write_tables(spark, tmp_path, apps, scores, flags)
    table = study.calibration_study_extract(spark, folder)
    got = {r["contract_reference"]: r for r in table.collect()}
    assert table.count() == len(texts) and "other" not in got
    assert [got[f"C{i}"]["verified_bank_code"] for i in range(len(texts))] == texts
    assert (got["C0"]["prob_v5"], got["C0"]["prob_v6"], got["C3"]["prob_v5"]) == (0.2, 0.3, None)
    assert [got[f"C{i}"]["is_repeat_business"] for i in range(4)] == [False, True, None, None]
    assert [got[f"C{i}"]["is_homeowner"] for i in range(3)] == [True, False, None]
    assert [got[f"C{i}"]["has_mortgage"] for i in range(3)] == [True, False, False]
    assert got["C0"]["declared_age"] == pytest.approx(30, abs=0.1)
    study.export_calibration_study(spark, folder, str(tmp_path / "csv"))
    again = read_extract(spark, str(tmp_path / "csv"), table.schema)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, table.collect()))
    assert study.calibration_study_extract(spark, folder, ["scores"]).columns == ["prob_v5", "prob_v6"]


def pooled(points):
    """Least-squares non-decreasing fit of (p, outcome) pairs: {p: value}."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        ys = [y for q, y in points if q == p]
        blocks.append([[p], sum(ys), len(ys)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            ps, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + ps, blocks[-1][1] + total, blocks[-1][2] + n]
    return {p: total / n for ps, total, n in blocks for p in ps}


def test_recalibration_is_the_best_rising_fit(spark, sf001, tmp_path):
    got = study.probability_recalibration(spark, sf001, str(tmp_path / "correction")).collect()
    current = {r["contract_reference"]: r["predict_prob"] for r in load_current_probability(spark, sf001).dropna(subset="predict_prob").collect()}
    outcome = {r[0]: r[1] for r in read_table(spark, sf001, "loan_applications").select("contract_reference", "dn3_12").collect()}
    fit = pooled([(p, outcome[c]) for c, p in current.items() if outcome.get(c) is not None])
    fitted = np.array(sorted(fit))
    assert {r["contract_reference"]: r["probability"] for r in got} == current and len(got) == len(current)
    for r in got:
        at = fitted[max(0, np.searchsorted(fitted, r["probability"], "right") - 1)]
        assert r["calibrated"] == pytest.approx(fit[at], abs=1e-12)
    later = spark.createDataFrame([(0.0,), (1.0,)], "probability double")
    low, high = PipelineModel.load(str(tmp_path / "correction")).transform(later).collect()
    assert low["calibrated"] == pytest.approx(fit[fitted[0]]) and high["calibrated"] == pytest.approx(fit[fitted[-1]])


@pytest.mark.parametrize("outcomes", [[], [0], [1, 1], [1, 0, 0, 1]])
def test_few_outcomes(spark, tmp_path, outcomes):
    apps = [application(f"C{i}", dn3_12=y) for i, y in enumerate(outcomes)] + [application("open")]
    scores = [score(2 * i + j, a["contract_reference"], v, 0.005 * (i + 1)) for i, a in enumerate(apps) for j, v in enumerate(("V5", "V6"))]
    folder = write_tables(spark, tmp_path, apps, scores, [])
    got = {r["contract_reference"]: r["calibrated"] for r in study.probability_recalibration(spark, folder).collect()}
    fit = pooled([(0.005 * (i + 1), y) for i, y in enumerate(outcomes)])
    assert list(got) and got["open"] == (pytest.approx(list(fit.values())[-1]) if fit else None)
    cutoffs = study.iso_risk_cutoffs(spark, folder).collect()
    assert [r["band"] for r in cutoffs] == bands.ACCEPTED_BANDS
    assert [r["v6_accepted"] for r in cutoffs] == 8 * [len(outcomes)]


def test_backtest_uses_known_outcomes_only(spark, tmp_path):
    rnd = random.Random(5)
    apps = []
    for i in range(900):
        day = dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randrange(639))
        income = rnd.uniform(1000, 5000)
        apps.append(application(f"C{i}", application_date=day, main_net_monthly_income=income,
                                dn3_12=rnd.choice([None, int(rnd.random() < (0.6 if income < 2500 else 0.1)), int(rnd.random() < 0.2)])))
    folder = write_tables(spark, tmp_path, apps, [], [])
    numeric, codes = ["main_net_monthly_income"], []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(credit_model, "shared_features", lambda *_: (numeric, codes))
        rows = sorted(credit_model.default_model_backtest(spark, folder).collect())
    known = [a for a in apps if a["dn3_12"] is not None]
    assert [r["quarter"] for r in rows] == [dt.date(2021, 4, 1), dt.date(2021, 7, 1)]
    assert rows[0]["auc"] == rows[0]["first_auc"]
    for r, end in zip(rows, [dt.date(2021, 7, 1), dt.date(2021, 10, 1)]):
        test = [a for a in known if r["quarter"] <= a["application_date"].date() < end]
        train = [a for a in known if a["application_date"].date() < r["quarter"].replace(year=2020)]
        assert (r["train_rows"], r["test_rows"], r["events"]) == (len(train), len(test), sum(a["dn3_12"] for a in test))
        frame = read_table(spark, folder, "loan_applications").where(F.col("contract_reference").isin([a["contract_reference"] for a in train]))
        model = credit_model.fit_on_contracts(frame, numeric, codes)
        p = {x["contract_reference"]: x["probability"] for x in model.transform(read_table(spark, folder, "loan_applications")).collect()}
        pairs = [(p[a["contract_reference"]], a["dn3_12"]) for a in test]
        good, bad = [s for s, y in pairs if y == 0], [s for s, y in pairs if y == 1]
        assert r["mean_prob"] == pytest.approx(np.mean([s for s, _ in pairs]))
        assert r["brier"] == pytest.approx(np.mean([(s - y) ** 2 for s, y in pairs]))
        assert r["auc"] == pytest.approx(np.mean([(b > g) + (b == g) / 2 for b in bad for g in good]))
