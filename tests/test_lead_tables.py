"""Lead ingest against a brute-force check in pandas, and scorecard laws."""

import os
import re

import pandas as pd
import pytest

from riskscope.modeling import lead_data as ld
from riskscope.plans import leads

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = pd.read_parquet(os.path.join(d, "leads.parquet"))
    distinct = raw.drop_duplicates()
    hours = distinct["q_opening_hours"]
    ok = hours.isna() | hours.map(lambda v: isinstance(v, str) and bool(NUMBER.match(v.strip())))
    out = leads.lead_file_ingest(spark, d)
    assert out.columns == list(raw.columns)
    got = out.toPandas()
    assert len(got) == int(ok.sum())
    assert got["lead_id"].is_unique
    want = distinct[ok].copy()
    want["q_opening_hours"] = [None if pd.isna(v) else float(v.strip()) for v in want["q_opening_hours"]]
    merged = got.set_index("lead_id").sort_index()
    expected = want.set_index("lead_id").sort_index()
    for c in ("q_opening_hours", "q_opening_days", "b_purchased"):
        pd.testing.assert_series_equal(merged[c].astype(float), expected[c].astype(float), check_names=False)
    _, quarantine = ld.ingest_leads(spark.read.parquet(os.path.join(d, "leads.parquet")))
    q = quarantine.toPandas()
    assert len(q) == int((~ok).sum()) and set(q["reason"]) <= {"opening_hours_not_numeric"}
    assert not set(q["lead_id"]) & set(got["lead_id"])


def test_scorecard_report_laws(spark, data_root):
    table = leads.lead_scorecard_report(spark, os.path.join(data_root, "sf0.01")).collect()
    n = ld.labelled_leads(spark, os.path.join(data_root, "sf0.01")).count()
    for v in ld.FEATURES:
        rows = [r for r in table if r["variable"] == v]
        total = [r for r in rows if r["bin_index"] == -3][0]
        parts = [r for r in rows if r["bin_index"] != -3]
        assert total["count"] == n == sum(r["count"] for r in parts)
        assert total["events"] == sum(r["events"] for r in parts)
        assert [r for r in rows if r["bin_index"] == -2][0]["count"] == 0
        assert all(r["iv"] >= -1e-12 for r in parts)
