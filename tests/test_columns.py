"""Column helpers, the CSV reader, the SQL source and the 2-D lead projection."""

import os

import pytest
from pyspark.sql import functions as F

from riskscope.functions.columns import (cast_columns, clean_name, has_mortgage, sanitize_column_names,
                                         select_variables, whole_amount)
from riskscope.plans import leads
from riskscope.sources.tables import read_csv, sql_population


def test_select_and_cast(spark):
    df = spark.createDataFrame([(1, "2.5", "x", 3)], "a int, b string, c_code string, d_code int")
    assert select_variables(df, pattern=r"_code$").columns == ["c_code", "d_code"]
    assert select_variables(df, names=["b", "a"], exclude=["a"]).columns == ["b"]
    out = cast_columns(df, to_string=["d_code"], to_double=["b", "e"], optional=["e"])
    assert dict(out.dtypes) == {"a": "int", "b": "double", "c_code": "string", "d_code": "string"}
    with pytest.raises(ValueError):
        cast_columns(df, to_double=["e"])


def test_sanitize_names(spark):
    assert clean_name("Buying power (per head), k/€") == "Buying_power_per_head_k€"
    df = spark.createDataFrame([(1, 2)], "`a b.c` int, `x[1]` int")
    assert sanitize_column_names(df).columns == ["a_bc", "x1"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, `ab` int")
    with pytest.raises(ValueError):
        sanitize_column_names(clash)


def test_csv_and_sql_source(spark, tmp_path):
    # made-up rows with a quoted comma and an escaped quote
    path = tmp_path / "t.csv"
    path.write_text('id,name,amount\n1,"Smith, J",10.5\n2,"say ""hi""",\n3,plain,7\n')
    df = read_csv(spark, str(path))
    rows = df.orderBy("id").collect()
    assert rows[0]["name"] == "Smith, J" and rows[1]["name"] == 'say "hi"' and rows[1]["amount"] is None
    typed = read_csv(spark, str(path), schema="id long, name string, amount double")
    assert typed.dtypes == [("id", "bigint"), ("name", "string"), ("amount", "double")]
    out = sql_population(spark, "SELECT id FROM people WHERE amount >= :low ORDER BY id",
                         {"people": typed}, {"low": 8.0}).collect()
    assert [r["id"] for r in out] == [1]


def test_lead_projection(spark, sf0001):
    proj = leads.lead_projection_2d(spark, sf0001)
    n = spark.read.parquet(os.path.join(sf0001, "leads.parquet")).select("lead_id").distinct().count()
    assert proj.count() == n
    stats = proj.agg(F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
                     F.variance("x1").alias("v1"), F.variance("x2").alias("v2")).first()
    assert stats["v1"] >= stats["v2"] - 1e-9


def test_derived_amounts(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (3.5,), (None,), (-1.0,)], "m double")
    rows = df.select(has_mortgage("m").alias("h"), whole_amount("m").alias("r")).collect()
    assert [r["h"] for r in rows] == [False, True, True, None, False]
    assert [r["r"] for r in rows] == [0.0, 2.0, 4.0, None, -1.0]


def test_lead_projection_matches_numpy(spark, sf0001):
    import numpy as np

    from riskscope.modeling import lead_data as ld
    from riskscope.sources.tables import LEAD_FLAGS
    std = leads.standardize_lead_features(spark, sf0001)
    base = ld.distinct_leads(spark, sf0001).select("lead_id", *LEAD_FLAGS)
    frame = base.join(std, "lead_id").toPandas().set_index("lead_id").sort_index()
    cols = [*LEAD_FLAGS, *ld.STANDARDIZED]
    x = frame[cols].astype(float).fillna(0.0).to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    want = x @ top
    got = leads.lead_projection_2d(spark, sf0001).toPandas().set_index("lead_id").sort_index()
    for k, c in enumerate(["x1", "x2"]):
        sign = np.sign(np.dot(got[c].to_numpy(), want[:, k])) or 1.0
        np.testing.assert_allclose(got[c].to_numpy(), sign * want[:, k], atol=1e-6)
