"""Calibration of the new model within feature groups.

Both reports group the scored population by a feature bin and a prediction
bin, then attach interval bounds computed on the aggregated rows only (one
row per group), through vectorised pandas UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import special
from ..functions.dates import age_band, age_years, parse_birth_date
from ..operators import binning as bn
from ..operators.ordered import exact_quantiles
from ..sources.scores import current_version_scores
from ..sources.tables import read_table
from .evaluation import LABELLED_SPLITS, right_closed_bin


def _population(spark: SparkSession, data_dir: str, splits: list[str] | None) -> DataFrame:
    apps = read_table(spark, data_dir, "loan_applications").where(F.col("dn3_12").isNotNull())
    if splits:
        apps = apps.where(F.col("dataframe").isin(*splits))
    p = (current_version_scores(read_table(spark, data_dir, "model_scores"), "V6")
         .where(F.col("predict_prob").isNotNull()).select("contract_reference", F.col("predict_prob").alias("p")))
    return apps.join(p, "contract_reference", "inner").withColumn("y", F.col("dn3_12").cast("int"))


def _quantiles(df: DataFrame, specs: dict[str, list[float]]) -> dict[str, list[float]]:
    """Exact quantiles of several columns in one distributed job:
    {column: probabilities} -> {column: values in probability order}."""
    probs = sorted({p for ps in specs.values() for p in ps})
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("g"), F.col(c).cast("double").alias("v")) for c in specs])))
    got: dict[str, dict[float, float]] = {c: {} for c in specs}
    for r in exact_quantiles(long, ["g"], "v", probs).collect():
        got[r["g"]][r["q"]] = r["value"]
    return {c: [got[c][p] for p in ps if p in got[c]] for c, ps in specs.items()}


def score_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate per prediction quintile within bins of key
    features, with the 2.5% / 97.5% binomial interval of the rate."""
    pop = _population(spark, data_dir, LABELLED_SPLITS)
    qs = _quantiles(pop, {"p": [0.2, 0.4, 0.6, 0.8], "bureau_rating": [0.25, 0.5, 0.75],
                          "main_net_monthly_income": [0.25, 0.5, 0.75]})
    qedges = qs["p"]
    quint = F.size(F.filter(F.array(*[F.lit(e) for e in qedges]), lambda e: e < F.col("p"))).cast("int")
    fitted = {c: bn.merge_edges(qs[c]) for c in ("bureau_rating", "main_net_monthly_income")}
    declared = age_years(F.col("application_date"), parse_birth_date(F.col("declared_date_of_birth")))

    def quart_label(c):
        inner = fitted[c] or []
        idx = bn.left_closed_index(F.col(c), inner)
        lbl = F.when(idx == -1, F.lit("-1_Missing"))
        for i in range(len(inner) + 1):
            lbl = lbl.when(idx == i, F.lit(f"{i}_{bn.interval_label(i, inner)}"))
        return lbl

    feats = F.array(
        F.struct(F.lit("age_band").alias("variable"),
                 F.coalesce(age_band(declared), F.lit("Missing")).alias("feature_bin")),
        F.struct(F.lit("bureau_rating").alias("variable"), quart_label("bureau_rating").alias("feature_bin")),
        F.struct(F.lit("main_net_monthly_income").alias("variable"),
                 quart_label("main_net_monthly_income").alias("feature_bin")),
        F.struct(F.lit("project_type_code").alias("variable"),
                 F.coalesce(F.col("project_type_code"), F.lit("Missing")).alias("feature_bin")))
    long = pop.select("p", "y", quint.alias("prob_quintile"), F.inline(feats))
    agg = long.groupBy("variable", "feature_bin", "prob_quintile").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("events"), F.avg("p").alias("mean_prob"))
    rate = F.col("events") / F.col("rows")
    return agg.select("variable", "feature_bin", "prob_quintile", "rows", "events", rate.alias("rate"),
                      "mean_prob",
                      special.binomial_rate_quantile(F.col("rows"), rate, F.lit(0.025)).alias("rate_low"),
                      special.binomial_rate_quantile(F.col("rows"), rate, F.lit(0.975)).alias("rate_high"))


CALIBRATION_FEATURES = ["main_net_monthly_income", "mortgage_amount", "personal_age",
                        "verified_bank_code", "project_type_code", "marital_status_code",
                        "verified_housing_code"]


def feature_calibration_report(spark: SparkSession, data_dir: str, pct: float = 0.9, n: int = 5,
                               features: list[str] | None = None) -> DataFrame:
    """Per feature group: observed rate against Bonferroni-corrected beta
    bounds around the predicted rate."""
    features = features or CALIBRATION_FEATURES
    pop = _population(spark, data_dir, None)
    doubles = {f.name for f in pop.schema.fields if f.dataType.simpleString() == "double"}
    # distinct values per feature, null counting as one value
    dist_aggs = [(F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in features]
    distinct = pop.agg(*dist_aggs).first().asDict()
    probs = [i / n for i in range(n + 1)]
    cut = [c for c in features if c in doubles and distinct[c] > n]
    qs = _quantiles(pop, {c: probs for c in cut}) if cut else {}
    structs = []
    for c in features:
        if c in cut:
            full = sorted(set(qs[c]))
            edges = full[:-1]
            labels = F.when(F.col(c).isNull(), F.lit("Missing"))
            idx = right_closed_bin(F.col(c), F.array(*[F.lit(e) for e in full]))
            for i in range(len(full) - 1):
                labels = labels.when(idx == i, F.lit(f"({bn.ob._fmt(full[i])}, {bn.ob._fmt(full[i + 1])}]"))
            label = labels
        else:
            label = F.col(c).cast("string")
        structs.append(F.struct(F.lit(c).alias("feature"), label.alias("group_label"),
                                F.lit(float(min(n, distinct[c]))).alias("k"),
                                F.lit(c in doubles and distinct[c] > n).alias("cut")))
    long = pop.select("p", "y", F.inline(F.array(*structs)))
    long = long.where(F.col("group_label").isNotNull())
    agg = long.groupBy("feature", "group_label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("events"),
        F.avg("y").alias("observed_rate"), F.avg("p").alias("mean_predicted"), F.first("k").alias("k"), F.first("cut").alias("cut"))
    # equal percentiles leave fewer groups than a cut asked for
    groups = F.count(F.lit(1)).over(Window.partitionBy("feature"))
    agg = agg.withColumn("k", F.when(F.col("cut"), F.least(F.lit(float(n)), groups)).otherwise(F.col("k")))
    w = Window.partitionBy("feature").orderBy(F.col("rows").desc(), F.col("group_label").asc())
    top = agg.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
    c_level = 1 - (1 - pct) / F.col("k")
    a = F.col("mean_predicted") * F.col("rows")
    b = F.col("rows") - a
    lower = F.when(a <= 0, F.lit(0.0)).otherwise(special.beta_quantile_udf((1 - c_level) / 2, a, b + 1))
    upper = F.when(b <= 0, F.lit(1.0)).otherwise(special.beta_quantile_udf((1 + c_level) / 2, a + 1, b))
    out = top.select("feature", "group_label", "rows", "events", "observed_rate", "mean_predicted",
                     lower.alias("lower"), upper.alias("upper"))
    return out.withColumn("passed", (F.col("lower") <= F.col("observed_rate"))
                          & (F.col("observed_rate") <= F.col("upper")))
