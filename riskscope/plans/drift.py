"""Population drift between validation applications and recent demands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.drift import discrete_drift, histogram_shares, numeric_drift
from ..sources.demands import latest_per_contract
from ..sources.scores import load_current_probability
from ..sources.tables import read_table

DRIFT_NUMERIC = ["main_net_monthly_income", "mortgage_amount", "loan_amount", "personal_age",
                 "prop_time_in_overdraft", "bureau_rating"]
DRIFT_CODES = ["verified_bank_code", "project_type_code", "marital_status_code", "partner_code",
               "product_type"]


def drift_populations(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Tagged union: population 1 = validation applications, 2 = distinct
    recent-demand contracts (latest ingestion)."""
    apps = (read_table(spark, data_dir, "loan_applications")
            .where(F.col("dataframe") == "validation")
            .select("contract_reference", *columns, F.lit(1).alias("population")))
    recent = (latest_per_contract(read_table(spark, data_dir, "recent_demands"))
              .select("contract_reference", *columns, F.lit(2).alias("population")))
    return apps.unionByName(recent)


def _scored_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    pops = drift_populations(spark, data_dir, [])
    p = load_current_probability(spark, data_dir, "V6").where(F.col("predict_prob").isNotNull())
    return pops.join(p, "contract_reference", "inner")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shift, Wasserstein distance and KS of the new-model probability."""
    return numeric_drift(_scored_populations(spark, data_dir), [], "predict_prob", "population")


def prediction_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Share of each population in equal-width probability bins on [0, 1]."""
    return histogram_shares(_scored_populations(spark, data_dir), [], "predict_prob", "population", bins)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared model input: mean difference, Wasserstein and KS for numbers;
    Jensen-Shannon distance, chi-square and its p-value for codes."""
    pops = drift_populations(spark, data_dir, DRIFT_NUMERIC + DRIFT_CODES)
    num_long = pops.select("population", F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x")) for c in DRIFT_NUMERIC])))
    num = numeric_drift(num_long, ["variable"], "x", "population")
    num_out = num.select("variable", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).alias("value"))
        for s in ("mean_difference", "wasserstein", "ks")])))
    code_long = pops.select("population", F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("v")) for c in DRIFT_CODES])))
    disc = discrete_drift(code_long, ["variable"], "v", "population")
    disc_out = disc.select("variable", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).alias("value"))
        for s in ("js_distance", "chi2", "chi2_pvalue")])))
    return num_out.unionByName(disc_out)
