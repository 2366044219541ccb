"""The calibration study: its table for analysts, cutoffs of equal risk and corrected probabilities."""

from __future__ import annotations

from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.columns import has_mortgage, sanitize_column_names, select_variables
from ..functions.dates import age_years, parse_birth_date
from ..operators.ordered import running_totals
from ..session import cut_lineage
from ..sources.sinks import write_extract
from ..sources.tables import read_table, sql_population
from .scores import current_by_version

POPULATION_SQL = Path(__file__).with_name("calibration_study.sql")

#: Variables of the study's table by subject, in table order.
STUDY_VARIABLES = {
    "contract": ["contract_reference", "application_date", "dataframe", "dn3_12"],
    "scores": ["prob_v5", "prob_v6"],
    "business": ["is_repeat_business", "business_provider_code", "verified_bank_code"],
    "household": ["verified_housing_code", "marital_status_code", "is_homeowner"],
    "finances": ["main_net_monthly_income", "mortgage_amount", "has_mortgage"],
    "age": ["declared_age"],
}


def calibration_study_extract(spark: SparkSession, data_dir: str, subjects: list[str] | None = None) -> DataFrame:
    """One row per training or validation contract: outcome, current scores, repeat business and derived fields.

    ``subjects`` picks variable sets of ``STUDY_VARIABLES``; all by default."""
    tables = {t: read_table(spark, data_dir, t) for t in ("loan_applications", "model_scores", "contract_flags")}
    population = sql_population(spark, POPULATION_SQL.read_text(), tables).withColumns({
        "is_homeowner": F.col("verified_housing_code").startswith("HOME_OWNERSHIP_"),
        "has_mortgage": F.coalesce(has_mortgage("mortgage_amount"), F.lit(False)),
        "declared_age": age_years(F.col("application_date"), parse_birth_date(F.col("declared_date_of_birth")))})
    names = [v for s in subjects or STUDY_VARIABLES for v in STUDY_VARIABLES[s]]
    return sanitize_column_names(select_variables(population, names))


def export_calibration_study(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the study's table as headed CSV files into the new folder ``path``."""
    write_extract(calibration_study_extract(spark, data_dir), path)


def _current_probabilities(spark: SparkSession, data_dir: str, versions: list[str]) -> DataFrame:
    """Contracts that have a current probability of every version, one column for each."""
    current = current_by_version(read_table(spark, data_dir, "model_scores"), versions)
    return current.select("contract_reference", *[F.col(f"{v}.predict_prob").alias(v) for v in versions]).dropna(subset=versions)


def _with_outcome(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    """Scored contracts whose default within 12 months is known."""
    known = read_table(spark, data_dir, "loan_applications").where("dn3_12 IS NOT NULL")
    return known.select("contract_reference", "dn3_12").join(scored, "contract_reference")


def iso_risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating band, the highest cutoff of the new model whose accepted
    contracts default no more often than those the old model accepts up to
    that band, and the volume that it accepts.

    Default rates are compared as products of whole numbers, so that ties are
    exact.  The driver sees one row of totals for each model."""
    known = cut_lineage(_with_outcome(spark, data_dir, _current_probabilities(spark, data_dir, ["V5", "V6"])))
    old = known.agg(*[F.struct(F.count_if(F.col("V5") <= cutoff).alias("contracts"),
                               F.coalesce(F.sum(F.when(F.col("V5") <= cutoff, F.col("dn3_12"))), F.lit(0)).alias("defaults")).alias(band)
                      for band, cutoff in bands.PROBABILITY_CUTOFFS]).first()
    points = cut_lineage(known.groupBy("V6").agg(F.count("*").alias("contracts"), F.sum("dn3_12").alias("defaults")))
    totals = running_totals(points, [], "V6", ["contracts", "defaults"])
    up_to = F.struct("V6", "cum_contracts", "cum_defaults")
    new = totals.agg(*[F.max(F.when(F.col("cum_defaults") * old[band].contracts <= F.col("cum_contracts") * old[band].defaults, up_to))
                       .alias(band) for band, _ in bands.PROBABILITY_CUTOFFS]).first()
    rows = []
    for band, cutoff in bands.PROBABILITY_CUTOFFS:
        contracts, defaults = old[band]
        t, accepted, lost = new[band] if contracts and new[band] else (None, 0, 0)
        rows.append((band, cutoff, contracts, defaults / contracts if contracts else None, t, accepted, lost / accepted if accepted else None))
    return spark.createDataFrame(rows, "band string, v5_cutoff double, v5_accepted long, v5_default_rate double, "
                                       "v6_cutoff double, v6_accepted long, v6_default_rate double")


def fit_recalibration(known: DataFrame, probability: str, outcome: str) -> PipelineModel | None:
    """Step function from a probability to the observed rate, by isotonic regression.

    The model adds ``calibrated`` to any table with the column ``probability``.
    Between two fitted probabilities the lower one decides.  None without rows."""
    points = cut_lineage(known.groupBy(probability).agg(F.avg(outcome).alias("rate"), F.count("*").cast("double").alias("rows")))
    if points.isEmpty():
        return None
    fitted = IsotonicRegression(featuresCol=probability, labelCol="rate", weightCol="rows").fit(points)
    steps: dict[float, float] = {}  # calibrated value -> lowest probability that has it
    for start, value in zip(fitted.boundaries, fitted.predictions):
        steps.setdefault(float(value), float(start))
    values = ", ".join(f"{v!r}D" for v in [next(iter(steps)), *steps])
    return PipelineModel([
        Bucketizer(splits=[-float("inf"), *steps.values(), float("inf")], inputCol="probability", outputCol="calibration_step", handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT * EXCEPT (calibration_step), get(array({values}), int(calibration_step)) AS calibrated FROM __THIS__")])


def probability_recalibration(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every contract's current probability corrected to observed default rates, with both ratings.

    With ``model_path`` the fitted correction is saved; later contracts are
    corrected by ``PipelineModel.load(model_path).transform(rows)``."""
    scored = _current_probabilities(spark, data_dir, ["V6"])
    model = fit_recalibration(_with_outcome(spark, data_dir, scored), "V6", "dn3_12")
    rows = scored.withColumnRenamed("V6", "probability")
    if model is None:
        rows = rows.withColumn("calibrated", F.lit(None).cast("double"))
    else:
        if model_path:
            model.write().save(model_path)
        rows = model.transform(rows)
    return rows.select("contract_reference", "probability", "calibrated", bands.rating_from_probability(F.col("probability")).alias("band"),
                       bands.rating_from_probability(F.col("calibrated")).alias("calibrated_band"))


# Cutoffs of the new model that carry no more default risk than the old model's bands.
ISO_RISK_CUTOFFS_SQL = """
WITH current AS (
  SELECT contract_reference, model_version, predict_prob FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY contract_reference, model_version ORDER BY scored_at DESC, score_id DESC) = 1),
known AS (
  SELECT a.dn3_12, o.predict_prob AS v5, n.predict_prob AS v6
  FROM loan_applications a
  JOIN current o ON o.contract_reference = a.contract_reference AND o.model_version = 'V5' AND o.predict_prob IS NOT NULL
  JOIN current n ON n.contract_reference = a.contract_reference AND n.model_version = 'V6' AND n.predict_prob IS NOT NULL
  WHERE a.dn3_12 IS NOT NULL),
bands AS (
  SELECT * FROM (VALUES ('A1', 0.01::DOUBLE), ('A2', 0.02), ('A3', 0.03), ('A4', 0.04), ('A5', 0.05), ('A6', 0.0667),
                        ('A7', 0.0833), ('A8', 0.1)) b(band, v5_cutoff)),
old AS (
  SELECT band, v5_cutoff, count(v5) AS v5_accepted, avg(dn3_12) AS v5_default_rate
  FROM bands LEFT JOIN known ON v5 <= v5_cutoff GROUP BY band, v5_cutoff),
curve AS (
  SELECT DISTINCT v6, count(*) OVER (ORDER BY v6) AS accepted, avg(dn3_12) OVER (ORDER BY v6) AS rate FROM known)
SELECT band, v5_cutoff, v5_accepted, v5_default_rate, max(v6) AS v6_cutoff, coalesce(max(accepted), 0) AS v6_accepted,
       max_by(rate, v6) AS v6_default_rate
FROM old LEFT JOIN curve ON rate <= v5_default_rate
GROUP BY band, v5_cutoff, v5_accepted, v5_default_rate
"""
