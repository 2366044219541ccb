"""The 12-month default model: a scorecard trained on the application history."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.dates import cohort_start
from ..modeling.fitting import Classifier, Fit, fit_all
from ..operators import binning as bn
from ..operators.ranking import auc_by_group
from ..session import cut_lineage
from ..sources.demands import latest_per_contract
from ..sources.sinks import write_csv
from ..sources.tables import APPLICATION_CODES, APPLICATION_NUMERIC, read_table
from .binning_reports import credit_training_population

TARGET = "dn3_12"


def shared_features(spark: SparkSession, data_dir: str) -> tuple[list[str], list[str]]:
    """Numeric and code features that both applications and recent demands have."""
    known = set(read_table(spark, data_dir, "recent_demands").columns)
    return [c for c in APPLICATION_NUMERIC if c in known], [c for c in APPLICATION_CODES if c in known]


def fit_default_model(spark: SparkSession, data_dir: str, C: float = 1.0) -> PipelineModel:
    """Binning and L2 logistic model of the training population, as one pipeline."""
    return fit_on_contracts(credit_training_population(spark, data_dir, TARGET), *shared_features(spark, data_dir), C)


def fit_on_contracts(train: DataFrame, numeric: list[str], codes: list[str], C: float = 1.0) -> PipelineModel:
    """Binning and L2 logistic model of contracts with known outcomes.

    Newton steps run until the optimality conditions hold, so the mean error
    is 0 over the training rows, and its mean product with each feature is
    that feature's coefficient / (C * rows)."""
    binning = bn.WoeBinning(inputCols=numeric, categoricalCols=codes, labelCol=TARGET, maxPvalue=0.05).fit(train)
    rows = binning.transform(train).select(
        F.lit(0).alias("view"), F.xxhash64("contract_reference").alias("id"), F.col(TARGET).alias("y"),
        F.lit(1.0).alias("weight"), F.array(*binning.output_cols()).alias("x"))
    fit = Fit(0, "logistic", {"l1": 0.0, "l2": 1 / C}, [np.zeros(0)] * len(binning.output_cols()))
    return PipelineModel([binning, Classifier.of(fit_all(rows, [fit])[0], binning.output_cols())])


def score_contracts(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """Every application and the latest delivery of every recent demand, with probability, score and band."""
    numeric, codes = shared_features(spark, data_dir)
    history = read_table(spark, data_dir, "loan_applications")
    recent = latest_per_contract(read_table(spark, data_dir, "recent_demands"))
    rows = history.select(F.lit("history").alias("source"), "contract_reference", *numeric, *codes).unionByName(
        recent.select(F.lit("recent").alias("source"), "contract_reference", *numeric, *codes))
    p = F.col("probability")
    return model.transform(rows).select("source", "contract_reference", p, bands.probability_to_score(p).alias("score"),
                                        bands.rating_from_probability(p).alias("band"))


def credit_default_scorecard(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Default probability, score and band of every application and recent demand."""
    return score_contracts(spark, data_dir, fit_default_model(spark, data_dir, C))


def default_coefficients(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """Coefficient, standard error and p-value per feature of a fitted default model."""
    from .leads import coefficient_table
    binning, classifier = model.stages
    xs = binning.transform(credit_training_population(spark, data_dir, TARGET)).select(classifier.features().alias("x"))
    return coefficient_table(spark, classifier.model(), xs, list(binning.bins()), include_intercept=True)


def default_model_quality(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    """Rows, events, AUC, Gini and Brier score per split with known outcomes."""
    known = read_table(spark, data_dir, "loan_applications").where(F.col(TARGET).isNotNull()).select(
        "contract_reference", F.col("dataframe").alias("split"), F.col(TARGET).alias("y"))
    rows = cut_lineage(scored.where("source = 'history'").join(known, "contract_reference").select("split", "y", "probability"))
    brier = rows.groupBy("split").agg(F.avg((F.col("probability") - F.col("y")) ** 2).alias("brier"))
    return auc_by_group(rows, ["split"], "probability", "y").join(brier, "split").select(
        "split", "rows", "events", "auc", (2 * F.col("auc") - 1).alias("gini"), "brier")


def publish_default_model(spark: SparkSession, data_dir: str, out_dir: str, C: float = 1.0) -> None:
    """Save the fitted model, its coefficients, its quality and all scored contracts below ``out_dir``."""
    model = fit_default_model(spark, data_dir, C)
    model.write().overwrite().save(f"{out_dir}/model")
    scored = score_contracts(spark, data_dir, model)
    scored.write.mode("overwrite").parquet(f"{out_dir}/contracts")
    write_csv(default_coefficients(spark, data_dir, model), f"{out_dir}/coefficients")
    write_csv(default_model_quality(spark, data_dir, spark.read.parquet(f"{out_dir}/contracts")), f"{out_dir}/quality")


def _quarters_to_test(known: DataFrame) -> list[tuple[date, int]]:
    """Quarters with outcomes whose training rows hold both classes, each with the number of those rows."""
    counts = known.groupBy(cohort_start(F.col("application_date"), "quarter").alias("quarter")).agg(
        F.count("*").alias("rows"), F.sum(TARGET).alias("events")).collect()
    tested = []
    for quarter in sorted(r["quarter"] for r in counts):
        before = [r for r in counts if r["quarter"] < quarter.replace(year=quarter.year - 1)]
        rows, events = sum(r["rows"] for r in before), sum(r["events"] for r in before)
        if 0 < events < rows:
            tested.append((quarter, rows))
    return tested


def default_model_backtest(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Quality of the default model in each quarter when it is retrained for it
    on the outcomes known by then, beside that of the first model kept as it is.

    Outcomes are known after 12 months, so a quarter's training rows are those
    of the quarters that ended a year before it starts.  One model is fitted
    for each calendar quarter; its filters on the date reach the scan."""
    numeric, codes = shared_features(spark, data_dir)
    known = read_table(spark, data_dir, "loan_applications").where(F.col(TARGET).isNotNull()).select(
        "contract_reference", "application_date", TARGET, *numeric, *codes)

    def before(day: date) -> Column:
        return F.col("application_date") < datetime(day.year, day.month, day.day, tzinfo=timezone.utc)

    schema = "quarter date, train_rows long"
    tested = _quarters_to_test(known)
    first, parts = None, []
    for quarter, _ in tested:
        model = fit_on_contracts(known.where(before(quarter.replace(year=quarter.year - 1))), numeric, codes, C)
        first = first or model
        end = date(quarter.year + quarter.month // 10, (quarter.month + 2) % 12 + 1, 1)
        rows = first.transform(known.where(~before(quarter) & before(end))).select(*known.columns, F.col("probability").alias("first"))
        parts.append(model.transform(rows).select(F.lit(quarter).alias("quarter"), F.col(TARGET).alias("y"), "probability", "first"))
    if not parts:
        return spark.createDataFrame([], f"{schema}, test_rows long, events long, default_rate double, mean_prob double, "
                                         "brier double, auc double, first_auc double")
    scored = cut_lineage(reduce(DataFrame.unionAll, parts))
    means = scored.groupBy("quarter").agg(F.avg("y").alias("default_rate"), F.avg("probability").alias("mean_prob"),
                                          F.avg((F.col("probability") - F.col("y")) ** 2).alias("brier"))
    kept = auc_by_group(scored, ["quarter"], "first", "y").select("quarter", F.col("auc").alias("first_auc"))
    return (spark.createDataFrame(tested, schema).join(auc_by_group(scored, ["quarter"], "probability", "y"), "quarter")
            .join(means, "quarter").join(kept, "quarter")
            .select("quarter", "train_rows", F.col("rows").alias("test_rows"), "events", "default_rate", "mean_prob", "brier", "auc", "first_auc"))
