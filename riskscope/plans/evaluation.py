"""Quality of the new model's probability on the application history.

The scored population is the train and validation applications with a known
12-month outcome joined to each contract's current V6 probability.  Ranking
metrics run on (group, distinct score) counts; calibration uses exact
quantile edges fitted once and applied as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import special
from ..functions.dates import cohort_start
from ..operators import ranking
from ..operators.ordered import exact_quantiles, quantile_arrays
from ..sources.scores import current_scores, current_version_scores
from ..sources.sinks import write_csv
from ..sources.tables import read_table
from .scores import INDICATORS, indicator_score_long

LABELLED_SPLITS = ["train", "validation"]


def scored_population(spark: SparkSession, data_dir: str, target: str = "dn3_12") -> DataFrame:
    """Labelled train / validation applications with a current V6 probability.

    Columns: split, contract_reference, partner_code, loan_amount, y, p.
    """
    apps = (read_table(spark, data_dir, "loan_applications")
            .where(F.col("dataframe").isin(*LABELLED_SPLITS) & F.col(target).isNotNull())
            .select("contract_reference", F.col("dataframe").alias("split"), "partner_code",
                    "loan_amount", F.col(target).cast("int").alias("y")))
    p = (current_version_scores(read_table(spark, data_dir, "model_scores"), "V6")
         .where(F.col("predict_prob").isNotNull()).select("contract_reference", F.col("predict_prob").alias("p")))
    return apps.join(p, "contract_reference", "inner")


def model_performance_report(spark: SparkSession, data_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Rows, events, rate, AUC, Gini and Brier per split and default indicator.

    ``targets`` are the indicators to report, by default all of them."""
    targets = INDICATORS if targets is None else targets
    if not targets:
        raise ValueError("no target indicator named")
    apps = (read_table(spark, data_dir, "loan_applications")
            .where(F.col("dataframe") != "target_not_defined")
            .select("contract_reference", F.col("dataframe").alias("split"), *targets))
    p = (current_version_scores(read_table(spark, data_dir, "model_scores"), "V6")
         .where(F.col("predict_prob").isNotNull()))
    long = (apps.join(p, "contract_reference", "inner")
            .unpivot(["split", "predict_prob"], targets, "indicator", "y")
            .where(F.col("y").isNotNull()))
    auc = ranking.auc_by_group(long, ["split", "indicator"], "predict_prob", "y")
    brier = long.groupBy("split", "indicator").agg(
        F.avg((F.col("predict_prob") - F.col("y")) ** 2).alias("brier"))
    return (auc.join(brier, ["split", "indicator"])
            .select("split", "indicator", "rows", "events",
                    (F.col("events") / F.col("rows")).alias("rate"), "auc",
                    (2 * F.col("auc") - 1).alias("gini"), "brier"))


def write_model_performance(spark: SparkSession, data_dir: str, out_dir: str, n_bins: int = 10) -> None:
    """Write the performance report and a calibration table of ``n_bins`` quantile bins per split as CSV."""
    write_csv(model_performance_report(spark, data_dir), f"{out_dir}/performance")
    write_csv(calibration_curve(spark, data_dir, n_bins), f"{out_dir}/calibration")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = scored_population(spark, data_dir)
    return ranking.roc_points(pop, ["split"], "p", "y")


def auc_gini_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = scored_population(spark, data_dir)
    auc = ranking.auc_by_group(pop, ["split", "partner_code"], "p", "y")
    return auc.select("split", "partner_code", "rows", "events", "auc",
                      (2 * F.col("auc") - 1).alias("gini"))


def probability_loss(spark: SparkSession, data_dir: str, eps: float = 1e-15) -> DataFrame:
    """Brier score and clipped log loss per split, indicator and model version."""
    long = (indicator_score_long(spark, data_dir)
            .where(F.col("predict_prob").isNotNull() & F.col("observed").isNotNull()
                   & F.col("split").isin(*LABELLED_SPLITS)))
    p = F.least(F.greatest(F.col("predict_prob"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("observed").cast("double")
    return long.groupBy("split", "indicator", "score_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predict_prob") - y) ** 2).alias("brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))


def _confusion_counts(pop: DataFrame, threshold: float) -> DataFrame:
    pred = (F.col("p") > threshold).cast("int")
    return pop.groupBy("split", F.col("y").alias("true_class"), pred.alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("count"))


def default_confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Counts of true versus predicted class per split, all four cells present."""
    pop = scored_population(spark, data_dir)
    counts = _confusion_counts(pop, threshold)
    cells = spark.createDataFrame([(t, p) for t in (0, 1) for p in (0, 1)],
                                  "true_class int, predicted_class int")
    grid = counts.select("split").distinct().crossJoin(F.broadcast(cells))
    m = (grid.join(counts, ["split", "true_class", "predicted_class"], "left")
         .withColumn("count", F.coalesce("count", F.lit(0)).cast("long")))
    totals = m.groupBy("split", "true_class").agg(F.sum("count").alias("__t"))
    return (m.join(totals, ["split", "true_class"])
            .select("split", "true_class", "predicted_class", "count",
                    F.when(F.col("__t") > 0, F.col("count") / F.col("__t")).alias("row_share")))


def _safe_div(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def _f1(p, r):
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def default_classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro, weighted and accuracy rows."""
    pop = scored_population(spark, data_dir)
    pred = (F.col("p") > threshold).cast("int")
    y = F.col("y")
    agg = pop.groupBy("split").agg(
        *[F.count_if((y == c) & (pred == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(pred == c).alias(f"pp{c}") for c in (0, 1)],
        *[F.count_if(y == c).alias(f"s{c}") for c in (0, 1)],
        F.count(F.lit(1)).alias("n"))
    for c in (0, 1):
        agg = agg.withColumn(f"p{c}", _safe_div(F.col(f"tp{c}"), F.col(f"pp{c}")))
        agg = agg.withColumn(f"r{c}", _safe_div(F.col(f"tp{c}"), F.col(f"s{c}")))
        agg = agg.withColumn(f"f{c}", _f1(F.col(f"p{c}"), F.col(f"r{c}")))
    acc = _safe_div(F.col("tp0") + F.col("tp1"), F.col("n"))

    def wavg(m):
        return _safe_div(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), F.col("n"))

    rows = F.array(
        *[F.struct(F.lit(str(c)).alias("label"), F.col(f"p{c}").alias("precision"),
                   F.col(f"r{c}").alias("recall"), F.col(f"f{c}").alias("f1"),
                   F.col(f"s{c}").cast("long").alias("support")) for c in (0, 1)],
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
                 F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wavg("p").alias("precision"),
                 wavg("r").alias("recall"), wavg("f").alias("f1"), F.col("n").cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("n").cast("long").alias("support")))
    return agg.select("split", F.inline(rows))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = scored_population(spark, data_dir)
    return ranking.precision_recall_points(pop, ["split"], "p", "y").select(
        "split", "threshold", "precision", "recall")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = scored_population(spark, data_dir)
    return ranking.best_f1(pop, ["split"], "p", "y")


def right_closed_bin(value, edges_col):
    """Index of the right-closed bin (lo, hi] of ``value`` among ascending
    distinct edges; the first bin also holds the lowest edge."""
    below = F.size(F.filter(edges_col, lambda e: e < value))
    return F.greatest(below - 1, F.lit(0)).cast("int")


def calibration_table(df: DataFrame, group_cols: list[str], p_col: str, y_col: str,
                      n_bins: int = 5) -> DataFrame:
    """Mean prediction and event rate in right-closed quantile bins per group."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    edges = quantile_arrays(df, group_cols, p_col, probs, "edges").withColumn(
        "edges", F.array_distinct("edges"))
    j = df.join(edges, group_cols, "inner") if group_cols else df.crossJoin(edges)
    j = j.withColumn("bin_index", right_closed_bin(F.col(p_col), F.col("edges")))
    return j.groupBy(*group_cols, "bin_index").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p_col).alias("mean_predicted"),
        F.avg(F.col(y_col).cast("double")).alias("observed_rate"))


def calibration_curve(spark: SparkSession, data_dir: str, n_bins: int = 5) -> DataFrame:
    pop = scored_population(spark, data_dir)
    return calibration_table(pop, ["split"], "p", "y", n_bins)


def indicator_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini of each version's score (higher is safer) per split and indicator."""
    long = (indicator_score_long(spark, data_dir)
            .where(F.col("predict_score").isNotNull() & F.col("observed").isNotNull()
                   & (F.col("split") != "target_not_defined"))
            .withColumn("__risk", -F.col("predict_score")))
    auc = ranking.auc_by_group(long, ["split", "indicator", "score_type"], "__risk", "observed")
    return auc.select("split", "indicator", "score_type", "rows", "events",
                      (F.col("events") / F.col("rows")).alias("rate"),
                      (2 * F.col("auc") - 1).alias("gini"))


def accuracy_by_amount(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Share of absolute loan amount classified correctly per true class, with
    macro and amount-weighted means per split."""
    pop = scored_population(spark, data_dir)
    pred = (F.col("p") > threshold).cast("int")
    amt = F.abs(F.col("loan_amount"))
    per = pop.groupBy("split", F.col("y").cast("string").alias("label")).agg(
        F.sum(amt).alias("amount"), F.sum(F.when(pred == F.col("y"), amt).otherwise(0.0)).alias("correct_amount"))
    per = per.withColumn("share", _safe_div(F.col("correct_amount"), F.col("amount")))
    summary = per.groupBy("split").agg(
        F.sum("amount").alias("amount"), F.sum("correct_amount").alias("correct_amount"),
        F.avg("share").alias("__macro"))
    macro = summary.select("split", F.lit("macro").alias("label"), "amount", "correct_amount",
                           F.col("__macro").alias("share"))
    weighted = summary.select("split", F.lit("weighted").alias("label"), "amount", "correct_amount",
                              _safe_div(F.col("correct_amount"), F.col("amount")).alias("share"))
    return per.unionByName(macro).unionByName(weighted)


def _fitted_edges(df: DataFrame, col: str, probs: list[float], merge_tol: float = 1e-8) -> list[float]:
    """Exact quantiles of ``col`` as bin edges with open outer ends; an edge
    within ``merge_tol`` of the previous kept edge is dropped.  The handful of
    edges is fitted state and returns to the driver as literals."""
    q = exact_quantiles(df.select(F.lit(0).alias("__g"), F.col(col)), ["__g"], col, probs)
    vals = [r["value"] for r in q.orderBy("q").collect()]
    edges = [float("-inf")]
    for v in vals + [float("inf")]:
        if v is None:
            continue
        if abs(v - edges[-1]) > merge_tol:
            edges.append(float(v))
    return edges


def left_closed_index(value, inner_edges: list[float]):
    """Index of the left-closed bin of ``value`` given the inner edges."""
    idx = F.lit(0)
    for e in inner_edges:
        idx = idx + F.when(value >= F.lit(e), 1).otherwise(0)
    return idx.cast("int")


def band_calibration(spark: SparkSession, data_dir: str, n_bins: int = 6) -> DataFrame:
    """Observed rate against mean prediction per score sextile, indicator and version."""
    long = (indicator_score_long(spark, data_dir)
            .where((F.col("split") != "target_not_defined") & F.col("predict_prob").isNotNull()
                   & F.col("observed").isNotNull()))
    edges = _fitted_edges(long, "predict_prob", [i / n_bins for i in range(1, n_bins)])
    inner = [e for e in edges if e not in (float("-inf"), float("inf"))]
    b = long.withColumn("sextile", left_closed_index(F.col("predict_prob"), inner))
    return b.groupBy("sextile", "indicator", "score_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("observed").cast("double")).alias("observed_rate"),
        F.avg("predict_prob").alias("mean_predicted"))


def temporal_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, indicator and version: predicted against observed rate and
    score, with the 2.5% / 97.5% binomial interval of the observed rate."""
    apps = read_table(spark, data_dir, "loan_applications").select(
        "contract_reference", "application_date", *INDICATORS)
    cur = (current_scores(read_table(spark, data_dir, "model_scores"))
           .where(F.col("predict_prob").isNotNull())
           .select("contract_reference", "model_version", "predict_prob"))
    long = (apps.join(cur, "contract_reference", "inner")
            .unpivot(["contract_reference", "application_date", "model_version", "predict_prob"],
                     INDICATORS, "indicator", "observed")
            .where(F.col("observed").isNotNull())
            .withColumn("quarter", cohort_start(F.col("application_date"), "quarter")))
    agg = long.groupBy("quarter", "indicator", "model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("observed").cast("double")).alias("observed_rate"),
        F.avg("predict_prob").alias("mean_predicted"))
    return agg.select(
        "quarter", "indicator", "model_version", "rows", "observed_rate", "mean_predicted",
        (10000 * (1 - F.col("observed_rate"))).alias("observed_score"),
        (10000 * (1 - F.col("mean_predicted"))).alias("predicted_score"),
        special.binomial_rate_quantile(F.col("rows"), F.col("observed_rate"), F.lit(0.025)).alias("lower"),
        special.binomial_rate_quantile(F.col("rows"), F.col("observed_rate"), F.lit(0.975)).alias("upper"))


# DuckDB statement of auc_gini_by_partner: AUC from average ranks (ties count half).
AUC_BY_PARTNER_SQL = """
WITH cur AS (
  SELECT contract_reference, predict_prob FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_reference ORDER BY scored_at DESC, score_id DESC) rn
    FROM model_scores WHERE model_version = 'V6') WHERE rn = 1 AND predict_prob IS NOT NULL),
pop AS (
  SELECT a.dataframe AS split, a.partner_code, a.dn3_12 AS y, c.predict_prob AS p
  FROM loan_applications a JOIN cur c USING (contract_reference)
  WHERE a.dataframe IN ('train', 'validation') AND a.dn3_12 IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY split, partner_code ORDER BY p)
            + (count(*) OVER (PARTITION BY split, partner_code, p) - 1) / 2.0 AS avg_rank
  FROM pop),
g AS (
  SELECT split, partner_code, count(*) AS rows, CAST(sum(y) AS BIGINT) AS events,
         sum(avg_rank) FILTER (WHERE y = 1) AS rank_sum
  FROM r GROUP BY split, partner_code)
SELECT split, partner_code, rows, events,
       CASE WHEN events > 0 AND rows > events
            THEN (rank_sum - events * (events + 1) / 2.0) / (events * (rows - events)) END AS auc,
       CASE WHEN events > 0 AND rows > events
            THEN 2 * (rank_sum - events * (events + 1) / 2.0) / (events * (rows - events)) - 1 END AS gini
FROM g
"""
