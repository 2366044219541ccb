"""Lead study: typed ingest, samples, scorecard binning, model search and the
reports built on the chosen model (scores, contact economics, learning
curve, importances, coefficients, attributions and drift reweighting)."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.special import normal_two_sided_p
from ..modeling import lead_data as ld
from ..modeling import search
from ..modeling.fitting import Classifier, Fit, fit_all
from ..modeling.trees import Trees
from ..operators import binning as bn
from ..operators import ranking
from ..operators.drift import numeric_drift
from ..operators.ordered import exact_quantiles, running_totals
from ..session import cut_lineage
from ..sources.sinks import write_csv
from ..sources.tables import LEAD_FLAGS, read_table
from .binning_reports import summary_rows


# ------------------------------------------------------------ ingest and samples
def lead_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid leads with opening hours as a double."""
    valid, _ = ld.ingest_leads(read_table(spark, data_dir, "leads"))
    return valid


def write_lead_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed lead table and the quarantine (with reasons), replacing earlier output."""
    valid, quarantine = ld.ingest_leads(read_table(spark, data_dir, "leads"))
    valid.write.mode("overwrite").parquet(f"{out_dir}/leads")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def stratified_lead_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Half of the labelled leads, split 80/20, both draws stratified by outcome."""
    half = ld.stratified_sample(ld.labelled_leads(spark, data_dir), ld.TARGET, "lead_id", seed, 0.5)
    parts = ld.stratified_parts(half, ld.TARGET, "lead_id", seed, 0.2)
    return parts.select("lead_id", ld.TARGET, "part")


def lead_fold_assign(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    return ld.fold_assign(ld.labelled_leads(spark, data_dir), "lead_id", k, seed).select("lead_id", "fold")


def balanced_lead_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every minority-class lead and as many majority-class leads, drawn by seed."""
    r = ld.ranked(ld.labelled_leads(spark, data_dir), [ld.TARGET], "lead_id", f"{seed}:balance")
    m = r.groupBy(ld.TARGET).agg(F.count(F.lit(1)).alias("n")).agg(F.min("n").alias("m"))
    return (r.crossJoin(F.broadcast(m)).where(F.col("rank") <= F.col("m"))
            .select("lead_id", ld.TARGET))


def standardize_lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - mean) / population std per numeric lead feature; constant gives 0; null stays null."""
    leads = ld.distinct_leads(spark, data_dir)
    stats = leads.agg(*[F.avg(c).alias(f"m_{c}") for c in ld.STANDARDIZED],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in ld.STANDARDIZED])
    j = leads.crossJoin(F.broadcast(stats))
    cols = []
    for c in ld.STANDARDIZED:
        x, m, s = F.col(c).cast("double"), F.col(f"m_{c}"), F.col(f"s_{c}")
        cols.append(F.when(x.isNull(), F.lit(None)).when(s > 0, (x - m) / s).otherwise(F.lit(0.0))
                    .cast("double").alias(c))
    return j.select("lead_id", *cols)


def lead_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two coordinates per distinct lead beside its purchase outcome (null
    when not contacted), to inspect how well the classes separate.

    The standardised numeric features (a missing value sits at the mean, 0)
    and the flags are projected on their first two principal components;
    MLlib's PCA builds the covariance matrix with one distributed pass."""
    from pyspark.ml.feature import PCA
    std = standardize_lead_features(spark, data_dir)
    leads = ld.distinct_leads(spark, data_dir).select("lead_id", ld.TARGET, *LEAD_FLAGS)
    data = leads.join(std, "lead_id").fillna(0.0, subset=ld.STANDARDIZED)
    data = data.fillna(0, subset=LEAD_FLAGS)
    x = VectorAssembler(inputCols=[*LEAD_FLAGS, *ld.STANDARDIZED], outputCol="x").transform(data)
    model = PCA(k=2, inputCol="x", outputCol="pc").fit(x)
    from pyspark.ml.functions import vector_to_array
    pc = vector_to_array(F.col("pc"))
    return model.transform(x).select("lead_id", ld.TARGET, pc[0].alias("x1"), pc[1].alias("x2"))


# ------------------------------------------------------------ scorecard
def fit_lead_bins(spark: SparkSession, data_dir: str):
    return bn.fit_supervised_bins(ld.labelled_leads(spark, data_dir), ld.FEATURES, [], ld.TARGET)


def lead_scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binning table of every lead feature against purchase."""
    return bn.binning_table(spark, fit_lead_bins(spark, data_dir))


def lead_scorecard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: bin count, total IV and JS, and Gini of the bins' rate."""
    return spark.createDataFrame(summary_rows(fit_lead_bins(spark, data_dir)),
                                 "variable string, dtype string, n_bins int, iv double, js double, gini double")


# ------------------------------------------------------------ model search
def lead_model_search(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Cross-validated metrics of the 80 grid points; the best point is
    refitted on the 80% part and saved with the results.  A search already
    saved for the same lead table is reused unless ``refresh``."""
    res = search.run_search(spark, data_dir) if refresh else search.load_search(spark, data_dir)[0]
    return res.drop("grid_id")


def lead_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    results, _ = search.load_search(spark, data_dir)
    return search.leaderboard(results)


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumnRenamed("probability", "probability_1")


def lead_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lead scored by the saved best pipeline (nothing refitted)."""
    _, model = search.load_search(spark, data_dir)
    scored = _score(model, ld.distinct_leads(spark, data_dir))
    return scored.select("lead_id", F.col("probability_1").alias("probability"),
                         (F.col("probability_1") > 0.5).cast("int").alias("predicted_class"))


def write_lead_scores(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_csv(lead_batch_score(spark, data_dir), out_dir, single_file=False)


def _validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = search.load_search(spark, data_dir)
    test = ld.model_split(spark, data_dir).where(F.col("part") == "test")
    return _score(model, test).select("lead_id", F.col(ld.TARGET).alias("y"), F.col("probability_1").alias("p"))


def contact_economics(scored: DataFrame, cost: float = 5.0, gain: float = 10.0, steps: int = 100) -> DataFrame:
    """Contacts, purchases, gain, cost and net gain at thresholds i * (1/(steps-1)).

    Each row is bucketed once by the highest threshold it reaches; the
    per-threshold counts are reverse running sums over ``steps`` rows."""
    spark = scored.sparkSession
    step = 1.0 / (steps - 1)
    k0 = F.floor(F.col("p") * (steps - 1)).cast("int")
    k1 = F.when((k0 + 1) * F.lit(step) <= F.col("p"), k0 + 1).when(k0 * F.lit(step) > F.col("p"), k0 - 1).otherwise(k0)
    k = F.least(F.greatest(k1, F.lit(-1)), F.lit(steps - 1))
    per = (scored.where(F.col("p").isNotNull()).groupBy(k.alias("k"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("pos")))
    grid = spark.range(steps).select(F.col("id").cast("int").alias("threshold_index"))
    j = grid.join(F.broadcast(per), grid["threshold_index"] == per["k"], "left")
    w = Window.orderBy(F.col("threshold_index").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = j.select("threshold_index", (F.col("threshold_index") * F.lit(step)).alias("threshold"),
                   F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias("contacts"),
                   F.sum(F.coalesce("pos", F.lit(0))).over(w).cast("long").alias("purchases"))
    out = out.withColumns({"gain": gain * F.col("purchases"), "cost": cost * F.col("contacts")})
    out = out.withColumn("net_gain", F.col("gain") - F.col("cost"))
    best = out.agg(F.max(F.struct("net_gain", (-F.col("threshold_index")).alias("ni"))).alias("b"))
    return (out.crossJoin(F.broadcast(best))
            .withColumn("best", F.col("threshold_index") == -F.col("b.ni")).drop("b"))


def lead_contact_decision(spark: SparkSession, data_dir: str, cost: float = 5.0, gain: float = 10.0) -> DataFrame:
    """Contact economics of the validation leads scored by the saved best model."""
    return contact_economics(_validation_scores(spark, data_dir), cost, gain)


def lead_contact_curves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Precision-recall curve and best-F1 threshold of the validation leads."""
    scored = _validation_scores(spark, data_dir)
    return (ranking.precision_recall_points(scored, [], "p", "y"), ranking.best_f1(scored, [], "p", "y"))


def closest_to_budget(decision: DataFrame, budget: int) -> DataFrame:
    """The threshold whose contact count is closest to a budget (lowest index on ties)."""
    d = F.abs(F.col("contacts") - F.lit(budget))
    return decision.orderBy(d, "threshold_index").limit(1)


def _best(results: DataFrame, family: str | None = None) -> tuple[str, dict]:
    _, fam, params = search.best_point(results, family)
    return fam, search.point_params(params)


def lead_learning_curve(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Best grid point refitted on nested shares of the 80% part, scored on the 20% part."""
    results, _ = search.load_search(spark, data_dir)
    fam, params = _best(results)
    split = cut_lineage(ld.model_split(spark, data_dir, seed))
    train = cut_lineage(ld.ranked(split.where(F.col("part") == "train"), [], "lead_id", f"{seed}:curve"))
    test = split.where(F.col("part") == "test")
    n = train.count()
    takes = [i * n // 10 for i in range(1, 11)]
    models = search.fit_pipelines([train.where(F.col("rank") <= take) for take in takes], [(fam, params, i) for i in range(10)])
    scored = cut_lineage(reduce(DataFrame.unionByName, [
        _score(m, test).select(F.lit(i).alias("i"), F.col(ld.TARGET).alias("y"), F.col("probability_1").alias("p"))
        for i, m in enumerate(models)]))
    hat = (F.col("p") > 0.5).cast("int")

    def f1(c: int) -> F.Column:  # 2 * hits / (predicted + actual) is 0 without hits
        return F.coalesce(2 * F.count_if((hat == c) & (F.col("y") == c)) / F.nullif(F.count_if(hat == c) + F.count_if(F.col("y") == c), F.lit(0)), F.lit(0.0))

    macro = scored.groupBy("i").agg(((f1(0) + f1(1)) / 2).alias("macro_f1"))
    shares = spark.createDataFrame([(i, (i + 1) / 10, take) for i, take in enumerate(takes)], "i int, share double, train_rows long")
    return (shares.join(search.classification_metrics(scored, ["i"]), "i").join(macro, "i")
            .select("share", "train_rows", "auc", "accuracy", "macro_f1"))


def lead_feature_importance(spark: SparkSession, data_dir: str, top_k: int | None = None) -> DataFrame:
    """Split-based importance of the best forest and best boosted points,
    refitted on the 80% part by the search, normalised to sum 1 per family."""
    families = ["forest", "boosted"]
    models = [search.load_search(spark, data_dir, family)[1] for family in families]
    rows = [(family, f, float(v)) for family, m in zip(families, models)
            for f, v in zip(ld.FEATURES, m.stages[-1].model().importance(len(ld.FEATURES)))]
    df = spark.createDataFrame(rows, "model_family string, feature string, importance double")
    w = Window.partitionBy("model_family").orderBy(F.col("importance").desc(), F.col("feature"))
    out = df.withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= top_k) if top_k else out


# ------------------------------------------------------------ coefficients and attributions
def fit_lead_logistic(spark: SparkSession, data_dir: str, C: float = 1.0) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """Coefficients (intercept last) of an L2 logistic model on the encoded
    training part, and both parts as (lead_id, x) encoded by its binning."""
    split = cut_lineage(ld.model_split(spark, data_dir))
    train, test = (split.where(F.col("part") == part) for part in ("train", "test"))
    binning = search.fit_binning(train)
    coefficients, = fit_all(search.training_rows(train, binning),
                            [Fit(0, "logistic", {"l1": 0.0, "l2": 1 / C}, search.woe_cuts(binning))])
    parts = [binning.transform(part).select("lead_id", F.array(*binning.output_cols()).alias("x")) for part in (train, test)]
    return coefficients, *parts


def gram_matrix(df: DataFrame, x_col: str, weight: F.Column, k: int) -> np.ndarray:
    """Weighted sum of x x' over rows: each row emits its k*k products as one
    array, and a grouped sum by position (map-side combined) adds them up."""
    x = F.col(x_col)
    products = F.transform(F.sequence(F.lit(0), F.lit(k * k - 1)),
                           lambda t: x[F.floor(t / k).cast("int")] * x[(t % k).cast("int")])
    agg = (df.select(weight.alias("w"), F.posexplode(products).alias("t", "v"))
           .groupBy("t").agg(F.sum(F.col("w") * F.col("v")).alias("s")).collect())
    g = np.zeros((k, k))
    for r in agg:
        g[r["t"] // k, r["t"] % k] = r["s"]
    return g


def coefficient_table(spark: SparkSession, coefficients: np.ndarray, xs: DataFrame, names: list[str],
                      include_intercept: bool = False) -> DataFrame:
    """Coefficient, standard error, z and two-sided p-value per input of a
    fitted logistic model, by descending coefficient, then the intercept.
    ``coefficients`` has the intercept last.

    ``xs`` holds the training inputs as an array column ``x``.  Information
    is sum x x' / (2 (1 + cosh margin)) over the inputs (plus the intercept
    column when asked); the penalty is ignored in the errors."""
    coef, b0 = coefficients[:-1], float(coefficients[-1])
    k = len(coef)
    weights = [float(c) for c in coef]
    if include_intercept:
        xs = xs.select(F.concat(F.col("x"), F.array(F.lit(1.0))).alias("x"))
        weights = [*weights, b0]
        base = F.lit(0.0)
    else:
        base = F.lit(b0)
    margin = F.aggregate(F.zip_with(F.col("x"), F.array(*[F.lit(w) for w in weights]), lambda a, b: a * b),
                         base, lambda acc, v: acc + v)
    info = gram_matrix(xs, "x", 1.0 / (2.0 * (1.0 + F.cosh(margin))), len(weights))
    se = np.sqrt(np.clip(np.diag(np.linalg.pinv(info)), 0, None))
    rows = []
    for f, c, e in zip(names, coef, se[:k]):
        z = float(c / e) if e > 0 else 0.0  # an input that never varies says nothing
        rows.append((f, float(c), float(e), z, normal_two_sided_p(z)))
    rows.sort(key=lambda r: -r[1])
    s0 = float(se[-1]) if include_intercept else None
    z0 = b0 / s0 if s0 else None
    rows.append(("intercept", b0, s0, z0, normal_two_sided_p(z0) if z0 is not None else None))
    return spark.createDataFrame(rows, "feature string, coef double, std_error double, z double, p_value double")


def lead_logistic_scorecard(spark: SparkSession, data_dir: str, C: float = 1.0,
                            include_intercept: bool = False) -> DataFrame:
    """Coefficient table of an L2 logistic model on the WoE-encoded training part."""
    coefficients, train_x, _ = fit_lead_logistic(spark, data_dir, C)
    return coefficient_table(spark, coefficients, train_x, ld.FEATURES, include_intercept)


def stacked_scorecard(spark: SparkSession, data_dir: str, C: float = 1.0, k: int = 3,
                      seed: int = 42) -> DataFrame:
    """Coefficient table of an L2 logistic model whose inputs are the
    out-of-fold probabilities of the best logistic, forest and boosted grid
    points on the 80% part (each base pipeline refitted per fold)."""
    results, _ = search.load_search(spark, data_dir)
    train = ld.model_split(spark, data_dir, seed).where(F.col("part") == "train")
    folded = cut_lineage(ld.fold_assign(train, "lead_id", k, f"{seed}:stack"))
    families = list(search.FAMILIES)
    points = [(*_best(results, family), f) for f in range(k) for family in families]
    models = search.fit_pipelines([folded.where(F.col("fold") != f) for f in range(k)], points)
    parts = []
    for f in range(k):
        data = folded.where(F.col("fold") == f)
        for family, model in zip(families, models[f * len(families):]):
            data = _score(model, data).withColumnRenamed("probability_1", f"p_{family}").select(*data.columns, f"p_{family}")
        parts.append(data)
    rows = cut_lineage(reduce(DataFrame.unionByName, parts).select(
        F.lit(0).alias("view"), F.xxhash64("lead_id").alias("id"), F.col(ld.TARGET).alias("y"), F.lit(1.0).alias("weight"),
        F.array(*[f"p_{f}" for f in families]).alias("x")))
    coefficients, = fit_all(rows, [Fit(0, "logistic", {"l1": 0.0, "l2": 1 / C}, [np.zeros(0)] * len(families))])
    return coefficient_table(spark, coefficients, rows, [f"p_{f}" for f in families])


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test lead and feature: coef * (encoded value - training mean), in log-odds."""
    coefficients, train_x, test_x = fit_lead_logistic(spark, data_dir)
    means = train_x.agg(*[F.avg(F.col("x")[i]) for i in range(len(ld.FEATURES))]).first()
    structs = [F.struct(F.lit(f).alias("feature"), F.col("x")[i].alias("value"),
                        (F.lit(float(coefficients[i])) * (F.col("x")[i] - F.lit(means[i]))).alias("attribution"))
               for i, f in enumerate(ld.FEATURES)]
    return test_x.select("lead_id", F.inline(F.array(*structs)))


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear attributions of the test leads, ranked by mean absolute value."""
    return summarize_attributions(linear_attribution(spark, data_dir))


def summarize_attributions(att: DataFrame) -> DataFrame:
    """Per feature: mean |attribution|, exact 10/50/90% percentiles of the
    signed attribution, and rank by mean |attribution| (ties by name)."""
    att = att.persist(StorageLevel.MEMORY_AND_DISK)
    mean_abs = att.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"))
    q = exact_quantiles(att, ["feature"], "attribution", [0.1, 0.5, 0.9])
    qp = q.groupBy("feature").pivot("q", [0.1, 0.5, 0.9]).agg(F.first("value"))
    qp = qp.select("feature", F.col("`0.1`").alias("p10"), F.col("`0.5`").alias("p50"), F.col("`0.9`").alias("p90"))
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    out = mean_abs.join(qp, "feature").withColumn("rank", F.row_number().over(w))
    return out.select("feature", "mean_abs", "p10", "p50", "p90", "rank")


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution against quartile bins of each feature's encoded value, and
    the other feature whose value correlates most with it within bins."""
    att = linear_attribution(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    edges = {r["feature"]: [] for r in att.select("feature").distinct().collect()}
    q = exact_quantiles(att, ["feature"], "value", [0.25, 0.5, 0.75]).collect()
    tmp: dict[str, list] = {}
    for r in q:
        tmp.setdefault(r["feature"], []).append((r["q"], r["value"]))
    for f, vals in tmp.items():
        edges[f] = bn.merge_edges([v for _, v in sorted(vals)])
    idx = F.lit(-1)
    for f, inner in edges.items():
        idx = F.when(F.col("feature") == f, bn.left_closed_index(F.col("value"), inner)).otherwise(idx)
    binned = att.withColumn("bin_index", idx.cast("int"))
    stats = binned.groupBy("feature", "bin_index").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean_value"),
        F.avg("attribution").alias("mean_attribution"))
    other = att.select("lead_id", F.col("feature").alias("other"), F.col("value").alias("ov"))
    pairs = (binned.join(other, "lead_id").where(F.col("feature") != F.col("other"))
             .groupBy("feature", "bin_index", "other").agg(
                 F.count(F.lit(1)).alias("n"), F.regr_sxy("attribution", "ov").alias("sxy"),
                 F.regr_sxx("attribution", "ov").alias("sxx"), F.regr_syy("attribution", "ov").alias("syy")))
    corr = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.abs(F.col("sxy")) / F.sqrt(F.col("sxx") * F.col("syy")))
    scored = (pairs.withColumn("c", corr).where(F.col("c").isNotNull())
              .groupBy("feature", "other").agg((F.sum(F.col("c") * F.col("n")) / F.sum("n")).alias("strength")))
    # strongest partner per feature, ties to the smaller name
    best = scored.groupBy("feature").agg(
        F.max(F.struct("strength", F.lit(None).cast("string").alias("_"))).getField("strength").alias("top"))
    top = (scored.join(best, "feature").where(F.col("strength") == F.col("top"))
           .groupBy("feature").agg(F.min("other").alias("interacting_feature")))
    return stats.join(top, "feature", "left").select(
        "feature", "bin_index", "rows", "mean_value", "mean_attribution", "interacting_feature")


def _boosted_parts(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[Trees, DataFrame]:
    """The best boosted grid point as the search refitted it on the 80% part,
    and the encoded test part (lead_id, features)."""
    _, model = search.load_search(spark, data_dir, "boosted")
    test = cut_lineage(ld.model_split(spark, data_dir, seed).where(F.col("part") == "test"))
    return model.stages[-1].model(), _encoded(model, test).select("lead_id", "features")


def _encoded(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the inputs of the pipeline's classifier as an array ``features``."""
    binning, classifier = model.stages
    return binning.transform(df).withColumn("features", classifier.features())


def tree_attribution(spark: SparkSession, data_dir: str, method: str = "exact") -> DataFrame:
    """Per test lead and feature: the Shapley value of the best boosted
    model's margin, with expectations from the training node sizes along
    each path (``method="path"``: change in node mean at each split on the
    lead's path).  Attributions plus the expected margin equal the margin."""
    from ..modeling import attribution
    trees, rows = _boosted_parts(spark, data_dir)
    return attribution.tree_shapley(spark, trees, rows, "lead_id", "features", ld.FEATURES, method)


def forest_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature moves the best forest's purchase probability:
    exact Shapley values over the training leads the forest was refitted on,
    summarised per feature (mean absolute value, spread, rank)."""
    from ..modeling import attribution
    _, model = search.load_search(spark, data_dir, "forest")
    train = cut_lineage(ld.model_split(spark, data_dir).where(F.col("part") == "train"))
    att = attribution.tree_shapley(spark, model.stages[-1].model(), _encoded(model, train), "lead_id", "features", ld.FEATURES)
    return summarize_attributions(att)


def lead_background(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42) -> list:
    """A seeded sample of ``size`` training leads (raw features), the
    reference population of model-agnostic attributions; its size is fixed
    by the caller, not by the data."""
    train = ld.model_split(spark, data_dir, seed).where(F.col("part") == "train")
    r = ld.ranked(train, [], "lead_id", f"{seed}:background")
    return [row.asDict() for row in r.where(F.col("rank") <= size).orderBy("rank").select(*ld.FEATURES).collect()]


def model_agnostic_attribution(spark: SparkSession, data_dir: str, background_size: int = 100,
                               permutations: int = 16, seed: int = 42) -> DataFrame:
    """Shapley values of the saved best pipeline's probability for every test
    lead, a coalition being worth the mean probability over the background
    sample with the features outside it taken from the background row.
    With the lead study's 23 features coalitions come from seeded feature
    orders and their reverses; attributions of a lead sum exactly to its
    probability minus the background mean."""
    from ..modeling import attribution
    _, model = search.load_search(spark, data_dir)
    background = lead_background(spark, data_dir, background_size, seed)
    test = ld.model_split(spark, data_dir, seed).where(F.col("part") == "test").select("lead_id", *ld.FEATURES)

    def score(df: DataFrame) -> DataFrame:
        return _score(model, df).withColumn("__p", F.col("probability_1"))

    return attribution.sampled_shapley(spark, score, test, background, "lead_id", ld.FEATURES,
                                       permutations=permutations, seed=seed)


# ------------------------------------------------------------ drift reweighting
# Reweighting features: the ten flags, opening days and the eleven area figures.
REWEIGHT_FEATURES = [*LEAD_FLAGS, "q_opening_days", *ld.AREA]


def lead_drift_reweighting(spark: SparkSession, data_dir: str, max_ratio: float = 10.0, seed: int = 123,
                           k: int = 3) -> DataFrame:
    """Weights that make contacted (source) leads resemble non-contacted
    (reference) ones: out-of-fold odds of a class-balanced classifier,
    clipped to [1/max_ratio, max_ratio] and scaled to mean 1."""
    feats = REWEIGHT_FEATURES
    leads = ld.distinct_leads(spark, data_dir)
    source = leads.where((F.col("b_was_contacted") == 1) & F.col(ld.TARGET).isNotNull()).withColumn("is_ref", F.lit(0))
    ref = leads.where(F.col("b_was_contacted") == 0).withColumn("is_ref", F.lit(1))
    both = source.unionByName(ref).select("lead_id", "is_ref", *[F.col(c).cast("double").alias(c) for c in feats])
    counts = both.groupBy("is_ref").agg(F.count(F.lit(1)).alias("n"))
    total = both.count()
    balance = counts.select("is_ref", (F.lit(total) / (2.0 * F.col("n"))).alias("w"))
    both = ld.fold_assign(both.join(F.broadcast(balance), "is_ref"), "lead_id", k, seed)
    both = cut_lineage(both)
    views = []
    for f in range(k):  # a missing value sits at the mean, 0
        m = both.where(F.col("fold") != f).agg(*[g(c) for c in feats for g in (F.avg, F.stddev_pop)]).first()
        scaled = [F.coalesce((F.col(c) - F.lit(m[2 * i])) / F.lit(m[2 * i + 1] or None), F.lit(0.0)) for i, c in enumerate(feats)]
        views.append(both.select("lead_id", "is_ref", "fold", F.lit(f).alias("view"), F.xxhash64("lead_id").alias("id"),
                                 F.col("is_ref").alias("y"), F.when(F.col("fold") != f, F.col("w")).otherwise(0.0).alias("weight"),
                                 F.array(*scaled).alias("x")))
    rows = cut_lineage(reduce(DataFrame.unionByName, views))
    penalty = {"l1": 0.0, "l2": 1e-4 * total * (k - 1) / k}
    fits = fit_all(rows, [Fit(f, "logistic", penalty, [np.zeros(0)] * len(feats)) for f in range(k)])
    columns = [f"x{i}" for i in range(len(feats))]
    own = rows.where((F.col("is_ref") == 0) & (F.col("fold") == F.col("view"))).select(
        "lead_id", "view", *[F.col("x")[i].alias(c) for i, c in enumerate(columns)])
    scored = reduce(DataFrame.unionByName, [
        Classifier.of(fit, columns).transform(own.where(F.col("view") == f)).select("lead_id", F.col("probability").alias("p"))
        for f, fit in enumerate(fits)])
    odds = F.col("p") / (1 - F.col("p"))
    clipped = scored.select("lead_id", F.least(F.greatest(odds, F.lit(1.0 / max_ratio)), F.lit(max_ratio)).alias("r"))
    mean = clipped.agg(F.avg("r").alias("m"))
    return clipped.crossJoin(F.broadcast(mean)).select(
        "lead_id", (F.col("r") / F.col("m")).alias("sample_weight"))


def lead_reweighting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction drift of the best model between contacted and non-contacted
    leads, unweighted and weighted, and validation AUC / Brier of the best
    point refitted with and without the weights (weights reach the model only)."""
    results, model = search.load_search(spark, data_dir)
    weights = cut_lineage(lead_drift_reweighting(spark, data_dir))
    leads = ld.distinct_leads(spark, data_dir)
    split = cut_lineage(ld.model_split(spark, data_dir))
    train = split.where(F.col("part") == "train").join(weights, "lead_id")
    test = split.where(F.col("part") == "test")
    src = _score(model, train).select(F.lit(1).alias("population"), F.col("probability_1").alias("p"),
                                      "sample_weight")
    ref = _score(model, leads.where(F.col("b_was_contacted") == 0)).select(
        F.lit(2).alias("population"), F.col("probability_1").alias("p"), F.lit(1.0).alias("sample_weight"))
    pops = cut_lineage(src.unionByName(ref))
    rows = []
    for label, wcol in (("unweighted", None), ("weighted", "sample_weight")):
        d = numeric_drift(pops, [], "p", "population", wcol).first()
        rows += [(label, "prediction_" + s, d[s]) for s in ("mean_difference", "wasserstein", "ks")]
    fam, params = _best(results)
    models = search.fit_pipelines([train.withColumn("sample_weight", F.lit(1.0)), train], [(fam, params, 0), (fam, params, 1)], "sample_weight")
    scored = reduce(DataFrame.unionByName, [
        _score(m, test).select(F.lit(i).alias("g"), F.col(ld.TARGET).alias("y"), F.col("probability_1").alias("p")) for i, m in enumerate(models)])
    for met in search.classification_metrics(cut_lineage(scored), ["g"]).collect():
        label = ("unweighted", "weighted")[met["g"]]
        rows += [(label, "validation_auc", met["auc"]), (label, "validation_brier", met["brier"])]
    return spark.createDataFrame(rows, "variant string, measure string, value double")


def drift_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lead features by how differently contacted (training part) and
    non-contacted leads divide at the best forest's splits."""
    from ..modeling import tree_drift
    _, model = search.load_search(spark, data_dir, "forest")
    train = cut_lineage(ld.model_split(spark, data_dir).where(F.col("part") == "train"))
    others = ld.distinct_leads(spark, data_dir).where(F.col("b_was_contacted") == 0)
    rows = reduce(DataFrame.unionByName, [_encoded(model, df).select("features", F.lit(pop).alias("pop"))
                                          for pop, df in ((1, train), (2, others))])
    trees = model.stages[-1].model()
    imp = tree_drift.drift_importance(trees, tree_drift.node_flows(trees, rows, "features", "pop"), ld.FEATURES)
    w = Window.orderBy(F.col("drift_importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w))


# ------------------------------------------------------------ segments and pseudo-labels
def _binned(fitted, df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, *[bn.bin_index_expr(vb, F.col(v)).alias(v) for v, vb in fitted.items()])


def _segment_tree(spark: SparkSession, data_dir: str, max_depth: int | None = None):
    from ..modeling import segment_tree as st
    train = ld.model_split(spark, data_dir).where(F.col("part") == "train")
    fitted = bn.fit_supervised_bins(train, ld.FEATURES, [], ld.TARGET)
    binned = _binned(fitted, train, ["lead_id", ld.TARGET])
    tree = st.grow(binned, ld.FEATURES, ld.TARGET, max_depth=max_depth)
    return tree, fitted, binned


def lead_segment_tree(spark: SparkSession, data_dir: str, max_depth: int | None = None) -> DataFrame:
    """Leaves of a significance-test tree on the supervised bins of the
    training leads: rule, rows, events, majority class and error."""
    from ..modeling import segment_tree as st
    tree, _, binned = _segment_tree(spark, data_dir, max_depth)
    return st.leaf_table(tree, tree.route(binned), ld.TARGET)


def lead_pseudo_labeling(spark: SparkSession, data_dir: str, max_error: float = 0.2,
                         min_rows: int = 10) -> DataFrame:
    """Non-contacted leads that fall in a segment of the training leads with
    an error of at most ``max_error`` over at least ``min_rows`` rows, labelled
    with the segment's majority class."""
    from ..modeling import segment_tree as st
    tree, fitted, binned = _segment_tree(spark, data_dir)
    leaves = st.leaf_table(tree, tree.route(binned), ld.TARGET)
    good = leaves.where((F.col("error") <= max_error) & (F.col("rows") >= min_rows)).select(
        F.col("leaf_id").alias("node"), F.col("majority_class").cast("int").alias(ld.TARGET), "error")
    others = ld.distinct_leads(spark, data_dir).where(F.col("b_was_contacted") == 0)
    routed = tree.route(_binned(fitted, others, ["lead_id"]))
    return routed.join(F.broadcast(good), "node").select(  # one row for each leaf
        "lead_id", ld.TARGET, F.col("node").alias("leaf_id"), F.col("error").alias("leaf_error"))


# ------------------------------------------------------------ strategies, early stopping and calls
STRATEGIES = ["baseline", "reweighted", "pseudo_labelled"]


def lead_transfer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best grid point refitted as it is, with drift weights, and with
    pseudo-labels, all judged on the same validation part.

    The pipeline with the highest AUC (then the lowest Brier score, then the
    order of ``STRATEGIES``) is saved for ``score_with_transfer_model``."""
    results, _ = search.load_search(spark, data_dir)
    split = cut_lineage(ld.model_split(spark, data_dir))
    test = split.where(F.col("part") == "test")
    train = split.where(F.col("part") == "train").drop("part").withColumn("sample_weight", F.lit(1.0))
    reweighted = train.drop("sample_weight").join(lead_drift_reweighting(spark, data_dir), "lead_id")
    pseudo = ld.distinct_leads(spark, data_dir).drop(ld.TARGET).join(
        lead_pseudo_labeling(spark, data_dir).select("lead_id", ld.TARGET), "lead_id").withColumn("sample_weight", F.lit(1.0))
    data = [cut_lineage(d) for d in (train, reweighted, train.unionByName(pseudo))]
    fam, params = _best(results)
    models = search.fit_pipelines(data, [(fam, params, i) for i in range(3)], "sample_weight")
    scored = cut_lineage(reduce(DataFrame.unionByName, [
        _score(m, test).select(F.lit(i).alias("i"), F.col(ld.TARGET).alias("y"), F.col("probability_1").alias("p"))
        for i, m in enumerate(models)]))
    auc = {r["i"]: r["auc"] for r in ranking.auc_by_group(scored, ["i"], "p", "y").collect()}
    brier = {r["i"]: r["b"] for r in scored.groupBy("i").agg(F.avg((F.col("p") - F.col("y")) ** 2).alias("b")).collect()}

    def quality(i: int) -> tuple:
        return -1.0 if auc.get(i) is None else auc[i], -brier.get(i, 1.0), -i

    best = max(range(3), key=quality)
    models[best].write().overwrite().save(f"{search.model_root(spark, data_dir)}/transfer_pipeline")
    gains = [None if auc.get(i) is None else auc[i] - auc[0] for i in range(3)]
    return spark.createDataFrame(
        [(name, data[i].count(), auc.get(i), brier.get(i), gains[i], i == best) for i, name in enumerate(STRATEGIES)],
        "strategy string, train_rows long, auc double, brier double, auc_gain double, chosen boolean")


def score_with_transfer_model(spark: SparkSession, data_dir: str, leads: DataFrame) -> DataFrame:
    """``leads`` with the probability that the pipeline chosen by ``lead_transfer_study`` gives them."""
    return PipelineModel.load(f"{search.model_root(spark, data_dir)}/transfer_pipeline").transform(leads)


def _round_losses(trees: Trees, rows: DataFrame) -> DataFrame:
    """(part, round, log_loss, auc) of a boosted model after each of its rounds; ``rows`` has part, y and features."""
    rounds = len(trees.feature)

    def margins(x: pa.Array) -> pa.Array:
        values = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) if len(x) else np.zeros((0, 1))
        running = [trees.outputs(values[i:i + 2048]).cumsum(1) for i in range(0, len(values), 2048)]
        flat = np.concatenate(running).ravel() if running else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype="int32") * rounds, flat)

    scored = cut_lineage(rows.select("part", "y", F.posexplode(F.arrow_udf(margins, "array<double>")("features")).alias("round", "m"))
                         .select("part", "y", (F.col("round") + 1).alias("round"), (1 / (1 + F.exp(-F.col("m")))).alias("p")))
    sure = F.least(F.greatest(F.when(F.col("y") == 1, F.col("p")).otherwise(1 - F.col("p")), F.lit(1e-15)), F.lit(1 - 1e-15))
    losses = scored.groupBy("part", "round").agg(F.avg(-F.log(sure)).alias("log_loss"))
    return losses.join(ranking.auc_by_group(scored, ["part", "round"], "p", "y").select("part", "round", "auc"), ["part", "round"], "left")


def stopping_round(losses: list[float], patience: int) -> tuple[int, int]:
    """(best round, last round), from 1: training ends when ``patience`` rounds in a row bring no new lowest loss."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best == patience:
            return best + 1, i + 1
    return best + 1, len(losses)


def lead_boosting_early_stop(spark: SparkSession, data_dir: str, patience: int = 20) -> DataFrame:
    """Quality of the best boosted grid point after each round, up to the round
    at which training stops.

    A round never depends on later ones, so all rounds are those of the model
    that the search refitted on the 80% part.  They are scored in one pass from
    each row's running margin, and those after the stop are dropped.  The model
    of the best round is saved."""
    _, model = search.load_search(spark, data_dir, "boosted")
    split = cut_lineage(ld.model_split(spark, data_dir))
    trees = model.stages[-1].model()
    rows = _encoded(model, split).select("part", F.col(ld.TARGET).alias("y"), "features")
    found = {(r["part"], r["round"]): r for r in _round_losses(trees, rows).collect()}
    best, last = stopping_round([found["test", i]["log_loss"] for i in range(1, len(trees.feature) + 1)], patience)
    binning, classifier = model.stages
    PipelineModel([binning, Classifier.of(trees.smaller(best), classifier.getOrDefault("inputCols"))]).write().overwrite().save(
        f"{search.model_root(spark, data_dir)}/early_stopped_pipeline")
    return spark.createDataFrame(
        [(i, found["train", i]["auc"], found["test", i]["auc"], found["test", i]["log_loss"], i == best) for i in range(1, last + 1)],
        "round int, train_auc double, auc double, log_loss double, is_best boolean")


def lead_call_list(spark: SparkSession, data_dir: str, cost: float = 5.0, gain: float = 10.0,
                   budget: int | None = None) -> DataFrame:
    """Non-contacted leads whose probability reaches the most profitable
    threshold of the validation leads, most promising first."""
    threshold = lead_contact_decision(spark, data_dir, cost, gain).where("best").first()["threshold"]
    _, model = search.load_search(spark, data_dir)
    leads = ld.distinct_leads(spark, data_dir).where(F.col("b_was_contacted") == 0)
    worth = _score(model, leads).where(F.col("probability_1") >= threshold).select(
        "lead_id", F.col("probability_1").alias("probability"), (-F.col("probability_1")).alias("order"), F.lit(1).alias("one"))
    ranked = running_totals(worth, [], "order", ["one"], tie_cols=["lead_id"]).select(
        "lead_id", "probability", (gain * F.col("probability") - cost).alias("expected_net_gain"),
        F.col("cum_one").cast("long").alias("call_rank"))
    return ranked if budget is None else ranked.where(F.col("call_rank") <= budget)


def write_call_list(spark: SparkSession, data_dir: str, out_dir: str, budget: int | None = None) -> None:
    write_csv(lead_call_list(spark, data_dir, budget=budget), out_dir, single_file=False)
