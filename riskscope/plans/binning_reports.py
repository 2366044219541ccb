"""Binning reports on the application history: quantile and frequent-value
buckets, supervised scorecard bins, WoE encoding and their quality figures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import cohort_start
from ..operators import binning as bn
from ..operators import optimal_binning as ob
from ..operators.column_transformer import ColumnTransformer
from ..sources.tables import APPLICATION_CODES, APPLICATION_NUMERIC, LOAN_APPLICATIONS, read_table

WALD_Z_85 = 1.439531470938456  # two-sided 85% normal quantile


def quantile_bin_edges(spark: SparkSession, data_dir: str,
                       features: list[str] | None = None) -> DataFrame:
    """Quartile bins (open outer edges, merged duplicates) of every numeric
    feature over all rows, with row counts, plus the null bin -1."""
    features = features or APPLICATION_NUMERIC
    apps = read_table(spark, data_dir, "loan_applications")
    edges = bn.fit_quantile_edges(apps, features)
    bins = []
    for c in features:
        bins.append((c, -1, None, None))
        if edges[c] is None:
            continue
        full = [-bn.INF, *edges[c], bn.INF]
        bins += [(c, i, full[i], full[i + 1]) for i in range(len(full) - 1)]
    grid = spark.createDataFrame(bins, "variable string, bin_index int, lower double, upper double")
    idx = F.lit(-1)
    for c in features:
        idx = F.when(F.col("variable") == c, bn.left_closed_index(F.col("x"), edges[c] or [])).otherwise(idx)
    counts = (bn.long_numeric(apps, features).withColumn("bin_index", idx)
              .groupBy("variable", "bin_index").agg(F.count(F.lit(1)).alias("rows")))
    return (grid.join(counts, ["variable", "bin_index"], "left")
            .select("variable", "bin_index", "lower", "upper",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def frequent_value_bins(spark: SparkSession, data_dir: str, top_n: int = 4,
                        columns: list[str] | None = None) -> DataFrame:
    """Top-n values per code column keep their text; others are 'Others'; null is 'Missing'."""
    columns = columns or APPLICATION_CODES
    apps = read_table(spark, data_dir, "loan_applications")
    counts = (bn.long_text(apps, columns).groupBy("variable", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    ranked = bn.fit_frequent_values(apps, columns, top_n).select("variable", "value", "rank")
    j = counts.join(ranked, ["variable", "value"], "left")
    idx = (F.when(F.col("value").isNull(), F.lit(-1))
           .when(F.col("rank") <= top_n, F.col("rank") - 1).otherwise(F.lit(top_n)))
    label = (F.when(F.col("value").isNull(), F.lit("Missing"))
             .when(F.col("rank") <= top_n, F.col("value")).otherwise(F.lit("Others")))
    return j.select("variable", "value", idx.cast("int").alias("bin_index"), label.alias("bin_label"),
                    F.col("rows").cast("long"))


def application_transformer() -> ColumnTransformer:
    """Quartile buckets of numbers (num) and frequent values of codes (str)."""
    return ColumnTransformer(transformers={"num": ["quantile", APPLICATION_NUMERIC], "str": ["frequent", APPLICATION_CODES]})


def application_bucket_table(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The application history as one wide table of labelled buckets, other columns unchanged.

    With ``model_path`` the fitted transformers are saved, to be applied to
    later rows by ``ColumnTransformerModel.load(path).transform(rows)``."""
    apps = read_table(spark, data_dir, "loan_applications")
    model = application_transformer().fit(apps)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(apps)


# ------------------------------------------------------------ supervised
def credit_training_population(spark: SparkSession, data_dir: str, target: str = "dn3_12") -> DataFrame:
    return (read_table(spark, data_dir, "loan_applications")
            .where((F.col("dataframe") == "train") & F.col(target).isNotNull()))


def fit_credit_bins(spark: SparkSession, data_dir: str, params: ob.BinningParams | None = None,
                    numeric: list[str] | None = None, categorical: list[str] | None = None,
                    target: str = "dn3_12") -> dict[str, ob.VariableBins]:
    pop = credit_training_population(spark, data_dir, target)
    return bn.fit_supervised_bins(pop, APPLICATION_NUMERIC if numeric is None else numeric,
                                  APPLICATION_CODES if categorical is None else categorical,
                                  target, params)


def credit_optimal_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard binning table of every application feature against 12-month default."""
    return bn.binning_table(spark, fit_credit_bins(spark, data_dir))


def monotone_binning(spark: SparkSession, data_dir: str, trend: str = "auto",
                     max_n_bins: int | None = None, max_pvalue: float | None = 0.05,
                     split_digits: int | None = None) -> DataFrame:
    """Numeric bins with a trend in the event rate, significantly different
    neighbours, an optional bin cap and rounded splits."""
    params = ob.BinningParams(trend=trend, max_n_bins=max_n_bins, max_pvalue=max_pvalue,
                              split_digits=split_digits)
    fitted = fit_credit_bins(spark, data_dir, params, categorical=[])
    return bn.binning_table(spark, fitted, with_trend=True)


def woe_binning_stage(max_pvalue: float = 0.05) -> bn.WoeBinning:
    return bn.WoeBinning(inputCols=APPLICATION_NUMERIC, categoricalCols=APPLICATION_CODES,
                         labelCol="dn3_12", maxPvalue=max_pvalue)


def woe_encoded_applications(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every application (all splits) and feature: its bin index and WoE under
    bins fitted on the training population only.  With ``model_path`` the
    fitted binning is saved for scoring later rows."""
    model = woe_binning_stage().fit(credit_training_population(spark, data_dir))
    if model_path:
        model.write().overwrite().save(model_path)
    fitted = model.bins()
    apps = read_table(spark, data_dir, "loan_applications")
    structs = []
    for v, vb in fitted.items():
        idx = bn.bin_index_expr(vb, F.col(v))
        structs.append(F.struct(F.lit(v).alias("variable"), idx.alias("bin_index"),
                                bn.woe_expr(vb, idx).alias("woe")))
    return apps.select("contract_reference", F.inline(F.array(*structs)))


def _auc_from_bins(rows: list[tuple]) -> float | None:
    """AUC of the bins' event rate as a score, ties counting half."""
    rows = [r for r in rows if r[0] + r[1] > 0]
    pos = sum(r[0] for r in rows)
    neg = sum(r[1] for r in rows)
    if pos == 0 or neg == 0:
        return None
    by_rate: dict[float, list[int]] = {}
    for e, n in rows:
        acc = by_rate.setdefault(e / (e + n), [0, 0])
        acc[0] += e
        acc[1] += n
    num = 0.0
    below = 0
    for rate in sorted(by_rate):
        e, n = by_rate[rate]
        num += e * (below + n / 2.0)
        below += n
    return num / (pos * neg)


def summary_rows(fitted: dict[str, ob.VariableBins]) -> list[tuple]:
    out = []
    for v, vb in fitted.items():
        table = ob.table_rows(vb)
        tot = table[-1]
        cells = list(zip(vb.events, vb.non_events)) + [(vb.missing_events, vb.missing_non_events)]
        auc = _auc_from_bins(cells)
        out.append((v, vb.dtype, vb.n_bins, tot[9], tot[10], None if auc is None else 2 * auc - 1))
    return out


def binning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable: type, bin count, total IV and JS, and Gini of the bins' rate."""
    fitted = fit_credit_bins(spark, data_dir)
    return spark.createDataFrame(summary_rows(fitted), "variable string, dtype string, n_bins int, "
                                                       "iv double, js double, gini double")


def analysis_row(vb: ob.VariableBins) -> tuple:
    cells = list(zip(vb.events, vb.non_events))
    if vb.missing_events + vb.missing_non_events > 0:
        cells.append((vb.missing_events, vb.missing_non_events))
    te = sum(e for e, _ in cells)
    tn = sum(n for _, n in cells)
    total = te + tn
    ks = hell = tri = hhi = 0.0
    ca = cb = 0.0
    chi = 0.0
    for e, n in cells:
        a = n / tn if tn else 0.0
        b = e / te if te else 0.0
        ca += a
        cb += b
        ks = max(ks, abs(ca - cb))
        hell += (math.sqrt(a) - math.sqrt(b)) ** 2
        if a + b > 0:
            tri += (a - b) ** 2 / (a + b)
        share = (e + n) / total if total else 0.0
        hhi += share ** 2
        for o, col in ((e, te), (n, tn)):
            if e + n > 0 and col > 0:
                chi += o * o / ((e + n) * col)
    chi2 = total * (chi - 1.0) if total else 0.0
    cv = math.sqrt(max(chi2, 0.0) / total) if total and te and tn else None
    pvals = [ob.chi2_2x2_pvalue(e1, n1, e2, n2)
             for (e1, n1), (e2, n2) in zip(zip(vb.events, vb.non_events),
                                           list(zip(vb.events, vb.non_events))[1:])]
    return (vb.variable, ks, math.sqrt(hell / 2.0), tri, hhi, cv,
            ob.rates_trend(vb.events, vb.non_events), max(pvals) if pvals else None)


def binning_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable: KS, Hellinger, triangular divergence, HHI, Cramer's V,
    trend and the largest adjacent-bin chi-square p-value."""
    fitted = fit_credit_bins(spark, data_dir)
    return spark.createDataFrame([analysis_row(vb) for vb in fitted.values()],
                                 "variable string, ks double, hellinger double, triangular double, "
                                 "hhi double, cramers_v double, trend string, max_adjacent_pvalue double")


# ------------------------------------------------------------ bucket reports
def _double_columns() -> list[str]:
    return [f.name for f in LOAN_APPLICATIONS.fields if f.dataType.simpleString() == "double"]


def fit_buckets(df: DataFrame, numeric: list[str], text: list[str], top_n: int = 4):
    return bn.fit_quantile_edges(df, numeric), bn.top_values(df, text, top_n)


def bucket_long(df: DataFrame, numeric: list[str], text: list[str], edges: dict, tops: dict,
                keep: list[str], with_labels: bool = True) -> DataFrame:
    """(keep..., variable, bucket_index[, bucket_label]) for every row and variable."""
    structs = []
    for c in numeric:
        inner = edges[c] or []
        idx = bn.left_closed_index(F.col(c).cast("double"), inner)
        fields = [F.lit(c).alias("variable"), idx.alias("bucket_index")]
        if with_labels:
            lbl = F.when(idx == -1, F.lit("-1_Missing"))
            for i in range(len(inner) + 1):
                lbl = lbl.when(idx == i, F.lit(f"{i}_{bn.interval_label(i, inner)}"))
            fields.append(lbl.alias("bucket_label"))
        structs.append(F.struct(*fields))
    for c in text:
        t = tops[c]
        idx = bn.frequent_index(F.col(c), t)
        fields = [F.lit(c).alias("variable"), idx.alias("bucket_index")]
        if with_labels:
            lbl = (F.when(idx == -1, F.lit("-1_Missing"))
                   .when(idx == len(t), F.lit(f"{len(t)}_Others"))
                   .otherwise(F.concat(idx.cast("string"), F.lit("_"), F.col(c).cast("string"))))
            fields.append(lbl.alias("bucket_label"))
        structs.append(F.struct(*fields))
    return df.select(*keep, F.inline(F.array(*structs)))


def univariate_bucket_report(spark: SparkSession, data_dir: str, target: str = "dn3_12") -> DataFrame:
    """Default rate with an 85% Wald interval per split, variable and bucket."""
    pop = read_table(spark, data_dir, "loan_applications").where(F.col(target).isNotNull())
    numeric, text = _double_columns(), APPLICATION_CODES
    edges, tops = fit_buckets(pop, numeric, text)
    long = bucket_long(pop, numeric, text, edges, tops, [F.col("dataframe").alias("split"), target])
    agg = long.groupBy("split", "variable", "bucket_index", "bucket_label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(target).cast("long").alias("events"))
    r = F.col("events") / F.col("rows")
    half = F.lit(WALD_Z_85) * F.sqrt(r * (1 - r) / F.col("rows"))
    return agg.select("split", "variable", "bucket_index", "bucket_label", "rows", "events",
                      r.alias("rate"), F.greatest(F.lit(0.0), r - half).alias("lower"),
                      F.least(F.lit(1.0), r + half).alias("upper"))


def description_over_time_report(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    """Monthly bucket mix per variable, every month crossed with every bucket
    present for the variable, zero-filled."""
    apps = read_table(spark, data_dir, "loan_applications").withColumn(
        "month", cohort_start(F.col("application_date"), period))
    numeric, text = _double_columns(), APPLICATION_CODES
    edges, tops = fit_buckets(apps, numeric, text)
    long = bucket_long(apps, numeric, text, edges, tops, ["month"], with_labels=False)
    counts = long.groupBy("variable", "month", "bucket_index").agg(F.count(F.lit(1)).alias("rows"))
    months = apps.groupBy("month").agg(F.count(F.lit(1)).alias("month_rows"))
    buckets = counts.select("variable", "bucket_index").distinct()
    grid = buckets.crossJoin(months.select("month"))
    j = (grid.join(counts, ["variable", "month", "bucket_index"], "left")
         .join(months, "month", "left"))
    has = F.col("rows").isNotNull()
    return j.select("variable", "month", "bucket_index",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.when(has, F.col("month_rows")).otherwise(F.lit(0)).cast("long").alias("month_rows"),
                    F.when(has, F.col("rows") / F.col("month_rows")).otherwise(F.lit(0.0)).alias("share"))
