"""Score bands learnt on history and their replay on recent demands.

Bands are supervised bins of the new model's probability (or score) against
12-month default; each bin is rated on the A1..A8 grid by its mean
probability.  The fitted bins are a handful of edges, so applying them to
recent demands is a projection with literal edges: no join, no shuffle.
"""

from __future__ import annotations

import hashlib
import json

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from ..operators import binning as bn
from ..operators import optimal_binning as ob
from ..session import checkpoint_root, cut_lineage, fingerprint, scratch_path
from ..sources.demands import load_recent_demands
from ..sources.scores import load_current_probability
from ..sources.sinks import write_csv, write_dated_partition
from ..sources.tables import read_table, table_path
from . import replay as rp


def band_history(spark: SparkSession, data_dir: str, target: str = "dn3_12") -> DataFrame:
    """Applications with a known outcome and a current V6 probability and score."""
    apps = (read_table(spark, data_dir, "loan_applications").where(F.col(target).isNotNull())
            .select("contract_reference", F.col(target).cast("int").alias("y")))
    p = load_current_probability(spark, data_dir, "V6").where(F.col("predict_prob").isNotNull())
    return apps.join(p, "contract_reference", "inner").select(
        "contract_reference", "y", F.col("predict_prob").alias("p"), F.col("predict_score").alias("s"))


def fit_probability_bands(history: DataFrame) -> ob.VariableBins:
    return bn.fit_supervised_bins(history, ["p"], [], "y")["p"]


def _bounds(spark: SparkSession, splits: list[float]) -> DataFrame:
    edges = [-bn.INF, *splits, bn.INF]
    return spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)],
                                 "bin_index int, lower double, upper double")


def band_stats(history: DataFrame, vb: ob.VariableBins, value_col: str = "p") -> DataFrame:
    """Per non-empty bin: bounds, rows, events, rate, mean probability and rating."""
    agg = (history.withColumn("bin_index", bn.left_closed_index(F.col(value_col), vb.splits))
           .groupBy("bin_index").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("events"),
                                     F.avg("p").alias("mean_prob")))
    # one row per fitted bin (at most the pre-bin cap): a bounded broadcast
    agg = agg.join(F.broadcast(_bounds(history.sparkSession, vb.splits)), "bin_index")
    return agg.select("bin_index", "lower", "upper", "rows", "events",
                      (F.col("events") / F.col("rows")).alias("event_rate"), "mean_prob",
                      bands.rating_from_probability(F.col("mean_prob")).alias("band"))


ORIGINAL, RECALIBRATED = "original", "recalibrated"


def band_store(spark: SparkSession, data_dir: str) -> str:
    """Folder of the bands saved for one state of the history, one version each below it."""
    state = [data_dir.rstrip("/"), *[fingerprint(spark, table_path(data_dir, t)) for t in ("loan_applications", "model_scores")]]
    return f"{checkpoint_root(spark)}/riskscope-score-bands/{hashlib.sha1(json.dumps(state).encode()).hexdigest()[:16]}"


def score_band_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised probability bands on history, each rated by its mean probability.

    The fitted edges and bands are saved in the band store, which the replay
    and the recalibration read."""
    history = cut_lineage(band_history(spark, data_dir))
    vb = fit_probability_bands(history)
    table = cut_lineage(band_stats(history, vb))
    save_bands(spark, vb.splits, {r["bin_index"]: r["band"] for r in table.collect()}, f"{band_store(spark, data_dir)}/{ORIGINAL}")
    return table


def save_bands(spark: SparkSession, splits: list[float], rated: dict[int, str], path: str) -> None:
    """Save the inner edges of all bins, and the band of each bin, as one JSON document."""
    doc = json.dumps({"splits": splits, "bands": {str(i): band for i, band in sorted(rated.items())}})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_bands(spark: SparkSession, path: str) -> tuple[list[float], dict[int, str]]:
    doc = json.loads(spark.read.text(path).first()["value"])
    return doc["splits"], {int(k): v for k, v in doc["bands"].items()}


def saved_bands(spark: SparkSession, data_dir: str, version: str = ORIGINAL) -> tuple[list[float], dict[int, str]]:
    """Saved edges and bands of a version, fitted or recalibrated first if there are none."""
    path = f"{band_store(spark, data_dir)}/{version}"
    try:
        return load_bands(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    {ORIGINAL: score_band_table, RECALIBRATED: score_band_recalibration}[version](spark, data_dir)
    return load_bands(spark, path)


def score_band_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved bin the band by mean probability and by observed default, and the recent demands that lie in it.

    The bands by observed default are saved beside the original ones; a bin
    without history keeps its band."""
    splits, rated = saved_bands(spark, data_dir)
    known = F.create_map(*[F.lit(v) for pair in sorted(rated.items()) for v in pair])
    stats = band_history(spark, data_dir).groupBy(bn.left_closed_index(F.col("p"), splits).alias("bin_index")).agg(
        F.count("*").alias("rows"), F.sum("y").cast("long").alias("events"), F.avg("p").alias("mean_prob"))
    p = load_current_probability(spark, data_dir, "V6").where(F.col("predict_prob").isNotNull())
    recent = (load_recent_demands(spark, data_dir).select("contract_reference").join(p, "contract_reference")
              .groupBy(bn.left_closed_index(F.col("predict_prob"), splits).alias("bin_index")).agg(F.count("*").alias("recent")))
    observed = F.col("events") / F.col("rows")
    out = (_bounds(spark, splits).where(F.col("bin_index").isin(*rated)).join(stats, "bin_index", "left").join(recent, "bin_index", "left")
           .select("bin_index", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                   F.coalesce("events", F.lit(0)).cast("long").alias("events"), observed.alias("event_rate"), "mean_prob",
                   known[F.col("bin_index")].alias("predicted_band"),
                   F.when(observed.isNull(), known[F.col("bin_index")]).otherwise(bands.rating_from_probability(observed)).alias("observed_band"),
                   F.coalesce("recent", F.lit(0)).cast("long").alias("recent_contracts"))
           .withColumn("changed", F.col("predicted_band") != F.col("observed_band")))
    out = cut_lineage(out)
    save_bands(spark, splits, {r["bin_index"]: r["observed_band"] for r in out.collect()}, f"{band_store(spark, data_dir)}/{RECALIBRATED}")
    return out


# ------------------------------------------------------------ replay stats
def replay_band_stats(spark: SparkSession, data_dir: str, max_bins: int = 20) -> DataFrame:
    """Up to ``max_bins`` supervised bins of the score with whole-number
    splits (fitted on the truncated score), with probability, score spread,
    events and rating per non-empty bin."""
    history = band_history(spark, data_dir).where(F.col("s").isNotNull())
    fit_on = history.withColumn("s_int", F.floor(F.col("s")).cast("double"))
    params = ob.BinningParams(max_n_prebins=max_bins, max_n_bins=max_bins, split_digits=0)
    vb = bn.fit_supervised_bins(fit_on, ["s_int"], [], "y", params)["s_int"]
    return _score_bin_stats(history, vb)


def _score_bin_stats(history: DataFrame, vb: ob.VariableBins) -> DataFrame:
    bounds = _bounds(history.sparkSession, vb.splits)
    agg = (history.withColumn("bin_index", bn.left_closed_index(F.col("s"), vb.splits))
           .groupBy("bin_index").agg(
               F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("events"),
               F.avg("p").alias("mean_prob"), F.min("s").alias("score_min"), F.max("s").alias("score_max"),
               F.avg("s").alias("score_mean"), F.var_samp("s").alias("score_var")))
    return (agg.join(F.broadcast(bounds), "bin_index")
            .select("bin_index", "lower", "upper", "rows", "events",
                    (F.col("events") / F.col("rows")).alias("event_rate"), "mean_prob", "score_min",
                    "score_max", "score_mean", "score_var",
                    bands.rating_from_probability(F.col("mean_prob")).alias("rating")))


def replay_scored_rows(spark: SparkSession, data_dir: str, max_bins: int = 20) -> DataFrame:
    """Each history row with its score bin, the bin's mean probability and
    its own rating (bin means are a small aggregate joined back by bin)."""
    history = band_history(spark, data_dir).where(F.col("s").isNotNull())
    fit_on = history.withColumn("s_int", F.floor(F.col("s")).cast("double"))
    params = ob.BinningParams(max_n_prebins=max_bins, max_n_bins=max_bins, split_digits=0)
    vb = bn.fit_supervised_bins(fit_on, ["s_int"], [], "y", params)["s_int"]
    rows = history.withColumn("bin_index", bn.left_closed_index(F.col("s"), vb.splits))
    means = rows.groupBy("bin_index").agg(F.avg("p").alias("bin_mean_prob"))
    # at most max_bins rows: a bounded broadcast
    return (rows.join(F.broadcast(means), "bin_index")
            .withColumn("own_rating", bands.rating_from_probability(F.col("p"))))


# ------------------------------------------------------------ daily replay
def daily_replay_rows(spark: SparkSession, data_dir: str, run_date: str | None = None,
                      partner: str = "PTN07", version: str = ORIGINAL) -> DataFrame:
    """Recommended category of each recent demand of one partner, banded by
    the saved bands of a version, with the policy overrides applied."""
    splits, band_of_bin = saved_bands(spark, data_dir, version)
    recent = load_recent_demands(spark, data_dir).where(F.col("partner_code") == partner)
    p = load_current_probability(spark, data_dir, "V6").where(F.col("predict_prob").isNotNull())
    rs = recent.join(p, "contract_reference", "inner")
    idx = bn.left_closed_index(F.col("predict_prob"), splits)
    band_map = F.create_map(*[v for i, b in sorted(band_of_bin.items()) for v in (F.lit(i), F.lit(b))])
    rated = F.coalesce(band_map[idx], bands.rating_from_probability(F.col("predict_prob")))
    category = bands.policy_overrides(rated, F.col("is_rejected_by_uwrs"), F.col("business_provider_code"))
    if run_date is None:
        # default: the day after the latest ingestion, one small aggregate
        day = recent.agg(F.date_add(F.max(F.to_date("ingested_at")), 1).alias("run_date"))
    else:
        day = spark.createDataFrame([(run_date,)], "run_date string").select(F.col("run_date").cast("date"))
    return rs.crossJoin(F.broadcast(day)).select(
        "run_date", "contract_reference", F.col("predict_prob").alias("probability"),
        bands.probability_to_score(F.col("predict_prob")).alias("score"),
        category.alias("recommended_category"))


def daily_policy_replay(spark: SparkSession, data_dir: str, run_date: str | None = None,
                        partner: str = "PTN07", version: str = ORIGINAL) -> DataFrame:
    return daily_replay_rows(spark, data_dir, run_date, partner, version)


def publish_daily_replay(spark: SparkSession, data_dir: str, out_dir: str, run_date: str,
                         partner: str = "PTN07") -> None:
    """Write the day's replay rows as CSV, replacing only that run_date
    partition; rerunning a day rewrites the same partition."""
    rows = daily_replay_rows(spark, data_dir, run_date, partner)
    write_dated_partition(rows, out_dir, "run_date", fmt="csv")


# ------------------------------------------------------------ impact report
def score_band_impact_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             partner: str = "PTN07") -> DataFrame:
    """Write the whole impact study as CSV report files and return an index
    of (report, path)."""
    out_dir = out_dir or scratch_path(spark, "score-band-impact")
    # the replay set is one partner's recent demands: persisted once, read by every table
    rs = rp.replay_set(spark, data_dir, partner).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pivot = rp.band_volume_pivot_from_set(rs)
        reports = {
            "score_band_table": score_band_table(spark, data_dir),
            "band_migration_matrix": rp.band_migration_matrix_from_set(rs),
            "acceptance_migration": rp.acceptance_migration_from_set(rs),
            "band_share_comparison": rp.band_share_comparison_from_set(rs),
            "band_volume_pivot": pivot,
            "band_range_volumes": rp.band_range_volumes_from_pivot(pivot),
            "eligibility_waterfall": rp.eligibility_waterfall_from_set(rs),
            "eligible_volume_delta": rp.eligible_volume_delta_from_set(rs),
            "category_score_range": rp.category_score_range(spark, data_dir),
        }
        index = []
        for name, df in reports.items():
            path = f"{out_dir}/{name}"
            write_csv(df, path)
            index.append((name, path))
    finally:
        rs.unpersist()
    return spark.createDataFrame(index, "report string, path string")
