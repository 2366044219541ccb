"""Rank-based quality of a score: AUC, ROC and precision-recall points.

Everything starts by aggregating rows to (group, distinct score) counts, so
the ordered work touches distinct scores only, and the ordered sums come from
``running_totals`` (exact, bucketed, never one task per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ordered import running_totals, with_next


def score_counts(df: DataFrame, group_cols: list[str], score_col: str,
                 label_col: str) -> DataFrame:
    """Events (``pos``) and non-events (``neg``) per group and distinct score,
    checkpointed to the shared checkpoint folder."""
    y = F.col(label_col).cast("long")
    counts = (df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(*group_cols, F.col(score_col).alias("score"))
              .agg(F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg")))
    # the counts feed bucket bounds, bucket totals and the ordered window:
    # materialise them once instead of re-running the scan and join upstream
    return cut_lineage(counts)


def auc_by_group(df: DataFrame, group_cols: list[str], score_col: str,
                 label_col: str) -> DataFrame:
    """Rows, events and AUC (probability that an event scores higher than a
    non-event, ties counting half) per group; AUC is null without both classes."""
    counts = score_counts(df, group_cols, score_col, label_col)
    r = running_totals(counts, group_cols, "score", ["neg"])
    r = r.withColumn("__num", F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0))
    out = r.groupBy(*group_cols).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("events"),
        F.sum("neg").alias("__n"),
        F.sum("__num").alias("__num"))
    auc = F.when((F.col("events") > 0) & (F.col("__n") > 0),
                 F.col("__num") / (F.col("events").cast("double") * F.col("__n")))
    return out.select(*group_cols, "rows", "events", auc.alias("auc"))


def descending_points(df: DataFrame, group_cols: list[str], score_col: str,
                      label_col: str) -> DataFrame:
    """Per group and distinct score t (descending): tp, fp (rows with score >= t),
    position ``pos_idx`` from 1, and the group totals P and N."""
    counts = score_counts(df, group_cols, score_col, label_col).withColumn("one", F.lit(1))
    r = running_totals(counts, group_cols, "score", ["pos", "neg", "one"], descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    r = r.select(*group_cols, "score", "pos", "neg", F.col("cum_pos").alias("tp"),
                 F.col("cum_neg").alias("fp"), F.col("cum_one").alias("pos_idx"))
    return r.join(totals, group_cols, "inner") if group_cols else r.crossJoin(totals)


def roc_points(df: DataFrame, group_cols: list[str], score_col: str,
               label_col: str) -> DataFrame:
    """ROC points per group: a start at (+inf, 0, 0), then one point per distinct
    score descending; a point between the highest and the lowest score on the straight line between its
    neighbours (zero second difference of both fp and tp) is dropped."""
    pts = descending_points(df, group_cols, score_col, label_col)
    pts = pts.where((F.col("P") > 0) & (F.col("N") > 0))
    pts = with_next(pts, group_cols, "pos_idx", ["pos", "neg"])
    keep = ((F.col("pos_idx") == 1) | F.col("pos_next").isNull()
            | (F.col("pos_next") != F.col("pos")) | (F.col("neg_next") != F.col("neg")))
    body = pts.where(keep).select(
        *group_cols, F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    start = (pts.where(F.col("pos_idx") == 1)
             .select(*group_cols, F.lit(float("inf")).alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return body.unionByName(start)


def precision_recall_points(df: DataFrame, group_cols: list[str], score_col: str,
                            label_col: str) -> DataFrame:
    """Precision and recall of flagging score >= t for every distinct t, plus
    an end point (null threshold, precision 1, recall 0); groups without
    events have no rows.  Also carries tp, fp, P, N for callers."""
    pts = descending_points(df, group_cols, score_col, label_col).where(F.col("P") > 0)
    body = pts.select(
        *group_cols, F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"), "tp", "fp", "P", "N")
    end = (pts.where(F.col("pos_idx") == 1)
           .select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
                   F.lit(None).cast("long").alias("tp"), F.lit(None).cast("long").alias("fp"),
                   "P", "N"))
    return body.unionByName(end)


def best_f1(df: DataFrame, group_cols: list[str], score_col: str,
            label_col: str) -> DataFrame:
    """Per group, the threshold (a distinct score) whose ``score >= t`` rule has
    the highest F1, the lowest threshold on ties, with its quality."""
    pr = precision_recall_points(df, group_cols, score_col, label_col).where(
        F.col("threshold").isNotNull())
    p, r = F.col("precision"), F.col("recall")
    pr = pr.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)))
    best = pr.groupBy(*group_cols).agg(
        F.max(F.struct("f1", (-F.col("threshold")).alias("neg_t"), "precision", "recall",
                       "tp", "fp", "P", "N")).alias("b"))
    return best.select(
        *group_cols, (-F.col("b.neg_t")).alias("threshold"), F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"), F.col("b.f1").alias("f1"),
        (F.col("b.tp") + F.col("b.fp")).alias("flagged"),
        ((F.col("b.tp") + F.col("b.N") - F.col("b.fp")) / (F.col("b.P") + F.col("b.N"))).alias("accuracy"))
