"""Document quality from pairwise preferences (a Bradley-Terry model).

A labelled good document is preferred to a labelled bad one.  The weights of a
linear score are learned from such pairs by logistic loss on the difference of
their features, so only the order of documents matters, and the cut between
keeping and rejecting is a quantile of the labelled documents' scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.surface import FEATURES, surface_features

#: Labelled documents learned from at most; those with the lowest hash of their id.
SAMPLE_ROWS = 20_000
#: Documents scored below this are rejected.
KEEP_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Weights of the surface features and the raw score that separates good from bad."""

    weights: np.ndarray
    cut: float

    def score(self, text: Column) -> Column:
        """Score from 0 to 1 of a whole text; ``KEEP_FROM`` marks the cut.  Null counts as empty."""
        weights, shift = self.weights, math.log(KEEP_FROM / (1 - KEEP_FROM)) - self.cut

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            raw = np.fromiter((surface_features(t or "") @ weights for t in texts), "float64", len(texts))
            return pd.Series(1 / (1 + np.exp(-np.clip(raw + shift, -500, 500))))

        return scored(text)


def preference_weights(gaps: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights with the least logistic loss on ``gaps``, the features of preferred documents less those of the others.

    Newton's method, with steps halved until they lower the loss.  The penalty
    holds for features brought to the same scale.
    """
    scale = np.sqrt((gaps ** 2).mean(0))
    scale[scale == 0] = 1.0
    gaps = gaps / scale
    weights = np.zeros(gaps.shape[1])

    def loss(at: np.ndarray) -> float:
        return np.logaddexp(0, -(gaps @ at)).mean() + penalty / 2 * (at @ at)

    while True:
        wrong = np.exp(-np.logaddexp(0, gaps @ weights))  # chance of the opposite order
        slope = penalty * weights - wrong @ gaps / len(gaps)
        curve = (gaps.T * (wrong * (1 - wrong))) @ gaps / len(gaps) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        if slope @ step < 1e-10:
            return weights / scale
        while loss(weights - step) > loss(weights) - 1e-4 * (slope @ step):
            step = step / 2
        weights = weights - step


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) over ``docs`` (doc_id, text).

    At most ``sample_rows`` labels are used.  Null ids and null labels take no
    part.  Where the labels don't hold both classes nothing can be ranked, and
    the model scores every text alike, above the cut.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    features = F.pandas_udf(lambda texts: texts.map(lambda t: surface_features(t or "")), "array<double>")
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", "quality", features("text").alias("x")).toArrow().sort_by("doc_id")  # bounded by sample_rows
    rows = np.asarray(known["x"].combine_chunks().flatten()).reshape(-1, FEATURES)
    good, bad = (rows[np.asarray(known["quality"]) == q] for q in (1, 0))
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(FEATURES), -1.0)

    pairs = max(len(good), len(bad))  # each good document meets one bad one
    drawn = np.random.default_rng(0).integers(0, len(bad), pairs)
    weights = preference_weights(good[np.resize(np.arange(len(good)), pairs)] - bad[drawn])
    scores = np.concatenate([good, bad]) @ weights
    return QualityModel(weights, float(np.quantile(scores, len(bad) / len(scores))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), fit_quality(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
