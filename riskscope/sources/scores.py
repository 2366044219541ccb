"""Current scores: one row per contract and model version, latest run winning.

The score log is append-only and re-delivers identical rows; a contract can be
re-scored later with a different probability.  The current score is the row
with the latest ``scored_at`` (ties: highest ``score_id``).  This is a hash
partitioned aggregation on the key, so copies and re-deliveries never change
the result, and batches can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import MODEL_SCORES, read_table

BUCKET = T.StructField("bucket", T.IntegerType())
CURRENT_SCORES = T.StructType([
    *[MODEL_SCORES[c] for c in ("contract_reference", "model_version", "score_id", "predict_prob", "predict_score", "scored_at")],
    T.StructField("n_runs", T.LongType()), BUCKET])


def _latest():
    """The row with the latest scored_at, ties broken by the highest score_id."""
    return F.max(F.struct("scored_at", "score_id", "predict_prob", "predict_score"))


def current_scores(scores: DataFrame) -> DataFrame:
    """(contract_reference, model_version) -> latest row and ``n_runs``."""
    agg = scores.groupBy("contract_reference", "model_version").agg(
        _latest().alias("cur"), F.count_distinct("score_id").alias("n_runs"))
    return agg.select(
        "contract_reference", "model_version", F.col("cur.score_id").alias("score_id"),
        F.col("cur.predict_prob").alias("predict_prob"),
        F.col("cur.predict_score").alias("predict_score"),
        F.col("cur.scored_at").alias("scored_at"), "n_runs")


def current_version_scores(scores: DataFrame, version: str) -> DataFrame:
    """Latest probability and score of one model version per contract."""
    agg = (scores.where(F.col("model_version") == version)
           .groupBy("contract_reference").agg(_latest().alias("cur")))
    return agg.select("contract_reference", F.col("cur.predict_prob").alias("predict_prob"),
                      F.col("cur.predict_score").alias("predict_score"))


def load_current_probability(spark: SparkSession, data_dir: str,
                             version: str = "V6") -> DataFrame:
    return current_version_scores(read_table(spark, data_dir, "model_scores"), version)


#: Folders that a store of current scores is dealt over by contract.
STORE_BUCKETS = 256


def read_score_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The current-score table kept by ``merge_score_batch``."""
    return spark.read.schema(CURRENT_SCORES).parquet(f"{store_path}/current").select(*CURRENT_SCORES.names[:-1])


def merge_score_batch(spark: SparkSession, batch: DataFrame, store_path: str) -> DataFrame:
    """Merge a scoring-run batch into the store under ``store_path`` by key and
    return the current-score table.

    The batch is first added to the run log.  Then the current scores of the
    buckets that it touches are worked out from their part of the log and
    replaced; all other buckets stay as they are.  Identical log rows count
    once, so a batch may come twice, late, or again after a stop at any point.
    One merge may run at a time."""
    bucket = F.pmod(F.xxhash64("contract_reference"), F.lit(STORE_BUCKETS)).cast("int")
    runs = batch.select(*MODEL_SCORES.names, bucket.alias("bucket"))
    runs.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{store_path}/runs")
    touched = [r["bucket"] for r in runs.select("bucket").distinct().collect()]  # at most STORE_BUCKETS
    log = spark.read.schema(T.StructType([*MODEL_SCORES.fields, BUCKET])).parquet(f"{store_path}/runs")
    merged = current_scores(log.where(F.col("bucket").isin(touched))).withColumn("bucket", bucket)
    (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(f"{store_path}/current"))
    return read_score_store(spark, store_path)
