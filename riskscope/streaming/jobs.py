"""The three streaming jobs and their result tables.

* ``daily_band_volume_stream``: demands per application day and old band,
  late rows up to 40 days included; a watermarked streaming aggregation in
  update mode, upserted into a table partitioned by day.
* ``demand_band_stream``: every arriving demand banded on the fixed grid
  with the current probability (stream-static join) and appended; the
  result keeps each contract's latest ingested row.
* ``score_monitor_stream``: scoring runs appended once each (anti-join on
  ``score_id``) to a run log partitioned by day; the monitor is computed
  from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.dates import utc_date
from ..session import scratch_path
from ..sources.scores import current_version_scores
from ..sources.tables import SCHEMAS, read_table, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema, whether it is
    a folder of Parquet files or a single file in ``data_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _table_exists(spark: SparkSession, path: str) -> bool:
    return _is_dir(spark, path)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ------------------------------------------------------------ daily band volume
def daily_volume_stream_frame(demands: DataFrame, lateness: str = "40 days") -> DataFrame:
    """Streaming aggregate per application day and declared band."""
    d = (demands.withWatermark("application_date", lateness)
         .dropDuplicatesWithinWatermark(["contract_reference", "ingested_at"]))
    d = d.withColumns({"day": utc_date(F.col("application_date")),
                       "band": F.coalesce(F.col("score_category_declared"), F.lit("Missing"))})
    return d.groupBy("day", "band").agg(
        F.count(F.lit(1)).alias("demands"),
        F.count_if(F.col("normalized_consistency_score") == 10000).alias("consistent"),
        F.avg("preapproval_score_value").alias("mean_old_score"))


def _delete_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _upsert_by_day(out_path: str):
    """foreachBatch handler: replace the updated (day, band) rows, rewriting
    only the touched day partitions (dynamic partition overwrite).

    The merged rows of the touched days are first written to a staging
    folder of this batch, so the table is never read and overwritten by the
    same job; replaying a batch writes the same rows again."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.select("day", "band", F.col("demands").cast("long"),
                               F.col("consistent").cast("long"), "mean_old_score")
        days = [r["day"] for r in updated.select("day").distinct().collect()]
        if not days:
            return
        if _table_exists(spark, out_path):
            old = (spark.read.parquet(out_path).where(F.col("day").isin(days))
                   .select("day", "band", "demands", "consistent", "mean_old_score")
                   .join(updated.select("day", "band"), ["day", "band"], "left_anti"))
            merged = old.unionByName(updated)
        else:
            merged = updated
        staging = f"{out_path}__staging/batch={batch_id}"
        merged.write.mode("overwrite").parquet(staging)
        conf = "spark.sql.sources.partitionOverwriteMode"
        prev = spark.conf.get(conf, "static")
        spark.conf.set(conf, "dynamic")
        try:
            spark.read.parquet(staging).write.mode("overwrite").partitionBy("day").parquet(out_path)
        finally:
            spark.conf.set(conf, prev)
        _delete_path(spark, staging)
    return handle


def run_daily_band_volume(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Process every available demand file, then return the volume table."""
    agg = daily_volume_stream_frame(stream_table(spark, data_dir, "recent_demands"))
    _run(agg.writeStream.outputMode("update").foreachBatch(_upsert_by_day(f"{out_dir}/table")),
         f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/table").select(
        F.col("day").cast("date"), "band", "demands", "consistent", "mean_old_score")


def daily_band_volume_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_daily_band_volume(spark, data_dir, out_dir or scratch_path(spark, "daily-band-volume"))


# ------------------------------------------------------------ demand banding
def band_demands(demands: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Rate demands on the fixed grid with overrides (works on a stream or a table)."""
    j = demands.join(probabilities, "contract_reference", "inner").where(F.col("predict_prob").isNotNull())
    rated = bands.rating_from_probability(F.col("predict_prob"))
    band = bands.policy_overrides(rated, F.col("is_rejected_by_uwrs"), F.col("business_provider_code"))
    return j.select("contract_reference", "application_date", "ingested_at",
                    F.col("predict_prob").alias("probability"),
                    bands.probability_to_score(F.col("predict_prob")).alias("score"),
                    band.alias("band"), bands.band_target_rate(band).alias("expected_rate"))


def latest_banded(rows: DataFrame) -> DataFrame:
    """One row per contract: its latest ingested banded row."""
    others = [c for c in rows.columns if c not in ("contract_reference", "ingested_at")]
    agg = rows.groupBy("contract_reference").agg(F.max(F.struct("ingested_at", *others)).alias("r"))
    return agg.select("contract_reference", "r.application_date", "r.ingested_at", "r.probability",
                      "r.score", "r.band", "r.expected_rate")


def run_demand_band(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    probabilities = current_version_scores(read_table(spark, data_dir, "model_scores"), "V6")
    banded = band_demands(stream_table(spark, data_dir, "recent_demands"), probabilities)
    _run(banded.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/rows"),
         f"{out_dir}/checkpoint")
    return latest_banded(spark.read.parquet(f"{out_dir}/rows"))


def demand_band_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_demand_band(spark, data_dir, out_dir or scratch_path(spark, "demand-band"))


# ------------------------------------------------------------ score monitor
def _append_new_runs(log_path: str):
    """foreachBatch handler: append score rows whose score_id is not yet in
    the log, partitioned by day; replaying a batch appends nothing."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["score_id"]).withColumn("day", utc_date(F.col("scored_at")))
        if _table_exists(spark, log_path):
            seen = spark.read.parquet(log_path).select("score_id")
            new = new.join(seen, "score_id", "left_anti")
        # rows of a day meet first, so a day gets a file for its size and not one from every task
        new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(log_path)
    return handle


def monitor_from_log(log: DataFrame, runoff_cutoff: float = 0.1) -> DataFrame:
    """Per day and version: rows, null rows, mean probability, run-off share
    and rows re-scored after an earlier run of the same pair."""
    first = log.groupBy("contract_reference", "model_version").agg(F.min("scored_at").alias("first_at"))
    j = log.join(first, ["contract_reference", "model_version"])
    p = F.col("predict_prob")
    agg = j.groupBy(F.col("day").cast("date").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(p.isNull()).alias("null_rows"),
        F.avg(p).alias("mean_prob"), F.count(p).alias("__scored"),
        F.count_if(p > runoff_cutoff).alias("__runoff"),
        F.count_if(F.col("scored_at") > F.col("first_at")).alias("rescored"))
    return agg.select("day", "model_version", "rows", "null_rows", "mean_prob",
                      F.when(F.col("__scored") > 0, F.col("__runoff") / F.col("__scored")).alias("runoff_share"),
                      "rescored")


def run_score_monitor(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    stream = stream_table(spark, data_dir, "model_scores")
    _run(stream.writeStream.foreachBatch(_append_new_runs(f"{out_dir}/log")), f"{out_dir}/checkpoint")
    return monitor_from_log(spark.read.parquet(f"{out_dir}/log"))


def score_monitor_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_score_monitor(spark, data_dir, out_dir or scratch_path(spark, "score-monitor"))
