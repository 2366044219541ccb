"""The score monitor's run log."""

import glob
from datetime import datetime, timedelta

from riskscope.streaming import jobs


def test_a_day_of_scores_lies_in_one_file_when_small(spark, tmp_path):
    rows = [(i, f"c{i % 30}", "V6", datetime(2024, 1, 1, 12) + timedelta(days=i % 5), 0.05) for i in range(400)]
    batch = spark.createDataFrame(rows, "score_id long, contract_reference string, model_version string, scored_at timestamp, "
                                        "predict_prob double").repartition(6)
    append = jobs._append_new_runs(f"{tmp_path}/log")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")  # as with partitions too large to be merged
    try:
        for turn in range(2):  # a repeated batch adds nothing
            append(batch, turn)
    finally:
        spark.conf.unset(merged)
    log = spark.read.parquet(f"{tmp_path}/log")
    assert log.count() == 400
    assert [len(glob.glob(f"{day}/*.parquet")) for day in glob.glob(f"{tmp_path}/log/day=*")] == [1] * 5
