"""The store of current scores: batches in any order, repeated or cut off half-way."""

import os

import pytest
from pyspark.sql import functions as F
from riskscope.sources import scores as store
from riskscope.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(autouse=True)
def few_buckets(monkeypatch):
    monkeypatch.setattr(store, "STORE_BUCKETS", 6)


def test_stopped_merge_is_made_good_by_the_next(spark, sf0001, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    log = read_table(spark, sf0001, "model_scores")
    first, second = log.where("score_id % 2 = 0"), log.where("score_id % 2 = 1")
    before = rows(store.merge_score_batch(spark, first, path))

    def stop(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "current_scores", stop)  # the batch is in the run log, the scores are not merged yet
        with pytest.raises(RuntimeError, match="stopped"):
            store.merge_score_batch(spark, second, path)
    assert rows(store.read_score_store(spark, path)) == before
    assert rows(store.merge_score_batch(spark, second, path)) == rows(store.current_scores(log))


def test_only_touched_buckets_are_written(spark, sf0001, tmp_path):
    path = str(tmp_path / "store")
    log = read_table(spark, sf0001, "model_scores")
    store.merge_score_batch(spark, log, path)

    def files():
        return {d: sorted(os.listdir(f"{path}/current/{d}")) for d in os.listdir(f"{path}/current") if d.startswith("bucket=")}

    before = files()
    contract = log.agg(F.min("contract_reference")).first()[0]
    later = log.where(F.col("contract_reference") == contract).withColumns({
        "score_id": F.col("score_id") + 10**9, "scored_at": F.expr("scored_at + INTERVAL 1 DAY"), "predict_prob": F.lit(0.5)})
    table = store.merge_score_batch(spark, later, path)
    assert {r["predict_prob"] for r in table.where(F.col("contract_reference") == contract).collect()} == {0.5}
    assert sum(before[d] != now for d, now in files().items()) == 1
    assert rows(store.merge_score_batch(spark, log.limit(0), path)) == rows(table)


def test_empty_store(spark, sf0001, tmp_path):
    assert store.merge_score_batch(spark, read_table(spark, sf0001, "model_scores").limit(0), str(tmp_path / "new")).count() == 0
