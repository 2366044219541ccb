"""Recent demands: de-duplication, consistency flag and decision recodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from .tables import RECENT_DEMANDS, read_table

REPLAY_POPULATION_COLUMNS = [
    "contract_reference", "application_date", "ingested_at", "partner_code",
    "product_type", "business_provider_code", "bureau_rating", "is_consistent",
    "is_homeowner", "category_detailed", "category_declared",
    "preapproval_score_value", "is_rejected_by_uwrs",
]


def latest_per_contract(raw: DataFrame) -> DataFrame:
    """One row per contract: the one with the latest ``ingested_at``.

    Rows equal in (contract, ingested_at) are identical copies, so the pick
    is deterministic; a keyed aggregation, not a sort of the whole table.
    """
    others = [c for c in raw.columns if c not in ("contract_reference", "ingested_at")]
    agg = raw.groupBy("contract_reference").agg(
        F.max(F.struct("ingested_at", *others)).alias("r"))
    return agg.select("contract_reference", *[F.col(f"r.{c}").alias(c)
                                              for c in ["ingested_at", *others]])


def ingest_recent_demands(raw: DataFrame) -> DataFrame:
    """Replay population: latest row per contract, bureau rating present,
    consistency flag, homeowner flag and the two recoded old categories.
    All input columns are kept."""
    latest = latest_per_contract(raw).where(F.col("bureau_rating").isNotNull())
    reason, declared = F.col("preapproval_reason"), F.col("score_category_declared")
    return latest.select(
        *[F.col(c) for c in raw.columns],
        bands.consistency_flag(F.col("normalized_consistency_score")).alias("is_consistent"),
        F.col("declared_housing_code").startswith("HOME_OWNERSHIP_").alias("is_homeowner"),
        bands.category_detailed(reason, declared).alias("category_detailed"),
        bands.category_declared(reason, declared).alias("category_declared"),
    )


def load_recent_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_recent_demands(read_table(spark, data_dir, "recent_demands"))


def write_replay_population(df: DataFrame, path: str) -> None:
    """Publish the replay population, replacing an earlier one."""
    df.select(*REPLAY_POPULATION_COLUMNS).write.mode("overwrite").parquet(path)


__all__ = ["RECENT_DEMANDS", "ingest_recent_demands", "latest_per_contract",
           "load_recent_demands", "write_replay_population"]
