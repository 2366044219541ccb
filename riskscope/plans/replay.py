"""Replay of the new score bands on recent demands, and its impact tables.

The replay set is the recent-demand population of one partner (the hot
partner holds a tenth of all demands; the filter is a predicate, not a
partition key, so it never concentrates work in one task) joined to each
contract's current new-model probability.  Every comparison table below is a
small aggregate of that set.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from ..sources.demands import REPLAY_POPULATION_COLUMNS, load_recent_demands
from ..sources.scores import load_current_probability
from ..sources.tables import read_table

REPLAY_LABELS = [*bands.ACCEPTED_BANDS[:7], bands.RUN_OFF, bands.UWR_REJECTION]
ACCEPTANCE_LABELS = ["PricingIneligibility", "BureauIneligibility", bands.UWR_REJECTION,
                     "Pre-accepted", "inconsistent"]
VERSIONS = ["V5", "V5_iso_risk", "V6"]


def replay_set(spark: SparkSession, data_dir: str, partner: str = "PTN07",
               excluded_product: str | None = "ConsumerCredit") -> DataFrame:
    """Recent demands of one partner with a current V6 probability and the
    three policy versions of their category (V5, V5_iso_risk, V6)."""
    rd = load_recent_demands(spark, data_dir).where(F.col("partner_code") == partner)
    if excluded_product is not None:
        rd = rd.where(~F.col("product_type").eqNullSafe(excluded_product))
    p = load_current_probability(spark, data_dir, "V6").where(F.col("predict_prob").isNotNull())
    rs = rd.join(p, "contract_reference", "inner")
    new = bands.policy_overrides(bands.rating_from_probability(F.col("predict_prob")),
                                 F.col("is_rejected_by_uwrs"), F.col("business_provider_code"))
    iso = bands.iso_risk_category(F.col("preapproval_score_value"), F.col("is_rejected_by_uwrs"))
    rs = rs.withColumn("new_category", new)
    return rs.withColumns({
        "V5": F.col("category_declared"),
        "V5_iso_risk": F.when(F.col("new_category") == bands.UWR_REJECTION,
                              F.lit(bands.UWR_REJECTION)).otherwise(iso),
        "V6": F.col("new_category"),
    })


def _label_grid(spark: SparkSession, left: str, right: str, labels: list[str]) -> DataFrame:
    """Every (left, right) label pair as one small local table."""
    return spark.createDataFrame([(a, b) for a in labels for b in labels],
                                 f"{left} string, {right} string")


HISTORY_CUTOFF = datetime(2023, 4, 1, tzinfo=timezone.utc)
HISTORY_ONLY, RECENT_ONLY = ["dn3_12"], ["ingested_at", "score_category_declared"]
DEMAND_COLUMNS = ["contract_reference", "application_date", "partner_code", "product_type", "business_provider_code", "bureau_rating",
                  "main_net_monthly_income", "mortgage_amount", "loan_amount", "personal_age", "prop_time_in_overdraft",
                  "verified_bank_code", "project_type_code", "marital_status_code"]


def demand_history_union(spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF) -> DataFrame:
    """Applications up to ``cutoff`` (included) and every delivered recent
    demand, matched by column name, with the contract's current new-model
    probability.  Nothing is de-duplicated; a column that one part lacks is null there."""
    history = read_table(spark, data_dir, "loan_applications").where(F.col("application_date") <= F.lit(cutoff))
    parts = [history.select(F.lit("history").alias("source"), *DEMAND_COLUMNS, *HISTORY_ONLY),
             read_table(spark, data_dir, "recent_demands").select(F.lit("recent").alias("source"), *DEMAND_COLUMNS, *RECENT_ONLY)]
    current = load_current_probability(spark, data_dir, "V6").select("contract_reference", F.col("predict_prob").alias("probability"))
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return rows.join(current, "contract_reference", "left").select("source", *DEMAND_COLUMNS, *HISTORY_ONLY, *RECENT_ONLY, "probability")


def write_demand_history(spark: SparkSession, data_dir: str, path: str) -> None:
    demand_history_union(spark, data_dir).write.mode("overwrite").partitionBy("source").parquet(path)


def recent_demands_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay population: one row per contract (latest ingestion), rating
    present, consistency flag and recoded old decisions."""
    return load_recent_demands(spark, data_dir).select(*REPLAY_POPULATION_COLUMNS)


def iso_risk_category_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-band recent demands by their old score on the iso-risk grid."""
    rd = load_recent_demands(spark, data_dir)
    return rd.select(
        "contract_reference", "preapproval_score_value",
        F.col("category_declared").alias("old_category"),
        bands.iso_risk_category(F.col("preapproval_score_value"),
                                F.col("is_rejected_by_uwrs")).alias("iso_risk_category"))


def category_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old-score range and mean new probability per old declared band."""
    rd = load_recent_demands(spark, data_dir)
    p = load_current_probability(spark, data_dir, "V6")
    j = rd.join(p, "contract_reference", "left").where(F.col("category_declared").isNotNull())
    return j.groupBy("category_declared").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("preapproval_score_value").alias("min_old_score"),
        F.max("preapproval_score_value").alias("max_old_score"),
        F.avg("predict_prob").alias("mean_new_prob"))


def band_migration_matrix(spark: SparkSession, data_dir: str, partner: str = "PTN07",
        excluded_product: str | None = "ConsumerCredit") -> DataFrame:
    """Row-normalised migration from the old declared category to the new one,
    over the full label grid (empty cells are 0)."""
    return band_migration_matrix_from_set(replay_set(spark, data_dir, partner, excluded_product))


def band_migration_matrix_from_set(rs: DataFrame) -> DataFrame:
    spark = rs.sparkSession
    kept = rs.where(F.col("category_declared").isin(*REPLAY_LABELS)
                    & F.col("new_category").isin(*REPLAY_LABELS))
    counts = kept.groupBy(F.col("category_declared").alias("old_category"),
                          F.col("new_category")).agg(F.count(F.lit(1)).alias("rows"))
    grid = _label_grid(spark, "old_category", "new_category", REPLAY_LABELS)
    m = (grid.join(F.broadcast(counts), ["old_category", "new_category"], "left")
         .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")))
    totals = m.groupBy("old_category").agg(F.sum("rows").alias("__t"))
    m = m.join(totals, "old_category")
    return m.select("old_category", "new_category", "rows",
                    F.when(F.col("__t") > 0, F.col("rows") / F.col("__t"))
                    .otherwise(F.lit(0.0)).alias("share"))


def _acceptance_recode(col):
    return (F.when(col.isin(*bands.ACCEPTED_BANDS[1:7]), F.lit("Pre-accepted"))
            .when(col == bands.RUN_OFF, F.lit("PricingIneligibility")).otherwise(col))


def acceptance_migration(spark: SparkSession, data_dir: str, partner: str = "PTN07",
        excluded_product: str | None = "ConsumerCredit") -> DataFrame:
    """Five-by-five migration between acceptance outcomes, counts and shares of all kept rows."""
    return acceptance_migration_from_set(replay_set(spark, data_dir, partner, excluded_product))


def acceptance_migration_from_set(rs: DataFrame) -> DataFrame:
    spark = rs.sparkSession
    old = _acceptance_recode(F.col("category_detailed"))
    new = F.when(F.col("is_consistent") == "inconsistent", F.lit("inconsistent")).otherwise(
        _acceptance_recode(F.col("new_category")))
    kept = (rs.select(old.alias("old_outcome"), new.alias("new_outcome"))
            .where(F.col("old_outcome").isin(*ACCEPTANCE_LABELS)
                   & F.col("new_outcome").isin(*ACCEPTANCE_LABELS)))
    counts = kept.groupBy("old_outcome", "new_outcome").agg(F.count(F.lit(1)).alias("rows"))
    grid = _label_grid(spark, "old_outcome", "new_outcome", ACCEPTANCE_LABELS)
    m = (grid.join(F.broadcast(counts), ["old_outcome", "new_outcome"], "left")
         .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")))
    total = m.agg(F.sum("rows").alias("__t"))
    m = m.crossJoin(F.broadcast(total))
    return m.select("old_outcome", "new_outcome", "rows",
                    F.when(F.col("__t") > 0, F.col("rows") / F.col("__t"))
                    .otherwise(F.lit(0.0)).alias("share"))


def versions_long(rs: DataFrame) -> DataFrame:
    """One row per replay row and policy version: (version, category)."""
    return rs.unpivot(["contract_reference"], VERSIONS, "version", "category")


def band_share_comparison(spark: SparkSession, data_dir: str, partner: str = "PTN07",
        excluded_product: str | None = "ConsumerCredit") -> DataFrame:
    """Percentage of the replay set in each category, per policy version."""
    return band_share_comparison_from_set(replay_set(spark, data_dir, partner, excluded_product))


def band_share_comparison_from_set(rs: DataFrame) -> DataFrame:
    spark = rs.sparkSession
    long = versions_long(rs)
    counts = (long.where(F.col("category").isNotNull())
              .groupBy("version", "category").agg(F.count(F.lit(1)).alias("rows")))
    totals = counts.groupBy("version").agg(F.sum("rows").alias("__t"))
    return (counts.join(totals, "version")
            .select("version", "category", "rows", (100.0 * F.col("rows") / F.col("__t")).alias("pct")))


def band_volume_pivot(spark: SparkSession, data_dir: str, partner: str = "PTN07",
        excluded_product: str | None = "ConsumerCredit") -> DataFrame:
    """Counts per category with one column per policy version, zero-filled."""
    return band_volume_pivot_from_set(replay_set(spark, data_dir, partner, excluded_product))


def band_volume_pivot_from_set(rs: DataFrame) -> DataFrame:
    spark = rs.sparkSession
    long = versions_long(rs)
    piv = (long.where(F.col("category").isNotNull())
           .groupBy("category").pivot("version", VERSIONS).agg(F.count(F.lit(1))))
    return piv.select("category", *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v.lower())
                                    for v in VERSIONS])


def band_range_volumes(spark: SparkSession, data_dir: str, partner: str = "PTN07",
                       excluded_product: str | None = "ConsumerCredit",
                       band_order: list[str] | None = None,
                       terminal: list[str] | None = None) -> DataFrame:
    """Volume per version of every contiguous run of accepted bands (i < j in
    ``band_order``), then one row per terminal category."""
    return band_range_volumes_from_pivot(
        band_volume_pivot(spark, data_dir, partner, excluded_product), band_order, terminal)


def band_range_volumes_from_pivot(piv: DataFrame, band_order: list[str] | None = None,
                                  terminal: list[str] | None = None) -> DataFrame:
    spark = piv.sparkSession
    order = band_order or list(bands.ACCEPTED_BANDS)
    terminal = terminal or [bands.RUN_OFF, bands.UWR_REJECTION]
    ranges = [(f"{order[i]}-{order[j]}", k, b)
              for k, (i, j) in enumerate((i, j) for i in range(len(order)) for j in range(i + 1, len(order)))
              for b in order[i:j + 1]]
    ranges += [(t, len(ranges) + n, t) for n, t in enumerate(terminal)]
    members = spark.createDataFrame(ranges, "range_label string, range_order int, category string")
    cols = ["v5", "v5_iso_risk", "v6"]
    j = members.join(F.broadcast(piv), "category", "left")
    out = j.groupBy("range_label", "range_order").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return out.orderBy("range_order").select("range_label", *cols)


def eligibility_waterfall(spark: SparkSession, data_dir: str, partner: str = "PTN07",
        excluded_product: str | None = "ConsumerCredit") -> DataFrame:
    """Old eligible volume, the three deductions, the net and the new eligible count."""
    return eligibility_waterfall_from_set(replay_set(spark, data_dir, partner, excluded_product))


def eligibility_waterfall_from_set(rs: DataFrame) -> DataFrame:
    spark = rs.sparkSession
    eligible = [*bands.ACCEPTED_BANDS[:7], bands.UWR_REJECTION]
    old_e = F.col("category_detailed").isin(*eligible)
    iso_e = F.col("V5_iso_risk").isin(*eligible)
    agg = rs.agg(
        F.count_if(old_e).alias("v5_eligible"),
        (-F.count_if(F.col("V5_iso_risk") == bands.UWR_REJECTION)).alias("new_uwrs"),
        (-(F.count_if(old_e) - F.count_if(iso_e))).alias("v5_new_score_bands"),
        (-F.count_if(old_e & (F.col("is_consistent") == "inconsistent"))).alias("inconsistent"),
        F.count_if(F.col("new_category").isin(*bands.ACCEPTED_BANDS[:7])).alias("v6_eligible"))
    net = reduce(lambda a, b: a + b, [F.col(c) for c in
                                      ["v5_eligible", "new_uwrs", "v5_new_score_bands", "inconsistent"]])
    return agg.select(*[F.col(c).cast("long") for c in
                        ["v5_eligible", "new_uwrs", "v5_new_score_bands", "inconsistent"]],
                      net.cast("long").alias("net"), F.col("v6_eligible").cast("long"))


def eligible_volume_delta(spark: SparkSession, data_dir: str, partner: str = "PTN07",
        excluded_product: str | None = "ConsumerCredit") -> DataFrame:
    """Rows not run off under the new policy less the same under iso-risk."""
    return eligible_volume_delta_from_set(replay_set(spark, data_dir, partner, excluded_product))


def eligible_volume_delta_from_set(rs: DataFrame) -> DataFrame:
    spark = rs.sparkSession
    agg = rs.agg(
        F.count_if(~F.col("V6").eqNullSafe(bands.RUN_OFF)).cast("long").alias("v6_not_runoff"),
        F.count_if(~F.col("V5_iso_risk").eqNullSafe(bands.RUN_OFF)).cast("long").alias("iso_not_runoff"))
    return agg.withColumn("delta", F.col("v6_not_runoff") - F.col("iso_not_runoff"))


# DuckDB statement of the replay set (one partner, current V6 probability),
# shared by the oracles of the impact tables below.
REPLAY_SET_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_reference ORDER BY ingested_at DESC) rn
    FROM recent_demands) WHERE rn = 1 AND bureau_rating IS NOT NULL),
ing AS (
  SELECT *,
    CASE WHEN preapproval_reason = 'RejectionIneligibility' THEN 'uwr_rejection'
         WHEN preapproval_reason IN ('PricingIneligibility', 'BureauIneligibility') THEN 'Run-off'
         WHEN score_category_declared = 'REJECTED' THEN 'Run-off'
         WHEN score_category_declared = 'Uncategorized' THEN 'uwr_rejection'
         ELSE score_category_declared END AS category_declared
  FROM latest),
cur AS (
  SELECT contract_reference, predict_prob FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_reference ORDER BY scored_at DESC, score_id DESC) rn
    FROM model_scores WHERE model_version = 'V6') WHERE rn = 1 AND predict_prob IS NOT NULL),
rated AS (
  SELECT i.*, c.predict_prob,
    CASE WHEN c.predict_prob <= 0.01 THEN 'A1' WHEN c.predict_prob <= 0.02 THEN 'A2'
         WHEN c.predict_prob <= 0.03 THEN 'A3' WHEN c.predict_prob <= 0.04 THEN 'A4'
         WHEN c.predict_prob <= 0.05 THEN 'A5' WHEN c.predict_prob <= 0.0667 THEN 'A6'
         WHEN c.predict_prob <= 0.0833 THEN 'A7' WHEN c.predict_prob <= 0.1 THEN 'A8'
         ELSE 'Run-off' END AS r0
  FROM ing i JOIN cur c USING (contract_reference)
  WHERE i.partner_code = 'PTN07' AND i.product_type <> 'ConsumerCredit'),
o1 AS (SELECT *, CASE WHEN r0 = 'A8' THEN 'Run-off' ELSE r0 END AS r1 FROM rated),
o2 AS (SELECT *, CASE WHEN is_rejected_by_uwrs = 'uwr_rejection' THEN 'uwr_rejection' ELSE r1 END AS r2 FROM o1),
rs AS (
  SELECT *,
    CASE WHEN business_provider_code = 'BP_LOWCOST' AND r2 IN ('A6', 'A7') THEN 'uwr_rejection' ELSE r2 END
      AS new_category,
    CASE WHEN is_rejected_by_uwrs = 'uwr_rejection' THEN 'uwr_rejection'
         WHEN preapproval_score_value > 8876 AND preapproval_score_value < 9248 THEN 'A3'
         WHEN preapproval_score_value > 8516 AND preapproval_score_value < 8875 THEN 'A6'
         WHEN preapproval_score_value > 8169 AND preapproval_score_value < 8515 THEN 'A7'
         WHEN preapproval_score_value IS NULL OR preapproval_score_value <= 8169 THEN 'Run-off'
         ELSE 'problem' END AS iso
  FROM o2),
replay AS (
  SELECT *, CASE WHEN new_category = 'uwr_rejection' THEN 'uwr_rejection' ELSE iso END AS v5_iso_risk
  FROM rs)
"""

# DuckDB statement of band_volume_pivot.
BAND_VOLUME_PIVOT_SQL = REPLAY_SET_SQL + """,
long AS (
  SELECT category_declared AS category, 'v5' AS version FROM replay
  UNION ALL SELECT v5_iso_risk, 'v5_iso_risk' FROM replay
  UNION ALL SELECT new_category, 'v6' FROM replay)
SELECT category, count(*) FILTER (WHERE version = 'v5') AS v5,
       count(*) FILTER (WHERE version = 'v5_iso_risk') AS v5_iso_risk,
       count(*) FILTER (WHERE version = 'v6') AS v6
FROM long WHERE category IS NOT NULL GROUP BY category
"""

# DuckDB statement of band_share_comparison.
BAND_SHARE_COMPARISON_SQL = REPLAY_SET_SQL + """,
long AS (
  SELECT 'V5' AS version, category_declared AS category FROM replay
  UNION ALL SELECT 'V5_iso_risk', v5_iso_risk FROM replay
  UNION ALL SELECT 'V6', new_category FROM replay)
SELECT version, category, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY version) AS pct
FROM long WHERE category IS NOT NULL GROUP BY version, category
"""

# DuckDB statement of acceptance_migration.
ACCEPTANCE_MIGRATION_SQL = REPLAY_SET_SQL + """,
det AS (
  SELECT *, CASE WHEN d0 = 'REJECTED' THEN 'Run-off' WHEN d0 = 'Uncategorized' THEN 'uwr_rejection'
                 ELSE d0 END AS detailed
  FROM (SELECT *, CASE WHEN preapproval_reason IN ('RejectionIneligibility', 'PricingIneligibility',
                                                   'BureauIneligibility') THEN preapproval_reason
                       ELSE score_category_declared END AS d0 FROM replay)),
outcomes AS (
  SELECT
    CASE WHEN detailed IN ('A2', 'A3', 'A4', 'A5', 'A6', 'A7') THEN 'Pre-accepted'
         WHEN detailed = 'Run-off' THEN 'PricingIneligibility' ELSE detailed END AS o,
    CASE WHEN NOT coalesce(normalized_consistency_score = 10000, false) THEN 'inconsistent'
         WHEN new_category IN ('A2', 'A3', 'A4', 'A5', 'A6', 'A7') THEN 'Pre-accepted'
         WHEN new_category = 'Run-off' THEN 'PricingIneligibility' ELSE new_category END AS n
  FROM det),
labels AS (SELECT unnest(['PricingIneligibility', 'BureauIneligibility', 'uwr_rejection', 'Pre-accepted',
                          'inconsistent']) AS l),
kept AS (SELECT o, n FROM outcomes WHERE o IN (SELECT l FROM labels) AND n IN (SELECT l FROM labels)),
grid AS (
  SELECT a.l AS old_outcome, b.l AS new_outcome,
         (SELECT count(*) FROM kept WHERE o = a.l AND n = b.l) AS rows
  FROM labels a, labels b)
SELECT old_outcome, new_outcome, rows,
       CASE WHEN sum(rows) OVER () > 0 THEN rows / sum(rows) OVER () ELSE 0.0 END AS share
FROM grid
"""

# DuckDB statement of band_migration_matrix.
BAND_MIGRATION_MATRIX_SQL = REPLAY_SET_SQL + """,
labels AS (SELECT unnest(['A1','A2','A3','A4','A5','A6','A7','Run-off','uwr_rejection']) AS l),
kept AS (
  SELECT category_declared AS o, new_category AS n FROM replay
  WHERE category_declared IN (SELECT l FROM labels) AND new_category IN (SELECT l FROM labels)),
grid AS (
  SELECT a.l AS old_category, b.l AS new_category,
         (SELECT count(*) FROM kept WHERE o = a.l AND n = b.l) AS rows
  FROM labels a, labels b)
SELECT old_category, new_category, rows,
       CASE WHEN sum(rows) OVER (PARTITION BY old_category) > 0
            THEN rows / sum(rows) OVER (PARTITION BY old_category) ELSE 0.0 END AS share
FROM grid
"""

# DuckDB statement of eligible_volume_delta.
ELIGIBLE_VOLUME_DELTA_SQL = REPLAY_SET_SQL + """
SELECT count(*) FILTER (WHERE new_category IS DISTINCT FROM 'Run-off') AS v6_not_runoff,
       count(*) FILTER (WHERE v5_iso_risk IS DISTINCT FROM 'Run-off') AS iso_not_runoff,
       count(*) FILTER (WHERE new_category IS DISTINCT FROM 'Run-off')
         - count(*) FILTER (WHERE v5_iso_risk IS DISTINCT FROM 'Run-off') AS delta
FROM replay
"""

# Old applications and all recent demands, one row for each row of either table.
DEMAND_HISTORY_UNION_SQL = """
WITH current AS (
  SELECT contract_reference, predict_prob AS probability FROM model_scores WHERE model_version = 'V6'
  QUALIFY row_number() OVER (PARTITION BY contract_reference ORDER BY scored_at DESC, score_id DESC) = 1),
demands AS (
  SELECT 'history' AS source, contract_reference, application_date, partner_code, product_type, business_provider_code, bureau_rating,
       main_net_monthly_income, mortgage_amount, loan_amount, personal_age, prop_time_in_overdraft,
       verified_bank_code, project_type_code, marital_status_code,
       dn3_12, NULL AS ingested_at, NULL AS score_category_declared
  FROM loan_applications WHERE application_date <= TIMESTAMPTZ '2023-04-01 00:00:00+00'
  UNION ALL
  SELECT 'recent', contract_reference, application_date, partner_code, product_type, business_provider_code, bureau_rating,
       main_net_monthly_income, mortgage_amount, loan_amount, personal_age, prop_time_in_overdraft,
       verified_bank_code, project_type_code, marital_status_code,
       NULL, ingested_at, score_category_declared
  FROM recent_demands)
SELECT demands.*, probability FROM demands LEFT JOIN current USING (contract_reference)
"""
