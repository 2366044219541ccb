"""Lead table preparation: typed ingest, labelled population and seeded splits.

Splits and samples are decided by a seeded hash of ``lead_id`` and ranks
computed from exact distributed running counts, so they are repeatable
whatever the partitioning and never depend on ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import trim_blanks
from ..functions.sampling import uniform
from ..operators.ordered import running_totals
from ..sources.tables import LEAD_AREA_FIGURES, LEAD_FLAGS, read_table

DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
QUARANTINE_REASON = "opening_hours_not_numeric"
TARGET = "b_purchased"
AREA = [c for c, _ in LEAD_AREA_FIGURES]
# Model features: every column but the key, the contact flag and the target.
FEATURES = [*LEAD_FLAGS, "q_opening_days", "q_opening_hours", *AREA]
# Numeric features that are standardised (the flags are left as they are).
STANDARDIZED = ["q_opening_days", "q_opening_hours", *AREA]


def check_column_names(df: DataFrame) -> None:
    """Raise if two columns differ only by case."""
    seen: dict[str, str] = {}
    for c in df.columns:
        k = c.lower()
        if k in seen:
            raise ValueError(f"columns {seen[k]!r} and {c!r} differ only by case")
        seen[k] = c


def hours_is_valid(col) -> F.Column:
    return col.isNull() | trim_blanks(col).rlike(DECIMAL_NUMBER)


def parse_hours(col) -> F.Column:
    """Opening hours as a double; text that is not a decimal number is null."""
    t = trim_blanks(col)
    return F.when(t.rlike(DECIMAL_NUMBER), t.cast("double"))


def ingest_leads(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed distinct valid leads, quarantined distinct rows with a reason)."""
    check_column_names(raw)
    distinct = raw.dropDuplicates()
    ok = hours_is_valid(F.col("q_opening_hours"))
    valid = distinct.where(ok).withColumn("q_opening_hours", parse_hours(F.col("q_opening_hours")))
    quarantine = distinct.where(~ok).withColumn("reason", F.lit(QUARANTINE_REASON))
    return valid.select(*raw.columns), quarantine


def distinct_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lead with opening hours parsed (non-numeric text is null)."""
    raw = read_table(spark, data_dir, "leads")
    return raw.dropDuplicates().withColumn("q_opening_hours", parse_hours(F.col("q_opening_hours")))


def labelled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacted leads with a known purchase outcome."""
    return (distinct_leads(spark, data_dir)
            .where((F.col("b_was_contacted") == 1) & F.col(TARGET).isNotNull())
            .withColumn(TARGET, F.col(TARGET).cast("int")))


def ranked(df: DataFrame, group_cols: list[str], key: str, seed) -> DataFrame:
    """Add ``rank`` (1-based, by seeded hash then key) within each group and
    the group size ``group_rows``.  Exact, and never one task per group."""
    work = df.withColumn("__u", uniform(seed, F.col(key))).withColumn("__one", F.lit(1))
    r = running_totals(work, group_cols, "__u", ["__one"], tie_cols=[key])
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("group_rows"))
    r = r.withColumnRenamed("cum___one", "rank").drop("__u", "__one")
    return r.join(F.broadcast(sizes), group_cols) if group_cols else r.crossJoin(F.broadcast(sizes))


def stratified_parts(df: DataFrame, class_col: str, key: str, seed, test_share: float) -> DataFrame:
    """Add ``part`` 'train' / 'test': per class, the first round(share * n)
    rows by seeded rank are test, so each class keeps its share."""
    r = ranked(df, [class_col], key, f"{seed}:test")
    n_test = F.round(F.col("group_rows") * F.lit(test_share))
    return r.withColumn("part", F.when(F.col("rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("rank", "group_rows")


def stratified_sample(df: DataFrame, class_col: str, key: str, seed, share: float) -> DataFrame:
    """Per class, the first round(share * n) rows by seeded rank."""
    r = ranked(df, [class_col], key, f"{seed}:sample")
    return r.where(F.col("rank") <= F.round(F.col("group_rows") * F.lit(share))).drop("rank", "group_rows")


def fold_assign(df: DataFrame, key: str, k: int = 3, seed=42) -> DataFrame:
    """Shuffled, unstratified folds 0..k-1 whose sizes differ by at most one."""
    r = ranked(df, [], key, f"{seed}:fold")
    return r.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank", "group_rows")


def model_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Labelled leads with the 80/20 stratified ``part`` used by the model search."""
    return stratified_parts(labelled_leads(spark, data_dir), TARGET, "lead_id", seed, test_share)
