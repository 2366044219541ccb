"""Contiguous, byte-balanced shards from global prefix sums.

Rows are put in order once.  Each partition's byte total gives the offset at
which it starts in the whole table, so every row's global byte position is its
offset plus a running sum inside its own partition.  Cutting those positions
at equal targets gives contiguous shards of near-equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.session import cut_lineage, shuffle_partitions

SHARDS = 40
#: Bytes counted for each document besides its text (id, length and framing).
ROW_BYTES = 16


def balanced_shards(rows: DataFrame, shards: int, size_col: str, order_cols: list[str]) -> DataFrame:
    """Deal ``rows`` into ``shards`` contiguous runs of near-equal total size.

    Rows are ordered by ``order_cols`` (nulls first); ties, repeated rows
    included, keep their input order, so even one key holding most rows is
    split.  A row lies in the shard that holds the middle of its byte range;
    a null size counts as zero.  Adds shard (0 to ``shards`` - 1) and slot
    (position in the shard, gapless from 0); input columns of these names are
    replaced.  An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    ties = F.monotonically_increasing_id()
    keyed = rows.select(F.struct(*kept).alias("row"), F.struct(*order_cols, ties.alias("_input")).alias("key"),
                        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"))
    # The ranges are drawn from a sample, so the split is written down before it is used twice.
    placed = cut_lineage(keyed.repartitionByRange(shuffle_partitions(rows.sparkSession), "key")
                         .withColumn("part", F.spark_partition_id()))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(whole).alias("all_bytes"))  # one row per partition

    inside = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    cut = placed.join(F.broadcast(offsets), "part").select(
        "row", (F.col("rows_before") + F.row_number().over(Window.partitionBy("part").orderBy("key"))).alias("position"),
        F.coalesce(F.least(F.floor(middle / F.col("all_bytes") * shards), F.lit(shards - 1)), F.lit(0))
        .cast("int").alias("shard"))
    first = cut.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return cut.join(F.broadcast(first), "shard").select(
        "row.*", "shard", (F.col("position") - F.col("first")).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N``, in slot order within files."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document: 40 shards of near-equal bytes in doc_id order.

    Only ids, sizes and checksums are shuffled; a null text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return balanced_shards(rows, SHARDS, "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
