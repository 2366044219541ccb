"""Removal of lines that repeat across many documents.

Long lines are exploded, normalised and hashed; the documents of each hash are
counted over the whole table.  Lines found in too many documents stay only in
one of them, and documents are put together again from the lines that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.session import cut_lineage

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for a missing document id, so that such rows are compared as one document.
_NO_ID = -(2**63)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    key = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(key) == F.length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, _UPPER, _LOWER))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with lines that many documents share kept in one document only.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` different documents is dropped everywhere but in
    the largest ``id_col`` holding it.  ``id_col`` is a whole number; rows with
    equal ids count as one document, as do all rows without an id.  A null or
    empty text is one empty line and comes back as an empty text.  Adds
    n_lines (before dropping) and n_dropped, replacing columns of these names;
    other columns and repeated rows pass through.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*kept).alias("row"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("content", F.xxhash64("text"))

    # Written down, as hashing every line is most of the work and the hashes are needed twice.
    lines = rows.select("id", "content", F.posexplode(F.split("text", "\n")).alias("position", "line")) \
        .where(F.length("line") >= min_chars).withColumn("key", line_key(F.col("line"))) \
        .where(F.length("key") >= min_chars) \
        .select("id", "content", "position",
                F.struct(F.xxhash64("key"), F.xxhash64(F.lit(1), "key")).alias("hash"))  # 128 bits
    lines = cut_lineage(lines)
    shared = lines.groupBy("hash").agg(F.countDistinct("id").alias("documents"), F.max("id").alias("keeper")) \
        .where(F.col("documents") >= min_documents).select("hash", "keeper")
    dropped = lines.join(shared, "hash").where(F.col("id") != F.col("keeper")) \
        .groupBy("id", "content").agg(F.collect_set("position").alias("gone"))  # at most one document's lines

    every = F.split("text", "\n")
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(every, lambda line, i: ~F.array_contains("gone", i)), "\n"))
    return rows.join(dropped, ["id", "content"], "left").select(
        *[left.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept],
        F.size(every).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
