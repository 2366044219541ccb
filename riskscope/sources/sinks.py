"""Report sinks: CSV with header, one JSON document per split, dated partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .tables import EXTRACT_FORMAT


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report table as CSV with a header, replacing earlier output.

    Reports are small aggregated tables, so ``single_file`` coalesces them to
    one file; leave it off for row-level outputs.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_extract(df: DataFrame, path: str) -> None:
    """Write rows as headed CSV files into a new folder, one file per partition.

    ``tables.read_extract`` gives the same rows back."""
    df.write.options(**EXTRACT_FORMAT).csv(path)


def write_dated_partition(df: DataFrame, path: str, date_col: str = "run_date",
                          fmt: str = "parquet") -> None:
    """Replace only the partitions of ``date_col`` present in ``df``.

    Dynamic partition overwrite leaves every other run date untouched, and a
    rerun of a day writes the same partition again.
    """
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writer = df.write.mode("overwrite").partitionBy(date_col)
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.format(fmt).save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
