"""Intermediate tables of the corpus operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskscope.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once, written as Parquet and read again.

    Lost executors don't lose it.  Unlike a checkpoint, it has a known size, so
    Spark joins small tables without a shuffle and reads small files together.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
