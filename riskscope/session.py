"""Session helpers: the shared checkpoint folder and scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, so
    it must be storage every executor can reach.  The library never invents a
    machine-local default; callers (tests included) set it when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or stream")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage.

    Uses ``checkpoint()`` into the shared checkpoint folder, never storage
    local to an executor, so a lost executor does not lose the data.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_before_expansion(df: DataFrame) -> DataFrame:
    """Spread a small input over every core before a step that multiplies
    each row many times (pairs of columns, long form).

    Only an input with fewer partitions than the cluster has cores is
    redistributed (round robin); a large input already has many partitions
    and is passed through without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def spread_for_expansion(df: DataFrame, rows_per_input: int, rows_per_task: int = 2_000_000) -> DataFrame:
    """Partition the input of a step that turns each row into
    ``rows_per_input`` rows (or as much work) so every task gets about
    ``rows_per_task`` of them, and never fewer tasks than cores.

    A small input coming out of a shuffle is otherwise coalesced by adaptive
    execution into one partition, and the whole expansion would run in one
    task.  An explicit partition count is kept as it is by adaptive
    execution.  The input is persisted, as it is counted first."""
    from pyspark import StorageLevel
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(cores, -(-n * max(1, rows_per_input) // rows_per_task))
    return df.repartition(int(parts))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Length and modification time of every file under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return "missing"
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return ";".join(sorted(parts))
