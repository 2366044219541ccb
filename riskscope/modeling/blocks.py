"""Training rows as numpy blocks, for fits that read them again and again.

A fit asks for sums over all rows (histograms, gradients) and updates what it
keeps beside each row (running margins).  ``Spread`` does both as Spark jobs
over the blocks of all partitions; ``Held`` does the same within one task,
for rows that fit in a single block.  A fit can't tell them apart.
"""

from __future__ import annotations

import gc
import operator
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

#: Updates of spread blocks between two checkpoints.
CHECKPOINT_EVERY = 40


@dataclass(frozen=True)
class Block:
    ids: np.ndarray      # row keys, from which samples are drawn
    y: np.ndarray        # 0 or 1
    weight: np.ndarray   # 0 for rows that the fit must not learn from
    x: np.ndarray        # rows by features
    state: np.ndarray | None = None

    @staticmethod
    def of(table: pa.Table | pa.RecordBatch) -> "Block":
        """From columns id, y, weight and x."""
        ids, y, weight = (table.column(c).to_numpy() if isinstance(table, pa.Table) else
                          table.column(c).to_numpy(zero_copy_only=False) for c in ("id", "y", "weight"))
        lists = table.column("x")
        flat = lists.combine_chunks().flatten() if isinstance(lists, pa.ChunkedArray) else lists.flatten()
        x = flat.to_numpy(zero_copy_only=False).reshape(len(y), -1) if len(y) else np.zeros((0, 0))
        return Block(ids.astype("int64").view("uint64"), y.astype(float), weight.astype(float), x)

    def holding(self, state: np.ndarray) -> "Block":
        return replace(self, state=state)

    def parts(self) -> tuple:
        return self.ids, self.y, self.weight, self.x, self.state


class Held:
    """One block in the memory of the task that fits."""

    def __init__(self, block: Block):
        self.block = block

    def derived(self, step: Callable[[Block], Block]) -> "Held":
        """The same rows in another form; these blocks stay as they are."""
        return Held(step(self.block))

    def total(self, step: Callable[[Block], np.ndarray]) -> np.ndarray:
        return step(self.block)

    def update(self, step: Callable[[Block], Block]) -> None:
        self.block = step(self.block)

    def release(self) -> None:
        """Nothing to free: the block goes with its task."""


def _applied(step: Callable, parts: tuple):
    """``step`` of the block in a worker process of Spark.

    A worker collects garbage after each task.  That takes longer than a short
    task if it looks through all loaded libraries, so those are set aside."""
    if not gc.get_freeze_count():
        gc.freeze()
    return step(Block(*parts))


class Spread:
    """Blocks of many partitions, read by Spark jobs that the driver starts.

    A fit may start a thousand short jobs, so the rows are dealt to no more
    ``partitions`` than their number asks for, and each partition is one block."""

    def __init__(self, rows: DataFrame, partitions: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = [batch for batch in batches if batch.num_rows]
            if filled:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, filled[0].schema) as writer:
                    for batch in filled:
                        writer.write_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])

        self._partitions = partitions
        packed = rows.select("id", "y", "weight", "x").repartition(partitions).mapInArrow(pack, "block binary").rdd
        self._rdd: RDD = packed.map(lambda r: Block.of(pa.ipc.open_stream(bytes(r[0])).read_all()).parts()).persist(
            StorageLevel.MEMORY_AND_DISK)
        self._last: RDD | None = None
        self._updates = 0

    def derived(self, step: Callable[[Block], Block]) -> "Spread":
        """The same rows in another form; these blocks stay as they are."""
        other = copy(self)
        other._rdd = self._rdd.map(lambda parts: _applied(step, parts).parts()).persist(StorageLevel.MEMORY_AND_DISK)
        other._last, other._updates = None, 0
        return other

    def total(self, step: Callable[[Block], np.ndarray]) -> np.ndarray:
        # few sums go straight to the driver, many are added up on the way
        found = self._rdd.map(lambda parts: _applied(step, parts)).treeReduce(operator.add, 1 if self._partitions <= 32 else 2)
        if self._last is not None:  # the newer blocks are stored by now
            self._last.unpersist()
            self._last = None
        return found

    def release(self) -> None:
        """Free the storage of these blocks, which aren't read again."""
        for rdd in (self._rdd, self._last):
            if rdd is not None:
                rdd.unpersist()

    def update(self, step: Callable[[Block], Block]) -> None:
        self._updates += 1
        newer = self._rdd.map(lambda parts: _applied(step, parts).parts()).persist(StorageLevel.MEMORY_AND_DISK)
        if self._updates % CHECKPOINT_EVERY == 0:
            newer.checkpoint()
            newer.count()
        self._last, self._rdd = self._rdd, newer


def uniform(ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A repeatable number in [0, 1) for every id (rows) and salt (columns), whatever the partitions."""
    z = ids[:, None] + (salts.astype("uint64") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)  # splitmix64
    z = (z ^ z >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ z >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (z ^ z >> np.uint64(31)) / 2.0 ** 64
