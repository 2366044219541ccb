"""Drift importance of a fitted forest.

Both populations are routed through every tree in one pass; each batch of rows
sends on only how many of them reach each node.  Per split node, with s1, s2
the shares of each population reaching it and l1, l2 the shares going left,
node drift = |l1/s1 - l2/s2| * (s1 + s2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .trees import Trees


def _reached(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Rows that pass or end at each node, tree by node."""
    tree_count, nodes = trees.feature.shape
    ends = np.concatenate([trees.leaves(x[i:i + 2048]) for i in range(0, len(x), 2048)])
    counts = np.bincount((np.arange(tree_count) * nodes + ends).ravel(), minlength=tree_count * nodes).reshape(tree_count, nodes)
    for node in range(nodes - 1, 0, -1):
        counts[:, (node - 1) // 2] += counts[:, node]
    return counts


def node_flows(trees: Trees, rows: DataFrame, features_col: str, pop_col: str) -> DataFrame:
    """(pop, tree, node, n): rows of each population (1 or 2) reaching every node that any row reaches."""

    def flow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pops, x = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            for pop in np.unique(pops):
                counts = _reached(trees, x[pops == pop])
                tree, node = np.nonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(tree), pop), pa.int32()), pa.array(tree), pa.array(node), pa.array(counts[tree, node])],
                    ["pop", "tree", "node", "n"])

    flows = rows.select(F.col(pop_col).cast("int").alias("pop"), features_col).mapInArrow(flow, "pop int, tree long, node long, n long")
    return flows.groupBy("pop", "tree", "node").agg(F.sum("n").alias("n"))


def drift_importance(trees: Trees, flows: DataFrame, names: list[str]) -> DataFrame:
    """(feature, drift_importance): node drifts summed by split feature, per tree.  ``flows`` is as large as the forest."""
    n = np.zeros((3, *trees.feature.shape))
    for r in flows.collect():
        n[r["pop"], r["tree"], r["node"]] = r["n"]
    totals = np.maximum(n[:, 0, 0], 1)
    drift = np.zeros(len(names))
    for tree, node in zip(*np.nonzero(trees.feature >= 0)):
        (s1, s2), (l1, l2) = (n[1:, tree, i] / totals[1:] for i in (node, 2 * node + 1))
        if s1 > 0 and s2 > 0:
            drift[trees.feature[tree, node]] += abs(l1 / s1 - l2 / s2) * (s1 + s2) / 2
    return flows.sparkSession.createDataFrame(
        [(name, float(d)) for name, d in zip(names, drift / len(trees.feature))], "feature string, drift_importance double")
