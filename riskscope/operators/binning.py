"""Binning on Spark: quantile bins, frequent-value bins and supervised bins.

Fitting always runs as one or two aggregation jobs over a long
(variable, value) reshaping of the table, so the cost does not grow with the
number of variables' passes.  Fitted state (edges, top values, bin groups)
is small and is applied back as literal ``when`` chains and maps, which keep
the transform inside whole-stage codegen with no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import optimal_binning as ob
from .ordered import exact_quantiles

INF = float("inf")


# ------------------------------------------------------------ reshaping
def long_numeric(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., variable, x) with x the column value as double (nulls kept)."""
    keep = keep or []
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x")) for c in columns])))


def long_text(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., variable, value) with value the column as text (nulls kept)."""
    keep = keep or []
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("value")) for c in columns])))


# ------------------------------------------------------------ quantile bins
def merge_edges(values: list[float], tol: float = 1e-8) -> list[float]:
    """Edges -inf, the given quantiles, +inf; an edge within ``tol`` of the
    previous kept edge is dropped.  Returns the inner edges only."""
    edges = [-INF]
    for v in [*values, INF]:
        if v is None:
            continue
        if abs(float(v) - edges[-1]) > tol:
            edges.append(float(v))
    if edges[-1] != INF:
        edges[-1] = INF
    return edges[1:-1]


def fit_quantile_edges(df: DataFrame, columns: list[str],
                       probs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> dict[str, list[float] | None]:
    """Exact linearly interpolated quantile edges per column, merged; None for
    a column without values.  One distributed job for all columns."""
    long = long_numeric(df, columns)
    q = exact_quantiles(long, ["variable"], "x", list(probs)).collect()
    per: dict[str, list] = {}
    for r in q:
        per.setdefault(r["variable"], []).append((r["q"], r["value"]))
    return {c: (merge_edges([v for _, v in sorted(per[c])]) if c in per else None) for c in columns}


def left_closed_index(x: Column, inner: list[float]) -> Column:
    """Left-closed bin index of x for ascending inner edges; null gives -1."""
    idx = reduce(lambda acc, e: acc + F.when(x >= F.lit(e), 1).otherwise(0), inner, F.lit(0))
    return F.when(x.isNull(), F.lit(-1)).otherwise(idx).cast("int")


def interval_label(index: int, inner: list[float]) -> str:
    edges = [-INF, *inner, INF]
    return f"[{ob._fmt(edges[index])}, {ob._fmt(edges[index + 1])})"


# ------------------------------------------------------------ frequent bins
def fit_frequent_values(df: DataFrame, columns: list[str], top_n: int = 4) -> DataFrame:
    """(variable, value, rows, rank) for every distinct non-null value,
    ranked by rows descending then value ascending.  The window runs over
    the distinct values of one column, bounded by its cardinality."""
    counts = (long_text(df, columns).where(F.col("value").isNotNull())
              .groupBy("variable", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("variable").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def top_values(df: DataFrame, columns: list[str], top_n: int = 4) -> dict[str, list[str]]:
    """The top_n values per column, in rank order (small fitted state)."""
    ranked = fit_frequent_values(df, columns, top_n).where(F.col("rank") <= top_n).collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(ranked, key=lambda r: (r["variable"], r["rank"])):
        out[r["variable"]].append(r["value"])
    return out


def frequent_index(x: Column, tops: list[str]) -> Column:
    """Index of x among the top values, len(tops) for others, -1 for null."""
    expr = F.when(x.isNull(), F.lit(-1))
    for i, v in enumerate(tops):
        expr = expr.when(x.cast("string") == F.lit(v), F.lit(i))
    return expr.otherwise(F.lit(len(tops))).cast("int")


# ------------------------------------------------------------ supervised bins
def _cell_edges(df: DataFrame, columns: list[str], max_cells: int,
                split_digits: int | None) -> dict[str, list[float]]:
    """Candidate split points per numeric column: distinct approximate
    quantiles at ``max_cells`` even steps (rounded when asked)."""
    long = long_numeric(df, columns).where(F.col("x").isNotNull())
    probs = [i / max_cells for i in range(1, max_cells)]
    rows = long.groupBy("variable").agg(F.percentile_approx("x", probs, 10_000).alias("e")).collect()
    out = {c: [] for c in columns}
    for r in rows:
        vals = [float(v) for v in r["e"]]
        if split_digits is not None:
            vals = [round(v, split_digits) for v in vals]
        out[r["variable"]] = sorted(set(vals))
    return out


def _cell_counts(df: DataFrame, columns: list[str], edges: dict[str, list[float]], y: Column) -> DataFrame:
    """Events ``e`` and non-events ``n`` per column number and cell (the number
    of edges up to the value, -1 for null).

    Each task adds up its rows by itself, so no more than the cells of all
    columns leave it, however many rows it reads."""
    bounds = [np.array(edges[c], float) for c in columns]
    width = max(len(b) for b in bounds) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(bounds), width))
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            events = batch.column(0).to_numpy(zero_copy_only=False)
            for i, b in enumerate(bounds):
                x = batch.column(i + 1)
                place = np.searchsorted(b, x.to_numpy(zero_copy_only=False), "right") + 1
                place[x.is_null().to_numpy(zero_copy_only=False)] = 0
                for total, weight in zip(sums, (events, 1 - events)):
                    total[i] += np.bincount(place, weight, width)
        variable, place = np.nonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(variable, pa.int32()), pa.array(place - 1, pa.int32()), *(pa.array(t[variable, place]) for t in sums)],
            ["variable", "cell", "e", "n"])

    values = df.select(y.alias("y"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    return (values.mapInArrow(count, "variable int, cell int, e double, n double")
            .groupBy("variable", "cell").agg(F.sum("e").alias("e"), F.sum("n").alias("n")))


def fit_supervised_bins(df: DataFrame, numeric: list[str], categorical: list[str], target: str,
                        params: ob.BinningParams | None = None, max_cells: int = 200,
                        weight_col: str | None = None) -> dict[str, ob.VariableBins]:
    """Fit supervised bins for every listed variable against a 0/1 target.

    Two histogram jobs (numeric and categorical), each one shuffle of at most
    ``max_cells`` cells or the categories per variable; the fit itself works
    on those histograms.  Categorical nulls are the category 'Missing'."""
    params = params or ob.BinningParams()
    y = F.col(target).cast("double")
    fitted: dict[str, ob.VariableBins] = {}
    if numeric:
        edges = _cell_edges(df, numeric, max_cells, params.split_digits)
        by_var: dict[str, dict[int, tuple]] = {c: {} for c in numeric}
        for r in _cell_counts(df, numeric, edges, y).collect():
            by_var[numeric[r["variable"]]][r["cell"]] = (r["e"], r["n"])
        for c in numeric:
            keys = [-INF, *edges[c]]
            h = by_var[c]
            ev = [int(h.get(i, (0, 0))[0]) for i in range(len(keys))]
            ne = [int(h.get(i, (0, 0))[1]) for i in range(len(keys))]
            me, mn = h.get(-1, (0, 0))
            fitted[c] = ob.fit_variable(c, "numerical", keys, ev, ne, int(me), int(mn), params)
    if categorical:
        long = long_text(df, categorical, [target]).withColumn(
            "value", F.coalesce(F.col("value"), F.lit("Missing")))
        hist = (long.groupBy("variable", "value")
                .agg(F.sum(y).alias("e"), F.sum(1 - y).alias("n")).collect())
        by_cat: dict[str, list] = {c: [] for c in categorical}
        for r in hist:
            by_cat[r["variable"]].append((r["value"], int(r["e"] or 0), int(r["n"] or 0)))
        for c in categorical:
            cells = sorted(by_cat[c], key=lambda t: (t[1] / (t[1] + t[2]) if t[1] + t[2] else 0.0, t[0]))
            fitted[c] = ob.fit_variable(c, "categorical", [t[0] for t in cells],
                                        [t[1] for t in cells], [t[2] for t in cells], 0, 0, params)
    return fitted


def binning_table(spark: SparkSession, fitted: dict[str, ob.VariableBins],
                  with_trend: bool = False) -> DataFrame:
    rows = [r for vb in fitted.values() for r in ob.table_rows(vb, with_trend)]
    schema = ob.TABLE_SCHEMA + (", trend_found string" if with_trend else "")
    return spark.createDataFrame(rows, schema)


def bin_index_expr(vb: ob.VariableBins, x: Column) -> Column:
    """Bin index of a value under fitted bins: left-closed intervals for
    numbers, where null gives -1; category groups for text, where null is the
    category 'Missing' and an unseen category gives -1."""
    if vb.dtype == "numerical":
        return left_closed_index(x.cast("double"), vb.splits)
    pairs = [(cat, i) for i, g in enumerate(vb.groups) for cat in g]
    if not pairs:
        return F.lit(-1)
    m = F.create_map(*[v for cat, i in pairs for v in (F.lit(cat), F.lit(i))])
    return F.coalesce(m[F.coalesce(x.cast("string"), F.lit("Missing"))], F.lit(-1)).cast("int")


def woe_expr(vb: ob.VariableBins, idx: Column) -> Column:
    """WoE of a bin index; -1 (missing or unseen) gives 0."""
    woes = ob.woe_values(vb)
    if not woes:
        return F.lit(0.0)
    m = F.create_map(*[v for i, w in enumerate(woes) for v in (F.lit(i), F.lit(float(w)))])
    return F.coalesce(m[idx], F.lit(0.0))


def woe_of_column(vb: ob.VariableBins, column: str) -> Column:
    """WoE of a numeric column under its fitted bins; null gives 0.

    One SQL text per column: a large binning holds hundreds of literals, and
    making each of them a Column takes longer than the plan itself."""
    name = "`" + column.replace("`", "``") + "`"
    woes = ob.woe_values(vb) or [0.0]
    steps = "".join(f" WHEN {name} >= {float(e)!r}D THEN {float(w)!r}D" for e, w in reversed([*zip(vb.splits, woes[1:])]))
    return F.expr(f"CASE WHEN {name} IS NULL THEN 0.0D{steps} ELSE {float(woes[0])!r}D END")


# ------------------------------------------------------------ ML stages
class _WoeParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "numeric features", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "text features", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 target", TypeConverters.toString)
    outputSuffix = Param(Params._dummy(), "outputSuffix", "suffix of WoE columns", TypeConverters.toString)
    maxPvalue = Param(Params._dummy(), "maxPvalue", "adjacent-bin p-value cap (<0: none)", TypeConverters.toFloat)
    trend = Param(Params._dummy(), "trend", "event-rate trend ('' for none)", TypeConverters.toString)
    maxNBins = Param(Params._dummy(), "maxNBins", "bin cap (0: none)", TypeConverters.toInt)
    maxNPrebins = Param(Params._dummy(), "maxNPrebins", "pre-bin cap", TypeConverters.toInt)
    minPrebinSize = Param(Params._dummy(), "minPrebinSize", "minimum pre-bin share", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=[], categoricalCols=[], labelCol="label", outputSuffix="_woe",
                         maxPvalue=-1.0, trend="", maxNBins=0, maxNPrebins=20, minPrebinSize=0.05)

    def binning_params(self) -> ob.BinningParams:
        mp = self.getOrDefault(self.maxPvalue)
        nb = self.getOrDefault(self.maxNBins)
        return ob.BinningParams(max_n_prebins=self.getOrDefault(self.maxNPrebins),
                                min_prebin_size=self.getOrDefault(self.minPrebinSize),
                                trend=self.getOrDefault(self.trend) or None,
                                max_pvalue=mp if mp >= 0 else None, max_n_bins=nb if nb > 0 else None)


class WoeBinning(Estimator, _WoeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits supervised bins per feature and yields a model that replaces each
    feature by its bin's weight of evidence (``<feature><outputSuffix>``)."""

    @keyword_only
    def __init__(self, *, inputCols=None, categoricalCols=None, labelCol="label", outputSuffix="_woe",
                 maxPvalue=-1.0, trend="", maxNBins=0, maxNPrebins=20, minPrebinSize=0.05):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "WoeBinningModel":
        label = self.getOrDefault(self.labelCol)
        data = dataset.where(F.col(label).isNotNull())
        fitted = fit_supervised_bins(data, self.getOrDefault(self.inputCols),
                                     self.getOrDefault(self.categoricalCols), label, self.binning_params())
        model = WoeBinningModel(binsJson=ob.dumps(fitted))
        return self._copyValues(model)


class WoeBinningModel(Model, _WoeParams, DefaultParamsReadable, DefaultParamsWritable):
    binsJson = Param(Params._dummy(), "binsJson", "fitted bins as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, binsJson="{}"):
        super().__init__()
        self._setDefault(binsJson="{}")
        self._set(**self._input_kwargs)

    def bins(self) -> dict[str, ob.VariableBins]:
        return ob.loads(self.getOrDefault(self.binsJson))

    def output_cols(self) -> list[str]:
        suffix = self.getOrDefault(self.outputSuffix)
        return [f"{c}{suffix}" for c in self.bins()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        suffix = self.getOrDefault(self.outputSuffix)
        cols = {f"{v}{suffix}": woe_of_column(vb, v) if vb.dtype == "numerical" else woe_expr(vb, bin_index_expr(vb, F.col(v)))
                for v, vb in self.bins().items()}
        return dataset.withColumns(cols)
