"""Exact ordered computations without a single-task window.

A window ordered over a whole group (a split, a variable) runs in one task,
which does not scale when a group holds a large share of the rows.  These
helpers range-partition each group into buckets whose bounds come from
``percentile_approx``, run the ordered window inside each (group, bucket),
and add the totals of earlier buckets from a small aggregated table.  The
result is exact; only the bucket bounds are approximate, and they only
decide how the work is split.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, shuffle_partitions

#: Percentile sketches are off by at most one row in this many.
SKETCH_ACCURACY = 10_000
#: Bracket tables of up to this many groups are broadcast; larger ones are joined by a shuffle.
BROADCAST_GROUPS = 10_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(4, 2 * shuffle_partitions(df.sparkSession))


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   sum_cols: list[str], descending: bool = False,
                   tie_cols: list[str] | None = None, buckets: int | None = None,
                   prefix: str = "cum_") -> DataFrame:
    """Append inclusive running sums ``cum_<c>`` of ``sum_cols`` over rows
    ordered by ``order_col`` (numeric, non-null) within ``group_cols``.

    Rows with equal ``order_col`` are ordered by ``tie_cols``; pass unique
    keys (for example after aggregating by distinct value) for a total order.
    """
    tie_cols = tie_cols or []
    nb = _bucket_count(df, buckets)
    key = F.col(order_col).cast("double")
    sort_key = -key if descending else key
    work = df.withColumn("__k", sort_key)
    probs = [i / nb for i in range(1, nb)]
    if probs:
        bounds = work.groupBy(*group_cols).agg(
            F.percentile_approx("__k", probs, 10_000).alias("__bounds"))
        work = (work.join(bounds, group_cols, "left") if group_cols
                else work.crossJoin(F.broadcast(bounds)))
        work = work.withColumn(
            "__bucket", F.size(F.filter("__bounds", lambda b: b < F.col("__k")))).drop("__bounds")
    else:
        work = work.withColumn("__bucket", F.lit(0))
    totals = work.groupBy(*group_cols, "__bucket").agg(
        *[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    w_prev = (Window.partitionBy(*group_cols).orderBy("__bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, "__bucket",
        *[F.coalesce(F.sum(f"__t_{c}").over(w_prev), F.lit(0)).alias(f"__o_{c}")
          for c in sum_cols])
    work = work.join(offsets, [*group_cols, "__bucket"], "left")
    w = (Window.partitionBy(*group_cols, "__bucket").orderBy("__k", *tie_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in sum_cols:
        work = work.withColumn(f"{prefix}{c}", F.sum(c).over(w) + F.col(f"__o_{c}"))
    return work.drop("__k", "__bucket", *[f"__o_{c}" for c in sum_cols])


def value_ranks(df: DataFrame, group_cols: list[str], value_col: str,
                count_col: str = "n") -> DataFrame:
    """Distinct values per group with their 1-based position ``pos`` in
    ascending order and counts of rows before (``below``) and at the value."""
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_col))
              .withColumn("__one", F.lit(1)))
    # read three times below: materialise once instead of re-running the upstream plan
    counts = cut_lineage(counts)
    r = running_totals(counts, group_cols, value_col, [count_col, "__one"])
    return (r.withColumn("below", F.col(f"cum_{count_col}") - F.col(count_col))
            .withColumnRenamed("cum___one", "pos")
            .drop("__one", f"cum_{count_col}"))


def with_next(df: DataFrame, group_cols: list[str], pos_col: str,
              cols: list[str], suffix: str = "_next") -> DataFrame:
    """Attach the columns of the following position (``pos + 1``) in the same
    group by an equi-join on the position, instead of ``lead`` over a whole
    group."""
    nxt = df.select(*group_cols, (F.col(pos_col) - 1).alias(pos_col),
                    *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    return df.join(nxt, [*group_cols, pos_col], "left")


def _value_brackets(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """``df`` without null values, each row with the lower and upper ends
    (``__ends``, in pairs) of the ranges that hold its group's quantiles."""
    slack = 3 / SKETCH_ACCURACY
    sides = [p for q in probs for p in (max(0.0, q - slack), min(1.0, q + slack))]
    values = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull())
    bounds = cut_lineage(values.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, sides, SKETCH_ACCURACY).alias("__ends")))
    if not group_cols:
        return values.crossJoin(F.broadcast(bounds))  # one row
    few = bounds.count() <= BROADCAST_GROUPS
    return values.join(F.broadcast(bounds) if few else bounds, group_cols)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation (position q*(n-1) in
    ascending order) of the non-null values per group.

    Returns ``group_cols + [q, value]``; a group with no values is absent.
    Approximate percentiles first bracket each quantile.  Rows outside the
    brackets are only counted, so a second pass shuffles and ranks no more
    than the distinct values near the quantiles.  A value outside its bracket
    would raise an error, never give an approximate result."""
    probs = [float(q) for q in dict.fromkeys(probs)]
    v = F.col(value_col)
    rows = _value_brackets(df, group_cols, value_col, probs)
    ends = [F.col("__ends")[i] for i in range(2 * len(probs))]
    # one number for each bracket end and for each gap between two of them
    cell = reduce(add, [(e < v).cast("int") + (e <= v).cast("int") for e in ends])
    near = reduce(or_, [(lo <= v) & (v <= hi) for lo, hi in zip(ends[::2], ends[1::2])])
    runs = (rows.select(*group_cols, v.alias("__v"), cell.alias("__cell"), F.when(near, v).alias("__near"))
            .groupBy(*group_cols, "__cell", "__near")
            .agg(F.count("*").alias("__n"), F.min("__v").alias("__min"), F.max("__v").alias("__max")))
    cells = runs.groupBy(*group_cols, "__cell").agg(F.sum("__n").alias("__rows"))
    group = Window.partitionBy(*group_cols)  # a few cells for each quantile
    cells = cells.select(*group_cols, "__cell", F.sum("__rows").over(group).alias("__total"),
                         (F.sum("__rows").over(group.orderBy("__cell")) - F.col("__rows")).alias("__before"))
    in_cell = Window.partitionBy(*group_cols, "__cell").orderBy("__near").rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("__before") + F.sum("__n").over(in_cell) - F.col("__n")
    ranked = runs.join(cells, [*group_cols, "__cell"]).withColumn("__first", first)
    targets = F.array(*[F.struct(F.lit(q).alias("q"), (F.lit(q) * (F.col("__total") - 1)).alias("pos")) for q in probs])
    hits = ranked.select("*", F.inline(targets))
    last = F.col("__first") + F.col("__n") - 1

    def value_at(position):
        inside = (F.col("__first") <= position) & (position <= last)
        missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast(df.schema[value_col].dataType)
        return F.when(inside, F.when(position == F.col("__first"), F.col("__min")).when(position == last, F.col("__max"))
                      .when(F.col("__min") == F.col("__max"), F.col("__min")).otherwise(missed))

    found = hits.groupBy(*group_cols, "q").agg(
        F.max(value_at(F.floor("pos"))).alias("__lo"), F.max(value_at(F.ceil("pos"))).alias("__hi"),
        F.max(F.col("pos") - F.floor("pos")).alias("__part"))
    between = F.col("__lo") + F.col("__part") * (F.col("__hi") - F.col("__lo"))
    return found.select(*group_cols, "q", F.when(F.col("__part") == 0, F.col("__lo")).otherwise(between).alias("value"))


def quantile_arrays(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float], out_col: str = "quantiles") -> DataFrame:
    """``exact_quantiles`` collected per group into an array ordered by q."""
    q = exact_quantiles(df, group_cols, value_col, probs)
    return q.groupBy(*group_cols).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("q", "value"))),
                    lambda s: s["value"]).alias(out_col))
