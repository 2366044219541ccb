"""Cross-validated model search for the lead study.

Per fold the weight-of-evidence binning is fitted once on the fold's training
rows and shared by all grid points.  The models of all points and folds are
then fitted together (``fitting``), predict every row in one pass, and are
measured by one grouped aggregation.  Only metric rows and fitted parameters
reach the driver.  The models of all training rows are fitted beside those of
the folds, as a refit is a long row of short jobs that leaves most cores idle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import optimal_binning as ob
from ..operators.binning import WoeBinning, WoeBinningModel
from ..operators.ranking import auc_by_group
from ..session import checkpoint_root, cut_lineage, fingerprint
from . import lead_data as ld
from .blocks import Block
from .fitting import Classifier, Fit, fit_all
from .trees import Trees

FAMILIES = ("logistic", "forest", "boosted")
METRICS = ["accuracy", "precision", "recall", "f1", "auc", "brier", "train_auc"]


def _logspace(lo: float, hi: float, n: int) -> list[float]:
    return [float(10 ** (lo + (hi - lo) * i / (n - 1))) for i in range(n)]


def grid_points() -> list[tuple[str, str, dict]]:
    """(family, params text, params) for the 80 grid points."""
    pts = []
    for c in _logspace(-3, 1, 10):
        for pen in ("l1", "l2"):
            pts.append(("logistic", {"C": c, "penalty": pen}))
    for trees in (100, 200, 500):
        for depth in (1, 2, 5):
            for split in (2, 5):
                for leaf in (1, 2):
                    pts.append(("forest", {"trees": trees, "depth": depth, "min_split": split,
                                           "min_leaf": leaf}))
    for rate in (0.1, 0.01):
        for rounds in (100, 200):
            for depth in (1, 2, 5):
                for sub in (0.8, 1.0):
                    pts.append(("boosted", {"rate": rate, "rounds": rounds, "depth": depth, "subsample": sub}))
    return [(fam, ",".join(f"{k}={v}" for k, v in p.items()), p) for fam, p in pts]


def _penalty(p: dict) -> dict:
    """C * sum(loss) + penalty, divided by C."""
    return {"l1": (p["penalty"] == "l1") / p["C"], "l2": (p["penalty"] == "l2") / p["C"]}


def _base(family: str, p: dict) -> dict:
    """What must be fitted for a grid point; points that share it differ only in size (see ``trees``)."""
    if family == "logistic":
        return _penalty(p)
    return {k: v for k, v in p.items() if k not in (("trees", "depth") if family == "forest" else ("rounds",))}


def _fitted_points(rows: DataFrame, points: list[tuple[str, dict, int]], cuts: dict[int, list]) -> tuple[list, list[tuple]]:
    """As few models as the (family, params, view) of ``points`` need, and for
    each point the number of its model and, for trees, the size it is cut to."""
    sizes = {"forest": ("trees", "depth"), "boosted": ("rounds",), "logistic": ()}
    bases: dict[tuple, dict] = {}
    keys = []
    for family, p, view in points:
        base = _base(family, p)
        keys.append((view, family, *sorted(base.items())))
        widest = bases.setdefault(keys[-1], dict(base))
        for size in sizes[family]:
            widest[size] = max(widest.get(size, 0), p[size])
    most = max([b["rounds"] for b in bases.values() if "rounds" in b], default=0)
    fits = [Fit(key[0], key[1], base | ({"rounds": most} if "rounds" in base else {}), cuts[key[0]]) for key, base in bases.items()]
    number = {key: i for i, key in enumerate(bases)}
    return fit_all(rows, fits), [(number[key], None if family == "logistic" else (p.get("trees", p.get("rounds")), p["depth"]))
                                 for key, (family, p, _) in zip(keys, points)]


def fit_binning(data: DataFrame) -> WoeBinningModel:
    return WoeBinning(inputCols=ld.FEATURES, labelCol=ld.TARGET, outputSuffix="_woe").fit(data)


def woe_cuts(binning: WoeBinningModel) -> list[np.ndarray]:
    """Per feature the middles between neighbouring weights of evidence (0 if missing)."""
    values = [np.unique([0.0, *ob.woe_values(vb)]) for vb in binning.bins().values()]
    return [(v[1:] + v[:-1]) / 2 for v in values]


def training_rows(data: DataFrame, binning: WoeBinningModel, view: int = 0, weight: F.Column | None = None) -> DataFrame:
    """Rows for ``fitting.fit_all``, features encoded by ``binning``."""
    return binning.transform(data).select(
        F.lit(view).alias("view"), F.xxhash64("lead_id").alias("id"), F.col(ld.TARGET).alias("y"),
        (F.lit(1.0) if weight is None else weight).cast("double").alias("weight"),
        F.array(*binning.output_cols()).alias("x"))


def classification_metrics(pred: DataFrame, group_cols: list[str], label: str = "y",
                           prob: str = "p", threshold: float = 0.5) -> DataFrame:
    """accuracy, precision, recall, f1 (class = prob > threshold), AUC and
    Brier per group; a zero denominator gives 0."""
    y = F.col(label)
    hat = (F.col(prob) > threshold).cast("int")
    counts = pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.count_if((hat == 1) & (y == 1)).alias("tp"),
        F.count_if((hat == 1) & (y == 0)).alias("fp"), F.count_if((hat == 0) & (y == 1)).alias("fn"),
        F.avg((F.col(prob) - y) ** 2).alias("brier"))
    tp, fp, fn, n = (F.col(c) for c in ("tp", "fp", "fn", "n"))
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    out = counts.select(*group_cols, ((n - fp - fn) / n).alias("accuracy"), prec.alias("precision"),
                        rec.alias("recall"), "brier")
    out = out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    auc = auc_by_group(pred, group_cols, prob, label).select(*group_cols, "auc")
    return out.join(auc, group_cols)


def _together(jobs: list) -> list:
    """Results of small Spark jobs that don't depend on each other, run side by side."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def cross_validate(train80: DataFrame, points: list[tuple[str, str, dict]], k: int = 3,
                   seed: int = 42) -> tuple[DataFrame, Callable[[int], PipelineModel]]:
    """Fold mean and population std of every metric per grid point, and for
    the number of a point its pipeline fitted on all rows.

    Each fold is a view of all rows, encoded by the binning of the other
    folds; its own rows have no weight and are only predicted.  In the view
    after the last fold every row is learned from."""
    spark = train80.sparkSession
    folded = cut_lineage(ld.fold_assign(train80, "lead_id", k, seed))
    binnings = _together([partial(fit_binning, folded.where(F.col("fold") != f)) for f in range(k + 1)])
    rows = cut_lineage(reduce(DataFrame.unionByName, [
        training_rows(folded, b, f, F.col("fold") != f) for f, b in enumerate(binnings)]))
    models, places = _fitted_points(rows, [(family, p, f) for f in range(k + 1) for family, _, p in points],
                                    {f: woe_cuts(b) for f, b in enumerate(binnings)})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            view, x = batch.column("view").to_numpy(), Block.of(batch).x
            p = np.zeros((len(view), len(points)))
            for f in np.unique(view):
                p[view == f] = _probabilities(models, places[f * len(points):(f + 1) * len(points)], x[view == f])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("view", "y", "weight")), pa.array(list(p), pa.list_(pa.float64()))],
                                             ["fold", "y", "weight", "p"])

    predicted = cut_lineage(rows.where(F.col("view") < k).mapInArrow(predict, "fold int, y int, weight double, p array<double>")).select(
        "fold", "y", "weight", F.posexplode("p").alias("grid_id", "p"))
    held, learned = predicted.where("weight = 0"), predicted.where("weight > 0")
    train_auc = auc_by_group(learned, ["grid_id", "fold"], "p", "y").select("grid_id", "fold", F.col("auc").alias("train_auc"))
    per_fold = classification_metrics(held, ["grid_id", "fold"]).join(train_auc, ["grid_id", "fold"])
    agg = per_fold.groupBy("grid_id").agg(
        *[F.avg(m).alias(m) for m in METRICS], *[F.stddev_pop(m).alias(f"{m}_std") for m in METRICS])
    names = spark.createDataFrame([(i, fam, txt) for i, (fam, txt, _) in enumerate(points)],
                                  "grid_id int, model_family string, params string")
    results = names.join(agg, "grid_id").select(
        "grid_id", "model_family", "params", *[c for m in METRICS for c in (m, f"{m}_std")])
    return results, lambda point: _pipeline(binnings[k], models, places[k * len(points) + point])


def _pipeline(binning: WoeBinningModel, models: list, place: tuple) -> PipelineModel:
    """The binning, then the model at ``place`` (see ``_fitted_points``)."""
    number, size = place
    return PipelineModel([binning, Classifier.of(models[number].smaller(*size) if size else models[number], binning.output_cols())])


def _probabilities(models: list, places: list[tuple], x: np.ndarray) -> np.ndarray:
    """The probability that each of ``places`` (see ``_fitted_points``, second axis) gives every row."""
    out = np.zeros((len(x), len(places)))
    for number in {n for n, _ in places}:
        model, mine = models[number], [i for i, (n, _) in enumerate(places) if n == number]
        if isinstance(model, Trees):
            out[:, mine] = model.probabilities(x, [places[i][1] for i in mine])
        else:
            out[:, mine] = (1 / (1 + np.exp(-(x @ model[:-1] + model[-1]))))[:, None]
    return out


def leaderboard(results: DataFrame) -> DataFrame:
    """Per family: grid mean and sample std of each metric, ordered by AUC."""
    aggs = [F.avg(m).alias(f"{m}_mean") for m in METRICS] + [F.stddev_samp(m).alias(f"{m}_std") for m in METRICS]
    return results.groupBy("model_family").agg(*aggs).orderBy(F.col("auc_mean").desc())


def best_point(results: DataFrame, family: str | None = None) -> tuple[int, str, str]:
    """(grid_id, family, params) with the highest mean AUC; first in grid order on ties."""
    df = results if family is None else results.where(F.col("model_family") == family)
    row = df.orderBy(F.col("auc").desc_nulls_last(), F.col("grid_id")).select(
        "grid_id", "model_family", "params").first()
    return row["grid_id"], row["model_family"], row["params"]


def fit_pipelines(data: list[DataFrame], points: list[tuple[str, dict, int]], weight_col: str | None = None) -> list[PipelineModel]:
    """Binning and classifier for each (family, params, number of its data set), all fitted together.

    ``weight_col`` reaches the classifiers only, not the binning."""
    data = [cut_lineage(d) for d in data]
    binnings = _together([partial(fit_binning, d) for d in data])
    weight = F.col(weight_col) if weight_col else None
    rows = cut_lineage(reduce(DataFrame.unionByName, [
        training_rows(d, b, view, weight) for view, (d, b) in enumerate(zip(data, binnings))]))
    models, places = _fitted_points(rows, points, {view: woe_cuts(b) for view, b in enumerate(binnings)})
    return [_pipeline(binnings[view], models, place) for place, (_, _, view) in zip(places, points)]


def model_root(spark: SparkSession, data_dir: str, points: list[tuple[str, str, dict]] | None = None,
               seed: int = 42, k: int = 3) -> str:
    """Folder of one saved search under the shared checkpoint folder.

    Its name stands for the data path, the files of the lead table, the grid,
    the seed and the folds, so no other search is ever taken for this one."""
    from ..sources.tables import table_path
    ident = json.dumps([data_dir.rstrip("/"), fingerprint(spark, table_path(data_dir, "leads")),
                        [p[:2] for p in points or grid_points()], seed, k])
    return f"{checkpoint_root(spark)}/riskscope-lead-search/{hashlib.sha1(ident.encode()).hexdigest()[:16]}"


def run_search(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 3,
               points: list[tuple[str, str, dict]] | None = None) -> DataFrame:
    """Split, cross-validate, save the best point of each family refitted on
    the 80% part, then the results.  ``points`` defaults to the full 80-point grid."""
    train80 = cut_lineage(ld.model_split(spark, data_dir, seed).where(F.col("part") == "train"))
    points = points or grid_points()
    results, refitted = cross_validate(train80, points, k, seed)
    results = cut_lineage(results.coalesce(1))
    root = model_root(spark, data_dir, points, seed, k)
    for family in dict.fromkeys(family for family, _, _ in points):
        refitted(best_point(results, family)[0]).write().overwrite().save(f"{root}/best_{family}")
    results.write.mode("overwrite").parquet(f"{root}/search_results")
    return results


def load_search(spark: SparkSession, data_dir: str, family: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Saved search results and best pipeline (of a family), running the search when absent."""
    root = model_root(spark, data_dir)
    try:
        results = spark.read.parquet(f"{root}/search_results")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        results = run_search(spark, data_dir)
    return results, PipelineModel.load(f"{root}/best_{family or best_point(results)[1]}")


def point_params(params_text: str) -> dict:
    out = {}
    for kv in params_text.split(","):
        k, v = kv.split("=")
        if v in ("l1", "l2"):
            out[k] = v
        elif "." in v or "e" in v:
            out[k] = float(v)
        else:
            out[k] = int(v)
    return out
