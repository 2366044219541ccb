"""Fits of many models at once on one table, and the fitted models as pipeline stages.

The table holds several data sets, called views: folds, samples or strategies,
each with features of its own.  Where every view fits in one block, each model
is fitted by one task; otherwise the rows stay spread out and Spark sums them
for every step.  Both run the same fits and give the same models.
"""

from __future__ import annotations

import json
import pickle
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import Block, Held, Spread
from .newton import fit_logistic
from .trees import Trees, fit_boosted, fit_forests

#: Rows of a view that one task may hold; larger views stay spread over all tasks.
BLOCK_ROWS = 50_000
#: Groups of spread fits whose jobs run side by side.
SPREAD_AT_ONCE = 10


@dataclass(frozen=True)
class Fit:
    """One model to fit on a view: family 'logistic' (l1, l2), 'forest' or 'boosted'."""

    view: int
    family: str
    params: dict
    cuts: list[np.ndarray]  # per feature the values between which trees may split


def _state(model: Trees | np.ndarray) -> dict:
    return vars(model) if isinstance(model, Trees) else {"coefficients": model}


def _model(state: dict) -> Trees | np.ndarray:
    return state["coefficients"] if "coefficients" in state else Trees(**state)


def _fit(blocks: Held | Spread, fits: list[Fit]) -> list:
    """Models of one family on one view."""
    family, cuts = fits[0].family, fits[0].cuts
    if family == "boosted":
        return fit_boosted(blocks, [f.params for f in fits], cuts)
    if family == "forest":
        return fit_forests(blocks, [f.params for f in fits], cuts)
    return list(fit_logistic(blocks, len(cuts), [(f.params["l1"], f.params["l2"]) for f in fits]))


def fit_all(rows: DataFrame, fits: list[Fit], block_rows: int = BLOCK_ROWS) -> list:
    """A model for each of ``fits``: ``Trees``, or logistic coefficients with the intercept last.

    ``rows`` has view (int), id (long), y (0 or 1), weight (0: not learned from)
    and x (array of doubles without nulls); it is read several times.
    """
    largest = rows.groupBy("view").count().agg(F.max("count")).first()[0] or 0
    together: dict[tuple, list[int]] = {}
    for i, fit in enumerate(fits):  # logistic fits share a task; trees are grown apart, unless each level is a job
        alone = i if largest <= block_rows and fit.family != "logistic" else fit.params.get("rounds")
        together.setdefault((fit.view, fit.family, alone), []).append(i)
    groups = list(together.values())
    if largest > block_rows:
        learned = rows.where("weight != 0")
        # few fits leave cores idle unless their rows are dealt finer, though a short task isn't worth starting
        free = min(rows.sparkSession.sparkContext.defaultParallelism // len(groups), 4 * largest // block_rows)
        partitions = max(-(-largest // block_rows), free)

        def fit_spread(group: list[int]) -> list:
            blocks = Spread(learned.where(F.col("view") == fits[group[0]].view), partitions)
            try:
                return _fit(blocks, [fits[i] for i in group])
            finally:
                blocks.release()

        with ThreadPoolExecutor(SPREAD_AT_ONCE) as pool:  # many short jobs, each waiting for the one before
            found = [m for models in pool.map(fit_spread, groups) for m in models]
    else:
        def fit_group(key: tuple, table: pa.Table) -> pa.Table:
            group = key[0].as_py()
            models = _fit(Held(Block.of(table)), [fits[i] for i in groups[group]])
            return pa.table({"group": pa.array([group], pa.int32()), "models": pa.array([pickle.dumps([_state(m) for m in models])], pa.binary())})

        dealt = rows.sparkSession.createDataFrame([(fits[g[0]].view, i) for i, g in enumerate(groups)], "view int, group int")
        done = rows.join(F.broadcast(dealt), "view").repartition(len(groups), "group").groupBy("group").applyInArrow(
            fit_group, "group int, models binary").collect()
        models = {r["group"]: [_model(state) for state in pickle.loads(r["models"])] for r in done}
        found = [m for i in range(len(groups)) for m in models[i]]
    order = np.argsort([i for group in groups for i in group])
    return [found[i] for i in order]


class Classifier(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model over numeric columns, none of them null; adds ``probability`` (of class 1)."""

    inputCols = Param(Params._dummy(), "inputCols", "features in the order of the fit", TypeConverters.toListString)
    modelJson = Param(Params._dummy(), "modelJson", "the fitted model as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, modelJson="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    @staticmethod
    def of(model: Trees | np.ndarray, columns: list[str]) -> "Classifier":
        state = {k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in _state(model).items()}
        return Classifier(inputCols=columns, modelJson=json.dumps(state))

    def model(self) -> Trees | np.ndarray:
        """The trees, or the logistic coefficients with the intercept last."""
        return _model({k: np.array(v) if isinstance(v, list) else v for k, v in json.loads(self.getOrDefault(self.modelJson)).items()})

    def features(self) -> Column:
        """The inputs as one array."""
        return F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.model()
        if isinstance(model, Trees):
            return dataset.withColumn("probability", F.arrow_udf(lambda x: _scored(model, x), "double")(self.features()))
        margin = F.lit(float(model[-1]))
        for c, b in zip(self.getOrDefault(self.inputCols), model):
            margin += F.col(c) * float(b)
        return dataset.withColumn("probability", 1 / (1 + F.exp(-margin)))


def _scored(model: Trees, x: pa.Array) -> pa.Array:
    values = x.flatten().to_numpy(zero_copy_only=False)
    return pa.array(model.probability(values.reshape(len(x), -1)) if len(x) else [], pa.float64())
