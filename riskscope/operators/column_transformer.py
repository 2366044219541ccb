"""Named bucket transformers for groups of columns, fitted and saved as one.

Each transformer turns its columns into labelled buckets; an output column is
called ``<transformer>__<column>``.  What is fitted is a few edges or values
for each column, so a transform is a projection without joins.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .binning import fit_quantile_edges, top_values

MISSING = "-1_Missing"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


class QuantileBuckets:
    """Quartile bins, labelled '<bin>_[<lower>, <upper>]'; the upper bound belongs to the next bin."""

    @staticmethod
    def fit(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
        return {c: edges or [] for c, edges in fit_quantile_edges(df, columns).items()}

    @staticmethod
    def label(column: str, inner: list[float]) -> Column:
        bounds = ["-inf", *[f"{e:.6f}" for e in inner], "inf"]
        labels = [f"{i}_[{a}, {b}]" for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        x = F.col(_name(column)).cast("double")
        out = F.when(x.isNull(), MISSING)
        for edge, label in reversed([*zip(inner, labels[1:])]):
            out = out.when(x >= edge, label)
        return out.otherwise(labels[0])


class FrequentBuckets:
    """The most frequent values by rank, then 'Others'; text is compared and kept exactly."""

    TOP = 4

    @staticmethod
    def fit(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
        return top_values(df, columns, FrequentBuckets.TOP)

    @staticmethod
    def label(column: str, tops: list[str]) -> Column:
        x = F.col(_name(column)).cast("string")
        out = F.when(x.isNull(), MISSING)
        for i, value in enumerate(tops):
            out = out.when(x == F.lit(value), F.lit(f"{i}_{value}"))
        return out.otherwise(f"{FrequentBuckets.TOP}_Others")


KINDS = {"quantile": QuantileBuckets, "frequent": FrequentBuckets}


class _Shared(Params):
    remainder = Param(Params._dummy(), "remainder", "'keep' other columns as remainder__<column>, or 'drop' them", TypeConverters.toString)
    castTo = Param(Params._dummy(), "castTo", "type of the bucket columns", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(remainder="keep", castTo="string")


class ColumnTransformer(Estimator, _Shared, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``transformers``, a map from names to [kind, columns] with the kinds of ``KINDS``."""

    transformers = Param(Params._dummy(), "transformers", "transformers as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, transformers=None, remainder="keep", castTo="string"):
        super().__init__()
        self._set(transformers=json.dumps(transformers or {}), remainder=remainder, castTo=castTo)

    def _fit(self, dataset: DataFrame) -> "ColumnTransformerModel":
        fitted = {name: [kind, KINDS[kind].fit(dataset, columns)]
                  for name, (kind, columns) in json.loads(self.getOrDefault(self.transformers)).items()}
        return ColumnTransformerModel(fitted=json.dumps(fitted), remainder=self.getOrDefault(self.remainder),
                                      castTo=self.getOrDefault(self.castTo))


class ColumnTransformerModel(Model, _Shared, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted buckets to any rows with the fitted columns; raises ``ValueError`` if one is missing."""

    fitted = Param(Params._dummy(), "fitted", "edges and values by transformer and column, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, fitted="{}", remainder="keep", castTo="string"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault(self.fitted))
        used = [c for _, columns in fitted.values() for c in columns]
        if absent := [c for c in used if c not in dataset.columns]:
            raise ValueError(f"columns missing from the input: {', '.join(absent)}")
        out = [KINDS[kind].label(c, state).cast(self.getOrDefault(self.castTo)).alias(f"{name}__{c}")
               for name, (kind, columns) in fitted.items() for c, state in columns.items()]
        rest = [c for c in dataset.columns if c not in used] if self.getOrDefault(self.remainder) == "keep" else []
        return dataset.select(*out, *[F.col(_name(c)).alias(f"remainder__{c}") for c in rest])
