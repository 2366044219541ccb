"""Language identification in two steps: language family, then language.

Languages whose character trigrams look alike form a family.  Linear support
vector machines first choose the family, then one machine for each pair of
languages in that family votes for the language.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents learned from per language, about; languages with fewer give all.
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
_BUCKETS = 1024
#: Digits and ASCII marks say little about the language: all count as a blank.
_BYTES = np.array([b if chr(b).isalpha() or b >= 128 else 32 for b in range(256)], "uint32")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions, powers and numbers in circles are none."""
    return any(map(str.isalpha, text))


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams; a vector of length 1."""
    data = _BYTES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), "uint8")]
    codes = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(22)
    counts = np.bincount(codes, minlength=_BUCKETS)
    return np.sqrt(counts / max(1, len(codes)))


def language_families(centres: dict[str, np.ndarray]) -> list[list[str]]:
    """Merge the most alike groups of languages until about sqrt(n) families are left."""
    families = [[name] for name in sorted(centres)]

    def likeness(a: list[str], b: list[str]) -> float:
        return float(np.mean([centres[x] @ centres[y] for x in a for y in b]))

    while len(families) > max(1, round(math.sqrt(len(centres)))):
        a, b = max(itertools.combinations(families, 2), key=lambda pair: likeness(*pair))
        families = [f for f in families if f not in (a, b)] + [sorted(a + b)]
    return sorted(families)


@dataclass(frozen=True)
class Separator:
    """A linear machine; positive margins speak for ``yes``, others for ``no``."""

    yes: int
    no: int
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class LanguageModel:
    families: list[list[str]]
    between: list[Separator]  # numbers of families
    within: list[list[Separator]]  # per family, numbers of its languages

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` and 0 without a letter."""
        if not text or not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        profile = trigram_profile(text)
        family, sure = _vote(self.between, len(self.families), profile)
        language, surer = _vote(self.within[family], len(self.families[family]), profile)
        return self.families[family][language], sure * surer

    def column(self, text: Column) -> Column:
        """Struct of lang_pred and score for a text column."""

        @F.pandas_udf("lang_pred string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame([self.predict(t) for t in texts], columns=["lang_pred", "score"])

        return predicted(text)


def _vote(machines: list[Separator], choices: int, profile: np.ndarray) -> tuple[int, float]:
    """The choice with most support over all pairs, and its mean support."""
    if choices == 1:
        return 0, 1.0
    support = np.zeros(choices)
    for m in machines:
        yes = 1 / (1 + math.exp(-max(-50.0, min(50.0, 2 * (profile @ m.weights + m.bias)))))
        support[m.yes] += yes
        support[m.no] += 1 - yes
    best = int(np.argmax(support))
    return best, float(support[best] / (choices - 1))


def _margin_weights(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-3, steps: int = 500) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss.

    ``rows`` have length at most sqrt(2), ``sides`` are 1 or -1.  Accelerated
    gradient steps of the size that this bound allows.
    """
    weights = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        short = np.maximum(0.0, 1 - sides * (rows @ ahead))
        slope = penalty * ahead - 2 * (sides * short) @ rows / len(rows)
        last, weights = weights, ahead - slope / (4 + penalty)
        ahead = weights + step / (step + 3) * (weights - last)
    return weights


def _separators(groups: list[np.ndarray]) -> list[Separator]:
    """A machine for each pair of groups of profiles; both sides weigh the same."""
    out = []
    for no, yes in itertools.combinations(range(len(groups)), 2):
        size = max(len(groups[no]), len(groups[yes]))
        rows = np.concatenate([np.resize(groups[g], (size, _BUCKETS)) for g in (no, yes)])
        sides = np.repeat([-1.0, 1.0], len(rows) // 2)
        weights = _margin_weights(np.hstack([rows, np.ones((len(rows), 1))]), sides)
        out.append(Separator(yes, no, weights[:-1], float(weights[-1])))
    return out


def fit_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (text, lang); about ``sample`` rows per language.

    Rows without a language or a letter take no part.  Without any such row
    the model answers ``und`` for every text.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    rows_of = {lang: n for lang, n in known.groupBy("lang").count().toPandas().itertuples(index=False)}
    if not rows_of:
        return LanguageModel([], [], [])
    profile = F.pandas_udf(lambda texts: texts.map(lambda t: trigram_profile(t) if has_letter(t) else None), "array<double>")
    rows = known.sampleBy("lang", {lang: min(1.0, sample / n) for lang, n in rows_of.items()}, seed=7) \
        .select("lang", profile("text").alias("profile")).where("profile is not null").toArrow()
    names, vectors = np.array(rows["lang"].to_pylist()), np.asarray(rows["profile"].combine_chunks().flatten()).reshape(-1, _BUCKETS)
    profiles = {str(lang): vectors[names == lang] for lang in np.unique(names)}
    families = language_families({lang: x.mean(0) for lang, x in profiles.items()})
    groups = [[profiles[lang] for lang in family] for family in families]
    return LanguageModel(families, _separators([np.concatenate(g) for g in groups]),
                         [_separators(g) for g in groups])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the language tags."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1, F.lit(False))
    found = fit_languages(docs.where(~held_out)).column(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
