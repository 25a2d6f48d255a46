"""Imputation, scaling and category encoders as fit/apply pairs.

Fitting runs one aggregate over the data and keeps only bounded statistics
(two numbers per feature, or the list of known categories); applying is a
map-only projection, so a fitted preprocessor also works on a stream.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .relational import broadcast_bounded

# An encoder with more categories than this is not a sensible feature.
MAX_CATEGORIES = 10_000


@dataclass
class ScalerModel:
    """Mean imputation followed by centring and division by the population
    standard deviation of the imputed column (a zero deviation only centres)."""
    features: list[str]
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    prefix: str = "z_"

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        cols = [F.col(c) for c in keep]
        for f in self.features:
            mean = self.means.get(f)
            std = self.stds.get(f) or 0.0
            filled = F.coalesce(F.col(f).cast("double"), F.lit(mean).cast("double"))
            z = filled - F.lit(mean) if mean is not None else filled
            if std > 0:
                z = z / F.lit(std)
            cols.append(z.alias(f"{self.prefix}{f}"))
        return df.select(*cols)

    def impute(self, df: DataFrame) -> DataFrame:
        """Only the mean imputation, in raw units."""
        return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(self.means.get(f)))
                               for f in self.features})

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "means": self.means, "stds": self.stds,
                           "prefix": self.prefix})

    @classmethod
    def from_json(cls, text: str) -> "ScalerModel":
        d = json.loads(text)
        return cls(d["features"], d["means"], d["stds"], d.get("prefix", "z_"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.means.get(f), self.stds.get(f)) for f in self.features]
        return spark.createDataFrame(rows, "feature string, mean double, std double")


def fit_scaler(df: DataFrame, features: Sequence[str], prefix: str = "z_") -> ScalerModel:
    """One pass: per feature the mean of present values and the population
    deviation after filling the missing ones with that mean.

    Filling with the mean adds zero-deviation rows, so the imputed variance
    is the present values' population variance times present / all.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.var_pop(x).alias(f"v_{f}"), F.count(x).alias(f"c_{f}")]
    row = df.agg(*aggs).first()
    n = row["__n"]
    means, stds = {}, {}
    for f in features:
        m, v, c = row[f"m_{f}"], row[f"v_{f}"], row[f"c_{f}"]
        means[f] = m
        var = (v or 0.0) * c / n if n else 0.0
        stds[f] = math.sqrt(var) if var > 0 else 0.0
    return ScalerModel(list(features), means, stds, prefix)


def most_frequent(df: DataFrame, col: str):
    """The most frequent present value, ties to the smallest; None if none."""
    top = (df.filter(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).limit(1).collect())
    return top[0][0] if top else None


@dataclass
class ModeImputer:
    values: dict[str, object]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in self.values.items()})


def fit_mode_imputer(df: DataFrame, cols: Sequence[str]) -> ModeImputer:
    """Fill categories with their most frequent value (one small aggregate per column)."""
    return ModeImputer({c: most_frequent(df, c) for c in cols})


def learn_categories(df: DataFrame, col: str, max_categories: int = MAX_CATEGORIES) -> list:
    """Distinct present values sorted ascending (exact, case-sensitive)."""
    values = (df.select(col).filter(F.col(col).isNotNull()).distinct()
              .orderBy(col).limit(max_categories + 1).collect())
    if len(values) > max_categories:
        raise ValueError(f"{col} has more than {max_categories} categories")
    return [r[0] for r in values]


def ordinal_codes(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """0-based rank of each present value among the distinct values in text
    order, as a (value, code) table to join on; the number of distinct
    values is checked before it is built."""
    cats = learn_categories(df, col)
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cats)],
                                 f"{col} string, {out} int")


def ordinal_encode(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    codes = broadcast_bounded(ordinal_codes(df, col, out), MAX_CATEGORIES)
    return df.join(codes, col, "left")


def one_hot(col: str, categories: Sequence[str]):
    """Indicator array, one entry per learned category in order; a missing
    or unseen value gives all zeros."""
    return F.array(*[F.when(F.col(col) == F.lit(c), 1).otherwise(0) for c in categories])


@dataclass(frozen=True)
class Preprocessor:
    """Numeric and categorical columns as one array of numbers: scaled values
    first, then an indicator for each category seen in the fit."""
    scaler: ScalerModel
    modes: dict[str, str | None]
    categories: dict[str, list[str]]

    def entry_names(self) -> list[str]:
        return [*self.scaler.features, *(f"{c}={v}" for c, values in self.categories.items() for v in values)]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep``, ``features`` and ``n_unseen``: values of the row that the fit didn't see. A
        missing number becomes 0, a missing category the most frequent one."""
        scaled = self.scaler.transform(df, [*keep, *self.categories])
        zeros = F.array().cast("array<double>")

        def indicators(col: str) -> Column:
            value = F.coalesce(col, F.lit(self.modes[col]))
            return F.transform(F.array(*[F.lit(v) for v in self.categories[col]]), lambda v: (v == value).cast("double"))
        flags = [indicators(c) if values else zeros for c, values in self.categories.items()]
        numbers = F.array(*[F.coalesce(f"{self.scaler.prefix}{f}", F.lit(0.0)) for f in self.scaler.features])
        seen = F.aggregate(F.concat(zeros, *flags), F.lit(0.0), lambda total, v: total + v)
        return scaled.select(*keep, F.concat(numbers, *flags).alias("features"), (F.lit(len(flags)) - seen).cast("int").alias("n_unseen"))

    def to_json(self) -> str:
        return json.dumps({"scaler": json.loads(self.scaler.to_json()), "modes": self.modes, "categories": self.categories,
                           "entries": self.entry_names()})

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        d = json.loads(text)
        return cls(ScalerModel.from_json(json.dumps(d["scaler"])), d["modes"], d["categories"])


def fit_preprocessor(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> Preprocessor:
    """Means and deviations of the numeric columns, modes and sorted categories of the others."""
    return Preprocessor(fit_scaler(df, numeric), fit_mode_imputer(df, categorical).values,
                        {c: learn_categories(df, c) for c in categorical})


def save_json(spark: SparkSession, path: str, payload: str) -> None:
    """Store a small model description as a one-row table (replaced whole)."""
    spark.createDataFrame([(payload,)], "model string").coalesce(1).write.mode("overwrite").json(path)


def load_json(spark: SparkSession, path: str) -> str:
    return spark.read.json(path).first()["model"]


def model_path(root: str, name: str) -> str:
    return os.path.join(root, "models", name)
