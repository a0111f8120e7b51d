"""Generalized linear models over binned features, stored as a human-readable table of effects.

Rows in the same bins are interchangeable, so MLlib trains on one weighted row per combination of bins instead of on
individual records. Scoring is a native column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple, Self

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.sources.scratch import materialize
from natalens.sources.tables import write_records

_INTERCEPT = "(intercept)"
_SCHEMA = "factor string, effects array<double>"

# An L2 penalty equivalent to two records shrinks the effects of rare levels toward zero and avoids a singular system.
_PENALTY_IN_ROWS = 2


class Factor(NamedTuple):
    """A categorical feature with ``size`` levels. ``level`` is a zero-based index and is never null."""

    level: Column
    size: int


def binned_factor(value: Column, start: float, stop: float, n_bins: int) -> Factor:
    """Discretize a numeric column into equal-width bins.

    Level 0 is null, followed by one level for values below ``start``, the bins, and one for values at or above ``stop``.
    """
    level = F.width_bucket(value, F.lit(start), F.lit(stop), n_bins) + 1
    return Factor(F.coalesce(level, F.lit(0)).cast("int"), n_bins + 3)


def categorical_factor(value: Column | str, levels: list[str]) -> Factor:
    """Encode a value as its one-based index in ``levels``, or 0 if it is null or unknown."""
    position = F.array_position(
        F.lit(levels), F.col(value) if isinstance(value, str) else value
    )
    return Factor(F.coalesce(position, F.lit(0)).cast("int"), len(levels) + 1)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus one effect per level of each factor, on the scale of the family's link function."""

    intercept: float
    effects: Mapping[str, list[float]]

    @classmethod
    def fit(
        cls, rows: DataFrame, factors: Mapping[str, Factor], target: Column, family: str
    ) -> Self:
        """Fit a 'binomial' or 'gaussian' model with equal row weights. Empty input yields a model that scores zero."""
        levels = [
            factor.level.alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": factor.size}}
            )
            for name, factor in factors.items()
        ]
        observations = rows.select(*levels, target.cast("double").alias("label"))
        aggregated = materialize(
            observations.groupBy(*factors).agg(
                F.avg("label").alias("label"), F.count("*").alias("n")
            )
        )
        n_rows = aggregated.agg(F.sum("n")).first()[0]
        if not n_rows:
            return cls(0.0, {})

        encoded_cols = [f"{name}_levels" for name in factors]
        stages = [
            OneHotEncoder(
                inputCols=list(factors), outputCols=encoded_cols, dropLast=False
            ),
            VectorAssembler(inputCols=encoded_cols, outputCol="features"),
            GeneralizedLinearRegression(
                family=family, weightCol="n", regParam=_PENALTY_IN_ROWS / n_rows
            ),
        ]
        model = Pipeline(stages=stages).fit(aggregated).stages[-1]
        coefficients = iter(model.coefficients.toArray().tolist())
        return cls(
            model.intercept,
            {name: list(islice(coefficients, f.size)) for name, f in factors.items()},
        )

    def linear_score(self, factors: Mapping[str, Factor]) -> Column:
        terms = (
            F.get(F.lit(effects), factors[name].level)
            for name, effects in self.effects.items()
        )
        return sum(terms, F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        write_records(
            spark,
            [(_INTERCEPT, [self.intercept]), *self.effects.items()],
            _SCHEMA,
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        effects = dict(spark.read.schema(_SCHEMA).parquet(path).collect())
        return cls(effects.pop(_INTERCEPT)[0], effects)
