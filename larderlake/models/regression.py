"""A generalized linear model with random effects for high-cardinality categorical columns.

There are too many riders and customers for one-hot vectors, which every task would have to hold.
Instead, a few numeric features are fitted with Spark ML, and each categorical column gets a table
with one effect per level, estimated by aggregating residuals and applied with a join. Effects for
rare levels are shrunk towards zero, and null or unseen levels have no effect.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderlake.models.store import ModelStore
from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import materialize_with_metrics

_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class Regression:
    """Linear regression, or logistic regression if ``logistic`` is set.

    ``features`` must be finite and non-null. ``factors`` lists the categorical columns that get
    random effects, coarsest first.
    """

    store: ModelStore
    features: Mapping[str, Column]
    factors: Sequence[str] = ()
    logistic: bool = False

    def train(self, df: DataFrame, label: Column, weight: Column | None = None) -> None:
        """Fit the model to ``df`` and save it."""
        weight = F.lit(1) if weight is None else weight
        numeric_cols = {**self.features, "label": label, "weight": weight}
        double_cols = [
            col.cast("double").alias(name) for name, col in numeric_cols.items()
        ]
        examples, metrics = materialize_with_metrics(
            df.select(*self.factors, *double_cols),
            _rows=F.count("*"),
            _sum=F.sum("label"),
            **{name: F.expr(f"min({name}) < max({name})") for name in numeric_cols},
        )
        coefficients = self._fit(examples, metrics)
        self.store.save_numbers("coefficients", coefficients)
        examples = examples.withColumn("_linear", _linear(coefficients, F.col))
        for factor in self.factors:
            effects = self.store.save(
                f"{factor}_effects", self._estimate_effects(examples, factor)
            )
            examples = _add_effects(examples, effects, factor)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's prediction to ``df`` as ``output_col``."""
        coefficients = self.store.load_numbers("coefficients")
        df = df.withColumn("_linear", _linear(coefficients, self.features.get))
        for factor in self.factors:
            df = _add_effects(df, self.store.load(f"{factor}_effects"), factor)
        return df.withColumn(output_col, self._expected()).drop("_linear")

    def _expected(self) -> Column:
        linear_predictor = F.col("_linear")
        return 1 / (1 + F.exp(-linear_predictor)) if self.logistic else linear_predictor

    def _fit(self, examples: DataFrame, metrics: Mapping) -> dict[str, float]:
        """Fit the coefficients, or only an intercept if the label or every feature is constant."""
        varying_cols = [name for name in self.features if metrics[name]]
        row_count = metrics["_rows"]
        label_sum = metrics["_sum"] or 0.0
        if not (varying_cols and metrics["label"]):
            if self.logistic:
                return {
                    "intercept": math.log(
                        (label_sum + 0.5) / (row_count - label_sum + 0.5)
                    )
                }
            return {"intercept": label_sum / max(row_count, 1)}
        model = GeneralizedLinearRegression(
            family="binomial" if self.logistic else "gaussian",
            weightCol="weight",
            regParam=_RIDGE_PENALTY,
        ).fit(
            VectorAssembler(inputCols=varying_cols, outputCol="features").transform(
                examples
            )
        )
        return {
            "intercept": model.intercept,
            **dict(zip(varying_cols, map(float, model.coefficients))),
        }

    def _estimate_effects(self, examples: DataFrame, factor: str) -> DataFrame:
        """Estimate each level's effect with one Newton step under an empirical Bayes prior.

        The prior variance is the between-level variance not explained by sampling noise.
        """
        expected = self._expected()
        weight = F.col("weight")
        residual = weight * (F.col("label") - expected)
        information = weight * expected * (1 - expected) if self.logistic else weight
        levels, metrics = materialize_with_metrics(
            examples.dropna(subset=factor)
            .groupBy(factor)
            .agg(
                F.sum(residual).alias("residual"),
                F.sum(residual**2).alias("noise"),
                F.sum(information).alias("information"),
                F.sum(information**2).alias("own_information"),
            ),
            spread=F.expr(
                "try_divide(sum(try_divide(residual * residual - noise, information)),"
                " sum(information - try_divide(own_information, information)))"
            ),
            dispersion=F.expr("try_divide(sum(noise), sum(information))"),
        )
        prior_var = max(metrics["spread"] or 0.0, 0.0)
        effect = F.try_divide(
            F.col("residual") * prior_var,
            F.col("information") * prior_var + F.lit(metrics["dispersion"]),
        )
        return levels.select(factor, F.zeroifnull(effect).alias("_effect"))


def _linear(
    coefficients: Mapping[str, float], get_feature: Callable[[str], Column]
) -> Column:
    terms = (
        coefficient * get_feature(name).cast("double")
        for name, coefficient in coefficients.items()
        if name != "intercept"
    )
    return sum(terms, F.lit(coefficients["intercept"]))


def _add_effects(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    joined = skew_aware_join(df, effects, factor, "left")
    return joined.withColumn(
        "_linear", F.col("_linear") + F.zeroifnull("_effect")
    ).drop("_effect")
