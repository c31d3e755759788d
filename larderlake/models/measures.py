"""Evaluation metrics for held-out data. Each function returns a single-row DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderlake.functions.money import ratio

_PROBABILITY_BINS = 10_000


def classification_metrics(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the ROC AUC, the mean predicted probability and the actual positive rate.

    Probabilities are binned first to bound the size of the sort.
    """
    bins = scored.groupBy(
        F.floor(F.col(probability_col) * _PROBABILITY_BINS).alias("bin")
    ).agg(
        F.count_if(label_col).cast("double").alias("hits"),
        F.count_if(~F.col(label_col)).cast("double").alias("misses"),
        F.sum(probability_col).alias("expected"),
    )
    n_pos, n_neg = F.col("hits"), F.col("misses")
    n_neg_below = F.sum(n_neg).over(Window.orderBy("bin")) - n_neg / 2
    row_count = F.sum(n_pos + n_neg)
    return bins.withColumn("misses_below", n_neg_below).agg(
        F.zeroifnull(row_count).alias("rows"),
        ratio(F.sum(n_pos * F.col("misses_below")), F.sum(n_pos) * F.sum(n_neg)).alias(
            "roc_area"
        ),
        ratio(F.sum("expected"), row_count).alias("mean_probability"),
        ratio(F.sum(n_pos), row_count).alias("actual_share"),
    )


def regression_metrics(
    scored: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the model and naive ``baseline`` MAE, and the ratio of predicted to actual totals."""
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col(prediction_col) - F.col(label_col))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(baseline - F.col(label_col)))
        .cast("double")
        .alias("baseline_error"),
        ratio(F.sum(prediction_col), F.sum(label_col)).alias("predicted_to_actual"),
    )
