"""Predict delivery duration and failure at pickup from zone, rider, distance and time of day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.functions.columns import clamp, has_status
from larderlake.functions.times import utc_date, utc_hour
from larderlake.models.measures import regression_metrics, classification_metrics
from larderlake.models.regression import Regression
from larderlake.models.store import TRAINING_CUTOFF, ModelStore
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize

MAX_TRIP_MINUTES = 240
MAX_TRIP_KM = 100

_FACTORS = ("hour", "zone", "rider_id")


def predict_durations(
    delivery_logs: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Train on successful trips with a valid duration before ``cutoff``, and score the rest."""
    minutes = F.col("delivery_duration_mins")
    is_valid = has_status("success") & (minutes > 0) & (minutes <= MAX_TRIP_MINUTES)
    train_df, test_df = _split_at_cutoff(
        delivery_logs.filter(is_valid), minutes.alias("actual_mins"), cutoff
    )
    # Traffic, zone and rider effects are multiplicative, so they are additive on a log scale.
    model = Regression(store, _distance_features(), _FACTORS)
    model.train(train_df, F.ln("actual_mins"))
    predicted = clamp(F.exp("log_minutes"), 0.01, MAX_TRIP_MINUTES).alias(
        "predicted_mins"
    )
    scored = model.predict(test_df, "log_minutes")
    scored = store.save_predictions(
        scored.select("delivery_id", "actual_mins", predicted)
    )
    train_median = train_df.agg(F.percentile_approx("actual_mins", 0.5)).first()[0]
    store.report_quality(
        regression_metrics(scored, "actual_mins", "predicted_mins", F.lit(train_median))
    )
    return scored


def predict_failures(
    delivery_logs: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Train on completed attempts before ``cutoff``, and predict failure probability for the rest."""
    completed = delivery_logs.filter(has_status("success", "failed")).dropna(
        subset="pickup_time"
    )
    train_df, test_df = _split_at_cutoff(
        completed, has_status("failed").alias("is_failed"), cutoff
    )
    model = Regression(store, _distance_features(), _FACTORS, logistic=True)
    model.train(train_df, F.col("is_failed"))
    columns = ["delivery_id", "is_failed", "failure_probability"]
    scored = store.save_predictions(
        model.predict(test_df, "failure_probability").select(columns)
    )
    store.report_quality(
        classification_metrics(scored, "is_failed", "failure_probability")
    )
    return scored


def delivery_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict at pickup how many minutes a delivery will take.

    Trains on successful trips of up to four hours before ``cutoff``, and returns the actual and
    predicted minutes for later trips. The model and its metrics are saved under ``out_dir``.
    """
    store = ModelStore(spark, "delivery_duration", out_dir)
    return predict_durations(SilverViews(spark, data_dir).delivery_logs, cutoff, store)


def delivery_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict at pickup how likely a delivery attempt is to fail.

    Trains on successful and failed attempts before ``cutoff``, and returns the label and predicted
    probability for later attempts. The model and its metrics are saved under ``out_dir``.
    """
    store = ModelStore(spark, "delivery_failure", out_dir)
    return predict_failures(SilverViews(spark, data_dir).delivery_logs, cutoff, store)


def _split_at_cutoff(
    attempts: DataFrame, label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return pickup features and the label, split into attempts before ``cutoff`` and the rest."""
    raw_distance = F.col("distance_km").cast("double")
    # Some devices log metres instead of kilometres.
    km = F.when(raw_distance > MAX_TRIP_KM, raw_distance / 1000).otherwise(raw_distance)
    examples = materialize(
        attempts.dropna(subset="delivery_id").select(
            "delivery_id",
            label,
            "rider_id",
            F.lower(F.trim("zone")).alias("zone"),
            utc_hour("pickup_time").alias("hour"),
            F.when((km > 0) & (km <= MAX_TRIP_KM), km).alias("distance"),
            (utc_date("pickup_time") < cutoff).eqNullSafe(True).alias("is_past"),
        )
    )
    return examples.filter("is_past"), examples.filter("NOT is_past")


def _distance_features() -> dict[str, Column]:
    km = F.zeroifnull("distance")
    return {"km": km, "log_km": F.log1p(km), "km_unknown": F.isnull("distance")}
