"""Customer churn and spend predictions for the four weeks starting at a cutoff.

Both models train on a snapshot taken four weeks before the cutoff, whose labels are already known,
and then score a snapshot at the cutoff. No data from the cutoff onwards leaks into a prediction.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.functions.columns import clamp
from larderlake.functions.money import total
from larderlake.functions.times import utc_date
from larderlake.models.measures import regression_metrics, classification_metrics
from larderlake.models.regression import Regression
from larderlake.models.store import TRAINING_CUTOFF, ModelStore
from larderlake.plans.conform import filter_purchases
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize

HORIZON_DAYS = 28

# All past purchases contribute, with weights that decay exponentially at these half-lives.
_HALF_LIFE_DAYS = 56
_SHORT_HALF_LIFE_DAYS = 14
_CHURN_THRESHOLD_ORDERS = 8


def build_feature_snapshots(
    orders: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build existing customers' features and labels one horizon before ``cutoff``, and at it.

    The later snapshot has a longer history. To keep the two comparable, each decayed sum is
    normalized by the fraction of its decay weights that falls on days with any purchases.
    """
    age = F.col("age")
    amount = F.greatest(F.col("order_total").cast("double"), F.lit(0.0))
    train_date = cutoff - timedelta(days=HORIZON_DAYS)
    day = utc_date("order_date").alias("day")
    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    purchases = materialize(
        filter_purchases(orders).select("customer_id", day, "order_total")
    )
    trading_days = [row.day for row in purchases.select("day").distinct().collect()]

    def decayed_sum(value: Column, half_life: int) -> Column:
        decay = 0.5 ** (1 / half_life)

        def exposure(as_of: date) -> float:
            weights = (
                decay ** (as_of - day).days for day in trading_days if day < as_of
            )
            return math.fsum(weights) * (1 - decay) / decay or 1.0

        norm = F.when(F.col("vantage") == cutoff, exposure(cutoff)).otherwise(
            exposure(train_date)
        )
        return F.sum(F.when(age > 0, value * F.pow(decay, age) / norm).otherwise(0))

    snapshots = materialize(
        purchases.withColumn("vantage", F.explode(F.lit([train_date, cutoff])))
        .withColumn("age", F.datediff("vantage", "day"))
        .groupBy("customer_id", "vantage")
        .agg(
            F.min(F.when(age > 0, age)).alias("days_idle"),
            F.max(age).alias("days_known"),
            F.count_if(age > 0).alias("orders_ever"),
            decayed_sum(F.lit(1), _HALF_LIFE_DAYS).alias("orders"),
            decayed_sum(F.lit(1), _SHORT_HALF_LIFE_DAYS).alias("fresh_orders"),
            decayed_sum(amount, _HALF_LIFE_DAYS).alias("spend"),
            decayed_sum(amount, _SHORT_HALF_LIFE_DAYS).alias("fresh_spend"),
            (F.count_if(in_horizon) == 0).alias("is_churned"),
            total(F.when(in_horizon, F.col("order_total"))).alias("actual_spend"),
        )
        .dropna(subset="days_idle")
    )
    return snapshots.filter(F.col("vantage") == train_date), snapshots.filter(
        F.col("vantage") == cutoff
    )


def predict_churn(orders: DataFrame, cutoff: date, store: ModelStore) -> DataFrame:
    """Predict each existing customer's probability of no purchase in four weeks from ``cutoff``."""
    train_df, test_df = build_feature_snapshots(orders, cutoff)
    # Inactivity is a stronger churn signal for frequent customers than for occasional ones.
    order_rate = F.col("orders_ever") / (
        F.col("days_known") - F.col("days_idle") + HORIZON_DAYS
    )
    features = {
        "log_fresh_orders": F.log1p("fresh_orders"),
        "orders_missed": clamp(
            order_rate * F.col("days_idle"), 0, _CHURN_THRESHOLD_ORDERS
        ),
    }
    model = Regression(store, features, logistic=True)
    model.train(train_df, F.col("is_churned"))
    scored = model.predict(test_df, "churn_probability")
    scored = store.save_predictions(
        scored.select("customer_id", "is_churned", "churn_probability")
    )
    store.report_quality(
        classification_metrics(scored, "is_churned", "churn_probability")
    )
    return scored


def predict_spend(orders: DataFrame, cutoff: date, store: ModelStore) -> DataFrame:
    """Predict each existing customer's expected spend in the four weeks from ``cutoff``."""
    train_df, test_df = build_feature_snapshots(orders, cutoff)
    features = {
        name: F.col(name) for name in ("orders", "fresh_orders", "spend", "fresh_spend")
    }
    model = Regression(store, features)
    # Frequent buyers have higher variance; unweighted, one business account would dominate the fit.
    model.train(train_df, F.col("actual_spend"), weight=1 / (1 + F.col("fresh_orders")))
    predicted = F.greatest("estimate", F.lit(0.0)).alias("predicted_spend")
    scored = model.predict(test_df, "estimate")
    scored = store.save_predictions(
        scored.select("customer_id", "actual_spend", predicted)
    )
    mean_spend = F.lit(scored.agg(F.avg("actual_spend")).first()[0])
    store.report_quality(
        regression_metrics(scored, "actual_spend", "predicted_spend", mean_spend)
    )
    return scored


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict which customers will make no purchase in the next four weeks.

    Returns one row per customer with a delivered order before ``cutoff``, with the actual outcome
    and the predicted churn probability. The model and its metrics are saved under ``out_dir``.
    """
    store = ModelStore(spark, "customer_churn", out_dir)
    return predict_churn(SilverViews(spark, data_dir).orders, cutoff, store)


def customer_value_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's spend in the next four weeks, the future component of lifetime value.

    Returns one row per customer with a delivered order before ``cutoff``, with the actual and
    predicted spend. The model and its error metrics are saved under ``out_dir``.
    """
    store = ModelStore(spark, "customer_value", out_dir)
    return predict_spend(SilverViews(spark, data_dir).orders, cutoff, store)
