"""Predict order return probability from features available at checkout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.functions.columns import has_status
from larderlake.functions.times import utc_date, utc_hour
from larderlake.models.measures import classification_metrics
from larderlake.models.regression import Regression
from larderlake.models.store import TRAINING_CUTOFF, ModelStore
from larderlake.operators.joins import disable_broadcast, skew_aware_join
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize, materialize_with_metrics

# Smoothing prior: each category gets this many pseudo-orders at the overall return rate.
_PRIOR_ORDERS = 50


def predict_returns(
    orders: DataFrame, order_items: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Train on delivered and returned orders placed before ``cutoff``, and score the later ones.

    Features cover basket contents, payment mode, order time and the customer ID.
    """
    is_past = F.col("is_past")
    label = F.col("is_returned").cast("int")
    outcomes, metrics = materialize_with_metrics(
        orders.filter(has_status("delivered", "returned"))
        .dropna(subset=["order_id", "order_date"])
        .select(
            "order_id",
            "customer_id",
            F.lower(F.trim("payment_mode")).alias("payment_mode"),
            utc_hour("order_date").alias("hour"),
            has_status("returned").alias("is_returned"),
            (utc_date("order_date") < cutoff).alias("is_past"),
        ),
        usual_rate=F.avg(F.when(is_past, label)),
    )
    line_counts = materialize(order_items.groupBy("order_id", "category").count())
    excess_risk = F.sum(label - (metrics["usual_rate"] or 0.0)) / (
        F.count("*") + _PRIOR_ORDERS
    )
    train_line_counts = line_counts.join(
        disable_broadcast(outcomes.filter(is_past)), "order_id"
    )
    category_risks = train_line_counts.groupBy("category").agg(
        excess_risk.alias("risk")
    )
    category_risks = store.save("category_risks", category_risks)
    baskets = (
        skew_aware_join(line_counts, category_risks, "category", "left")
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("lines"),
            F.sum(F.col("count") * F.col("risk")).alias("risk"),
        )
    )
    examples = materialize(
        outcomes.join(disable_broadcast(baskets), "order_id", "left")
    )

    features = {
        "basket_risk_points": 100 * F.zeroifnull(F.col("risk") / F.col("lines")),
        "log_lines": F.log1p(F.zeroifnull("lines")),
        "no_lines": F.isnull("lines"),
        "at_night": ~F.col("hour").between(7, 20),
    }
    model = Regression(store, features, ("payment_mode", "customer_id"), logistic=True)
    model.train(examples.filter(is_past), label)
    scored = model.predict(examples.filter(~is_past), "return_probability")
    scored = store.save_predictions(
        scored.select("order_id", "is_returned", "return_probability")
    )
    store.report_quality(
        classification_metrics(scored, "is_returned", "return_probability")
    )
    return scored


def order_return_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict at checkout how likely an order is to be returned.

    Trains on delivered and returned orders before ``cutoff``, and returns the label and predicted
    probability for later orders. The model and its metrics are saved under ``out_dir``.
    """
    views = SilverViews(spark, data_dir)
    store = ModelStore(spark, "order_return", out_dir)
    return predict_returns(views.order_headers, views.order_items, cutoff, store)
