"""Demand forecasting and price elasticity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.functions.times import utc_date
from larderlake.models.measures import regression_metrics
from larderlake.models.store import ModelStore
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize

SERIES_KEYS = ["city", "category"]

_HALF_LIFE_DAYS = 28
# A day is an outlier if total units differ from the weekday median by more than this factor.
_OUTLIER_FACTOR = 1.5
_OUTLIER_WEIGHT = 0.05


def with_weekday_seasonality(history: DataFrame) -> DataFrame:
    """Return the total units for each past day, with the median total for its weekday."""
    weekday_median = F.median("units").over(Window.partitionBy("weekday"))
    return (
        history.groupBy("day", F.weekday("day").alias("weekday"))
        .agg(F.greatest(F.sum("units"), F.lit(0)).alias("units"))
        .withColumn("usual_units", weekday_median)
    )


def forecast_units(
    sales: DataFrame, cutoff: date, days: int, store: ModelStore
) -> DataFrame:
    """Forecast daily units per city and category for ``days`` from ``cutoff``, alongside actuals.

    A single series is too sparse to estimate weekly seasonality, so all share the overall pattern.
    Each series has its own level: its share of typical sales over the full history, with older days
    exponentially decayed and outliers such as holidays and outages heavily downweighted. A series
    whose negative quantities outweigh its sales is forecast as 0.
    """
    day = F.col("day")
    age = F.datediff(F.lit(cutoff), "day")
    daily = materialize(
        sales.withColumn("day", utc_date("order_date"))
        .dropna(subset=[*SERIES_KEYS, "day"])
        .groupBy(*SERIES_KEYS, "day")
        .agg(F.zeroifnull(F.sum("qty")).alias("units"))
    )
    history = daily.filter(age > 0)
    units = F.col("units")
    weekday_median = F.col("usual_units")
    is_inlier = units.between(
        weekday_median / _OUTLIER_FACTOR, weekday_median * _OUTLIER_FACTOR
    )
    weight = F.pow(0.5, age / _HALF_LIFE_DAYS) * F.when(is_inlier, 1).otherwise(
        _OUTLIER_WEIGHT
    )
    calendar = store.save(
        "calendar", with_weekday_seasonality(history).withColumn("weight", weight)
    )
    exposure = calendar.agg(F.sum(F.col("weight") * weekday_median)).scalar()
    levels = (
        history.join(calendar.select("day", "weight"), "day", "left")
        .groupBy(*SERIES_KEYS)
        .agg(F.sum(F.col("weight") * units).alias("level"))
        .withColumn("level", F.try_divide("level", exposure))
    )

    horizon = F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=days - 1)))
    last_week = daily.filter(age.between(1, 7)).select(
        *SERIES_KEYS, F.weekday(day).alias("weekday"), units.alias("units_last_week")
    )
    forecasts = store.save_predictions(
        levels.withColumn("day", F.explode(horizon))
        .withColumn("weekday", F.weekday(day))
        .join(calendar.select("weekday", "usual_units").distinct(), "weekday", "left")
        .join(daily, [*SERIES_KEYS, "day"], "left")
        .join(last_week, [*SERIES_KEYS, "weekday"], "left")
        .select(
            *SERIES_KEYS,
            day.alias("forecast_date"),
            F.zeroifnull(units).alias("actual_units"),
            F.greatest(F.col("level") * weekday_median, F.lit(0.0)).alias(
                "forecast_units"
            ),
            F.zeroifnull("units_last_week").alias("naive_units"),
        )
    )
    baseline = F.col("naive_units")
    store.report_quality(
        regression_metrics(forecasts, "actual_units", "forecast_units", baseline)
    )
    return forecasts.drop("naive_units")


def fit_elasticities(sales: DataFrame) -> DataFrame:
    """Regress log quantity on log price per category, with product fixed effects.

    The least-squares slope is the summed within-product covariation divided by the summed price
    variation, so two aggregations give the exact solution for any number of products.
    """
    net_price_x100 = F.col("unit_price") * (100 - F.col("discount_pct"))
    log_price = F.ln(net_price_x100.cast("double") / 100)
    log_qty = F.ln("qty")
    per_product = (
        sales.dropna(subset=["product_id", "category"])
        .filter(
            "qty > 0 AND unit_price > 0 AND discount_pct >= 0 AND discount_pct < 100"
        )
        .groupBy("category", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxy(log_qty, log_price).alias("covariation"),
            F.regr_sxx(log_qty, log_price).alias("variation"),
            (F.min(net_price_x100) < F.max(net_price_x100)).alias("repriced"),
        )
    )
    return per_product.groupBy("category").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("product_count"),
        F.expr(
            "try_divide(sum(covariation) FILTER (WHERE repriced),"
            " sum(variation) FILTER (WHERE repriced))"
        ).alias("elasticity"),
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 3, 11),
    days: int = 14,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast daily units for every city and category for the two weeks from ``cutoff``.

    Returns one row per day for each city and category with prior sales, including the actual units
    delivered. The saved metrics compare the error with a naive baseline that repeats the last week.
    """
    store = ModelStore(spark, "demand_forecast", out_dir)
    return forecast_units(
        SilverViews(spark, data_dir).delivered_lines, cutoff, days, store
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of order line quantity with respect to net price, per category.

    An ``elasticity`` of -0.5 means 0.5% fewer units per 1% price increase. Only within-product
    variation is used, so it is null if no product in the category was sold at more than one price.
    """
    return fit_elasticities(SilverViews(spark, data_dir).delivered_lines)
