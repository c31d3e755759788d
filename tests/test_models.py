"""Tests that models beat baselines on held-out weeks, score dirty data and avoid data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from larderlake.catalog import discover_jobs
from larderlake.models.customer_outlook import build_feature_snapshots
from larderlake.models.measures import classification_metrics
from larderlake.models.regression import Regression
from larderlake.models.store import TRAINING_CUTOFF, ModelStore
from larderlake.plans.views import SilverViews
from larderlake.runtime import run_concurrently
from tests.builders import make_df, line, order, read_data_dir, write_data_dir
from tests.support import assert_same_rows, query_duckdb

JOBS = discover_jobs()
CUTOFF = str(TRAINING_CUTOFF)
FORECAST_START = date(2024, 3, 11)

BUYERS_SQL = """
    FROM (SELECT *, order_date::DATE - DATE '2024-02-26' AS day FROM {{silver_orders}})
    WHERE status = 'delivered' AND customer_id IS NOT NULL GROUP BY 1 HAVING min(day) < 0"""
# Queries for the rows each model must score, limited to the leading non-prediction columns.
FACT_QUERIES = {
    "delivery_duration_model": """
        SELECT delivery_id, delivery_duration_mins FROM {{silver_delivery_logs}}
        WHERE delivery_id IS NOT NULL AND status = 'success' AND pickup_time >= '2024-02-26'
          AND delivery_duration_mins > 0 AND delivery_duration_mins <= 240""",
    "delivery_failure_model": """
        SELECT delivery_id, status = 'failed' FROM {{silver_delivery_logs}}
        WHERE delivery_id IS NOT NULL AND status IN ('success', 'failed')
          AND pickup_time >= '2024-02-26'""",
    "order_return_model": """
        SELECT order_id, status = 'returned' FROM {{silver_orders}}
        WHERE order_id IS NOT NULL AND status IN ('delivered', 'returned')
          AND order_date >= '2024-02-26'""",
    "customer_churn_model": f"SELECT customer_id, NOT bool_or(day BETWEEN 0 AND 27) {BUYERS_SQL}",
    "customer_value_model": f"""
        SELECT customer_id, coalesce(sum(order_total) FILTER (day BETWEEN 0 AND 27), 0) {BUYERS_SQL}""",
    "customer_segments": """
        SELECT customer_id, recency_days, order_count, total_spend FROM {{customer_rfm}}""",
    "demand_forecast": """
        SELECT city, category, day::DATE, coalesce(sum(qty) FILTER (order_date::DATE = day), 0)
        FROM {{sold_lines}}, range(DATE '2024-03-11', DATE '2024-03-25', INTERVAL 1 DAY) AS t (day)
        WHERE city IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL HAVING min(order_date) < '2024-03-11'""",
}
MODELS = [*FACT_QUERIES, "product_recommendations"]


def run_models(spark, data_dir, names=MODELS):
    def run_model(name):
        return JOBS[name](spark, data_dir).toArrow().to_pandas()

    return dict(zip(names, run_concurrently(spark, run_model, names)))


@pytest.fixture(scope="module")
def scored(spark, medium_dir):
    return run_models(spark, medium_dir)


@pytest.fixture(scope="module")
def scored_dirty(spark, dirty_dir):
    return run_models(spark, dirty_dir)


@pytest.fixture(
    params=[("scored", "medium_dir"), ("scored_dirty", "dirty_dir")], ids=min
)
def results_and_folder(request):
    return [request.getfixturevalue(name) for name in request.param]


def roc_area(labels, probabilities) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (probabilities.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def split_purchases_at_cutoff(data_dir) -> tuple[dict, dict]:
    history = defaultdict(set)
    holdout = defaultdict(set)
    sql = (
        "SELECT customer_id, product_id, order_date < '2024-02-26' FROM {{sold_lines}}"
    )
    for customer, product, is_before_cutoff in query_duckdb(data_dir, sql):
        if None not in (customer, product, is_before_cutoff):
            (history if is_before_cutoff else holdout)[customer].add(product)
    return history, holdout


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_every_row_has_valid_prediction(results_and_folder, name):
    results, data_dir = results_and_folder
    facts_df = results[name].iloc[:, :-1]
    predictions = results[name].iloc[:, -1]
    assert_same_rows(
        facts_df.itertuples(index=False), query_duckdb(data_dir, FACT_QUERIES[name])
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and predictions.min() >= 0
    )
    assert predictions.max() <= 1 or not predictions.name.endswith("probability")


@pytest.mark.parametrize(
    ("name", "least_area", "most_bias"),
    [
        ("delivery_failure_model", 0.65, 0.04),
        ("order_return_model", 0.64, 0.04),
        ("customer_churn_model", 0.75, 0.12),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    scored, name, least_area, most_bias
):
    labels = scored[name].iloc[:, 1]
    probabilities = scored[name].iloc[:, 2]
    assert roc_area(labels, probabilities) >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=most_bias)


def test_duration_model_beats_median_baseline(scored):
    trips_df = scored["delivery_duration_model"]
    baseline_mae = (trips_df.actual_mins - trips_df.actual_mins.median()).abs().mean()
    assert (
        trips_df.actual_mins - trips_df.predicted_mins
    ).abs().mean() <= 0.65 * baseline_mae


def test_customer_value_model_beats_mean_baseline_and_approximates_total_spend(scored):
    customers_df = scored["customer_value_model"]
    actual = customers_df.actual_spend.astype(float)
    predicted = customers_df.predicted_spend
    assert (actual - predicted).abs().mean() <= 0.85 * (
        actual - actual.mean()
    ).abs().mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_forecast_beats_seasonal_naive_baseline(scored, medium_dir):
    sql = "SELECT city, category, order_date::DATE, sum(qty) FROM {{sold_lines}} GROUP BY ALL"
    units = {row[:3]: row[3] or 0 for row in query_duckdb(medium_dir, sql)}
    df = scored["demand_forecast"]
    last_monday = FORECAST_START - timedelta(weeks=1)
    baseline = [
        units.get((city, category, last_monday + timedelta(days=day.weekday())), 0)
        for city, category, day in zip(df.city, df.category, df.forecast_date)
    ]
    actual = df.actual_units
    assert (actual - df.forecast_units).abs().sum() <= 0.9 * (
        actual - baseline
    ).abs().sum()
    assert df.forecast_units.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_segments_have_low_inertia_and_match_nearest_centroid(scored):
    customers_df = scored["customer_segments"]
    log_rfm = np.log1p(customers_df.iloc[:, 1:4].astype(float).clip(lower=0).to_numpy())
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers_df.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.33 * (features**2).sum()


def test_each_customer_gets_full_ranked_list_of_unpurchased_products(
    results_and_folder,
):
    results, data_dir = results_and_folder
    history, _ = split_purchases_at_cutoff(data_dir)
    products = set().union(*history.values())
    recs_df = results["product_recommendations"]
    assert set(recs_df.customer_id) == {
        customer for customer in history if products - history[customer]
    }
    for customer, group_df in recs_df.sort_values("list_position").groupby(
        "customer_id"
    ):
        candidates = products - history[customer]
        assert list(group_df.list_position) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert group_df.product_id.is_unique and set(group_df.product_id) <= candidates
        assert (
            group_df.score.is_monotonic_decreasing and np.isfinite(group_df.score).all()
        )


def test_recommendations_beat_popularity_baseline(scored, medium_dir):
    history, holdout = split_purchases_at_cutoff(medium_dir)
    customer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers if p not in purchased][:10]
            )
        )
        for customer, purchased in history.items()
    )
    recs_df = scored["product_recommendations"]
    hits = sum(
        item in holdout[customer]
        for customer, item in zip(recs_df.customer_id, recs_df.product_id)
    )
    assert hits >= 1.2 * baseline_hits


def copy_with_altered_outcomes(data_dir, out_dir, start: str) -> str:
    """Copy the dataset to ``out_dir``, altering outcomes on or after ``start``.

    Delivered orders become returned. Successful and failed deliveries become successful
    three-hour deliveries.
    """
    tables = read_data_dir(data_dir)
    for row in tables["raw_orders"]:
        if (row["order_date"] or "") >= start and row["status"] == "delivered":
            row["status"] = "returned"
    sql = "SELECT delivery_id, pickup_time FROM {{silver_delivery_logs}}"
    pickup_times = {
        key: ts for key, ts in query_duckdb(data_dir, sql) if ts and str(ts) >= start
    }
    for row in tables["raw_delivery_logs"]:
        if row["delivery_id"] in pickup_times and row["status"] in (
            "success",
            "failed",
        ):
            delivery_time = pickup_times[row["delivery_id"]] + timedelta(hours=3)
            row.update(status="success", delivery_time=str(delivery_time))
    return write_data_dir(out_dir, **tables)


def assert_same_predictions(before_df, after_df, join_keys):
    joined_df = before_df.merge(after_df, on=join_keys, suffixes=("", "_after"))
    pred_col = before_df.columns[-1]
    assert len(joined_df) >= 0.99 * len(before_df)
    assert np.allclose(
        joined_df[pred_col], joined_df[f"{pred_col}_after"], rtol=1e-6, atol=0
    )


def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, scored, medium_dir, tmp_path
):
    names = [
        name for name in MODELS if name not in ("customer_segments", "demand_forecast")
    ]
    rescored = run_models(
        spark, copy_with_altered_outcomes(medium_dir, tmp_path, CUTOFF), names
    )
    for name, after_df in rescored.items():
        join_keys = [column for column in after_df.columns if column.endswith("_id")]
        assert_same_predictions(scored[name], after_df, join_keys)


def test_forecast_period_sales_do_not_leak_into_forecast(
    spark, scored, medium_dir, tmp_path
):
    data_dir = copy_with_altered_outcomes(medium_dir, tmp_path, str(FORECAST_START))
    (after_df,) = run_models(spark, data_dir, ["demand_forecast"]).values()
    assert after_df.actual_units.sum() == 0
    assert_same_predictions(
        scored["demand_forecast"], after_df, list(after_df.columns[:3])
    )


def test_100_day_old_sale_has_nonzero_weight(spark, tmp_path):
    def make_order(name, age_days):
        order_date = f"{FORECAST_START - timedelta(days=age_days)} 10:00:00"
        return order(f"O{age_days}", customer_id=name, city=name, order_date=order_date)

    orders = [
        make_order("old", 100),
        *(make_order("recent", age_days) for age_days in range(1, 8)),
    ]
    lines = [
        line(row["order_id"], row["order_id"], category="Pantry") for row in orders
    ]
    data_dir = write_data_dir(tmp_path, raw_orders=orders, raw_order_items=lines)
    forecast_df = JOBS["demand_forecast"](spark, data_dir).where("city = 'old'")
    assert forecast_df.where("forecast_units > 0").count() == 14
    _, features_df = build_feature_snapshots(
        SilverViews(spark, data_dir).orders, FORECAST_START
    )
    customer = features_df.where("customer_id = 'old'").first()
    assert (
        0 < customer.fresh_orders < customer.orders
        and customer.spend == pytest.approx(10 * customer.orders)
    )


def test_regression_fits_slope_from_two_rows(spark, tmp_path):
    model = Regression(ModelStore(spark, "m", str(tmp_path)), {"x": F.col("x")})
    model.train(make_df(spark, "x int, y double", [(0, 1.0), (1, 3.0)]), F.col("y"))
    assert model.predict(
        make_df(spark, "x int", [[2]]), "y"
    ).first().y == pytest.approx(5, abs=0.01)


def test_saved_regression_recovers_coefficients_and_scores_unseen_categories(
    spark, tmp_path
):
    effects = {"fast": -5, "slow": 5}
    rows = [
        (x, rider, 2.0 * x + effects[rider]) for x in range(200) for rider in effects
    ]

    def make_model():
        return Regression(
            ModelStore(spark, "m", str(tmp_path)), {"x": F.col("x")}, ["rider"]
        )

    make_model().train(
        make_df(spark, "x int, rider string, y double", rows), F.col("y")
    )
    test_df = make_df(
        spark, "x int, rider string", [(10, rider) for rider in (*effects, "new", None)]
    )
    predicted = dict(make_model().predict(test_df, "y").select("rider", "y").collect())
    assert predicted == pytest.approx(
        {"fast": 15, "slow": 25, "new": 20, None: 20}, abs=0.1
    )


def test_roc_auc_gives_ties_half_credit(spark):
    df = make_df(spark, "hit int, p double", [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)])
    metrics_df = classification_metrics(
        df.selectExpr("hit = 1 AS hit", "p"), "hit", "p"
    )
    assert_same_rows(metrics_df, [(4.0, 0.875, 0.5, 0.5)])
