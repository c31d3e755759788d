"""Product recommendations from a mixture model of customer tastes.

A taste is a mixture component: a distribution over the product catalog. Each customer belongs to
one of a few tastes. Distributions and memberships are fitted jointly by expectation maximization
(EM). Each step is a join and an aggregation, so the cost is linear in the number of purchases:
there are no product or customer pairs, and no customer is scored against the full catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.functions.money import ratio
from larderlake.functions.times import utc_date
from larderlake.models.store import TRAINING_CUTOFF, ModelStore
from larderlake.operators.cumulative import assign_range_blocks, add_running_totals
from larderlake.operators.joins import KeySet, estimate_key_bytes, skew_aware_join
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize, materialize_with_metrics, shuffle_partitions

# The taste id for overall popularity across all customers, i.e. the best-seller baseline.
GLOBAL_TASTE_ID = -1

# Pseudocounts per product used to smooth each taste, distributed by overall popularity.
_SMOOTHING = 0.5


def fit_taste_mixture(
    purchases: DataFrame, tastes: int, steps: int
) -> tuple[DataFrame, DataFrame]:
    """Estimate each product's ``score`` per ``taste`` and each customer's most likely ``taste``.

    ``purchases`` has one row per customer and product.
    """
    taste_cols = [f"taste_{i}" for i in range(tastes)]
    # Initialize each taste with random product weights. Random customer assignments would
    # average out instead, increasingly so as the number of customers grows.
    initial_weights = [
        f"hash(product_id, '{col}') / 4e9 AS {col}" for col in taste_cols
    ]
    # Shuffle by customer while rows hold only two ids, before adding a column per taste.
    by_customer = purchases.repartition("customer_id")
    log_likelihoods = _sum_per_customer(
        by_customer.selectExpr("customer_id", *initial_weights), taste_cols
    )
    can_broadcast = _can_broadcast_scores(purchases, tastes)
    for _ in range(steps):
        scores = _product_scores(
            purchases,
            _membership_probabilities(log_likelihoods, taste_cols),
            taste_cols,
        )
        log_scores = scores.selectExpr(
            "product_id", *(f"ln({col}) AS {col}" for col in taste_cols)
        )
        if can_broadcast:
            scored_purchases = by_customer.join(F.broadcast(log_scores), "product_id")
        else:
            scored_purchases = skew_aware_join(purchases, log_scores, "product_id")
        log_likelihoods = _sum_per_customer(scored_purchases, taste_cols)

    vector = f"array({', '.join(taste_cols)})"
    by_taste = scores.selectExpr(
        "product_id", f"posexplode({vector}) AS (taste, score)"
    )
    global_scores = scores.selectExpr("product_id", str(GLOBAL_TASTE_ID), "popularity")
    best_taste = f"int(array_position({vector}, array_max({vector})) - 1) AS taste"
    customers = log_likelihoods.selectExpr("customer_id", best_taste, "products_bought")
    return by_taste.union(global_scores), customers


def rank_products(scores: DataFrame) -> DataFrame:
    """Add ``place``, each product's 1-based rank within each taste."""
    order = ["taste", F.desc("score"), "product_id"]
    ranked = add_running_totals(
        assign_range_blocks(scores.withColumn("count", F.lit(1)), order),
        ["taste"],
        order,
        ["count"],
    )
    return ranked.selectExpr("taste", "running_count AS place", "product_id", "score")


def top_unpurchased_products(
    customers: DataFrame, rankings: DataFrame, purchases: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` highest-ranked unpurchased products for each customer and taste.

    For a customer who bought n products these always rank in the first n + ``top``, so limiting
    candidates to those ranks gives an exact result.
    """
    ranks = F.explode(F.sequence(F.lit(1), F.col("products_bought") + top))
    # Each row explodes into dozens, so set the partition count rather than rely on the input size.
    n_partitions = shuffle_partitions(customers.sparkSession)
    customer_ranks = customers.repartition(n_partitions, "customer_id").withColumn(
        "place", ranks
    )
    candidates = skew_aware_join(customer_ranks, rankings, ["taste", "place"])
    position = F.row_number().over(
        Window.partitionBy("customer_id", "taste").orderBy("place")
    )
    return (
        candidates.join(purchases, ["customer_id", "product_id"], "anti")
        .select(
            "customer_id",
            position.alias("list_position"),
            "product_id",
            "score",
            "taste",
        )
        .filter(F.col("list_position") <= top)
    )


def recommend(
    sales: DataFrame,
    cutoff: date,
    store: ModelStore,
    top: int = 10,
    *,
    tastes: int = 16,
    steps: int = 4,
) -> DataFrame:
    """Train on purchases before ``cutoff`` and recommend ``top`` new products to each customer."""
    history = materialize(
        sales.dropna(subset=["customer_id", "product_id", "order_date"])
        .groupBy("customer_id", "product_id")
        .agg((utc_date(F.min("order_date")) < cutoff).alias("is_past"))
    )
    purchases = history.filter("is_past").drop("is_past")
    scores, customers = fit_taste_mixture(purchases, tastes, steps)
    rankings = store.save("product_rankings", rank_products(scores))
    customers = store.save("customer_tastes", customers)

    with_baseline = customers.withColumn(
        "taste", F.explode(F.array("taste", F.lit(GLOBAL_TASTE_ID)))
    )
    predictions = store.save(
        "predictions", top_unpurchased_products(with_baseline, rankings, purchases, top)
    )
    is_personalized = F.col("taste") != GLOBAL_TASTE_ID
    hits = predictions.join(
        history.filter("NOT is_past"), ["customer_id", "product_id"], "semi"
    ).agg(
        F.count_if(is_personalized).alias("hits"),
        F.count_if(~is_personalized).alias("best_seller_hits"),
    )
    store.report_quality(hits.withColumn("gain", ratio("hits", "best_seller_hits")))
    return predictions.filter(is_personalized).drop("taste")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    cutoff: date = TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend the unpurchased products that each customer is most likely to buy.

    Returns up to ``top`` rows, ranked best first, per customer with a purchase before ``cutoff``.
    The saved metrics compare hits after the cutoff with those of a best-seller baseline.
    """
    store = ModelStore(spark, "product_recommendations", out_dir)
    return recommend(
        SilverViews(spark, data_dir).delivered_products, cutoff, store, top
    )


def _can_broadcast_scores(purchases: DataFrame, tastes: int) -> bool:
    """Check whether one row per product, with a double per taste, is small enough to broadcast."""
    products = purchases.select("product_id").distinct()
    (size_bytes,) = products.agg(
        F.sum(estimate_key_bytes("product_id") + 8 * tastes)
    ).first()
    return KeySet(products, size_bytes).is_small


def _membership_probabilities(
    log_likelihoods: DataFrame, taste_cols: list[str]
) -> DataFrame:
    """Convert each customer's log-likelihoods to membership probabilities with a softmax."""
    with_max = log_likelihoods.selectExpr(
        "*", f"array_max(array({', '.join(taste_cols)})) AS best"
    )
    odds = with_max.selectExpr(
        "customer_id", *(f"exp({col} - best) AS {col}" for col in taste_cols)
    )
    odds = odds.selectExpr("*", f"{' + '.join(taste_cols)} AS overall")
    return odds.selectExpr(
        "customer_id", *(f"{col} / overall AS {col}" for col in taste_cols)
    )


def _product_scores(
    purchases: DataFrame, memberships: DataFrame, taste_cols: list[str]
) -> DataFrame:
    """Compute each product's smoothed share of purchases per taste, and its overall popularity."""
    counts, metrics = materialize_with_metrics(
        skew_aware_join(purchases, memberships, "customer_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("buyers"), *_sum_exprs(taste_cols)),
        products=F.count("*"),
        **{col: F.expr(f"ifnull(sum({col}), 1)") for col in ["buyers", *taste_cols]},
    )
    prior = _SMOOTHING * metrics["products"]
    return counts.withColumn(
        "popularity", F.col("buyers") / metrics["buyers"]
    ).selectExpr(
        "product_id",
        "popularity",
        *(
            f"({col} + {prior}D * popularity) / {metrics[col] + prior}D AS {col}"
            for col in taste_cols
        ),
    )


def _sum_per_customer(purchases: DataFrame, taste_cols: list[str]) -> DataFrame:
    """Sum per-purchase log-likelihoods by customer for each taste, and count products bought."""
    products_bought = F.count("*").alias("products_bought")
    return purchases.groupBy("customer_id").agg(
        products_bought, *_sum_exprs(taste_cols)
    )


def _sum_exprs(cols: list[str]) -> list[Column]:
    return [F.expr(f"sum({col}) AS {col}") for col in cols]
