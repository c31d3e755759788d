"""Market basket analysis. A basket is the set of products in one delivered order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import ORDER_ITEMS
from larderlake.functions.columns import has_status
from larderlake.functions.money import ratio
from larderlake.operators.baskets import Baskets, frequent_itemsets, pair_counts
from larderlake.operators.communities import find_communities
from larderlake.operators.joins import skew_aware_join
from larderlake.operators.pagerank import basket_pagerank
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize, release_materialized

_PRODUCT, _HUB = "p", "h"


def delivered_baskets(order_items: DataFrame, orders: DataFrame) -> Baskets:
    """Build one basket per delivered order, ignoring quantities and duplicate lines."""
    delivered_orders = orders.filter(has_status("delivered"))
    return Baskets.of(order_items, "order_id", "product_id", among=delivered_orders)


def pair_affinity(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Compute lift and confidence in both directions for pairs in ``min_baskets`` or more baskets."""
    pairs = pair_counts(baskets, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    item_counts = baskets.members.groupBy("item").count()
    for product_col, count_col in (
        ("product_a", "baskets_a"),
        ("product_b", "baskets_b"),
    ):
        pairs = skew_aware_join(
            pairs, item_counts.toDF(product_col, count_col), product_col
        )
    confidence_ab = ratio("pair_baskets", "baskets_a")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        confidence_ab.alias("confidence_ab"),
        ratio("pair_baskets", "baskets_b").alias("confidence_ba"),
        ratio(confidence_ab * baskets.count, "baskets_b").alias("lift"),
    )


def bundle_candidates(
    baskets: Baskets, min_baskets: int, min_support: float
) -> DataFrame:
    """Return the frequent itemsets that meet both ``min_baskets`` and ``min_support``."""
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))
    return frequent_itemsets(baskets, min_count).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        F.col("count").alias("basket_count"),
        ratio("count", F.lit(baskets.count)).alias("support"),
    )


def build_copurchase_edges(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Build edges between type-prefixed node ids ``a`` and ``b``, weighted by basket ``count``.

    When ``min_baskets`` is 1 or less, a bulk order is not expanded into pairs. It becomes a hub
    node with an edge of weight 1 to each of its products.
    """

    def node_id(column: str, prefix: str = _PRODUCT) -> Column:
        return F.concat(F.lit(prefix), column)

    pairs = pair_counts(baskets if min_baskets > 1 else baskets.ordinary(), min_baskets)
    edges = pairs.withColumns({"a": node_id("a"), "b": node_id("b")})
    if min_baskets > 1:
        return edges
    return edges.union(
        baskets.bulk().members.select(
            node_id("item"), node_id("basket", _HUB), F.lit(1)
        )
    )


def assign_product_communities(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Assign each sold product to a community and compute its intra-community edge weight share."""
    edges = materialize(build_copurchase_edges(baskets, min_baskets))
    membership = find_communities(edges)
    nodes = materialize(
        baskets.members.groupBy(F.concat(F.lit(_PRODUCT), "item").alias("node"), "item")
        .agg(F.count("*").alias("baskets"))
        .join(membership, "node", "full")
        .withColumn("community", F.coalesce("community", "node"))
    )
    release_materialized(membership)
    products = nodes.dropna(subset="item")
    communities = products.groupBy("community").agg(
        F.min_by("item", F.struct(-F.col("baskets"), "item")).alias("community_id"),
        F.count("*").alias("community_size"),
    )
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "count")
    labelled_edges = skew_aware_join(
        directed_edges,
        nodes.selectExpr("node AS other", "community AS across"),
        "other",
    )
    internal_weight = F.when(
        F.col("across") == F.col("community"), F.col("count")
    ).otherwise(0)
    internal_shares = (
        skew_aware_join(labelled_edges, nodes, "node", hot_in=directed_edges)
        .groupBy("node")
        .agg(ratio(F.sum(internal_weight), F.sum("count")).alias("inside_share"))
    )
    return (
        skew_aware_join(products, communities, "community")
        .join(internal_shares, "node", "left")
        .withColumnRenamed("item", "product_id")
        .select(
            "product_id", "community_id", "community_size", "baskets", "inside_share"
        )
    )


def product_pair_affinity(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift.

    Returns one row per pair that co-occurs in at least ``min_baskets`` baskets, smaller id first.
    ``confidence_ab`` is the fraction of the first product's baskets that also contain the second. A
    ``lift`` above 1 means the products co-occur more often than expected if they were independent.
    """
    return pair_affinity(_load_baskets(spark, data_dir), min_baskets)


def frequent_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Mine frequent itemsets as product bundle candidates.

    Returns one row per set of two or more products that appears in at least ``min_baskets`` baskets
    with support of at least ``min_support``. ``products`` holds the sorted, comma-separated ids.
    """
    return bundle_candidates(_load_baskets(spark, data_dir), min_baskets, min_support)


def product_centrality(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Identify anchor products by running PageRank on the co-purchase graph.

    Edges are weighted by the number of shared baskets. Returns one row per connected product, with
    its degree (``neighbours``), weighted degree (``strength``) and PageRank ``score``; the scores
    sum to 1.
    """
    ranked = basket_pagerank(_load_baskets(spark, data_dir), damping)
    return ranked.withColumnRenamed("item", "product_id")


def product_communities(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 1
) -> DataFrame:
    """Detect communities of co-purchased products, for shelf layout and picking zones.

    Edges are weighted by the number of shared baskets; a higher ``min_baskets`` prunes weak edges.
    A community takes the id of its best seller, and an isolated product forms its own community.
    A low ``inside_share`` marks a product that sells across communities and suits a central spot.
    """
    return assign_product_communities(_load_baskets(spark, data_dir), min_baskets)


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    views = SilverViews(spark, data_dir)
    return delivered_baskets(views.ids(ORDER_ITEMS), views.order_headers)
