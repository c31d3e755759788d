"""Item co-occurrence counts and frequent itemset mining for baskets of any size."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderlake.operators.joins import disable_broadcast, skew_aware_join, union_all
from larderlake.runtime import (
    materialize_with_metrics,
    release_materialized,
    shuffle_partitions,
)

STRIP_WIDTH = 256
_MAX_EXCLUDED_BASKETS = 64


@dataclass(frozen=True)
class Baskets:
    """Sets of items, stored as sorted chunks (strips) of at most ``width`` items.

    A typical basket is one row of ``strips``. Larger baskets span several rows, so row size and
    work per row stay bounded regardless of basket size.
    """

    strips: DataFrame
    width: int
    count: int
    largest: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        *,
        among: DataFrame | None = None,
        width: int = STRIP_WIDTH,
    ) -> Baskets:
        """Build baskets of distinct non-null items, optionally limited to the baskets in ``among``.

        Rows are deduplicated first, so the join and the window see each item at most once per
        basket, regardless of how many input rows the basket has.
        """
        basket_items = df.select(basket_col, item_col).dropna().distinct()
        if among is not None:
            # Avoid a semi join, which Spark might push down below the deduplication.
            basket_items = basket_items.join(
                disable_broadcast(among.select(basket_col)), basket_col
            )
        item_window = Window.partitionBy("basket").orderBy("item")
        basket_window = item_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        strip_id = F.ceil(F.row_number().over(item_window) / width)
        strips, metrics = materialize_with_metrics(
            basket_items.toDF("basket", "item")
            .withColumns({"size": F.count("*").over(basket_window), "strip": strip_id})
            .groupBy("basket", "size", "strip")
            .agg(F.sort_array(F.collect_list("item")).alias("items")),
            count=F.count_if(F.col("strip") == 1),
            largest=F.zeroifnull(F.max("size")),
        )
        return cls(strips, width, metrics["count"], metrics["largest"])

    @property
    def members(self) -> DataFrame:
        """One row per ``basket`` and ``item``, with the basket's ``size``."""
        return self.strips.select("basket", "size", F.explode("items").alias("item"))

    @property
    def has_bulk(self) -> bool:
        return self.largest > self.width

    def ordinary(self) -> Baskets:
        """Return the baskets that fit in one strip."""
        strips = self.strips.filter(F.col("size") <= self.width)
        return replace(self, strips=strips, largest=min(self.largest, self.width))

    def bulk(self) -> Baskets:
        """Return the baskets that span multiple strips."""
        return replace(self, strips=self.strips.filter(F.col("size") > self.width))


def pair_counts(baskets: Baskets, min_count: int) -> DataFrame:
    """Return the exact ``count`` of each item pair ``a`` < ``b`` in at least ``min_count`` baskets.

    A frequent pair still occurs after excluding any ``min_count - 1`` baskets. Up to that many of
    the largest baskets are therefore excluded from pair generation and only add to the counts of
    pairs found elsewhere. An excluded bulk order of the entire catalogue costs one row per item.
    """
    excluded_ids = _largest_basket_ids(
        baskets, min(min_count - 1, _MAX_EXCLUDED_BASKETS)
    )
    is_excluded = F.col("basket").isin(excluded_ids)
    remaining = replace(baskets, strips=baskets.strips.filter(~is_excluded))
    pairs = _pairs_within_strips(remaining)
    if baskets.has_bulk:
        pairs = pairs.union(_pairs_across_strips(remaining.bulk()))
    counts = pairs.groupBy("a", "b").count()
    if excluded_ids:
        excluded_by_item = (
            baskets.members.filter(is_excluded)
            .groupBy("item")
            .agg(F.collect_list("basket"))
        )
        for side in ("a", "b"):
            counts = skew_aware_join(
                counts, excluded_by_item.toDF(side, f"aside_{side}"), side, "left"
            )
        excluded_count = F.zeroifnull(
            F.array_size(F.array_intersect("aside_a", "aside_b"))
        )
        counts = counts.select(
            "a", "b", (F.col("count") + excluded_count).alias("count")
        )
    return counts.filter(F.col("count") >= min_count)


def frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return each sorted array of two or more ``items`` with a basket ``count`` >= ``min_count``.

    Itemsets grow by one item per iteration. Each basket is pruned to the frequent itemsets it
    contains and the later items that are frequent extensions of the same prefix, so the cost
    scales with the output size rather than the number of subsets of a large basket. Array length
    is bounded by the number of frequent items, which is at most the number of basket-item rows
    divided by ``min_count``.
    """
    members = baskets.members.filter("size > 1")
    frequent_items = members.groupBy("item").count().filter(F.col("count") >= min_count)
    candidates = (
        skew_aware_join(members, frequent_items.select("item"), "item", "semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .select(F.slice("tail", 1, 0).alias("prefix"), "tail")
    )
    levels, materialized = [], candidates
    while True:
        previous = materialized
        materialized, tail_metrics = materialize_with_metrics(
            candidates.filter(F.size("tail") > 1),
            longest=F.zeroifnull(F.max(F.size("tail"))),
        )
        release_materialized(previous)
        extended = _extend_prefixes(
            materialized, baskets.width, tail_metrics["longest"]
        )
        extensions, metrics = materialize_with_metrics(
            extended.select("prefix", F.explode("tail").alias("item"))
            .groupBy("prefix", "item")
            .count()
            .filter(F.col("count") >= min_count),
            sets=F.count("*"),
        )
        levels.append(
            extensions.selectExpr("array_append(prefix, item) AS items", "count")
        )
        # Apriori property: a frequent itemset of size n needs n frequent subsets of size n - 1.
        if metrics["sets"] < len(levels) + 2:
            return union_all(levels)
        allowed = extensions.groupBy("prefix").agg(
            F.collect_list("item").alias("allowed")
        )
        candidates = skew_aware_join(
            extended.filter(F.size("tail") > 1), allowed, "prefix"
        ).select(
            "prefix", F.sort_array(F.array_intersect("tail", "allowed")).alias("tail")
        )


def _largest_basket_ids(baskets: Baskets, limit: int) -> list:
    if limit < 1 or not baskets.has_bulk:
        return []
    by_size = (
        baskets.bulk().strips.filter("strip = 1").orderBy(F.desc("size"), "basket")
    )
    return [row.basket for row in by_size.select("basket").take(limit)]


def _extend_prefixes(
    candidates: DataFrame, width: int, max_tail_size: int
) -> DataFrame:
    """Extend ``prefix`` with each item of the sorted ``tail``, keeping later items as the new tail.

    Tails longer than ``width`` are first replicated and repartitioned across tasks, with each copy
    handling up to ``width`` items.
    """
    chunks = candidates.filter(F.size("tail") <= width).withColumn("first", F.lit(0))
    if max_tail_size > width:
        offsets = F.explode(F.sequence(F.lit(0), F.size("tail") - 1, F.lit(width)))
        replicated = candidates.filter(F.size("tail") > width).withColumn(
            "first", offsets
        )
        chunks = chunks.union(
            replicated.repartition(shuffle_partitions(candidates.sparkSession))
        )
    chunk_items = F.posexplode(F.slice("tail", F.col("first") + 1, width)).alias(
        "index", "item"
    )
    return (
        chunks.select("*", chunk_items)
        .withColumn("index", F.col("first") + F.col("index"))
        .select(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            _after("tail", "index").alias("tail"),
        )
    )


def _pairs_within_strips(baskets: Baskets) -> DataFrame:
    """Generate the item pairs within each strip.

    Emits fewer than ``width`` rows per item, which are partially aggregated before the shuffle.
    """
    left_items = baskets.strips.select(
        "items", F.posexplode("items").alias("index", "a")
    )
    return left_items.select("a", F.explode(_after("items", "index")).alias("b"))


def _pairs_across_strips(baskets: Baskets) -> DataFrame:
    """Generate item pairs across a basket's strips, shuffling strip pairs to balance the tasks."""
    strip_ids = F.sequence(F.lit(1), F.ceil(F.col("size") / baskets.width))
    replicated = baskets.strips.withColumn("other", F.explode(strip_ids))
    left = replicated.filter("strip < other").selectExpr(
        "basket", "strip", "other", "items AS a"
    )
    right = replicated.filter("strip > other").selectExpr(
        "basket", "other AS strip", "strip AS other", "items AS b"
    )
    return (
        left.join(disable_broadcast(right), ["basket", "strip", "other"])
        .select(F.explode("a").alias("a"), "b")
        .select("a", F.explode("b").alias("b"))
    )


def _after(items_col: str, index_col: str) -> Column:
    return F.slice(items_col, F.col(index_col) + 2, F.size(items_col))
