"""Tests for pair counts, itemsets, PageRank, communities and components against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from larderlake.analytics import market_basket
from larderlake.operators.baskets import Baskets, frequent_itemsets, pair_counts
from larderlake.operators.communities import find_communities
from larderlake.operators.components import connected_components, link_nodes_by_value
from larderlake.operators.pagerank import basket_pagerank
from tests.builders import make_df, line, order, write_data_dir
from tests.support import assert_same_rows, query_duckdb, collect_tuples


@pytest.fixture(scope="module")
def contents() -> list[set[str]]:
    """Return many small baskets, four bulk orders, and an item that is only ever bought alone."""
    rng = random.Random(4)
    items = ["", " ", "é", "\U0001f34e", *(f"P{i}" for i in range(70))]
    small_baskets = [
        set(rng.choices(items[:12], k=rng.randint(1, 6))) for _ in range(120)
    ]
    return [
        *small_baskets,
        set(items),
        set(items[5:30]),
        set(items[8:20]),
        set(items[60:]),
        {"alone"},
    ]


@pytest.fixture(scope="module")
def baskets(spark, contents) -> Baskets:
    rows = [(f"O{i}", item) for i, items in enumerate(contents) for item in items]
    rows += [*rows[::3], ("O1", None), (None, "P1"), ("only null", None)]
    return Baskets.of(
        make_df(spark, "order string, item string", rows), "order", "item", width=4
    )


def read_sold_baskets(data_dir) -> list[set[str]]:
    sql = "SELECT list(product_id) FROM {{basket_contents}} GROUP BY order_id"
    return [set(items) for (items,) in query_duckdb(data_dir, sql)]


def count_pairs(contents) -> Counter:
    return Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )


def count_frequent_itemsets(contents, min_count, prefix=()):
    for item in sorted(set().union(*contents)):
        matching_baskets = [items for items in contents if item in items]
        if len(matching_baskets) >= min_count and (not prefix or item > prefix[-1]):
            if prefix:
                yield [*prefix, item], len(matching_baskets)
            yield from count_frequent_itemsets(
                matching_baskets, min_count, (*prefix, item)
            )


def solve_pagerank(contents, damping=0.85) -> dict[str, tuple]:
    pairs = count_pairs(contents)
    index = {
        item: i for i, item in enumerate({item for pair in pairs for item in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in pairs.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    system = np.eye(len(index)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), (1 - damping) / len(index)))
    return {
        item: (
            np.count_nonzero(weights[i]),
            weights[i].sum(),
            pytest.approx(scores[i], 1e-7),
        )
        for item, i in index.items()
    }


def index_by_first_column(df) -> dict:
    return {row[0]: row[1:] for row in collect_tuples(df)}


def modularity(edges: dict, community: dict) -> float:
    total, volumes = sum(edges.values()), Counter()
    for pair, weight in edges.items():
        for item in pair:
            volumes[community[item]] += weight
    intra_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    return intra_weight / total - sum(
        (volume / (2 * total)) ** 2 for volume in volumes.values()
    )


def test_items_per_row_are_capped_at_width(baskets, contents):
    assert (baskets.count, baskets.largest) == (len(contents), max(map(len, contents)))
    assert baskets.strips.selectExpr("max(size(items))").first()[0] == baskets.width


@pytest.mark.parametrize("min_count", [1, 2, 4, 9])
def test_pair_counts_are_exact_with_bulk_orders(baskets, contents, min_count):
    expected = [
        (*pair, n) for pair, n in count_pairs(contents).items() if n >= min_count
    ]
    assert_same_rows(pair_counts(baskets, min_count), expected)


def test_frequent_itemsets_of_any_size_are_exact_with_bulk_orders(baskets, contents):
    expected = list(count_frequent_itemsets(contents, 4))
    assert max(len(items) for items, _ in expected) > 3
    assert_same_rows(frequent_itemsets(baskets, 4), expected)


def test_pagerank_is_exact_with_bulk_orders(baskets, contents):
    assert index_by_first_column(basket_pagerank(baskets)) == solve_pagerank(contents)


@pytest.mark.parametrize("folder", ["dirty_dir", "small_dir"])
def test_product_centrality_matches_exact_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    centrality_df = market_basket.product_centrality(spark, data_dir)
    assert centrality_df.columns == ["product_id", "neighbours", "strength", "score"]
    assert index_by_first_column(centrality_df) == solve_pagerank(
        read_sold_baskets(data_dir)
    )


@pytest.mark.parametrize(("folder", "percent"), [("dirty_dir", 0), ("small_dir", 1)])
def test_frequent_baskets_respects_min_baskets_and_min_support(
    spark, request, folder, percent
):
    data_dir = request.getfixturevalue(folder)
    contents = read_sold_baskets(data_dir)
    expected = [
        (",".join(items), len(items), count, count / len(contents))
        for items, count in count_frequent_itemsets(
            contents, max(3, len(contents) * percent / 100)
        )
    ]
    thresholds = {"min_baskets": 3, "min_support": percent / 100}
    assert expected
    assert_same_rows(
        market_basket.frequent_baskets(spark, data_dir, **thresholds), expected
    )


def test_recovers_planted_communities(spark):
    groups = [{f"{group}{i}" for i in range(6)} for group in "abcde"]
    edges = [(*pair, 3) for group in groups for pair in combinations(sorted(group), 2)]
    edges += [(min(left), max(right), 1) for left, right in pairwise(groups)] + [
        ("x", "y", 1)
    ]
    nodes_by_community = defaultdict(set)
    edges_df = make_df(spark, "a string, b string, weight int", edges)
    for node, community in collect_tuples(find_communities(edges_df)):
        nodes_by_community[community].add(node)
    assert sorted(nodes_by_community.values(), key=min) == [*groups, {"x", "y"}]


def test_community_id_is_best_seller_and_isolated_products_are_singletons(
    spark, tmp_path
):
    sold_baskets = (
        [["tea", "milk", "milk"]] * 6 + [["soap", "", None]] * 6 + [["tea", "soap"]] * 2
    )
    sold_baskets += [["tea", "rare"], [None]]
    data_dir = write_data_dir(
        tmp_path,
        raw_orders=[order(f"O{order_idx}") for order_idx in range(len(sold_baskets))],
        raw_order_items=[
            line(f"L{order_idx}-{line_idx}", f"O{order_idx}", product_id=product)
            for order_idx, products in enumerate(sold_baskets)
            for line_idx, product in enumerate(products)
        ],
    )
    assert index_by_first_column(
        market_basket.product_communities(spark, data_dir, min_baskets=2)
    ) == {
        "tea": ("tea", 2, 9, 0.75),
        "milk": ("tea", 2, 6, 1.0),
        "soap": ("soap", 2, 8, 0.75),
        "": ("soap", 2, 6, 1.0),
        "rare": ("rare", 1, 1, None),
    }
    with_all_edges = index_by_first_column(
        market_basket.product_communities(spark, data_dir)
    )
    assert with_all_edges["rare"] == ("tea", 3, 1, 1.0)


def test_bulk_order_links_products_through_hub_node(spark):
    rows = [(basket, f"{basket}{i}") for basket in "ab" for i in range(6)]
    bulk_baskets = Baskets.of(
        make_df(spark, "order string, item string", rows), "order", "item", width=4
    )
    assert market_basket.build_copurchase_edges(bulk_baskets, 1).count() == len(rows)
    assert_same_rows(
        market_basket.assign_product_communities(bulk_baskets, 1),
        [(item, f"{basket}0", 6, 1, 1.0) for basket, item in rows],
    )


@pytest.mark.parametrize(("least", "floor"), [(2, 0.2), (1, 0.17)])
def test_product_communities_have_higher_modularity_than_categories(
    spark, medium_dir, least, floor
):
    contents = read_sold_baskets(medium_dir)
    edges = {
        pair: count for pair, count in count_pairs(contents).items() if count >= least
    }
    rows = market_basket.product_communities(
        spark, medium_dir, min_baskets=least
    ).collect()
    community = {row.product_id: row.community_id for row in rows}
    sizes = Counter(community.values())
    assert sorted(row.product_id for row in rows) == sorted(set().union(*contents))
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert all(community[community_id] == community_id for community_id in sizes)
    categories = query_duckdb(
        medium_dir, "SELECT product_id, category FROM {{product_dimension}}"
    )
    assert modularity(edges, community) > max(
        floor, modularity(edges, dict(categories))
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*pairwise(chain), *((1099, leaf) for leaf in range(1000, 1099))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components = [range(200), range(1000, 1100), range(2000, 2003)]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges)),
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_link_nodes_by_value_emits_one_edge_per_node_for_hot_key(spark):
    node_values = [(node, "placeholder") for node in range(500)] + [(500, "own")]
    edges = link_nodes_by_value(make_df(spark, "node int, value string", node_values))
    assert_same_rows(edges, [(node, 0) for node in range(500)])
