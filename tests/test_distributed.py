"""Test distributed algorithms against brute force on data split across many partitions."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_source_df, make_order_line, collect_tuples
from tillbook.distributed.cooccurrence import find_frequent_pairs
from tillbook.distributed.graphs import connected_components, resolve_roots
from tillbook.distributed.ranking import (
    assign_row_ids,
    exact_percentiles,
    add_row_numbers,
)
from tillbook.operators.baskets import frequent_product_bundles
from tillbook.operators.identity import group_customer_spellings
from tillbook.workspace import materialize


def table(spark, rows, *columns):
    return materialize(spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows))))))


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def grouped_values():
    rng = random.Random(3)
    sizes = {"hot": 300, "one": 1, "two": 2, None: 40}
    return {
        group: sorted(rng.choices(range(-5, 20), k=size))
        for group, size in sizes.items()
    }


def make_grouped_values_df(spark, grouped_values):
    rows = [
        (group, value) for group, values in grouped_values.items() for value in values
    ]
    random.Random(4).shuffle(rows)
    return table(spark, rows, "name", "amount")


def test_row_numbers_and_running_totals_continue_across_partitions(
    uncoalesced, grouped_values
):
    numbered_df = add_row_numbers(
        make_grouped_values_df(uncoalesced, grouped_values),
        ["amount"],
        ["name"],
        "amount",
    )
    assert Counter(collect_tuples(numbered_df)) == Counter(
        (group, value, row_number, len(values), running_total, sum(values))
        for group, values in grouped_values.items()
        for row_number, (value, running_total) in enumerate(
            zip(values, accumulate(values)), start=1
        )
    )


def test_percentiles_match_numpy(uncoalesced, grouped_values):
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "most": 1.0}
    df = make_grouped_values_df(uncoalesced, grouped_values)
    result_df = exact_percentiles(df, ["name"], "amount", quantiles)
    assert {
        group: percentiles
        for group, *percentiles in collect_tuples(result_df, "name", *quantiles)
    } == {
        group: pytest.approx(np.quantile(values, list(quantiles.values())))
        for group, values in grouped_values.items()
    }


def test_duplicate_rows_get_consecutive_ids(uncoalesced):
    df = uncoalesced.range(0, 600, numPartitions=6).selectExpr("id % 3 = 0 AS flag")
    numbered_rows = sorted(collect_tuples(assign_row_ids(df, ["flag"])))
    assert numbered_rows == [(row_id, row_id > 400) for row_id in range(1, 601)]


def test_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node + 1) for node in range(100)]
    cycles = [(200, 201), (201, 202), (202, 203), (203, 200), (199, 200), (300, 300)]
    roots_df = resolve_roots(table(spark, chain + cycles, "node", "target"))
    assert sorted(collect_tuples(roots_df)) == [
        (node, 100, 100 - node) for node in range(100)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = (
        list(zip(path, path[1:]))
        + [(199, leaf) for leaf in range(100, 140)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    components = expected_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(
        collect_tuples(connected_components(table(spark, edges, "a", "b")))
    ) == sorted(expected)


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(6)
    sizes = [40, 25, 25, 14, 9, 6, 5] + rng.choices(range(1, 5), k=60)
    return [sorted(rng.sample(range(40), size)) for size in sizes]


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_pair_counts_are_exact_when_baskets_exceed_block_size(
    spark, baskets, min_baskets
):
    items = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    pairs_df = find_frequent_pairs(
        table(spark, items, "order_id", "product"), min_baskets, block_size=4
    )
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [
        (a, b, count) for (a, b), count in counts.items() if count >= min_baskets
    ]
    assert expected and sorted(collect_tuples(pairs_df)) == sorted(expected)


@pytest.mark.parametrize("block_size", [5, 256])
def test_frequent_bundles_match_brute_force(spark, baskets, block_size):
    named_baskets = [[f"P{product:02d}" for product in basket] for basket in baskets]
    lines = [
        make_order_line(0, order_id=str(order_id), product_name=name)
        for order_id, names in enumerate(named_baskets)
        for name in names
    ]
    bundles_df = frequent_product_bundles(
        make_source_df(spark, lines * 2), 4, 4, block_size=block_size
    )
    counts = Counter(
        s
        for names in named_baskets
        for size in (2, 3, 4)
        for s in combinations(names, size)
    )
    expected = [
        (" | ".join(s), len(s), count) for s, count in counts.items() if count >= 4
    ]
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert sorted(
        collect_tuples(bundles_df, "bundle", "bundle_size", "orders")
    ) == sorted(expected)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_customer_name_clusters_match_brute_force(spark):
    rng = random.Random(7)
    names = sorted(
        {"".join(rng.choices("abcdA", k=rng.randint(1, 6))) for _ in range(120)}
    )
    city_by_name = {name: rng.choice(["x", "y", None]) for name in names}
    edges = [
        (a, b)
        for a, b in combinations(names, 2)
        if a.lower() == b.lower()
        or (
            city_by_name[a]
            and city_by_name[a] == city_by_name[b]
            and is_one_edit_apart(a.lower(), b.lower())
        )
    ]
    expected = [
        (name, min(group), len(group))
        for name, group in expected_components(names, edges).items()
    ]
    fact_df = make_source_df(
        spark,
        [
            make_order_line(0, customer_name=name, city=city_by_name[name])
            for name in names
        ],
    )
    assert (
        sorted(collect_tuples(group_customer_spellings(fact_df).drop("group_revenue")))
        == expected
    )
