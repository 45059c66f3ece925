"""Market basket analysis. A basket is the set of distinct products in one order."""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.cooccurrence import (
    BLOCK_SIZE,
    find_frequent_pairs,
    find_oversized_baskets,
)
from tillbook.distributed.graphs import connected_components
from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs
from tillbook.workspace import materialize

# Broadcast up to this many frequent itemsets (tens of megabytes); use a shuffle join above that.
MAX_BROADCAST_SETS = 500_000

_EMPTY_PREFIX = "CAST(array() AS array<bigint>)"


@dataclass(frozen=True)
class Baskets:
    """The baskets of a fact table, with product IDs assigned in ascending frequency order."""

    contents: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, fact: DataFrame) -> "Baskets":
        """Build baskets from all lines with a non-null order ID and product name."""
        contents = materialize(
            fact.select("order_id", "product_name").dropna().distinct()
        )
        products = materialize(
            contents.groupBy("product_name")
            .agg(*named_exprs(baskets="count(*)"))
            .orderBy("baskets", "product_name")
            .withColumn("product", F.monotonically_increasing_id())
        )
        return cls(contents, products)

    def count(self) -> int:
        """Count the baskets."""
        return self.contents.select("order_id").distinct().count()

    def items(self, min_baskets: int) -> DataFrame:
        """Return ``order_id, product`` rows for products in at least ``min_baskets`` baskets."""
        frequent_products = self.products.filter(f"baskets >= {min_baskets}")
        encoded_items = join_null_safe(
            self.contents, frequent_products, ["product_name"]
        )
        return materialize(encoded_items.select("order_id", "product"))

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return frequent product pairs by name, with joint and per-product order counts."""
        pairs = find_frequent_pairs(self.items(min_baskets), min_baskets)
        for side in "ab":
            product_lookup = self.products.selectExpr(
                f"product AS {side}", f"struct(product_name, baskets) AS about_{side}"
            )
            pairs = join_null_safe(pairs, product_lookup, [side])
        return pairs.selectExpr(
            "least(about_a, about_b).product_name AS product_a",
            "greatest(about_a, about_b).product_name AS product_b",
            "orders AS orders_both",
            "least(about_a, about_b).baskets AS orders_a",
            "greatest(about_a, about_b).baskets AS orders_b",
        )


def products_bought_together(fact: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_baskets`` orders, with confidence and lift."""
    baskets = Baskets.of(fact)
    return baskets.pairs(min_baskets).selectExpr(
        "*",
        "orders_both / orders_a AS confidence",
        f"double(orders_both) * {baskets.count()} / (double(orders_a) * orders_b) AS lift",
    )


def product_families(
    fact: DataFrame, min_baskets: int = 3, min_overlap: float = 0.02
) -> DataFrame:
    """Group products into families, each named after its first product.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and their
    Jaccard similarity is at least ``min_overlap``. Each family is a connected component.
    """
    baskets = Baskets.of(fact)
    edges = (
        baskets.pairs(min_baskets)
        .filter(f"orders_both >= {min_overlap}BD * (orders_a + orders_b - orders_both)")
        .selectExpr("product_a AS a", "product_b AS b")
    )
    components = connected_components(edges).withColumnRenamed("node", "product_name")
    members = baskets.products.join(components, "product_name", "left").selectExpr(
        "product_name", "coalesce(root, product_name) AS family_name"
    )
    family_sizes = members.groupBy("family_name").agg(
        *named_exprs(family_size="count(*)")
    )
    return join_null_safe(members, family_sizes, ["family_name"])


def frequent_product_bundles(
    fact: DataFrame,
    max_size: int = 5,
    min_baskets: int = 5,
    min_support: float = 0.0001,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all frequent itemsets of two to ``max_size`` products.

    Itemsets are extended one product at a time. For baskets of up to ``block_size`` products,
    each row holds a frequent prefix and an array of the products that follow it. Larger baskets
    are never collected into an array: they have one row per frequent itemset and are extended
    with joins. Both strategies produce exact counts.
    """
    baskets = Baskets.of(fact)
    basket_count = baskets.count()
    min_count = max(min_baskets, ceil(Fraction(str(min_support)) * basket_count))
    items = baskets.items(min_count)
    pairs = materialize(find_frequent_pairs(items, min_count, block_size))
    levels = [pairs.selectExpr("array(a) AS stem", "b AS last", "orders")]

    oversized_baskets = find_oversized_baskets(items, block_size)
    occurrences = _extend_prefixes(
        join_null_safe(items, oversized_baskets, ["order_id"], "left_anti")
        .groupBy("order_id")
        .agg(*named_exprs(later="sort_array(collect_list(product))"))
        .filter("size(later) > 2")
        .selectExpr(f"{_EMPTY_PREFIX} AS stem", "later", "1L AS orders")
    )
    oversized_rows = join_null_safe(items, oversized_baskets, ["order_id"], "left_semi")
    singletons = oversized_rows.selectExpr(
        "order_id", f"{_EMPTY_PREFIX} AS stem", "product AS last"
    )
    oversized_rows = _join_itemsets(singletons, pairs)
    for _ in range(3, max_size + 1):
        itemset_count = levels[-1].count()
        if itemset_count == 0:
            break
        occurrences = _extend_prefixes(
            _keep_frequent(occurrences, levels[-1], itemset_count)
        )
        oversized_rows = materialize(
            join_null_safe(oversized_rows, levels[-1], ["stem", "last"], "left_semi")
        )
        oversized_rows = _join_itemsets(oversized_rows, pairs)
        levels.append(
            materialize(
                occurrences.selectExpr("stem", "explode(later) AS last", "orders")
                .union(oversized_rows.selectExpr("stem", "last", "1L"))
                .groupBy("stem", "last")
                .agg(*named_exprs(orders="sum(orders)"))
                .filter(f"orders >= {min_count}")
            )
        )

    bundle_items = reduce(DataFrame.unionByName, levels).selectExpr(
        "*", "explode(array_append(stem, last)) AS product"
    )
    return (
        join_null_safe(bundle_items, baskets.products, ["product"])
        .groupBy("stem", "last", "orders")
        .agg(*named_exprs(names="sort_array(collect_list(product_name))"))
        .selectExpr(
            "array_join(names, ' | ') AS bundle",
            "size(names) AS bundle_size",
            "orders",
            f"orders / {basket_count} AS support",
        )
    )


def _join_itemsets(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join same-prefix itemsets within a basket if their last products form a frequent pair."""
    extensions = pairs.selectExpr("a AS last", "b AS partner")
    siblings = itemsets.withColumnRenamed("last", "partner")
    candidates = join_null_safe(
        join_null_safe(itemsets, extensions, ["last"]),
        siblings,
        siblings.columns,
        "left_semi",
    )
    return candidates.selectExpr(
        "order_id", "array_append(stem, last) AS stem", "partner AS last"
    )


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix product, keeping the products after it as the suffix."""
    return (
        occurrences.selectExpr("*", "posexplode(later) AS (place, product)")
        .filter("place < size(later) - 1")
        .selectExpr(
            "array_append(stem, product) AS stem",
            "slice(later, place + 2, size(later)) AS later",
            "orders",
        )
    )


def _keep_frequent(
    occurrences: DataFrame, itemsets: DataFrame, itemset_count: int
) -> DataFrame:
    """Prune each suffix to the frequent extensions of its prefix, then aggregate matching rows."""
    extensions = itemsets.groupBy("stem").agg(
        *named_exprs(allowed="sort_array(collect_list(last))")
    )
    if itemset_count <= MAX_BROADCAST_SETS:
        extensions = F.broadcast(extensions)
    return materialize(
        join_null_safe(occurrences, extensions, ["stem"])
        .selectExpr("stem", "array_intersect(allowed, later) AS later", "orders")
        .filter("size(later) > 1")
        .groupBy("stem", "later")
        .agg(*named_exprs(orders="sum(orders)"))
    )
