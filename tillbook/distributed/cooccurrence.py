"""Exact counts of the product pairs that share at least a given number of baskets.

Pair generation is quadratic in basket size, so only small baskets are expanded directly.
Larger ones go through a prefix filter (Chaudhuri, Ganti and Kaushik, 2006), which prunes most
of their pairs as infrequent without generating them. No basket is truncated or dropped.
"""

from pyspark.sql import DataFrame

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs
from tillbook.workspace import materialize

# Maximum number of products to collect into one row for pair generation.
BLOCK_SIZE = 256


def find_oversized_baskets(items: DataFrame, block_size: int) -> DataFrame:
    """Return ``order_id, basket_size`` for baskets with more than ``block_size`` products."""
    basket_sizes = items.groupBy("order_id").agg(*named_exprs(basket_size="count(*)"))
    return materialize(basket_sizes.filter(f"basket_size > {block_size}"))


def find_frequent_pairs(
    items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``a, b, orders``, with ``a < b``, for pairs in at least ``min_support`` baskets.

    ``items`` must contain distinct ``order_id, product`` rows. It is read several times and
    should be materialized.
    """
    oversized = find_oversized_baskets(items, block_size)
    small_baskets = (
        join_null_safe(items, oversized, ["order_id"], "left_anti")
        .groupBy("order_id")
        .agg(*named_exprs(firsts="collect_list(product)"))
        .filter("size(firsts) > 1")
        .selectExpr("firsts", "firsts AS seconds")
    )
    if oversized.isEmpty():
        pairs = _count_pairs(small_baskets)
    else:
        large_items = materialize(join_null_safe(items, oversized, ["order_id"]))
        pairs = _count_pairs_with_large_baskets(
            small_baskets, large_items, min_support, block_size
        )
    return pairs.filter(f"orders >= {min_support}")


def _count_pairs(block_pairs: DataFrame) -> DataFrame:
    return (
        block_pairs.selectExpr("explode(firsts) AS a", "seconds")
        .selectExpr("a", "explode(seconds) AS b")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(*named_exprs(orders="count(*)"))
    )


def _count_pairs_with_large_baskets(
    small_baskets: DataFrame, large_items: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Count pairs, using a prefix filter to prune infrequent pairs from large baskets.

    Each product's ``min_support - 1`` largest oversized baskets (its suffix) are excluded from
    pair generation. A frequent pair is still generated from its smallest shared basket, since
    both products have enough larger ones. Suffix baskets are then counted for candidates only.
    """
    window_spec = "PARTITION BY product ORDER BY basket_size DESC, order_id"
    suffix_items = materialize(
        large_items.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(f"place < {min_support}")
        .select("order_id", "product")
    )
    prefix_items = large_items.join(suffix_items, ["order_id", "product"], "left_anti")
    prefix_pairs = materialize(
        _count_pairs(
            small_baskets.unionByName(_build_block_pairs(prefix_items, block_size))
        )
    )

    suffix_counts = suffix_items.groupBy("product").agg(*named_exprs(missed="count(*)"))
    candidates = prefix_pairs
    for side in "ab":
        counts = suffix_counts.selectExpr(
            f"product AS {side}", f"missed AS missed_{side}"
        )
        candidates = join_null_safe(candidates, counts, [side], "left")
    candidates = candidates.filter(
        f"orders + coalesce(missed_a, 0) + coalesce(missed_b, 0) >= {min_support}"
    ).select("a", "b")

    def find_suffix_matches(
        suffix_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        baskets = join_null_safe(
            candidates,
            suffix_items.withColumnRenamed("product", suffix_col),
            [suffix_col],
        )
        other_baskets = other_items.selectExpr("order_id", f"product AS {other_col}")
        matches = join_null_safe(
            baskets, other_baskets, ["order_id", other_col], "left_semi"
        )
        return matches.selectExpr("a", "b", "1L AS orders")

    # A basket in both products' suffixes matches only the first lookup, so it is counted once.
    return (
        prefix_pairs.unionByName(find_suffix_matches("a", "b", large_items))
        .unionByName(find_suffix_matches("b", "a", prefix_items))
        .groupBy("a", "b")
        .agg(*named_exprs(orders="sum(orders)"))
    )


def _build_block_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket's products into blocks and distribute the block pairs across the cluster."""
    block_counts = items.groupBy("order_id").agg(
        *named_exprs(blocks=f"ceil(count(*) / {block_size})")
    )
    blocks = (
        join_null_safe(items, block_counts, ["order_id"])
        .groupBy(
            "order_id", "blocks", *named_exprs(block="pmod(xxhash64(product), blocks)")
        )
        .agg(*named_exprs(products="collect_list(product)"))
    )
    left_blocks = blocks.selectExpr(
        "order_id", "products AS firsts", "explode(sequence(0, blocks - 1)) AS block"
    )
    right_blocks = blocks.selectExpr("order_id", "block", "products AS seconds")
    block_pairs = left_blocks.join(right_blocks, ["order_id", "block"]).select(
        "firsts", "seconds"
    )
    return block_pairs.repartition(items.sparkSession.sparkContext.defaultParallelism)
