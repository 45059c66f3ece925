"""Recommendations of products a customer has not bought yet, from association rules and popularity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.distributed.ranking import add_row_numbers
from tillbook.functions.dates import date_literal
from tillbook.functions.expressions import named_exprs
from tillbook.operators.baskets import Baskets
from tillbook.workspace import materialize

# Minimum support and confidence for an association rule, to filter out chance co-occurrences.
MIN_SHARED_BASKETS = 3
MIN_CONFIDENCE = 0.03

# Smooth confidence by adding this pseudo-count to each product's basket count.
CONFIDENCE_PRIOR = 10

# Affinities are summed as integers so that ties are deterministic across runs.
_AFFINITY_SCALE = 10**9


def _mine_association_rules(fact: DataFrame) -> DataFrame:
    bidirectional_pairs = """
        stack(2, product_a, product_b, orders_a, product_b, product_a, orders_b)
        AS (product_name, suggestion, baskets)
    """
    return (
        Baskets.of(fact)
        .pairs(MIN_SHARED_BASKETS)
        .selectExpr(bidirectional_pairs, "orders_both")
        .selectExpr(
            "product_name",
            "suggestion",
            f"orders_both / (baskets + {CONFIDENCE_PRIOR}) AS confidence",
        )
        .filter(f"confidence >= {MIN_CONFIDENCE}")
    )


def _build_product_candidates(fact: DataFrame, ranked_products: DataFrame) -> DataFrame:
    """Map each product to its rule-based suggestions, plus a row marking itself as ``owned``."""
    ranks = ranked_products.selectExpr("product_name AS suggestion", "chart_place")
    suggested_df = join_null_safe(
        _mine_association_rules(fact), ranks, ["suggestion"]
    ).selectExpr("product_name", "chart_place", "confidence", "false AS owned")
    owned_df = ranked_products.selectExpr(
        "product_name", "chart_place", "0 AS confidence", "true AS owned"
    )
    return materialize(suggested_df.unionByName(owned_df))


def recommend_products(fact: DataFrame, cutoff: date, n: int = 10) -> DataFrame:
    """Return the top ``n`` products per customer, excluding those they bought before ``cutoff``.

    A product's score is the weighted sum of the confidence of all rules leading to it from the
    customer's purchases, plus its share of all purchases. No cross join with the catalogue is
    needed: a product without a matching rule ranks on popularity alone, so for a customer who
    bought b products it is enough to consider the b + n most popular.
    """
    history = fact.dropna(subset=["customer_name", "product_name"]).filter(
        f"order_date < {date_literal(cutoff)}"
    )
    purchases = materialize(
        history.groupBy("customer_name", "product_name").agg(
            *named_exprs(liking="sqrt(count(DISTINCT order_date))")
        )
    )
    buyer_counts = purchases.groupBy("product_name").agg(
        *named_exprs(buyers="count(*)")
    )
    ranked_products = materialize(
        add_row_numbers(
            buyer_counts, [F.desc("buyers"), "product_name"], accumulate="buyers"
        ).selectExpr(
            "product_name",
            "position AS chart_place",
            "buyers / group_total AS popularity",
        )
    )

    # Use the popularity rank as the product key from here on, since it is cheaper to shuffle.
    rule_candidates = join_null_safe(
        purchases, _build_product_candidates(history, ranked_products), ["product_name"]
    ).selectExpr(
        "customer_name",
        "chart_place",
        f"bigint(liking * confidence * {_AFFINITY_SCALE}) AS affinity",
        "owned",
    )
    popularity_candidates = (
        purchases.groupBy("customer_name")
        .agg(*named_exprs(bought="count(*)"))
        .selectExpr(
            "customer_name", f"explode(sequence(1, bought + {n}))", "0", "false"
        )
    )
    candidates = (
        rule_candidates.union(popularity_candidates)
        .groupBy("customer_name", "chart_place")
        .agg(*named_exprs(affinity="sum(affinity)", owned="bool_or(owned)"))
        .filter("NOT owned")
    )
    rank_expr = "row_number() OVER (PARTITION BY customer_name ORDER BY score DESC, product_name)"
    return (
        join_null_safe(candidates, ranked_products, ["chart_place"])
        .selectExpr("*", f"affinity / {_AFFINITY_SCALE} + popularity AS score")
        .selectExpr(
            "customer_name", f"{rank_expr} AS position", "product_name", "score"
        )
        .filter(f"position <= {n}")
    )
