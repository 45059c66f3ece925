"""Customer entity resolution. The name is the only customer identifier on order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.graphs import connected_components, resolve_roots
from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import fingerprint, named_exprs
from tillbook.schema import LINE_KEY
from tillbook.workspace import materialize


def resolve_customer_merges(fact: DataFrame, merges: DataFrame) -> DataFrame:
    """Resolve each name's merge chain to its final account and sum revenue per account.

    Only the latest merge record for each name applies. A name whose chain leads into a cycle
    remains its own account, with null ``hops``.
    """
    latest_merges = materialize(
        merges.filter("old_name <> new_name")
        .groupBy(*named_exprs(node="old_name"))
        .agg(*named_exprs(target="max_by(new_name, struct(merged_on, merge_id))"))
    )
    merge_roots = latest_merges.join(
        resolve_roots(latest_merges), "node", "left"
    ).selectExpr("node AS customer_name", "root", "hops", "true AS merged")
    revenue_by_name = (
        fact.filter("customer_name IS NOT NULL")
        .groupBy("customer_name")
        .agg(*named_exprs(revenue="sum(sales)"))
    )
    resolved = materialize(
        revenue_by_name.join(merge_roots, "customer_name", "left").selectExpr(
            "customer_name",
            "coalesce(root, customer_name) AS final_name",
            "IF(merged, int(hops), 0) AS hops",
            "revenue",
        )
    )
    accounts = resolved.groupBy("final_name").agg(
        *named_exprs(account_revenue="sum(revenue)")
    )
    return join_null_safe(resolved, accounts, ["final_name"])


def normalize_name(name: str) -> str:
    """Return SQL to convert a non-null name to lowercase NFC and collapse and trim its spaces."""
    # Spark has no function for Unicode normalization, but it ships with the ICU library.
    nfc_sql = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {name}, false)"
    return f"trim(regexp_replace(lower({nfc_sql}), ' +', ' '))"


def group_customer_spellings(fact: DataFrame) -> DataFrame:
    """Cluster customer name spellings, using the one with the most lines as the canonical name.

    Two names match if they are equal after normalization, or if they are then one edit apart and
    both have orders in the same city. Each cluster is a connected component of these matches.
    """
    totals_by_city = materialize(
        fact.filter("trim(customer_name) <> ''")
        .groupBy("customer_name", "city")
        .agg(*named_exprs(lines="count(*)", revenue="sum(sales)"))
        .select("*", *named_exprs(form=normalize_name("customer_name")))
    )
    normalized_names = materialize(
        totals_by_city.select("form")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    totals_with_ids = join_null_safe(totals_by_city, normalized_names, ["form"])
    node_cities = (
        totals_with_ids.filter("city IS NOT NULL").select("node", "city").distinct()
    )
    components = connected_components(_build_typo_edges(normalized_names, node_cities))

    spellings = materialize(
        join_null_safe(totals_with_ids, components, ["node"], "left")
        .groupBy("customer_name", *named_exprs(root="coalesce(root, node)"))
        .agg(*named_exprs(lines="sum(lines)", revenue="sum(revenue)"))
    )
    clusters = spellings.groupBy("root").agg(
        *named_exprs(
            canonical_name="min_by(customer_name, struct(-lines, customer_name))",
            spellings="count(*)",
            group_revenue="sum(revenue)",
        )
    )
    return join_null_safe(
        spellings.select("customer_name", "root"), clusters, ["root"]
    ).drop("root")


def _build_typo_edges(normalized_names: DataFrame, node_cities: DataFrame) -> DataFrame:
    """Build edges connecting names in the same city that are one insertion or substitution apart.

    Each name is expanded into patterns with one wildcard, replacing a character or inserted at
    any position. Two names are one edit apart if and only if they share a pattern, so linking each
    to the pattern's lowest node ID avoids pairwise comparison. Names that share a pattern differ
    only at the wildcard, so the window partitions are bounded by the alphabet size.
    """
    pattern_key = ", ".join(LINE_KEY)
    shared_patterns = (
        normalized_names.repartition(
            normalized_names.sparkSession.sparkContext.defaultParallelism, "node"
        )
        .selectExpr("*", "explode(sequence(0, 2 * length(form))) AS blank")
        .selectExpr(
            "node",
            "substr(form, 1, int(blank div 2)) AS before_blank",
            "substr(form, int((blank + 1) div 2) + 1) AS after_blank",
        )
        .select("node", *fingerprint(["before_blank", "after_blank"]))
        .selectExpr("*", f"count(*) OVER (PARTITION BY {pattern_key}) AS forms")
        .filter("forms > 1")
    )
    return join_null_safe(node_cities, shared_patterns, ["node"]).selectExpr(
        "node AS a", f"min(node) OVER (PARTITION BY {pattern_key}, city) AS b"
    )
