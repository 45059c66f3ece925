"""Root resolution and connected components in a logarithmic number of iterations.

Node joins always use a sort-merge join. Spark estimates a stored table by its compressed size, and
would otherwise collect all nodes for a broadcast in every iteration, at many times that size.
"""

from functools import reduce

from pyspark.sql import DataFrame

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs
from tillbook.workspace import materialize

# Each pass multiplies the number of hops a pointer covers by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow ``node -> target`` pointers, at most one per node, to the root of each chain.

    Returns ``node, root, hops``. Nodes whose chain leads into a cycle are excluded.
    """
    paths = materialize(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    )
    unresolved_count = None
    while True:
        paths = materialize(_jump_pointers(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT arrived").count()
        # Each pass resolves a node on every unfinished acyclic chain, so an unchanged count means
        # that all remaining nodes lead into cycles.
        if unresolved_count in (0, previous_count):
            return paths.filter("arrived").selectExpr("node", "target AS root", "hops")


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.selectExpr(
        "node AS target",
        "target AS next_target",
        "hops AS next_hops",
        "arrived AS next_arrived",
    ).hint("merge")
    active_paths = paths.filter("NOT arrived")
    for _ in range(JUMPS_PER_PASS):
        active_paths = join_null_safe(
            active_paths, successors, ["target"], "left"
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_arrived, true) AS arrived",
        )
    return paths.filter("arrived").unionByName(active_paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges ``a, b`` with the smallest node of their component.

    Returns ``node, root`` for every non-root node. Each pass links every node to its smallest
    neighbour and contracts each resulting tree to its root, which at least halves the node count
    every two passes. Adjacency lists are never collected.
    """
    forests = []
    edges = _deduplicate_edges(edges)
    while True:
        pointers = edges.groupBy(*named_exprs(node="b")).agg(
            *named_exprs(target="min(a)")
        )
        roots = resolve_roots(pointers).drop("hops")
        forests.append(roots)
        for side, other_side in ("ab", "ba"):
            joined = join_null_safe(
                edges,
                roots.withColumnRenamed("node", side).hint("merge"),
                [side],
                "left",
            )
            edges = joined.selectExpr(f"coalesce(root, {side}) AS {side}", other_side)
        edges = _deduplicate_edges(edges)
        if edges.isEmpty():
            break
    if len(forests) == 1:
        return roots
    all_pointers = reduce(DataFrame.unionByName, forests).withColumnRenamed(
        "root", "target"
    )
    return resolve_roots(all_pointers).drop("hops")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())
