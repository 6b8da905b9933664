"""Connected components and PageRank for undirected graphs. Edges and per-node state both stay distributed."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.operators.joins import broadcast_limit
from tillstar.scratch import checkpoint, materialize

# PageRank state per node: seven 8-byte values.
_NODE_BYTES = 56
_MAX_ITERATIONS = 500


def symmetrize_edges(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Return every edge in both directions, using a single pass over ``edges``."""
    endpoints_expr = f"inline(array(struct({one}, {other}), struct({other} as {one}, {one} as {other})))"
    return edges.selectExpr(
        endpoints_expr, *(name for name in edges.columns if name not in (one, other))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum reachable node ID.

    Alternating large-star and small-star steps (Kiveris et al., 2014) contract each component into a star
    rooted at its minimum node. The number of iterations is roughly logarithmic in the component's diameter.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as high", "least(a, b) as low")
    )
    while True:
        oriented_edges = checkpoint(_small_star(_large_star(oriented_edges)))
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "component").union(
                oriented_edges.select("low", "low").distinct()
            )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour of each ``high`` node.

    The node ID comes from an aggregate rather than the grouping key. This forces a downstream join to reshuffle
    both sides, which adaptive query execution (AQE) requires to split the skewed partition of a high-degree node.
    """
    lowest = edges.groupBy(F.col("high").alias("group")).agg(
        F.min("high").alias("high"), F.min("low").alias("lowest")
    )
    return lowest.drop("group")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _lowest_neighbours(edges).toDF("low", "lowest")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    return (
        edges.join(_lowest_neighbours(edges), "high")
        .selectExpr("if(low = lowest, high, low) as high", "lowest as low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) and count(*) > 1 as open"))
        .filter("open")
        .isEmpty()
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``node``, ``degree`` and PageRank ``score`` for undirected (node, node, weight) edges, each listed once.

    The scores solve ``score - damping * inflow(score) = (1 - damping) / nodes``. On an undirected graph this
    system is symmetric once nodes are scaled by their strength (weighted degree), so the conjugate gradient method
    converges in about a dozen iterations where power iteration needs up to a hundred. The Chronopoulos and Gear
    (1989) variant runs one Spark action per iteration. It stops when no residual exceeds ``tolerance`` times the
    right-hand side, which bounds the relative error of every score by ``tolerance``.
    """
    arcs = symmetrize_edges(
        materialize(edges.toDF("source", "node", "weight"), "edges"), "source", "node"
    )
    graph_stats = Observation()
    nodes = checkpoint(
        arcs.groupBy("node")
        .agg(F.expr("count(*) as degree"), F.expr("double(sum(weight)) as strength"))
        .observe(
            graph_stats,
            F.expr("count(*) as nodes"),
            F.expr("sum(strength) as strength"),
        )
    )
    if not graph_stats.get["nodes"]:
        return nodes.selectExpr("node", "degree", "strength as score")

    teleport = (1 - damping) / graph_stats.get["nodes"]
    x0 = F.col("strength") / graph_stats.get["strength"]
    state = nodes.withColumns(
        {
            "score": x0,
            "residual": teleport - (1 - damping) * x0,
            "direction": F.lit(0.0),
            "effect": F.lit(0.0),
        }
    )
    use_broadcast = graph_stats.get["nodes"] * _NODE_BYTES <= broadcast_limit(
        edges.sparkSession
    )
    previous_norm, alpha = float("inf"), 1.0
    for _ in range(_MAX_ITERATIONS):
        state, metrics = _apply_system(state, arcs, damping, use_broadcast)
        if metrics["worst"] <= tolerance * teleport:
            return state.select("node", "degree", "score")
        beta = metrics["norm"] / previous_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        previous_norm = metrics["norm"]
        direction = f"residual + {beta}D * direction"
        direction_matvec = f"image + {beta}D * effect"
        state = state.selectExpr(
            *nodes.columns,
            f"score + {alpha}D * ({direction}) as score",
            f"residual - {alpha}D * ({direction_matvec}) as residual",
            f"{direction} as direction",
            f"{direction_matvec} as effect",
        )
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _apply_system(
    state: DataFrame, arcs: DataFrame, damping: float, use_broadcast: bool
) -> tuple[DataFrame, dict]:
    """Multiply the residual by the system matrix and add the result as ``image``.

    Returns the checkpointed state and the observed metrics used for the convergence check and the next step.
    """
    node_state = F.broadcast(state) if use_broadcast else state
    inflows = (
        arcs.join(
            node_state.selectExpr("node as source", "residual / strength as rate"),
            "source",
        )
        .groupBy("node")
        .agg(F.expr("sum(rate * weight) as inflow"))
    )
    observation = Observation()
    next_state = checkpoint(
        inflows.join(node_state, "node")
        .selectExpr("* except (inflow)", f"residual - {damping}D * inflow as image")
        .observe(
            observation,
            F.expr("max(abs(residual)) as worst"),
            F.expr("sum(residual * residual / strength) as norm"),
            F.expr("sum(residual * image / strength) as curvature"),
        )
    )
    return next_state, observation.get
