"""Graph algorithms using iterative joins. Each pass is checkpointed, so losing an executor costs at most one pass."""

from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, greatest, least, lit

from legwork.scaling.joins import prepare_join_side
from legwork.scaling.scratch import IterationCheckpointer, materialize

# Number of PageRank steps to run before checkpointing the scores and testing for convergence.
STEPS_PER_PASS = 4

# Number of initial passes that end with extrapolation. Later passes use plain iteration, which always converges.
EXTRAPOLATED_PASSES = 10


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with the minimum node in its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of passes is logarithmic in path length, and the neighbours of a
    high-degree node are only ever aggregated with ``min``.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    ).where("high != low")
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges), edges))
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _get_min_neighbors(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = edges.join(
        prepare_join_side(_get_min_neighbors(edges, "low")), "low", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, no_larger_than: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(
        prepare_join_side(_get_min_neighbors(edges, "high"), no_larger_than), "high"
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where("is_high AND degree > 1").isEmpty()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed edges (source, target, positive weight).

    A random walk starts at every node and terminates where standard PageRank would teleport. A node's expected
    visit count is then proportional to its score, and each step is a single join and sum. The maximum absolute
    change in visits during a step bounds the *relative* error of every visit count, so the convergence check
    keeps every score within the relative ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges.toDF("source", "target", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, weight * 0) AS (source, weight)"
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    probability = damping * col("weight") / col("outflow")
    out_edges = edges.join(prepare_join_side(nodes), "source").select(
        "source", "target", probability, lit(0)
    )
    # Zero-probability self-loops carry each node's previous values through every step.
    self_loops = nodes.select("source", "source", lit(0.0), lit(1))
    transitions = materialize(
        out_edges.union(self_loops)
        .toDF("node", "target", "chance", "stays")
        .hint("rebalance")
    )

    step_columns = [f"visits_{step}" for step in range(STEPS_PER_PASS + 1)]
    deltas = [f"({after} - {before})" for before, after in pairwise(step_columns)]
    products_sql = ", ".join(f"sum({a} * {b})" for a in deltas for b in deltas)
    visits = transitions.where("stays = 1").select(
        "node", lit(1 / (1 - damping)).alias(step_columns[0])
    )
    checkpointer = IterationCheckpointer()
    for pass_no in count(1):
        iterates = checkpointer.store(_walk(transitions, visits, step_columns))
        summary = iterates.selectExpr(
            f"max(abs({deltas[-1]}))",
            f"sum({step_columns[-1]})",
            f"array({products_sql})",
        )
        max_delta, total, delta_products = summary.first()
        if max_delta is None or max_delta <= tolerance / (2 + tolerance):
            return iterates.select(
                "node", (col(step_columns[-1]) / total).alias("score")
            )
        estimate = (
            _extrapolate(step_columns[1:], delta_products)
            if pass_no <= EXTRAPOLATED_PASSES
            else col(step_columns[-1])
        )
        visits = iterates.select("node", estimate.alias(step_columns[0]))


def _walk(
    transitions: DataFrame, visits: DataFrame, step_columns: list[str]
) -> DataFrame:
    """Propagate the visit counts in ``step_columns[0]``, adding one column for each subsequent step."""
    for step in range(1, len(step_columns)):
        previous_visits = (
            expr(f"sum({column} * stays) AS {column}") for column in step_columns[:step]
        )
        next_visits = expr(
            f"1 + sum({step_columns[step - 1]} * chance) AS {step_columns[step]}"
        )
        joined = transitions.join(
            prepare_join_side(visits, no_larger_than=transitions), "node"
        )
        visits = joined.groupBy(col("target").alias("node")).agg(
            *previous_visits, next_visits
        )
    return visits


def _extrapolate(step_columns: list[str], delta_products: list[float]) -> Column:
    """Return the weighted combination of iterates that minimizes the residual (reduced rank extrapolation).

    Closed subgraphs, such as two airports that only serve each other, converge slowly under plain
    iteration. Extrapolation removes their error at once and saves more than half of the passes.
    """
    gram = np.reshape(delta_products, (len(step_columns), len(step_columns)))
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-12 * np.eye(len(step_columns)),
        np.ones(len(step_columns)),
    )
    return sum(
        weight * col(column)
        for weight, column in zip((weights / weights.sum()).tolist(), step_columns)
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` and minimum ``hops`` from each ``origin`` to every reachable ``node``.

    Edges are (source, target, positive cost). Each pass extends only the paths that improved in the previous pass.
    """
    adjacency = prepare_join_side(edges.toDF("node", "next", "link_cost"))
    sources = origins.toDF("origin").distinct()
    checkpointer = IterationCheckpointer()
    paths = checkpointer.store(
        sources.selectExpr(
            "origin", "origin AS node", "0D AS cost", "0 AS hops", "true AS improved"
        )
    )
    while not paths.where("improved").isEmpty():
        extended = paths.where("improved").join(adjacency, "node")
        candidates = extended.selectExpr(
            "origin", "next AS node", "cost + link_cost AS cost", "hops + 1 AS hops"
        )
        current_best = paths.selectExpr(
            "origin", "node", "cost", "hops", "cost AS held_cost", "hops AS held_hops"
        )
        paths = checkpointer.store(
            current_best.unionByName(candidates, allowMissingColumns=True)
            .groupBy("origin", "node")
            .agg(
                F.min("cost").alias("cost"),
                F.min("hops").alias("hops"),
                expr(
                    "coalesce(min(cost) < min(held_cost) OR min(hops) < min(held_hops), true) AS improved"
                ),
            )
        )
    return paths.drop("improved")
