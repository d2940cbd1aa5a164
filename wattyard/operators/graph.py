"""Iterative graph algorithms. Each pass is checkpointed to shared storage, so losing an executor reruns one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.operators.joins import salted_join
from wattyard.session import ScratchSpace

#: Approximate maximum number of a single node's edges joined in one task.
EDGES_PER_PART = 1_000_000
_STEPS_PER_PASS = 10
_STEP_COLUMNS = [f"wave_{step}" for step in range(_STEPS_PER_PASS + 1)]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", spread_by=["high"])
    return joined.selectExpr("high", "coalesce(least, low) as low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _min_neighbours(edges), ["high"], "inner", spread_by=["low"]
    )
    return joined.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    has_extra_edges = F.expr("bool_or(is_high) and count(*) > 1")
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the minimum node reachable from it.

    ``input_edges`` has the columns ``a`` and ``b``. Each component's minimum node is omitted from the output.
    Uses the alternating star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014): the edge count never increases, and even a long chain converges in a few passes.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) as high", "least(a, b) as low"
    )
    checkpoints = ScratchSpace(input_edges.sparkSession)
    edges = checkpoints.next_pass(oriented_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = checkpoints.next_pass(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr("high as node", "low as component")


def _propagate_walks(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Repeatedly propagate the residual ``wave_0`` along the edges, adding one ``wave_*`` column per step."""
    for current_col, next_col in pairwise(_STEP_COLUMNS):
        passthrough_aggs = [
            F.expr(f"max(if(stays, {name}, null)) as {name}")
            for name in state.columns
            if name != "node"
        ]
        state = (
            state.selectExpr("*", "explode(sequence(0, parts - 1)) as part")
            .join(transitions, ["node", "part"])
            .groupBy(F.col("target").alias("node"))
            .agg(
                *passthrough_aggs,
                F.expr(f"sum({current_col} * probability) as {next_col}"),
            )
        )
    return state


def _weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    return " + ".join(f"({weight}D) * {term}" for weight, term in zip(weights, terms))


def _accumulate_visits(state: DataFrame) -> tuple[DataFrame, float]:
    """Add the step columns to ``visits``. Return the state for the next pass and its maximum absolute residual.

    Unit weights give plain fixed-point iteration, with the last step as the residual. Weights fitted by
    least squares usually leave a much smaller residual (restarted GMRES; Saad and Schultz, 1986). They are
    used only when they do, which guarantees convergence.
    """
    step_diffs = [
        f"({current_col} - {next_col})"
        for current_col, next_col in pairwise(_STEP_COLUMNS)
    ]
    dot_products = [
        f"array({', '.join(f'sum({a} * {b})' for b in step_diffs)})"
        for a in [*step_diffs, _STEP_COLUMNS[-1]]
    ]
    *normal_matrix, rhs = state.selectExpr(*dot_products).first()
    coefficients = np.linalg.lstsq(
        np.array(normal_matrix, float), np.array(rhs, float), rcond=1e-14
    )[0]

    corrections = [np.zeros(len(step_diffs)), coefficients]
    residuals = [
        f"{_STEP_COLUMNS[-1]} - ({_weighted_sum_sql(correction, step_diffs)})"
        for correction in corrections
    ]
    norms = state.selectExpr(
        *(
            f"array(sum(abs({residual})), max(abs({residual})))"
            for residual in residuals
        )
    ).first()
    best = norms.index(min(norms))
    visits = f"visits + {_weighted_sum_sql(1 + corrections[best], _STEP_COLUMNS)}"
    return (
        state.selectExpr(
            "node", "parts", f"{visits} as visits", f"{residuals[best]} as wave_0"
        ),
        norms[best][1],
    )


def compute_expected_visits(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the expected ``visits`` to each ``node`` when one random walk starts at every node.

    With probability ``damping`` a walk follows one of its node's outgoing ``edges`` (``source``, ``target``), chosen
    in proportion to their integer ``weight``. Otherwise it terminates. ``nodes`` provides each node's ``out_weight``.

    The state holds the accumulated visits and, in ``wave_0``, the residual that has not been counted yet. The largest
    residual bounds every node's relative error, so iteration stops once it is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "the probability of following an edge must be at least 0 and below 1"
        )
    # Salt the edges of high-degree nodes to spread the join across tasks.
    nodes = nodes.withColumn("parts", F.expr(f"out_weight div {EDGES_PER_PART} + 1"))
    state = nodes.selectExpr("node", "parts", "0d as visits", "1d as wave_0")
    out_edges = salted_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner", ["target"]
    ).selectExpr(
        "node",
        "pmod(hash(target), parts) as part",
        "target",
        f"{damping}D * weight / out_weight as probability",
    )
    # Zero-probability self-loops pass each node's columns through, so each step reads the state only once.
    self_loops = nodes.selectExpr(
        "node", "0 as part", "node as target", "0d as probability", "true as stays"
    )

    checkpoints = ScratchSpace(nodes.sparkSession)
    converged = nodes.isEmpty()
    with ScratchSpace(nodes.sparkSession) as scratch:
        transitions = scratch.table(
            out_edges.unionByName(self_loops, allowMissingColumns=True), "steps"
        )
        while not converged:
            state, max_residual = _accumulate_visits(
                checkpoints.next_pass(_propagate_walks(state, transitions), "waves")
            )
            converged = max_residual <= tolerance
    return state.select("node", "visits")
