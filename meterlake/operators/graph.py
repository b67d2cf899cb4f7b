"""Iterative graph algorithms built from joins and aggregations, checkpointed to shared storage."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from meterlake.operators.joins import lookup_join
from meterlake.sources.scratch import materialize, workspace

log = logging.getLogger(__name__)

# Power iterations that run as one Spark query before each checkpoint and convergence check.
_STEPS_PER_PASS = 10


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = least(
        *(struct(xxhash64(lit(seed), end), col(end).alias("id")) for end in "ab")
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    for end in "ab":
        mapping = representatives.toDF(end, "leader")
        edges = (
            lookup_join(edges, mapping, end, "inner")
            .drop(end)
            .withColumnRenamed("leader", end)
        )
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges ``a``, ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every pass merges each node
    into a neighbour and shrinks the graph by a constant fraction, so the number of passes is
    logarithmic in the length of a chain and the total cost is little more than that of the first.
    """
    with workspace(edges.sparkSession) as checkpoint:
        edges, levels = checkpoint(edges.select("a", "b")), []
        while not levels or not edges.isEmpty():
            levels.append(checkpoint(_choose_representatives(edges, seed=len(levels))))
            edges = checkpoint(_contract_edges(edges, levels[-1]))
        log.info("Contracted the graph in %d passes", len(levels))
        labels = levels.pop()
        for representatives in reversed(levels):
            labels = lookup_join(
                representatives, labels.toDF("leader", "final"), "leader"
            ).select("node", coalesce("final", "leader").alias("leader"))
        return materialize(labels.toDF("node", "component"))


def _run_power_iterations(links: DataFrame, visits: DataFrame) -> DataFrame:
    """Run one pass of power iterations from ``v0``, keeping each node's visits after step n as ``v<n>``."""
    for step in range(_STEPS_PER_PASS):
        previous_iterates = [
            f"max(if(source = target, v{n}, null)) AS v{n}" for n in range(step + 1)
        ]
        visits = (
            lookup_join(links, visits, "source", "inner")
            .groupBy(col("target").alias("source"))
            .agg(
                *map(expr, previous_iterates),
                expr(f"1 + sum(share * v{step}) AS v{step + 1}"),
            )
        )
    return visits


def _weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"{float(w)!r}D * {term}" for w, term in zip(weights, terms))
        + ")"
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the combination of a pass's iterates with the smallest residual, and its max relative residual.

    Uses reduced rank extrapolation (Sidi, 2008). Nodes that link only to each other limit the
    convergence rate of power iteration to the damping factor; extrapolation needs about a quarter
    of the steps.
    """
    steps = range(_STEPS_PER_PASS)
    last = f"v{_STEPS_PER_PASS}"
    deltas = [f"(v{n + 1} - v{n})" for n in steps]
    pairs = [(i, j) for i in steps for j in steps[: i + 1]]
    dot_products = [
        f"sum({deltas[i]} * {deltas[j]} / ({last} * {last}))" for i, j in pairs
    ]
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    for (i, j), product in zip(pairs, iterates.selectExpr(*dot_products).first()):
        gram[i, j] = gram[j, i] = product or 0.0
    last_iterate = iterates.selectExpr("source", f"{last} AS v0")
    if not gram.diagonal().all():
        return last_iterate, 0.0
    norms = np.sqrt(gram.diagonal())
    weights = np.linalg.solve(
        gram / np.outer(norms, norms) + 1e-13 * np.eye(len(norms)), 1 / norms
    )
    weights = weights / norms / (weights / norms).sum()
    metrics = [
        metric
        for residual in (_weighted_sum_sql(weights, deltas), deltas[-1])
        for metric in (f"sum(abs({residual}))", f"max(abs({residual} / {last}))")
    ]
    extrapolated_l1, extrapolated_max, last_l1, last_max = iterates.selectExpr(
        *metrics
    ).first()
    # Power iteration always converges, so extrapolate only when that gives a smaller residual.
    if extrapolated_l1 >= last_l1:
        return last_iterate, last_max
    extrapolated = _weighted_sum_sql(weights, [f"v{n + 1}" for n in steps])
    return iterates.selectExpr("source", f"{extrapolated} AS v0"), extrapolated_max


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over the edges ``source``, ``target``, ``weight``.

    With probability ``damping`` the random walk follows an edge, chosen by weight; otherwise, and from
    dangling nodes, it teleports to a random node. The scores are then proportional to the solution of
    ``visits = 1 + damping * incoming visits``, which needs no global sum between steps. Iteration
    stops once no node's relative change in a step exceeds ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, "source", "inner").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # Zero-weight self-loops retain nodes without incoming edges and carry earlier iterates forward.
    self_loops = nodes.select("node", "node", lit(0.0)).toDF(*transitions.columns)
    with workspace(nodes.sparkSession) as checkpoint:
        links = checkpoint(transitions.unionByName(self_loops))
        visits = links.filter("share = 0").select("source", lit(1.0).alias("v0"))
        residual, passes = float("inf"), 0
        while residual > tolerance:
            visits, residual = _extrapolate(
                checkpoint(_run_power_iterations(links, visits))
            )
            passes += 1
        log.info("The walk settled after %d steps", passes * _STEPS_PER_PASS)
        total = visits.agg(F.sum("v0")).first()[0]
        return materialize(
            visits.select("source", col("v0") / total).toDF("node", "score")
        )
