"""PageRank for undirected graphs, with a guaranteed error bound."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, least, try_divide, when

from skirmish.operators.graph import symmetrize_links, dedupe_links
from skirmish.scratch import materialize, store

_ITERATIONS_PER_CHECK = 5
_MAX_ITERATIONS = 200


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return the `degree` and `rank` of each linked `node`. Ranks have a mean of 1.

    Iteration stops only once the residual guarantees that every rank is within the relative
    `tolerance` of its exact value. On an undirected graph the update has real eigenvalues, so Chebyshev
    acceleration applies and needs under a third of the steps of plain power iteration.
    """
    reset_prob = 1 - damping
    edges = materialize(symmetrize_links(dedupe_links(links)))
    nodes = store(
        edges.groupBy("node").agg(count("*").alias("degree")), mean_degree=avg("degree")
    )
    # In an undirected graph, rank is roughly proportional to degree, which gives a good initial estimate.
    initial_rank = reset_prob + damping * col("degree") / (
        nodes.metrics["mean_degree"] or 1.0
    )
    ranks = nodes.rows.withColumns({"rank": initial_rank, "older": initial_rank})

    # Self-loops carry each node's state forward, so an iteration reads the previous result only once.
    edges_with_loops = edges.unionByName(
        nodes.rows.select("node", col("node").alias("neighbour"))
    )
    is_self_loop = col("sender") == col("node")
    update = (
        reset_prob + damping * F.sum(when(~is_self_loop, col("rank") / col("degree")))
    ).alias("update")
    state_aggs = [
        F.max(when(is_self_loop, col(name))).alias(name)
        for name in ("degree", "rank", "older")
    ]
    previous_rank = col("older")
    delta = col("update") - col("older")

    def update_ranks(ranks: DataFrame, weight: float) -> DataFrame:
        return (
            edges_with_loops.join(broadcast(ranks) if nodes.is_small else ranks, "node")
            .withColumnsRenamed({"node": "sender", "neighbour": "node"})
            .groupBy("node")
            .agg(update, *state_aggs)
            .withColumns({"rank": previous_rank + weight * delta, "older": col("rank")})
        )

    # Both are upper bounds on the relative error. The second is tighter near a hub.
    node_bound = F.max(F.abs(delta)) / reset_prob
    link_bound = try_divide(
        F.max(F.abs(delta) / col("degree")),
        reset_prob * F.min(F.abs("update") / col("degree")),
    )

    weights, state = _chebyshev_weights(damping), None
    iterations_per_check = _ITERATIONS_PER_CHECK if nodes.is_small else 1
    for _ in range(_MAX_ITERATIONS // iterations_per_check):
        for weight in itertools.islice(weights, iterations_per_check):
            ranks = update_ranks(ranks, weight)
        previous_state = state
        state = store(ranks, error=least(node_bound, link_bound))
        if previous_state:
            previous_state.release()
        ranks = state.rows
        if not state.count or state.metrics["error"] <= tolerance:
            return ranks.select("node", "degree", col("update").alias("rank"))
    raise RuntimeError(
        f"ranks did not come within {tolerance} in {_MAX_ITERATIONS} steps"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
