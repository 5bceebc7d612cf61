"""Community detection using only local neighbourhood information.

Links are weighted by the neighbourhood overlap of their endpoints, which MinHash estimates without
enumerating common neighbours (Satuluri, Parthasarathy and Ruan, "Local graph sparsification for scalable
clustering", 2011). Links of bridge nodes and hubs are therefore down-weighted, but never dropped. Each
iteration then merges every community with its most strongly connected neighbour, unless its internal
weight dominates. The community count decreases every iteration, which guarantees termination, and no
rule depends on the size of the graph.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    log,
    struct,
    when,
)

from skirmish.operators.components import connected_components
from skirmish.operators.graph import symmetrize_links
from skirmish.scratch import MaterializedTable, store

# A node is a hub if its degree exceeds this multiple of the geometric mean of its neighbours' degrees.
JOIN_THRESHOLD = 4
# A community merges into another if their tie strength is at least this fraction of its internal tie strength.
JOINING_SHARE = 0.15

_NUM_MINHASHES = 32


def local_communities(links: DataFrame) -> DataFrame:
    """Return the `community` and `is_hub` flag of each `node` in `links` (columns `a`, `b`, `weight`).

    Communities are labelled with a node id. Any node may merge into a hub, but a hub only merges into
    a community that accounts for most of its tie strength.
    """
    ties = store(_compute_tie_strengths(links))
    is_hub = avg("log_ratio") > math.log(JOIN_THRESHOLD) + 1e-9
    nodes = store(ties.rows.groupBy("node").agg(is_hub.alias("is_hub")))
    members = nodes.rows.withColumn("community", col("node"))
    edges = ties.rows.join(nodes.lookup, "node").withColumn(
        "of_hubs", col("tie") * col("is_hub").cast("int")
    )
    while (merges := store(_select_merges(edges))).count:
        mapping = store(connected_components(merges.rows))
        members = _relabel(members, "community", mapping)
        coarsened = _relabel(
            _relabel(edges, "node", mapping), "neighbour", mapping
        ).groupBy("node", "neighbour")
        previous_ties = ties
        ties = store(
            coarsened.agg(F.sum("tie").alias("tie"), F.sum("of_hubs").alias("of_hubs"))
        )
        edges = ties.rows
        previous_ties.release()
        merges.release()
    return members


def _compute_tie_strengths(links: DataFrame) -> DataFrame:
    """Return each link in both directions, with its `tie` strength and the log ratio of its endpoint degrees."""
    edges = symmetrize_links(links, "weight")
    minhash_exprs = [
        f"min(least(hash(node, {seed}), hash(neighbour, {seed})))"
        for seed in range(_NUM_MINHASHES)
    ]
    signature = expr(f"struct({', '.join(minhash_exprs)})").alias("signature")
    signatures = store(
        edges.groupBy("node").agg(count("*").alias("degree"), signature)
    ).lookup
    match_count = expr(
        " + ".join(
            f"int(signature.col{n} = theirs.col{n})"
            for n in range(1, _NUM_MINHASHES + 1)
        )
    )
    # Integer sums are order-independent, so tie-breaking between equal strengths is deterministic.
    strength = ceil(100 * col("weight") * (1 + match_count) ** 2)
    joined = edges.join(signatures, "node").join(
        signatures.toDF("neighbour", "their_degree", "theirs"), "neighbour"
    )
    return joined.select(
        "node",
        "neighbour",
        strength.alias("tie"),
        log(col("degree") / col("their_degree")).alias("log_ratio"),
    )


def _select_merges(edges: DataFrame) -> DataFrame:
    """Return a link from each community `a` that should merge to its target community `b`."""
    is_internal = col("node") == col("neighbour")
    communities = edges.groupBy("node").agg(
        F.max(when(~is_internal, struct("tie", "neighbour"))).alias("best"),
        (F.sum(when(is_internal, col("tie")).otherwise(0)) / 2).alias("inner"),
        F.sum("of_hubs").alias("of_hubs"),
    )
    should_merge = (col("best.tie") >= JOINING_SHARE * col("inner")) & (
        2 * col("best.tie") > col("of_hubs")
    )
    return communities.filter(should_merge).select(
        col("node").alias("a"), col("best.neighbour").alias("b")
    )


def _relabel(df: DataFrame, column: str, mapping: MaterializedTable) -> DataFrame:
    joined = df.join(mapping.lookup.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
