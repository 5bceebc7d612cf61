"""Connected components by iterative graph contraction.

In every iteration, each node merges into the node with the minimum hash among itself and its
neighbours. This shrinks any graph, including a long chain, by a constant factor (Boegeholz, Brand and
Todor, "In-database connected component analysis", 2020). Overhead would dominate the final iterations,
so once every remaining graph is small enough, it is solved in memory on the executors.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    least,
    lit,
    struct,
    xxhash64,
)

from skirmish.operators.graph import symmetrize_links, dedupe_links
from skirmish.scratch import MaterializedTable, store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LINKS_IN_MEMORY = 100_000


def connected_components(
    links: DataFrame,
    group_cols: Sequence[str] = (),
    max_links_in_memory: int = MAX_LINKS_IN_MEMORY,
) -> DataFrame:
    """Return each `node` that is linked to another, with its `component`, labelled by a member's id.

    Each distinct value of `group_cols` defines a separate graph. `links` is read twice.
    """
    node_key = [*group_cols, "node"]
    mapping, remaining = _contract(
        links.filter(col("a") != col("b")), group_cols, seed=0
    )
    labels, mappings = mapping.rows, []
    while _has_larger_graph(remaining, group_cols, max_links_in_memory):
        mapping, contracted = _contract(
            remaining.rows, group_cols, seed=len(mappings) + 1
        )
        remaining.release()
        remaining = contracted
        mappings.append(mapping)
    if remaining.count:
        mappings.append(store(_solve_in_memory(remaining.rows, group_cols)))
    remaining.release()

    for mapping in mappings:
        label_lookup = mapping.lookup.toDF(*group_cols, "component", "merged_into")
        labels = labels.join(label_lookup, [*group_cols, "component"], "left").select(
            *node_key, coalesce("merged_into", "component").alias("component")
        )
    return labels


def _contract(
    links: DataFrame, group_cols: Sequence[str], seed: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Contract the graph once, returning the `node` to `component` mapping and the links between components."""
    node_key = [*group_cols, "node"]
    hashes = [
        struct(xxhash64(end, lit(seed)).alias("hash"), col(end).alias("node"))
        for end in ("node", "neighbour")
    ]
    mapping = store(
        symmetrize_links(links, *group_cols)
        .groupBy(*node_key)
        .agg(F.min(least(*hashes))["node"].alias("component"))
    )
    for end in "ab":
        joined = links.withColumnRenamed(end, "node").join(mapping.lookup, node_key)
        links = joined.drop("node").withColumnRenamed("component", end)
    return mapping, store(dedupe_links(links, *group_cols))


def _has_larger_graph(
    links: MaterializedTable, group_cols: Sequence[str], max_links: int
) -> bool:
    if links.count <= max_links:
        return False
    return (
        not group_cols
        or not links.rows.groupBy(*group_cols)
        .count()
        .filter(col("count") > max_links)
        .isEmpty()
    )


def _solve_in_memory(links: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the components of small graphs in memory, solving all graphs in an Arrow batch at once."""
    schema = links.select(
        *group_cols, col("a").alias("node"), col("a").alias("component")
    ).schema

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["ends"].flatten()
            graph_ids = batch["ends"].value_parent_indices().to_numpy()
            codes = ends.dictionary_encode().indices.to_numpy()
            _, first_idx, node_ids = np.unique(
                graph_ids * len(ends) + codes, return_index=True, return_inverse=True
            )
            root = min_component_labels(node_ids[0::2], node_ids[1::2], len(first_idx))
            columns = [
                batch[column].take(graph_ids[first_idx]) for column in group_cols
            ]
            yield pa.RecordBatch.from_arrays(
                [*columns, ends.take(first_idx), ends.take(first_idx[root])],
                schema.names,
            )

    graphs = links.groupBy(*group_cols).agg(
        flatten(collect_list(array("a", "b"))).alias("ends")
    )
    return graphs.mapInArrow(label_components, schema)


def min_component_labels(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node in `range(node_count)` with the minimum id in its component, given links from `a` to `b`."""
    root = np.arange(node_count)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
