"""Helpers for undirected graphs stored as edge lists, with one row per link between nodes `a` and `b`.

The graph operators use joins and partial aggregation, so a hub's neighbours are never collected in one
task. Node tables are broadcast when their measured size is small. Otherwise both sides of a join are
materialized, so adaptive query execution can split a hub's skewed partition across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, struct


def symmetrize_links(links: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each link in both directions, as `node` and `neighbour`."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return links.select(*keep_cols, inline(array(*directions)))


def dedupe_links(links: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate undirected links and drop self-loops, ordering the endpoints so that `a` < `b`."""
    ordered = links.select(
        *group_cols, least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()
