"""Graph analytics on player encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    log1p,
    timestamp_millis,
    when,
)

from skirmish.functions.clock import MINUTE_MS, floor_to
from skirmish.game.curation import distinct_encounters
from skirmish.operators.communities import local_communities
from skirmish.operators.components import connected_components
from skirmish.operators.graph import symmetrize_links, dedupe_links
from skirmish.operators.pagerank import pagerank
from skirmish.scratch import materialize, store


def _to_edges(df: DataFrame) -> DataFrame:
    return df.filter(col("device_a") != col("device_b")).withColumnsRenamed(
        {"device_a": "a", "device_b": "b"}
    )


def melee_groups(alerts: DataFrame) -> DataFrame:
    """Find melees: the connected components of each minute's alert graph."""
    minute = timestamp_millis(floor_to("ts", MINUTE_MS)).alias("minute_start")
    links = materialize(
        _to_edges(distinct_encounters(alerts))
        .groupBy(minute, "a", "b")
        .agg(
            count("*").alias("nb_alerts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    agg_exprs = [
        agg_func(name).alias(name)
        for agg_func, name in (
            (F.sum, "nb_alerts"),
            (F.min, "first_ts"),
            (F.max, "last_ts"),
        )
    ]
    # Attribute each link to its first device only, to avoid double counting.
    node_stats = links.groupBy("minute_start", col("a").alias("node")).agg(*agg_exprs)
    return (
        connected_components(links, ["minute_start"])
        .join(node_stats, ["minute_start", "node"], "left")
        .groupBy("minute_start", "component")
        .agg(
            F.min("node").alias("melee_id"), count("*").alias("nb_devices"), *agg_exprs
        )
        .drop("component")
    )


def rival_networks(combats: DataFrame) -> DataFrame:
    """Assign each player to a connected component of the all-time combat graph."""
    links = materialize(dedupe_links(_to_edges(combats)))
    degrees = symmetrize_links(links).groupBy("node").agg(count("*").alias("nb_rivals"))
    members = materialize(connected_components(links).join(degrees, "node"))
    networks = store(
        members.groupBy("component").agg(
            F.min("node").alias("network_id"), count("*").alias("network_size")
        )
    )
    return members.join(networks.lookup, "component").select(
        col("node").alias("device_id"), "network_id", "network_size", "nb_rivals"
    )


def player_influence(alerts: DataFrame) -> DataFrame:
    """Compute each player's PageRank in the all-time encounter graph."""
    return pagerank(_to_edges(alerts)).toDF("device_id", "nb_neighbours", "influence")


def play_communities(alerts: DataFrame) -> DataFrame:
    """Assign each player to a community of players who mostly encounter each other.

    Returns `community_id` (its lowest device ID), `community_size`, `inside_share` (the share of the
    player's encounters within the community) and `is_hub`. A hub, such as a shared factory ID, has a much
    higher degree than its neighbours and cannot merge their communities. Edge weights are log-scaled
    encounter counts. A community is unaffected by players elsewhere in the graph, however many there are.
    """
    encounters_by_pair = _to_edges(distinct_encounters(alerts)).groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    links = materialize(encounters_by_pair.count())
    edges = symmetrize_links(links, "count")
    members = store(local_communities(links.withColumn("weight", log1p("count"))))
    communities = store(
        members.rows.groupBy("community").agg(
            F.min("node").alias("community_id"), count("*").alias("community_size")
        )
    )
    neighbour_communities = members.lookup.select("node", "community").toDF(
        "neighbour", "their_community"
    )
    intra_community_count = when(
        col("community") == col("their_community"), col("count")
    ).otherwise(0)
    return (
        edges.join(neighbour_communities, "neighbour")
        .groupBy("node", "their_community")
        .agg(F.sum("count").alias("count"))
        .join(members.lookup, "node")
        .groupBy(col("node").alias("device_id"), "community", "is_hub")
        .agg((F.sum(intra_community_count) / F.sum("count")).alias("inside_share"))
        .join(communities.lookup, "community")
        .select("device_id", "community_id", "community_size", "inside_share", "is_hub")
    )
