"""Spatial analytics for combats, territory control and signal coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    posexplode,
    struct,
    when,
)

from skirmish.analytics.engagement import SESSION_GAP_MS, count_missed_reports
from skirmish.functions.clock import utc_date, week_start
from skirmish.functions.geo import map_cell, is_valid_coordinate
from skirmish.game.curation import dedupe_combats, fixes
from skirmish.operators.density import dense_clusters
from skirmish.operators.ranking import top_per_group
from skirmish.operators.sequences import with_recent
from skirmish.rules import ALERT_RADIUS_M

TOP_CELLS = 10
MIN_ZONE_COMBATS = 10

_CELL_COLUMNS = ("cell_y", "cell_x")


def _with_map_cells(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"cell_y": map_cell("latitude"), "cell_x": map_cell("longitude")}
    )


def combat_hotspots(combats: DataFrame, k: int = TOP_CELLS) -> DataFrame:
    """Return the top `k` map cells per week by combat count, with their player count and the faction with most wins."""
    group_cols = ["week_start", *_CELL_COLUMNS]
    combats_with_cells = _with_map_cells(
        dedupe_combats(combats).filter(is_valid_coordinate())
    )
    # Explode to one row per combat and side. Count combats from the first side only, and players from both.
    participants = combats_with_cells.select(
        week_start(utc_date("ts")).alias("week_start"),
        *_CELL_COLUMNS,
        "winner_faction",
        posexplode(array("device_a", "device_b")).alias("side", "device_id"),
    )
    faction_wins = participants.groupBy(*group_cols, "winner_faction").agg(
        count_if(col("side") == 0).alias("wins")
    )
    cell_stats = faction_wins.groupBy(*group_cols).agg(
        F.sum("wins").alias("nb_combats"),
        F.min(struct(-col("wins"), "winner_faction"))["winner_faction"].alias(
            "top_faction"
        ),
    )
    top_cells = top_per_group(
        cell_stats, ["week_start"], [desc("nb_combats"), *_CELL_COLUMNS], k
    )
    # Safe to broadcast: `top_cells` has at most `k` rows per calendar week.
    return (
        participants.join(broadcast(top_cells), group_cols)
        .groupBy(*top_cells.columns)
        .agg(count_distinct("device_id").alias("nb_devices"))
        .select(
            "week_start",
            "place",
            *_CELL_COLUMNS,
            "nb_combats",
            "nb_devices",
            "top_faction",
        )
    )


def territory_control(readings: DataFrame) -> DataFrame:
    """Return the faction with the most players per cell and day, along with the previous holder."""
    faction_counts = (
        _with_map_cells(fixes(readings, "faction"))
        .groupBy(*_CELL_COLUMNS, utc_date("ts").alias("date"), "faction")
        .agg(count_distinct("device_id").alias("devices"), count("*").alias("fixes"))
    )
    top_faction = F.min(struct(-col("devices"), -col("fixes"), "faction"))
    return (
        faction_counts.groupBy(*_CELL_COLUMNS, "date")
        .agg(
            top_faction["faction"].alias("holder"),
            F.max("devices").alias("holder_devices"),
            count("*").alias("nb_factions"),
        )
        .withColumn(
            "previous_holder",
            lag("holder").over(Window.partitionBy(*_CELL_COLUMNS).orderBy("date")),
        )
        .select(
            "date",
            *_CELL_COLUMNS,
            "holder",
            "holder_devices",
            "nb_factions",
            "previous_holder",
        )
    )


def signal_dead_zones(readings: DataFrame) -> DataFrame:
    """Return the map cells where devices lose signal, with the share of reports missed in each.

    Reports missed within a play session are attributed to the cell of the last known position.
    """
    positions_with_prev = with_recent(
        fixes(readings), ["device_id"], ["latitude", "longitude"], SESSION_GAP_MS
    )
    report_gaps = positions_with_prev.filter(col("prev_ts").isNotNull()).select(
        "device_id",
        col("prev_latitude").alias("latitude"),
        col("prev_longitude").alias("longitude"),
        count_missed_reports(col("ts") - col("prev_ts")).alias("missed"),
    )
    return (
        _with_map_cells(report_gaps)
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.sum("missed").alias("nb_missed"),
            count_distinct(when(col("missed") > 0, col("device_id"))).alias(
                "nb_devices"
            ),
            (F.sum("missed") / (F.sum("missed") + count("*"))).alias("missed_share"),
        )
        .filter(col("nb_missed") > 0)
    )


def battle_zones(
    combats: DataFrame,
    radius_m: float = ALERT_RADIUS_M,
    min_combats: int = MIN_ZONE_COMBATS,
) -> DataFrame:
    """Assign each combat to a density-based cluster of arbitrary shape. `zone_id` is null for noise points."""
    clustered_combats = dense_clusters(
        dedupe_combats(combats).filter(is_valid_coordinate()), radius_m, min_combats
    )
    return clustered_combats.withColumnRenamed("cluster", "zone_id")
